"""Save and load a model's small NumPy arrays alongside the tables."""

from __future__ import annotations

import io

import numpy as np

from forgepulse.sources.folders import Folder

_ARRAYS_FILE = "arrays.npz"


def save_arrays(folder: Folder, **arrays: np.ndarray) -> None:
    """Write named arrays to an ``.npz`` file in ``folder``."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    (folder / _ARRAYS_FILE).write_bytes(buffer.getvalue())


def load_arrays(folder: Folder) -> dict[str, np.ndarray]:
    """Load the arrays written by :func:`save_arrays`."""
    return dict(np.load(io.BytesIO((folder / _ARRAYS_FILE).read_bytes())))
