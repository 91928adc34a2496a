import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
