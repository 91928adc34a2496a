"""Repository and date range filters for jobs."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forgepulse.functions.dates import timestamp_literal


def parse_time(value: str | datetime) -> datetime:
    """Parse an ISO date or timestamp as UTC. A partial date (``2023``, ``2023-10``) means the start of that period."""
    text = str(value).strip()
    if date_match := re.fullmatch(r"(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?", text):
        return datetime(*map(int, date_match.groups(default="1")))
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


@dataclass(frozen=True)
class Scope:
    """A filter on repository IDs or a repository group, and an inclusive time window.

    Unset fields apply no filter, so ``Scope()`` covers everything. Jobs that report the current
    state, or whole years, ignore the window.
    """

    repo_ids: Sequence[int] | None = None
    repo_group_id: int | None = None
    begin: str | datetime | None = None
    end: str | datetime | None = None

    def __post_init__(self) -> None:
        for bound in ("begin", "end"):
            if getattr(self, bound) is not None:
                object.__setattr__(self, bound, parse_time(getattr(self, bound)))
        if self.begin and self.end and self.begin > self.end:
            raise ValueError(
                f"the window begins ({self.begin}) after it ends ({self.end})"
            )

    def all_time(self) -> Scope:
        """Return a copy of this scope without the time window."""
        return replace(self, begin=None, end=None)

    def during(self, df: DataFrame, time_col: str) -> DataFrame:
        """Filter to rows whose ``time_col`` falls within the window. Dates are treated as midnight."""
        if self.begin:
            df = df.filter(col(time_col) >= timestamp_literal(self.begin))
        if self.end:
            df = df.filter(col(time_col) <= timestamp_literal(self.end))
        return df


FULL_SCOPE = Scope()
