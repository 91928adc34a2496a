"""Date and time expressions.

All timestamps are stored as ``timestamp_ntz`` in UTC. These expressions never convert them through the
session time zone, so results are the same in every session.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    inline,
    lit,
    rpad,
    struct,
    substring,
    timestamp_add,
    trunc,
    unix_micros,
    when,
)

from forgepulse.functions.columns import ColumnOrName, to_column

EPOCH = datetime(1970, 1, 1)
PERIODS = ("day", "week", "month", "year")
UNIT_SECONDS = {"minutes": 60, "hours": 3600, "days": 86400}


def timestamp_literal(value: datetime) -> Column:
    """Convert a UTC datetime to a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def utc_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string ending in ``Z`` or an offset into a UTC timestamp, or null if it is malformed."""
    return timestamp_add(
        "MICROSECOND",
        unix_micros(to_column(text).try_cast("timestamp")),
        timestamp_literal(EPOCH),
    )


def leading_day(text: ColumnOrName) -> Column:
    """Parse the first ten characters of a string as a date, or return null if they are not YYYY-MM-DD."""
    prefix = substring(text, 1, 10)
    return when(prefix.rlike(r"^\d{4}-\d\d-\d\d"), prefix.try_cast("date"))


def iso_millis(time: ColumnOrName) -> Column:
    """Format a UTC timestamp or date like ``2024-05-06T07:08:09.000Z``, truncating to milliseconds."""
    text = to_column(time).cast("timestamp_ntz").cast("string")
    millis = rpad(text.substr(21, 3), 3, "0")
    return concat(
        text.substr(1, 10), lit("T"), text.substr(12, 8), lit("."), millis, lit("Z")
    )


def validate_period(period: str, allowed: Sequence[str] = PERIODS) -> None:
    """Raise ``ValueError`` if ``period`` is not in ``allowed``."""
    if period not in allowed:
        raise ValueError(
            f"unknown period {period!r}; choose one of {', '.join(allowed)}"
        )


def period_start(time: ColumnOrName, period: str) -> Column:
    """Truncate a timestamp or date to the first day of its period. Weeks start on Monday."""
    validate_period(period)
    day = to_column(time).cast("date")
    return day if period == "day" else trunc(day, period)


def explode_periods(day: ColumnOrName, periods: Sequence[str]) -> Column:
    """Return a generator expression that emits one (``grain``, ``period_start``) row for each of ``periods``."""
    period_structs = [
        struct(
            lit(period).alias("grain"), period_start(day, period).alias("period_start")
        )
        for period in periods
    ]
    return inline(array(*period_structs))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)").cast("double")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end) / UNIT_SECONDS["hours"]


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional days from ``start`` to ``end``."""
    return seconds_between(start, end) / UNIT_SECONDS["days"]


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole days from ``start`` to ``end``, truncated toward zero."""
    return (to_column(end) - to_column(start)).cast("interval day").cast("bigint")
