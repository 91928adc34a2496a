"""Deterministic surrogate keys derived from platform ids, so loaders need no key lookup or id generator."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    lower,
    lpad,
    overlay,
    replace,
    struct,
    when,
)

from forgepulse.functions.columns import ColumnOrName, to_column

# The big-endian fields of a 16-byte key, with their widths in bytes.
KEY_FIELD_WIDTHS = {"platform": 1, "user": 4, "repo": 3, "issue": 4, "event": 4}

# The 1-based positions of the dashes in a UUID string.
UUID_DASH_POSITIONS = (9, 14, 19, 24)


def pack_key(**fields: ColumnOrName) -> Column:
    """Pack fields into a lowercase UUID string, zero-filling omitted ones. Null if any is null or out of range."""
    if unknown_fields := fields.keys() - KEY_FIELD_WIDTHS.keys():
        raise ValueError(f"a key has no field {sorted(unknown_fields)}")
    hex_key = concat(
        *[
            (
                lpad(F.hex(fields[name]), 2 * width, "0")
                if name in fields
                else lit("00" * width)
            )
            for name, width in KEY_FIELD_WIDTHS.items()
        ]
    )
    for position in UUID_DASH_POSITIONS:
        hex_key = overlay(hex_key, lit("-"), position, 0)
    range_checks = [
        to_column(value).between(0, 256 ** KEY_FIELD_WIDTHS[name] - 1)
        for name, value in fields.items()
    ]
    return when(reduce(and_, range_checks), lower(hex_key))


def unpack_key(key: ColumnOrName) -> Column:
    """Unpack a key into a struct of integer fields."""
    hex_digits = replace(key, lit("-"))
    fields, start = [], 1
    for name, width in KEY_FIELD_WIDTHS.items():
        fields.append(
            conv(hex_digits.substr(start, 2 * width), 16, 10).cast("bigint").alias(name)
        )
        start += 2 * width
    return struct(*fields)


def contributor_key(platform: int | Column, user_id: ColumnOrName) -> Column:
    """Build the surrogate key for a platform user. The same id on different platforms yields different keys."""
    return pack_key(platform=lit(platform), user=user_id)
