"""Time-based (version 1) UUIDs computed as native column expressions.

The 60-bit timestamp is the clock in 100 ns units since 1582-10-15 (the
RFC 4122 epoch). The clock sequence and node come from the MD5 of a row key
(its log position, or its grouping key), so an id is stable when a batch is
retried with the same clock, and distinct for distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 100-nanosecond intervals from 1582-10-15 to 1970-01-01 (RFC 4122).
GREGORIAN_OFFSET_100NS = 122192928000000000


def time_uuid(clock_ms: Column, row_key: Column) -> Column:
    """Version-1 UUID text from a clock in epoch milliseconds and a row key."""
    h = F.lpad(F.lower(F.hex(clock_ms.cast("long") * 10000 + F.lit(GREGORIAN_OFFSET_100NS))), 15, "0")
    m = F.md5(F.encode(row_key, "UTF-8"))
    return F.concat_ws(
        "-",
        F.substring(h, 8, 8),
        F.substring(h, 4, 4),
        F.concat(F.lit("1"), F.substring(h, 1, 3)),
        F.concat(F.lit("8"), F.substring(m, 1, 3)),
        F.substring(m, 4, 12),
    )


def log_position_key(topic: Column, partition: Column, offset: Column, pos: Column) -> Column:
    """Row key of a trade: ``topic|partition|offset|pos`` in decimal."""
    return F.concat_ws("|", topic, partition.cast("string"), offset.cast("string"), pos.cast("string"))
