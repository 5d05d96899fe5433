"""Counter messages: JSON integers on a partitioned topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewire.functions.columns import json_integer
from tradewire.operators.ordering import number_rows, previous_in_group


def decode_counters(records: DataFrame) -> DataFrame:
    """partition, offset, timestamp and ``value`` (NULL when set aside)."""
    return records.select("partition", "offset", "timestamp",
                          json_integer(F.col("value")).alias("value"))


def kept_counters(records: DataFrame) -> DataFrame:
    """Records whose value is a 64-bit JSON integer, decoded."""
    return decode_counters(records).where(F.col("value").isNotNull())


def counter_ascent(records: DataFrame) -> DataFrame:
    """Per partition: kept and set-aside counts, first and last kept value,
    repeats and descents against the previous kept record in offset order.

    The comparison with the previous record runs over range chunks of
    (partition, offset), so a partition holding most of the log is still split
    across many tasks.
    """
    decoded = decode_counters(records)
    counts = decoded.groupBy("partition").agg(
        F.count(F.col("value")).alias("kept"),
        F.count_if(F.col("value").isNull()).alias("set_aside"),
        F.min_by("value", F.when(F.col("value").isNotNull(), F.col("offset"))).alias("first_value"),
        F.max_by("value", F.when(F.col("value").isNotNull(), F.col("offset"))).alias("last_value"),
    )
    kept = decoded.where(F.col("value").isNotNull())
    steps = previous_in_group(kept, "partition", ["partition", "offset"], "value", "_prev")
    moves = steps.groupBy("partition").agg(
        F.count_if(F.col("value") == F.col("_prev")).alias("repeats"),
        F.count_if(F.col("value") < F.col("_prev")).alias("descents"),
    )
    return (counts.join(moves, "partition", "left")
            .select("partition", "kept", "set_aside", "first_value", "last_value",
                    F.coalesce("repeats", F.lit(0)).alias("repeats"),
                    F.coalesce("descents", F.lit(0)).alias("descents"))
            .withColumn("ascending", F.col("descents") == 0))


def sort_counters(records: DataFrame) -> DataFrame:
    """Every kept value in ascending numeric order, ties in arrival order
    (timestamp, partition, offset), numbered 0..n-1 as ``position``."""
    kept = kept_counters(records)
    ranked = number_rows(kept, ["value", "timestamp", "partition", "offset"], "position")
    return ranked.select("position", "value", "partition", "offset")
