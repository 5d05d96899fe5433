"""Reads the serving tables answer: slices, id lookups and newest-first lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewire.operators.upsert import TABLE_KEY, resolve_writes

# Canonical 8-4-4-4-12 hexadecimal form of a UUID, either letter case.
_UUID_TEXT = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def uuid_value(text: Column) -> Column:
    """Comparable form of a UUID text (lower-case); NULL when it is not a UUID.
    White space is not trimmed, so a padded id is not a UUID."""
    return F.when(text.rlike(_UUID_TEXT), F.lower(text))


def trades_time_slice(writes: DataFrame, symbol: str, start, end) -> DataFrame:
    """Resolved rows of one symbol with start <= trade_timestamp < end.

    The filter is on the key, so it is applied to the write log before
    resolution and reaches the Parquet scan.
    """
    sliced = writes.where((F.col("symbol") == F.lit(symbol))
                          & (F.col("trade_timestamp") >= F.lit(start).cast("timestamp"))
                          & (F.col("trade_timestamp") < F.lit(end).cast("timestamp")))
    return resolve_writes(sliced)


def trades_latest(writes: DataFrame, k: int = 10) -> DataFrame:
    """Each symbol's k newest resolved rows, rank 1 the newest.

    Only the k newest keys per symbol can appear, so those keys are found first
    (a per-symbol top-k with a partial limit before the shuffle), and only
    their writes are resolved.
    """
    newest = Window.partitionBy("symbol").orderBy(F.col("trade_timestamp").desc())
    keys = (writes.select(*TABLE_KEY).withColumn("_r", F.dense_rank().over(newest))
            .where(F.col("_r") <= k).select(*TABLE_KEY).distinct())
    resolved = resolve_writes(writes.join(keys, TABLE_KEY, "left_semi"))
    return (resolved.withColumn("rank", F.row_number().over(newest).cast("int"))
            .select("symbol", "rank", "uuid", "trade_timestamp", "price", "volume",
                    "trade_conditions"))


def trade_lookup(lookups: DataFrame, writes: DataFrame) -> DataFrame:
    """Answer each lookup with the resolved trade carrying that id, if any.

    Only writes whose id is asked for, and the other writes of their keys, are
    resolved, instead of the whole table.
    """
    asked = lookups.select("lookup_id", "uuid", uuid_value(F.col("uuid")).alias("_id"))
    ids = asked.where(F.col("_id").isNotNull()).select("_id").distinct()
    hits = (writes.withColumn("_id", F.lower("uuid")).join(ids, "_id", "left_semi"))
    keys = hits.select(*TABLE_KEY).distinct()
    resolved = (resolve_writes(writes.join(keys, TABLE_KEY, "left_semi"))
                .withColumn("_id", F.lower("uuid"))
                .join(ids, "_id", "left_semi")
                .select("_id", "symbol", "price", "volume", "trade_timestamp"))
    return (asked.join(resolved, "_id", "left")
            .select("lookup_id", "uuid", F.col("symbol").isNotNull().alias("found"),
                    "symbol", "price", "volume", "trade_timestamp"))


def average_lookup(lookups: DataFrame, history: DataFrame) -> DataFrame:
    """Answer each lookup with the history row carrying that id, if any."""
    asked = lookups.select("lookup_id", "uuid", uuid_value(F.col("uuid")).alias("_id"))
    ids = asked.where(F.col("_id").isNotNull()).select("_id").distinct()
    rows = (history.withColumn("_id", F.lower("uuid")).join(ids, "_id", "left_semi")
            .dropDuplicates(["_id"])
            .select("_id", "symbol", "price_volume_multiply", "ingest_timestamp"))
    return (asked.join(rows, "_id", "left")
            .select("lookup_id", "uuid", F.col("symbol").isNotNull().alias("found"),
                    "symbol", "price_volume_multiply", "ingest_timestamp"))


def averages_by_symbol(history: DataFrame, symbol: str) -> DataFrame:
    """One symbol's history rows, repeated rows once."""
    return (history.where(F.col("symbol") == F.lit(symbol))
            .dropDuplicates(["uuid"])
            .select("uuid", "symbol", "price_volume_multiply", "ingest_timestamp"))


def averages_latest(history: DataFrame, k: int = 10) -> DataFrame:
    """Each symbol's k newest history rows (ties by uuid), rank 1 the newest.

    Repeated rows share a dense rank, so the per-symbol limit runs before the
    shuffle and duplicates are dropped only among the survivors.
    """
    newest = Window.partitionBy("symbol").orderBy(F.col("ingest_timestamp").desc(), F.col("uuid"))
    return (history.withColumn("rank", F.dense_rank().over(newest).cast("int"))
            .where(F.col("rank") <= k)
            .dropDuplicates(["symbol", "rank"])
            .select("symbol", "rank", "uuid", "price_volume_multiply", "ingest_timestamp"))
