"""The keyed trades table as a write log resolved on read (last write wins).

Parquet has no in-place update, so every write is kept in a log with the
columns that order writes (batch_id, partition, offset, pos) and the table is
the winning write per key. Resolution is a per-key top-1: Spark plans
``row_number() == 1`` with a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewire.schemas import TRADES_TABLE_COLUMNS, WRITE_ORDER_COLUMNS

TABLE_KEY = ["symbol", "trade_timestamp"]
SOURCE_KEY = ["partition", "offset", "pos"]
RUN = 32  # neighbouring records that one task gets together; few, so that tasks get equal shares


def resolve_writes(writes: DataFrame, key: list[str] = TABLE_KEY,
                   order: list[str] = WRITE_ORDER_COLUMNS, keep_order: bool = False) -> DataFrame:
    """One row per ``key``: the write greatest in ``order`` wins, all its columns kept.

    Identical repeated writes are harmless: whichever copy wins, the row is the
    same. Resolving a resolved table again changes nothing.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    won = writes.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
    if keep_order:
        return won
    return won.select(*TRADES_TABLE_COLUMNS)


def merge_writes(table: DataFrame, new_writes: DataFrame) -> DataFrame:
    """Merge new writes into a resolved table that kept its ordering columns.

    Keys not yet present are inserted; a present row is replaced when a new
    write of its key wins. Equal to resolving all writes at once, and merging
    the same writes twice changes nothing.
    """
    cols = TRADES_TABLE_COLUMNS + [c for c in WRITE_ORDER_COLUMNS if c not in TRADES_TABLE_COLUMNS]
    return resolve_writes(table.select(*cols).unionByName(new_writes.select(*cols)),
                          keep_order=True)


def latest_by_source(writes: DataFrame) -> DataFrame:
    """The write of the greatest batch for each source trade (partition, offset, pos), all its columns kept.

    Each run of neighbouring records goes to one task. A topic is written in order of time, so
    a later aggregation by symbol and time finds most rows of a group together and
    shuffles few partial results. In any other order it shuffles no more than usual.
    """
    runs = writes.withColumn("_run", F.floor(F.col("offset") / RUN)).repartition("partition", "_run")
    return resolve_writes(runs, key=["_run", *SOURCE_KEY], order=["batch_id"], keep_order=True).drop("_run")


def resolve_by_source(writes: DataFrame, columns: list[str] = TRADES_TABLE_COLUMNS) -> DataFrame:
    """Key widened to the source trade (partition, offset, pos): colliding trades
    all stay, only retried writes of one trade collapse (greatest batch wins).
    Returns ``columns`` and the key."""
    return latest_by_source(writes).select(*columns, *SOURCE_KEY)


def key_collisions(writes: DataFrame) -> DataFrame:
    """Keys written by two or more distinct source trades, with the number of
    trades, how many the key discards and the uuid of the surviving row."""
    counts = (writes.groupBy(*TABLE_KEY)
              .agg(F.count_distinct(*SOURCE_KEY).alias("writes"))
              .where(F.col("writes") >= 2))
    touched = writes.join(counts.select(*TABLE_KEY), TABLE_KEY, "left_semi")
    kept = resolve_writes(touched).select(*TABLE_KEY, F.col("uuid").alias("kept_uuid"))
    return (counts.join(kept, TABLE_KEY)
            .select(*TABLE_KEY, "writes", (F.col("writes") - 1).alias("lost"), "kept_uuid"))
