"""The keyed trades table stored as Parquet, partitioned by trade date.

The stored table keeps, beside the served columns, the columns that order
writes (batch_id, partition, offset, pos), so later writes can be merged in
place: a merge reads only the dates the new writes touch (partition pruning),
resolves them together with the new writes (last write per key wins), and
overwrites just those date folders (dynamic partition overwrite). Merging the
same writes again rewrites the same rows. Time-slice reads prune to the dates
they ask for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.operators.upsert import merge_writes
from tradewire.schemas import TRADES_TABLE_COLUMNS, WRITE_ORDER_COLUMNS
from tradewire.session import checkpoint_root

DATE_COLUMN = "trade_date"
STORED_COLUMNS = TRADES_TABLE_COLUMNS + [c for c in WRITE_ORDER_COLUMNS if c not in TRADES_TABLE_COLUMNS]


def _dated(df: DataFrame) -> DataFrame:
    return df.select(*STORED_COLUMNS).withColumn(DATE_COLUMN, F.to_date("trade_timestamp"))


def _write(df: DataFrame, table: str, replace: str) -> None:
    """``replace``: "static" for the whole table, "dynamic" for the dates of ``df``.

    A date's rows meet in a few tasks, by date and symbol, so it gets few files."""
    (df.repartition(DATE_COLUMN, F.pmod(F.xxhash64("symbol"), F.lit(16)))
     .write.mode("overwrite").option("partitionOverwriteMode", replace)
     .partitionBy(DATE_COLUMN).parquet(table))


def read_stored(spark: SparkSession, table: str) -> DataFrame:
    """The stored rows with ordering columns and ``trade_date``."""
    return spark.read.parquet(table)


def create_table(resolved: DataFrame, table: str) -> None:
    """Write a resolved table (with its ordering columns), replacing any old one."""
    _write(_dated(resolved), table, "static")


def _touched(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The stored rows of the trade dates in ``new``.

    The few dates go to all tasks. A join that moved the stored rows by date would
    gather a whole date in one task.
    """
    return stored.join(F.broadcast(new.select(DATE_COLUMN).distinct()), DATE_COLUMN, "left_semi")


def merge_into_table(spark: SparkSession, table: str, new_writes: DataFrame) -> None:
    """Merge ``new_writes`` into the stored table in place.

    Only the trade dates present in the new writes are read and rewritten.
    The merged rows are checkpointed first, so the overwrite never reads the
    files it replaces.
    """
    checkpoint_root(spark)
    new = _dated(new_writes)
    current = _touched(spark.read.schema(new.schema).parquet(table), new)  # the table may be empty
    merged = merge_writes(current.drop(DATE_COLUMN), new.drop(DATE_COLUMN))
    _write(_dated(merged).checkpoint(eager=True), table, "dynamic")


def served(stored: DataFrame) -> DataFrame:
    """The served columns of stored rows."""
    return stored.select(*TRADES_TABLE_COLUMNS)
