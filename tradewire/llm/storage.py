"""Stored intermediates and joins with small tables."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewire.session import scratch_path

BROADCAST_ROWS = 500_000
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables made in this run


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a table in the shared checkpoint folder, so
    that later steps neither repeat it nor depend on the executors that made it."""
    path = scratch_path(df.sparkSession, "llm")
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Removes tables that ``stored`` made in this run. Whatever was read from them must be stored by now."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` (narrow and already stored) marked for a broadcast join if it has at
    most ``limit`` rows; above that Spark joins by shuffling, splitting hot keys."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


_NO_ID = 2**63 - 1


def row_key() -> dict[str, Column]:
    """``_doc`` and ``_text``: what identifies a row of documents in joins.

    A null doc_id counts as the greatest number, and the hash of the text tells
    rows apart that share a doc_id. Rows that repeat wholly share their key.
    """
    return {"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)),
            "_text": F.xxhash64(F.coalesce(F.col("text"), F.lit("")))}


def doc_id() -> Column:
    """The doc_id behind ``_doc``."""
    return F.when(F.col("_doc") != _NO_ID, F.col("_doc"))
