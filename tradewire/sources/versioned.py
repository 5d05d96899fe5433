"""Batch-versioned Parquet tables (one folder per batch id, replaced on retry).

Each micro-batch writes into its own ``batch_id=<n>`` folder with overwrite,
so Spark's at-least-once retry of a batch replaces that batch's rows instead of
adding them again. Readers see the folders as one table partitioned by
``batch_id``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Replace batch ``batch_id`` of ``table`` with ``df``."""
    df.write.mode("overwrite").parquet(batch_folder(table, batch_id))


def read_if_written(spark: SparkSession, table: str, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet rows under ``path`` (a folder or pattern within ``table``), none if there is no such path.

    Of a missing path the plan says that it has no rows, so that joins with it move nothing."""
    try:
        return spark.read.schema(schema).option("basePath", table).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).where(F.lit(False))


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows of ``table`` with their ``batch_id`` (empty when nothing was written yet)."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType(), True)])
    return read_if_written(spark, table, f"{table.rstrip('/')}/batch_id=*", full)


def read_batch(spark: SparkSession, table: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The rows of one batch, without listing the others (empty when it was not written)."""
    folder = batch_folder(table, batch_id)
    return read_if_written(spark, folder, folder, schema)
