"""Reading the stored tables a deployment keeps as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under folder ``root``.

    Parquet keeps the projection and filters of later operators at the scan
    (column pruning, pushed filters and row-group skipping).
    """
    return spark.read.parquet(table_path(root, name))


def stream_path(root: str, name: str) -> str:
    """The path from which a stream reads table ``name``, be it one file or a folder of files.

    It is a pattern that fits the table alone: Spark streams no plain path that names a file.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"
