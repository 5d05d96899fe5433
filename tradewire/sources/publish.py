"""Appending to a topic kept as Parquet files.

Offsets continue each partition's end without gaps; rows are numbered within a
partition by a caller's order over range chunks (no single-task numbering).
Files hold at most ``max_records_per_file`` records, so a file-stream reader
with ``maxFilesPerTrigger`` caps micro-batches in records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewire.operators.ordering import computed_once, number_rows_within


def topic_ends(records: DataFrame) -> DataFrame:
    """partition and its next offset (greatest offset + 1) of an existing topic."""
    return records.groupBy("partition").agg((F.max("offset") + 1).alias("_end"))


def assign_partitions(rows: DataFrame, partitions: list[int], by: Column) -> DataFrame:
    """Spread rows over ``partitions`` by a hash of ``by`` (the client's choice
    of partition for unkeyed records)."""
    if not partitions:
        raise ValueError("the topic has no partitions to publish to")
    choices = F.array(*[F.lit(int(p)) for p in sorted(partitions)])
    return rows.withColumn("partition", F.element_at(choices, (F.pmod(F.xxhash64(by), F.lit(len(partitions))) + 1).cast("int")))


def with_offsets(rows: DataFrame, ends: DataFrame | None, order: list[Column | str]) -> DataFrame:
    """Give rows (with ``partition``) offsets continuing each partition's end,
    rising in ``order`` within a partition. ``ends`` has one row for each partition."""
    numbered = number_rows_within(rows, "partition", order, "_n")
    if ends is None:
        return numbered.withColumnRenamed("_n", "offset")
    return (numbered.join(F.broadcast(computed_once(ends)), "partition", "left")
            .withColumn("offset", F.coalesce(F.col("_end"), F.lit(0)) + F.col("_n"))
            .drop("_n", "_end"))


def write_topic_files(records: DataFrame, folder: str, max_records_per_file: int | None = None,
                      mode: str = "append") -> None:
    """Write topic records (Kafka record columns) as Parquet files."""
    writer = records.write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(folder)


def write_topic_shares(records: DataFrame, folder: str, share: Column, max_records_per_file: int) -> None:
    """Deal topic records into the folders ``share=<n>`` by ``share``, for readers that work side by side.

    Each share keeps the offset order of a partition.
    """
    (records.withColumn("share", share).repartition("share", "partition")
     .sortWithinPartitions("share", "partition", "offset")
     .write.option("maxRecordsPerFile", str(max_records_per_file)).partitionBy("share").parquet(folder))
