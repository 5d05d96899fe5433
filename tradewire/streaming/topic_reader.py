"""A reader of a topic that starts at given offsets and resumes where it stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradewire.sources.topics import COMMITTED, read_from_offsets
from tradewire.sources.versioned import read_batch, write_batch
from tradewire.streaming.trade_jobs import Trigger


def starting_offsets(topic: DataFrame, store: str, committed: dict[int, int] | None = None,
                     reset: str = "earliest") -> dict[int, int]:
    """Each partition's first offset for the reader that keeps its offsets in ``store``.

    Fixed at the reader's first start: the ``committed`` offset, or else 0 under
    ``earliest`` and the partition's end under ``latest``. Later calls return the same.
    """
    if reset not in ("earliest", "latest"):
        raise ValueError("reset must be 'earliest' or 'latest'")
    spark = topic.sparkSession
    first = {r.partition: r.next_offset for r in read_batch(spark, store, COMMITTED, 0).collect()}
    if not first:
        # One row for each topic partition.
        ends = topic.groupBy("partition").agg((F.max("offset") + 1).alias("end")).collect()
        first = {r.partition: r.end if reset == "latest" else 0 for r in ends} | (committed or {})
        write_batch(spark.createDataFrame(sorted(first.items()), COMMITTED), store, 0)
    return first


def deliver_records(records: DataFrame, delivered: str, store: str, checkpoint: str, first: dict[int, int],
                    trigger: Trigger = Trigger()) -> StreamingQuery:
    """Store every record at or after its partition's ``first`` offset exactly once.

    After a batch is stored, each partition's next offset is committed to ``store``.
    The stream's own position is in ``checkpoint``, so a restarted reader goes on after its last whole batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(read_from_offsets(batch, first).select("partition", "offset", "timestamp", "value"), delivered, batch_id)
        read = spark.read.schema("partition int, offset long").parquet(f"{delivered}/batch_id={batch_id}")
        offsets = (read.select("partition", (F.col("offset") + 1).alias("next_offset"))
                   .unionByName(read_batch(spark, store, COMMITTED, batch_id))
                   .groupBy("partition").agg(F.max("next_offset").alias("next_offset")))
        write_batch(offsets, store, batch_id + 1)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return trigger.apply(writer).start()
