"""Streaming jobs over the counter topics: relay, archive and ordered relay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradewire.functions.columns import accept_repeated_fields, json_compact, json_integer
from tradewire.operators.ordering import previous_in_group
from tradewire.sources.versioned import read_batch, read_batches, write_batch
from tradewire.streaming.end_topic import END_RECORD, append_batch, last_batch, read_tail, write_tail
from tradewire.streaming.trade_jobs import Trigger

MERGED = ["key", "timestamp", "partition", "offset"]

ARCHIVE_RECORD = T.StructType([
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("value", T.LongType(), True),
    T.StructField("src_partition", T.IntegerType(), True),
    T.StructField("src_offset", T.LongType(), True),
])


class DescendingPartitionError(RuntimeError):
    """A source partition's values went down in offset order."""


# State of a relay, one version for each batch. ``key`` is what the end topic is ordered by.
_HELD = T.StructType([
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("key", T.LongType(), True),
])
_GREATEST = T.StructType([
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("key", T.LongType(), True),
])


def _merge_batch(records: DataFrame, batch_id: int, end_topic: str, state: str,
                 active: list[int] | None, with_equal: bool) -> None:
    """Append, in ``key`` order, the held and new records that no later one can precede.

    Those are the records below the frontier, the least over the active partitions
    of each one's greatest key so far (``with_equal``: also those at the frontier).
    The rest stay held. Nothing is released until every active partition has a record.
    """
    spark = records.sparkSession
    greatest = read_batch(spark, f"{state}/greatest", _GREATEST, batch_id - 1).unionByName(
        records.select("partition", "key")).groupBy("partition").agg(F.max("key").alias("key"))
    write_batch(greatest, f"{state}/greatest", batch_id)
    # One row for each topic partition.
    seen = {r.partition: r.key for r in read_batch(spark, f"{state}/greatest", _GREATEST, batch_id).collect()}
    wanted = set(seen if active is None else active)
    if wanted and wanted <= set(seen):
        frontier = F.lit(min(seen[p] for p in wanted))
        ready = F.col("key") <= frontier if with_equal else F.col("key") < frontier
    else:
        ready = F.lit(False)
    pending = read_batch(spark, f"{state}/held", _HELD, batch_id - 1).unionByName(records)
    write_batch(pending.where(~ready), f"{state}/held", batch_id)
    append_batch(pending.where(ready), end_topic, batch_id, MERGED)


def flush_relay(spark: SparkSession, end_topic: str, state: str) -> int:
    """Show every held record in order after a bounded run of a relay; returns
    the topic's next offset.

    The flushed records are provisional: a relay that runs on places them among the later
    ones. No offset of a released record ever changes.
    """
    return write_tail(read_batch(spark, f"{state}/held", _HELD, last_batch(spark, end_topic)), end_topic, MERGED)


def relay_counters(records: DataFrame, end_topic: str, state: str, quarantine: str, checkpoint: str,
                   active: list[int] | None = None, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Forward every JSON record to the one-partition end topic, without the white
    space around its tokens, in (timestamp, partition, offset) order.

    Records wait in ``state`` until each of the ``active`` partitions (by default
    those seen so far) has reached a later time; ``flush_relay`` releases the rest
    after a bounded run. A record older than what its partition sent in an
    earlier batch may come late. Values that are not JSON are set aside in ``quarantine``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = accept_repeated_fields(batch).withColumn("_json", json_compact(F.col("value").cast("string"))).persist()
        write_batch(batch.where(F.col("_json").isNull()).select("partition", "offset", "timestamp", "value"),
                    quarantine, batch_id)
        forwarded = batch.where(F.col("_json").isNotNull()).select(
            "partition", "offset", "timestamp", F.encode("_json", "UTF-8").alias("value"),
            F.unix_micros("timestamp").alias("key"))
        _merge_batch(forwarded, batch_id, end_topic, state, active, with_equal=False)
        batch.unpersist()

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return trigger.apply(writer).start()


def ordered_relay(records: DataFrame, end_topic: str, state: str, quarantine: str,
                  checkpoint: str, active: list[int] | None = None,
                  trigger: Trigger = Trigger()) -> StreamingQuery:
    """Relay counters into a one-partition end topic kept in ascending value
    order across batches. Fails if a source partition's values go down.

    Values wait in ``state`` until each of the ``active`` partitions (by default
    those seen so far) has reached them; ``flush_relay`` releases the rest after a
    bounded run. Values that are not JSON integers are set aside in ``quarantine``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = batch.select("partition", "offset", "timestamp",
                               json_integer(F.col("value")).alias("key"), "value").persist()
        write_batch(decoded.where(F.col("key").isNull()).select("partition", "offset", "timestamp", "value"),
                    quarantine, batch_id)
        kept = decoded.where(F.col("key").isNotNull()).withColumn(
            "value", F.encode(F.col("key").cast("string"), "UTF-8"))
        _require_ascent(kept, read_batch(batch.sparkSession, f"{state}/greatest", _GREATEST, batch_id - 1))
        _merge_batch(kept, batch_id, end_topic, state, active, with_equal=True)
        decoded.unpersist()

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return trigger.apply(writer).start()


def _require_ascent(kept: DataFrame, greatest: DataFrame) -> None:
    """Fail if a partition's keys go down, from its greatest earlier one on."""
    carried = greatest.select("partition", F.lit(-1).cast("long").alias("offset"), "key")
    steps = previous_in_group(kept.select("partition", "offset", "key").unionByName(carried), "partition",
                              ["partition", "offset"], "key", "_before")
    if not steps.where(F.col("key") < F.col("_before")).isEmpty():
        raise DescendingPartitionError("a source partition's values decrease in offset order")


def _archived(records: DataFrame) -> DataFrame:
    """Archive rows of topic records; ``value`` is NULL where it is no JSON integer."""
    src = [F.col(c) if c in records.columns else F.lit(None).cast(ARCHIVE_RECORD[c].dataType).alias(c) for c in ("src_partition", "src_offset")]
    return records.select("partition", "offset", "timestamp", json_integer(F.col("value")).alias("value"), *src, F.col("value").alias("_raw"))


def _store_archived(records: DataFrame, archive: str, quarantine: str, batch_id: int) -> None:
    decoded = _archived(records).persist()
    write_batch(decoded.where(F.col("value").isNotNull()).drop("_raw"), archive, batch_id)
    write_batch(decoded.where(F.col("value").isNull()).select("partition", "offset", "timestamp", F.col("_raw").alias("value")),
                quarantine, batch_id)
    decoded.unpersist()


def archive_counters(records: DataFrame, archive: str, quarantine: str, checkpoint: str,
                     trigger: Trigger = Trigger()) -> StreamingQuery:
    """Drain a counter topic into archive files, decoding JSON integers; other
    values are set aside in ``quarantine``. Source columns ``src_partition`` and
    ``src_offset`` are carried when the topic has them (an end topic)."""
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: _store_archived(batch, archive, quarantine, batch_id))
    return trigger.apply(writer).start()


def archive_tail(spark: SparkSession, end_topic: str, archive: str, quarantine: str) -> None:
    """Archive what an end topic holds behind its final records, beside the drained ones, until its next batch."""
    _store_archived(read_tail(spark, end_topic), f"{archive}/_tail", f"{quarantine}/_tail", last_batch(spark, end_topic) + 1)


def read_archive(spark: SparkSession, archive: str, end_topic: str | None = None) -> DataFrame:
    """Archived records, one per source position (a re-read record counts once).

    With the ``end_topic`` that was archived, its archived tail follows if no batch came since.
    """
    final = read_batches(spark, archive, ARCHIVE_RECORD).dropDuplicates(["partition", "offset"]).drop("batch_id")
    if end_topic is None:
        return final
    return final.unionByName(read_batch(spark, f"{archive}/_tail", ARCHIVE_RECORD, last_batch(spark, end_topic) + 1))


def read_end_topic_stream(spark: SparkSession, end_topic: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the final records of an end topic written by a relay, from the first one."""
    reader = spark.readStream.schema(END_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(end_topic)
