"""Streaming jobs over landed feed frames: validated ingest and publishing to
the trades topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradewire.operators.trades import flatten_envelopes
from tradewire.schemas import FEED_FRAME, TOPIC_RECORD
from tradewire.sources import frames
from tradewire.sources.avro import encode_payloads
from tradewire.sources.publish import assign_partitions, topic_ends, with_offsets, write_topic_files
from tradewire.sources.versioned import read_batch, read_batches, read_if_written, write_batch
from tradewire.streaming.trade_jobs import Trigger

FRAME_TRADE = T.StructType([
    T.StructField("frame_id", T.LongType(), True),
    T.StructField("pos", T.IntegerType(), True),
    T.StructField("type", T.StringType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("price", T.DoubleType(), True),
    T.StructField("volume", T.DoubleType(), True),
    T.StructField("trade_timestamp", T.TimestampType(), True),
    T.StructField("trade_conditions", T.StringType(), True),
])
REJECT = T.StructType([
    T.StructField("frame_id", T.LongType(), True),
    T.StructField("reason", T.StringType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("body", T.StringType(), True),
])


def read_frames_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed frames (frame_id, received_at, body) from Parquet files."""
    reader = spark.readStream.schema(FEED_FRAME)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*FEED_FRAME.fieldNames())


def ingest_frames(landed: DataFrame, trades: str, rejects: str, checkpoint: str,
                  trigger: Trigger = Trigger()) -> StreamingQuery:
    """Validate each batch of frames, quarantine rejected frames whole with their
    reason, and write one row per trade of the accepted frames."""
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = frames.check_frames(batch).persist()
        accepted = checked.where(F.col("reason").isNull())
        rows = (flatten_envelopes(accepted, keep=["frame_id", "type"])
                .dropDuplicates(["frame_id", "pos"])
                .select(*FRAME_TRADE.fieldNames()))
        write_batch(rows, trades, batch_id)
        write_batch(checked.where(F.col("reason").isNotNull())
                    .select(*REJECT.fieldNames()).dropDuplicates(["frame_id"]), rejects, batch_id)
        checked.unpersist()

    writer = landed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return trigger.apply(writer).start()


def read_frame_trades(spark: SparkSession, trades: str) -> DataFrame:
    """Ingested trades, one per (frame_id, pos): a frame landed again in a later
    batch counts once."""
    return read_batches(spark, trades, FRAME_TRADE).drop("batch_id").distinct()


def read_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    return read_batches(spark, rejects, REJECT).dropDuplicates(["frame_id"]).drop("batch_id")


def frames_to_records(accepted: DataFrame, partitions: list[int], ends: DataFrame | None) -> DataFrame:
    """Encode accepted envelopes (frame_id, data, type) as topic records: the
    value is the binary Avro datum, the key null, the partition chosen by a hash
    of frame_id among ``partitions``, and offsets continue each partition's end
    in frame_id order."""
    placed = with_offsets(assign_partitions(accepted, partitions, F.col("frame_id")), ends, ["frame_id"])
    # Encoded last: the numbering reads its input more than once.
    return encode_payloads(placed, keep=["frame_id", "partition", "offset"]).select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("trades").alias("topic"),
        "partition", "offset", F.current_timestamp().alias("timestamp"), "frame_id")


def publish_frames(landed: DataFrame, topic: str, partitions: list[int],
                   existing: DataFrame | None = None, rejects: str | None = None,
                   max_records_per_file: int | None = None) -> None:
    """Validate landed frames once, append each accepted frame_id once to the
    file topic ``topic`` (after the existing topic's ends, with its frame_id
    beside the record columns) and write rejected frames with their reason to
    ``rejects`` when given. Frames that an earlier run published there are left out."""
    checked = frames.check_frames(landed).persist()
    try:
        if rejects:
            frames.rejects_of(checked).write.mode("overwrite").parquet(rejects)
        published = read_if_written(landed.sparkSession, topic, topic, _PUBLISHED)
        accepted = (frames.accepted_of(checked).select("frame_id", "data", "type")
                    .join(published.select("frame_id"), "frame_id", "left_anti"))
        log = published.select("partition", "offset")
        if existing is not None:
            log = log.unionByName(existing.select("partition", "offset"))
        write_topic_files(frames_to_records(accepted, partitions, topic_ends(log)), topic, max_records_per_file)
    finally:
        checked.unpersist()


def publish_frames_stream(landed: DataFrame, topic: str, rejects: str, checkpoint: str,
                          partitions: list[int], trigger: Trigger = Trigger()) -> StreamingQuery:
    """Streaming publisher: every frame_id is published once, however late it
    lands or lands again; rejected frames are quarantined with their reason;
    offsets continue each partition's end across batches.

    The frame_ids seen so far are kept by landing day. A frame that lands again
    has the same ``received_at``, so a batch is compared with its own days only.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = f"{topic}/_frames"
        checked = frames.check_frames(_first_landings(batch, seen, batch_id)).persist()
        write_batch(checked.where(F.col("reason").isNotNull()).select(*REJECT.fieldNames()),
                    rejects, batch_id)
        accepted = frames.accepted_of(checked).select("frame_id", "data", "type")
        ends = read_batch(spark, f"{topic}/_ends", _ENDS, batch_id - 1)
        write_batch(frames_to_records(accepted, partitions, ends).drop("frame_id"), topic, batch_id)
        written = read_batch(spark, topic, TOPIC_RECORD, batch_id)
        write_batch(ends.unionByName(topic_ends(written)).groupBy("partition")
                    .agg(F.max("_end").alias("_end")), f"{topic}/_ends", batch_id)
        (checked.select("frame_id", _landing_day().alias("day"), F.lit(batch_id).cast("long").alias("batch_id"))
         .repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(seen))
        checked.unpersist()

    writer = landed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return trigger.apply(writer).start()


_ENDS = T.StructType([T.StructField("partition", T.IntegerType(), True),
                      T.StructField("_end", T.LongType(), True)])
_PUBLISHED = T.StructType([*TOPIC_RECORD.fields, T.StructField("frame_id", T.LongType(), True)])
_SEEN = T.StructType([T.StructField(c, T.LongType(), True) for c in ("frame_id", "day", "batch_id")])


def _landing_day() -> Column:
    """Days from the epoch to ``received_at``, in any session time zone."""
    return F.floor(F.unix_seconds("received_at") / 86400)


def _first_landings(batch: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """The frames of ``batch`` that no earlier batch had, each once."""
    days = [str(r.day) for r in batch.select(_landing_day().alias("day")).distinct().collect()]
    earlier = read_if_written(batch.sparkSession, seen, f"{seen}/day={{{','.join(days)}}}", _SEEN)
    earlier = earlier.where(F.col("batch_id") < batch_id)  # a retried batch may have left its own
    return batch.dropDuplicates(["frame_id"]).join(earlier.select("frame_id"), "frame_id", "left_anti")


def read_topic_batches(spark: SparkSession, topic: str) -> DataFrame:
    """Records published by ``publish_frames_stream``."""
    return read_batches(spark, topic, TOPIC_RECORD).drop("batch_id")
