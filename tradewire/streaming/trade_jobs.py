"""Streaming jobs over the trades topic.

Stamps (ingest time and the version-1 ids derived from it) are computed in the
streaming plan, where ``current_timestamp()`` is the micro-batch time recorded
in the checkpoint, so a retried batch gets the same stamps and ids.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradewire.functions.columns import epoch_ms, trade_notional
from tradewire.functions.ids import log_position_key, time_uuid
from tradewire.operators.averages import avg_notional_windows
from tradewire.operators.trades import flatten_envelopes
from tradewire.operators.upsert import resolve_writes
from tradewire.schemas import AVERAGE_HISTORY, TOPIC_RECORD, TRADE_WRITE
from tradewire.sources import shared_table
from tradewire.sources.avro import decode_payloads
from tradewire.sources.versioned import read_batches, write_batch

RECORD_KEEP = ["topic", "partition", "offset", "timestamp", "value"]


@dataclass(frozen=True)
class Trigger:
    """When micro-batches run: every ``interval`` ("5 seconds"), or until the
    source is drained (``available_now``), as bounded runs and backfills do."""

    interval: str | None = None
    available_now: bool = False

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer


def decoded_stream(records: DataFrame) -> DataFrame:
    """Topic records decoded and stamped with the batch time."""
    decoded = decode_payloads(records, keep=RECORD_KEEP)
    return decoded.withColumn("ingest_timestamp", F.current_timestamp())


def stamped_trades(decoded: DataFrame) -> DataFrame:
    """Flattened trades of decodable records with ``uuid`` and ``ingest_timestamp``."""
    flat = flatten_envelopes(decoded.where("ok"),
                             keep=["topic", "partition", "offset", "timestamp", "ingest_timestamp"])
    key = log_position_key(F.col("topic"), F.col("partition"), F.col("offset"), F.col("pos"))
    return flat.withColumn("uuid", time_uuid(epoch_ms(F.col("ingest_timestamp")), key))


def land_topic(records: DataFrame, folder: str, checkpoint: str,
               trigger: Trigger = Trigger(available_now=True)) -> StreamingQuery:
    """Land every record unchanged (null and undecodable values included).

    The file sink commits each batch's files in its own log, so every record
    appears exactly once however the stream is stopped and restarted.
    """
    writer = (records.select("partition", "offset", "timestamp", "value").writeStream
              .format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return trigger.apply(writer).start(folder)


def land_shares(shares: dict[int, DataFrame], folder: str, checkpoint: str,
                trigger: Trigger = Trigger(available_now=True)) -> None:
    """Land the shares of one topic at the same time, each as ``land_topic`` does, with its own
    folder and checkpoint. Ends when all have ended; if one fails, the others are stopped."""
    queries = []
    try:
        for share, records in shares.items():
            queries.append(land_topic(records, f"{folder}/share={share}", f"{checkpoint}/share={share}", trigger))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def read_landed_shares(spark: SparkSession, folder: str, shares: Iterable[int]) -> DataFrame:
    """The records of ``shares``. Each folder is read by itself, so that its sink's log tells which files count."""
    landed = T.StructType([TOPIC_RECORD[c] for c in ("partition", "offset", "timestamp", "value")])
    tables = [spark.read.schema(landed).parquet(f"{folder}/share={share}") for share in shares]
    return reduce(DataFrame.unionByName, tables) if tables else spark.createDataFrame([], landed)


def load_trades_table(records: DataFrame, table: str, quarantine: str, checkpoint: str,
                      trigger: Trigger = Trigger()) -> StreamingQuery:
    """Keep the keyed trades table: each batch's trades go to the table's write
    log (one folder per batch, replaced on retry) and undecodable records to
    ``quarantine``. Read the table with ``read_trades_table``."""
    decoded = decoded_stream(records)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        writes = stamped_trades(batch).select(
            "uuid", "symbol", "trade_conditions", "price", "volume", "trade_timestamp",
            "ingest_timestamp", "partition", "offset", "pos")
        write_batch(writes, f"{table}/writes", batch_id)
        write_batch(batch.where("not ok").select("partition", "offset", "timestamp", "value"),
                    quarantine, batch_id)
        batch.unpersist()

    writer = decoded.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return trigger.apply(writer).start()


def read_trade_writes(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, f"{table}/writes",
                        T.StructType([f for f in TRADE_WRITE.fields if f.name != "batch_id"]))


def read_trades_table(spark: SparkSession, table: str) -> DataFrame:
    """The keyed table: last write per (symbol, trade_timestamp) by
    (batch_id, partition, offset, pos)."""
    return resolve_writes(read_trade_writes(spark, table))


def load_shared_table(records: DataFrame, table: str, writer: str, quarantine: str, checkpoint: str,
                      trigger: Trigger = Trigger()) -> StreamingQuery:
    """Load the trades topic into the table that all writers share (``sources.shared_table``).

    The trade with the greatest (record time, partition, offset, pos) wins among those of the topic,
    and all of them over the writes of earlier writers. A stream that resumes from its checkpoint keeps
    its ``writer`` name; a topic that is loaded anew gets another one.
    """
    generation = shared_table.writer_generation(records.sparkSession, table, writer)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        writes = stamped_trades(batch).withColumn("sequence", F.unix_micros("timestamp"))
        shared_table.write_batch(writes, table, writer, batch_id, generation)
        write_batch(batch.where("not ok").select("partition", "offset", "timestamp", "value"), quarantine, batch_id)
        batch.unpersist()

    stream = decoded_stream(records).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return trigger.apply(stream).start()


def running_averages(records: DataFrame, watermark: str = "15 seconds") -> DataFrame:
    """Update stream of all-time mean price*volume for the symbols each batch touched.

    The watermark is declared for parity with the windowed job; with no event
    time in the grouping key it drops no row and expires no state.
    """
    trades = stamped_trades(decoded_stream(records))
    totals = (trades.withWatermark("trade_timestamp", watermark).groupBy("symbol")
              .agg(F.sum(trade_notional(F.col("price"), F.col("volume"))).alias("_sum"),
                   F.count(F.lit(1)).alias("trades")))
    return totals.select("symbol", (F.col("_sum") / F.col("trades")).alias("price_volume_multiply"),
                         "trades", F.current_timestamp().alias("ingest_timestamp"))


def history_rows(updates: DataFrame, key: list[Column]) -> DataFrame:
    """History rows: a version-1 id from the emission time and the grouping key."""
    return updates.withColumn(
        "uuid", time_uuid(epoch_ms(F.col("ingest_timestamp")), F.concat_ws("|", *key)))


def append_running_average_history(records: DataFrame, history: str, checkpoint: str,
                                   trigger: Trigger = Trigger(interval="5 seconds")) -> StreamingQuery:
    """Every trigger, append one row per updated symbol with its all-time mean."""
    updates = running_averages(records)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = history_rows(batch, [F.col("symbol")]).select(
            "uuid", "symbol", "price_volume_multiply", "ingest_timestamp", "trades")
        write_batch(rows, history, batch_id)

    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return trigger.apply(writer).start()


HISTORY_WITH_COUNT = T.StructType(AVERAGE_HISTORY.fields + [T.StructField("trades", T.LongType(), True)])

WINDOW_HISTORY = T.StructType([
    T.StructField("uuid", T.StringType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("window_start", T.TimestampType(), True),
    T.StructField("window_end", T.TimestampType(), True),
    T.StructField("price_volume_multiply", T.DoubleType(), True),
    T.StructField("trades", T.LongType(), True),
    T.StructField("ingest_timestamp", T.TimestampType(), True),
])


def read_average_history(spark: SparkSession, history: str) -> DataFrame:
    return read_batches(spark, history, HISTORY_WITH_COUNT)


def read_window_history(spark: SparkSession, history: str) -> DataFrame:
    return read_batches(spark, history, WINDOW_HISTORY)


def latest_per_symbol(history: DataFrame) -> DataFrame:
    """Each symbol's newest history row (greatest batch)."""
    newest = history.groupBy("symbol").agg(F.max("batch_id").alias("batch_id"))
    return history.join(newest, ["symbol", "batch_id"], "left_semi")


def window_averages(records: DataFrame, length: str = "15 seconds", slide: str | None = None,
                    watermark: str = "15 seconds") -> DataFrame:
    """Streaming mean price*volume per symbol per event-time window, after a
    watermark: rows later than the watermark are dropped and closed windows'
    state is released."""
    trades = stamped_trades(decoded_stream(records)).withWatermark("trade_timestamp", watermark)
    return (avg_notional_windows(trades, length, slide)
            .withColumn("ingest_timestamp", F.current_timestamp()))


def append_window_history(records: DataFrame, history: str, checkpoint: str,
                          length: str = "15 seconds", slide: str | None = None,
                          output_mode: str = "append",
                          trigger: Trigger = Trigger(interval="5 seconds")) -> StreamingQuery:
    """Append window averages to a history table: one row per symbol per closed
    window in append mode, or per changed window and trigger in update mode."""
    if output_mode not in ("append", "update"):
        raise ValueError("output_mode must be 'append' or 'update'")
    updates = window_averages(records, length, slide)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = history_rows(batch, [F.col("symbol"), F.col("window_start").cast("string")])
        write_batch(rows.select("uuid", "symbol", "window_start", "window_end",
                                "price_volume_multiply", "trades", "ingest_timestamp"),
                    history, batch_id)

    writer = (updates.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return trigger.apply(writer).start()


def run_market_job(spark: SparkSession, records: DataFrame, table: str, quarantine: str,
                   history: str, checkpoints: str, trigger: Trigger = Trigger(),
                   history_trigger: Trigger = Trigger(interval="5 seconds")) -> None:
    """One trade stream feeding the keyed trades table and the running-average
    history, each with its own checkpoint. The job ends when either query ends:
    the other is stopped, unless both are draining a bounded source."""
    spark.streams.resetTerminated()  # forget queries that ended before this job
    loads = load_trades_table(records, table, quarantine, f"{checkpoints}/trades", trigger)
    averages = append_running_average_history(records, history, f"{checkpoints}/averages",
                                              history_trigger)
    queries = [loads, averages]
    try:
        spark.streams.awaitAnyTermination()
    finally:
        spark.streams.resetTerminated()
        for query in queries:
            if query.isActive:
                if trigger.available_now and history_trigger.available_now:
                    query.awaitTermination()
                else:
                    query.stop()
    for query in queries:
        if query.exception():
            raise query.exception()


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as late over its recent
    batches (the progress Spark keeps for the query)."""
    return sum(int(op.get("numRowsDroppedByWatermark", 0))
               for progress in query.recentProgress
               for op in progress.get("stateOperators", []))
