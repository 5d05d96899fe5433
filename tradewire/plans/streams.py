"""Streaming jobs run to completion over the stored tables.

Each function streams a table from its first record (Spark's file source over
the table's file or folder), drains it with an ``availableNow`` trigger into
fresh folders under the shared checkpoint root, and returns what the job's sink
holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradewire.functions.columns import json_integer
from tradewire.plans.frames import CHECKED_FRAMES_SQL
from tradewire.schemas import TOPIC_RECORD
from tradewire.session import scratch_path
from tradewire.sources.tables import read_table, stream_path
from tradewire.sources.topics import read_file_topic_stream
from tradewire.streaming import counter_jobs, frame_jobs, trade_jobs
from tradewire.streaming.end_topic import read_end_topic
from tradewire.streaming.topic_reader import deliver_records, starting_offsets
from tradewire.streaming.trade_jobs import Trigger

DRAIN = Trigger(available_now=True)
TABLE_COLUMNS = ["uuid", "symbol", "trade_conditions", "price", "volume", "trade_timestamp",
                 "ingest_timestamp"]


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a draining query and surface its failure."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _topic_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_file_topic_stream(spark, stream_path(root, table))


def trade_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Stream the trades topic into the keyed trades table; return the table."""
    run = scratch_path(spark, "trade-table-load")
    run_to_end(trade_jobs.load_trades_table(_topic_stream(spark, root, "trade_log"), f"{run}/table",
                                            f"{run}/quarantine", f"{run}/checkpoint", DRAIN))
    return trade_jobs.read_trades_table(spark, f"{run}/table")


def _average_history(spark: SparkSession, root: str) -> DataFrame:
    run = scratch_path(spark, "average-history")
    run_to_end(trade_jobs.append_running_average_history(
        _topic_stream(spark, root, "trade_log"), f"{run}/history", f"{run}/checkpoint", DRAIN))
    return trade_jobs.read_average_history(spark, f"{run}/history")


def running_average_history(spark: SparkSession, root: str) -> DataFrame:
    """Stream the trades topic into the average history; return each symbol's
    newest history row."""
    latest = trade_jobs.latest_per_symbol(_average_history(spark, root))
    return latest.select("uuid", "symbol", "price_volume_multiply", "ingest_timestamp")


def running_average_updates(spark: SparkSession, root: str) -> DataFrame:
    """Every row the running-average stream emitted: per batch, the all-time
    mean of each symbol the batch touched."""
    return _average_history(spark, root).select("batch_id", "uuid", "symbol", "price_volume_multiply",
                                                "trades", "ingest_timestamp")


def _window_history(spark: SparkSession, root: str, slide: str | None, mode: str) -> DataFrame:
    run = scratch_path(spark, "window-history")
    run_to_end(trade_jobs.append_window_history(
        _topic_stream(spark, root, "trade_log"), f"{run}/history", f"{run}/checkpoint",
        slide=slide, output_mode=mode, trigger=DRAIN))
    return trade_jobs.read_window_history(spark, f"{run}/history")


def window_averages_update(spark: SparkSession, root: str, slide: str | None = None) -> DataFrame:
    """Streaming 15 s window averages under a 15 s watermark in update mode;
    returns each window's latest emitted value."""
    history = _window_history(spark, root, slide, "update")
    newest = history.groupBy("symbol", "window_start").agg(F.max("batch_id").alias("batch_id"))
    return (history.join(newest, ["symbol", "window_start", "batch_id"], "left_semi")
            .select("symbol", "window_start", "window_end", "price_volume_multiply", "trades"))


def window_average_history(spark: SparkSession, root: str) -> DataFrame:
    """The 15 s average job: one history row per symbol per closed window."""
    return _window_history(spark, root, None, "append").select(
        "uuid", "symbol", "window_start", "window_end", "price_volume_multiply", "trades",
        "ingest_timestamp")


def market_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """One trade stream loading the trades table and the average history.
    Returns, per symbol, the rows stored in the table and its newest average."""
    run = scratch_path(spark, "market-job")
    trade_jobs.run_market_job(spark, _topic_stream(spark, root, "trade_log"), f"{run}/table",
                              f"{run}/quarantine", f"{run}/history", f"{run}/checkpoints",
                              DRAIN, DRAIN)
    stored = (trade_jobs.read_trades_table(spark, f"{run}/table")
              .groupBy("symbol").agg(F.count(F.lit(1)).alias("stored_trades")))
    latest = trade_jobs.latest_per_symbol(trade_jobs.read_average_history(spark, f"{run}/history"))
    return stored.join(latest.select("symbol", "price_volume_multiply"), "symbol", "full")


def _counter_partitions(spark: SparkSession, root: str) -> list[int]:
    """Partitions of the counter topic that hold records (one row each)."""
    return [r.partition for r in read_table(spark, root, "counter_log").select("partition").distinct().collect()]


def _relayed(spark: SparkSession, root: str, run: str) -> str:
    """Relay the whole counter topic; returns the folder of the end topic."""
    run_to_end(counter_jobs.relay_counters(
        _topic_stream(spark, root, "counter_log"), f"{run}/end", f"{run}/relay-state", f"{run}/relay-quarantine",
        f"{run}/relay-checkpoint", _counter_partitions(spark, root), DRAIN))
    counter_jobs.flush_relay(spark, f"{run}/end", f"{run}/relay-state")
    return f"{run}/end"


def trade_topic_replay(spark: SparkSession, root: str, committed: dict[int, int] | None = None,
                       reset: str = "earliest") -> DataFrame:
    """Stream the trades topic from ``committed`` offsets into stored records; return them."""
    run = scratch_path(spark, "topic-replay")
    first = starting_offsets(read_table(spark, root, "trade_log"), f"{run}/offsets", committed, reset)
    run_to_end(deliver_records(_topic_stream(spark, root, "trade_log"), f"{run}/records", f"{run}/offsets",
                               f"{run}/checkpoint", first, DRAIN))
    return spark.read.parquet(f"{run}/records").select("partition", "offset", "timestamp", "value")


def counter_relay(spark: SparkSession, root: str) -> DataFrame:
    """Relay the counter topic into a one-partition end topic; return it."""
    end = _relayed(spark, root, scratch_path(spark, "counter-relay"))
    return read_end_topic(spark, end).select("offset", "value", "src_partition", "src_offset")


def counter_archive(spark: SparkSession, root: str) -> DataFrame:
    """Drain the counter topic from its first record into archive files."""
    run = scratch_path(spark, "counter-archive")
    run_to_end(counter_jobs.archive_counters(_topic_stream(spark, root, "counter_log"), f"{run}/archive",
                                             f"{run}/quarantine", f"{run}/checkpoint", DRAIN))
    return counter_jobs.read_archive(spark, f"{run}/archive").select("partition", "offset", "timestamp", "value")


def counter_relay_archive(spark: SparkSession, root: str) -> DataFrame:
    """Relay into the end topic, then drain the end topic into archive files."""
    run = scratch_path(spark, "counter-relay-archive")
    end = _relayed(spark, root, run)
    run_to_end(counter_jobs.archive_counters(counter_jobs.read_end_topic_stream(spark, end), f"{run}/archive",
                                             f"{run}/archive-quarantine", f"{run}/archive-checkpoint", DRAIN))
    counter_jobs.archive_tail(spark, end, f"{run}/archive", f"{run}/archive-quarantine")
    return counter_jobs.read_archive(spark, f"{run}/archive", end).select(
        F.col("offset").alias("end_offset"), "value", "src_partition", "src_offset")


def counter_ordered_relay(spark: SparkSession, root: str, active: list[int] | None = None) -> DataFrame:
    """Relay counters in ascending value order across batches, flush, return the end
    topic. ``active`` partitions hold values back, by default all that have records."""
    active = _counter_partitions(spark, root) if active is None else active
    run = scratch_path(spark, "ordered-relay")
    run_to_end(counter_jobs.ordered_relay(_topic_stream(spark, root, "counter_log"), f"{run}/end",
                                          f"{run}/state", f"{run}/quarantine", f"{run}/checkpoint",
                                          active, DRAIN))
    counter_jobs.flush_relay(spark, f"{run}/end", f"{run}/state")
    return read_end_topic(spark, f"{run}/end").select(
        F.col("offset").alias("position"), json_integer(F.col("value")).alias("value"),
        F.col("src_partition").alias("partition"), F.col("src_offset").alias("offset"))


def frames_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed frames, quarantine bad frames, return the ingested trades."""
    run = scratch_path(spark, "frames-ingest")
    landed = frame_jobs.read_frames_stream(spark, stream_path(root, "feed_frames"))
    run_to_end(frame_jobs.ingest_frames(landed, f"{run}/trades", f"{run}/rejects",
                                        f"{run}/checkpoint", DRAIN))
    return frame_jobs.read_frame_trades(spark, f"{run}/trades")


def feed_to_trade_topic(spark: SparkSession, root: str) -> DataFrame:
    """Validate landed frames and append them, encoded, to a copy of the trades
    topic's partitions (continuing each partition's end); return the appended
    records."""
    run = scratch_path(spark, "feed-to-topic")
    existing = read_table(spark, root, "trade_log")
    # The topic's partition numbers: one row per partition.
    partitions = [r.partition for r in existing.select("partition").distinct().collect()]
    frame_jobs.publish_frames(read_table(spark, root, "feed_frames"), f"{run}/topic", partitions,
                              existing, rejects=f"{run}/rejects")
    return spark.read.parquet(f"{run}/topic").select("frame_id", "partition", "offset", "value")


def feed_to_trades_table(spark: SparkSession, root: str, partitions: int = 5) -> DataFrame:
    """Frames to the trades topic to the keyed trades table, as two streams."""
    run = scratch_path(spark, "feed-to-table")
    landed = frame_jobs.read_frames_stream(spark, stream_path(root, "feed_frames"))
    run_to_end(frame_jobs.publish_frames_stream(landed, f"{run}/topic", f"{run}/rejects",
                                                f"{run}/publish-checkpoint", list(range(partitions)),
                                                trigger=DRAIN))
    records = (spark.readStream.schema(TOPIC_RECORD).option("recursiveFileLookup", "true")
               .parquet(f"{run}/topic"))
    run_to_end(trade_jobs.load_trades_table(records, f"{run}/table", f"{run}/quarantine",
                                            f"{run}/load-checkpoint", DRAIN))
    return trade_jobs.read_trades_table(spark, f"{run}/table").select(*TABLE_COLUMNS)


# Expected-result SQL (DuckDB dialect) for the drained outputs that plain SQL can state.

_JSON_COUNTERS = """
    SELECT "partition", "offset", "timestamp", CAST(json(decode(value)) AS VARCHAR) AS js
    FROM counter_log WHERE value IS NOT NULL AND json_valid(decode(value))
"""

COUNTER_RELAY_SQL = f"""
SELECT row_number() OVER (ORDER BY "timestamp", "partition", "offset") - 1 AS "offset",
       encode(js) AS value, "partition" AS src_partition, "offset" AS src_offset
FROM ({_JSON_COUNTERS})
"""

_INTEGER_COUNTERS = """
    SELECT "partition", "offset", "timestamp",
           CASE WHEN regexp_full_match(decode(value), '[ \\t\\n\\r]*-?(0|[1-9][0-9]*)[ \\t\\n\\r]*')
                THEN TRY_CAST(trim(decode(value), ' \\t\\n\\r') AS BIGINT) END AS value
    FROM counter_log
"""

COUNTER_ARCHIVE_SQL = f"""
SELECT "partition", "offset", "timestamp", value FROM ({_INTEGER_COUNTERS}) WHERE value IS NOT NULL
"""

COUNTER_RELAY_ARCHIVE_SQL = f"""
WITH relayed AS (
    SELECT row_number() OVER (ORDER BY "timestamp", "partition", "offset") - 1 AS end_offset,
           js, "partition", "offset"
    FROM ({_JSON_COUNTERS}))
SELECT end_offset, CAST(js AS BIGINT) AS value, "partition" AS src_partition, "offset" AS src_offset
FROM relayed WHERE regexp_full_match(js, '-?(0|[1-9][0-9]*)') AND TRY_CAST(js AS BIGINT) IS NOT NULL
"""

FRAMES_STREAM_INGEST_SQL = f"""
WITH accepted AS (
    SELECT frame_id, json_extract_string(body, '$.type') AS type,
           CAST(json_extract(body, '$.data[*]') AS JSON[]) AS elems
    FROM ({CHECKED_FRAMES_SQL}) WHERE reason IS NULL),
flat AS (
    SELECT frame_id, type, unnest(elems) AS e, unnest(range(len(elems))) AS pos FROM accepted)
SELECT frame_id, CAST(pos AS INTEGER) AS pos, type, json_extract_string(e, '$.s') AS symbol,
       CAST(json_extract(e, '$.p') AS DOUBLE) AS price, CAST(json_extract(e, '$.v') AS DOUBLE) AS volume,
       make_timestamptz(CAST(json_extract(e, '$.t') AS BIGINT) * 1000) AS trade_timestamp,
       CASE WHEN json_type(e, '$.c') = 'ARRAY' THEN CAST(json(json_extract(e, '$.c')) AS VARCHAR) END
           AS trade_conditions
FROM flat
"""
