"""Jobs that run the whole market flow, or several writers on one trades table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.plans.serving import DEFAULT_MERGE_CUT
from tradewire.plans.streams import DRAIN, run_to_end
from tradewire.session import scratch_path
from tradewire.sources import shared_table
from tradewire.sources.tables import read_table, stream_path
from tradewire.sources.topics import read_file_topic_stream
from tradewire.sources.versioned import read_if_written
from tradewire.streaming import frame_jobs, trade_jobs

EARLIER_RUN = "earlier run"
BATCHES_A_PIECE = 720  # an hour of 5-second batches


def _earlier_writes(spark: SparkSession, root: str) -> DataFrame:
    """The write log of an earlier run as writes to the shared table, in pieces of an hour."""
    piece = F.floor(F.col("batch_id") / BATCHES_A_PIECE)
    return read_table(spark, root, "trade_writes").withColumns({"sequence": F.col("batch_id"), "batch": piece})


def shared_trades_table(spark: SparkSession, root: str, home: str | None = None, load: str = "topic") -> DataFrame:
    """One trades table for all writers: an earlier run's writes, then the recreated trades topic as a stream.

    With the same ``home`` (by default a new folder) a rerun resumes and adds nothing; another
    ``load`` name loads the whole topic again, which changes stamps only. Returns the table.
    """
    home = home or scratch_path(spark, "shared-table")
    table = f"{home}/table"
    if shared_table.writer_generation(spark, table, EARLIER_RUN) and shared_table.read_writes(spark, table).isEmpty():
        shared_table.write_batches(_earlier_writes(spark, root), table, EARLIER_RUN)
    run_to_end(trade_jobs.load_shared_table(
        read_file_topic_stream(spark, stream_path(root, "trade_log")), table, load, f"{home}/{load}-quarantine", f"{home}/{load}-checkpoint", DRAIN))
    return shared_table.read_table(spark, table)


def compacted_trades_table(spark: SparkSession, root: str, cut: int = DEFAULT_MERGE_CUT) -> DataFrame:
    """Compact the stored writes before batch ``cut`` while the later ones arrive; returns the table."""
    table = scratch_path(spark, "compacted-table")
    writes = _earlier_writes(spark, root)
    generation = shared_table.writer_generation(spark, table, EARLIER_RUN)
    shared_table.write_batches(writes.where(F.col("batch_id") < cut), table, EARLIER_RUN, generation)
    later = writes.where(F.col("batch_id") >= cut).withColumn("batch", F.col("batch") + 1_000_000)  # the cut may divide an hour
    with ThreadPoolExecutor(1) as pool:
        arriving = pool.submit(shared_table.write_batches, later, table, EARLIER_RUN, generation)
        shared_table.compact(spark, table)
        arriving.result()
    return shared_table.read_table(spark, table)


def market_feed_job(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Publish landed frames into the live trades topic, then fill the trades table and the average history from it.

    ``home`` (by default a new folder) keeps the topic, both tables and all progress. Records of the stored topic
    are taken over once, each accepted frame is published once, and rejected ones are set aside, so a
    rerun adds nothing. Returns per symbol its trades, its rows in the table and its newest average.
    """
    home = home or scratch_path(spark, "market-feed")
    topic = f"{home}/topic"
    stored = read_table(spark, root, "trade_log")
    live = read_if_written(spark, topic, topic, stored.schema).select("partition", "offset")
    stored.join(live, ["partition", "offset"], "left_anti").select(*stored.columns).write.mode("append").parquet(topic)
    partitions = [r.partition for r in stored.select("partition").distinct().collect()]  # a row for each partition
    frame_jobs.publish_frames(read_table(spark, root, "feed_frames"), topic, partitions, rejects=f"{home}/rejects")
    trade_jobs.run_market_job(spark, read_file_topic_stream(spark, topic), f"{home}/table", f"{home}/quarantine", f"{home}/history",
                              f"{home}/checkpoints", DRAIN, DRAIN)
    rows = trade_jobs.read_trades_table(spark, f"{home}/table").groupBy("symbol").agg(F.count(F.lit(1)).alias("stored_trades"))
    newest = trade_jobs.latest_per_symbol(trade_jobs.read_average_history(spark, f"{home}/history"))
    return newest.join(rows, "symbol").select("symbol", "trades", "stored_trades", "price_volume_multiply")
