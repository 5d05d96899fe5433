"""Batch jobs over the trades topic (table ``trade_log``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.functions.columns import epoch_ms
from tradewire.functions.ids import log_position_key, time_uuid
from tradewire.operators import averages, symbols
from tradewire.operators.ordering import running_max_before
from tradewire.operators.upsert import resolve_writes
from tradewire.session import checkpoint_root, scratch_path
from tradewire.sources import shared_table, topics
from tradewire.sources.avro import reencode_payloads
from tradewire.sources.tables import read_table
from tradewire.sources.trade_topic import TRADE_COLUMNS, decode_trade_log, trade_log_trades
from tradewire.sources.trade_totals import update_totals

DEFAULT_SUBSCRIPTION = ["ORBIX:ZQNUSDT"]


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_log")


def _trades(spark: SparkSession, root: str) -> DataFrame:
    return trade_log_trades(_records(spark, root))


def decoded_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record decoded under the trade writer schema, with ``ok``."""
    return decode_trade_log(_records(spark, root))


def trades(spark: SparkSession, root: str) -> DataFrame:
    """One normalised row per trade of every decodable record."""
    return _trades(spark, root)


def avg_notional_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Mean price*volume per symbol over every trade in the topic."""
    return averages.avg_notional_by_symbol(_trades(spark, root))


def resumable_averages(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """All-time mean price*volume and trade count per symbol, from totals kept in ``store``.

    Only records that came since the last run with the same ``store`` are read;
    a new one (the default) covers the whole topic.
    """
    totals = update_totals(_records(spark, root), store or scratch_path(spark, "totals"))
    return totals.select("symbol", (F.col("notional") / F.col("trades")).alias("price_volume_multiply"), "trades")


def avg_notional_tumbling(spark: SparkSession, root: str) -> DataFrame:
    """Mean price*volume per symbol per fixed 15 s event-time window."""
    return averages.avg_notional_windows(_trades(spark, root), "15 seconds")


def avg_notional_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Mean price*volume per symbol per 15 s window starting every 5 s."""
    return averages.avg_notional_windows(_trades(spark, root), "15 seconds", "5 seconds")


def avg_notional_trailing(spark: SparkSession, root: str) -> DataFrame:
    """Per trade, its symbol's mean price*volume over the trailing 15 s.

    The decoded trades are read twice (for the means, then for the trades), so
    they are materialised once in the checkpoint folder instead of decoding the
    topic twice.
    """
    checkpoint_root(spark)
    trades_ = _trades(spark, root).select("partition", "offset", "pos", "symbol", "trade_timestamp",
                                          "price", "volume").checkpoint(eager=True)
    return averages.avg_notional_trailing(trades_, ["partition", "offset", "pos"])


def late_trades(spark: SparkSession, root: str, delay_ms: int = 15_000) -> DataFrame:
    """Trades more than ``delay_ms`` behind the greatest trade time seen before
    them in arrival order (log_timestamp, partition, offset, pos)."""
    checkpoint_root(spark)
    # Ordering by range samples its input first; stored rows are decoded only once.
    rows = _trades(spark, root).select("partition", "offset", "pos", "symbol",
                                       "trade_timestamp", "log_timestamp").checkpoint(eager=True)
    seen = running_max_before(rows, ["log_timestamp", "partition", "offset", "pos"],
                              "trade_timestamp", "max_seen")
    lateness = epoch_ms(F.col("max_seen")) - epoch_ms(F.col("trade_timestamp"))
    return (seen.where(F.col("trade_timestamp") < F.col("max_seen") - F.expr(f"INTERVAL {delay_ms} MILLISECONDS"))
            .select("partition", "offset", "pos", "symbol", "trade_timestamp", "max_seen",
                    lateness.alias("lateness_ms")))


def subscribed_trades(spark: SparkSession, root: str,
                      symbols_: list[str] | None = None) -> DataFrame:
    """Trades of the subscribed symbols (byte-exact match)."""
    wanted = DEFAULT_SUBSCRIPTION if symbols_ is None else symbols_
    return symbols.subscribe(_trades(spark, root), wanted).select(*TRADE_COLUMNS)


def trade_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """A version-1 id per trade from the record time and its log position."""
    rows = trade_log_trades(_records(spark, root), extra=["topic"])
    key = log_position_key(F.col("topic"), F.col("partition"), F.col("offset"), F.col("pos"))
    return rows.select("partition", "offset", "pos",
                       time_uuid(epoch_ms(F.col("log_timestamp")), key).alias("uuid"))


def avro_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Re-encode every decodable envelope and compare it with the original bytes."""
    return reencode_payloads(_records(spark, root), keep=["partition", "offset"])


def resume_read(spark: SparkSession, root: str, committed: dict[int, int] | None = None,
                reset: str = "earliest", store: str | None = None) -> DataFrame:
    """Records from each partition's committed offset (or per ``reset``).

    The records are stored first; then the next offset of every partition is
    recorded in the offsets ``store`` (by default a new one), where the next read
    resumes unless ``committed`` says otherwise.
    """
    read = scratch_path(spark, "trade-records")
    topics.replay(spark, _records(spark, root).select("partition", "offset", "timestamp", "value"),
                  store or scratch_path(spark, "trade-log-offsets"), lambda records: records.write.parquet(read),
                  reset, committed)
    return spark.read.parquet(read)


def partition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-partition record counts, offset ranges, gaps, times and nulls of the
    trades and counter topics."""
    return topics.partition_summary(_records(spark, root)).unionByName(
        topics.partition_summary(read_table(spark, root, "counter_log")))


def backfill_trades_table(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The keyed trades table rebuilt from the whole topic in one batch: last
    write per (symbol, trade_timestamp) by log position. The result
    replaces whatever ``table`` held (by default a new folder), so a rerun never
    adds to it, and the stored rows are returned."""
    rows = trade_log_trades(_records(spark, root), extra=["topic"])
    resolved = backfill_table(rows)
    table = table or scratch_path(spark, "trades")
    resolved.write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def backfill_table(rows: DataFrame) -> DataFrame:
    """Resolve flattened topic trades (with ``topic``) into the keyed table,
    stamping each row with the job's processing time and a version-1 id."""
    return resolve_writes(_stamped(rows, F.col("topic")), order=["sequence", "partition", "offset", "pos"])


def _stamped(rows: DataFrame, topic: Column) -> DataFrame:
    """Writes of flattened topic trades, ordered by record time (``sequence``) and place in the topic."""
    now = F.current_timestamp()
    key = log_position_key(topic, F.col("partition"), F.col("offset"), F.col("pos"))
    return rows.select(
        time_uuid(epoch_ms(now), key).alias("uuid"),
        "symbol", "trade_conditions", "price", "volume", "trade_timestamp",
        now.alias("ingest_timestamp"),
        F.unix_micros("log_timestamp").alias("sequence"), "partition", "offset", "pos")


def backfill_average_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The average history as the 5-second job would have written it while the topic
    was logged. It replaces what ``table`` held (by default a new folder)."""
    history = averages.average_history(_trades(spark, root))
    rows = history.select(time_uuid(epoch_ms(F.col("ingest_timestamp")), F.col("symbol")).alias("uuid"), "*")
    table = table or scratch_path(spark, "average-history")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(table)
    return spark.read.parquet(table)


def validated_avg_notional(spark: SparkSession, root: str) -> DataFrame:
    """Mean price*volume and trade count per listed symbol."""
    listed = symbols.keep_listed(_trades(spark, root), read_table(spark, root, "symbol_directory"))
    return averages.avg_notional_by_symbol(listed, with_count=True)


def trade_symbol_validation(spark: SparkSession, root: str, table: str | None = None,
                            quarantine: str | None = None) -> DataFrame:
    """Every trade flagged ``valid`` when its symbol is listed. Listed trades
    go to the keyed ``table`` that all writers share and unlisted ones are set aside in
    ``quarantine``, by default new folders. A rerun replaces its earlier writes. The topic is decoded once."""
    checked = scratch_path(spark, "checked-trades")
    symbols.mark_listed(_trades(spark, root), read_table(spark, root, "symbol_directory")).write.parquet(checked)
    marked = spark.read.parquet(checked)
    shared_table.write_batch(_stamped(marked.where("valid"), F.lit("trades")), table or scratch_path(spark, "trades"), "symbol validation", 0)
    marked.where("not valid").drop("valid").write.mode("overwrite").parquet(quarantine or scratch_path(spark, "unlisted-trades"))
    return marked.select("partition", "offset", "pos", "symbol", "valid")


def validated_subscription(spark: SparkSession, root: str) -> DataFrame:
    """Trades of the requested tickers that validate exactly against the directory."""
    wanted = symbols.subscription(read_table(spark, root, "ticker_requests"),
                                  read_table(spark, root, "symbol_directory"))
    return _trades(spark, root).join(wanted, "symbol", "left_semi").select(*TRADE_COLUMNS)


# Expected-result SQL (DuckDB dialect) for the jobs that need no payload decoding.

PARTITION_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset,
       max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM (SELECT topic, "partition", "offset", "timestamp", value FROM trade_log
      UNION ALL
      SELECT topic, "partition", "offset", "timestamp", value FROM counter_log)
GROUP BY topic, "partition"
"""

RESUME_READ_SQL = """
SELECT "partition", "offset", "timestamp", value FROM trade_log
"""


def ingest_latency(spark: SparkSession, root: str, delay_ms: int = 15_000) -> DataFrame:
    """Per symbol, how far record time trails trade time: trades, mean and
    greatest delay in milliseconds, an approximate 99th percentile, and the
    share of trades later than ``delay_ms`` (what a watermark of that delay
    would hold back or drop)."""
    delay = epoch_ms(F.col("log_timestamp")) - epoch_ms(F.col("trade_timestamp"))
    return (_trades(spark, root).withColumn("_d", delay).groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.avg("_d").alias("mean_delay_ms"),
                 F.max("_d").alias("max_delay_ms"),
                 F.percentile_approx("_d", 0.99).alias("p99_delay_ms"),
                 (F.count_if(F.col("_d") > delay_ms) / F.count(F.lit(1))).alias("share_over_delay")))
