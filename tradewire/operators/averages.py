"""Mean traded value: cumulative, fixed windows and trailing per trade."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewire.functions.columns import epoch_ms, trade_notional


def _notional() -> Column:
    return trade_notional(F.col("price"), F.col("volume"))


def avg_notional_by_symbol(trades: DataFrame, with_count: bool = False) -> DataFrame:
    """All-time mean of price*volume per symbol (sum divided by count).

    Not a volume-weighted price. Partial aggregation runs before the shuffle,
    so a symbol holding a large share of the trades costs one row per map task.
    """
    aggs = [F.avg(_notional()).alias("price_volume_multiply")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("trades"))
    return trades.groupBy("symbol").agg(*aggs)


def avg_notional_windows(trades: DataFrame, length: str = "15 seconds",
                         slide: str | None = None) -> DataFrame:
    """Mean price*volume per symbol per event-time window [start, start + length).

    Windows start at multiples of ``slide`` (tumbling when None) counted from the
    epoch. Works on batch and streaming input alike.
    """
    win = F.window("trade_timestamp", length, slide) if slide else F.window("trade_timestamp", length)
    return (trades.groupBy("symbol", win.alias("w"))
            .agg(F.avg(_notional()).alias("price_volume_multiply"),
                 F.count(F.lit(1)).alias("trades"))
            .select("symbol", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "price_volume_multiply", "trades"))


def average_history(trades: DataFrame, every: str = "5 seconds") -> DataFrame:
    """The all-time mean of price*volume of each symbol that had new trades, at every
    multiple of ``every`` (``ingest_timestamp``), by the time the trades were logged.

    Trades are summed by symbol and interval first, so the running totals pass
    over at most one row an interval, however many trades a symbol has.
    """
    sums = (trades.groupBy("symbol", F.window("log_timestamp", every).alias("w"))
            .agg(F.sum(_notional()).alias("_sum"), F.count(F.lit(1)).alias("_n"))
            .select("symbol", F.col("w.end").alias("ingest_timestamp"), "_sum", "_n"))
    so_far = Window.partitionBy("symbol").orderBy("ingest_timestamp").rowsBetween(Window.unboundedPreceding, 0)
    return sums.select("symbol", (F.sum("_sum").over(so_far) / F.sum("_n").over(so_far)).alias("price_volume_multiply"),
                       "ingest_timestamp")


def candles(writes: DataFrame, length: str = "1 minute") -> DataFrame:
    """Open, high, low and close price, volume and trade count per symbol and ``length``.

    ``writes`` holds each trade once. Trades at the same time count in the order they were written.
    """
    order = F.struct("trade_timestamp", "batch_id", "partition", "offset", "pos")
    return (writes.groupBy("symbol", F.window("trade_timestamp", length)["start"].alias("candle_start"))
            .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max_by("price", order).alias("close"), F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("trades")))


def avg_notional_trailing(trades: DataFrame, keys: list[str], span_ms: int = 15_000,
                          bucket_ms: int = 60_000) -> DataFrame:
    """For each trade, its symbol's mean price*volume over (t - span, t].

    All trades at the same instant are included, so the mean depends on symbol
    and time only. Trades are summed by both first; the window passes over those
    sums by symbol and bucket of ``bucket_ms`` (at least ``span_ms``), which hold at most
    one row a millisecond however many trades there are. A sum that frames of
    the next bucket include is copied there.
    """
    if bucket_ms < span_ms:
        raise ValueError("bucket_ms must be at least span_ms")
    moment = ["symbol", "trade_timestamp"]
    sums = (trades.select(*moment, _notional().alias("_x")).groupBy(*moment)
            .agg(F.sum("_x").alias("_sum"), F.count("_x").alias("_n"))
            .withColumn("_t", epoch_ms(F.col("trade_timestamp"))))
    bucket = F.col("_t") - F.pmod(F.col("_t"), F.lit(bucket_ms))
    buckets = (F.when(F.col("_t") + span_ms <= bucket + bucket_ms, F.array(bucket))
               .otherwise(F.array(bucket, bucket + bucket_ms)))
    frame = Window.partitionBy("symbol", "_bucket").orderBy("_t").rangeBetween(-(span_ms - 1), 0)
    means = (sums.withColumn("_bucket", F.explode(buckets))
             .withColumn("avg_notional_15s", F.try_divide(F.sum("_sum").over(frame), F.sum("_n").over(frame)))
             .where(F.col("_t") >= F.col("_bucket"))
             .select(*moment, "avg_notional_15s"))
    return trades.select(*keys, *moment).join(means, moment)
