"""Stored sums of traded value per symbol, with the topic offsets that they cover.

The all-time average needs every trade of the topic once. With its sums kept, the next
run reads and decodes only the records that came since. Sums and offsets carry the same
version number, and the offsets are written last: a run that stops halfway leaves the
old version in force, and its repetition replaces what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewire.functions.columns import trade_notional
from tradewire.sources.topics import load_committed, replay
from tradewire.sources.trade_topic import trade_log_trades
from tradewire.sources.versioned import read_batch, write_batch

TOTALS = T.StructType([
    T.StructField("symbol", T.StringType(), True),
    T.StructField("notional", T.DoubleType(), True),
    T.StructField("trades", T.LongType(), True),
])


def update_totals(records: DataFrame, store: str) -> DataFrame:
    """Adds the trades of all records that ``store`` doesn't cover yet, and returns the new totals."""
    spark = records.sparkSession
    totals, offsets = f"{store}/totals", f"{store}/offsets"
    _, version = load_committed(spark, offsets)

    def add(fresh: DataFrame) -> None:
        known = read_batch(spark, totals, TOTALS, version)
        new = trade_log_trades(fresh).select("symbol", trade_notional(F.col("price"), F.col("volume")).alias("notional"),
                                             F.lit(1).cast("long").alias("trades"))
        summed = known.union(new).groupBy("symbol").agg(F.sum("notional").alias("notional"), F.sum("trades").alias("trades"))
        write_batch(summed, totals, version + 1)

    replay(spark, records, offsets, add)
    return read_batch(spark, totals, TOTALS, version + 1)
