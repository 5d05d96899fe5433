"""Averages from stored totals, taken up again where the last run ended."""

import pytest
from pyspark.sql import functions as F

from tradewire.plans import trade_log
from tradewire.session import scratch_path
from tradewire.sources import trade_totals


def averages(df):
    return {r.symbol: r.price_volume_multiply for r in df.collect()}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_later_runs_read_new_records_only(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    expected = averages(trade_log.avg_notional_by_symbol(spark, root))
    store = scratch_path(spark, "totals")
    records = spark.read.parquet(f"{root}/trade_log.parquet")
    trade_totals.update_totals(records.where("offset < 40"), store)
    # The values already counted are taken away, so a second reading of them would lose trades.
    rest = records.withColumn("value", F.when(F.col("offset") >= 40, F.col("value")))
    second = trade_totals.update_totals(rest, store).collect()
    assert {r.symbol: r.notional / r.trades for r in second} == pytest.approx(expected)
    assert averages(trade_log.resumable_averages(spark, root, store)) == pytest.approx(expected)  # nothing new: unchanged


def test_interrupted_run_is_repeated_without_counting_twice(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    store = scratch_path(spark, "totals")
    records = spark.read.parquet(f"{root}/trade_log.parquet")
    trade_totals.update_totals(records.where("offset < 40"), store)

    def stopped(spark, records, offsets, add):
        add(records.where("offset >= 40"))
        raise RuntimeError("stopped before the offsets were committed")

    with monkeypatch.context() as patch:
        patch.setattr(trade_totals, "replay", stopped)
        with pytest.raises(RuntimeError):
            trade_totals.update_totals(records, store)
    expected = averages(trade_log.avg_notional_by_symbol(spark, root))
    assert averages(trade_log.resumable_averages(spark, root, store)) == pytest.approx(expected)
