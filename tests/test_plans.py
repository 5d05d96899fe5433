"""Physical plans: no Python in the JVM-only jobs, filters at the scan, and
windows partitioned so that no single task sees a whole table."""

import re

import pytest

from tradewire.plans import counters, directory, serving, trade_log
from tradewire.sources.versioned import read_if_written

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInArrow|MapInPandas|FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [serving.trades_table, serving.latest_trades, serving.trade_lookups,
                                 serving.key_collisions, serving.latest_averages, directory.symbol_search,
                                 directory.ticker_validation, counters.ascent_check],
                         ids=lambda j: j.__name__)
def test_jvm_only_jobs_have_no_python_nodes(spark, data_dir, job):
    assert not PYTHON_NODES.search(_plan(job(spark, f"{data_dir}/sf0.001")))


def test_time_slice_filters_reach_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # print scan metadata in full
    try:
        plan = _plan(serving.time_slice(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "EqualTo(symbol,ORBIX:ZQNUSDT)" in pushed
    assert "GreaterThanOrEqual(trade_timestamp" in pushed and "LessThan(trade_timestamp" in pushed


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(serving.symbol_averages(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<uuid:string,symbol:string,price_volume_multiply:double,ingest_timestamp:timestamp>" in plan
    plan = _plan(directory.ticker_validation(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<symbol:string>" in plan


def test_trailing_window_is_partitioned_by_symbol_and_bucket(spark, data_dir):
    df = trade_log.avg_notional_trailing(spark, f"{data_dir}/sf0.001")
    df.collect()  # the final adaptive plan shows what ran (reuse, joins dropped for an empty hot table)
    plan = _plan(df).split("== Initial Plan ==")[0]
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)
    assert windows and all(w.startswith("symbol") and "_b" in w for w in windows)
    assert plan.count("MapInArrow") <= 1  # the trade log is decoded at most once
    assert plan.count("BroadcastExchange") <= 1 or "ReusedExchange" in plan


def test_top_k_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(serving.latest_averages(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_trades_against_average_resolves_the_writes_once(spark, data_dir):
    plan = _plan(serving.trades_against_average(spark, f"{data_dir}/sf0.001"))
    assert len(re.findall(r"WindowGroupLimit .* Final", plan)) == 1


def test_candles_take_neighbouring_records_together(spark, data_dir):
    plan = _plan(serving.trade_candles(spark, f"{data_dir}/sf0.001"))
    assert [x.split("#")[0] for x in re.findall(r"Exchange hashpartitioning\((.*)\)", plan)] == ["symbol", "partition"]
    assert re.search(r"Exchange hashpartitioning\(partition#\d+, _run#\d+L, \d+\)", plan)


def test_trades_by_source_take_neighbouring_records_together(spark, data_dir):
    plan = _plan(serving.trades_by_source(spark, f"{data_dir}/sf0.001"))
    assert [x.split("#")[0] for x in re.findall(r"Exchange hashpartitioning\(partition#\d+, (.*)\)", plan)] == ["_run"]


def test_join_with_an_unwritten_table_moves_no_rows(spark, tmp_path):
    rows = spark.range(9).withColumnRenamed("id", "offset")
    unwritten = read_if_written(spark, f"{tmp_path}/none", f"{tmp_path}/none", rows.schema)
    new = rows.join(unwritten, "offset", "left_anti")
    assert "Exchange" not in _plan(new) and new.count() == 9 and unwritten.schema == rows.schema
