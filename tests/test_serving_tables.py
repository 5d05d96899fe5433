"""Keyed trades table, average history and id lookups against expected-result SQL."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from tradewire.operators import upsert
from tradewire.plans import serving

SETS = ["sf0.01", "odd"]

CASES = [
    (serving.trades_table, serving.TRADES_TABLE_SQL),
    (serving.merged_trades_table, serving.TRADES_TABLE_SQL),
    (serving.trades_by_source, serving.TRADES_BY_SOURCE_SQL),
    (serving.trade_candles, serving.TRADE_CANDLES_SQL),
    (serving.key_collisions, serving.KEY_COLLISIONS_SQL),
    (serving.time_slice, serving.TIME_SLICE_SQL),
    (serving.latest_trades, serving.LATEST_TRADES_SQL),
    (serving.trade_lookups, serving.TRADE_LOOKUPS_SQL),
    (serving.average_lookups, serving.AVERAGE_LOOKUPS_SQL),
    (serving.symbol_averages, serving.SYMBOL_AVERAGES_SQL),
    (serving.latest_averages, serving.LATEST_AVERAGES_SQL),
]


@pytest.mark.parametrize("subset", SETS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, data_dir, subset, job, sql):
    root = f"{data_dir}/{subset}"
    assert_matches_sql(job(spark, root), root, sql)


def _writes(spark, rows):
    # Made-up writes for the test: (symbol, ms after 2024-01-01, price, batch, partition, offset, pos)
    data = [(f"id{i}", s, None, p, 1.0, t, b, part, off, pos)
            for i, (s, t, p, b, part, off, pos) in enumerate(rows)]
    df = spark.createDataFrame(data, "uuid string, symbol string, trade_conditions string, price double, "
                                     "volume double, t long, batch_id long, partition int, offset long, pos int")
    return (df.withColumn("trade_timestamp", F.timestamp_millis(F.lit(1704067200000) + F.col("t")))
            .withColumn("ingest_timestamp", F.lit("2024-01-02 00:00:00").cast("timestamp")).drop("t"))


def test_collision_keeps_last_write(spark):
    writes = _writes(spark, [("A", 0, 10.0, 0, 0, 0, 0), ("A", 0, 20.0, 0, 0, 1, 0),
                             ("A", 1, 30.0, 0, 0, 2, 0), ("B", 0, 40.0, 0, 0, 3, 0)])
    table = upsert.resolve_writes(writes)
    assert sorted(r.price for r in table.collect()) == [20.0, 30.0, 40.0]
    assert "id0" not in {r.uuid for r in table.collect()}


def test_resolution_is_idempotent_and_merge_equals_full(spark):
    rows = [("A", 0, 10.0, 0, 0, 0, 0), ("A", 0, 20.0, 1, 0, 1, 0), ("A", 0, 25.0, 1, 0, 1, 0),
            ("B", 5, 1.0, 2, 1, 0, 3), ("B", 5, 2.0, 2, 1, 0, 2), ("C", 9, 3.0, 3, 0, 9, 0)]
    writes = _writes(spark, rows)
    full = upsert.resolve_writes(writes, keep_order=True)
    again = upsert.resolve_writes(full, keep_order=True)
    assert sorted(full.collect()) == sorted(again.collect())
    for cut in range(0, 5):
        old = upsert.resolve_writes(writes.where(F.col("batch_id") < cut), keep_order=True)
        merged = upsert.merge_writes(old, writes.where(F.col("batch_id") >= cut))
        twice = upsert.merge_writes(merged, writes.where(F.col("batch_id") >= cut))
        assert sorted(merged.select("uuid").collect()) == sorted(full.select("uuid").collect())
        assert sorted(twice.select("uuid").collect()) == sorted(full.select("uuid").collect())


def test_latest_write_of_each_source_trade_on_odd_rows(spark):
    edge = upsert.RUN
    writes = _writes(spark, [("A", 0, 1.0, 0, 0, edge - 1, 0), ("A", 0, 1.0, 0, 0, edge, 0), ("A", 0, 2.0, 1, 0, edge, 0), ("A", 0, 3.0, 0, 1, edge, 0),
                             ("B", 9, 4.0, 2, 0, edge, 0), (None, None, 5.0, 0, 0, edge, 1), ("A", 0, 6.0, 0, 0, None, 0), ("A", 0, 7.0, 1, 0, None, 0)])
    twice = writes.union(writes)
    latest = upsert.latest_by_source(twice)
    assert latest.columns == writes.columns
    assert sorted(r.price for r in latest.collect()) == [1.0, 3.0, 4.0, 5.0, 7.0]
    assert upsert.latest_by_source(writes.where("pos > 1")).isEmpty()


def test_in_place_merge_rewrites_only_touched_dates_and_is_idempotent(spark, data_dir, tmp_path):
    from tradewire.sources import trades_store
    from tradewire.sources.tables import read_table

    writes = read_table(spark, f"{data_dir}/odd", "trade_writes")
    full = upsert.resolve_writes(writes)
    table = str(tmp_path / "trades")
    cut = 60480
    trades_store.create_table(upsert.resolve_writes(writes.where(F.col("batch_id") < cut), keep_order=True), table)
    newer = writes.where(F.col("batch_id") >= cut)
    trades_store.merge_into_table(spark, table, newer)
    once = sorted(trades_store.served(trades_store.read_stored(spark, table)).collect())
    assert once == sorted(full.collect())
    trades_store.merge_into_table(spark, table, newer)
    assert sorted(trades_store.served(trades_store.read_stored(spark, table)).collect()) == once


def test_merge_leaves_stored_rows_where_they_are_to_find_their_dates(spark, tmp_path):
    from tradewire.sources import trades_store

    rows = spark.sql("select id, date_add(date'2024-01-01', cast(id % 3 as int)) as trade_date from range(30)")
    rows.write.parquet(str(tmp_path / "stored"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the new writes were many
    try:
        touched = trades_store._touched(spark.read.parquet(str(tmp_path / "stored")), rows.where("id % 3 = 1"))
        plan = touched._jdf.queryExecution().executedPlan().toString()
        assert touched.count() == 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
