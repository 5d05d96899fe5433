"""The trades table that all writers share, its compaction, and the whole market flow."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from tradewire.plans import market, serving, trade_log
from tradewire.sources import shared_table

KEY = ["symbol", "trade_timestamp"]
TOLD = [*KEY, "trade_conditions", "price", "volume"]


def told(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*TOLD).collect()), key=str)


def test_shared_table_keeps_the_topic_over_earlier_writes(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    table = market.shared_trades_table(spark, root, str(tmp_path)).persist()
    topic = trade_log.backfill_trades_table(spark, root)  # greatest record time, partition, offset and pos
    earlier = serving.trades_table(spark, root).join(topic, KEY, "left_anti")
    assert told(table) == told(topic.select(*TOLD).union(earlier.select(*TOLD)))
    assert earlier.exceptAll(table.select(earlier.columns)).isEmpty()
    assert table.select("uuid").distinct().count() == table.count()
    again = market.shared_trades_table(spark, root, str(tmp_path))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, table.collect()), key=str)
    assert told(market.shared_trades_table(spark, root, str(tmp_path), load="second")) == told(table)


@pytest.mark.parametrize("cut", [0, 60480])
def test_compacted_table_equals_all_writes(spark, data_dir, cut):
    root = f"{data_dir}/sf0.01"
    assert_matches_sql(market.compacted_trades_table(spark, root, cut), root, serving.TRADES_TABLE_SQL)


def test_compaction_leaves_readers_and_retries_alone(spark, tmp_path):
    table = str(tmp_path)
    row = "'{id}' as uuid, '{s}' as symbol, null as trade_conditions, {p}D as price, 1D as volume, timestamp'2024-06-03' as trade_timestamp, " \
          "timestamp'2024-06-03' as ingest_timestamp, {b}L as sequence, 0 as partition, 0L as offset, 0 as pos"

    def write(batch: int, symbol: str, price: float) -> None:
        shared_table.write_batch(spark.sql("select " + row.format(id=uuid.uuid4(), s=symbol, p=price, b=batch)), table, "w", batch)

    def prices() -> dict[str, float]:
        rows = shared_table.read_table(spark, table).collect()
        assert len({r.symbol for r in rows}) == len(rows)
        return {r.symbol: r.price for r in rows}

    assert prices() == {}
    for batch in range(3):
        write(batch, "A", batch)
    write(3, "B", 7)
    reader = shared_table.read_table(spark, table)  # planned before the compaction
    shared_table.compact(spark, table)
    assert len(shared_table._pieces(spark, table).collect()) == 1 and shared_table.replaced_folders(spark, table).count() == 4
    write(0, "A", 0)  # a retry of a replaced batch
    assert prices() == {"A": 2, "B": 7} == {r.symbol: r.price for r in reader.collect()}
    write(4, "A", 5)
    shared_table.compact(spark, table)
    shared_table.compact(spark, table)
    assert prices() == {"A": 5, "B": 7}


def test_listed_trades_reach_the_shared_table_once(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    for _ in range(2):
        marked = trade_log.trade_symbol_validation(spark, root, f"{tmp_path}/table", f"{tmp_path}/unlisted").where("valid")
        stored = shared_table.read_table(spark, f"{tmp_path}/table")
        assert stored.count() == stored.select(*KEY).distinct().count() > 0
        assert shared_table.read_writes(spark, f"{tmp_path}/table").count() == marked.count()


def test_market_feed_publishes_once(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    first = sorted(map(tuple, market.market_feed_job(spark, root, str(tmp_path)).collect()))
    topic = spark.read.parquet(f"{tmp_path}/topic")
    records = topic.count()
    assert topic.select("partition", "offset").distinct().count() == records > spark.read.parquet(f"{root}/trade_log.parquet").count()
    from tradewire.sources.trade_topic import trade_log_trades

    expected = trade_log_trades(topic).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"), F.count_distinct("trade_timestamp").alias("stored"), F.avg(F.col("price") * F.col("volume")).alias("mean"))
    want = sorted(map(tuple, expected.collect()))
    assert [r[:3] for r in first] == [r[:3] for r in want]
    assert all(got[3] == pytest.approx(exp[3]) for got, exp in zip(first, want))
    assert sorted(map(tuple, market.market_feed_job(spark, root, str(tmp_path)).collect())) == first
    assert spark.read.parquet(f"{tmp_path}/topic").count() == records


@pytest.mark.parametrize("subset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(serving.trades_against_average, serving.TRADES_AGAINST_AVERAGE_SQL),
                                      (serving.market_overview, serving.MARKET_OVERVIEW_SQL)])
def test_trades_beside_averages_equal_sql(spark, data_dir, subset, job, sql):
    root = f"{data_dir}/{subset}"
    assert_matches_sql(job(spark, root), root, sql)


def test_latest_row_before_on_odd_rows(spark):
    from tradewire.operators.as_of import join_latest_before

    # Made-up rows for the test, some without a key or time: minutes after midnight, a span is an hour.
    def table(rows: list[tuple], at: str):
        return spark.createDataFrame(rows, "k string, minute int, id int").select(
            "k", F.expr("timestamp'2024-06-03' + make_interval(0, 0, 0, 0, 0, minute)").alias(at), "id")

    rows = table([("a", 5, 1), ("a", 10, 2), ("a", 10, 2), ("a", 70, 3), ("a", 600, 4), ("b", 600, 5), (None, 30, 6), (None, 90, 7), ("a", None, 8), ("c", 0, 9)], "at")
    others = table([("a", 10, 10), ("a", 80, 11), ("a", 130, 12), ("b", 601, 13), (None, 20, 14), ("a", None, 15), ("d", 0, 16)], "since")
    want = [(1, None), (2, 10), (2, 10), (3, 10), (4, 12), (5, None), (6, 14), (7, None), (8, 15), (9, None)]
    for times in ({}, {"times": rows.unionByName(table([("a", 200, 17), ("e", 0, 18)], "at"))}):
        joined = join_latest_before(rows, others, "k", "at", "since", "found", **times)
        assert joined.columns == ["k", "at", "id", "found"]
        assert sorted(map(tuple, joined.select("id", "found.id").collect()), key=str) == sorted(want, key=str)
