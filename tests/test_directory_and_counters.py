"""Symbol directory jobs, counter jobs, frames and topic summaries against expected-result SQL."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from tradewire.plans import counters, directory, frames, trade_log

SETS = ["sf0.01", "odd"]

CASES = [
    (directory.symbol_search, directory.SYMBOL_SEARCH_SQL),
    (directory.ticker_validation, directory.TICKER_VALIDATION_SQL),
    (counters.ascent_check, counters.ASCENT_CHECK_SQL),
    (counters.sorted_counters, counters.SORTED_COUNTERS_SQL),
    (frames.rejected_frames, frames.REJECTED_FRAMES_SQL),
    (frames.avg_notional_from_frames, frames.AVG_NOTIONAL_FROM_FRAMES_SQL),
    (trade_log.partition_summary, trade_log.PARTITION_SUMMARY_SQL),
    (trade_log.resume_read, trade_log.RESUME_READ_SQL),
    (frames.duplicate_frames, frames.DUPLICATE_FRAMES_SQL),
]


def test_json_encode_writes_json_scalars(spark):
    from pyspark.sql import functions as F

    from tradewire.functions.columns import json_encode, json_integer

    row = spark.range(1).select(
        json_encode(F.lit(17)).alias("i"), json_encode(F.lit('a"b')).alias("s"),
        json_encode(F.lit(None).cast("int")).alias("n"),
        json_integer(json_encode(F.lit(-42))).alias("back")).first()
    assert (bytes(row.i), bytes(row.s), bytes(row.n), row.back) == (b"17", b'"a\\"b"', b"null", -42)


def test_json_integer_rules(spark):
    from pyspark.sql import functions as F

    from tradewire.functions.columns import json_integer

    # Made-up payloads: integers with JSON white space, and values that are not integers.
    cases = {" 17\n": 17, "-0": 0, "9223372036854775807": 9223372036854775807,
             "9223372036854775808": None, "17.5": None, '"17"': None, "null": None, "": None,
             "+1": None, "017": None, "1e2": None, "17\u2028": None, "x": None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.n for r in df.select("v", json_integer(F.encode("v", "UTF-8")).alias("n")).collect()}
    assert got == cases


@pytest.mark.parametrize("subset", SETS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, data_dir, subset, job, sql):
    root = f"{data_dir}/{subset}"
    assert_matches_sql(job(spark, root), root, sql)


def test_replay_commits_and_resumes(spark, data_dir, tmp_path):
    from tradewire.sources.tables import read_table
    from tradewire.sources.topics import load_committed, read_from_offsets, replay

    records = read_table(spark, f"{data_dir}/sf0.01", "trade_log")
    store = str(tmp_path / "offsets")
    seen = []
    first = replay(spark, records.where("offset < 100"), store, lambda df: seen.append(df.count()))
    second = replay(spark, records, store, lambda df: seen.append(df.count()))
    total = records.count()
    assert seen[0] == records.where("offset < 100").count()
    assert seen[0] + seen[1] == total
    assert all(second[p] > first[p] for p in first)
    assert load_committed(spark, store)[0] == second
    assert read_from_offsets(records, second).count() == 0
    assert read_from_offsets(records, {0: 5}, "latest").count() == records.where("partition = 0 and offset >= 5").count()


def test_symbol_search_short_and_odd_terms(spark):
    from tradewire.operators.symbols import search_symbols

    # Made-up directory rows and search terms for the test.
    directory = spark.createDataFrame(
        [("ABC", "alpha corp"), ("ABC", "alpha corp"), ("xyz.X", None), ("ΣΑΣ", "greek İstanbul row")],
        "symbol string, description string")
    requests = spark.createDataFrame(
        [(1, " b "), (2, "ALPHA"), (3, None), (4, "   "), (5, "σασ"), (6, "i̇st"), (7, "ist"), (8, "Ｘ")],
        "request_id bigint, term string")
    got = sorted((r.request_id, r.symbol) for r in search_symbols(requests, directory).collect())
    assert got == [(1, "ABC"), (1, "ΣΑΣ"), (2, "ABC"), (5, "ΣΑΣ"), (7, "ΣΑΣ")]


def test_resume_read_records_next_offsets(spark, data_dir, tmp_path):
    from tradewire.plans import trade_log
    from tradewire.sources.topics import load_committed

    root = f"{data_dir}/sf0.01"
    store = str(tmp_path / "offsets")
    first = trade_log.resume_read(spark, root, {0: 10, 1: 0}, "latest", store)
    committed, version = load_committed(spark, store)
    ends = {r.partition: r.max_offset + 1 for r in trade_log.partition_summary(spark, root).where("topic = 'trades'").collect()}
    assert version == 0 and committed == ends and len(ends) > 2
    assert first.count() == first.where("partition in (0, 1)").count()
    again = trade_log.resume_read(spark, root, committed, "latest", store)
    assert again.count() == 0 and load_committed(spark, store) == (committed, 1)


def test_json_compact_rules(spark):
    from pyspark.sql import functions as F

    from tradewire.functions.columns import json_compact

    # Made-up payloads: JSON values with padding, and texts that are not JSON.
    cases = {" 17\n": "17", "null": "null", "17.5": "17.5", '"x"': '"x"', " [1, 2] ": "[1,2]",
             '{"a": 1}': '{"a":1}', "{oops": None, "": None, "x": None}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    got = {r.v: r.j for r in df.select("v", json_compact(F.col("v")).alias("j")).collect()}
    assert got == {**cases, None: None}


def test_event_time_is_exact_and_guarded(spark):
    from pyspark.sql import functions as F

    from tradewire.functions.columns import epoch_ms, event_time

    # Made-up epoch milliseconds: ordinary, negative, and beyond the timestamp range.
    values = [1704067200123, -1, 0, 9_223_372_036_854_775_807, -9_223_372_036_854_775_808]
    df = spark.createDataFrame([(v,) for v in values], "t long")
    got = [r.back for r in df.select(epoch_ms(event_time(F.col("t"))).alias("back")).collect()]
    assert got == [1704067200123, -1, 0, None, None]


def test_json_is_exactly_one_document_and_keeps_its_form(spark):
    from tradewire.functions.columns import json_compact

    # Message texts made up for the test, some deliberately malformed.
    cases = {"17 x": None, "17,18": None, "1] x": None, " 1.0 ": "1.0", "1e2": "1e2", '{"b": 1, "a": " x  y "}': '{"b":1,"a":" x  y "}', "": None}
    rows = spark.createDataFrame([(k,) for k in cases], "text string").select("text", json_compact(F.col("text")).alias("out")).collect()
    assert {r.text: r.out for r in rows} == cases


def test_replacing_the_stored_table_leaves_no_old_date_and_an_empty_one_accepts_a_merge(spark, data_dir, tmp_path):
    from tradewire.plans import serving
    from tradewire.sources import trades_store
    from tradewire.sources.tables import read_table

    writes = read_table(spark, f"{data_dir}/sf0.001", "trade_writes")
    table = str(tmp_path / "table")
    trades_store.create_table(writes.limit(50), table)
    trades_store.create_table(writes.limit(0), table)
    trades_store.merge_into_table(spark, table, writes)
    assert trades_store.read_stored(spark, table).count() == serving.trades_table(spark, f"{data_dir}/sf0.001").count()
