"""Streaming jobs: drained outputs against expected-result SQL, restarts from a
checkpoint, and hand-worked multi-batch cases."""

import math
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import plain_envelopes
from tests.conftest import assert_matches_sql
from tradewire.plans import streams, trade_log
from tradewire.sources.publish import write_topic_shares
from tradewire.sources.topics import read_file_topic_stream
from tradewire.streaming import counter_jobs, frame_jobs, trade_jobs
from tradewire.streaming.end_topic import read_end_topic
from tradewire.streaming.trade_jobs import Trigger

SETS = ["sf0.01", "odd"]
DRAIN = Trigger(available_now=True)
T0 = 1704067200000

CASES = [
    (streams.counter_relay, streams.COUNTER_RELAY_SQL),
    (streams.counter_archive, streams.COUNTER_ARCHIVE_SQL),
    (streams.counter_relay_archive, streams.COUNTER_RELAY_ARCHIVE_SQL),
    (streams.frames_stream_ingest, streams.FRAMES_STREAM_INGEST_SQL),
]


@pytest.mark.parametrize("subset", SETS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_drained_output_matches_duckdb_sql(spark, data_dir, subset, job, sql):
    root = f"{data_dir}/{subset}"
    assert_matches_sql(job(spark, root), root, sql)


@pytest.mark.parametrize("subset", SETS)
def test_ordered_relay_is_sorted_multiset_of_kept_values(spark, data_dir, subset):
    root = f"{data_dir}/{subset}"
    out = streams.counter_ordered_relay(spark, root).orderBy("position").collect()
    archived = streams.counter_archive(spark, root).collect()
    assert [r.position for r in out] == list(range(len(out)))
    assert [r.value for r in out] == sorted(r.value for r in archived)
    assert sorted((r.partition, r.offset) for r in out) == sorted((r.partition, r.offset) for r in archived)


@pytest.mark.parametrize("subset", SETS)
def test_running_average_history_ends_at_cumulative_mean(spark, data_dir, subset):
    root = f"{data_dir}/{subset}"
    final = {r.symbol: r for r in streams.running_average_history(spark, root).collect()}
    expected = {r.symbol: r.price_volume_multiply
                for r in trade_log.avg_notional_by_symbol(spark, root).collect()}
    assert set(final) == set(expected)
    for s, v in expected.items():
        assert math.isclose(final[s].price_volume_multiply, v, rel_tol=1e-9)
    assert len({r.uuid for r in final.values()}) == len(final)
    assert all(r.uuid[14] == "1" for r in final.values())


@pytest.mark.parametrize("subset", SETS)
def test_trade_table_load_keeps_one_whole_trade_per_key(spark, data_dir, subset):
    root = f"{data_dir}/{subset}"
    table = streams.trade_table_load(spark, root).collect()
    trades = trade_log.trades(spark, root).collect()
    by_key = {}
    for t in trades:
        by_key.setdefault((t.symbol, t.trade_timestamp), set()).add(
            (t.price, t.volume, t.trade_conditions))
    assert {(r.symbol, r.trade_timestamp) for r in table} == set(by_key)
    assert len(table) == len(by_key) == len({r.uuid for r in table})
    for r in table:
        assert (r.price, r.volume, r.trade_conditions) in by_key[(r.symbol, r.trade_timestamp)]


def _write_counter_files(folder, batches):
    """Made-up counter records, one Parquet file per batch: (partition, offset, value text)."""
    for i, rows in enumerate(batches):
        table = pa.table({
            "key": pa.array([None] * len(rows), pa.binary()),
            "value": pa.array([None if v is None else v.encode() for _, _, v in rows], pa.binary()),
            "topic": pa.array(["producer_topic"] * len(rows)),
            "partition": pa.array([p for p, _, _ in rows], pa.int32()),
            "offset": pa.array([o for _, o, _ in rows], pa.int64()),
            "timestamp": pa.array([(T0 + (o * 10 + p) * 1000) * 1000 for p, o, _ in rows],
                                  pa.timestamp("us", tz="UTC")),
        })
        _write_in_order(table, f"{folder}/batch-{i:03d}.parquet", i)


def _write_in_order(table, path, i):
    """Write a batch file whose modification time orders it after earlier batches
    (the file source takes files oldest first)."""
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def test_ordered_relay_hand_case_across_batches(spark):
    # Partition 0 exists but stays empty; 9 then 10 catches a sort on bytes.
    folder = tempfile.mkdtemp(prefix="ordered-relay-in-")
    run = tempfile.mkdtemp(prefix="ordered-relay-run-")
    _write_counter_files(folder, [
        [(1, 0, "9"), (1, 1, "10")],
        [(1, 2, "11"), (2, 0, "7"), (2, 1, "8"), (2, 2, "9")],
        [(1, 3, "12"), (2, 3, "10"), (2, 4, "x")],
    ])
    records = read_file_topic_stream(spark, folder, max_files_per_trigger=1)
    q = counter_jobs.ordered_relay(records, f"{run}/end", f"{run}/state", f"{run}/q", f"{run}/ck",
                                   active=[1, 2], trigger=DRAIN)
    q.awaitTermination()
    assert q.exception() is None
    emitted = read_end_topic(spark, f"{run}/end")
    assert [int(bytes(r.value)) for r in emitted.orderBy("offset").collect()] == [7, 8, 9, 9, 10, 10]
    counter_jobs.flush_relay(spark, f"{run}/end", f"{run}/state")
    final = read_end_topic(spark, f"{run}/end").orderBy("offset").collect()
    assert [int(bytes(r.value)) for r in final] == [7, 8, 9, 9, 10, 10, 11, 12]
    assert [r.offset for r in final] == list(range(8))


def test_ordered_relay_goes_on_after_flushes_and_idle_runs(spark):
    folder, run = tempfile.mkdtemp(prefix="ordered-relay-in-"), tempfile.mkdtemp(prefix="ordered-relay-run-")

    def relay():
        q = counter_jobs.ordered_relay(read_file_topic_stream(spark, folder, max_files_per_trigger=1), f"{run}/end",
                                       f"{run}/state", f"{run}/q", f"{run}/ck", active=[1, 2], trigger=DRAIN)
        q.awaitTermination()
        counter_jobs.flush_relay(spark, f"{run}/end", f"{run}/state")
        return [(r.offset, int(bytes(r.value))) for r in read_end_topic(spark, f"{run}/end").orderBy("offset").collect()]

    # Made-up counters; partition 2 first sends after partition 1 has gone ahead.
    _write_counter_files(folder, [[(1, 0, "9"), (1, 1, "10")]])
    assert relay() == relay() == [(0, 9), (1, 10)]
    more = tempfile.mkdtemp(prefix="ordered-relay-more-")
    _write_counter_files(more, [[(2, 0, "7"), (2, 1, "8"), (1, 2, "11")]])
    _write_in_order(pq.read_table(f"{more}/batch-000.parquet"), f"{folder}/batch-900.parquet", 90)
    assert relay() == list(enumerate([7, 8, 9, 10, 11]))


@pytest.mark.parametrize("parts", [1, 3])
def test_relay_keeps_arrival_order_for_any_batching(spark, data_dir, parts):
    # Each partition arrives in order, but whole partitions arrive apart.
    table = pq.read_table(f"{data_dir}/odd/counter_log.parquet").sort_by([("partition", "ascending"), ("timestamp", "ascending")])
    folder, run = tempfile.mkdtemp(prefix="relay-split-"), tempfile.mkdtemp(prefix="relay-run-")
    size = math.ceil(table.num_rows / parts)
    for i in range(parts):
        _write_in_order(table.slice(i * size, size), f"{folder}/part-{i:03d}.parquet", i)
    q = counter_jobs.relay_counters(read_file_topic_stream(spark, folder, max_files_per_trigger=1), f"{run}/end",
                                    f"{run}/state", f"{run}/q", f"{run}/ck",
                                    active=table["partition"].unique().to_pylist(), trigger=DRAIN)
    q.awaitTermination()
    counter_jobs.flush_relay(spark, f"{run}/end", f"{run}/state")
    out = read_end_topic(spark, f"{run}/end").orderBy("offset").collect()
    arrival = [(r.timestamp, r.src_partition, r.src_offset) for r in out]
    assert len(out) > 0 and arrival == sorted(arrival) and [r.offset for r in out] == list(range(len(out)))


def test_ordered_relay_fails_on_descending_partition(spark):
    folder = tempfile.mkdtemp(prefix="ordered-relay-in-")
    run = tempfile.mkdtemp(prefix="ordered-relay-run-")
    _write_counter_files(folder, [[(1, 0, "5"), (1, 1, "6")], [(1, 2, "4")]])
    records = read_file_topic_stream(spark, folder, max_files_per_trigger=1)
    q = counter_jobs.ordered_relay(records, f"{run}/end", f"{run}/state", f"{run}/q", f"{run}/ck",
                                   trigger=DRAIN)
    with pytest.raises(Exception):
        q.awaitTermination()


def test_relay_resumes_from_checkpoint_without_loss_or_repeats(spark):
    folder = tempfile.mkdtemp(prefix="relay-in-")
    run = tempfile.mkdtemp(prefix="relay-run-")
    first = [[(1, 0, "3"), (2, 0, " 4\n")], [(1, 1, "null"), (2, 1, "{oops")]]
    _write_counter_files(folder, first)
    records = read_file_topic_stream(spark, folder, max_files_per_trigger=1)
    q = counter_jobs.relay_counters(records, f"{run}/end", f"{run}/state", f"{run}/q", f"{run}/ck", trigger=DRAIN)
    q.awaitTermination()
    # More data lands after the stop; the restarted query picks up only the new file.
    more = tempfile.mkdtemp(prefix="relay-more-")
    _write_counter_files(more, [[(1, 2, "5"), (2, 2, "17.5")]])
    _write_in_order(pq.read_table(f"{more}/batch-000.parquet"), f"{folder}/batch-900.parquet", 90)
    q = counter_jobs.relay_counters(read_file_topic_stream(spark, folder, max_files_per_trigger=1),
                                    f"{run}/end", f"{run}/state", f"{run}/q", f"{run}/ck", trigger=DRAIN)
    q.awaitTermination()
    counter_jobs.flush_relay(spark, f"{run}/end", f"{run}/state")
    out = read_end_topic(spark, f"{run}/end").orderBy("offset").collect()
    assert [r.offset for r in out] == list(range(5))
    assert [bytes(r.value).decode() for r in out] == ["3", "4", "null", "5", "17.5"]


def _trade_records(rows):
    """Made-up trades as topic records, one record per trade:
    (symbol, seconds after T0, price, volume)."""
    values = [plain_envelopes.encode({"data": [{"c": None, "p": float(p), "s": s, "t": T0 + sec * 1000,
                                      "v": float(v)}], "type": "trade"})
              for s, sec, p, v in rows]
    return values


def _write_trade_files(folder, batches):
    offset = 0
    for i, rows in enumerate(batches):
        values = _trade_records(rows)
        n = len(values)
        table = pa.table({
            "key": pa.array([None] * n, pa.binary()), "value": pa.array(values, pa.binary()),
            "topic": pa.array(["trades"] * n), "partition": pa.array([0] * n, pa.int32()),
            "offset": pa.array(range(offset, offset + n), pa.int64()),
            "timestamp": pa.array([(T0 + i * 1000) * 1000] * n, pa.timestamp("us", tz="UTC")),
        })
        offset += n
        _write_in_order(table, f"{folder}/batch-{i:03d}.parquet", i)


FOUR_BATCHES = [
    [("A", 1, 10, 2), ("A", 14, 20, 2), ("B", 2, 5, 1)],
    [("A", 60, 30, 3)],
    [("A", 61, 10, 1)],
    [("A", 3, 100, 4), ("A", 50, 20, 2)],
]


def test_running_averages_per_batch(spark):
    folder = tempfile.mkdtemp(prefix="avg-in-")
    run = tempfile.mkdtemp(prefix="avg-run-")
    _write_trade_files(folder, FOUR_BATCHES)
    q = trade_jobs.append_running_average_history(
        read_file_topic_stream(spark, folder, max_files_per_trigger=1), f"{run}/h", f"{run}/ck", DRAIN)
    q.awaitTermination()
    rows = trade_jobs.read_average_history(spark, f"{run}/h").collect()
    got = {(r.batch_id, r.symbol): r.price_volume_multiply for r in rows}
    assert got == pytest.approx({(0, "A"): 30, (0, "B"): 5, (1, "A"): 50, (2, "A"): 40, (3, "A"): 100})


@pytest.mark.parametrize("mode", ["update", "append"])
def test_window_stream_with_late_row(spark, mode):
    folder = tempfile.mkdtemp(prefix="win-in-")
    run = tempfile.mkdtemp(prefix="win-run-")
    _write_trade_files(folder, FOUR_BATCHES)
    q = trade_jobs.append_window_history(read_file_topic_stream(spark, folder, max_files_per_trigger=1),
                                         f"{run}/h", f"{run}/ck", output_mode=mode, trigger=DRAIN)
    q.awaitTermination()
    assert trade_jobs.rows_dropped_by_watermark(q) == 1
    rows = trade_jobs.read_window_history(spark, f"{run}/h").collect()
    got = {(r.batch_id, r.symbol, (int(r.window_start.timestamp() * 1000) - T0) // 1000): r.price_volume_multiply
           for r in rows}
    if mode == "update":
        assert got == pytest.approx({(0, "A", 0): 30, (0, "B", 0): 5, (1, "A", 60): 90,
                                     (2, "A", 60): 50, (3, "A", 45): 40})
    else:
        assert got == pytest.approx({(2, "A", 0): 30, (2, "B", 0): 5})


def _split_topic(data_dir, subset, parts):
    """Copy of a stored topic split into ``parts`` files, oldest first (test input)."""
    table = pq.read_table(f"{data_dir}/{subset}/trade_log.parquet")
    folder = tempfile.mkdtemp(prefix="topic-split-")
    size = math.ceil(table.num_rows / parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        paths.append((table.slice(i * size, size), path, i))
    return folder, paths


def test_trade_table_load_resumes_without_loss_or_repeats(spark, data_dir):
    folder, parts = _split_topic(data_dir, "sf0.01", 3)
    run = tempfile.mkdtemp(prefix="load-run-")
    for table, path, i in parts[:2]:
        _write_in_order(table, path, i)

    def load():
        q = trade_jobs.load_trades_table(read_file_topic_stream(spark, folder, max_files_per_trigger=1),
                                         f"{run}/table", f"{run}/q", f"{run}/ck", DRAIN)
        q.awaitTermination()
        assert q.exception() is None

    load()
    table, path, i = parts[2]
    _write_in_order(table, path, i)
    load()
    writes = trade_jobs.read_trade_writes(spark, f"{run}/table")
    trades = trade_log.trades(spark, f"{data_dir}/sf0.01")
    assert writes.count() == trades.count() == writes.select("partition", "offset", "pos").distinct().count()
    assert sorted(writes.select("batch_id").distinct().collect()) == [(0,), (1,), (2,)]
    resolved = trade_jobs.read_trades_table(spark, f"{run}/table")
    assert resolved.count() == trades.select("symbol", "trade_timestamp").distinct().count()


def test_landing_resumes_exactly_once(spark, data_dir):
    folder, parts = _split_topic(data_dir, "sf0.01", 3)
    run = tempfile.mkdtemp(prefix="landing-run-")
    for table, path, i in parts[:1]:
        _write_in_order(table, path, i)

    def land():
        q = trade_jobs.land_topic(read_file_topic_stream(spark, folder, max_files_per_trigger=1),
                                  f"{run}/landed", f"{run}/ck", DRAIN)
        q.awaitTermination()

    land()
    for table, path, i in parts[1:]:
        _write_in_order(table, path, i)
    land()
    landed = spark.read.parquet(f"{run}/landed")
    total = pq.read_table(f"{data_dir}/sf0.01/trade_log.parquet").num_rows
    assert landed.count() == total == landed.select("partition", "offset").distinct().count()


def test_shares_of_a_topic_land_side_by_side_exactly_once(spark, data_dir, tmp_path):
    topic = spark.read.parquet(f"{data_dir}/sf0.01/trade_log.parquet")
    write_topic_shares(topic, f"{tmp_path}/topic", F.col("partition") % 2, 100)
    files = [pq.read_table(f, partitioning=None) for f in tmp_path.glob("topic/*/*.parquet")]
    assert max(f.num_rows for f in files) <= 100

    for _ in range(2):  # the second run finds nothing new
        trade_jobs.land_shares({k: read_file_topic_stream(spark, f"{tmp_path}/topic/share={k}", max_files_per_trigger=3) for k in (0, 1)},
                               f"{tmp_path}/landed", f"{tmp_path}/ck", DRAIN)
        landed = trade_jobs.read_landed_shares(spark, f"{tmp_path}/landed", [0, 1])
        assert sorted(landed.select("partition", "offset").collect()) == sorted(topic.select("partition", "offset").collect())
        assert landed.exceptAll(topic.select(landed.columns)).isEmpty()


@pytest.mark.parametrize("parts", [3, 5])
def test_ordered_relay_sorted_for_any_batching(spark, data_dir, parts):
    # A topic delivers each partition in offset order; the stored copy is
    # shuffled, so split it in record-time order (time rises with offset).
    table = pq.read_table(f"{data_dir}/odd/counter_log.parquet").sort_by("timestamp")
    folder = tempfile.mkdtemp(prefix="relay-split-")
    size = math.ceil(table.num_rows / parts)
    for i in range(parts):
        _write_in_order(table.slice(i * size, size), f"{folder}/part-{i:03d}.parquet", i)
    run = tempfile.mkdtemp(prefix="relay-run-")
    q = counter_jobs.ordered_relay(read_file_topic_stream(spark, folder, max_files_per_trigger=1),
                                   f"{run}/end", f"{run}/state", f"{run}/q", f"{run}/ck", trigger=DRAIN)
    q.awaitTermination()
    assert q.exception() is None
    released_before_flush = read_end_topic(spark, f"{run}/end").count()
    counter_jobs.flush_relay(spark, f"{run}/end", f"{run}/state")
    out = read_end_topic(spark, f"{run}/end").orderBy("offset").collect()
    archived = streams.counter_archive(spark, f"{data_dir}/odd").collect()
    values = [int(bytes(r.value)) for r in out]
    assert [r.offset for r in out] == list(range(len(out)))
    assert values == sorted(r.value for r in archived)
    assert sorted((r.src_partition, r.src_offset) for r in out) == sorted((r.partition, r.offset) for r in archived)
    assert 0 < released_before_flush < len(out)


def test_market_job_loads_both_sinks(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    summary = {r.symbol: r for r in streams.market_stream_job(spark, root).collect()}
    stored = {}
    for r in trade_log.trades(spark, root).select("symbol", "trade_timestamp").distinct().collect():
        stored[r.symbol] = stored.get(r.symbol, 0) + 1
    averages = {r.symbol: r.price_volume_multiply for r in trade_log.avg_notional_by_symbol(spark, root).collect()}
    assert {s: r.stored_trades for s, r in summary.items()} == stored
    for s, v in averages.items():
        assert math.isclose(summary[s].price_volume_multiply, v, rel_tol=1e-9)


def test_feed_to_trades_table_keeps_one_whole_trade_per_key(spark, data_dir):
    from tradewire.plans import frames as frame_plans

    root = f"{data_dir}/odd"
    table = streams.feed_to_trades_table(spark, root).collect()
    by_key = {}
    for t in frame_plans.frame_trades(spark.read.parquet(f"{root}/feed_frames.parquet")).collect():
        by_key.setdefault((t.symbol, t.trade_timestamp), set()).add((t.price, t.volume, t.trade_conditions))
    assert {(r.symbol, r.trade_timestamp) for r in table} == set(by_key)
    assert len(table) == len({r.uuid for r in table})
    for r in table:
        assert (r.price, r.volume, r.trade_conditions) in by_key[(r.symbol, r.trade_timestamp)]


def test_running_averages_resume_with_state(spark, data_dir):
    folder, parts = _split_topic(data_dir, "sf0.01", 3)
    run = tempfile.mkdtemp(prefix="avg-resume-")

    def run_once():
        q = trade_jobs.append_running_average_history(
            read_file_topic_stream(spark, folder, max_files_per_trigger=1), f"{run}/h", f"{run}/ck", DRAIN)
        q.awaitTermination()
        assert q.exception() is None

    for table, path, i in parts[:2]:
        _write_in_order(table, path, i)
    run_once()
    table, path, i = parts[2]
    _write_in_order(table, path, i)
    run_once()  # restarted: the running totals must carry on from the checkpointed state
    history = trade_jobs.read_average_history(spark, f"{run}/h")
    final = {r.symbol: r for r in trade_jobs.latest_per_symbol(history).collect()}
    expected = {r.symbol: r.price_volume_multiply
                for r in trade_log.avg_notional_by_symbol(spark, f"{data_dir}/sf0.01").collect()}
    assert set(final) == set(expected)
    for s, v in expected.items():
        assert math.isclose(final[s].price_volume_multiply, v, rel_tol=1e-9)
    # Two batches before the stop and at least one after it (a stateful query may
    # also run batches that receive no data).
    assert len(history.select("batch_id").distinct().collect()) >= 3


def test_frame_publisher_across_batches(spark, data_dir):
    from tradewire.plans import frames as frame_plans
    from tradewire.streaming import frame_jobs

    landed = pq.read_table(f"{data_dir}/odd/feed_frames.parquet").sort_by("received_at")
    folder = tempfile.mkdtemp(prefix="frames-split-")
    run = tempfile.mkdtemp(prefix="publish-run-")
    size = math.ceil(landed.num_rows / 3)
    for i in range(3):
        _write_in_order(landed.slice(i * size, size), f"{folder}/part-{i:03d}.parquet", i)
    # A copy of an early frame lands again in a later file (test input).
    _write_in_order(landed.slice(0, 1), f"{folder}/part-003.parquet", 3)
    q = frame_jobs.publish_frames_stream(frame_jobs.read_frames_stream(spark, folder, max_files_per_trigger=1),
                                         f"{run}/topic", f"{run}/rejects", f"{run}/ck", [0, 1, 2], trigger=DRAIN)
    q.awaitTermination()
    assert q.exception() is None
    records = frame_jobs.read_topic_batches(spark, f"{run}/topic").collect()
    accepted = {r.frame_id: r for r in frame_plans.envelopes(spark, f"{data_dir}/odd").collect()}
    assert len(records) == len(accepted)
    assert sorted(plain_envelopes.decode(bytes(r.value))["type"] for r in records) == sorted(e.type for e in accepted.values())
    for p in {r.partition for r in records}:
        offsets = sorted(r.offset for r in records if r.partition == p)
        assert offsets == list(range(len(offsets)))


def test_late_frames_are_published_once(spark, data_dir):
    from tradewire.streaming import frame_jobs

    # Newest frames land first, then the others (up to a week late), then all of them again.
    landed = pq.read_table(f"{data_dir}/odd/feed_frames.parquet").sort_by([("received_at", "descending")])
    folder, run = tempfile.mkdtemp(prefix="frames-late-"), tempfile.mkdtemp(prefix="publish-late-")
    half = landed.num_rows // 2
    for i, part in enumerate([landed.slice(0, half), landed.slice(half), landed]):
        _write_in_order(part, f"{folder}/part-{i:03d}.parquet", i)
        q = frame_jobs.publish_frames_stream(frame_jobs.read_frames_stream(spark, folder, max_files_per_trigger=1),
                                             f"{run}/topic", f"{run}/rejects", f"{run}/ck", [0, 1], trigger=DRAIN)
        q.awaitTermination()
    published = frame_jobs.read_topic_batches(spark, f"{run}/topic").count()
    rejected = spark.read.parquet(f"{run}/rejects").count()
    assert published + rejected == len(set(landed["frame_id"].to_pylist())) and published > rejected > 0


def test_publishing_the_same_frames_again_adds_nothing(spark, data_dir):
    from tradewire.streaming import frame_jobs

    landed = spark.read.parquet(f"{data_dir}/odd/feed_frames.parquet")
    topic = tempfile.mkdtemp(prefix="publish-twice-") + "/topic"
    frame_jobs.publish_frames(landed.where("frame_id % 2 = 0"), topic, [0, 1])
    frame_jobs.publish_frames(landed, topic, [0, 1])
    first = spark.read.parquet(topic)
    count = first.count()
    frame_jobs.publish_frames(landed, topic, [0, 1])
    again = spark.read.parquet(topic)
    assert count == again.count() == again.select("frame_id").distinct().count() == again.select("partition", "offset").distinct().count()


def test_frame_ingest_resumes_without_loss_or_repeats(spark, data_dir):
    from tradewire.plans import frames as frame_plans
    from tradewire.streaming import frame_jobs

    landed = pq.read_table(f"{data_dir}/sf0.01/feed_frames.parquet")
    folder = tempfile.mkdtemp(prefix="frames-resume-")
    run = tempfile.mkdtemp(prefix="ingest-run-")
    half = landed.num_rows // 2

    def ingest():
        q = frame_jobs.ingest_frames(frame_jobs.read_frames_stream(spark, folder, max_files_per_trigger=1),
                                     f"{run}/trades", f"{run}/rejects", f"{run}/ck", DRAIN)
        q.awaitTermination()
        assert q.exception() is None

    _write_in_order(landed.slice(0, half), f"{folder}/part-000.parquet", 0)
    ingest()
    _write_in_order(landed.slice(half), f"{folder}/part-001.parquet", 1)
    ingest()
    got = frame_jobs.read_frame_trades(spark, f"{run}/trades")
    expected = frame_plans.frame_trades(spark.read.parquet(f"{data_dir}/sf0.01/feed_frames.parquet"))
    assert got.count() == expected.count() == got.select("frame_id", "pos").distinct().count()
    assert frame_jobs.read_rejects(spark, f"{run}/rejects").count() == \
        frame_plans.rejected_frames(spark, f"{data_dir}/sf0.01").count()


def test_archive_resumes_without_loss_or_repeats(spark, data_dir):
    table = pq.read_table(f"{data_dir}/odd/counter_log.parquet").sort_by("timestamp")
    folder = tempfile.mkdtemp(prefix="archive-in-")
    run = tempfile.mkdtemp(prefix="archive-run-")
    half = table.num_rows // 2

    def archive():
        q = counter_jobs.archive_counters(read_file_topic_stream(spark, folder, max_files_per_trigger=1),
                                          f"{run}/archive", f"{run}/q", f"{run}/ck", DRAIN)
        q.awaitTermination()
        assert q.exception() is None

    _write_in_order(table.slice(0, half), f"{folder}/part-000.parquet", 0)
    archive()
    _write_in_order(table.slice(half), f"{folder}/part-001.parquet", 1)
    archive()
    got = sorted((r.partition, r.offset, r.value) for r in counter_jobs.read_archive(spark, f"{run}/archive").collect())
    want = sorted((r.partition, r.offset, r.value) for r in streams.counter_archive(spark, f"{data_dir}/odd").collect())
    assert got == want


def test_relay_flush_and_archive_twice_leave_one_record_per_offset(spark):
    folder, run = tempfile.mkdtemp(prefix="relay-in-"), tempfile.mkdtemp(prefix="relay-run-")

    def relay_and_archive() -> tuple[dict[int, int], dict[int, int]]:
        """Offsets and values that are final, and all that the archive holds."""
        q = counter_jobs.ordered_relay(read_file_topic_stream(spark, folder, max_files_per_trigger=1), f"{run}/end",
                                       f"{run}/state", f"{run}/q", f"{run}/ck", active=[1, 2], trigger=DRAIN)
        q.awaitTermination()
        final = {r.offset: int(bytes(r.value)) for r in read_end_topic(spark, f"{run}/end").collect()}
        counter_jobs.flush_relay(spark, f"{run}/end", f"{run}/state")
        q = counter_jobs.archive_counters(counter_jobs.read_end_topic_stream(spark, f"{run}/end"), f"{run}/archive", f"{run}/aq", f"{run}/ack", DRAIN)
        q.awaitTermination()
        counter_jobs.archive_tail(spark, f"{run}/end", f"{run}/archive", f"{run}/aq")
        rows = counter_jobs.read_archive(spark, f"{run}/archive", f"{run}/end").collect()
        assert len({r.offset for r in rows}) == len(rows)
        return final, {r.offset: r.value for r in rows}

    # Made-up counters.
    _write_counter_files(folder, [[(1, 0, "5"), (1, 1, "9"), (2, 0, "6")]])
    final, archived = relay_and_archive()
    assert final == {0: 5, 1: 6} and archived == dict(enumerate([5, 6, 9]))
    more = tempfile.mkdtemp(prefix="relay-more-")
    _write_counter_files(more, [[(2, 1, "7"), (2, 2, "8"), (1, 2, "10")]])
    _write_in_order(pq.read_table(f"{more}/batch-000.parquet"), f"{folder}/batch-900.parquet", 90)
    later, archived = relay_and_archive()
    assert final.items() <= later.items() and archived == dict(enumerate([5, 6, 7, 8, 9, 10]))


def test_repeated_field_names_are_accepted_and_forwarded(spark):
    # Made-up frame and counters.
    folder, run = tempfile.mkdtemp(prefix="repeated-in-"), tempfile.mkdtemp(prefix="repeated-run-")
    body = '{"data":[{"p":1,"s":"A","t":5,"v":2.5}],"x":1,"x":2,"type":"trade"}'
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    landed = spark.createDataFrame([(1, None, body)], "frame_id long, received_at timestamp, body string")
    landed.write.parquet(f"{folder}/frames")
    frame_jobs.ingest_frames(frame_jobs.read_frames_stream(spark, f"{folder}/frames"), f"{run}/trades", f"{run}/rejects", f"{run}/fck", DRAIN).awaitTermination()
    assert frame_jobs.read_frame_trades(spark, f"{run}/trades").count() == 1
    _write_counter_files(f"{folder}", [[(1, 0, '{"a": 1, "a": 2}'), (1, 1, "17 x"), (1, 2, "17")]])
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    counter_jobs.relay_counters(read_file_topic_stream(spark, folder, file_glob="batch*"), f"{run}/end", f"{run}/state", f"{run}/q", f"{run}/ck", trigger=DRAIN).awaitTermination()
    counter_jobs.flush_relay(spark, f"{run}/end", f"{run}/state")
    assert [bytes(r.value) for r in read_end_topic(spark, f"{run}/end").orderBy("offset").collect()] == [b'{"a":1,"a":2}', b"17"]


def test_frames_stored_as_a_folder_fill_the_trades_table(spark, data_dir, tmp_path):
    frames = spark.read.parquet(f"{data_dir}/sf0.001/feed_frames.parquet")
    frames.repartition(3).write.parquet(f"{tmp_path}/feed_frames.parquet")
    keys = [sorted(streams.feed_to_trades_table(spark, root).select("symbol", "trade_timestamp").collect())
            for root in (str(tmp_path), f"{data_dir}/sf0.001")]
    assert keys[0] == keys[1] != []
