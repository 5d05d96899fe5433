"""Trade-log jobs checked against brute-force Python over the same records,
and against hand-worked cases."""

import bisect
import hashlib
import json
import math
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import plain_envelopes
from tradewire.functions.ids import log_position_key, time_uuid
from tradewire.operators import averages
from tradewire.plans import trade_log
from tradewire.sources import shared_table

SETS = ["sf0.01", "odd"]
T0 = 1704067200000  # 2024-01-01T00:00:00Z in epoch milliseconds


def _ms(ts) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    delta = ts - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds) // 1000


def _micros(ts) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    delta = ts - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds


def brute_trades(root):
    """Decode every record one by one and flatten in Python."""
    out, bad = [], 0
    for r in pq.read_table(f"{root}/trade_log.parquet").to_pylist():
        env = plain_envelopes.decode(r["value"])
        if env is None:
            bad += 1
            continue
        for pos, t in enumerate(env["data"]):
            out.append(dict(partition=r["partition"], offset=r["offset"], pos=pos, symbol=t["s"],
                            price=t["p"], volume=t["v"], t=t["t"], c=t["c"],
                            log_us=_micros(r["timestamp"]), topic=r["topic"]))
    return out, bad


@pytest.fixture(scope="module", params=SETS)
def case(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    rows, bad = brute_trades(root)
    return spark, root, rows, bad


def test_decode_marks_undecodable(case):
    spark, root, rows, bad = case
    decoded = trade_log.decoded_records(spark, root)
    assert decoded.where("not ok").count() == bad
    assert decoded.where("not ok and (data is not null or type is not null)").count() == 0


def test_trades_match_brute_force(case):
    spark, root, rows, _ = case
    got = {(r.partition, r.offset, r.pos): r for r in trade_log.trades(spark, root).collect()}
    assert len(got) == len(rows)
    for want in rows:
        r = got[(want["partition"], want["offset"], want["pos"])]
        assert (r.symbol, r.price, r.volume) == (want["symbol"], want["price"], want["volume"])
        assert _ms(r.trade_timestamp) == want["t"]
        expected_c = None if want["c"] is None else json.dumps(want["c"], separators=(",", ":"))
        assert r.trade_conditions == expected_c


def test_avg_notional_by_symbol(case):
    spark, root, rows, _ = case
    sums, counts = defaultdict(float), defaultdict(int)
    for r in rows:
        sums[r["symbol"]] += r["price"] * r["volume"]
        counts[r["symbol"]] += 1
    got = {r.symbol: r.price_volume_multiply for r in trade_log.avg_notional_by_symbol(spark, root).collect()}
    assert set(got) == set(sums)
    for s in sums:
        assert math.isclose(got[s], sums[s] / counts[s], rel_tol=1e-9)


@pytest.mark.parametrize("slide", [None, 5_000])
def test_event_time_windows(case, slide):
    spark, root, rows, _ = case
    job = trade_log.avg_notional_sliding if slide else trade_log.avg_notional_tumbling
    step = slide or 15_000
    acc = defaultdict(lambda: [0.0, 0])
    for r in rows:
        first = (r["t"] - 15_000) // step * step + step
        for start in range(first, r["t"] + 1, step):
            if start <= r["t"] < start + 15_000:
                acc[(r["symbol"], start)][0] += r["price"] * r["volume"]
                acc[(r["symbol"], start)][1] += 1
    got = {(r.symbol, _ms(r.window_start)): r for r in job(spark, root).collect()}
    assert set(got) == set(acc)
    for key, (total, n) in acc.items():
        assert got[key].trades == n
        assert _ms(got[key].window_end) - key[1] == 15_000
        assert math.isclose(got[key].price_volume_multiply, total / n, rel_tol=1e-9, abs_tol=1e-12)


def test_trailing_average(case):
    spark, root, rows, _ = case
    by_symbol = defaultdict(list)
    for r in rows:
        by_symbol[r["symbol"]].append((r["t"], r["price"] * r["volume"]))
    for pts in by_symbol.values():
        pts.sort()
    got = {(r.partition, r.offset, r.pos): r.avg_notional_15s
           for r in trade_log.avg_notional_trailing(spark, root).collect()}
    assert len(got) == len(rows)
    for r in rows:
        pts = by_symbol[r["symbol"]]
        lo = bisect.bisect_left(pts, (r["t"] - 14_999, -math.inf))
        hi = bisect.bisect_right(pts, (r["t"], math.inf))
        vals = [x for _, x in pts[lo:hi]]
        assert math.isclose(got[(r["partition"], r["offset"], r["pos"])], sum(vals) / len(vals),
                            rel_tol=1e-9, abs_tol=1e-12)


def test_late_trade_report(case):
    spark, root, rows, _ = case
    ordered = sorted(rows, key=lambda r: (r["log_us"], r["partition"], r["offset"], r["pos"]))
    late, seen = {}, None
    for r in ordered:
        if seen is not None and r["t"] < seen - 15_000:
            late[(r["partition"], r["offset"], r["pos"])] = seen - r["t"]
        seen = r["t"] if seen is None else max(seen, r["t"])
    got = {(r.partition, r.offset, r.pos): r.lateness_ms for r in trade_log.late_trades(spark, root).collect()}
    assert got == late


def _py_time_uuid(clock_ms: int, key: str) -> str:
    h = format(clock_ms * 10000 + 122192928000000000, "015x")
    m = hashlib.md5(key.encode("utf-8")).hexdigest()
    return f"{h[7:15]}-{h[3:7]}-1{h[0:3]}-8{m[0:3]}-{m[3:15]}"


def test_row_ids(case):
    spark, root, rows, _ = case
    got = {(r.partition, r.offset, r.pos): r.uuid for r in trade_log.trade_row_ids(spark, root).collect()}
    assert len(got) == len(rows) == len(set(got.values()))
    for r in rows:
        key = f"{r['topic']}|{r['partition']}|{r['offset']}|{r['pos']}"
        assert got[(r["partition"], r["offset"], r["pos"])] == _py_time_uuid(r["log_us"] // 1000, key)


def test_time_uuid_known_answer(spark):
    row = spark.range(1).select(time_uuid(F.lit(T0 + 1000), F.lit("x")).alias("u")).first()
    assert row.u == "b5651680-a838-11ee-89dd-4e461268c803"
    key = spark.range(1).select(log_position_key(F.lit("trades"), F.lit(3), F.lit(17), F.lit(0)).alias("k"))
    assert key.first().k == "trades|3|17|0"


def test_avro_round_trip(case):
    spark, root, rows, bad = case
    result = trade_log.avro_round_trip(spark, root).collect()
    total = pq.read_table(f"{root}/trade_log.parquet").num_rows
    assert len(result) == total - bad
    originals = {(r["partition"], r["offset"]): r["value"]
                 for r in pq.read_table(f"{root}/trade_log.parquet").to_pylist()}
    for r in result:
        assert plain_envelopes.decode(bytes(r.reencoded)) == plain_envelopes.decode(originals[(r.partition, r.offset)])
        assert r.same == (bytes(r.reencoded) == originals[(r.partition, r.offset)])


def test_windows_on_hand_cases(spark):
    # Made-up trades: (symbol, seconds after T0, price, volume).
    pts = [("A", 1, 10, 2), ("A", 14, 20, 2), ("B", 2, 5, 1), ("A", 60, 30, 3), ("A", 61, 10, 1),
           ("A", 3, 100, 4), ("A", 50, 20, 2)]
    df = (spark.createDataFrame([(i, s, float(p), float(v), T0 + sec * 1000) for i, (s, sec, p, v) in enumerate(pts)],
                                "pos int, symbol string, price double, volume double, t long")
          .withColumn("trade_timestamp", F.timestamp_millis("t")))
    tumbling = {(r.symbol, (_ms(r.window_start) - T0) // 1000): r.price_volume_multiply
                for r in averages.avg_notional_windows(df).collect()}
    assert tumbling == pytest.approx({("A", 0): 460 / 3, ("A", 45): 40, ("A", 60): 50, ("B", 0): 5})
    sliding = {(r.symbol, (_ms(r.window_start) - T0) // 1000): r.price_volume_multiply
               for r in averages.avg_notional_windows(df, slide="5 seconds").collect()}
    assert sliding == pytest.approx({
        ("A", -10): 210, ("A", -5): 210, ("A", 0): 460 / 3, ("A", 5): 40, ("A", 10): 40,
        ("A", 40): 40, ("A", 45): 40, ("A", 50): 140 / 3, ("A", 55): 50, ("A", 60): 50,
        ("B", -10): 5, ("B", -5): 5, ("B", 0): 5})
    for bucket_ms in (15_000, 20_000, 60_000):
        trailing = {((r.trade_timestamp.timestamp() * 1000 - T0) // 1000, r.symbol): r.avg_notional_15s
                    for r in averages.avg_notional_trailing(df, ["pos"], bucket_ms=bucket_ms).collect()}
        assert trailing == pytest.approx({(1, "A"): 20, (3, "A"): 210, (14, "A"): 460 / 3, (50, "A"): 40,
                                          (60, "A"): 65, (61, "A"): 140 / 3, (2, "B"): 5})


def _directory(root):
    return {r["symbol"] for r in pq.read_table(f"{root}/symbol_directory.parquet").to_pylist()
            if r["symbol"] is not None}


def test_symbol_validation_and_subscriptions(case):
    spark, root, rows, _ = case
    listed = _directory(root)
    flags = {(r.partition, r.offset, r.pos): r.valid for r in trade_log.trade_symbol_validation(spark, root).collect()}
    assert flags == {(r["partition"], r["offset"], r["pos"]): r["symbol"] in listed for r in rows}

    sums, counts = defaultdict(float), defaultdict(int)
    for r in rows:
        if r["symbol"] in listed:
            sums[r["symbol"]] += r["price"] * r["volume"]
            counts[r["symbol"]] += 1
    got = {r.symbol: (r.price_volume_multiply, r.trades) for r in trade_log.validated_avg_notional(spark, root).collect()}
    assert set(got) == set(sums)
    for s in sums:
        assert got[s][1] == counts[s] and math.isclose(got[s][0], sums[s] / counts[s], rel_tol=1e-9)

    terms = {r["term"] for r in pq.read_table(f"{root}/ticker_requests.parquet").to_pylist()}
    subscribed = terms & listed
    keys = {(r.partition, r.offset, r.pos) for r in trade_log.validated_subscription(spark, root).collect()}
    assert keys == {(r["partition"], r["offset"], r["pos"]) for r in rows if r["symbol"] in subscribed}

    keys = {(r.partition, r.offset, r.pos) for r in trade_log.subscribed_trades(spark, root).collect()}
    assert keys == {(r["partition"], r["offset"], r["pos"]) for r in rows if r["symbol"] == "ORBIX:ZQNUSDT"}
    assert trade_log.subscribed_trades(spark, root, []).count() == 0


def test_backfill_keeps_last_trade_by_log_position(case):
    spark, root, rows, _ = case
    best = {}
    for r in rows:
        key = (r["symbol"], r["t"])
        order = (r["log_us"], r["partition"], r["offset"], r["pos"])
        if key not in best or order > best[key][0]:
            best[key] = (order, r)
    table = trade_log.backfill_trades_table(spark, root).collect()
    assert len(table) == len(best) == len({r.uuid for r in table})
    for row in table:
        _, want = best[(row.symbol, _ms(row.trade_timestamp))]
        assert (row.price, row.volume) == (want["price"], want["volume"])


def test_published_frames_decode_to_accepted_envelopes(spark, data_dir):
    from tradewire.plans import frames as frame_plans
    from tradewire.plans import streams

    root = f"{data_dir}/odd"
    published = streams.feed_to_trade_topic(spark, root).collect()
    envelopes = {r.frame_id: r for r in frame_plans.envelopes(spark, root).collect()}
    assert sorted(r.frame_id for r in published) == sorted(envelopes)
    for r in published:
        env = envelopes[r.frame_id]
        decoded = plain_envelopes.decode(bytes(r.value))
        assert decoded["type"] == env.type
        assert decoded["data"] == [t.asDict() for t in env.data]
    log = pq.read_table(f"{root}/trade_log.parquet").to_pylist()
    ends = defaultdict(lambda: -1)
    for r in log:
        ends[r["partition"]] = max(ends[r["partition"]], r["offset"])
    by_partition = defaultdict(list)
    for r in published:
        assert r.partition in ends
        by_partition[r.partition].append((r.offset, r.frame_id))
    for p, items in by_partition.items():
        items.sort()
        assert [o for o, _ in items] == list(range(ends[p] + 1, ends[p] + 1 + len(items)))
        assert [f for _, f in items] == sorted(f for _, f in items)


def test_backfill_rerun_replaces_table_and_validation_splits(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    table = str(tmp_path / "trades")
    first = trade_log.backfill_trades_table(spark, root, table).count()
    assert trade_log.backfill_trades_table(spark, root, table).count() == first
    flagged = trade_log.trade_symbol_validation(spark, root, str(tmp_path / "valid"), str(tmp_path / "unlisted"))
    valid = flagged.where("valid").count()
    assert shared_table.read_writes(spark, str(tmp_path / "valid")).count() == valid
    assert spark.read.parquet(str(tmp_path / "unlisted")).count() == flagged.count() - valid


def test_ingest_latency(case):
    spark, root, rows, _ = case
    delays = defaultdict(list)
    for r in rows:
        delays[r["symbol"]].append(r["log_us"] // 1000 - r["t"])
    got = {r.symbol: r for r in trade_log.ingest_latency(spark, root).collect()}
    assert set(got) == set(delays)
    for s, d in delays.items():
        g = got[s]
        assert g.trades == len(d) and g.max_delay_ms == max(d)
        assert math.isclose(g.mean_delay_ms, sum(d) / len(d), rel_tol=1e-9)
        assert math.isclose(g.share_over_delay, sum(x > 15_000 for x in d) / len(d), rel_tol=1e-9)
        assert min(d) <= g.p99_delay_ms <= max(d)


@pytest.mark.parametrize("bucket_ms", [60_000, 15_000, 20_000])
def test_trailing_average_for_any_bucket(case, bucket_ms):
    from tradewire.operators.averages import avg_notional_trailing

    spark, root, rows, _ = case
    by_symbol = defaultdict(list)
    for r in rows:
        by_symbol[r["symbol"]].append((r["t"], r["price"] * r["volume"]))
    for pts in by_symbol.values():
        pts.sort()
    result = avg_notional_trailing(trade_log.trades(spark, root), ["partition", "offset", "pos"],
                                   bucket_ms=bucket_ms)
    got = {(r.partition, r.offset, r.pos): r.avg_notional_15s for r in result.collect()}
    assert len(got) == len(rows)
    for r in rows:
        pts = by_symbol[r["symbol"]]
        lo = bisect.bisect_left(pts, (r["t"] - 14_999, -math.inf))
        hi = bisect.bisect_right(pts, (r["t"], math.inf))
        vals = [x for _, x in pts[lo:hi]]
        assert math.isclose(got[(r["partition"], r["offset"], r["pos"])], sum(vals) / len(vals),
                            rel_tol=1e-9, abs_tol=1e-12)


def test_envelope_subscription_keeps_the_same_trades(case):
    from tradewire.operators.symbols import subscribe_envelopes
    from tradewire.operators.trades import flatten_envelopes

    spark, root, rows, _ = case
    decoded = trade_log.decoded_records(spark, root).where("ok")
    for wanted in (["ORBIX:ZQNUSDT"], ["RQP", "nope"], []):
        kept = flatten_envelopes(subscribe_envelopes(decoded, wanted), keep=["partition", "offset"]).collect()
        assert sorted((r.symbol, r.price, r.volume) for r in kept) == sorted(
            (r["symbol"], r["price"], r["volume"]) for r in rows if r["symbol"] in wanted)
