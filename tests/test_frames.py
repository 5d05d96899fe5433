"""Feed-frame validation on hand-made frames."""

import pytest

from tests.conftest import assert_matches_sql
from tradewire.plans import frames as plans
from tradewire.plans.frames import frame_trades
from tradewire.sources import frames

# Made-up frames for the test, with the expected first failing reason (None: accepted).
FRAMES = [
    ('{"data":[{"c":["1",null],"p":10,"s":"A","t":1704067200123,"v":2}],"type":"trade","x":1}', None),
    ('{"data":[{"p":10,"s":"A","t":1,"v":2}],"type":"trade"}', None),
    ('{"data":[],"type":"trade"}', None),
    ('{"data":[],"type":"other"}', None),
    ('{"type":"ping"}', "no_data"),
    ('{oops', "malformed"),
    ('{"data":[{"p":"x","s":"A","t":1,"v":2}],"type":"trade"}', "bad_trade"),
    ('{"data":[{"p":1,"s":"A","t":1,"v":2},{"s":"A","t":2,"v":2}],"type":"trade"}', "bad_trade"),
    (None, "malformed"),
    ("", "malformed"),
    ("[1]", "malformed"),
    ('"text"', "malformed"),
    ('{"data":null,"type":"x"}', "no_data"),
    ('{"data":{"p":1},"type":"x"}', "no_data"),
    ('{"data":[],"type":null}', "no_type"),
    ('{"data":[],"type":5}', "no_type"),
    ('{"data":[{"p":1},"oops"]}', "no_type"),
    ('{"data":[null],"type":"t"}', "bad_trade"),
    ('{"data":[{"p":1,"s":"A","t":1.0,"v":2}],"type":"t"}', "bad_trade"),
    ('{"data":[{"p":1,"s":"A","t":99999999999999999999,"v":2}],"type":"t"}', "bad_trade"),
    ('{"data":[{"p":1,"s":5,"t":1,"v":2}],"type":"t"}', "bad_trade"),
    ('{"data":[{"p":1,"s":"A","t":1,"v":2,"c":[1]}],"type":"t"}', "bad_trade"),
    ('{"data":[{"p":1,"s":"A","t":1,"v":2,"c":"1"}],"type":"t"}', "bad_trade"),
    ('{"data":[{"p":true,"s":"A","t":1,"v":2}],"type":"t"}', "bad_trade"),
    ('{"data":[{"p":1,"s":"A","t":1,"v":2,"c":null}],"type":"t"}', None),
    ('{"data":[{"p":1.5e3,"s":"A B","t":-1,"v":2.25,"c":[]}] , "type" : "t"}', None),
]


@pytest.fixture(scope="module")
def landed(spark):
    rows = [(i, None, body) for i, (body, _) in enumerate(FRAMES)]
    df = spark.createDataFrame(rows, "frame_id bigint, received_at timestamp, body string")
    return df.unionByName(df.where("frame_id = 0"))  # frame 0 landed twice


def test_reasons(landed):
    got = {r.frame_id: r.reason for r in frames.check_frames(landed).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(FRAMES)}
    rejects = frames.frame_rejects(landed).collect()
    assert sorted(r.frame_id for r in rejects) == [i for i, (_, reason) in enumerate(FRAMES) if reason]


def test_envelopes_are_typed(landed):
    env = {r.frame_id: r for r in frames.accepted_envelopes(landed).collect()}
    assert sorted(env) == [i for i, (_, reason) in enumerate(FRAMES) if reason is None]
    first = env[0].data[0]
    assert (first.c, first.p, first.s, first.t, first.v) == (["1", None], 10.0, "A", 1704067200123, 2.0)
    assert env[1].data[0].c is None and env[2].data == [] and env[3].type == "other"
    assert env[25].data[0].s == "A B" and env[25].data[0].c == [] and env[25].data[0].p == 1500.0


def test_trades_count_a_twice_landed_frame_once(landed):
    rows = frame_trades(landed).collect()
    assert sorted((r.frame_id, r.pos) for r in rows) == [(0, 0), (1, 0), (24, 0), (25, 0)]
    conditions = {r.frame_id: r.trade_conditions for r in rows}
    assert conditions == {0: '["1",null]', 1: None, 24: None, 25: "[]"}


def _python_acceptance(body):
    """Acceptance rule written directly over Python's json module."""
    import json

    if not body:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("data"), list) or not isinstance(doc.get("type"), str):
        return None

    def number(x):
        return isinstance(x, (int, float)) and not isinstance(x, bool)

    for e in doc["data"]:
        if not isinstance(e, dict) or not all(k in e for k in "pstv"):
            return None
        c = e.get("c")
        if not (number(e["p"]) and number(e["v"]) and isinstance(e["s"], str)
                and isinstance(e["t"], int) and not isinstance(e["t"], bool) and -(1 << 63) <= e["t"] < (1 << 63)
                and (c is None or (isinstance(c, list) and all(x is None or isinstance(x, str) for x in c)))):
            return None
    return doc


@pytest.mark.parametrize("subset", ["sf0.01", "odd"])
def test_envelopes_match_python_json(spark, data_dir, subset):
    import pyarrow.parquet as pq

    from tradewire.plans import frames as frame_plans

    root = f"{data_dir}/{subset}"
    expected = {}
    for r in pq.read_table(f"{root}/feed_frames.parquet").to_pylist():
        doc = _python_acceptance(r["body"])
        if doc is not None:
            expected[r["frame_id"]] = (
                [(t.get("c"), float(t["p"]), t["s"], t["t"], float(t["v"])) for t in doc["data"]], doc["type"])
    got = {r.frame_id: ([(t.c, t.p, t.s, t.t, t.v) for t in r.data], r.type)
           for r in frame_plans.envelopes(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("subset", ["sf0.01", "odd"])
def test_recovered_trades(spark, data_dir, tmp_path, subset):
    root = f"{data_dir}/{subset}"
    for _ in range(2):  # a rerun replaces what the first one wrote
        assert_matches_sql(plans.recovered_trades(spark, root, f"{tmp_path}/sound", f"{tmp_path}/aside"), root, plans.RECOVERED_TRADES_SQL)
    sound, aside = spark.read.parquet(f"{tmp_path}/sound"), spark.read.parquet(f"{tmp_path}/aside")
    assert sound.count() > 0 < aside.count() and sound.join(aside, ["frame_id", "pos"]).isEmpty()
    assert sound.join(plans.frame_trades(spark.read.parquet(f"{root}/feed_frames.parquet")), "frame_id", "left_semi").isEmpty()
