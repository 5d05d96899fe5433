"""Global-order helpers against plain Python, with groups split over chunks."""

import random
import re

import pytest

from tradewire.operators.ordering import (number_rows, number_rows_within, previous_in_group,
                                          running_max_before)


@pytest.fixture(scope="module")
def rows():
    # Made-up rows for the test: a skewed group column, unique (grp, seq), random values with ties.
    rng = random.Random(7)
    out = []
    for seq in range(600):
        grp = 0 if rng.random() < 0.6 else rng.randint(1, 5)
        out.append((grp, seq, rng.randint(0, 40)))
    return out


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame(rows, "grp int, seq long, val long")


@pytest.mark.parametrize("chunks", [1, 3, 7])
def test_number_rows(df, rows, chunks):
    got = {(r.grp, r.seq): r.position for r in number_rows(df, ["val", "seq"], "position", chunks).collect()}
    expected = {(g, s): i for i, (g, s, v) in enumerate(sorted(rows, key=lambda r: (r[2], r[1])))}
    assert got == expected


@pytest.mark.parametrize("chunks", [1, 3, 7])
def test_number_rows_within(df, rows, chunks):
    got = {(r.grp, r.seq): r.n for r in number_rows_within(df, "grp", ["seq"], "n", chunks).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        for i, (_, s, _) in enumerate(sorted(r for r in rows if r[0] == g)):
            expected[(g, s)] = i
    assert got == expected


def test_numbering_within_groups_on_odd_rows(spark):
    # Made-up rows for the test: a repeated row, a row without a place in the order and one without a group.
    odd = spark.createDataFrame([(1, 5), (1, 5), (1, None), (2, 9), (None, 4)], "grp int, seq long")
    got = sorted(map(tuple, number_rows_within(odd, "grp", ["seq"], "n", 3).select("grp", "n", "seq").collect()))
    assert got == [(1, 0, None), (1, 1, 5), (1, 2, 5), (2, 0, 9)]
    assert number_rows_within(odd.where("seq > 9"), "grp", ["seq"], "n", 3).isEmpty()


def test_numbering_within_groups_moves_no_row_after_the_chunks(df):
    plan = number_rows_within(df, "grp", ["seq"], "n", 3)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange (hash|range|Single)|Window", plan)


@pytest.mark.parametrize("chunks", [1, 3, 7])
def test_running_max_before(df, rows, chunks):
    got = {(r.grp, r.seq): r.m for r in running_max_before(df, ["seq"], "val", "m", chunks).collect()}
    best, expected = None, {}
    for g, s, v in sorted(rows, key=lambda r: r[1]):
        expected[(g, s)] = best
        best = v if best is None else max(best, v)
    assert got == expected


@pytest.mark.parametrize("chunks", [1, 3, 7])
def test_previous_in_group(df, rows, chunks):
    got = {(r.grp, r.seq): r.prev for r in previous_in_group(df, "grp", ["grp", "seq"], "val", "prev", chunks).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        prev = None
        for _, s, v in sorted(r for r in rows if r[0] == g):
            expected[(g, s)] = prev
            prev = v
    assert got == expected
