"""Stretches of a text whose words repeat with a fixed period, at least four times over.

A run of period p equals itself shifted by p words, on at least as many words as
its least length leaves. So a window of that many words lies in both copies: such
windows are the seeds. Equal windows of one text are paired with their next
occurrence, whose distance (the lag) names a diagonal. Seeds on a diagonal extend each
other as long as they begin before the furthest place covered there, so no stretch
is compared twice. Windows double in length from one band of periods to the next, and
only those that occurred twice are looked at again: plain prose ends after the first band.

Defined cases: null, empty and blank texts have no words and no runs; a text of any
length is read whole; repeated rows each get their result; an empty table gives an
empty one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewire.llm.words import mix, span_hashes, text_blocks, window_hashes, word_bounds

LEAST_LENGTH = 6  # words of a run
LEAST_REPEATS = 4  # periods that a run holds

RESULT = "runs array<struct<start:long,length:long,period:long>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _overlap(period: int) -> int:
    """Words that the shortest run of ``period`` shares with itself shifted by one period."""
    return max(LEAST_LENGTH, LEAST_REPEATS * period) - period


def find_runs(words: np.ndarray, first_word: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run, by start and period.

    ``words`` are the word hashes of several texts in a row; ``first_word`` holds the
    number of each one's first word, and the total. No run goes beyond its text.
    """
    text = np.repeat(np.arange(len(first_word) - 1), np.diff(first_word))
    found = [np.zeros((0, 3), np.int64)]
    size = _overlap(1)
    seeds, windows = np.arange(len(words)), window_hashes(words, size)
    low = 1
    while True:
        seeds = seeds[seeds + size <= first_word[text[seeds] + 1]]  # windows that end in their text
        if not len(seeds):
            break
        names = windows[seeds] ^ mix(text[seeds].astype(np.uint64))
        order = np.argsort(names, kind="stable")
        same = names[order[1:]] == names[order[:-1]]
        here, later = seeds[order[:-1][same]], seeds[order[1:][same]]
        lag = later - here
        in_band = (lag >= low) & (lag < 2 * low)
        found.append(_extend(here[in_band], lag[in_band], size))
        again = np.zeros(len(seeds), bool)
        again[order[:-1][same]] = again[order[1:][same]] = True
        seeds, low = seeds[again], 2 * low
        longer = _overlap(low)
        windows = _lengthen(windows, words, size, longer)
        size = longer
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _lengthen(windows: np.ndarray, words: np.ndarray, size: int, longer: int) -> np.ndarray:
    """Hashes of windows of ``longer`` words, each from two overlapping windows of ``size`` words."""
    if longer > 2 * size:
        raise ValueError("windows can at most double")
    n = len(words) - longer + 1
    return windows[:0] if n <= 0 else mix(mix(windows[:n]) + windows[longer - size:longer - size + n])


def _extend(seeds: np.ndarray, lags: np.ndarray, size: int) -> np.ndarray:
    """Joins seeds of one diagonal that begin before the furthest word covered on it; keeps the stretches that are runs."""
    order = np.lexsort((seeds, lags))
    seeds, lags = seeds[order], lags[order]
    covered = seeds + size
    fresh = np.ones(len(seeds), bool)
    fresh[1:] = (lags[1:] != lags[:-1]) | (seeds[1:] >= covered[:-1])
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(seeds))[:len(first)] - 1
    length = covered[last] + lags[first] - seeds[first]
    runs = np.stack([seeds[first], length, lags[first]], axis=1)
    return runs[length >= np.maximum(LEAST_LENGTH, LEAST_REPEATS * lags[first])]


def _kept(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``n`` words stay when each run keeps its first period only."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(steps[:n]) == 0


def _scan(column: pa.Array) -> pa.Array:
    """For each text its runs, and its words without the repeated periods, joined by one space."""
    sizes, rows, collapsed = [0], [np.zeros((0, 3), np.int64)], []
    for _, data, offsets in text_blocks(column):
        starts, ends, first_word = word_bounds(data, offsets)
        runs = find_runs(span_hashes(data, starts, ends, lower=False), first_word)
        bounds = np.searchsorted(runs[:, 0], first_word)
        for k in range(len(offsets) - 1):
            own = runs[bounds[k]:bounds[k + 1]] - [first_word[k], 0, 0]
            words = data[offsets[k]:offsets[k + 1]].tobytes().split()
            if len(own):
                words = [words[i] for i in np.flatnonzero(_kept(len(words), own))]
            collapsed.append(b" ".join(words))
            sizes.append(len(own))
            rows.append(own)
    flat = np.concatenate(rows)
    runs = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], fields=list(_RUN))
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), runs)
    return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` (start, length, period; in words, by start) and ``collapsed``.

    ``collapsed`` holds the words outside of runs and each run's first period, joined
    by one space. Columns of these names are replaced.
    """
    rest = docs.drop("runs", "collapsed")
    found = rest.withColumn("_found", F.arrow_udf(_scan, RESULT)("text"))
    return found.select(*rest.columns, "_found.runs", "_found.collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    found = periodic_runs(docs).withColumn("_longest", longest)
    length, period = F.col("_longest.length"), -F.col("_longest.col3")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.col2")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
