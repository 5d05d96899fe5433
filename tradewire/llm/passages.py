"""Passages that repeat across documents, also with small changes, by collinear chaining.

Seeds are runs of eight words, picked so that any two texts with 19 equal words in a
row share one. All documents with a seed are matched with the first of them, never
with each other. The matches of a document and such a partner are chained: in both
texts they must move forward, gaps cost points, and a Fenwick tree finds the best
predecessor of each match. Every match is in one chain. Chains are then extended and
aligned word by word; one that spans too much different text, such as the body between
a common header and footer, is cut there and each part counts for itself.
Stretches that several partners explain in part are joined into one passage.

The first document with a seed may share no more than a short phrase. Seeds whose chain
is too short are therefore matched once more, in pairs that span 20 words: whichever
document is the first with such a pair shares enough for a chain.

Defined cases: null, empty and short texts have no passages; texts of any length are
read whole; repeated rows are one document, which does not repeat itself; a passage
that occurs twice within one document only is none; an empty table gives none.
Positions count words, the end exclusive.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewire.llm.storage import doc_id, row_key, small_side, stored
from tradewire.llm.words import span_hashes, text_blocks, window_hashes, word_bounds
from tradewire.sources.tables import read_table

SEED, SPREAD = 8, 12  # words of a seed; seeds among which the least one is picked
GAP_COST = 0.05  # for each word between two chained seeds, in words of matched text
SPAN = "start int, end int, other_start int, other_end int"
_PAIR = ["_doc", "_text", "other_doc", "other_text"]


def _documents(column: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text."""
    for _, data, offsets in text_blocks(column):
        starts, ends, first_word = word_bounds(data, offsets)
        words = span_hashes(data, starts, ends)
        for first, last in zip(first_word[:-1], first_word[1:]):
            yield words[first:last]


def _seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the seeds: the least hash in every ``SPREAD`` successive runs."""
    runs = window_hashes(words, SEED)
    if len(runs) < SPREAD:
        return np.zeros(0, np.int64), runs[:0]
    least = np.lib.stride_tricks.sliding_window_view(runs, SPREAD).argmin(1)
    places = np.unique(least + np.arange(len(least)))
    found = runs[places]
    # Where a text repeats a few words over and over, the first such seed should meet the first, the next the next.
    number = np.arange(len(found), dtype=np.uint64)
    fresh = np.concatenate([[True], found[1:] != found[:-1]])
    return places, found + np.uint64(0x9E3779B97F4A7C15) * (number - np.maximum.accumulate(np.where(fresh, number, np.uint64(0))))


def _seed_table(docs: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_seeds(words) for words in _documents(batch["text"])]
            row = np.repeat(np.arange(len(found)), [len(places) for places, _ in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([h for _, h in found]).view(np.int64)), batch["_doc"].take(pa.array(row)),
                 batch["_text"].take(pa.array(row)), pa.array(np.concatenate([p for p, _ in found]), pa.int32())],
                ["seed", "_doc", "_text", "place"])

    keyed = docs.select("text", *[c.alias(k) for k, c in row_key().items()])
    return keyed.mapInArrow(read, "seed long, _doc long, _text long, place int")


def _matches(seeds: DataFrame) -> DataFrame:
    """Each seed of a document with the place where the first document has it."""
    firsts = seeds.groupBy("seed").agg(F.min(F.struct("_doc", "_text", "place")).alias("_first"),
                                       F.max(F.struct("_doc", "_text")).alias("_last"))
    shared = (firsts.where((F.col("_first._doc") != F.col("_last._doc")) | (F.col("_first._text") != F.col("_last._text")))
                    .select("seed", F.col("_first._doc").alias("other_doc"), F.col("_first._text").alias("other_text"),
                            F.col("_first.place").alias("other_place")))
    return (seeds.join(shared, "seed")
            .where((F.col("_doc") != F.col("other_doc")) | (F.col("_text") != F.col("other_text"))))


def chain(places: list[int], others: list[int]) -> list[list[int]]:
    """Chains of matches sorted by place, the best first; each match is in exactly one.

    A chain's score is the text its seeds cover less the cost of its gaps. The
    Fenwick tree holds, for every place in the other text, the best chain that ends
    before it, with costs counted from the beginning of both texts.
    """
    ranks = sorted(set(others))
    tree = [(-1.0, -1)] * (len(ranks) + 1)
    scores, previous = [], []
    waiting: list[int] = []  # matches at the current place, which cannot precede each other
    for i, (place, other) in enumerate(zip(places, others)):
        if waiting and places[waiting[0]] != place:
            for j in waiting:
                at = bisect_left(ranks, others[j]) + 1
                entry = (scores[j] + GAP_COST * (places[j] + others[j]), j)
                while at < len(tree):
                    tree[at] = max(tree[at], entry)
                    at += at & -at
            waiting = []
        at, found = bisect_left(ranks, other), (-1.0, -1)
        while at:
            found = max(found, tree[at])
            at -= at & -at
        score, before = float(SEED), -1
        if found[1] >= 0:
            last = found[1]
            gain = min(SEED, place - places[last], other - others[last])
            joined = found[0] - GAP_COST * (place + other) + gain
            if joined > score:
                score, before = joined, last
        scores.append(score)
        previous.append(before)
        waiting.append(i)
    chains, free = [], [True] * len(scores)
    for i in sorted(range(len(scores)), key=scores.__getitem__, reverse=True):
        path = []
        while i >= 0 and free[i]:  # what a better chain has taken stays there
            free[i] = False
            path.append(i)
            i = previous[i]
        if path:
            chains.append(path[::-1])
    return chains


def _gaps(places: list[int], others: list[int], path: list[int]) -> list[int]:
    """(end, start, other end, other start) of the text between runs of touching seeds, in one list."""
    gaps = []
    for i, j in zip(path, path[1:]):
        ahead, other_ahead = places[j] - places[i], others[j] - others[i]
        if ahead != other_ahead or ahead > SEED:
            seed = min(SEED, ahead, other_ahead)
            gaps += [places[i] + seed, places[j], others[i] + seed, others[j]]
    return gaps


def _pairs(seeds: DataFrame, left: DataFrame) -> DataFrame:
    """Matches of those seeds that are in ``left``, by pairs of them at the same distance instead of one by one."""
    ahead = Window.partitionBy("_doc", "_text").orderBy("place").rangeBetween(SPREAD, 2 * SPREAD - 1)
    pairs = (seeds.join(small_side(left), "seed", "left_semi")
             .withColumn("_next", F.first(F.struct("seed", "place")).over(ahead)).where("_next is not null")
             .withColumn("_apart", F.col("_next.place") - F.col("place"))
             .select(F.xxhash64("seed", "_next.seed", "_apart").alias("seed"), "_doc", "_text", "place", "_apart"))
    both = _matches(pairs).withColumn("_on", F.explode(F.array(F.lit(0), "_apart")))
    return both.withColumns({"place": F.col("place") + F.col("_on"), "other_place": F.col("other_place") + F.col("_on")})


def _chains(matches: DataFrame, least: int) -> DataFrame:
    """All chains for each document and partner; those below ``least`` words have their seeds in ``left``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*held, batch])
            keys = np.stack([table[c].to_numpy() for c in _PAIR], 1)
            breaks = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            done = breaks[-1] if len(breaks) else 0  # the last pair may go on in the next batch
            yield chained(table.slice(0, done), np.concatenate([[0], breaks]))
            held = table.slice(done).to_batches()
        if held:
            table = pa.Table.from_batches(held)
            yield chained(table, np.array([0, len(table)]))

    def chained(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
        places, others = table["place"].to_pylist(), table["other_place"].to_pylist()
        seeds = table["seed"].to_numpy()
        rows, spans, gaps, left = [], [], [], []
        for a, b in zip(bounds[:-1], bounds[1:]):
            here, there = places[a:b], others[a:b]
            for path in chain(here, there):
                first, last = path[0], path[-1]
                enough = here[last] + SEED - here[first] >= least
                rows.append(a)
                spans.append((here[first], here[last] + SEED, there[first], there[last] + SEED))
                gaps.append(_gaps(here, there, path) if enough else None)
                left.append(None if enough else seeds[a + np.array(path)])
        numbers = np.array(spans, np.int32).reshape(-1, 4)
        keys = [table[c].take(pa.array(rows, pa.int64())).combine_chunks() for c in _PAIR]
        return pa.RecordBatch.from_arrays([*keys, *(pa.array(numbers[:, k]) for k in range(4)), pa.array(gaps, pa.list_(pa.int32())),
                                           pa.array(left, pa.list_(pa.int64()))],
                                          [*_PAIR, "start", "end", "other_start", "other_end", "gaps", "left"])

    ordered = matches.select(*_PAIR, "place", "other_place", "seed").repartition(*_PAIR).sortWithinPartitions(*_PAIR, "place", "other_place")
    return ordered.mapInArrow(read, ", ".join(f"{c} long" for c in _PAIR) + ", " + SPAN + ", gaps array<int>, left array<long>")


def _with_words(docs: DataFrame, spans: DataFrame, margin: int) -> DataFrame:
    """``spans`` (_doc, _text, start, end) with the hashes of their words, ``margin`` more at both sides."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = batch["start"].to_numpy(), batch["end"].to_numpy()
            words = [w[max(s - margin, 0):e + margin].view(np.int64) for w, s, e in zip(_documents(batch["text"]), starts, ends)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("_doc", "_text", "start", "end")), pa.array(words, pa.list_(pa.int64()))],
                                             ["_doc", "_text", "start", "end", "words"])

    keyed = docs.select("text", *[c.alias(k) for k, c in row_key().items()]).join(
        small_side(spans.select("_doc", "_text").distinct()), ["_doc", "_text"], "left_semi").dropDuplicates(["_doc", "_text"])
    return (keyed.join(spans, ["_doc", "_text"]).select("_doc", "_text", "start", "end", "text")
            .mapInArrow(read, "_doc long, _text long, start int, end int, words array<long>"))


def align(a: np.ndarray, b: np.ndarray, band: int = 24) -> int:
    """Number of equal words in a best alignment of two texts that stays near the diagonal."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    head = int(differ[0]) if len(differ) else n
    a, b = a[head:], b[head:]
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[::-1][:n] != b[::-1][:n])
    tail = int(differ[0]) if len(differ) else n
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    band += abs(len(a) - len(b))
    row = np.zeros(len(b) + 1, np.int32)  # most equal words of a[:i] and b[:j]
    for i, word in enumerate(a):
        low, high = max(i - band, 0), min(i + band + 1, len(b))
        if low >= high:
            break
        fresh = np.maximum(row[low + 1:high + 1], row[low:high] + (b[low:high] == word))
        row[low + 1:high + 1] = np.maximum.accumulate(np.maximum(fresh, row[low]))
        row[high + 1:] = row[high]
    return head + tail + int(row[-1])


def _segments(a: np.ndarray, b: np.ndarray, runs: np.ndarray, least_equal: float) -> list[tuple[int, int, int, int]]:
    """The parts of a chain in which enough words are equal.

    ``runs`` has a row (start, end, other start, other end) for each run of equal
    words. A part with too few equal words is cut where most of them differ, so
    that every run ends up in one part.
    """
    missing, equal = [], [0]
    for k in range(len(runs) - 1):
        x, y = a[runs[k, 1]:runs[k + 1, 0]], b[runs[k, 3]:runs[k + 1, 2]]
        head = _equal(x, y)
        tail = _equal(x[head:][::-1], y[head:][::-1])
        runs[k, [1, 3]] += head
        runs[k + 1, [0, 2]] -= tail
        same = align(x[head:len(x) - tail], y[head:len(y) - tail])
        missing.append(max(len(x), len(y)) - head - tail - same)
        equal.append(same)
    lengths = runs[:, 1] - runs[:, 0]
    total = np.cumsum(lengths + equal)  # equal words up to the end of each run
    found, parts = [], [(0, len(runs) - 1)]
    while parts:
        first, last = parts.pop()
        start, end, other_start, other_end = runs[first, 0], runs[last, 1], runs[first, 2], runs[last, 3]
        if total[last] - total[first] + lengths[first] >= least_equal * max(end - start, other_end - other_start):
            found.append((int(start), int(end), int(other_start), int(other_end)))
        else:
            cut = first + int(np.argmax(missing[first:last]))
            parts += [(first, cut), (cut + 1, last)]
    return found


def _aligned(least_equal: float, margin: int, least: int):
    """Arrow function: the parts (start, end, other start, other end) of the extended chain that agree, of ``least`` words or more."""
    names = ("start", "end", "other_start", "other_end")

    def run(start: pa.Array, end: pa.Array, other_start: pa.Array, other_end: pa.Array, gaps: pa.Array, words: pa.Array, others: pa.Array) -> pa.Array:
        out = []
        for s, e, t, f, gap, a, b in zip(*(x.to_pylist() for x in (start, end, other_start, other_end, gaps)), words, others):
            a, b = a.values.to_numpy(), b.values.to_numpy()
            i, j = min(s, margin), min(t, margin)  # where the chain begins in both slices
            before = _equal(a[:i][::-1], b[:j][::-1])
            after = _equal(a[i + e - s:], b[j + f - t:])
            whole = (i - before, i + e - s + after, j - before, j + f - t + after)
            x, y = a[whole[0]:whole[1]], b[whole[2]:whole[3]]
            if len(x) == len(y) and np.count_nonzero(x == y) >= least_equal * len(x):
                parts = [whole]
            else:
                inner = np.array(gap, np.int64).reshape(-1, 4) - [s - i, s - i, t - j, t - j]
                runs = np.stack([np.append(whole[0], inner[:, 1]), np.append(inner[:, 0], whole[1]),
                                 np.append(whole[2], inner[:, 3]), np.append(inner[:, 2], whole[3])], 1)
                parts = _segments(a, b, runs, least_equal)
            out.append([dict(zip(names, (p[0] + s - i, p[1] + s - i, p[2] + t - j, p[3] + t - j)))
                        for p in parts if p[1] - p[0] >= least])
        return pa.array(out, pa.list_(pa.struct([(c, pa.int32()) for c in names])))

    return F.arrow_udf(run, f"array<struct<{SPAN.replace(' int', ': int')}>>")


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def repeated_passages(docs: DataFrame, least: int = 50, least_equal: float = 0.8) -> DataFrame:
    """(_doc, _text, start, end, partner) for every passage of at least ``least`` words.

    ``partner`` is the doc_id of the first other document found to share part of it
    (null if that has none). ``least_equal`` is the share of equal words that an
    alignment must have.
    """
    margin = SEED + SPREAD
    seeds = stored(_seed_table(docs))
    first = stored(_chains(_matches(seeds), SEED + SPREAD))
    left = stored(first.select(F.explode("left").alias("seed")).distinct())
    second = stored(_chains(_pairs(seeds, left), SEED + SPREAD))
    chains = first.union(second).where("left is null").drop("left")
    own = chains.select("_doc", "_text", "start", "end").distinct()
    other = chains.select(F.col("other_doc").alias("_doc"), F.col("other_text").alias("_text"),
                          F.col("other_start").alias("start"), F.col("other_end").alias("end")).distinct()
    texts = stored(_with_words(docs, stored(own.union(other).distinct()), margin))
    partner = texts.select(F.col("_doc").alias("other_doc"), F.col("_text").alias("other_text"),
                           F.col("start").alias("other_start"), F.col("end").alias("other_end"), F.col("words").alias("other_words"))
    both = (chains.join(texts, ["_doc", "_text", "start", "end"])
            .join(partner, ["other_doc", "other_text", "other_start", "other_end"])
            .select(*_PAIR, F.inline(_aligned(least_equal, margin, SEED + SPREAD)(
                "start", "end", "other_start", "other_end", "gaps", "words", "other_words"))))
    spans = stored(both)
    sides = spans.select("_doc", "_text", "start", "end", F.col("other_doc").alias("partner")).union(
        spans.select("other_doc", "other_text", "other_start", "other_end", "_doc"))
    sides = sides.groupBy("_doc", "_text", "start", "end").agg(F.min("partner").alias("partner"))
    # Stretches that touch or nearly touch are one passage.
    in_doc = Window.partitionBy("_doc", "_text").orderBy("start", "end")
    reach = F.max("end").over(in_doc.rowsBetween(Window.unboundedPreceding, -1))
    islands = (sides.withColumn("_new", F.coalesce(F.col("start") > reach + 3, F.lit(True)).cast("int"))
               .withColumn("_island", F.sum("_new").over(in_doc.rowsBetween(Window.unboundedPreceding, 0))))
    return (islands.groupBy("_doc", "_text", "_island")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("partner").alias("partner"))
            .where(F.col("end") - F.col("start") >= least).drop("_island"))


def documents_with_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with another one."""
    found = repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select(doc_id().alias("doc_id"), "start", "end",
                        F.when(F.col("partner") != 2**63 - 1, F.col("partner")).alias("partner_doc_id"))
