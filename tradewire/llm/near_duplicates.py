"""Groups of documents whose word shingles overlap: a join without loss or full pairs.

Two sets of five-word shingles that are similar enough must share a shingle among
the first few of each, under any order of all shingles. The first order puts rare
shingles first, so common passages hardly ever bring documents together. Pairs
found by it must also share such a prefix under two more orders before their sets
are compared.

Equal sets are one class from the start. Classes that share a prefix shingle are
not paired with each other: each group that is still apart is compared with the one
that has the shingle foremost, round by round, and linked groups merge. When that
links nothing more, all remaining pairs between different groups are compared, so no
link is lost, while thousands of near copies cost one comparison each.

Defined cases: documents of one to four words are one shingle; null, empty and blank
texts have none and are linked with nothing; repeated rows are copies; an empty
table gives an empty result. Shingles and sets are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tradewire.llm.components import connected_components
from tradewire.llm.storage import discard, doc_id, row_key, small_side, stored
from tradewire.llm.words import mix, span_hashes, text_blocks, window_hashes, word_bounds
from tradewire.sources.tables import read_table

SIZE = 5  # words of a shingle
PERCENT = 80  # least share of common shingles in all shingles of two documents
COMMON = 200_000  # shingles whose frequency takes part in the first order; any number gives the same links
_ORDERS = (np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344), np.uint64(0xA4093822299F31D0))


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its different shingles."""
    for _, data, offsets in text_blocks(column):
        starts, ends, first_word = word_bounds(data, offsets)
        words = span_hashes(data, starts, ends)
        windows = window_hashes(words, SIZE)
        for first, last in zip(first_word[:-1], first_word[1:]):
            if last - first >= SIZE:
                yield np.unique(windows[first:last - SIZE + 1])
            else:
                yield mix(window_hashes(words[first:last], last - first)[:1] + np.uint64(last - first)) if last > first else words[:0]


def _prefix_length(n: int) -> int:
    return n - -(-PERCENT * n // 100) + 1


def _prefix(shingles: np.ndarray, seed: np.uint64, frequency: np.ndarray | int = 0) -> np.ndarray:
    """Places of the first shingles by frequency, then by a hash of their own."""
    rank = mix(shingles ^ seed) >> np.uint64(24) | np.asarray(np.minimum(frequency, 0xFFFFFF), np.uint64) << np.uint64(40)
    return np.argsort(rank, kind="stable")[:_prefix_length(len(shingles))]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate([np.zeros(0, np.uint64), *arrays])
    return pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int64),
                                         _signed(flat)).cast(pa.list_(pa.int64()))


def _short_lists(arrays: list[np.ndarray]) -> pa.Array:
    """As ``_lists``, with the lower 32 bits of each value."""
    flat = np.concatenate([np.zeros(0, np.uint64), *arrays]).astype(np.uint32).view(np.int32)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(flat))


def common_shingles(docs: DataFrame, most: int = COMMON) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` frequent shingles and about how many documents have them.

    Tasks count the shingles of all their documents and report those that occur
    more than once among about four million. The result only orders shingles.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def report() -> pa.RecordBatch:
            shingles, times = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([_signed(shingles[times > 1]), pa.array(times[times > 1])], ["shingle", "n"])

        for batch in batches:
            for shingles in shingle_sets(batch["text"]):
                held.append(shingles)
                size += len(shingles)
                if size > 4_000_000:
                    yield report()
                    held, size = [], 0
        if held:
            yield report()

    counted = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    table = counted.where("n > 3").orderBy(F.desc("n"), "shingle").limit(most).toArrow()  # bounded by ``most``
    shingles, n = table["shingle"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], n[order]


def _sets_with_prefixes(docs: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(_doc, _text, n, set_id, prefix, rare): the first ``rare`` shingles of the prefix are no common ones."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(common)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, times = shared.value
        for batch in batches:
            sizes, ids, firsts, rare = [], [], [], []
            for shingles in shingle_sets(batch["text"]):
                sizes.append(len(shingles))
                if not len(shingles):
                    ids.append(None)
                    firsts.append(shingles)
                    rare.append(0)
                    continue
                ids.append(int((mix(shingles * _ORDERS[2]).sum() ^ np.uint64(len(shingles))).view(np.int64)))
                frequency = np.zeros(len(shingles), np.int64)
                if len(names):
                    at = np.minimum(np.searchsorted(names, shingles), len(names) - 1)
                    frequency = np.where(names[at] == shingles, times[at], 0)
                places = _prefix(shingles, _ORDERS[0], frequency)
                firsts.append(shingles[places])
                rare.append(int((frequency[places] == 0).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["_doc"], batch["_text"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), _lists(firsts), pa.array(rare, pa.int64())],
                ["_doc", "_text", "n", "set_id", "prefix", "rare"])

    return docs.select(*[c.alias(k) for k, c in row_key().items()], "text").mapInArrow(
        prefixes, "_doc long, _text long, n long, set_id long, prefix array<long>, rare long")


def _shared_postings(sets: DataFrame) -> DataFrame:
    """(shingle, place, n, set_id) for prefix shingles that more than one set may have."""
    classes = sets.where("set_id is not null").groupBy("set_id").agg(
        F.any_value(F.struct("n", "rare", "prefix")).alias("_c")).select("set_id", "_c.*")
    postings = classes.select(F.posexplode("prefix").alias("place", "shingle"), "n", "set_id", "rare")
    alone = F.count(F.lit(1)).over(Window.partitionBy("shingle")) == 1
    rare = postings.where("place < rare").withColumn("_alone", alone).where("not _alone")
    return stored(postings.where("place >= rare").drop("rare").union(rare.drop("rare", "_alone")).select("shingle", "place", "n", "set_id"))


def _needed(n: Column, other: Column) -> Column:
    """Shingles that sets of these sizes must have in common."""
    return F.ceil(PERCENT * (n + other) / (100 + PERCENT))


def _may_match(a: str, b: str) -> Column:
    """Whether two sets may be similar if the given postings are of their first common shingle."""
    n, other = F.col(f"{a}.n"), F.col(f"{b}.n")
    return F.least(n - F.col(f"{a}.place"), other - F.col(f"{b}.place")) >= _needed(n, other)


def _whole_sets(docs: DataFrame, sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_id, shingles, second, third) of the wanted sets, read again from one document of each.

    ``second`` and ``third`` are the prefixes under the other orders, shortened to 32 bits.
    """
    rows = stored(sets.select("set_id", "_doc", "_text").join(wanted, "set_id", "left_semi")
                  .groupBy("set_id").agg(F.min(F.struct("_doc", "_text")).alias("_row")).select("set_id", "_row.*"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch["text"]))
            prefixes = [[s[_prefix(s, seed)] for s in found] for seed in _ORDERS[1:]]
            yield pa.RecordBatch.from_arrays([batch["set_id"], _lists(found), *[_short_lists(p) for p in prefixes]],
                                             ["set_id", "shingles", "second", "third"])

    chosen = docs.select("text", *[c.alias(k) for k, c in row_key().items()]).join(small_side(rows), ["_doc", "_text"])
    whole = stored(chosen.select("set_id", "text").mapInArrow(
        read, "set_id long, shingles array<long>, second array<int>, third array<int>"))
    if not whole.groupBy("set_id").count().where("count > 1").isEmpty():  # rows that repeat wholly
        repeated, whole = whole, stored(whole.dropDuplicates(["set_id"]))
        discard(repeated)
    discard(rows)
    return whole


class _SimilarPairs:
    """Compares pairs of sets; each set is read at most once."""

    def __init__(self, docs: DataFrame, sets: DataFrame) -> None:
        self.docs, self.sets, self.read = docs, sets, []

    def _whole(self) -> DataFrame:
        return reduce(DataFrame.union, self.read)

    def _beside(self, pairs: DataFrame, columns: list[str]) -> DataFrame:
        """``pairs`` with the given columns of both sets, as a_... and b_...."""
        for side in ("a", "b"):
            one = self._whole().select(F.col("set_id").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns])
            pairs = pairs.join(one, side)
        return pairs

    def among(self, pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` (a, b, ...) that share a prefix under each order, and then enough shingles."""
        pairs = stored(pairs)
        if pairs.isEmpty():
            return pairs
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        if self.read:
            wanted = wanted.join(self._whole().select("set_id"), "set_id", "left_anti")
        self.read.append(_whole_sets(self.docs, self.sets, wanted))
        left = self._beside(pairs, ["second", "third"]).where(
            F.arrays_overlap("a_second", "b_second") & F.arrays_overlap("a_third", "b_third")).select(*pairs.columns)
        common = F.size(F.array_intersect("a_shingles", "b_shingles"))
        similar = stored(self._beside(left, ["shingles"]).where(
            common >= _needed(F.size("a_shingles"), F.size("b_shingles"))).select(*pairs.columns))
        discard(pairs)
        return similar


def _pairs(matched: DataFrame) -> DataFrame:
    """(a, b, a_root, b_root): the different pairs of sets whose postings x and y met."""
    x, y = (F.struct(F.col(f"{p}.set_id").alias("set_id"), F.col(f"{p}.root").alias("root")) for p in "xy")
    return matched.select(F.least(x, y).alias("_a"), F.greatest(x, y).alias("_b")).distinct().select(
        F.col("_a.set_id").alias("a"), F.col("_b.set_id").alias("b"), F.col("_a.root").alias("a_root"), F.col("_b.root").alias("b_root"))


def _linked_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, root) for sets that are linked with another one."""
    postings = _shared_postings(sets)
    similar = _SimilarPairs(docs, sets)
    groups = stored(docs.sparkSession.createDataFrame([], "node long, root long"))
    final = False
    while True:
        grouped = (postings.join(groups, F.col("set_id") == F.col("node"), "left")
                   .select("shingle", "place", "n", "set_id", F.coalesce("root", "set_id").alias("root")))
        # For each shingle, the foremost posting of each group that has it.
        heads = stored(grouped.groupBy("shingle", "root").agg(F.min(F.struct("place", "n", "set_id", "root")).alias("head")))
        leaders = heads.groupBy("shingle").agg(F.min("head").alias("leader"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
        if final:
            apart = grouped.join(leaders.select("shingle"), "shingle", "left_semi")
            met = apart.alias("x").join(apart.alias("y"), (F.col("x.shingle") == F.col("y.shingle"))
                                        & (F.col("x.root") < F.col("y.root")) & _may_match("x", "y"))
        else:
            met = (heads.join(leaders, "shingle").where("head.set_id != leader.set_id")
                   .select(F.col("head").alias("x"), F.col("leader").alias("y")).where(_may_match("x", "y")))
        found = similar.among(_pairs(met))
        discard(heads)
        if not found.isEmpty():
            older, groups = groups, _merged(groups, found)
            discard(older, found)
        elif not final:
            final = True
            continue
        if final:
            discard(postings, *similar.read)
            return groups


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, root) after ``links`` between their roots, or between sets that had no group yet."""
    moved = connected_components(links.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")))
    older = groups.join(moved.select(F.col("node").alias("root"), F.col("root").alias("to")), "root", "left").select(
        "node", F.coalesce("to", "root").alias("root"))
    return stored(older.union(moved.join(groups, "node", "left_anti").select("node", "root")))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(_doc, _text, n_shingles, group) for every row of ``docs``.

    ``group`` is the key (_doc, _text) of the group's first document: the least
    one reachable over links, which may be the document itself.
    """
    sets = stored(_sets_with_prefixes(docs, common_shingles(docs)))
    linked = _linked_sets(docs, sets)
    rows = (sets.select("_doc", "_text", "n", "set_id").join(linked, F.col("set_id") == F.col("node"), "left")
            .withColumn("root", F.coalesce("root", "set_id")).drop("node"))
    firsts = rows.where("root is not null").groupBy("root").agg(F.min(F.struct("_doc", "_text")).alias("group"))
    return (rows.join(firsts, "root", "left")
            .select("_doc", "_text", F.col("n").alias("n_shingles"), F.coalesce("group", F.struct("_doc", "_text")).alias("group")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with the first document of each group of near duplicates; of rows that repeat wholly, one."""
    groups = near_duplicate_groups(docs).where(F.struct("_doc", "_text") == F.col("group"))
    kept = stored(groups.groupBy("_doc", "_text").agg((F.count(F.lit(1)) > 1).alias("_again")))
    rows = docs.withColumns(row_key()).join(small_side(kept), ["_doc", "_text"])
    if not kept.where("_again").isEmpty():
        rows = rows.where(~F.col("_again")).union(rows.where("_again").dropDuplicates(["_doc", "_text"]))
    return rows.select(*docs.columns)


def grouped_documents(spark: SparkSession, root: str) -> DataFrame:
    """Set size and near-duplicate component of every document."""
    groups = near_duplicate_groups(read_table(spark, root, "documents").select("doc_id", "text"))
    return groups.select(doc_id().alias("doc_id"), "n_shingles", F.col("group._doc").alias("component_id"))
