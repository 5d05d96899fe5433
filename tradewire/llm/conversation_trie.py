"""The prefix tree of all conversations: what sharing common first turns would save.

Each different sequence of first turns is a node, the empty one the root. A tour
through the tree passes every node twice, on entering and on leaving it. These arcs
form one list, in which a node's arcs enclose those of its subtree, so a subtree's
sums are differences of two sums along the list, however deep or wide the tree is.

Defined cases: a null role or text is empty; turns are ordered by number, null first,
then by role, the first characters of the text and its hash, and repeated ones stay;
equal conversations share all nodes; no conversations give no nodes. Sequences are known
by 128-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewire.llm.list_ranking import sums_to_end
from tradewire.llm.storage import stored
from tradewire.llm.words import word_count
from tradewire.operators.ordering import number_rows

NODE = ["depth", "a", "b"]  # depth and hash of the turns up to a node
IDS = 1000  # conv_ids joined to one string at a time


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every conversation's prefixes: conv_id, NODE, the parent's hash (up_a, up_b), the last turn's words, and
    whether the conversation ends there."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.left(text, F.lit(32)).alias("head"),
                        F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"),
                        word_count(text).alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "head", "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = said.withColumns({"depth": F.row_number().over(order), "last": F.lead(F.lit(1)).over(order).isNull()}).withColumns(
        {"x": F.xxhash64("depth", "x"), "y": F.xxhash64("depth", "y")})
    return placed.withColumns({"a": F.bit_xor("x").over(so_far), "b": F.bit_xor("y").over(so_far)}).select(
        "conv_id", *NODE, F.col("a").bitwiseXOR(F.col("x")).alias("up_a"), F.col("b").bitwiseXOR(F.col("y")).alias("up_b"), "words", "last")


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """(NODE, ends_sha256) of the conversations (NODE, conv_id) that end at each node.

    The digest covers a node's conv_ids in ascending order, so one task reads them, in strings
    of at most ``IDS`` numbers, and holds a batch of these at a time.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*[batch[c].to_pylist() for c in [*NODE, "ids"]]):
                if key != node:
                    done += [(*node, state.hexdigest())] if node else []
                    node, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, state.hexdigest())])

    strings = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (strings.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids")
            .mapInArrow(digest, "depth int, a long, b long, ends_sha256 string"))


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], [*NODE, "ends_sha256"])


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs of the tour as a list: node v is entered by item 2v and left by item 2v + 1.

    Siblings have consecutive numbers, so leaving a node leads to the next number, and
    leaving the last child to leaving its parent. Entering a node counts it.
    """
    up = nodes.where("first_child is not null").select(F.col("last_child").alias("v"), F.col("v").alias("up"))
    arcs = nodes.join(up, "v", "left")
    enter = F.struct((2 * F.col("v")).alias("item"), F.coalesce(2 * F.col("first_child"), 2 * F.col("v") + 1).alias("next"),
                     F.col("first_child").isNull().cast("long").alias("leaves"), F.col("saved").alias("saved"))
    then = F.when(F.col("up").isNotNull(), 2 * F.col("up") + 1).when(F.col("depth") > 0, 2 * F.col("v") + 2)
    leave = F.struct((2 * F.col("v") + 1).alias("item"), then.alias("next"), F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    return stored(arcs.select(F.inline(F.array(enter, leave))))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix tree of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) adds those without turns, which end at the root. Columns:
    conv_id, the least member (a conversation that begins with the node's turns); depth; the
    parent's conv_id; n_convs, its members; n_children; n_leaves, childless nodes of its subtree;
    saved_tokens, the words that its subtree would save if each node were stored once; ends_sha256,
    the digest of the members that end here, as ascending numbers joined by commas.
    """
    prefixes = stored(_prefixes(turns))
    everyone = prefixes.where("depth = 1").select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.select(F.col("conv_id").cast("long"))).distinct()
    zero = [F.lit(0).cast("long").alias(c) for c in ("a", "b")]
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).alias("depth"), *zero, *[F.lit(None).cast("long").alias(c) for c in ("up_a", "up_b")], "conv_id", "n_convs", F.lit(0).cast("long").alias("words"))
    inner = prefixes.groupBy(*NODE).agg(F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"), F.min("conv_id").alias("conv_id"),
                                        F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"))
    numbered = stored(number_rows(stored(inner.union(root)), ["depth", "up_a", "up_b", "conv_id"], "v"))
    children = numbered.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.min("v").alias("first_child"), F.max("v").alias("last_child"), F.count(F.lit(1)).alias("n_children"))
    nodes = stored(numbered.join(children, NODE, "left").withColumn("saved", (F.col("n_convs") - 1) * F.col("words")))

    sign = F.when(F.col("item") % 2 == 0, 1).otherwise(-1)
    below = sums_to_end(_tour(nodes), ["leaves", "saved"]).groupBy(F.floor(F.col("item") / 2).alias("v")).agg(
        F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_tokens"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    turnless = everyone.join(prefixes.where("depth = 1"), "conv_id", "left_anti").select(F.lit(0).alias("depth"), *zero, "conv_id")
    ends = _digests_of_ends(prefixes.where("last").select(*NODE, "conv_id").union(turnless))
    return (nodes.join(below, "v").join(parents, ["depth", "up_a", "up_b"], "left").join(ends, NODE, "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
