"""Sums along a linked list that is spread over the cluster.

An eighth of the elements, picked by hash, are rulers. Every other element follows
the list in doubling steps until it meets one, which takes about log2(100) joins at any
size, as long gaps between rulers are rare. The rulers alone make a list an eighth as
long, ranked in the same way, until one task of bounded size ends it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewire.llm.storage import stored

GAP = 8  # one element in so many is a ruler
LAST = 20_000  # elements that one task ranks at the end; any number gives the same sums


def sums_to_end(items: DataFrame, values: list[str], level: int = 0) -> DataFrame:
    """(item, *values): for each item the sums of ``values`` over it and all items behind it.

    ``items`` (item, next, *values) are stored rows of one list with 64-bit numbers; the last has no
    ``next``. An empty table gives an empty result.
    """
    if items.count() <= LAST:
        return stored(items.repartition(1).mapInArrow(_rank(values), ", ".join(f"{c} long" for c in ["item", *values])))

    def ruler(item: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(level), item), F.lit(GAP)) == 0

    arrived = F.col("next").isNull() | ruler("next")
    settled, moving = [items.where(arrived)], items.where(~arrived)
    while not moving.isEmpty():
        ahead = reduce(DataFrame.union, settled, moving).select(F.col("item").alias("_at"), F.col("next").alias("_then"),
                                                                 *[F.col(c).alias(f"_{c}") for c in values])
        moved = stored(moving.join(ahead, F.col("next") == F.col("_at")).select(
            "item", F.col("_then").alias("next"), *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in values]))
        settled.append(moved.where(arrived))
        moving = moved.where(~arrived)
    everything = reduce(DataFrame.union, settled)
    ranked = sums_to_end(stored(everything.where(ruler("item"))), values, level + 1)
    behind = ranked.select(F.col("item").alias("_at"), *[F.col(c).alias(f"_{c}") for c in values])
    return stored(everything.join(behind, F.col("next") == F.col("_at"), "left").select(
        "item", *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in values]))


def _rank(values: list[str]):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        table = pa.Table.from_batches(rows).sort_by("item")
        item = table["item"].to_numpy()
        sums = np.stack([table[c].to_numpy() for c in values] + [np.zeros(len(item), np.int64)])
        # A last place behind all others, with sums of 0, ends the list.
        after = np.append(np.searchsorted(item, table["next"].fill_null(item[-1] + 1).to_numpy()), len(item))
        sums = np.concatenate([sums, np.zeros((len(sums), 1), np.int64)], axis=1)
        while (after < len(item)).any():
            sums = sums + sums[:, after]
            after = after[after]
        yield pa.RecordBatch.from_arrays([pa.array(item), *[pa.array(s[:-1]) for s in sums[:-1]]], ["item", *values])

    return rank
