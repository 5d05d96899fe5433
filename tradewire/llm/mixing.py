"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash. A source takes a document once more for each
of its nested budgets whose threshold lies above the hash: budgets that cover
the whole source take everything, and one last budget takes a part. Its
threshold comes from word totals by hash bucket: the bucket where the running
total crosses the budget is split into finer buckets, the others are settled.
No document is sorted, and no source needs to fit anywhere.

Defined cases: a null or empty text has size 0; rows that repeat wholly share
their hash and so their fate; null is a source of its own; an empty table gives
an empty result. Result columns that clash with the table's own replace them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewire.llm.storage import small_side, stored
from tradewire.llm.words import word_count
from tradewire.sources.tables import read_table

BITS = 12  # hash bits settled by one round of buckets
ROUNDS = 3
_SPAN = BITS * ROUNDS


def document_hash(*columns: str) -> Column:
    """A number of 36 bits that depends on the given columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _SPAN)


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3,
                   budget: float = 1.0) -> DataFrame:
    """``target`` for each row (source, source_size).

    Sources in code point order, null last, get ``weights`` in turn and share
    ``budget`` times the total size. No target exceeds ``max_repeats`` times its
    source's size; what is above is shared again by weight. This is a water
    level: a source gets weight * level, or its ceiling if that is lower, and the
    level is the greatest one found when the ceilings are met in order of ceiling
    per weight. The windows run over one row for each source.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").isNull(), "source")
    by_ceiling = everything.orderBy("_ratio", F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    ranked = (sizes
              .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
              .withColumn("_ceiling", F.col("source_size") * F.lit(float(max_repeats)))
              .withColumn("_ratio", F.col("_ceiling") / F.col("_weight")))
    met = F.coalesce(F.sum("_ceiling").over(by_ceiling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(by_ceiling.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(float(budget))
    return (ranked.withColumn("_level", (total - met) / open_weight)
            .withColumn("_level", F.max("_level").over(everything))
            .select("source", "source_size",
                    F.least("_ceiling", F.col("_weight") * F.col("_level")).alias("target")))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source the number of ``whole`` budgets and the ``threshold`` of the partial one."""
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    state = targets.withColumns({"whole": F.floor(share).cast("int"), "prefix": F.lit(0).cast("long")})
    state = state.withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
    for turn in range(1, ROUNDS + 1):
        state = small_side(stored(state))
        rest = _SPAN - BITS * turn
        keys = state.select(F.col("source").alias("_source"), F.col("prefix").alias("_prefix"))
        inside = sized.join(small_side(keys), F.col("source").eqNullSafe(F.col("_source"))
                            & (F.shiftright("_hash", rest + BITS) == F.col("_prefix")))
        buckets = (inside.groupBy("source", F.shiftright("_hash", rest).alias("_bucket"))
                   .agg(F.sum("size").alias("_words")))
        running = F.sum("_words").over(Window.partitionBy("source").orderBy("_bucket"))
        crossing = (buckets.withColumn("_until", running)
                    .withColumnRenamed("source", "_source")
                    .join(state.select("source", "left"), F.col("_source").eqNullSafe(F.col("source")))
                    .where(F.col("_until") > F.col("left"))
                    .groupBy("_source").agg(F.min(F.struct("_bucket", "_until", "_words")).alias("_at")))
        missing = (F.shiftleft(F.col("prefix") + 1, BITS))  # the budget takes the whole bucket
        state = (state.join(crossing, F.col("source").eqNullSafe(F.col("_source")), "left")
                 .withColumn("prefix", F.coalesce("_at._bucket", missing))
                 .withColumn("left", F.coalesce(F.col("left") - (F.col("_at._until") - F.col("_at._words")), F.lit(0.0)))
                 .withColumn("_last", F.coalesce("_at._words", F.lit(0)))
                 .select("source", "source_size", "target", "whole", "prefix", "left", "_last"))
    nearer = (F.col("left") > 0) & (F.col("left") * 2 >= F.col("_last"))  # take the last bucket or not
    return state.select("source", "source_size", "target", "whole",
                        (F.col("prefix") + nearer.cast("long")).alias("threshold"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3,
                budget: float = 1.0) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies``:
    how often the mix takes the document, 0 to ``max_repeats`` times."""
    docs = docs.drop("size", "source_size", "target", "copies")
    marked = docs.withColumns({"size": word_count(F.col("text")), "_hash": document_hash("doc_id", "text")})
    sized = stored(marked.select("source", "size", "_hash"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    chosen = small_side(stored(_thresholds(sized, source_targets(totals, weights, max_repeats, budget))))
    chosen = chosen.withColumnRenamed("source", "_source")
    copies = F.least(F.col("whole") + (F.col("_hash") < F.col("threshold")).cast("int"), F.lit(max_repeats))
    return (marked.join(chosen, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(*docs.columns, "size", "source_size", "target", copies.alias("copies")))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the number of words that the mix takes from each."""
    return (mix_sources(read_table(spark, root, "documents").select("doc_id", "text", "source"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
