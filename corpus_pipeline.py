"""From raw documents to a training mix, in stages that each write what they keep.

Every stage takes (spark, docs, root), where ``root`` is the folder of stored
tables, and returns the documents that the next one works on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.llm.decontamination import remove_contaminated
from tradewire.llm.line_dedup import drop_repeated_lines
from tradewire.llm.mixing import mix_sources
from tradewire.llm.near_duplicates import keep_one_of_each_group
from tradewire.llm.quality_classifier import fit_quality, score_quality
from tradewire.llm.storage import stored
from tradewire.sources.tables import read_table


_USED = ("doc_id", "text", "source")


def _packed(docs: DataFrame) -> DataFrame:
    """The columns that operators use, and all others in one, so that none clashes with an operator's own."""
    return docs.select(*_USED, F.struct(F.lit(True).alias("_"), *[c for c in docs.columns if c not in _USED]).alias("_others"))


def _columns(docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, from a table that ``_packed`` made of it."""
    return [F.col(c) if c in _USED else F.col("_others")[c].alias(c) for c in docs.columns]


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier gives a score of 0.3 or more."""
    network = fit_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return score_quality(_packed(docs), network).where("score >= 0.3").select(*_columns(docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, each line that several share kept in the first of them only."""
    kept = drop_repeated_lines(_packed(docs)).select(*_columns(docs))
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return remove_contaminated(docs, read_table(spark, root, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix takes it, numbered from 1 by ``copy`` (``copy_`` beside a column of that name)."""
    number = "copy"
    while number in docs.columns:
        number += "_"
    mixed = mix_sources(_packed(docs)).where("copies > 0")
    return mixed.select(*_columns(docs), F.explode(F.sequence(F.lit(1), "copies")).alias(number))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("mixing sources to target weights", mix_to_targets),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the ``documents`` stored under ``root``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
