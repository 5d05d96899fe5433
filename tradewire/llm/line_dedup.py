"""Lines that several documents share, kept only in the first of them.

The hashes of all lines are range-partitioned and sorted by hash, document and
position, so a common line spreads over as many partitions as it fills. Reading
a range in order shows the first document of each line; a line that runs over
the end of a range takes its first document from where it began. What comes back
for each document is its keep bitmap, run-length encoded, never its text.

Defined cases: a null or empty text is one empty line; a null doc_id counts as
the last document; lines repeated within one document alone stay; rows that
repeat wholly are one document; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewire.llm.storage import row_key
from tradewire.llm.words import WHITE, ascii_lower
from tradewire.operators.ordering import range_chunks
from tradewire.sources.tables import read_table

def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    """One row for each line whose key is long enough: 128-bit hash, document, position."""
    keys = docs.select(*[c.alias(name) for name, c in row_key().items()],
                       F.posexplode(_lines(ascii_lower(F.col("text")))).alias("line", "key"))
    keys = keys.withColumn("key", F.btrim("key", F.lit(WHITE))).where(F.length("key") >= min_length)
    return keys.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2"),
                       "_doc", "_text", "line")


def _repeated_lines(lines: DataFrame) -> DataFrame:
    """The lines that an earlier document holds too."""
    ranges = range_chunks(lines, ["h1", "h2", "_doc", "_text", "line"])
    in_range = Window.partitionBy("_chunk", "h1", "h2").orderBy("_idx")
    ranges = ranges.withColumn("_first", F.first("_doc").over(in_range))
    # A line that opens a range may have begun in an earlier one: a row for each range at most.
    opening = ranges.where("_idx = 0").select("h1", "h2").distinct()
    begun = (ranges.select("h1", "h2", "_doc").join(F.broadcast(opening), ["h1", "h2"])
             .groupBy("h1", "h2").agg(F.min("_doc").alias("_begun")))
    return (ranges.join(F.broadcast(begun), ["h1", "h2"], "left")
            .where(F.col("_doc") > F.coalesce("_begun", "_first"))
            .select("_doc", "_text", "line"))


def keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """(_doc, _text, dropped) for every document that loses lines.

    ``dropped`` is the document's keep bitmap, run-length encoded: ascending runs
    (start, length) of cleared bits; all other lines stay. Lines are compared by
    key: white space stripped at both ends, A-Z lower-cased. Keys below
    ``min_length`` characters are never dropped.
    """
    repeated = _repeated_lines(_line_hashes(docs, min_length)).distinct()
    in_doc = Window.partitionBy("_doc", "_text").orderBy("line")
    runs = (repeated.withColumn("_run", F.col("line") - F.row_number().over(in_doc))
            .groupBy("_doc", "_text", "_run")
            .agg(F.min("line").alias("start"), F.count(F.lit(1)).cast("int").alias("length")))
    return (runs.groupBy("_doc", "_text")
            .agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("dropped")))


def _kept_lines(lines: Column, dropped: Column) -> Column:
    """The lines between the dropped runs, in time linear in the number of lines."""
    def gap(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.try_element_at(dropped, i)["start"] + F.try_element_at(dropped, i)["length"])
        end = F.coalesce(F.try_element_at(dropped, i + 1)["start"], F.size(lines))
        return F.slice(lines, start + 1, end - start)

    runs = F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), gap))
    return F.when(dropped.isNull(), lines).otherwise(runs)


def drop_repeated_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """``docs`` with each text reduced to its kept lines, plus ``n_lines`` (before) and ``n_dropped``."""
    docs = docs.drop("n_lines", "n_dropped")
    lines = _lines(F.col("text"))
    bitmaps = keep_bitmaps(docs, min_length).withColumnRenamed("dropped", "_dropped")
    joined = docs.withColumns(row_key()).join(bitmaps, ["_doc", "_text"], "left")
    dropped = F.aggregate("_dropped", F.lit(0), lambda n, run: n + run["length"])
    text = F.array_join(_kept_lines(lines, F.col("_dropped")), "\n")
    return joined.select(*[F.when(F.col("_dropped").isNull(), F.col(c)).otherwise(text).alias(c) if c == "text" else c
                           for c in docs.columns],
                         F.size(lines).cast("long").alias("n_lines"),
                         F.coalesce(dropped, F.lit(0)).cast("long").alias("n_dropped"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and the digest of the kept text for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
