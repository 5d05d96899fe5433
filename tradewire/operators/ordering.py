"""Global order without a single task.

A total order over a large table (positions in a one-partition log, a running
maximum in arrival order, the previous value within a long partition) cannot be
computed by an unpartitioned window, which moves every row into one task.
Instead the rows are range-partitioned on the order columns into balanced
chunks, sorted within each chunk and stamped with (chunk, index) before being
checkpointed to the shared checkpoint folder, so every later use sees the same
chunks. Per-chunk summaries are tiny (one row per chunk); a prefix over them
links the chunks together and is broadcast back with a size bounded by the
chunk count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewire.session import checkpoint_root

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def chunk_count(df: DataFrame, chunks: int | None = None) -> int:
    if chunks:
        return chunks
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")),
               spark.sparkContext.defaultParallelism)


def computed_once(few: DataFrame) -> DataFrame:
    """The rows of a small summary, computed now, so that plans that use it several times don't repeat its work."""
    return few.sparkSession.createDataFrame(few.toArrow(), few.schema)


def range_chunks(df: DataFrame, order: list[Column | str], chunks: int | None = None) -> DataFrame:
    """Rows of ``df`` with ``_chunk`` and ``_idx`` giving their place in ``order``.

    Chunks are contiguous, ascending ranges of the order; ``_idx`` numbers the
    rows 0.. within a chunk. The result is checkpointed (lineage cut, stable on
    recomputation and executor loss). ``order`` should be a total order (add
    tie-breaking columns) so that equal keys cannot pile into one chunk.
    """
    checkpoint_root(df.sparkSession)
    ordered = (df.repartitionByRange(chunk_count(df, chunks), *order)
               .sortWithinPartitions(*order)
               .withColumn("_rid", F.monotonically_increasing_id()))
    stamped = ordered.checkpoint(eager=True)
    return (stamped
            .withColumn("_chunk", F.shiftright("_rid", _INDEX_BITS).cast("int"))
            .withColumn("_idx", F.col("_rid").bitwiseAND((1 << _INDEX_BITS) - 1))
            .drop("_rid"))


def _chunk_prefix(summary: DataFrame, value: str, agg, out: str) -> DataFrame:
    """Exclusive prefix of ``agg(value)`` over chunks in order (one row per chunk)."""
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    return summary.select("_chunk", agg(value).over(before).alias(out))


def number_rows(df: DataFrame, order: list[Column | str], name: str = "position",
                chunks: int | None = None) -> DataFrame:
    """Add ``name``: 0-based position of each row in ``order``, over the whole table."""
    return number_rows_counted(df, order, name, chunks)[0]


def number_rows_counted(df: DataFrame, order: list[Column | str], name: str = "position",
                        chunks: int | None = None) -> tuple[DataFrame, int]:
    """``number_rows`` plus the number of rows, known from the per-chunk sizes
    (one row per chunk, collected) without another pass over the rows."""
    ck = range_chunks(df, order, chunks)
    sizes = sorted((r._chunk, r._n) for r in
                   ck.groupBy("_chunk").agg(F.count(F.lit(1)).alias("_n")).collect())
    starts, total = [], 0
    for chunk, n in sizes:
        starts.append((chunk, total))
        total += n
    table = ck.sparkSession.createDataFrame(starts, "_chunk int, _start long")
    numbered = (ck.join(F.broadcast(table), "_chunk")
                .withColumn(name, F.col("_start") + F.col("_idx"))
                .drop("_chunk", "_idx", "_start"))
    return numbered, total


def running_max_before(df: DataFrame, order: list[Column | str], value: str, name: str,
                       chunks: int | None = None) -> DataFrame:
    """Add ``name``: greatest ``value`` among all rows strictly earlier in ``order``."""
    ck = range_chunks(df, order, chunks)
    maxima = ck.groupBy("_chunk").agg(F.max(value).alias("_m"))
    before_chunk = _chunk_prefix(maxima, "_m", F.max, "_before_chunk")
    within = Window.partitionBy("_chunk").orderBy("_idx").rowsBetween(Window.unboundedPreceding, -1)
    return (ck.join(F.broadcast(before_chunk), "_chunk")
            .withColumn(name, F.greatest(F.col("_before_chunk"), F.max(value).over(within)))
            .drop("_chunk", "_idx", "_before_chunk"))


def previous_in_group(df: DataFrame, group: str, order: list[Column | str], value: str,
                      name: str, chunks: int | None = None) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the same ``group`` in ``order``.

    ``order`` must start with ``group``. A group larger than a chunk is split
    across chunks; the first row of each piece takes the last value of the
    group's previous piece.
    """
    ck = range_chunks(df, order, chunks)
    last = (ck.groupBy(group, "_chunk")
            .agg(F.max_by(value, "_idx").alias("_last")))
    prev_piece = last.select(
        group, "_chunk",
        F.lag("_last").over(Window.partitionBy(group).orderBy("_chunk")).alias("_carry"))
    within = Window.partitionBy(group, "_chunk").orderBy("_idx")
    return (ck.join(F.broadcast(prev_piece), [group, "_chunk"])
            .withColumn(name, F.when(F.row_number().over(within) == 1, F.col("_carry"))
                        .otherwise(F.lag(value).over(within)))
            .drop("_chunk", "_idx", "_carry"))


def number_rows_within(df: DataFrame, group: str, order: list[Column | str], name: str,
                       chunks: int | None = None) -> DataFrame:
    """Add ``name``: 0-based position of each row within its ``group`` in ``order``.

    A group larger than a chunk spans several chunks; each piece starts after
    the rows of the group's earlier pieces. Within a chunk the rows of a group
    follow each other, so their ``_idx`` needs only a shift, one for each piece.
    """
    ck = range_chunks(df, [group, *order], chunks)
    pieces = ck.groupBy(group, "_chunk").agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    shifts = pieces.select(group, "_chunk", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (ck.join(F.broadcast(computed_once(shifts)), [group, "_chunk"])
            .withColumn(name, F.col("_idx") + F.col("_shift"))
            .drop("_chunk", "_idx", "_shift"))
