"""One keyed trades table that all writers share: streams, backfills and loads of older data.

Every batch is a piece: a new folder that nobody changes later. When it is whole, a row in
the table's log (``log``) names it, so readers only ever see whole batches. A batch that is written again
gets a new piece, and one of them counts.

Each writer has a generation, later ones winning over earlier ones; within a generation the
greatest (sequence, partition, offset, pos) wins. A writer chooses what ``sequence`` means: its batch
number or the time of a record. So offsets of different topics are never compared, and how a
topic is cut into batches does not matter.

Compaction puts the winning rows of all pieces into a few clustered ones. Replaced pieces stay for readers
that have begun; ``replaced_folders`` names those that may be removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewire.operators.upsert import resolve_writes
from tradewire.schemas import TRADE_WRITE, TRADES_TABLE_COLUMNS
from tradewire.sources.versioned import read_if_written

WRITE_ORDER = ["generation", "sequence", "partition", "offset", "pos"]
SHARED_WRITE = T.StructType([*[TRADE_WRITE[c] for c in TRADES_TABLE_COLUMNS],
                             T.StructField("generation", T.LongType()), T.StructField("sequence", T.LongType()),
                             *[TRADE_WRITE[c] for c in ("partition", "offset", "pos")]])
_BATCH = T.StructType([T.StructField("writer", T.StringType()), T.StructField("batch_id", T.LongType())])
_LOG = T.StructType([*_BATCH.fields, T.StructField("generation", T.LongType()), T.StructField("folder", T.StringType()),
                     T.StructField("written_at", T.TimestampType()), T.StructField("replaces", T.ArrayType(_BATCH))])
_COMPACTION = "compaction"


def _log(spark: SparkSession, table: str) -> DataFrame:
    return read_if_written(spark, table, f"{table}/log", _LOG)


def _add_to_log(entries: DataFrame, table: str) -> None:
    entries.withColumn("written_at", F.current_timestamp()).select(*_LOG.fieldNames()).coalesce(1).write.mode("append").parquet(f"{table}/log")


def _pieces(spark: SparkSession, table: str) -> DataFrame:
    """(writer, batch_id, folder) of the pieces that make up the table."""
    log = _log(spark, table).where("folder is not null")
    replaced = log.select(F.inline("replaces")).distinct()
    newest = log.groupBy("writer", "batch_id").agg(F.max_by("folder", F.struct("written_at", "folder")).alias("folder"))
    return newest.join(replaced, ["writer", "batch_id"], "left_anti")


def writer_generation(spark: SparkSession, table: str, writer: str) -> int:
    """The generation of ``writer``, the next free one if it is new to the table. New writers start one after another."""
    log = _log(spark, table)
    known = log.agg(F.max(F.when(F.col("writer") == writer, F.col("generation"))).alias("own"), F.max("generation").alias("last")).first()
    if known.own is not None:
        return known.own
    generation = (known.last or 0) + 1
    _add_to_log(spark.createDataFrame([(writer, None, generation, None, None, None)], _LOG), table)
    return generation


def write_batch(rows: DataFrame, table: str, writer: str, batch_id: int, generation: int | None = None) -> None:
    """Write ``rows`` (served columns, sequence, partition, offset, pos) as one batch of ``writer``."""
    write_batches(rows.withColumn("batch", F.lit(batch_id)), table, writer, generation)


def write_batches(rows: DataFrame, table: str, writer: str, generation: int | None = None) -> None:
    """Write ``rows`` with their batch numbers ``batch`` in one job, each batch a piece of its own."""
    spark = rows.sparkSession
    generation = generation or writer_generation(spark, table, writer)
    folder = _write_pieces(rows.withColumn("generation", F.lit(generation).cast("long")), table)
    written = spark.read.schema(T.StructType([T.StructField("batch", T.LongType())])).parquet(f"{table}/{folder}").distinct()
    _add_to_log(written.select(F.lit(writer).alias("writer"), F.col("batch").alias("batch_id"), F.lit(generation).cast("long").alias("generation"),
                               F.concat(F.lit(f"{folder}/batch="), "batch").alias("folder"),
                               F.lit(None).cast(_LOG["replaces"].dataType).alias("replaces")), table)


def _write_pieces(rows: DataFrame, table: str) -> str:
    """Write a new folder with a piece for each ``batch``; returns its place in the table."""
    folder = f"pieces/{uuid.uuid4().hex}"
    columns = [F.col(f.name).cast(f.dataType) for f in SHARED_WRITE]
    rows.select(*columns, "batch").write.partitionBy("batch").parquet(f"{table}/{folder}")
    return folder


def _read_pieces(spark: SparkSession, table: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], SHARED_WRITE)
    return spark.read.schema(SHARED_WRITE).parquet(*[f"{table}/{folder}" for folder in folders])


def read_writes(spark: SparkSession, table: str) -> DataFrame:
    """All writes that the table holds now, with the columns that order them."""
    return _read_pieces(spark, table, [r.folder for r in _pieces(spark, table).collect()])  # a row for each piece


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The keyed table: the winning write of each (symbol, trade_timestamp)."""
    return resolve_writes(read_writes(spark, table), order=WRITE_ORDER)


def compact(spark: SparkSession, table: str) -> None:
    """Replace the table's pieces by one that holds each key's winning write, sorted by symbol and time.

    Batches may come meanwhile; they stay pieces of their own. A replaced batch that is written
    again changes nothing. One compaction runs at a time.
    """
    pieces = _pieces(spark, table).collect()  # a row for each piece
    if len(pieces) < 2:
        return
    number = _log(spark, table).where(F.col("writer") == _COMPACTION).count()
    kept = resolve_writes(_read_pieces(spark, table, [p.folder for p in pieces]), order=WRITE_ORDER, keep_order=True)
    clustered = kept.repartitionByRange("symbol", "trade_timestamp").withColumn("batch", F.lit(number))
    folder = _write_pieces(clustered.sortWithinPartitions("batch", "symbol", F.desc("trade_timestamp")), table)
    replaces = [(p.writer, p.batch_id) for p in pieces]
    _add_to_log(spark.createDataFrame([(_COMPACTION, number, None, f"{folder}/batch={number}", None, replaces)], _LOG), table)


def replaced_folders(spark: SparkSession, table: str) -> DataFrame:
    """(folder, written_at): pieces that no new reader needs, to be removed once older readers have ended."""
    log = _log(spark, table).where("folder is not null")
    return log.join(_pieces(spark, table), "folder", "left_anti").select(F.concat(F.lit(f"{table}/"), "folder").alias("folder"), "written_at")
