"""A one-partition topic kept as batch folders, with gap-free offsets.

Each relay batch numbers its rows after the end offset left by the previous
batch (kept in a small ``_offsets`` table beside the records) and writes them
into its own ``batch_id=<n>`` folder. A retried batch starts from the same end
offset and replaces its folder, so offsets never gap or repeat.

These records are final. What a relay still holds can be flushed into a provisional
tail (``_tail``) behind them, which streams don't see and the next batch supersedes: its
records get their final offsets when the relay releases them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewire.operators.ordering import number_rows_counted
from tradewire.sources.versioned import read_batch, read_batches, write_batch

END_RECORD = T.StructType([
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("src_partition", T.IntegerType(), True),
    T.StructField("src_offset", T.LongType(), True),
])
_PROGRESS = T.StructType([T.StructField("next_offset", T.LongType(), True)])


def _offsets(topic: str) -> str:
    return f"{topic.rstrip('/')}/_offsets"


def end_offset(spark: SparkSession, topic: str, batch_id: int) -> int:
    """Next offset of the topic as batch ``batch_id`` left it (0 before the first batch)."""
    row = read_batch(spark, _offsets(topic), _PROGRESS, batch_id).first()
    return int(row.next_offset) if row else 0


def _write_behind(rows: DataFrame, start: int, folder: str, batch_id: int, order: list[Column | str]) -> int:
    """Write ``rows`` in ``order`` with offsets from ``start`` on; returns the next offset."""
    numbered, written = number_rows_counted(rows, order, "_pos")
    out = numbered.select(F.lit(0).alias("partition"), (F.lit(start) + F.col("_pos")).alias("offset"),
                          "timestamp", "value", F.col("partition").alias("src_partition"),
                          F.col("offset").alias("src_offset"))
    write_batch(out, folder, batch_id)
    return start + written


def append_batch(rows: DataFrame, topic: str, batch_id: int, order: list[Column | str]) -> int:
    """Append ``rows`` (partition, offset, timestamp, value of the source record)
    in ``order`` as batch ``batch_id``, from where the batch before it ended;
    returns the topic's next offset."""
    spark = rows.sparkSession
    end = _write_behind(rows, end_offset(spark, topic, batch_id - 1), topic, batch_id, order)
    write_batch(spark.createDataFrame([(end,)], _PROGRESS), _offsets(topic), batch_id)
    return end


def write_tail(rows: DataFrame, topic: str, order: list[Column | str]) -> int:
    """Put ``rows`` behind the final records until the next batch; returns the next offset."""
    last = last_batch(rows.sparkSession, topic)
    return _write_behind(rows, end_offset(rows.sparkSession, topic, last), _tail(topic), last + 1, order)


def _tail(topic: str) -> str:
    return f"{topic.rstrip('/')}/_tail"


def read_tail(spark: SparkSession, topic: str) -> DataFrame:
    """The provisional records behind the final ones, none if a batch came since they were flushed."""
    return read_batch(spark, _tail(topic), END_RECORD, last_batch(spark, topic) + 1)


def read_end_topic(spark: SparkSession, topic: str) -> DataFrame:
    """The end topic's records, final and provisional."""
    return read_batches(spark, topic, END_RECORD).drop("batch_id").unionByName(read_tail(spark, topic))


def last_batch(spark: SparkSession, topic: str) -> int:
    """Greatest id of the topic's batches, or -1."""
    row = read_batches(spark, _offsets(topic), _PROGRESS).agg(F.max("batch_id").alias("b")).first()
    return -1 if row.b is None else int(row.b)
