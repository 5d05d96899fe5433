"""Topics: partitioned logs of byte values, read in batch or as streams.

In production a topic is a Kafka topic, read with Spark's Kafka source. A topic
can also be kept as files: a folder of Parquet files holding the Kafka record
columns, which Spark's file source streams with checkpointed progress.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewire.schemas import TOPIC_RECORD
from tradewire.sources.versioned import read_batches, write_batch

RECORD_COLUMNS = TOPIC_RECORD.fieldNames()


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                      min_partitions: int | None = None, **options: str) -> DataFrame:
    """Stream a Kafka topic; progress lives in the query checkpoint, so a
    restarted query resumes after the last committed batch."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(*RECORD_COLUMNS)


def read_file_topic_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a topic kept as Parquet files in ``folder``, oldest files first.

    ``max_files_per_trigger`` caps each micro-batch; a writer that keeps files
    at most N records long (``publish`` does) caps batches at N records per
    file. ``file_glob`` selects the files of one topic in a shared folder.
    """
    reader = spark.readStream.schema(TOPIC_RECORD)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*RECORD_COLUMNS)


def _by_partition(offsets: dict[int, int]) -> Column:
    """The offset given for a record's partition, or null."""
    pairs = [x for p, o in sorted(offsets.items()) for x in (F.lit(int(p)), F.lit(int(o)))]
    return F.element_at(F.create_map(*pairs), F.col("partition")) if pairs else F.lit(None).cast("long")


def read_from_offsets(records: DataFrame, committed: dict[int, int] | None = None,
                      reset: str = "earliest") -> DataFrame:
    """Records at or after each partition's committed offset.

    A partition without a committed offset is read from its first record under
    ``earliest`` and not at all under ``latest``.
    """
    if reset not in ("earliest", "latest"):
        raise ValueError("reset must be 'earliest' or 'latest'")
    start = _by_partition(committed or {})
    unset = F.lit(reset == "earliest")
    return records.where(F.when(start.isNull(), unset).otherwise(F.col("offset") >= start))


def partition_summary(records: DataFrame) -> DataFrame:
    """Per (topic, partition) with records: count, offset range, missing offsets
    inside that range, record time range and null values."""
    return (records.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"),
                 F.count_distinct("offset").alias("_distinct"),
                 F.min("timestamp").alias("min_timestamp"),
                 F.max("timestamp").alias("max_timestamp"),
                 F.count_if(F.col("value").isNull()).alias("null_values"))
            .select("topic", "partition", "records", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("_distinct"))
                    .alias("missing_offsets"),
                    "min_timestamp", "max_timestamp", "null_values"))


COMMITTED = T.StructType([T.StructField("partition", T.IntegerType(), True),
                           T.StructField("next_offset", T.LongType(), True)])


def load_committed(spark: SparkSession, store: str) -> tuple[dict[int, int], int]:
    """Latest committed next offsets of a reader (one per topic partition) and
    their version; ``({}, -1)`` before the first commit."""
    versions = read_batches(spark, store, COMMITTED)
    latest = versions.agg(F.max("batch_id").alias("v")).first().v
    if latest is None:
        return {}, -1
    rows = versions.where(F.col("batch_id") == latest).collect()  # one row per topic partition
    return {int(r.partition): int(r.next_offset) for r in rows}, int(latest)


def replay(spark: SparkSession, records: DataFrame, store: str, consume: Callable[[DataFrame], None],
           reset: str = "earliest", committed: dict[int, int] | None = None) -> dict[int, int]:
    """Hand the records after the committed offsets to ``consume`` and, once it
    returns, commit the next offset of every partition as a new version of ``store``.

    The read ends where the topic ended at the start. A failed consume commits nothing,
    so the same records are read again (at least once; idempotent consumers
    make it exact). ``committed`` replaces the offsets found in ``store``.
    Returns the newly committed offsets.
    """
    known, version = load_committed(spark, store)
    start = known if committed is None else committed
    # One row for each topic partition.
    ends = {r.partition: r.end for r in records.groupBy("partition").agg((F.max("offset") + 1).alias("end")).collect()}
    consume(read_from_offsets(records, start, reset).where(F.col("offset") < _by_partition(ends)))
    offsets = {p: max(ends.get(p, 0), start.get(p, 0)) for p in {*ends, *start}}
    write_batch(spark.createDataFrame(sorted(offsets.items()), COMMITTED), store, version + 1)
    return offsets
