"""Batch jobs over landed feed frames (table ``feed_frames``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.operators import averages
from tradewire.operators.trades import flatten_envelopes
from tradewire.session import scratch_path
from tradewire.sources import frames
from tradewire.sources.tables import read_table


def _frames(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_frames")


def frame_trades(landed: DataFrame) -> DataFrame:
    """One row per trade of an accepted frame; a frame landed twice counts once.

    Rejected frames carry no ``data`` and so explode to nothing. Copies are
    identical rows, removed with a hash distinct after flattening, which
    shuffles narrow trade rows instead of whole JSON bodies.
    """
    checked = frames.check_frames(landed)
    return flatten_envelopes(checked, keep=["frame_id", "type"]).distinct()


def rejected_frames(spark: SparkSession, root: str) -> DataFrame:
    """Each rejected frame once with its first failing reason."""
    return frames.frame_rejects(_frames(spark, root))


def envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Typed envelopes (data, type) of the accepted frames, one per frame_id."""
    return frames.accepted_envelopes(_frames(spark, root)).select("frame_id", "data", "type")


def avg_notional_from_frames(spark: SparkSession, root: str) -> DataFrame:
    """Mean price*volume per symbol over the trades of accepted frames."""
    return averages.avg_notional_by_symbol(frame_trades(_frames(spark, root)))


def recovered_trades(spark: SparkSession, root: str, table: str | None = None, aside: str | None = None) -> DataFrame:
    """The sound trades of frames that were rejected because of another trade in them.

    They are written to ``table``, and frame_id and pos of the unsound ones to ``aside``, by default new
    folders. A rerun replaces both. Unsound trades are not repaired.
    """
    parts = flatten_envelopes(frames.partly_sound_frames(_frames(spark, root)), keep=["frame_id", "type"]).distinct()
    examined = scratch_path(spark, "examined-trades")
    parts.write.parquet(examined)
    stored = spark.read.parquet(examined)
    table = table or scratch_path(spark, "recovered-trades")
    sound = F.col("symbol").isNotNull()  # every sound trade has one
    stored.where(sound).select("frame_id", "pos", "type", "symbol", "price", "volume", "trade_timestamp", "trade_conditions").write.mode(
        "overwrite").parquet(table)
    stored.where(~sound).select("frame_id", "pos").write.mode("overwrite").parquet(aside or scratch_path(spark, "unsound-trades"))
    return spark.read.parquet(table)


# Expected-result SQL (DuckDB dialect) over ``feed_frames`` registered as a view.
# JSON value types decide acceptance: numbers for p and v, a string s, an
# integer t within 64 bits, and c absent, null or a list of strings and nulls.

_TRADE_OK = """(
    json_type(e) = 'OBJECT'
    AND coalesce(json_type(e, '$.p') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
    AND coalesce(json_type(e, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
    AND coalesce(json_type(e, '$.s') = 'VARCHAR', false)
    AND coalesce(json_type(e, '$.t') = 'BIGINT'
                 OR (json_type(e, '$.t') = 'UBIGINT'
                     AND TRY_CAST(json_extract_string(e, '$.t') AS BIGINT) IS NOT NULL), false)
    AND (json_type(e, '$.c') IS NULL OR json_type(e, '$.c') = 'NULL'
         OR (json_type(e, '$.c') = 'ARRAY'
             AND coalesce(list_bool_and(list_transform(
                     CAST(json_extract(e, '$.c[*]') AS JSON[]),
                     lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true))))"""

CHECKED_FRAMES_SQL = f"""
    SELECT frame_id, received_at, body,
        CASE WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
             WHEN coalesce(json_type(body, '$.data'), '') <> 'ARRAY' THEN 'no_data'
             WHEN coalesce(json_type(body, '$.type'), '') <> 'VARCHAR' THEN 'no_type'
             WHEN NOT coalesce(list_bool_and(list_transform(
                      CAST(json_extract(body, '$.data[*]') AS JSON[]), lambda e: {_TRADE_OK})), true)
                  THEN 'bad_trade'
        END AS reason
    FROM (SELECT frame_id, any_value(received_at) AS received_at, any_value(body) AS body
          FROM feed_frames GROUP BY frame_id)
"""

REJECTED_FRAMES_SQL = f"""
SELECT frame_id, reason, received_at FROM ({CHECKED_FRAMES_SQL}) WHERE reason IS NOT NULL
"""

AVG_NOTIONAL_FROM_FRAMES_SQL = f"""
WITH trades AS (
    SELECT json_extract_string(e, '$.s') AS symbol,
           CAST(json_extract(e, '$.p') AS DOUBLE) * CAST(json_extract(e, '$.v') AS DOUBLE) AS notional
    FROM (SELECT unnest(CAST(json_extract(body, '$.data[*]') AS JSON[])) AS e
          FROM ({CHECKED_FRAMES_SQL}) WHERE reason IS NULL))
SELECT symbol, avg(notional) AS price_volume_multiply FROM trades GROUP BY symbol
"""


def duplicate_frames(spark: SparkSession, root: str) -> DataFrame:
    """frame_ids landed more than once, with the number of copies and the span
    of their landing times (how wide a streaming dedupe window must be)."""
    return (_frames(spark, root).groupBy("frame_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"))
            .where(F.col("copies") > 1)
            .withColumn("span_ms", F.unix_millis("last_received_at") - F.unix_millis("first_received_at")))


DUPLICATE_FRAMES_SQL = """
SELECT frame_id, count(*) AS copies, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at,
       epoch_ms(max(received_at)) - epoch_ms(min(received_at)) AS span_ms
FROM feed_frames GROUP BY frame_id HAVING count(*) > 1
"""

RECOVERED_TRADES_SQL = f"""
WITH elements AS (
    SELECT frame_id, json_extract_string(body, '$.type') AS type, unnest(elems) AS e, unnest(range(len(elems))) AS pos
    FROM (SELECT frame_id, body, CAST(json_extract(body, '$.data[*]') AS JSON[]) AS elems
          FROM ({CHECKED_FRAMES_SQL}) WHERE reason = 'bad_trade'))
SELECT frame_id, CAST(pos AS INTEGER) AS pos, type, json_extract_string(e, '$.s') AS symbol,
       CAST(json_extract(e, '$.p') AS DOUBLE) AS price, CAST(json_extract(e, '$.v') AS DOUBLE) AS volume,
       make_timestamptz(CAST(json_extract(e, '$.t') AS BIGINT) * 1000) AS trade_timestamp,
       CASE WHEN json_type(e, '$.c') = 'ARRAY' THEN CAST(json(json_extract(e, '$.c')) AS VARCHAR) END AS trade_conditions
FROM elements WHERE {_TRADE_OK}
"""
