"""Batch jobs over the serving tables: the trades write log (``trade_writes``)
and the average history (``avg_history``)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.functions.columns import trade_notional
from tradewire.operators import averages, serving, upsert
from tradewire.operators.as_of import join_latest_before
from tradewire.session import scratch_path
from tradewire.sources import trades_store
from tradewire.sources.tables import read_table

DEFAULT_SYMBOL = "ORBIX:ZQNUSDT"
DEFAULT_SLICE = ("2024-06-05T00:00:00Z", "2024-06-06T00:00:00Z")  # UTC, whatever the session zone
DEFAULT_MERGE_CUT = 60480


def _writes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_writes")


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "avg_history")


def trades_table(spark: SparkSession, root: str) -> DataFrame:
    """The keyed trades table: last write per (symbol, trade_timestamp)."""
    return upsert.resolve_writes(_writes(spark, root))


def merged_trades_table(spark: SparkSession, root: str, cut: int = DEFAULT_MERGE_CUT) -> DataFrame:
    """Store the table resolved from batches before ``cut``, merge the later
    batches into it in place, and return the stored table."""
    writes = _writes(spark, root)
    table = scratch_path(spark, "trades-table")
    trades_store.create_table(upsert.resolve_writes(writes.where(F.col("batch_id") < cut), keep_order=True),
                              table)
    trades_store.merge_into_table(spark, table, writes.where(F.col("batch_id") >= cut))
    return trades_store.served(trades_store.read_stored(spark, table))


def trades_by_source(spark: SparkSession, root: str) -> DataFrame:
    """The table keyed by source trade, so colliding trades all stay."""
    return upsert.resolve_by_source(_writes(spark, root))


def trade_candles(spark: SparkSession, root: str, length: str = "1 minute") -> DataFrame:
    """Price candles of the stored trades, colliding trades included."""
    return averages.candles(upsert.latest_by_source(_writes(spark, root)), length)


def _newest_at_each_time(history: DataFrame) -> DataFrame:
    """One history row for each symbol and emission time: that with the least uuid."""
    least = F.min(F.struct("uuid", "price_volume_multiply")).alias("_row")
    return history.groupBy("symbol", "ingest_timestamp").agg(least).select("symbol", "ingest_timestamp", "_row.*")


def trades_against_average(spark: SparkSession, root: str) -> DataFrame:
    """Every stored trade beside its symbol's running average at the time of the trade, to find unusually large ones.

    ``ratio`` is the traded value over that average; NULL where none was known yet or it was 0."""
    writes = _writes(spark, root).withColumn("notional", trade_notional(F.col("price"), F.col("volume")))
    trades = upsert.resolve_by_source(writes, ["symbol", "trade_timestamp", "notional"]).select(
        "partition", "offset", "pos", "symbol", "trade_timestamp", "notional")
    joined = join_latest_before(trades, _newest_at_each_time(_history(spark, root)), "symbol", "trade_timestamp", "ingest_timestamp", "_average",
                                times=writes)
    average = F.col("_average.price_volume_multiply")
    return joined.select(*trades.columns, F.col("_average.uuid").alias("average_uuid"), average.alias("price_volume_multiply"),
                         F.when(average != 0, F.col("notional") / average).alias("ratio"))


def market_overview(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Each listed symbol's last price and newest average, and its change, range, volume and trades over the 24 hours
    up to ``as_of`` (by default the time of the last trade). Later trades and averages are ignored."""
    trades = upsert.resolve_writes(_writes(spark, root), key=upsert.SOURCE_KEY, order=["batch_id"], keep_order=True)
    now = F.lit(as_of or trades.agg(F.max("trade_timestamp")).first()[0]).cast("timestamp")
    day_ago = now - F.expr("INTERVAL 24 HOURS")
    listed = read_table(spark, root, "symbol_directory").select("symbol").distinct()
    place = F.struct("trade_timestamp", "batch_id", "partition", "offset", "pos")
    recent = F.col("trade_timestamp") > day_ago
    market = trades.where(F.col("trade_timestamp") <= now).groupBy("symbol").agg(
        F.max_by("price", place).alias("last_price"), F.max("trade_timestamp").alias("last_trade_at"),
        F.max_by("price", F.when(~recent, place)).alias("_before"),
        F.max(F.when(recent, F.col("price"))).alias("high"), F.min(F.when(recent, F.col("price"))).alias("low"),
        F.coalesce(F.sum(F.when(recent, F.col("volume"))), F.lit(0.0)).alias("volume"), F.count_if(recent).alias("trades"))
    averages_ = _newest_at_each_time(_history(spark, root).where(F.col("ingest_timestamp") <= now)).groupBy("symbol").agg(
        F.max_by("price_volume_multiply", "ingest_timestamp").alias("price_volume_multiply"))
    return market.join(listed, "symbol", "left_semi").join(averages_, "symbol", "left").select(
        "symbol", "last_price", "last_trade_at", (F.col("last_price") - F.col("_before")).alias("change"),
        "high", "low", "volume", "trades", "price_volume_multiply")


def key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Keys written by several distinct trades, and how many the key discards."""
    return upsert.key_collisions(_writes(spark, root))


def time_slice(spark: SparkSession, root: str, symbol: str = DEFAULT_SYMBOL,
               start: str = DEFAULT_SLICE[0], end: str = DEFAULT_SLICE[1]) -> DataFrame:
    """One symbol's stored trades with start <= trade_timestamp < end (UTC)."""
    return serving.trades_time_slice(_writes(spark, root), symbol, start, end)


def latest_trades(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each symbol's k newest stored trades."""
    return serving.trades_latest(_writes(spark, root), k)


def trade_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Id lookups answered from the keyed trades table."""
    return serving.trade_lookup(read_table(spark, root, "uuid_lookups"), _writes(spark, root))


def average_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Id lookups answered from the average history."""
    return serving.average_lookup(read_table(spark, root, "uuid_lookups"), _history(spark, root))


def symbol_averages(spark: SparkSession, root: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """One symbol's history of average traded value."""
    return serving.averages_by_symbol(_history(spark, root), symbol)


def latest_averages(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each symbol's k newest history rows."""
    return serving.averages_latest(_history(spark, root), k)


# Expected-result SQL (DuckDB dialect) over the tables registered as views by name.
# Each states independently what the job above of the same subject returns.

_RESOLVED_WRITES = """
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY symbol, trade_timestamp
            ORDER BY batch_id DESC, "partition" DESC, "offset" DESC, pos DESC) AS rn
        FROM trade_writes) WHERE rn = 1
"""

TRADES_TABLE_SQL = f"""
SELECT uuid, symbol, trade_conditions, price, volume, trade_timestamp, ingest_timestamp
FROM ({_RESOLVED_WRITES})
"""

TRADES_BY_SOURCE_SQL = """
SELECT uuid, symbol, trade_conditions, price, volume, trade_timestamp, ingest_timestamp,
       "partition", "offset", pos
FROM (SELECT *, row_number() OVER (PARTITION BY "partition", "offset", pos
                                   ORDER BY batch_id DESC) AS rn
      FROM trade_writes) WHERE rn = 1
"""

TRADE_CANDLES_SQL = """
SELECT symbol, make_timestamptz(epoch_us(trade_timestamp) // 60000000 * 60000000) AS candle_start,
       first(price ORDER BY trade_timestamp, batch_id, "partition", "offset", pos) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY trade_timestamp, batch_id, "partition", "offset", pos) AS close,
       sum(volume) AS volume, count(*) AS trades
FROM (SELECT *, row_number() OVER (PARTITION BY "partition", "offset", pos ORDER BY batch_id DESC) AS rn
      FROM trade_writes) WHERE rn = 1
GROUP BY ALL
"""

KEY_COLLISIONS_SQL = f"""
WITH counted AS (
    SELECT symbol, trade_timestamp,
           count(DISTINCT ("partition", "offset", pos)) AS writes
    FROM trade_writes GROUP BY symbol, trade_timestamp HAVING count(DISTINCT ("partition", "offset", pos)) >= 2)
SELECT c.symbol, c.trade_timestamp, c.writes, c.writes - 1 AS lost, r.uuid AS kept_uuid
FROM counted c JOIN ({_RESOLVED_WRITES}) r USING (symbol, trade_timestamp)
"""

TIME_SLICE_SQL = f"""
SELECT uuid, symbol, trade_conditions, price, volume, trade_timestamp, ingest_timestamp
FROM ({_RESOLVED_WRITES})
WHERE symbol = 'ORBIX:ZQNUSDT'
  AND trade_timestamp >= TIMESTAMPTZ '2024-06-05 00:00:00+00'
  AND trade_timestamp < TIMESTAMPTZ '2024-06-06 00:00:00+00'
"""

LATEST_TRADES_SQL = f"""
SELECT symbol, CAST(rnk AS INTEGER) AS rank, uuid, trade_timestamp, price, volume, trade_conditions
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_timestamp DESC) AS rnk
      FROM ({_RESOLVED_WRITES}))
WHERE rnk <= 10
"""

_UUID_PATTERN = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"

TRADE_LOOKUPS_SQL = f"""
SELECT l.lookup_id, l.uuid, r.symbol IS NOT NULL AS found, r.symbol, r.price, r.volume, r.trade_timestamp
FROM uuid_lookups l
LEFT JOIN ({_RESOLVED_WRITES}) r
  ON regexp_full_match(l.uuid, '{_UUID_PATTERN}') AND lower(l.uuid) = lower(r.uuid)
"""

AVERAGE_LOOKUPS_SQL = f"""
SELECT l.lookup_id, l.uuid, h.symbol IS NOT NULL AS found, h.symbol, h.price_volume_multiply,
       h.ingest_timestamp
FROM uuid_lookups l
LEFT JOIN (SELECT DISTINCT uuid, symbol, price_volume_multiply, ingest_timestamp FROM avg_history) h
  ON regexp_full_match(l.uuid, '{_UUID_PATTERN}') AND lower(l.uuid) = lower(h.uuid)
"""

SYMBOL_AVERAGES_SQL = """
SELECT DISTINCT uuid, symbol, price_volume_multiply, ingest_timestamp
FROM avg_history WHERE symbol = 'ORBIX:ZQNUSDT'
"""

LATEST_AVERAGES_SQL = """
SELECT symbol, CAST(rnk AS INTEGER) AS rank, uuid, price_volume_multiply, ingest_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ingest_timestamp DESC, uuid) AS rnk
      FROM (SELECT DISTINCT uuid, symbol, price_volume_multiply, ingest_timestamp FROM avg_history))
WHERE rnk <= 10
"""

_NEWEST_AT_EACH_TIME = """
    SELECT symbol, ingest_timestamp, min(uuid) AS uuid, arg_min(price_volume_multiply, uuid) AS price_volume_multiply
    FROM avg_history GROUP BY symbol, ingest_timestamp
"""

TRADES_AGAINST_AVERAGE_SQL = f"""
SELECT t."partition", t."offset", t.pos, t.symbol, t.trade_timestamp, t.price * t.volume AS notional,
       h.uuid AS average_uuid, h.price_volume_multiply,
       CASE WHEN h.price_volume_multiply <> 0 THEN t.price * t.volume / h.price_volume_multiply END AS ratio
FROM ({TRADES_BY_SOURCE_SQL}) t ASOF LEFT JOIN ({_NEWEST_AT_EACH_TIME}) h
  ON t.symbol = h.symbol AND t.trade_timestamp >= h.ingest_timestamp
"""

MARKET_OVERVIEW_SQL = f"""
WITH once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "partition", "offset", pos ORDER BY batch_id DESC) AS rn
                   FROM trade_writes) WHERE rn = 1),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_timestamp, batch_id, "partition", "offset", pos) AS place,
           trade_timestamp > (SELECT max(trade_timestamp) FROM once) - INTERVAL 24 HOURS AS recent
    FROM once),
newest AS (
    SELECT symbol, arg_max(price_volume_multiply, ingest_timestamp) AS price_volume_multiply FROM ({_NEWEST_AT_EACH_TIME})
    WHERE ingest_timestamp <= (SELECT max(trade_timestamp) FROM once) GROUP BY symbol)
SELECT p.symbol, arg_max(price, place) AS last_price, max(trade_timestamp) AS last_trade_at,
       arg_max(price, place) - arg_max(price, place) FILTER (WHERE NOT recent) AS change,
       max(price) FILTER (WHERE recent) AS high, min(price) FILTER (WHERE recent) AS low,
       coalesce(sum(volume) FILTER (WHERE recent), 0) AS volume, count(*) FILTER (WHERE recent) AS trades,
       any_value(n.price_volume_multiply) AS price_volume_multiply
FROM placed p LEFT JOIN newest n ON p.symbol = n.symbol
WHERE p.symbol IN (SELECT symbol FROM symbol_directory) GROUP BY p.symbol
"""
