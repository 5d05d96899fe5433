"""The trades topic: binary Avro envelopes of trades, one per record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewire.operators.trades import flatten_envelopes
from tradewire.sources.avro import decode_payloads

TRADE_COLUMNS = ["partition", "offset", "pos", "symbol", "price", "volume",
                 "trade_timestamp", "trade_conditions", "log_timestamp"]


def decode_trade_log(records: DataFrame) -> DataFrame:
    """Decode every record: partition, offset, timestamp, ok, data, type."""
    return decode_payloads(records, keep=["partition", "offset", "timestamp"])


def trade_log_trades(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One normalised row per trade of every decodable record.

    Undecodable records give nothing; a value repeated at another offset gives
    its trades again. ``log_timestamp`` is the record timestamp.
    """
    keep = ["partition", "offset", "timestamp"] + list(extra or [])
    decoded = decode_payloads(records, keep=keep)
    flat = flatten_envelopes(decoded.where("ok"), keep=keep)
    return flat.select(*TRADE_COLUMNS[:-1], F.col("timestamp").alias("log_timestamp"),
                       *(extra or []))
