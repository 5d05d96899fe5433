"""Schemas of the feed, the topics and the serving tables."""

from __future__ import annotations

import json

from pyspark.sql import types as T

# Binary writer schema of the trade envelope carried by the trades topic.
# Field order and union branch order decide the bytes on the wire and must stay
# exactly as written: data (array of trade records c, p, s, t, v) then type;
# c is a union of (array of union(null, string)) then null.
TRADE_ENVELOPE_AVSC = json.dumps({
    "type": "record",
    "name": "envelope",
    "namespace": "tradewire",
    "fields": [
        {"name": "data", "type": {
            "type": "array",
            "items": {
                "type": "record",
                "name": "trade",
                "fields": [
                    {"name": "c", "type": [
                        {"type": "array", "items": ["null", "string"]},
                        "null"]},
                    {"name": "p", "type": "double"},
                    {"name": "s", "type": "string"},
                    {"name": "t", "type": "long"},
                    {"name": "v", "type": "double"},
                ]}}},
        {"name": "type", "type": "string"},
    ],
})

TRADE_ELEMENT = T.StructType([
    T.StructField("c", T.ArrayType(T.StringType(), True), True),
    T.StructField("p", T.DoubleType(), True),
    T.StructField("s", T.StringType(), True),
    T.StructField("t", T.LongType(), True),
    T.StructField("v", T.DoubleType(), True),
])

ENVELOPE = T.StructType([
    T.StructField("data", T.ArrayType(TRADE_ELEMENT, True), True),
    T.StructField("type", T.StringType(), True),
])

# Columns of a topic record, as a Kafka source delivers them.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

FEED_FRAME = T.StructType([
    T.StructField("frame_id", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("body", T.StringType(), True),
])

# The keyed trades table as served (key: symbol, trade_timestamp).
TRADES_TABLE_COLUMNS = ["uuid", "symbol", "trade_conditions", "price", "volume",
                        "trade_timestamp", "ingest_timestamp"]
# Ordering columns kept beside it in the write log, which decide the winner.
WRITE_ORDER_COLUMNS = ["batch_id", "partition", "offset", "pos"]

TRADE_WRITE = T.StructType([
    T.StructField("uuid", T.StringType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("trade_conditions", T.StringType(), True),
    T.StructField("price", T.DoubleType(), True),
    T.StructField("volume", T.DoubleType(), True),
    T.StructField("trade_timestamp", T.TimestampType(), True),
    T.StructField("ingest_timestamp", T.TimestampType(), True),
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("pos", T.IntegerType(), True),
])

AVERAGE_HISTORY = T.StructType([
    T.StructField("uuid", T.StringType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("price_volume_multiply", T.DoubleType(), True),
    T.StructField("ingest_timestamp", T.TimestampType(), True),
])
