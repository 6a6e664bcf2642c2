"""Declared column orders and schemas of the event tables and message envelopes."""

from __future__ import annotations

from pyspark.sql import types as T

# Identity of an event: compared as exact text.
EVENT_KEY = ["event_id", "event_time", "stock_symbol"]

# Bronze tick columns in table order (Avro tick fields, ints widened, plus event_date).
TICK_COLUMNS = [
    "schema_version", "event_id", "event_type", "event_time", "stock_symbol",
    "price", "volume", "bid_price", "ask_price", "spread", "exchange",
    "tick_type", "market_status", "event_date",
]

# Bronze trade columns in table order.
TRADE_COLUMNS = [
    "schema_version", "event_id", "trade_id", "event_type", "event_time",
    "stock_symbol", "price", "volume", "buyer_id", "seller_id", "trade_type",
    "exchange", "order_type", "execution_latency_ms", "event_date",
]

TICK_SCHEMA = T.StructType([
    T.StructField("schema_version", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("bid_price", T.DoubleType()),
    T.StructField("ask_price", T.DoubleType()),
    T.StructField("spread", T.DoubleType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("tick_type", T.StringType()),
    T.StructField("market_status", T.StringType()),
    T.StructField("event_date", T.DateType()),
])

TRADE_SCHEMA = T.StructType([
    T.StructField("schema_version", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("trade_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("buyer_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("trade_type", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("order_type", T.StringType()),
    T.StructField("execution_latency_ms", T.LongType()),
    T.StructField("event_date", T.DateType()),
])

# The six fields of a JSON feed event.
JSON_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.IntegerType()),
])

# Broker message envelope, in the Kafka source's column layout.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

COORDINATES = ["topic", "partition", "offset"]

REGISTRY_SCHEMA = T.StructType([
    T.StructField("schema_id", T.LongType()),
    T.StructField("subject", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("namespace", T.StringType()),
    T.StructField("schema_json", T.StringType()),
])
