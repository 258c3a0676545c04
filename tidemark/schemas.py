"""Fixed schemas at every boundary; nothing is inferred from the data."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve fields of a tick message, in message order: four envelope fields
# added by the producer, then the eight market fields kept from a quote.
MESSAGE_TEXT_FIELDS = (
    "event_id", "event_time", "producer_time", "producer_id", "id", "symbol",
    "last_updated",
)
MESSAGE_NUMBER_FIELDS = (
    "current_price", "market_cap", "total_volume", "high_24h", "low_24h",
)
MESSAGE_FIELDS = (
    "event_id", "event_time", "producer_time", "producer_id",
    "id", "symbol", "current_price", "market_cap", "total_volume",
    "high_24h", "low_24h", "last_updated",
)
# The eight market fields of one quote in an API response.
QUOTE_FIELDS = (
    "id", "symbol", "current_price", "market_cap", "total_volume",
    "high_24h", "low_24h", "last_updated",
)

QUOTE = T.StructType(
    [T.StructField(f, T.DoubleType() if f in MESSAGE_NUMBER_FIELDS else T.StringType())
     for f in QUOTE_FIELDS]
)

MESSAGE = T.StructType(
    [T.StructField(f, T.DoubleType() if f in MESSAGE_NUMBER_FIELDS else T.StringType())
     for f in MESSAGE_FIELDS]
)

# Columns of a topic record as the stream source returns them.
RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Landed API polls: the response to one request each.
RESPONSE = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Raw lake and bronze table: the message with parsed times, then record fields.
LAKE = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("producer_time", T.TimestampType()),
    T.StructField("producer_id", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("current_price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("total_volume", T.DoubleType()),
    T.StructField("high_24h", T.DoubleType()),
    T.StructField("low_24h", T.DoubleType()),
    T.StructField("last_updated", T.StringType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("event_date", T.DateType()),
])
LAKE_COLUMNS = tuple(f.name for f in LAKE.fields)

EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.TimestampType(), False),
    T.StructField("producer_time", T.TimestampType()),
    T.StructField("producer_id", T.StringType()),
    T.StructField("id", T.StringType(), False),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("ingestion_time", T.TimestampType()),
])
EVENTS_KEY = ("id", "event_time")

METADATA = T.StructType([
    T.StructField("event_id", T.StringType(), False),
    T.StructField("processing_time", T.TimestampType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("lateness_sec", T.LongType()),
    T.StructField("ingestion_delay_sec", T.LongType()),
    T.StructField("data_status", T.StringType()),
])
METADATA_KEY = ("event_id",)

METRICS = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("event_time", T.TimestampType(), False),
    T.StructField("price", T.DoubleType()),
    T.StructField("price_1min_ago", T.DoubleType()),
    T.StructField("price_5min_ago", T.DoubleType()),
    T.StructField("change_1min", T.DoubleType()),
    T.StructField("change_5min", T.DoubleType()),
    T.StructField("sma", T.DoubleType()),
    T.StructField("volatility", T.DoubleType()),
])
METRICS_KEY = ("id", "event_time")

LATEST = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("change_1min", T.DoubleType()),
    T.StructField("change_5min", T.DoubleType()),
    T.StructField("sma", T.DoubleType()),
    T.StructField("volatility", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
])
LATEST_KEY = ("id",)

RANKING = T.StructType([
    T.StructField("processing_time", T.TimestampType(), False),
    T.StructField("rank", T.IntegerType(), False),
    T.StructField("id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("change_5min", T.DoubleType()),
])
RANKING_KEY = ("processing_time", "rank")


def columns(schema: T.StructType) -> list[str]:
    """Column names of a schema, in order."""
    return [f.name for f in schema.fields]
