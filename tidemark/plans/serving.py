"""Dashboard panels over the stored events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import serving as sv
from tidemark.operators.freshness import as_instant
from tidemark.sources.tables import TableRoot

# The panel's default asset and hour: the busiest asset, 01:00 to 02:00 UTC
# on 2 March 2026.
ASSET = "aurelion"
RANGE_START = as_instant("2026-03-02T01:00:00Z")
RANGE_END = as_instant("2026-03-02T02:00:00Z")


def _events(spark: SparkSession, root: str) -> DataFrame:
    return TableRoot(spark, root).event_history


def price_series(spark: SparkSession, root: str, asset: str = ASSET,
                 start=RANGE_START, end=RANGE_END) -> DataFrame:
    """One asset's stored price over a time range."""
    return sv.series_between(_events(spark, root), asset, start, end, ["event_time", "price"])


def ingestion_rate_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Stored events per minute of ingestion time."""
    return sv.count_per_minute(_events(spark, root), "ingestion_time")


def event_volume_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Stored events per minute of quote time."""
    return sv.count_per_minute(_events(spark, root), "event_time")


def ingestion_latency(spark: SparkSession, root: str) -> DataFrame:
    """Mean and largest send-to-store delay per run."""
    return sv.latency_per_run(_events(spark, root))


def ingestion_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and tail send-to-store delay per run."""
    return sv.delay_quantiles_per_run(_events(spark, root))


def serving_health_stats(spark: SparkSession, root: str) -> DataFrame:
    """Stored events, assets and the latest run."""
    return sv.health_stats(_events(spark, root))


def latest_price_per_asset(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored price of every asset."""
    return sv.latest_price(_events(spark, root))


def freshness_by_asset(spark: SparkSession, root: str) -> DataFrame:
    """Per asset, stored events that were fresh or late when stored."""
    return sv.freshness_per_asset(_events(spark, root))
