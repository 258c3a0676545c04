"""Projections of one run's graded ticks onto the serving tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators.dedup import first_per_key


def events_table(df: DataFrame) -> DataFrame:
    """Event history rows; the run's clock becomes ``ingestion_time``."""
    return df.select(
        "event_id", "event_time", "producer_time", "producer_id", "id", "symbol",
        "price", F.col("processing_time").alias("ingestion_time"),
    )


def metadata_table(df: DataFrame) -> DataFrame:
    """Per-event run, delay and status record; one row per non-null event id
    (the smaller id, then the earlier quote, when two kept quotes share one)."""
    rows = df.filter(F.col("event_id").isNotNull())
    rows = first_per_key(rows, ["event_id"], [F.col("id").asc(), F.col("event_time").asc()])
    return rows.select(*schemas.columns(schemas.METADATA))


def metrics_table(df: DataFrame) -> DataFrame:
    """Per-tick indicator rows as the metrics table stores them."""
    return df.select(*schemas.columns(schemas.METRICS))


def latest_table(df: DataFrame) -> DataFrame:
    """Snapshot rows as the latest-value table stores them."""
    return df.select(*schemas.columns(schemas.LATEST))
