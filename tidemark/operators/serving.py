"""Dashboard reads over the stored events table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import epoch_seconds
from tidemark.operators.freshness import FRESH_SEC, ts_literal
from tidemark.operators.indicators import latest_per_key


def series_between(df: DataFrame, asset: str, start, end, columns) -> DataFrame:
    """One asset's rows with ``start <= event_time < end``; ids match exactly."""
    return df.filter(
        (F.col("id") == F.lit(asset))
        & (F.col("event_time") >= ts_literal(start))
        & (F.col("event_time") < ts_literal(end))
    ).select(*columns)


def count_per_minute(df: DataFrame, time_col: str, out: str = "events") -> DataFrame:
    """Rows per UTC minute of ``time_col``; empty minutes are absent."""
    return df.groupBy(F.date_trunc("minute", time_col).alias("minute")).agg(
        F.count(F.lit(1)).alias(out)
    )


def send_to_store_delay(df: DataFrame) -> DataFrame:
    """Whole seconds from sending to storing, each clock's fraction dropped."""
    return df.withColumn(
        "delay", epoch_seconds(F.col("ingestion_time")) - epoch_seconds(F.col("producer_time"))
    )


def latency_per_run(events: DataFrame) -> DataFrame:
    """Events, mean and largest send-to-store delay per run (ingestion time)."""
    rows = send_to_store_delay(events)
    return rows.groupBy("ingestion_time").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("delay").alias("avg_delay_sec"),
        F.max("delay").alias("max_delay_sec"),
    )


def delay_quantiles_per_run(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and tail of the delay per run; each quantile is a
    delay that occurs in the run, within 1/accuracy of its rank."""
    rows = send_to_store_delay(events.filter(F.col("producer_time").isNotNull()))
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    per_run = rows.groupBy("ingestion_time").agg(
        F.count(F.lit(1)).alias("events"), q.alias("_q")
    )
    return per_run.select(
        "ingestion_time", "events",
        *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p95", "p99"))],
    )


def health_stats(events: DataFrame) -> DataFrame:
    """One row: stored events, distinct assets, latest run and its epoch seconds."""
    stats = events.agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("id").alias("assets"),
        F.max("ingestion_time").alias("last_ingestion_time"),
    )
    return stats.withColumn("last_run_id", epoch_seconds(F.col("last_ingestion_time")))


def latest_price(events: DataFrame) -> DataFrame:
    """The newest stored price of every asset."""
    return latest_per_key(events).select("id", "symbol", "price", "event_time", "ingestion_time")


def freshness_per_asset(events: DataFrame, fresh_sec: int = FRESH_SEC) -> DataFrame:
    """Stored events per asset that were fresh or late when stored."""
    lateness = epoch_seconds(F.col("ingestion_time")) - epoch_seconds(F.col("event_time"))
    fresh = F.when(lateness <= fresh_sec, 1).otherwise(0)
    per_asset = events.groupBy("id").agg(
        F.sum(fresh).cast("bigint").alias("fresh"),
        F.sum(1 - fresh).cast("bigint").alias("late"),
    )
    return per_asset.withColumn("late_share", F.col("late") / (F.col("fresh") + F.col("late")))


def last_run(metadata: DataFrame) -> DataFrame:
    """The newest run recorded in the metadata table, a health signal."""
    return metadata.agg(F.max("run_id").alias("last_run_id"))


def event_count(events: DataFrame) -> DataFrame:
    """Total stored events."""
    return events.agg(F.count(F.lit(1)).alias("event_count"))


def ohlc_per_minute(quotes: DataFrame) -> DataFrame:
    """Candles per asset and UTC minute of quote time over priced quotes:
    first, highest, lowest and last price, and the number of quotes. Every
    aggregate combines map-side, so a busy asset spreads over its minutes."""
    priced = quotes.filter(F.col("price").isNotNull() & ~F.isnan("price"))
    return priced.groupBy("id", F.date_trunc("minute", "event_time").alias("minute")).agg(
        F.min_by("price", "event_time").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "event_time").alias("close"),
        F.count(F.lit(1)).alias("ticks"),
    )
