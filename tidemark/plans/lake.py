"""Whole-lake jobs: deduplication, quality measures, reconciliation with the
bronze table, and indicators over every asset's full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import quality as qa
from tidemark.operators import serving as serving_ops
from tidemark.operators.dedup import dedup_ticks, newest_records
from tidemark.operators.freshness import ts_literal
from tidemark.operators.indicators import tick_indicators
from tidemark.plans.serving import ASSET, RANGE_END, RANGE_START
from tidemark.session import stage_table
from tidemark.sources.tables import TableRoot


def unique_quotes(lake: DataFrame) -> DataFrame:
    """One row per ``(id, event_time)`` of the lake, all 16 columns."""
    rows = lake.filter(F.col("id").isNotNull() & F.col("event_time").isNotNull())
    return dedup_ticks(rows).select(*schemas.LAKE_COLUMNS)


def dedup_lake_quotes(spark: SparkSession, root: str) -> DataFrame:
    """One lake row per asset and quote time over the whole lake."""
    return unique_quotes(TableRoot(spark, root).lake_ticks)


def duplicate_quote_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per asset, rows repeating a quote or a message."""
    return qa.duplicate_counts(TableRoot(spark, root).lake_ticks)


def lake_offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Offset ranges missing from the lake per topic partition."""
    return qa.offset_gaps(TableRoot(spark, root).lake_ticks)


def lake_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, assets and time span per date partition."""
    return qa.date_partition_counts(TableRoot(spark, root).lake_ticks)


def approx_active_assets(spark: SparkSession, root: str) -> DataFrame:
    """Rows and approximately distinct assets per minute."""
    return qa.active_assets_per_minute(TableRoot(spark, root).lake_ticks)


def bronze_lake_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Event ids per reconciliation status between bronze and lake."""
    tables = TableRoot(spark, root)
    return qa.reconcile_by_event_id(tables.bronze_ticks, tables.lake_ticks)


def history_indicators(quotes: DataFrame) -> DataFrame:
    """Indicators per asset over its whole history, no lookback or grading.
    The deduplicated series are staged once, since the sliced windows read
    them three times."""
    ticks = stage_table(quotes.select("id", "event_time", F.col("current_price").alias("price")), "series")
    return tick_indicators(ticks).select(*schemas.columns(schemas.METRICS))


def indicator_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Indicators per asset over its whole deduplicated history."""
    return history_indicators(unique_quotes(TableRoot(spark, root).lake_ticks))


def indicator_series(spark: SparkSession, root: str, asset: str = ASSET,
                     start=RANGE_START, end=RANGE_END) -> DataFrame:
    """One asset's price, moving average and volatility over a range, with
    indicators computed from the asset's whole earlier history."""
    lake = TableRoot(spark, root).lake_ticks
    # Indicators only look back, so rows after the range are never needed.
    history = lake.filter((F.col("id") == F.lit(asset)) & (F.col("event_time") < ts_literal(end)))
    rows = history_indicators(unique_quotes(history))
    return rows.filter(F.col("event_time") >= ts_literal(start)).select(
        "event_time", "price", "sma", "volatility"
    )


def ohlc_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Open, high, low and close price per asset and minute of the
    deduplicated lake, for candlestick panels."""
    quotes = unique_quotes(TableRoot(spark, root).lake_ticks)
    return serving_ops.ohlc_per_minute(quotes.withColumnRenamed("current_price", "price"))


def producer_skew_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per producer, how far send times lead quote times."""
    return qa.producer_skew(TableRoot(spark, root).lake_ticks)


def asset_symbol_variants(spark: SparkSession, root: str) -> DataFrame:
    """Per asset, distinct symbol texts and distinct cleaned symbols."""
    return qa.symbol_variants(TableRoot(spark, root).lake_ticks)


def bronze_merge_plan(spark: SparkSession, root: str) -> DataFrame:
    """What merging the lake's newest record per event id into the bronze
    table would replace, insert and rewrite, per date partition."""
    tables = TableRoot(spark, root)
    return qa.merge_plan(tables.bronze_ticks, newest_records(tables.lake_ticks))


def quote_spacing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per asset, gaps between consecutive deduplicated quotes by size."""
    return qa.spacing_profile(unique_quotes(TableRoot(spark, root).lake_ticks))


def asset_quote_gaps(spark: SparkSession, root: str, multiple: int = 5) -> DataFrame:
    """Per asset, stretches without a quote far longer than its usual spacing."""
    return qa.long_gaps(unique_quotes(TableRoot(spark, root).lake_ticks), multiple)
