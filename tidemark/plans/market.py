"""Market-wide jobs over the raw lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import episodes as ep
from tidemark.operators import market as mk
from tidemark.plans.lake import unique_quotes
from tidemark.plans.serving import ASSET
from tidemark.sources.tables import TableRoot


def priced_quotes(lake: DataFrame) -> DataFrame:
    """The deduplicated quotes of the lake: ``id``, ``event_time``, ``price``."""
    return unique_quotes(lake).select("id", "event_time", F.col("current_price").alias("price"))


def price_move_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every episode in which an asset's price rose or fell by five percent or
    more within five minutes, for price alerts."""
    return ep.move_episodes(priced_quotes(TableRoot(spark, root).lake_ticks))


def market_overview(spark: SparkSession, root: str) -> DataFrame:
    """Total market value, volume and dominance of all assets per minute."""
    return mk.overview_per_minute(TableRoot(spark, root).lake_ticks)


def lead_asset_beta(spark: SparkSession, root: str, lead: str = ASSET) -> DataFrame:
    """How strongly each asset's price follows the lead asset."""
    return mk.follow_lead(priced_quotes(TableRoot(spark, root).lake_ticks), lead)
