"""Reports answered from small stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import summaries as sm
from tidemark.session import stage_table
from tidemark.sources.tables import TableRoot


def delay_quantile_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Median and tail storing delay per hour and per day. The events are read
    once, for a summary per minute; hours and days come from the summaries."""
    stored = stage_table(sm.delay_summaries(TableRoot(spark, root).event_history), "delay-summaries")
    return sm.delay_quantiles(stored, "hour").unionByName(sm.delay_quantiles(stored, "day"))


def daily_id_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per date, about how many event ids lake and bronze table share or lack,
    from one stored summary per table and date."""
    tables = TableRoot(spark, root)
    named = [sm.id_summaries(rows).withColumn("source", F.lit(name))
             for name, rows in (("lake", tables.lake_ticks), ("bronze", tables.bronze_ticks))]
    stored = stage_table(named[0].unionByName(named[1]), "id-summaries")
    return sm.id_overlap(stored, "lake", "bronze")
