"""Small summaries that are stored once and combined later, so that questions
about long periods or whole tables don't read the rows again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.serving import send_to_store_delay

#: Size of a quantile sketch. Ranks are off by less than 0.2 % of the values.
QUANTILE_K = 2048
#: A set sketch keeps two to this power hashes and is exact up to that many ids;
#: beyond, counts are off by about 0.8 % of all ids (one standard deviation).
SET_BITS = 14
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def delay_summaries(events: DataFrame) -> DataFrame:
    """One row per minute of ``ingestion_time``: its events with a send time, and
    a quantile sketch of their send-to-store delays in whole seconds."""
    delays = send_to_store_delay(events.where(F.col("producer_time").isNotNull()))
    return delays.groupBy(F.date_trunc("minute", "ingestion_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("events"), F.kll_sketch_agg_bigint("delay", QUANTILE_K).alias("delays")
    )


def delay_quantiles(summaries: DataFrame, grain: str) -> DataFrame:
    """Per ``grain`` ('hour', 'day'), the events and delay quantiles of its minutes."""
    merged = summaries.groupBy(F.date_trunc(grain, "minute").alias("start")).agg(
        F.sum("events").alias("events"), F.kll_merge_agg_bigint("delays", QUANTILE_K).alias("delays")
    )
    quantiles = [F.kll_sketch_get_quantile_bigint("delays", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select(F.lit(grain).alias("grain"), "start", "events", *quantiles)


def id_summaries(rows: DataFrame) -> DataFrame:
    """One row per ``event_date``: a sketch of the set of its event ids."""
    known = rows.where(F.col("event_id").isNotNull())
    return known.groupBy("event_date").agg(F.theta_sketch_agg("event_id", SET_BITS).alias("ids"))


def id_overlap(summaries: DataFrame, left: str, right: str) -> DataFrame:
    """Per date, about how many ids both tables have and how many only one.
    ``summaries`` holds the dates' sketches of several tables, named in ``source``."""
    def ids(source: str) -> Column:
        return F.max(F.when(F.col("source") == source, F.col("ids")))

    def size(sketch: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0).cast("long"))

    def only(own: str, other: str) -> Column:
        return size(F.coalesce(F.theta_difference(own, other), F.col(own)))

    both = summaries.groupBy("event_date").agg(ids(left).alias("_left"), ids(right).alias("_right"))
    return both.select(
        "event_date", size(F.theta_intersection("_left", "_right")).alias("in_both"),
        only("_left", "_right").alias(f"{left}_only"), only("_right", "_left").alias(f"{right}_only"),
    )
