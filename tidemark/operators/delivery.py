"""Where quotes are on their way from the API to the stored events."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.time import iso_timestamp
from tidemark.operators.dedup import QUOTE_KEY, first_per_key
from tidemark.operators.keyed import has_keys

BLOCK = dt.timedelta(hours=1)


def recovered_times(rows: DataFrame) -> DataFrame:
    """Fill null ``event_time``s from ``last_updated``, which carries the same
    quote time as text, and file every row under its UTC date."""
    time = F.coalesce("event_time", iso_timestamp(F.col("last_updated")))
    return rows.withColumn("event_time", time).withColumn("event_date", F.to_date("event_time"))


def polled_quotes(quotes: DataFrame) -> DataFrame:
    """Exploded API quotes with the quote time parsed from ``last_updated``;
    only those with an id and a time."""
    return quotes.withColumn("event_time", iso_timestamp(F.col("last_updated"))).where(has_keys(QUOTE_KEY))


def presence(places: dict[str, DataFrame]) -> DataFrame:
    """Per UTC hour of quote time and combination of ``places`` that hold them,
    the number of quotes. Each place is one bit and a quote's bits are combined
    in one aggregate, so no place is joined with another."""
    tagged = [rows.where(has_keys(QUOTE_KEY)).select(*QUOTE_KEY, F.lit(1 << i).alias("bit"))
              for i, rows in enumerate(places.values())]
    found = reduce(DataFrame.unionByName, tagged).groupBy(*QUOTE_KEY).agg(F.bit_or("bit").alias("bits"))
    counts = found.groupBy(F.date_trunc("hour", "event_time").alias("hour"), "bits").agg(F.count(F.lit(1)).alias("quotes"))
    flags = [(F.col("bits").bitwiseAND(1 << i) > 0).alias(name) for i, name in enumerate(places)]
    return counts.select("hour", *flags, "quotes")


def newest_landed(events: DataFrame, lake: DataFrame, at: Column, block: dt.timedelta = BLOCK) -> DataFrame:
    """``events`` with ``newest_quote``: the largest quote time of the same id
    among the lake rows that had landed by ``at``; null if none had.

    Both tables are merged in time order, where the answer is a running maximum.
    It runs within blocks of time, and each block starts from the maximum of the
    blocks before, so no asset is ever in one task.
    """
    micros = F.lit(int(block.total_seconds() * 1_000_000))
    landed = lake.where(has_keys(QUOTE_KEY)).select(
        "id", F.unix_micros("kafka_timestamp").alias("_at"), F.col("event_time").alias("_quote"))
    asked = events.select(F.struct(*events.columns).alias("_event"), "id", F.unix_micros(at).alias("_at"))
    rows = landed.unionByName(asked, allowMissingColumns=True).withColumn(
        "_block", F.col("_at") - F.pmod(F.col("_at"), micros))
    # A range frame takes in quotes that landed at the very same time.
    so_far = Window.partitionBy("id", "_block").orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = rows.groupBy("id", "_block").agg(F.max("_quote").alias("_quote")).select(
        "id", "_block", F.max("_quote").over(earlier).alias("_before"))
    within = rows.withColumn("_within", F.max("_quote").over(so_far)).where(F.col("_event").isNotNull())
    found = within.join(handed_on, ["id", "_block"], "left")
    return found.select("_event.*", F.greatest("_within", "_before").alias("newest_quote"))


def lost_quotes(lake: DataFrame, records: DataFrame, responses: DataFrame) -> DataFrame:
    """Lake rows for the quotes that ``records`` (parsed topic records) or
    ``responses`` (lake rows of API quotes) hold but ``lake`` doesn't: each
    quote's first record, or else its first response.

    Quotes that landed are removed before a row is chosen, so only the few lost
    ones are compared."""
    columns = [*schemas.LAKE_COLUMNS, "topic", "poll_id", "position"]
    known = recovered_times(lake.select("id", "event_time", "last_updated")).where(has_keys(QUOTE_KEY))
    sent = records.withColumn("_source", F.lit(0))
    polled = responses.withColumn("_source", F.lit(1))
    rows = sent.unionByName(polled, allowMissingColumns=True).select("_source", *columns).where(has_keys(QUOTE_KEY))
    missing = rows.join(known.select(*QUOTE_KEY), list(QUOTE_KEY), "left_anti")
    order = ["_source", F.when(F.col("_source") == 0, F.col("kafka_timestamp")).otherwise(F.col("producer_time")),
             "partition", "offset", "topic", "poll_id", "position"]
    return first_per_key(missing, QUOTE_KEY, order).select(*schemas.LAKE_COLUMNS)
