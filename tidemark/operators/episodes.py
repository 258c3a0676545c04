"""Sharp price moves: extremes over a sliding time range, and unbroken runs.

Series are cut into blocks of one range's length, so that an asset quoting many
times a second is spread over many tasks. A range that ends in a block starts in
the one before. Its extremes are therefore those of the block so far and those
of the earlier block's end, each of which is a running extreme; no range is ever
searched again, however many quotes it holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import finite, percent_change

MOVE_RANGE = dt.timedelta(minutes=5)
MOVE_PCT = 5.0
DIRECTIONS = ("up", "down")


def price_ranges(quotes: DataFrame, over: dt.timedelta = MOVE_RANGE) -> DataFrame:
    """``id``, ``block``, ``at`` (quote time in microseconds), ``price``, and
    ``low`` and ``high``: the smallest and largest price of the id from ``over``
    before the quote up to the quote itself, both ends included. Needs ``id``,
    ``event_time`` and ``price``; a time occurs once per id."""
    length = F.lit(int(over.total_seconds() * 1_000_000)).cast("long")
    at = F.unix_micros("event_time")
    own = quotes.select("id", (at - F.pmod(at, length)).alias("block"), at.alias("at"), "price", F.lit(False).alias("past"))
    # A price leaves every range one length after its quote.
    left = own.select("id", (F.col("block") + length).alias("block"), (F.col("at") + length).alias("at"), "price",
                      F.lit(True).alias("past"))
    rows = own.unionByName(left)
    inside = Window.partitionBy("id", "block")
    so_far = inside.orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    from_here = inside.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0)
    here, past = F.when(~F.col("past"), F.col("price")), F.when(F.col("past"), F.col("price"))
    return rows.select(
        "id", "block", "at", "price", "past",
        F.least(F.min(here).over(so_far), F.min(past).over(from_here)).alias("low"),
        F.greatest(F.max(here).over(so_far), F.max(past).over(from_here)).alias("high"),
    ).where("not past").drop("past")


def move_runs(ranges: DataFrame, least: float = MOVE_PCT) -> DataFrame:
    """Per ``id``, ``block`` and direction, each unbroken run of quotes that
    moved by ``least`` percent or more, and whether it ``opens`` or ``closes``
    its block. A block's other quotes are one more row, without a ``peak``."""
    moves = F.array(
        F.struct(F.lit(DIRECTIONS[0]).alias("direction"), percent_change(F.col("price"), F.col("low")).alias("pct")),
        F.struct(F.lit(DIRECTIONS[1]).alias("direction"), F.abs(percent_change(F.col("price"), F.col("high"))).alias("pct")),
    )
    rows = ranges.select("id", "block", "at", F.inline(moves)).withColumn("moved", F.col("pct") >= least)
    block = Window.partitionBy("id", "block", "direction")
    still = F.count(F.when(~F.col("moved"), 1))
    return (
        rows.withColumn("before", still.over(block.orderBy("at")))
        .withColumn("still", still.over(block))
        .groupBy("id", "block", "direction", "still", F.when(F.col("moved"), F.col("before")).alias("before"))
        .agg(F.min("at").alias("started"), F.max("at").alias("ended"), F.count(F.lit(1)).alias("quotes"),
             F.max(F.when(F.col("moved"), F.col("pct"))).alias("peak"))
        .withColumns({"opens": F.coalesce(F.col("before") == 0, F.lit(False)),
                      "closes": F.coalesce(F.col("before") == F.col("still"), F.lit(False))})
    )


def move_episodes(quotes: DataFrame, over: dt.timedelta = MOVE_RANGE, least: float = MOVE_PCT) -> DataFrame:
    """Every longest run of an asset's consecutive quotes whose price is at least
    ``least`` percent above the lowest ('up') or below the highest ('down') of
    the ``over`` before: when it started and ended, its quotes and its peak.

    Runs are first found block by block. Only the few rows at block edges are
    then put in order per asset, to join runs that go on in its next block.
    """
    runs = move_runs(price_ranges(quotes.where(finite(F.col("price")) & (F.col("price") > 0)), over), least)
    order = Window.partitionBy("id", "direction").orderBy("started")
    goes_on = F.col("opens") & F.coalesce(F.lag("closes").over(order), F.lit(False))
    edges = runs.where("opens or closes or peak is null")
    episode = F.sum((~F.col("goes_on")).cast("int")).over(order)
    joined = (
        edges.withColumn("goes_on", goes_on).withColumn("episode", episode).where("peak is not null")
        .groupBy("id", "direction", "episode")
        .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("quotes").alias("quotes"),
             F.max("peak").alias("peak"))
    )
    columns = ["id", "direction", "started", "ended", "quotes", "peak"]
    inner = runs.where("not opens and not closes and peak is not null").select(*columns)
    return joined.select(*columns).unionByName(inner).select(
        "id", "direction", F.timestamp_micros("started").alias("started"), F.timestamp_micros("ended").alias("ended"),
        "quotes", F.col("peak").alias("peak_pct"),
    )
