"""The whole market minute by minute, and how assets follow the lead asset.

For the market's totals, each asset's last value is carried forward. An asset's value holds until its next one, perhaps for hours. Instead of a row
per asset and minute, each period of validity is cut into pieces whose lengths
are powers of two and which start at multiples of their length. Pieces of all
assets are summed up where they coincide. A minute lies in one piece of every
length, so its totals come from a few sums, however many assets there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import finite
from tidemark.functions.text import asset_name

#: Minutes of the epoch stay below two to this power until the year 9999.
LEVELS = 32
FOREVER = 1 << LEVELS


def newest_values(lake: DataFrame) -> DataFrame:
    """Per asset and minute with a usable row, its newest ``cap`` and ``volume``
    (null unless finite). Equal times go to the larger value, then volume."""
    rows = lake.where(F.col("id").isNotNull() & F.col("event_time").isNotNull()
                      & finite(F.col("market_cap")) & (F.col("market_cap") > 0))
    newest = F.struct("event_time", F.col("market_cap").alias("cap"),
                      F.when(finite(F.col("total_volume")), F.col("total_volume")).alias("volume"))
    minute = F.floor(F.unix_seconds("event_time") / 60)
    return rows.groupBy(asset_name(F.col("id")).alias("asset"), minute.alias("minute")).agg(
        F.max(newest).alias("newest")
    ).select("asset", "minute", "newest.cap", "newest.volume")


def pieces(start: Column, end: Column) -> Column:
    """The range from ``start`` up to but without ``end`` as pieces, each with its
    ``level`` (its length is two to that power) and its ``place`` among the
    pieces of that length."""
    def at_level(level: Column) -> Column:
        first = -F.call_function("shiftright", -start, level)
        last = F.call_function("shiftright", end, level)
        piece = lambda place: F.struct(level.alias("level"), place.alias("place"))
        some = first < last
        return F.array(
            F.when(some & (first.bitwiseAND(1) == 1), piece(first)),
            F.when(some & (last.bitwiseAND(1) == 1), piece(last - 1)),
        )
    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), at_level)))


def totals(rows: DataFrame, *keys: str) -> DataFrame:
    """Assets, their summed values, and the largest of them with its asset."""
    return rows.groupBy(*keys).agg(
        F.sum("assets").alias("assets"), F.sum("cap").alias("cap"), F.sum("volume").alias("volume"), F.min("top").alias("top")
    )


def overview_per_minute(lake: DataFrame) -> DataFrame:
    """Per UTC minute in which any asset has a usable row: the assets seen so
    far, their total market value and volume, the one with the largest value and
    its share. Each asset counts with its newest row before the minute's end."""
    values = newest_values(lake)
    until = F.lead("minute", 1, FOREVER).over(Window.partitionBy("asset").orderBy("minute"))
    periods = values.withColumn("until", until).select(
        F.inline(pieces(F.col("minute"), F.col("until"))), F.lit(1).alias("assets"), "cap",
        F.coalesce("volume", F.lit(0.0)).alias("volume"),
        # The least of these is the largest value, and of equals the first id.
        F.struct((-F.col("cap")).alias("less"), "asset").alias("top"),
    )
    place = F.call_function("shiftright", F.col("minute"), F.col("level"))
    minutes = values.select("minute").distinct().withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))
    ).withColumn("place", place)
    found = totals(minutes.join(totals(periods, "level", "place"), ["level", "place"]), "minute")
    return found.select(
        F.timestamp_seconds(F.col("minute") * 60).alias("minute"), F.col("assets").cast("long").alias("assets"),
        F.col("cap").alias("market_cap"), F.col("volume").alias("total_volume"),
        F.col("top.asset").alias("top_id"), (-F.col("top.less") / F.col("cap")).alias("dominance"),
    )


def minute_closes(quotes: DataFrame) -> DataFrame:
    """The natural logarithm of each id's last positive, finite price per minute."""
    priced = quotes.where(finite(F.col("price")) & (F.col("price") > 0))
    return priced.groupBy("id", F.date_trunc("minute", "event_time").alias("minute")).agg(
        F.ln(F.max_by("price", "event_time")).alias("close")
    )


def follow_lead(quotes: DataFrame, lead: str) -> DataFrame:
    """How each asset's price changes follow those of ``lead``: ``beta`` is the
    change per change of the lead, ``correlation`` how closely it holds.

    Changes run from each minute in which both have a price to the next. Prices
    are first reduced to one per asset and minute, so a busy asset costs no more.
    """
    closes = minute_closes(quotes)
    leading = closes.where(F.col("id") == lead).select("minute", F.col("close").alias("lead_close"))
    order = Window.partitionBy("id").orderBy("minute")
    changes = closes.join(leading, "minute").select(
        "id", (F.col("close") - F.lag("close").over(order)).alias("r"),
        (F.col("lead_close") - F.lag("lead_close").over(order)).alias("b"),
    ).where("r is not null")
    # ``corr`` stops with an error where one side never varies.
    spread = F.try_divide(F.covar_pop("r", "b"), F.stddev_pop("r") * F.stddev_pop("b"))
    varies = lambda change: F.min(change) < F.max(change)
    return changes.groupBy("id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.when(varies("b"), F.try_divide(F.covar_pop("r", "b"), F.var_pop("b"))).alias("beta"),
        F.when(varies("b") & varies("r"), spread).alias("correlation"),
    )
