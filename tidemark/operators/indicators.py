"""Per-series indicators over row offsets: lagged prices, percent changes,
moving average and volatility, plus latest-row selection.

All indicators look back a fixed number of rows, never a time span. A series
(one asset, or one asset within one run) is ordered by ``event_time``, which
is unique within it.

Scale: a plain ``Window.partitionBy(id)`` sends all of an asset's rows to one
task, and one asset may hold a large share of all ticks. ``tick_indicators``
therefore cuts every series that exceeds ``slice_rows`` into hours, windows each
hour on its own, and hands it a halo: the rows just before it, taken from the
tails of the earlier ones. A quote dated far off gets a slice of its own and
leaves the others as they are. Series below the bound stay whole and pay only a
small per-series count. Where only the newest row of a series is wanted,
``latest_indicators`` reads just the rows that its indicators look at.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import percent_change

SHORT_ROWS = 2   # "1 minute" at the producer's 30-second cadence
LONG_ROWS = 10   # "5 minutes"
FRAME_ROWS = 5   # moving-average and volatility frame, this row included
SLICE_ROWS = 2_000_000
SLICE_MICROS = 3_600_000_000

INDICATOR_COLUMNS = (
    "price_1min_ago", "price_5min_ago", "change_1min", "change_5min", "sma", "volatility",
)


def _slice_series(df: DataFrame, keys: Sequence[str], slice_rows: int) -> DataFrame:
    """Add ``_t`` (order in microseconds), ``_cut`` (whether the series exceeds
    ``slice_rows`` rows) and ``_s`` (its hour if so, else 0).

    Only series longer than ``slice_rows`` are cut, and there are at most
    ``rows / slice_rows`` of them, so they form a table small enough
    to broadcast whatever the data size; no row is shuffled to learn its
    slice.
    """
    timed = df.withColumn("_t", F.unix_micros("event_time"))
    long_series = timed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(
        F.col("_n") > slice_rows
    ).select(*keys, F.lit(True).alias("_cut"))
    joined = timed.join(F.broadcast(long_series), list(keys), "left")
    hour = F.floor(F.col("_t") / F.lit(SLICE_MICROS))
    return joined.withColumn("_cut", F.coalesce("_cut", F.lit(False))).withColumn(
        "_s", F.when(F.col("_cut"), hour).otherwise(0).cast("bigint")
    )


def _halo_rows(sliced: DataFrame, keys: Sequence[str], depth: int) -> DataFrame:
    """For every slice after the first of a cut series, the ``depth`` rows
    that precede it in the series, tagged with that slice's number.

    The last ``depth`` rows of each slice (its tail) contain every row that
    any later slice can reach back to, so only tails are windowed per series;
    they number at most ``depth`` per slice, whatever the series' size.
    """
    cut = sliced.filter("_cut").select(*keys, "_t", "_s", "price")
    tail_rank = Window.partitionBy(*keys, "_s").orderBy(F.col("_t").desc())
    tails = cut.withColumn("_r", F.row_number().over(tail_rank)).filter(F.col("_r") <= depth)
    ahead = Window.partitionBy(*keys).orderBy("_t").rowsBetween(1, depth)
    targets = F.array_distinct(
        F.filter(F.collect_list("_s").over(ahead), lambda s: s != F.col("_s"))
    )
    return tails.withColumn("_targets", targets).select(
        *keys, "_t", "price", F.explode("_targets").alias("_s"),
    ).withColumn("_halo", F.lit(True))


def tick_indicators(
    ticks: DataFrame,
    keys: Sequence[str] = ("id",),
    short_rows: int = SHORT_ROWS,
    long_rows: int = LONG_ROWS,
    frame_rows: int = FRAME_ROWS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add the six indicator columns to every row of ``ticks``.

    ``price_1min_ago``/``price_5min_ago``: the price ``short_rows`` and
    ``long_rows`` rows back (null when fewer rows precede).
    ``change_1min``/``change_5min``: percent change to those, rounded to two
    places, null for a null or zero base. ``sma``/``volatility``: mean and
    sample standard deviation of the non-null prices among this row and the
    ``frame_rows - 1`` before it, unrounded.

    ``ticks`` needs ``event_time`` and ``price`` beside ``keys``; it is read
    three times (counts, slices, tails), so an input that is costly to
    recompute should be staged first.
    """
    depth = max(short_rows, long_rows, frame_rows - 1)
    original = ticks.columns
    sliced = _slice_series(ticks, keys, slice_rows).withColumn("_halo", F.lit(False))
    halo = _halo_rows(sliced, keys, depth)
    rows = sliced.unionByName(halo, allowMissingColumns=True)
    w = Window.partitionBy(*keys, "_s").orderBy("_t")
    frame = w.rowsBetween(-(frame_rows - 1), 0)
    price = F.col("price")
    out = rows.withColumns({
        "price_1min_ago": F.lag(price, short_rows).over(w),
        "price_5min_ago": F.lag(price, long_rows).over(w),
        "sma": F.avg(price).over(frame),
        "volatility": F.stddev_samp(price).over(frame),
    }).filter(~F.col("_halo"))
    out = out.withColumns({
        "change_1min": percent_change(price, F.col("price_1min_ago")),
        "change_5min": percent_change(price, F.col("price_5min_ago")),
    })
    return out.select(*original, *[c for c in INDICATOR_COLUMNS if c not in original])


def latest_per_key(df: DataFrame, keys: Sequence[str] = ("id",), order: str = "event_time") -> DataFrame:
    """The newest row of each key. ``row_number() = 1`` plans a partial group
    limit ahead of the shuffle, so each task forwards one row per key."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")


def latest_indicators(ticks: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """The newest row of each key with its six indicator columns, as
    ``tick_indicators`` gives them. Each task forwards only the rows that the
    newest one can look back to, so no series meets whole."""
    newest_first = Window.partitionBy(*keys).orderBy(F.col("event_time").desc())
    recent = ticks.withColumn("_pick", F.row_number().over(newest_first)).filter(F.col("_pick") <= LONG_ROWS + 1)
    indexed = rolling_volatility(moving_average(lagged_prices(recent, keys=keys), keys=keys), keys=keys)
    return price_changes(indexed).filter("_pick = 1").drop("_pick")


def flag_latest(df: DataFrame, keys: Sequence[str] = ("id",), order: str = "event_time") -> DataFrame:
    """Keep every row and add ``is_latest``. The newest time per key comes
    from a partially aggregated ``max``, so no key's rows meet in one task."""
    newest = df.groupBy(*keys).agg(F.max(order).alias("_newest"))
    return df.join(newest, list(keys)).withColumn(
        "is_latest", F.col(order) == F.col("_newest")
    ).drop("_newest")


def lagged_prices(df: DataFrame, offsets: dict[str, int] | None = None,
                  keys: Sequence[str] = ("id",)) -> DataFrame:
    """The price a given number of rows back, one column per entry of
    ``offsets`` (default ``price_1min_ago``: 2, ``price_5min_ago``: 10)."""
    offsets = offsets or {"price_1min_ago": SHORT_ROWS, "price_5min_ago": LONG_ROWS}
    w = Window.partitionBy(*keys).orderBy("event_time")
    return df.withColumns({name: F.lag("price", n).over(w) for name, n in offsets.items()})


def price_changes(df: DataFrame, scale: int = 2) -> DataFrame:
    """``change_1min`` and ``change_5min`` from the lagged prices."""
    return df.withColumns({
        "change_1min": percent_change(F.col("price"), F.col("price_1min_ago"), scale),
        "change_5min": percent_change(F.col("price"), F.col("price_5min_ago"), scale),
    })


def moving_average(df: DataFrame, n: int = FRAME_ROWS, keys: Sequence[str] = ("id",)) -> DataFrame:
    """``sma``: mean of the non-null prices among this row and the ``n - 1`` before it."""
    w = Window.partitionBy(*keys).orderBy("event_time").rowsBetween(-(n - 1), 0)
    return df.withColumn("sma", F.avg("price").over(w))


def rolling_volatility(df: DataFrame, n: int = FRAME_ROWS, keys: Sequence[str] = ("id",)) -> DataFrame:
    """``volatility``: sample standard deviation of price levels over the same frame."""
    w = Window.partitionBy(*keys).orderBy("event_time").rowsBetween(-(n - 1), 0)
    return df.withColumn("volatility", F.stddev_samp("price").over(w))


def with_rank(df: DataFrame, order: Sequence[Column], partition: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` 1, 2, ... in ``order``, optionally per ``partition``."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int"))
