"""Indicators over row offsets, and the sliced windows that keep a hot
series out of a single task."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.indicators import (
    _slice_series, flag_latest, latest_indicators, latest_per_key, tick_indicators,
)

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "id string, event_time timestamp, price double"


def ticks(spark, prices, every=30, asset="asset-1"):
    rows = [(asset, T0 + dt.timedelta(seconds=every * i), p) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, SCHEMA)


def by_time(df):
    return [r.asDict() for r in df.orderBy("event_time").collect()]


def test_twelve_ticks_worked_by_hand(spark):
    rows = by_time(tick_indicators(ticks(spark, [100.0 + i for i in range(12)])))
    first, second, third, fifth, eleventh, twelfth = (rows[i] for i in (0, 1, 2, 4, 10, 11))
    assert first["change_1min"] is None and first["change_5min"] is None
    assert first["sma"] == 100.0 and first["volatility"] is None
    assert second["sma"] == 100.5 and math.isclose(second["volatility"], 0.707107, abs_tol=1e-6)
    assert third["change_1min"] == 2.0 and third["change_5min"] is None
    assert third["sma"] == 101.0 and math.isclose(third["volatility"], 1.0)
    assert fifth["change_1min"] == 1.96 and fifth["sma"] == 102.0
    assert math.isclose(fifth["volatility"], 1.581139, abs_tol=1e-6)
    assert eleventh["change_1min"] == 1.85 and eleventh["change_5min"] == 10.0
    assert eleventh["sma"] == 108.0
    assert twelfth["change_1min"] == 1.83 and twelfth["change_5min"] == 9.9
    assert twelfth["sma"] == 109.0 and math.isclose(twelfth["volatility"], 1.581139, abs_tol=1e-6)


def test_spacing_does_not_matter(spark):
    prices = [100.0 + i for i in range(12)]
    a = by_time(tick_indicators(ticks(spark, prices, every=30)))
    b = by_time(tick_indicators(ticks(spark, prices, every=60)))
    strip = lambda rows: [{k: v for k, v in r.items() if k != "event_time"} for r in rows]
    assert strip(a) == strip(b)


def test_zero_or_null_base_gives_null_change(spark):
    rows = by_time(tick_indicators(ticks(spark, [0.0, None, 5.0, 6.0])))
    assert rows[2]["change_1min"] is None  # base 0
    assert rows[3]["change_1min"] is None  # base null
    # null prices are skipped by the frame statistics
    assert rows[3]["sma"] == pytest.approx((0.0 + 5.0 + 6.0) / 3)


def test_half_rounds_away_from_zero_on_shortest_decimal(spark):
    # (8.234 - 8) / 8 * 100 is the double 2.925 -> 2.93 (binary rounding would give 2.92)
    rows = by_time(tick_indicators(ticks(spark, [8.0, 1.0, 8.234])))
    assert rows[2]["change_1min"] == 2.93


def plain_indicators(df):
    """The same indicators with one plain window per series, to compare with."""
    w = Window.partitionBy("id").orderBy("event_time")
    f = w.rowsBetween(-4, 0)
    p = F.col("price")
    out = df.withColumns({
        "price_1min_ago": F.lag(p, 2).over(w), "price_5min_ago": F.lag(p, 10).over(w),
        "sma": F.avg(p).over(f), "volatility": F.stddev_samp(p).over(f),
    })
    ch = lambda past: F.when(past != 0, F.round(F.try_divide(p - past, past) * 100, 2))
    return out.withColumns({
        "change_1min": ch(F.col("price_1min_ago")), "change_5min": ch(F.col("price_5min_ago")),
    })


@pytest.mark.parametrize("slice_rows", [1, 3, 7, 50])
def test_sliced_windows_equal_whole_series(spark, slice_rows):
    rng = random.Random(slice_rows)
    rows = []
    for asset, n in (("hot", 400), ("warm", 37), ("cold", 3), ("single", 1)):
        t = T0
        for _ in range(n):
            t += dt.timedelta(milliseconds=rng.choice([100, 100, 900, 60_000, 3_600_000]))
            price = None if rng.random() < 0.05 else round(rng.uniform(0, 10), rng.choice([0, 2, 8]))
            rows.append((asset, t, price))
    # One quote dated far ahead must not change how the others are cut.
    rows.append(("hot", dt.datetime(2090, 1, 1), 5.0))
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    slices = _slice_series(df, ["id"], slice_rows).where("id = 'hot'").groupBy("_s").count()
    assert slices.agg({"count": "max"}).first()[0] < 200
    got = tick_indicators(df, slice_rows=slice_rows)
    want = plain_indicators(df).select(*got.columns)
    newest = {r["id"]: r.asDict() for r in latest_per_key(got).collect()}
    for row in latest_indicators(df).select(*got.columns).collect():
        expected = newest.pop(row["id"])
        assert all(row[c] == (pytest.approx(v, rel=1e-12) if isinstance(v, float) else v) for c, v in expected.items())
    assert not newest
    key = ["id", "event_time"]
    a = {(r["id"], r["event_time"]): r for r in got.collect()}
    b = {(r["id"], r["event_time"]): r for r in want.collect()}
    assert a.keys() == b.keys() and len(a) == len(rows)
    for k in a:
        for c in got.columns:
            x, y = a[k][c], b[k][c]
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12), (k, c, x, y)
            else:
                assert x == y, (k, c, x, y)
    assert key


def test_latest_and_flag(spark):
    df = spark.createDataFrame(
        [("a", T0, 1.0), ("a", T0 + dt.timedelta(seconds=1), 2.0), ("b", T0, 3.0)], SCHEMA
    )
    latest = {r["id"]: r["price"] for r in latest_per_key(df).collect()}
    assert latest == {"a": 2.0, "b": 3.0}
    flags = sorted((r["id"], r["price"], r["is_latest"]) for r in flag_latest(df).collect())
    assert flags == [("a", 1.0, False), ("a", 2.0, True), ("b", 3.0, True)]
