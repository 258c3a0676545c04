"""Price episodes, market totals and the lead asset on small made-up quotes."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from tidemark.operators.episodes import move_episodes, price_ranges
from tidemark.operators.market import follow_lead, overview_per_minute

NOON = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
QUOTES = "id string, event_time timestamp, price double"


def at(seconds: float) -> dt.datetime:
    return NOON + dt.timedelta(seconds=seconds)


def local(seconds: float) -> dt.datetime:
    return at(seconds).replace(tzinfo=None)


def episodes(spark, prices):
    rows = [("a", at(s), float(p)) for s, p in prices]
    return sorted(
        (r["direction"], (r["started"] - local(0)).total_seconds(), (r["ended"] - local(0)).total_seconds(), r["quotes"], r["peak_pct"])
        for r in move_episodes(spark.createDataFrame(rows, QUOTES)).collect()
    )


def test_an_episode_across_blocks_stays_one_row(spark):
    # Blocks of five minutes begin at 0, 300, 600 and 900 seconds.
    prices = [(0, 100), (100, 100), (290, 106), (310, 107), (390, 108), (401, 106), (1000, 106)]
    assert episodes(spark, prices) == [("up", 290.0, 390.0, 3, 8.0)]
    # The price rises on through a whole block without a quote.
    prices = [(0, 100), (299, 106), (598, 112.36), (897, 119.2), (1500, 119.2), (1790, 130)]
    assert episodes(spark, prices) == [("up", 299.0, 897.0, 3, 6.09), ("up", 1790.0, 1790.0, 1, 9.06)]


def test_the_range_includes_both_ends_and_a_quote_can_move_both_ways(spark):
    assert episodes(spark, [(0, 100), (300, 105)]) == [("up", 300.0, 300.0, 1, 5.0)]
    assert episodes(spark, [(0, 100), (300.000001, 105)]) == []
    assert episodes(spark, [(0, 100), (10, 120), (20, 110)]) == [("down", 20.0, 20.0, 1, 8.33), ("up", 10.0, 20.0, 2, 20.0)]
    assert episodes(spark, [(0, 100), (10, math.inf), (20, -5), (30, 0), (40, math.nan)]) == []


def test_ranges_match_a_plain_search(spark):
    rng = np.random.default_rng(5)
    times = np.cumsum(rng.choice([0.1, 3, 60, 400], 400))
    prices = rng.integers(1, 50, 400).astype(float)
    rows = [("a", at(float(t)), float(p)) for t, p in zip(times, prices)]
    found = {r["at"]: (r["low"], r["high"]) for r in price_ranges(spark.createDataFrame(rows, QUOTES)).collect()}
    micros = [round(when.timestamp() * 1_000_000) for _, when, _ in rows]
    for i, end in enumerate(micros):
        inside = [prices[j] for j, t in enumerate(micros) if end - 300_000_000 <= t <= end]
        assert found[end] == (min(inside), max(inside))


LAKE = "id string, event_time timestamp, market_cap double, total_volume double"


def test_a_silent_asset_still_counts(spark):
    rows = [
        ("quiet", at(0), 50.0, 5.0), ("Busy ", at(30), 10.0, 1.0), ("busy", at(59), 20.0, math.inf),
        ("busy", at(7200), 30.0, 2.0), ("\tbusy", at(7200), 30.0, 4.0), ("busy", at(9000), 50.0, None),
        ("bad", at(60), math.nan, 1.0), ("bad", at(60), -1.0, 1.0), (None, at(60), 9.0, 1.0), ("bad", None, 9.0, 1.0),
    ]
    found = [tuple(r) for r in overview_per_minute(spark.createDataFrame(rows * 2, LAKE)).orderBy("minute").collect()]
    assert found == [
        (local(0), 2, 70.0, 5.0, "quiet", 50 / 70), (local(7200), 2, 80.0, 9.0, "quiet", 50 / 80),
        (local(9000), 2, 100.0, 5.0, "busy", 0.5),
    ]
    assert overview_per_minute(spark.createDataFrame([], LAKE)).count() == 0


def test_only_the_change_against_the_lead_counts(spark):
    lead = [("lead", at(60 * m), p) for m, p in enumerate([1.0, 2.0, 4.0, 2.0])]
    double = [("double", at(60 * m + 5), p * p) for m, (_, _, p) in enumerate(lead)]
    rows = [*lead, *double, ("flat", at(0), 3.0), ("flat", at(120), 3.0), ("flat", at(180), 3.0), ("short", at(0), 1.0),
            ("short", at(60), 2.0), ("once", at(0), 1.0), ("elsewhere", at(6000), 1.0)]
    found = {r["id"]: (r["pairs"], r["beta"], r["correlation"]) for r in follow_lead(spark.createDataFrame(rows, QUOTES), "lead").collect()}
    assert found["double"] == (3, pytest.approx(2.0), pytest.approx(1.0)) and found["lead"] == (3, pytest.approx(1.0), pytest.approx(1.0))
    assert found["flat"] == (2, pytest.approx(0.0), None) and found["short"] == (1, None, None) and len(found) == 4
