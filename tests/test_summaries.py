"""Answers from stored summaries against exact ones."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tidemark.operators import summaries as sm

NOON = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def test_merged_minutes_keep_quantiles_within_one_percent(spark):
    rng = np.random.default_rng(1)
    delays = np.concatenate([rng.exponential(100, 60_000), rng.integers(-50, 5000, 20_000)]).astype(int)
    stored = rng.integers(0, 180, len(delays))
    rows = [(NOON + dt.timedelta(minutes=int(m)), NOON + dt.timedelta(minutes=int(m), seconds=-int(d))) for m, d in zip(stored, delays)]
    events = spark.createDataFrame([*rows, (NOON, None)], "ingestion_time timestamp, producer_time timestamp").repartition(8)
    minutes = sm.delay_summaries(events)
    assert minutes.count() == 180
    found = {(r["grain"], r["start"].hour): r for g in ("hour", "day") for r in sm.delay_quantiles(minutes, g).collect()}
    periods = {("hour", 12 + h): delays[stored // 60 == h] for h in range(3)} | {("day", 0): delays}
    assert set(found) == set(periods)
    for period, values in periods.items():
        values, row = np.sort(values), found[period]
        assert row["events"] == len(values)
        for name, q in sm.QUANTILES.items():
            first, last = np.searchsorted(values, row[name]) + 1, np.searchsorted(values, row[name], "right")
            assert first <= last and first - 0.01 * len(values) - 1 <= q * len(values) <= last + 0.01 * len(values) + 1


def test_overlap_is_exact_for_few_ids_and_close_for_many(spark):
    day = dt.date(2024, 1, 1)
    ids = lambda first, last, date: [(f"e{i}", date) for i in range(first, last)]
    left = ids(0, 60_000, day) + ids(0, 12, None) + ids(0, 3, dt.date(2024, 1, 2)) + [(None, dt.date(2024, 1, 3))]
    right = ids(40_000, 90_000, day) * 2 + ids(10, 15, None) + ids(0, 4, dt.date(2024, 1, 4))
    table = lambda rows, name: sm.id_summaries(spark.createDataFrame(rows, "event_id string, event_date date")).withColumn("source", F.lit(name))
    found = {r["event_date"]: tuple(r)[1:] for r in sm.id_overlap(table(left, "old").unionByName(table(right, "new")), "old", "new").collect()}
    assert found.pop(None) == (2, 10, 3)
    assert found.pop(dt.date(2024, 1, 2)) == (0, 3, 0) and found.pop(dt.date(2024, 1, 4)) == (0, 0, 4)
    assert all(abs(a - b) <= 0.05 * 90_000 for a, b in zip(found.pop(day), (20_000, 40_000, 30_000))) and not found
