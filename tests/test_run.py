"""The scheduled analytics run with writes, on a small lake built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.plans.clock import RunSettings, Schedule
from tidemark.plans.store_jobs import ServingStore, make_up_missed_runs, run_analytics, store_status
from tidemark.session import fresh_folder

AS_OF = dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone.utc)


def lake(spark, ticks):
    """Invented lake rows: (event_id, asset, seconds before AS_OF, price)."""
    rows = []
    for i, (event_id, asset, age, price) in enumerate(ticks):
        t = AS_OF - dt.timedelta(seconds=age)
        rows.append((event_id, t, t, "feed", asset, asset.upper() if asset else None, price,
                     None, None, None, None, t.isoformat(), t, 0, i, t.date()))
    return spark.createDataFrame(rows, schemas.LAKE)


def counts(df):
    return {r["stage"]: r["rows"] for r in df.collect()}


def test_counts_and_writes(spark):
    store = ServingStore(spark, fresh_folder(spark, "test-run"))
    ticks = [(f"e{i}", "a", 600 - 30 * i, 100.0 + i) for i in range(12)]
    ticks += [("e0", "a", 600, 100.0), ("n1", None, 60, 1.0), ("b1", "b", 1100, 5.0), ("b2", "b", 900, 6.0)]
    got = counts(run_analytics(lake(spark, ticks), store, RunSettings(as_of=AS_OF)))
    assert got == {"read": 16, "null_id": 1, "dedup": 14, "kept": 13, "events_new": 13, "metadata": 13,
                   "latest": 2, "gainers": 1, "losers": 1}
    latest = {r["id"]: r for r in store.latest.read().collect()}
    assert set(latest) == {"a", "b"} and latest["a"]["change_5min"] == round((111 - 101) / 101 * 100, 2)
    again = counts(run_analytics(lake(spark, ticks), store, RunSettings(as_of=AS_OF)))
    assert again["events_new"] == 0 and store.events.read().count() == 13
    assert store.gainers.read().count() == 1


def test_only_too_late_rows_empty_the_snapshot(spark):
    store = ServingStore(spark, fresh_folder(spark, "test-run"))
    run_analytics(lake(spark, [("e1", "a", 60, 1.0)]), store, RunSettings(as_of=AS_OF))
    assert store.latest.read().count() == 1
    got = counts(run_analytics(lake(spark, [("e2", "c", 1100, 1.0)]), store, RunSettings(as_of=AS_OF)))
    assert got["read"] == 1 and got["kept"] == 0 and got["latest"] == 0
    assert store.latest.read().count() == 0
    quiet = counts(run_analytics(lake(spark, [("e3", "d", 5000, 1.0)]), store, RunSettings(as_of=AS_OF)))
    assert set(quiet.values()) == {0}
    assert store.latest.read().count() == 0 and store.events.read().filter(F.col("id") == "d").count() == 0


def test_missed_runs_are_made_up_once(spark):
    store = ServingStore(spark, fresh_folder(spark, "test-run"))
    rows = lake(spark, [("e1", "a", 30, 1.0), ("e2", "a", 150, 2.0), ("e3", "b", 150, 3.0), ("e4", "b", 500, 4.0)])
    every = dt.timedelta(minutes=2)
    # Of the runs 4, 2 and 0 minutes before noon, only the one in the middle happened.
    run_analytics(rows, store, RunSettings(as_of=AS_OF - every))
    latest = sorted(store.latest.read().collect())
    store.events.replace(store.events.read().filter("event_id <> 'e3'"))
    hour = Schedule(start=AS_OF - 2 * every, end=AS_OF)
    added = {(r["event_id"], r["ingestion_time"]) for r in make_up_missed_runs(rows, store, hour).collect()}
    assert added == {("e1", AS_OF.replace(tzinfo=None)), ("e3", AS_OF.replace(tzinfo=None))}
    assert make_up_missed_runs(rows, store, hour).count() == 0
    assert sorted(store.latest.read().collect()) == latest
    assert store.metadata.read().count() == store.metrics.read().count() == 4
    assert store_status(store) == {"last_run_id": int(AS_OF.timestamp()), "event_count": 4}
