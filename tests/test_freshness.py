"""Lookback and freshness grading at the edges."""

from __future__ import annotations

import datetime as dt

from tidemark.operators import freshness as fr
from tidemark.plans.analytics import kept_ticks
from tidemark.plans.clock import RunSettings, Schedule
from tidemark.plans.schedule import scheduled_ticks

AS_OF = dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone.utc)


def test_ages_worked_by_hand(spark):
    ages = [-5, 420, 421, 1020, 1021, 1200, 1201, None]
    rows = [(str(a), None if a is None else AS_OF - dt.timedelta(seconds=a)) for a in ages]
    df = spark.createDataFrame(rows, "age string, event_time timestamp")
    kept = {r["age"] for r in fr.lookback_filter(df, AS_OF).collect()}
    assert kept == {"-5", "420", "421", "1020", "1021", "1200"}
    graded = fr.classify_freshness(fr.event_delays(fr.stamp_run(
        df.withColumn("producer_time", df["event_time"]), AS_OF)))
    status = {r["age"]: r["data_status"] for r in graded.collect()}
    assert status == {
        "-5": "fresh", "420": "fresh", "421": "late", "1020": "late", "1021": "too_late",
        "1200": "too_late", "1201": "too_late", "None": "too_late",
    }


def test_delays_floor_each_clock_first(spark):
    now = dt.datetime(2024, 1, 1, 0, 7, 1, 100000, tzinfo=dt.timezone.utc)
    quote = dt.datetime(2024, 1, 1, 0, 0, 0, 900000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(quote, None)], "event_time timestamp, producer_time timestamp")
    row = fr.classify_freshness(fr.event_delays(fr.stamp_run(df, now))).first()
    assert row["lateness_sec"] == 421 and row["data_status"] == "late"
    assert row["ingestion_delay_sec"] is None
    assert row["run_id"] == int(now.timestamp())


def test_unknown_date_is_kept_by_the_partition_filter(spark):
    df = spark.createDataFrame(
        [(AS_OF, None), (AS_OF, AS_OF.date()), (AS_OF - dt.timedelta(days=3), (AS_OF - dt.timedelta(days=3)).date())],
        "event_time timestamp, event_date date",
    )
    assert fr.lookback_filter(df, AS_OF, date_col="event_date").count() == 2


def test_a_wrongly_filed_date_hides_no_quote(spark):
    rows = [("e", AS_OF, None, "p", "a", "A", 1.0, AS_OF, 0, 0, AS_OF.date() - dt.timedelta(days=1))]
    lake = spark.createDataFrame(
        rows, "event_id string, event_time timestamp, producer_time timestamp, producer_id string, id string, symbol string, "
              "current_price double, kafka_timestamp timestamp, partition int, offset long, event_date date")
    assert kept_ticks(lake, RunSettings(as_of=AS_OF)).count() == 1
    hour = Schedule(start=AS_OF, end=AS_OF + dt.timedelta(minutes=2))
    assert scheduled_ticks(lake, hour).count() == 2
