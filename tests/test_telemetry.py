"""Stream-health arithmetic: lags, bands and counter rates."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tidemark.operators import telemetry as tm

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
PROGRESS = (
    "polled_at timestamp, query_id string, run_id string, query_name string, timestamp timestamp, "
    "batch_id bigint, num_input_rows bigint, input_rows_per_second double, "
    "processed_rows_per_second double, duration_ms map<string,bigint>, "
    "sources array<struct<description:string,start_offset:string,end_offset:string,latest_offset:string,"
    "num_input_rows:bigint,input_rows_per_second:double,processed_rows_per_second:double>>, "
    "state_operators array<struct<operator_name:string,num_rows_total:bigint,num_rows_updated:bigint,"
    "num_rows_dropped_by_watermark:bigint>>"
)


def progress(spark, latest, processed, polls=2):
    """Made-up progress records of one batch, polled ``polls`` times."""
    src = ("kafka", None, json.dumps({"t": processed}), json.dumps({"t": latest}), 1, None, None)
    rows = [(T0 + dt.timedelta(seconds=5 * i), "q", "r", "ticks", T0, 0, 1, None, 1.0, {}, [src], [])
            for i in range(polls)]
    return spark.createDataFrame(rows, PROGRESS)


def test_lags_and_bands_worked_by_hand(spark):
    batches = tm.batch_records(progress(spark, {"0": 120, "1": 80, "2": 50}, {"0": 100, "1": 0, "2": 50}))
    lags = tm.partition_lag(batches)
    assert sorted((r["partition"], r["lag"]) for r in lags.collect()) == [(0, 20), (1, 80), (2, 0)]
    totals = tm.total_lag(lags)
    assert totals.first()["total_lag"] == 100
    levels = {(r["scope"], r["partition"]): (r["value"], r["band"]) for r in tm.lag_alert_levels(lags, totals).collect()}
    assert levels == {
        ("partition", 0): (20, "green"), ("partition", 1): (80, "red"), ("partition", 2): (0, "green"),
        ("total", None): (100, "dark-red"),
    }


def test_missing_processed_partition_gives_null_lag(spark):
    lags = tm.partition_lag(tm.batch_records(progress(spark, {"0": 5, "1": 7}, {"0": 5})))
    assert sorted((r["partition"], r["lag"]) for r in lags.collect()) == [(0, 0), (1, None)]


def test_metrics_default_to_zero(spark):
    row = tm.batch_metrics(tm.batch_records(progress(spark, {"0": 1}, {"0": 1}))).first()
    assert row["input_rows_per_second"] == 0.0 and row["trigger_ms"] == 0


def samples(spark, readings, metric="c", labels=None):
    """Made-up scraped samples of one series."""
    labels = labels or {"name": "etl-spark-1", "id": "x"}
    rows = [(metric, labels, T0 + dt.timedelta(seconds=s), v) for s, v in readings]
    return spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")


def test_counter_reset_worked_by_hand(spark):
    df = samples(spark, [(0, 100.0), (20, 140.0), (40, 10.0), (55, 40.0), (55, 40.0), (30, float("nan"))])
    rates = tm.counter_rate(tm.clean_samples(df, "c"))
    got = {int((r["ts"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds()): r["rate"] for r in rates.collect()}
    assert got[0] is None
    assert got[20] == pytest.approx(40 / 20)
    assert got[55] == pytest.approx(80 / 55)


def test_window_excludes_its_lower_edge(spark):
    df = samples(spark, [(0, 0.0), (60, 60.0), (61, 62.0)])
    got = {int((r["ts"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds()): r["rate"]
           for r in tm.counter_rate(tm.clean_samples(df, "c")).collect()}
    assert got[60] is None  # the sample at 0 lies on the open edge of (0, 60]
    assert got[61] == pytest.approx(2.0)


def test_name_must_match_whole_value(spark):
    df = samples(spark, [(0, 1.0)], labels={"name": "SparkHistory"}).unionByName(
        samples(spark, [(0, 1.0)], labels={"name": ""})).unionByName(
        samples(spark, [(0, 1.0)], labels={"name": "etl-spark-worker-1"}))
    names = [r["labels"]["name"] for r in tm.clean_samples(df, "c", ".*spark.*").collect()]
    assert names == ["etl-spark-worker-1"]
