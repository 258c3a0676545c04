"""Lake and topic quality measures, with their distributed splits checked
against plain computations."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.operators import quality as qa

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_offset_gaps_across_blocks(spark):
    offsets = [(0, o) for o in [3, 4, 5, 9, 10, 17, 18, 19, 20, 40]] + [(1, o) for o in [0, 1, 2]] + [(0, 5)]
    df = spark.createDataFrame(offsets, "partition int, offset bigint")
    for block in (1, 4, 8, 1 << 20):
        gaps = sorted(tuple(r) for r in qa.offset_gaps(df, block).collect())
        assert gaps == [(0, 6, 8, 3), (0, 11, 16, 6), (0, 21, 39, 19)], block


def test_lateness_behind_running_max_equals_plain_order(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        ts = T0 + dt.timedelta(seconds=rng.randint(0, 3600))
        et = ts - dt.timedelta(seconds=rng.choice([0, 1, 30, 500, 700, 4000]))
        rows.append((ts, rng.randint(0, 2), i, et))
    df = spark.createDataFrame(rows, "timestamp timestamp, partition int, offset bigint, event_time timestamp")
    got = {r["offset"]: r["behind_sec"] for r in qa.lateness_behind_max(df, bucket_sec=60).collect()}
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    best = None
    for ts, p, o, et in ordered:
        want = 0.0 if best is None else max((best - et).total_seconds(), 0.0)
        assert abs(got[o] - want) < 1e-6, (o, got[o], want)
        best = et if best is None else max(best, et)


def test_lateness_reads_and_shuffles_the_records_once(spark, tmp_path):
    rows = [(T0, 0, 0, T0), (T0, 0, 0, T0), (T0, 0, 1, None), (None, 0, 2, T0 + dt.timedelta(days=1)),
            (T0 + dt.timedelta(minutes=5), 0, 3, T0 - dt.timedelta(seconds=7))]
    path = f"{tmp_path}/records"
    spark.createDataFrame(rows, "timestamp timestamp, partition int, offset bigint, event_time timestamp").write.parquet(path)
    found = qa.lateness_behind_max(spark.read.parquet(path))
    # The record without a record time comes before all others and isn't returned; a null event time hides no maximum.
    assert sorted((r["offset"], r["behind_sec"]) for r in found.collect()) == [(0, 86400.0), (0, 86400.0), (1, 0.0), (3, 86407.0)]
    final = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final


def test_reconcile_statuses(spark):
    schema = "event_id string, current_price double"
    bronze = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 1.0), ("d", 2.0), (None, 1.0)], schema)
    lake = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", None), ("c", 2.0), ("e", 3.0)], schema)
    got = {r["status"]: r["event_ids"] for r in qa.reconcile_by_event_id(bronze, lake).collect()}
    assert got == {"same": 2, "differ": 1, "bronze_only": 1, "lake_only": 1}


def test_approx_distinct_assets_within_five_percent(spark, sf001):
    from tidemark.sources.tables import TableRoot
    lake = TableRoot(spark, sf001).lake_ticks
    approx = {r["minute"]: (r["rows"], r["assets"]) for r in qa.active_assets_per_minute(lake).collect()}
    exact = lake.filter(F.col("id").isNotNull() & F.col("event_time").isNotNull()).groupBy(
        F.date_trunc("minute", "event_time").alias("minute")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("assets"))
    for r in exact.collect():
        rows, assets = approx[r["minute"]]
        assert rows == r["rows"]
        assert abs(assets - r["assets"]) <= 0.05 * r["assets"]


def test_consecutive_pairs_across_blocks_equal_a_plain_sort(spark):
    rng = random.Random(5)
    rows = [(asset, T0 + dt.timedelta(seconds=s))
            for asset, n in (("hot", 200), ("cold", 4), ("one", 1))
            for s in rng.sample(range(0, 20_000), n)]
    df = spark.createDataFrame(rows, "id string, event_time timestamp")
    for block in (1, 7, 3600, 1 << 30):
        got = sorted((r["id"], r["_t"], r["_next"]) for r in qa.consecutive_pairs(df, "id", "event_time", block).collect())
        want = []
        for asset in ("hot", "cold", "one"):
            ts = sorted(int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()) * 1_000_000
                        for a, t in rows if a == asset)
            want += [(asset, a, b) for a, b in zip(ts, ts[1:])]
        assert got == sorted(want), block
