"""Rankings of the newest tick per asset."""

from __future__ import annotations

import datetime as dt

from tidemark.operators.ranking import top_gainers, top_losers

AS_OF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def latest(spark):
    changes = {"a": 5.0, "b": 5.0, "c": 0.0, "d": -1.0, "e": -2.0, "f": -3.0, "g": None}
    return spark.createDataFrame(
        [(k, k.upper(), v) for k, v in changes.items()], "id string, symbol string, change_5min double"
    )


def test_gainers_and_losers_worked_by_hand(spark):
    g = [r["id"] for r in top_gainers(latest(spark), AS_OF).orderBy("rank").collect()]
    lo = [r["id"] for r in top_losers(latest(spark), AS_OF).orderBy("rank").collect()]
    assert g == ["a", "b", "c", "d", "e"]
    assert lo == ["f", "e", "d", "c", "a"]


def test_rank_is_one_to_k_and_stamped(spark):
    rows = top_gainers(latest(spark), AS_OF, k=3).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
    assert {r["processing_time"].replace(tzinfo=dt.timezone.utc) for r in rows} == {AS_OF}


def test_per_run_rankings_match_single_run(spark):
    df = latest(spark)
    runs = df.selectExpr("*", "1 AS run", "timestamp'2024-01-01 00:00:00' AS processing_time").unionByName(
        df.selectExpr("*", "2 AS run", "timestamp'2024-01-01 00:02:00' AS processing_time")
    )
    per_run = top_gainers(runs, runs=("run", "processing_time"))
    by_run = {}
    for r in per_run.collect():
        by_run.setdefault(r["run"], []).append((r["rank"], r["id"]))
    assert {k: [i for _, i in sorted(v)] for k, v in by_run.items()} == {
        1: ["a", "b", "c", "d", "e"], 2: ["a", "b", "c", "d", "e"]
    }
