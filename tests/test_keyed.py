"""First-write-wins inserts and upserts, on DataFrames and stored datasets."""

from __future__ import annotations

from pyspark.sql import types as T

from tidemark.operators.keyed import insert_if_absent, merge_upsert
from tidemark.session import fresh_folder
from tidemark.sources.store import Dataset

SCHEMA = "k string, v int, day date"


def kv(df):
    return sorted(((r["k"], r["v"]) for r in df.collect()), key=repr)


def frames(spark):
    import datetime as dt
    d = dt.date(2024, 1, 1)
    target = spark.createDataFrame([("k1", 1, d), ("k2", 2, d)], SCHEMA)
    incoming = spark.createDataFrame([("k2", 20, d), ("k3", 30, d)], SCHEMA)
    return target, incoming


def test_insert_if_absent_and_upsert_worked_by_hand(spark):
    target, incoming = frames(spark)
    inserted = insert_if_absent(target, incoming, ["k"])
    merged = merge_upsert(target, incoming, ["k"])
    assert kv(inserted) == [("k1", 1), ("k2", 2), ("k3", 30)]
    assert kv(merged) == [("k1", 1), ("k2", 20), ("k3", 30)]
    assert kv(insert_if_absent(inserted, incoming, ["k"])) == kv(inserted)
    assert kv(merge_upsert(merged, incoming, ["k"])) == kv(merged)


def test_upsert_replaces_every_copy_and_keeps_null_keys(spark):
    import datetime as dt
    d = dt.date(2024, 1, 1)
    target = spark.createDataFrame([("k1", 1, d), ("k1", 1, d), (None, 5, d)], SCHEMA)
    updates = spark.createDataFrame([("k1", 9, d), (None, 7, d)], SCHEMA)
    merged = merge_upsert(target, updates, ["k"])
    assert sorted(kv(merged), key=repr) == sorted([("k1", 9), ("k1", 9), (None, 5), (None, 7)], key=repr)
    again = merge_upsert(merged, updates, ["k"])
    assert sorted(kv(again), key=repr) == sorted(kv(merged), key=repr)


def test_stored_dataset_merge_rewrites_touched_partitions_only(spark):
    import datetime as dt
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType()),
                           T.StructField("day", T.DateType())])
    ds = Dataset(spark, fresh_folder(spark, "test-merge"), schema, ("k",), "day").ensure()
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    ds.append(spark.createDataFrame([("a", 1, d1), ("b", 2, d2), (None, 3, None)], schema))
    ds.merge(spark.createDataFrame([("a", 10, d1), ("c", 30, d1)], schema))
    assert sorted(kv(ds.read()), key=repr) == sorted([("a", 10), ("b", 2), ("c", 30), (None, 3)], key=repr)
    ds.merge(spark.createDataFrame([("a", 10, d1), ("c", 30, d1)], schema))
    assert ds.read().count() == 4
    added = ds.insert_if_absent(spark.createDataFrame([("a", 99, d1), ("d", 4, d2)], schema))
    assert added == 1
    assert ("d", 4) in kv(ds.read()) and ds.read().count() == 5


def test_merge_leaves_no_old_row_in_an_emptied_partition(spark):
    import datetime as dt
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType()),
                           T.StructField("day", T.DateType())])
    ds = Dataset(spark, fresh_folder(spark, "test-merge"), schema, ("k",), "day").ensure()
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    ds.append(spark.createDataFrame([("a", 1, d1), ("b", 2, None), ("c", 3, d2)], schema))
    moved = spark.createDataFrame([("a", 10, d2), ("b", 20, d2)], schema)
    for _ in range(2):
        ds.merge(moved)
        assert kv(ds.read()) == [("a", 10), ("b", 20), ("c", 3)]
        assert {r["day"] for r in ds.read().collect()} == {d2}


def test_stored_times_are_found_across_a_clock_change(spark, monkeypatch):
    import time

    from pyspark.sql import functions as F
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("at", T.TimestampType())])
        ds = Dataset(spark, fresh_folder(spark, "test-clock"), schema, ("k", "at")).ensure()
        for when in ("2026-11-01T05:30:00Z", "2026-11-01T06:30:00Z", "2026-03-08T07:30:00Z"):
            rows = spark.range(1).select(F.lit("a").alias("k"), F.lit(when).cast("timestamp").alias("at"))
            assert [ds.insert_if_absent(rows, bounds=["at"]) for _ in range(2)] == [1, 0]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_serving_tables_are_created_once_with_their_schemas(spark, sf0001):
    from tidemark import schemas as sc
    from tidemark.plans.store_jobs import ServingStore, ensure_serving_tables
    root = fresh_folder(spark, "test-serving")
    listing = {r["table"]: r for r in ensure_serving_tables(spark, sf0001, root).collect()}
    assert set(listing) == {"lake_ticks", "bronze_ticks", "events", "event_metadata", "metrics",
                            "latest_snapshot", "top_gainers", "top_losers"}
    assert listing["bronze_ticks"]["partition_by"] == "event_date" and listing["events"]["key"] == "id, event_time"
    assert listing["lake_ticks"]["stored_schema_matches"] and listing["events"]["stored_schema_matches"]
    assert listing["lake_ticks"]["stored_rows"] > 0 and listing["metrics"]["stored_rows"] is None
    store = ServingStore(spark, root)
    assert store.events.read().schema.names == sc.columns(sc.EVENTS)
    store.events.append(spark.createDataFrame([], sc.EVENTS))
    ensure_serving_tables(spark, sf0001, root)
    assert store.events.read().count() == 0 and store.lake.read().schema.names == list(sc.LAKE_COLUMNS)


def test_catalog_table_is_created_once(spark):
    from tidemark import schemas as sc
    from tidemark.sources.writers import ensure_table
    location = fresh_folder(spark, "test-catalog")
    ensure_table(spark, "tidemark_test_latest", sc.LATEST, location)
    ensure_table(spark, "tidemark_test_latest", sc.LATEST, location)
    assert spark.table("tidemark_test_latest").schema.names == sc.columns(sc.LATEST)
    spark.sql("DROP TABLE tidemark_test_latest")


def test_upsert_picks_the_newest_of_repeated_keys(spark):
    import datetime as dt

    from pyspark.sql import functions as F
    d = dt.date(2024, 1, 1)
    target = spark.createDataFrame([("k1", 1, d)], SCHEMA)
    updates = spark.createDataFrame([("k1", 5, d), ("k1", 7, d), ("k2", 3, d), ("k2", 2, d)], SCHEMA)
    merged = merge_upsert(target, updates, ["k"], version=[F.col("v").desc()])
    assert kv(merged) == [("k1", 7), ("k2", 3)]
