"""Following quotes, repairing the lake and restoring what got lost."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from support import assert_same, spark_rows

from tidemark import schemas
from tidemark.operators.delivery import newest_landed, presence
from tidemark.plans import delivery
from tidemark.session import fresh_folder
from tidemark.sources.tables import TableRoot, lake_scan
from tidemark.sources.writers import append_partitioned

NOON = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def test_each_quote_counts_in_one_row(spark):
    place = lambda rows: spark.createDataFrame(rows, "id string, event_time timestamp")
    found = presence({
        "first": place([("a", at(0)), ("a", at(0)), ("b", at(1)), (None, at(0))]),
        "second": place([("a", at(0)), ("c", at(2)), ("a ", at(0)), ("c", None)]),
    })
    assert sorted((r["first"], r["second"], r["quotes"]) for r in found.collect()) == [(False, True, 2), (True, False, 1), (True, True, 1)]


@pytest.mark.parametrize("block", [dt.timedelta(minutes=1), dt.timedelta(days=1)])
def test_an_old_quote_landing_last_hides_no_newer_one(spark, block):
    lake = [("a", at(-5), at(1)), ("a", at(3), at(5)), ("a", at(-9), at(8)), ("a", at(9), at(10)), ("b", at(0), at(0))]
    events = [("a", at(0), at(0)), ("a", at(1), at(5)), ("a", at(2), at(9)), ("a", at(3), at(200)), ("c", at(0), at(9))]
    found = newest_landed(
        spark.createDataFrame(events, "id string, event_time timestamp, stored timestamp"),
        spark.createDataFrame(lake, "id string, event_time timestamp, kafka_timestamp timestamp"), F.col("stored"), block,
    )
    newest = {(r["id"], r["stored"]): r["newest_quote"] for r in found.collect()}
    plain = lambda minutes: at(minutes).replace(tzinfo=None)
    assert newest == {("a", plain(0)): None, ("a", plain(5)): plain(3), ("a", plain(9)): plain(3), ("a", plain(200)): plain(9),
                      ("c", plain(9)): None}


def test_a_repaired_lake_is_compact_and_stays_as_it_is(spark, odd):
    folder = fresh_folder(spark, "test-repair").removeprefix("file:")
    old = TableRoot(spark, odd).lake_ticks.select(*schemas.LAKE_COLUMNS).withColumn("event_date", F.date_sub("event_date", 1))
    append_partitioned(old.repartition(40), f"{folder}/old", "event_date")
    before = sorted(Path(folder, "old").rglob("*.parquet"))
    delivery.repair_lake(lake_scan(spark, f"{folder}/old"), f"{folder}/new", file_rows=3000)
    delivery.repair_lake(lake_scan(spark, f"{folder}/new"), f"{folder}/again", file_rows=3000)
    new = lake_scan(spark, f"{folder}/new")
    assert_same(lake_scan(spark, f"{folder}/again"), spark_rows(new))
    assert new.where("event_date <> to_date(event_time) or (event_date is null) <> (event_time is null)").count() == 0
    assert sorted(Path(folder, "old").rglob("*.parquet")) == before and len(before) >= 40
    assert len(list(Path(folder, "new").rglob("*.parquet"))) <= 6
    with pytest.raises(Exception, match="already exists"):
        delivery.repair_lake(new, f"{folder}/old")


@pytest.mark.parametrize(("time", "rows", "limit"), [
    ("null", 8000, {"file_rows": 2000}),
    ("timestamp '2024-01-01 12:00:00'", 8000, {"file_rows": 2000}),
    ("timestamp_seconds(1704067200 + id div 100)", 4_000_000, {}),
])
def test_no_task_writes_a_large_part_of_the_lake(spark, time, rows, limit):
    target = fresh_folder(spark, "test-files").removeprefix("file:")
    given = {"event_time": F.expr(time), "kafka_timestamp": F.lit(NOON), "partition": F.lit(0), "offset": F.col("id")}
    lake = spark.range(rows).select(
        *[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.LAKE])
    delivery.repair_lake(lake, target, **limit)
    sizes = [pq.read_metadata(file).num_rows for file in Path(target).rglob("*.parquet")]
    assert sum(sizes) == rows and max(sizes) < rows / 2


def test_restored_quotes_are_not_lost_again(spark, sf0001, tmp_path):
    for table in ("tick_records", "market_responses"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{sf0001}/{table}.parquet")
    lake = f"{tmp_path}/lake_ticks.parquet"
    append_partitioned(TableRoot(spark, sf0001).lake_ticks.select(*schemas.LAKE_COLUMNS), lake, "event_date")
    before = spark.read.parquet(lake).count()
    lost = delivery.restore_lost_quotes(spark, str(tmp_path), lake).count()
    assert lost > 0 and spark.read.parquet(lake).count() == before + lost
    assert delivery.restore_lost_quotes(spark, str(tmp_path), lake).count() == 0
