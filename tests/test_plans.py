"""Physical-plan checks: filters reach the scan, date partitions are
pruned, and the indicator windows shuffle once."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.json import json_array
from tidemark.operators.indicators import tick_indicators
from tidemark.operators.parsing import quote_elements
from tidemark.plans.analytics import kept_ticks
from tidemark.plans.clock import RunSettings
from tidemark.session import fresh_folder
from tidemark.sources.tables import TableRoot, lake_scan
from tidemark.sources.writers import append_partitioned


def plan_of(df) -> str:
    """The physical plan with scan metadata (filters, schema) printed whole."""
    spark = df.sparkSession
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)


def test_run_prunes_date_partitions_and_pushes_filters(spark, sf001):
    folder = fresh_folder(spark, "test-plan-lake")
    append_partitioned(TableRoot(spark, sf001).lake_ticks.select(*schemas.LAKE_COLUMNS), folder, "event_date")
    plan = plan_of(kept_ticks(lake_scan(spark, folder), RunSettings(true_dates=True)))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PartitionFilters: []" not in scan and "event_date" in scan.split("PartitionFilters:")[1]
    assert "LessThanOrEqual(kafka_timestamp" in scan and "GreaterThanOrEqual(event_time" in scan
    read_schema = scan.split("ReadSchema:")[1]
    assert "market_cap" not in read_schema and "last_updated" not in read_schema


def test_indicator_windows_need_one_exchange_of_the_rows(spark, sf001):
    ticks = spark.read.parquet(f"{sf001}/lake_ticks.parquet").selectExpr(
        "id", "event_time", "current_price AS price").where("id IS NOT NULL AND event_time IS NOT NULL")
    ticks = ticks.dropDuplicates(["id", "event_time"])
    staged = fresh_folder(spark, "test-plan-series")
    ticks.write.parquet(staged)
    out = tick_indicators(spark.read.parquet(staged))
    out.collect()
    final = plan_of(out)
    assert final.count("ShuffleQueryStage") <= 2
    assert "Python" not in final


def test_each_response_body_is_parsed_in_one_place(spark, sf0001):
    responses = TableRoot(spark, sf0001).market_responses
    parsed = responses.select(json_array(F.col("body")))
    assert 0 < plan_of(quote_elements(responses)).count("parseJson") == plan_of(parsed).count("parseJson")
