"""Reading the named tables of a table root.

A table root is a folder (local, HDFS or object store) holding one Parquet
dataset per table, named ``<table>.parquet``: a single file or a folder of
files, possibly partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import configure


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One named table of a table root."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class TableRoot:
    """The tables of one root, read lazily with the session configured."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        configure(self.spark)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def lake_ticks(self) -> DataFrame:
        return self.read("lake_ticks")

    @property
    def tick_records(self) -> DataFrame:
        return self.read("tick_records")

    @property
    def bronze_ticks(self) -> DataFrame:
        return self.read("bronze_ticks")

    @property
    def event_history(self) -> DataFrame:
        return self.read("event_history")

    @property
    def market_responses(self) -> DataFrame:
        return self.read("market_responses")

    @property
    def stream_progress(self) -> DataFrame:
        return self.read("stream_progress")

    @property
    def metric_samples(self) -> DataFrame:
        return self.read("metric_samples")


def lake_scan(spark: SparkSession, path: str) -> DataFrame:
    """The raw lake with its fixed schema; date partitions are discovered,
    and a filter on ``event_date`` skips whole partitions."""
    from tidemark import schemas

    configure(spark)
    return spark.read.schema(schemas.LAKE).parquet(path)
