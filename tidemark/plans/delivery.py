"""Jobs that follow quotes from the API to the stored events, and mend what
went wrong on the way."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import delivery as dl
from tidemark.operators.dedup import distinct_rows
from tidemark.operators.messages import lake_rows_from_quotes
from tidemark.operators.parsing import decode_records, parse_ticks, quote_elements
from tidemark.session import fresh_folder
from tidemark.sources.tables import TableRoot, lake_scan
from tidemark.sources.writers import append_partitioned, write_compacted

#: Rows of a compacted lake file. One task sorts and writes them all, some 140 MB of
#: shuffled rows that become a file of about 60 MB.
FILE_ROWS = 1_000_000


def quote_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Quotes per hour and combination of the places that hold them: API polls,
    topic, lake, bronze table, stored events."""
    tables = TableRoot(spark, root)
    return dl.presence({
        "polled": dl.polled_quotes(quote_elements(tables.market_responses)),
        "in_topic": parse_ticks(decode_records(tables.tick_records)),
        "in_lake": tables.lake_ticks,
        "in_bronze": tables.bronze_ticks,
        "stored": tables.event_history,
    })


def event_quote_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Per stored event, the newest quote of its asset that had landed when it
    was stored, and how many seconds the event trailed it."""
    tables = TableRoot(spark, root)
    events = tables.event_history.select("id", "event_time", "ingestion_time")
    behind = (F.unix_micros("newest_quote") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return dl.newest_landed(events, tables.lake_ticks, F.col("ingestion_time")).withColumn("behind_sec", behind)


def repair_lake(lake: DataFrame, target: str, file_rows: int = FILE_ROWS) -> None:
    """Write ``lake`` anew to ``target``, which must not exist: one row per topic
    record, lost quote times recovered, every row under its true date, and each
    date in few large files.

    The old lake is only read. Readers can stay on it until ``target`` is
    complete, which its ``_SUCCESS`` file shows.
    """
    # Copies of a record agree in every column once their times are recovered.
    rows = distinct_rows(dl.recovered_times(lake.select(*schemas.LAKE_COLUMNS)))
    files = max(1, math.ceil(lake.count() / file_rows))
    # Many rows can share a quote time or have none; their topic position still tells them apart.
    write_compacted(rows, target, "event_date", ["event_time", "partition", "offset"], files)


def lake_repair(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Repair and compact the raw lake beside the old one; return the new lake."""
    target = target or f"{fresh_folder(spark, 'repaired')}/lake_ticks"
    repair_lake(TableRoot(spark, root).lake_ticks, target)
    return lake_scan(spark, target)


def restore_lost_quotes(spark: SparkSession, root: str, lake_path: str | None = None) -> DataFrame:
    """Append the quotes that were polled or sent but never landed to the lake at
    ``lake_path`` (a new one unless given), and return them."""
    tables = TableRoot(spark, root)
    parsed = parse_ticks(decode_records(tables.tick_records, "topic"), "topic")
    polled = lake_rows_from_quotes(quote_elements(tables.market_responses))
    staged = fresh_folder(spark, "lost-quotes")
    # Written down first: once appended, the quotes no longer count as lost.
    dl.lost_quotes(tables.lake_ticks, parsed, polled).write.parquet(staged)
    lost = spark.read.schema(schemas.LAKE).parquet(staged)
    append_partitioned(lost, lake_path or fresh_folder(spark, "restored-lake"), "event_date")
    return lost
