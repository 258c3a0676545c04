"""Deduplication of ticks and of whole rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import schemas

QUOTE_KEY = ("id", "event_time")


def quote_preference() -> list[Column]:
    """Which copy of a quote to keep: the earliest send time, then the lowest
    event id, then the lowest topic position; nulls last throughout."""
    return [
        F.col("producer_time").asc_nulls_last(),
        F.col("event_id").asc_nulls_last(),
        F.col("partition").asc_nulls_last(),
        F.col("offset").asc_nulls_last(),
    ]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key, the first in ``order``. Written as ``row_number() = 1``
    so that Spark plans a partial group limit before the shuffle: each task
    forwards at most one row per key, which keeps a hot key cheap."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")


def dedup_ticks(df: DataFrame, keys: Sequence[str] = QUOTE_KEY) -> DataFrame:
    """One row per quote ``(id, event_time)``, collapsing re-polls and
    redeliveries deterministically; the result does not depend on input
    order or partitioning."""
    order = [c for c in quote_preference()]
    if "partition" not in df.columns:
        order = order[:2]
    return first_per_key(df, keys, order)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct."""
    return df.distinct()


def newest_version(df: DataFrame, keys: Sequence[str] = QUOTE_KEY,
                   version: str = "processing_time") -> DataFrame:
    """Keep the most recently processed row of each key."""
    return first_per_key(df, keys, [F.col(version).desc_nulls_last()])


def newest_records(rows: DataFrame) -> DataFrame:
    """One record per non-null event id: the latest record time, then the
    highest partition, then the highest offset; all lake columns."""
    from tidemark import schemas

    keyed = rows.filter(F.col("event_id").isNotNull())
    return first_per_key(keyed, ["event_id"], [
        F.col("kafka_timestamp").desc(), F.col("partition").desc(), F.col("offset").desc(),
    ]).select(*schemas.LAKE_COLUMNS)
