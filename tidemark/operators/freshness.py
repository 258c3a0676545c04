"""Lookback, cleaning, run stamps, delays and freshness grading of ticks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import epoch_seconds

LOOKBACK = dt.timedelta(minutes=20)
FRESH_SEC = 420
LATE_SEC = 1020
STATUSES = ("fresh", "late", "too_late")


def as_instant(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal of a UTC instant."""
    return F.lit(as_instant(value)).cast("timestamp")


def visible_at(df: DataFrame, as_of, arrival: str = "kafka_timestamp") -> DataFrame:
    """Rows that had landed by ``as_of`` (a run sees nothing appended later)."""
    return df.filter(F.col(arrival) <= ts_literal(as_of))


def lookback_filter(
    df: DataFrame, as_of, lookback: dt.timedelta = LOOKBACK,
    time_col: str = "event_time", date_col: str | None = None,
) -> DataFrame:
    """Keep rows with ``event_time >= as_of - lookback``; there is no upper
    bound, so future-dated quotes stay. File statistics on the time let the scan
    skip what is older. Where ``date_col`` surely holds the UTC date of that
    time, the same bound on it skips whole partitions."""
    lower = as_instant(as_of) - lookback
    out = df.filter(F.col(time_col) >= ts_literal(lower))
    if date_col:
        out = out.filter(date_at_least(F.col(date_col), lower.date()))
    return out


def date_at_least(date: Column, lowest: dt.date) -> Column:
    """Partition filter for a time bound: a row whose date is unknown is
    kept, since only its time decides."""
    return date.isNull() | (date >= F.lit(lowest))


def clean_ticks(df: DataFrame) -> DataFrame:
    """The seven columns the indicators need; ``current_price`` becomes the
    double ``price``; null prices stay."""
    return df.select(
        "event_id", "event_time", "producer_time", "producer_id", "id", "symbol",
        F.col("current_price").cast("double").alias("price"),
        *[c for c in ("partition", "offset") if c in df.columns],
    )


def stamp_run(df: DataFrame, as_of) -> DataFrame:
    """Add ``processing_time`` (the run's single clock) and ``run_id``, its
    whole epoch seconds."""
    when = as_instant(as_of)
    return df.withColumns({
        "processing_time": ts_literal(when),
        "run_id": F.lit(int(when.timestamp() // 1)).cast("bigint"),
    })


def event_delays(df: DataFrame, now: str = "processing_time") -> DataFrame:
    """Whole-second delays, each clock's fraction dropped before subtracting:
    ``lateness_sec`` from the quote time, ``ingestion_delay_sec`` from the
    send time (null when that is null)."""
    return df.withColumns({
        "lateness_sec": epoch_seconds(F.col(now)) - epoch_seconds(F.col("event_time")),
        "ingestion_delay_sec": epoch_seconds(F.col(now)) - epoch_seconds(F.col("producer_time")),
    })


def freshness_status(lateness: Column, fresh_sec: int = FRESH_SEC, late_sec: int = LATE_SEC) -> Column:
    """The freshness label of a lateness in seconds."""
    return (
        F.when(lateness <= fresh_sec, F.lit("fresh"))
        .when(lateness <= late_sec, F.lit("late"))
        .otherwise(F.lit("too_late"))
    )


def classify_freshness(df: DataFrame, fresh_sec: int = FRESH_SEC, late_sec: int = LATE_SEC) -> DataFrame:
    """``data_status``: fresh up to ``fresh_sec`` inclusive, late up to
    ``late_sec``, else too_late (a null lateness is too_late; a negative one,
    a future quote, is fresh)."""
    return df.withColumn("data_status", freshness_status(F.col("lateness_sec"), fresh_sec, late_sec))


def drop_too_late(df: DataFrame) -> DataFrame:
    """Remove too-late rows; no indicator sees them."""
    return df.filter(F.col("data_status") != "too_late")
