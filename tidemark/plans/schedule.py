"""Replays of the two-minute analytics schedule as single Spark jobs.

Each scheduled run reads the lake rows that had landed by its ``as_of`` and
whose quote time lies within the lookback. Rather than running the schedule
run by run, every lake row is paired with the runs that read it (at most
``lookback / every + 1`` of them, a constant), and each run's deduplication,
grading, indicators and rankings are computed for all runs at once, keyed by
run. First-write-wins and newest-version tables then follow from ordering a
key's rows by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.time import epoch_seconds
from tidemark.operators import freshness as fr
from tidemark.operators.dedup import first_per_key, quote_preference
from tidemark.operators.indicators import latest_indicators, tick_indicators
from tidemark.operators.keyed import within_times
from tidemark.operators.ranking import top_gainers, top_losers
from tidemark.plans.analytics import RUN_TICK_COLUMNS, status_shares
from tidemark.plans.clock import Schedule
from tidemark.session import stage_table
from tidemark.sources.tables import TableRoot

RUN = "_run"


def _micros(when) -> int:
    instant = fr.as_instant(when)
    return int(instant.timestamp()) * 1_000_000 + instant.microsecond


def runs_reading(lake: DataFrame, schedule: Schedule, kept_only: bool = True) -> DataFrame:
    """Pair every lake row with each run that reads it, as ``_run`` (0-based
    run number) and that run's ``as_of``.

    With ``kept_only`` the pairing also stops at the last run for which the
    row is not yet too late; too-late rows never reach any output but the
    read count.
    """
    start, step = _micros(schedule.start), int(schedule.every.total_seconds() * 1_000_000)
    lookback = int(schedule.lookback.total_seconds() * 1_000_000)
    lowest = fr.as_instant(schedule.start) - schedule.lookback
    rows = lake.filter(
        (F.col("kafka_timestamp") <= fr.ts_literal(schedule.end)) & (F.col("event_time") >= fr.ts_literal(lowest))
    )
    if schedule.true_dates:
        rows = rows.filter(fr.date_at_least(F.col("event_date"), lowest.date()))
    arrival, quoted = F.unix_micros("kafka_timestamp"), F.unix_micros("event_time")
    first = F.greatest(F.lit(0), F.ceil((arrival - F.lit(start)) / F.lit(step)))
    last = F.floor((quoted + F.lit(lookback) - F.lit(start)) / F.lit(step))
    if kept_only:
        still_kept = (epoch_seconds(F.col("event_time")) + F.lit(schedule.late_sec + 1)) * F.lit(1_000_000)
        last = F.least(last, F.floor((still_kept - F.lit(start)) / F.lit(step)))
    last = F.least(F.lit(schedule.runs - 1), last)
    # A row read by no run pairs with nothing (``sequence`` would count down).
    paired = rows.filter(first <= last).withColumn(
        RUN, F.explode(F.sequence(first.cast("int"), last.cast("int")))
    )
    run_start = F.lit(start) + F.col(RUN).cast("bigint") * F.lit(step).cast("bigint")
    paired = paired.withColumn("as_of", F.timestamp_micros(run_start))
    # exact bounds, whatever the rounding above
    return paired.filter(
        (F.col("kafka_timestamp") <= F.col("as_of"))
        & (F.col("event_time") >= F.col("as_of") - F.expr(f"INTERVAL {lookback} MICROSECONDS"))
    )


def read_counts(lake: DataFrame, schedule: Schedule) -> DataFrame:
    """Rows each run reads, any id included; runs reading nothing are absent."""
    return runs_reading(lake.select("kafka_timestamp", "event_time", "event_date"), schedule,
                        kept_only=False).groupBy(RUN, "as_of").agg(F.count(F.lit(1)).alias("read"))


def scheduled_ticks(lake: DataFrame, schedule: Schedule, keep_too_late: bool = False) -> DataFrame:
    """Every run's kept ticks (the run's ``run_ticks``), tagged with ``_run``;
    with ``keep_too_late``, every run's deduplicated ticks, too-late ones
    included."""
    paired = runs_reading(lake.filter(F.col("id").isNotNull()), schedule, kept_only=not keep_too_late)
    picked = first_per_key(
        paired.select(
            "event_id", "event_time", "producer_time", "producer_id", "id", "symbol",
            F.col("current_price").alias("price"), "partition", "offset", RUN, "as_of",
        ),
        [RUN, "id", "event_time"], quote_preference(),
    )
    stamped = picked.withColumns({
        "processing_time": F.col("as_of"),
        "run_id": epoch_seconds(F.col("as_of")),
    })
    graded = fr.classify_freshness(fr.event_delays(stamped), schedule.fresh_sec, schedule.late_sec)
    if not keep_too_late:
        graded = fr.drop_too_late(graded)
    return graded.select(*RUN_TICK_COLUMNS, RUN)


def scheduled_indicators(ticks: DataFrame) -> DataFrame:
    """Each run's indicators over its own kept ticks."""
    return tick_indicators(ticks, keys=(RUN, "id"))


def first_written(rows: DataFrame, keys, tie_break=()) -> DataFrame:
    """Per key, the row of the earliest run: what first-write-wins leaves."""
    return first_per_key(rows, keys, [F.col(RUN).asc(), *tie_break])


def event_history_after(history: DataFrame, ticks: DataFrame) -> DataFrame:
    """The stored events table after the schedule: the rows it held, plus
    for each new key the row of the first run that kept it."""
    events = first_written(ticks, list(schemas.EVENTS_KEY)).select(
        "event_id", "event_time", "producer_time", "producer_id", "id", "symbol", "price",
        F.col("processing_time").alias("ingestion_time"),
    )
    # Only stored quotes inside the replay's time range can share a key.
    stored = within_times(history.select(*schemas.EVENTS_KEY), ticks, ["event_time"])
    fresh = events.join(stored, list(schemas.EVENTS_KEY), "left_anti")
    return history.select(*schemas.columns(schemas.EVENTS)).unionByName(fresh)


def metadata_after(ticks: DataFrame) -> DataFrame:
    """The metadata table after the schedule, first write winning per event id."""
    rows = ticks.filter(F.col("event_id").isNotNull())
    first = first_written(rows, ["event_id"], [F.col("id").asc(), F.col("event_time").asc()])
    return first.select(*schemas.columns(schemas.METADATA))


def rankings(latest: DataFrame) -> DataFrame:
    """Every run's top gainers and losers among its assets' ``latest`` rows,
    tagged by board."""
    gainers = top_gainers(latest, runs=(RUN, "processing_time")).withColumn("board", F.lit("gainers"))
    losers = top_losers(latest, runs=(RUN, "processing_time")).withColumn("board", F.lit("losers"))
    return gainers.unionByName(losers).select(
        "board", "processing_time", "rank", "id", "symbol", "change_5min"
    )


# Jobs over a table root ---------------------------------------------------


def _ticks(spark: SparkSession, root: str, schedule: Schedule) -> DataFrame:
    """Every run's kept ticks, staged once: the outputs read them several
    times (the sliced windows alone three times)."""
    return stage_table(scheduled_ticks(TableRoot(spark, root).lake_ticks, schedule), "scheduled-ticks")


def scheduled_event_history(spark: SparkSession, root: str, schedule: Schedule = Schedule()) -> DataFrame:
    """The events table left by the hour of runs."""
    tables = TableRoot(spark, root)
    return event_history_after(tables.event_history, _ticks(spark, root, schedule))


def scheduled_metadata_history(spark: SparkSession, root: str, schedule: Schedule = Schedule()) -> DataFrame:
    """The metadata table left by the hour of runs."""
    return metadata_after(_ticks(spark, root, schedule))


def scheduled_metrics_history(spark: SparkSession, root: str, schedule: Schedule = Schedule()) -> DataFrame:
    """The metrics table left by the hour of runs, each tick frozen at its first run."""
    indicators = scheduled_indicators(_ticks(spark, root, schedule))
    return first_written(indicators, list(schemas.METRICS_KEY)).select(*schemas.columns(schemas.METRICS))


def metrics_newest_version(spark: SparkSession, root: str, schedule: Schedule = Schedule()) -> DataFrame:
    """Each tick's indicators from the last run that computed them."""
    indicators = scheduled_indicators(_ticks(spark, root, schedule))
    newest = first_per_key(indicators, list(schemas.METRICS_KEY), [F.col(RUN).desc()])
    return newest.select(*schemas.columns(schemas.METRICS), "processing_time")


def leaderboard_rankings(spark: SparkSession, root: str, schedule: Schedule = Schedule()) -> DataFrame:
    """Every run's top five gainers and losers, tagged by board."""
    ticks = scheduled_ticks(TableRoot(spark, root).lake_ticks, schedule)
    # Both boards read the newest rows, one per run and asset.
    return rankings(stage_table(latest_indicators(ticks, keys=(RUN, "id")), "newest-ticks"))


def current_leaderboard_of(history: DataFrame) -> DataFrame:
    """Per board, the rows of its most recent run."""
    newest = history.groupBy("board").agg(F.max("processing_time").alias("processing_time"))
    return history.join(newest, ["board", "processing_time"], "left_semi")


def snapshot_after_runs(spark: SparkSession, root: str, schedule: Schedule = Schedule()) -> DataFrame:
    """The snapshot left by the last run that read anything; a run that reads
    rows replaces the snapshot even when it keeps none."""
    lake = TableRoot(spark, root).lake_ticks
    last = read_counts(lake, schedule).agg(F.max(RUN)).first()[0]
    # The run is part of every key, so this filter moves ahead of all shuffles.
    ticks = scheduled_ticks(lake, schedule).filter(F.col(RUN) == F.lit(last))
    latest = latest_indicators(ticks, keys=(RUN, "id"))
    return latest.select(*schemas.columns(schemas.LATEST))


def metadata_orphans(spark: SparkSession, root: str, schedule: Schedule = Schedule()) -> DataFrame:
    """Stored metadata whose event id no stored event carries."""
    ticks = _ticks(spark, root, schedule)
    events = event_history_after(TableRoot(spark, root).event_history, ticks)
    carried = events.filter(F.col("event_id").isNotNull()).select("event_id")
    return metadata_after(ticks).join(carried, "event_id", "left_anti")


def stored_freshness_breakdown(spark: SparkSession, root: str, schedule: Schedule = Schedule()) -> DataFrame:
    """Count and share per status of the metadata left by the schedule."""
    return status_shares(metadata_after(_ticks(spark, root, schedule)))


def run_freshness_trend(spark: SparkSession, root: str, schedule: Schedule = Schedule()) -> DataFrame:
    """Per scheduled run that grades any tick: its deduplicated ticks per
    freshness status, to watch freshness drift from run to run."""
    graded = scheduled_ticks(TableRoot(spark, root).lake_ticks, schedule, keep_too_late=True)
    status = F.col("data_status")
    return graded.groupBy("processing_time").agg(
        *[F.count(F.when(status == s, 1)).alias(s) for s in fr.STATUSES],
        F.count(F.lit(1)).alias("ticks"),
    )
