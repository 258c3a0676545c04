"""Jobs that write serving tables: the scheduled analytics run, ranking
history, event backfill, the bronze merge and table creation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators.dedup import newest_records
from tidemark.operators.freshness import ts_literal
from tidemark.operators.indicators import latest_per_key, tick_indicators
from tidemark.operators.keyed import new_keys
from tidemark.operators.ranking import top_gainers, top_losers
from tidemark.operators.serving import event_count, last_run
from tidemark.operators.tables import events_table, latest_table, metadata_table, metrics_table
from tidemark.plans import analytics as an
from tidemark.plans.clock import BACKFILL_AT, QUARTER_END, QUARTER_START, RunSettings, Schedule
from tidemark.plans.lake import unique_quotes
from tidemark.plans.schedule import (
    RUN,
    current_leaderboard_of,
    first_written,
    leaderboard_rankings,
    metadata_after,
    scheduled_indicators,
    scheduled_ticks,
)
from tidemark.session import fresh_folder
from tidemark.sources.store import Dataset, remove_staged
from tidemark.sources.tables import TableRoot

STAGES = ("read", "null_id", "dedup", "kept", "events_new", "metadata", "latest", "gainers", "losers")


@dataclass(frozen=True)
class ServingStore:
    """The raw lake, the bronze table and the six serving tables under one
    folder, as Parquet datasets."""

    spark: SparkSession
    root: str

    def _ds(self, name, schema, keys=(), partition_by=None) -> Dataset:
        return Dataset(self.spark, f"{self.root.rstrip('/')}/{name}", schema, keys, partition_by)

    @property
    def lake(self) -> Dataset:
        return self._ds("lake_ticks", schemas.LAKE, (), "event_date")

    @property
    def bronze(self) -> Dataset:
        return self._ds("bronze_ticks", schemas.LAKE, ("event_id",), "event_date")

    @property
    def events(self) -> Dataset:
        return self._ds("events", schemas.EVENTS, schemas.EVENTS_KEY)

    @property
    def metadata(self) -> Dataset:
        return self._ds("event_metadata", schemas.METADATA, schemas.METADATA_KEY)

    @property
    def metrics(self) -> Dataset:
        return self._ds("metrics", schemas.METRICS, schemas.METRICS_KEY)

    @property
    def latest(self) -> Dataset:
        return self._ds("latest_snapshot", schemas.LATEST, schemas.LATEST_KEY)

    @property
    def gainers(self) -> Dataset:
        return self._ds("top_gainers", schemas.RANKING, schemas.RANKING_KEY)

    @property
    def losers(self) -> Dataset:
        return self._ds("top_losers", schemas.RANKING, schemas.RANKING_KEY)

    def tables(self) -> dict[str, Dataset]:
        return {
            "lake_ticks": self.lake, "bronze_ticks": self.bronze, "events": self.events,
            "event_metadata": self.metadata, "metrics": self.metrics,
            "latest_snapshot": self.latest, "top_gainers": self.gainers, "top_losers": self.losers,
        }

    def ensure(self) -> "ServingStore":
        for table in self.tables().values():
            table.ensure()
        return self


# Tables of a table root that hold the content of a serving-store table.
STORED_AS = {"lake_ticks": "lake_ticks", "bronze_ticks": "bronze_ticks", "events": "event_history"}


def ensure_serving_tables(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Create the lake, bronze and serving tables unless they exist, and list
    them with their columns, keys and partitioning. For the tables that
    ``root`` already holds (lake, bronze, events), also report whether their
    columns and types are the declared ones, and how many rows they hold."""
    store = ServingStore(spark, store_root or fresh_folder(spark, "serving")).ensure()
    tables = TableRoot(spark, root)
    rows = []
    for name, t in store.tables().items():
        matches, count = None, None
        if name in STORED_AS:
            given = tables.read(STORED_AS[name])
            declared = [(f.name, f.dataType) for f in t.schema.fields]
            matches = [(f.name, f.dataType) for f in given.schema.fields] == declared
            count = given.count()
        rows.append((
            name, t.path, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in t.schema.fields),
            ", ".join(t.keys), t.partition_by, matches, count,
        ))
    return spark.createDataFrame(
        rows, "table string, path string, columns string, key string, partition_by string, "
              "stored_schema_matches boolean, stored_rows bigint",
    )


def run_analytics(lake: DataFrame, store: ServingStore, run: RunSettings = RunSettings()) -> DataFrame:
    """One scheduled run: grade and index the lookback, write the six serving
    outputs, and return the row count of every stage. ``store`` is a
    ``ServingStore`` of Parquet datasets or a ``JdbcServingStore``.

    The graded ticks are staged once, so the counts and the six writes read
    them without recomputing the scan, the deduplication or the windows.
    Nothing is written when the lookback holds no rows. Events, metadata and
    metrics keep their first write; the snapshot is replaced whole; the
    rankings are appended under ``(processing_time, rank)``, so a rerun with
    the same ``as_of`` changes nothing.
    """
    spark = lake.sparkSession
    read = an.read_set(lake, run)
    seen = read.agg(
        F.count(F.lit(1)).alias("read"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_id"),
    ).first()
    counts = dict.fromkeys(STAGES, 0)
    if seen["read"]:
        store.ensure()
        staging: list[str] = []
        graded = _stage(spark, an.graded_ticks(lake, run), staging)
        kept = graded.filter(F.col("data_status") != "too_late")
        indicators = _stage(spark, tick_indicators(kept), staging)
        snapshot = latest_table(latest_per_key(indicators))
        gainers, losers = top_gainers(snapshot, run.as_of), top_losers(snapshot, run.as_of)
        metadata = metadata_table(kept)
        new_events = store.events.insert_if_absent(events_table(kept), bounds=["event_time"])
        store.metadata.insert_if_absent(metadata)
        store.metrics.insert_if_absent(metrics_table(indicators), bounds=["event_time"])
        store.latest.replace(snapshot)
        store.gainers.insert_if_absent(gainers)
        store.losers.insert_if_absent(losers)
        counts.update(
            read=seen["read"], null_id=seen["null_id"], dedup=graded.count(), kept=kept.count(),
            events_new=new_events, metadata=metadata.count(),
            latest=store.latest.read().count(), gainers=gainers.count(), losers=losers.count(),
        )
        remove_staged(spark, staging)
    return spark.createDataFrame([(s, int(counts[s])) for s in STAGES], "stage string, rows bigint")


def store_status(store: ServingStore) -> dict[str, int | None]:
    """The newest run that stored metadata and the number of stored events, to see
    at a glance whether runs still happen."""
    newest, events = last_run(store.metadata.read()).first(), event_count(store.events.read()).first()
    return newest.asDict() | events.asDict()


def _stage(spark: SparkSession, df: DataFrame, staging: list[str]) -> DataFrame:
    folder = fresh_folder(spark, "run")
    staging.append(folder)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def record_rankings(rankings: DataFrame, store: ServingStore) -> DataFrame:
    """Append each board's rows to its history table where ``(processing_time,
    rank)`` is new; return both histories, tagged by board."""
    store.gainers.ensure()
    store.losers.ensure()
    for board, table in (("gainers", store.gainers), ("losers", store.losers)):
        table.insert_if_absent(rankings.filter(F.col("board") == board).drop("board"))
    return store.gainers.read().withColumn("board", F.lit("gainers")).unionByName(
        store.losers.read().withColumn("board", F.lit("losers"))
    ).select("board", "processing_time", "rank", "id", "symbol", "change_5min")


def leaderboard_history(spark: SparkSession, root: str, schedule: Schedule = Schedule(),
                        store_root: str | None = None) -> DataFrame:
    """Every scheduled run's top five gainers and losers, appended to the
    ranking histories (a new store unless ``store_root`` is given)."""
    store = ServingStore(spark, store_root or fresh_folder(spark, "serving"))
    return record_rankings(leaderboard_rankings(spark, root, schedule), store)


def current_leaderboard(spark: SparkSession, root: str, schedule: Schedule = Schedule()) -> DataFrame:
    """Each board's rankings of the most recent run."""
    return current_leaderboard_of(leaderboard_rankings(spark, root, schedule))


def quotes_as_events(quotes: DataFrame, at=BACKFILL_AT) -> DataFrame:
    """Lake quotes as event rows stamped with one ingestion time."""
    return quotes.select(
        "event_id", "event_time", "producer_time", "producer_id", "id", "symbol",
        F.col("current_price").alias("price"), ts_literal(at).alias("ingestion_time"),
    )


def backfill_events(lake: DataFrame, events: Dataset, at=BACKFILL_AT) -> DataFrame:
    """Insert every deduplicated lake quote whose ``(id, event_time)`` the
    events table lacks; return the resulting table."""
    events.ensure()
    events.insert_if_absent(quotes_as_events(unique_quotes(lake), at), bounds=["event_time"])
    return events.read()


def merge_lake_into_bronze(lake: DataFrame, bronze: Dataset) -> DataFrame:
    """Upsert the lake's newest record of every event id into the bronze
    table, rewriting only the date partitions it touches."""
    bronze.ensure()
    bronze.merge(newest_records(lake))
    return bronze.read()


def missed_runs(events: DataFrame, schedule: Schedule) -> list[int]:
    """Numbers of the scheduled runs in whose interval nothing was stored."""
    start, every = F.unix_micros(ts_literal(schedule.start)), int(schedule.every.total_seconds() * 1_000_000)
    place = F.floor((F.unix_micros("ingestion_time") - start) / every)
    due = events.select(place.alias("run")).where(F.col("run").between(0, schedule.runs - 1))
    # One number per run that happened, so no more than the schedule has.
    return sorted(set(range(schedule.runs)) - {r["run"] for r in due.distinct().collect()})


def make_up_missed_runs(lake: DataFrame, store: ServingStore,
                        schedule: Schedule = Schedule(QUARTER_START, QUARTER_END)) -> DataFrame:
    """Make up every run of ``schedule`` that stored nothing, as if each had
    happened at its time: store its events, metadata and metrics where their keys
    are absent, and return the new events. The latest snapshot stays.

    All runs are computed in one plan, where the earliest run that keeps a quote
    stores it. A second catch-up finds every quote stored and adds nothing."""
    store.ensure()
    spark, staging = lake.sparkSession, []
    missed = missed_runs(store.events.read(), schedule)
    ticks = _stage(spark, scheduled_ticks(lake, schedule).where(F.col(RUN).isin(missed)), staging)
    events = events_table(first_written(ticks, schemas.EVENTS_KEY))
    added = fresh_folder(spark, "made-up-events")
    new_keys(store.events.read(), events, schemas.EVENTS_KEY).write.parquet(added)
    added = spark.read.schema(schemas.EVENTS).parquet(added)
    store.metadata.insert_if_absent(metadata_after(ticks))
    metrics = first_written(scheduled_indicators(ticks), schemas.METRICS_KEY)
    store.metrics.insert_if_absent(metrics_table(metrics), bounds=["event_time"])
    store.events.append(added)
    remove_staged(spark, staging)
    return added
