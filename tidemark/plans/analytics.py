"""One analytics run over the raw lake: clean, deduplicate, grade, index and
rank the ticks of the lookback, and the serving rows it produces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import freshness as fr
from tidemark.operators.dedup import dedup_ticks
from tidemark.operators.indicators import flag_latest, latest_indicators, tick_indicators
from tidemark.operators.ranking import top_gainers as rank_gainers
from tidemark.operators.ranking import top_losers as rank_losers
from tidemark.operators.tables import events_table, latest_table, metadata_table, metrics_table
from tidemark.plans.clock import RunSettings
from tidemark.session import stage_table
from tidemark.sources.tables import TableRoot

RUN_TICK_COLUMNS = (
    "event_id", "event_time", "producer_time", "producer_id", "id", "symbol", "price",
    "processing_time", "run_id", "lateness_sec", "ingestion_delay_sec", "data_status",
)


def read_set(lake: DataFrame, run: RunSettings) -> DataFrame:
    """Lake rows a run reads: landed by ``as_of`` and inside the lookback."""
    date_col = "event_date" if run.true_dates else None
    return fr.lookback_filter(fr.visible_at(lake, run.as_of), run.as_of, run.lookback, date_col=date_col)


def graded_ticks(lake: DataFrame, run: RunSettings) -> DataFrame:
    """Deduplicated ticks of the lookback with delays and status, too-late
    ones still present. Rows without an asset id are left out."""
    rows = read_set(lake, run).filter(F.col("id").isNotNull())
    rows = dedup_ticks(fr.clean_ticks(rows))
    rows = fr.event_delays(fr.stamp_run(rows, run.as_of))
    return fr.classify_freshness(rows, run.fresh_sec, run.late_sec).select(*RUN_TICK_COLUMNS)


def kept_ticks(lake: DataFrame, run: RunSettings) -> DataFrame:
    """The run's graded ticks without the too-late ones."""
    return fr.drop_too_late(graded_ticks(lake, run))


def indicators_of(ticks: DataFrame) -> DataFrame:
    """Per-tick indicators over a run's kept ticks."""
    return tick_indicators(ticks)


# Jobs over a table root ---------------------------------------------------


def run_ticks(spark: SparkSession, root: str, run: RunSettings = RunSettings()) -> DataFrame:
    """The cleaned, deduplicated and graded ticks one run keeps."""
    return kept_ticks(TableRoot(spark, root).lake_ticks, run)


def staged_run_ticks(spark: SparkSession, root: str, run: RunSettings = RunSettings()) -> DataFrame:
    """``run_ticks`` written once, for jobs that read it several times."""
    return stage_table(run_ticks(spark, root, run), "run-ticks")


def freshness_breakdown(spark: SparkSession, root: str, run: RunSettings = RunSettings()) -> DataFrame:
    """Count and share of the run's deduplicated ticks per status, too-late
    ones included."""
    graded = graded_ticks(TableRoot(spark, root).lake_ticks, run)
    return status_shares(graded)


def status_shares(df: DataFrame) -> DataFrame:
    """Rows per status and their share; the share's window spans only the
    handful of status rows."""
    counts = df.groupBy("data_status").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("data_status", "rows", (F.col("rows") / total).alias("share"))


def tick_indicator_rows(spark: SparkSession, root: str, run: RunSettings = RunSettings()) -> DataFrame:
    """Per-tick indicators of one run, as stored in the metrics table."""
    return metrics_table(indicators_of(staged_run_ticks(spark, root, run)))


def latest_snapshot(spark: SparkSession, root: str, run: RunSettings = RunSettings()) -> DataFrame:
    """The newest tick of each asset with its indicators."""
    return latest_table(latest_indicators(run_ticks(spark, root, run)))


def top_gainers(spark: SparkSession, root: str, run: RunSettings = RunSettings()) -> DataFrame:
    """The five largest five-tick changes among the run's newest ticks."""
    return rank_gainers(latest_snapshot(spark, root, run), run.as_of)


def top_losers(spark: SparkSession, root: str, run: RunSettings = RunSettings()) -> DataFrame:
    """The five smallest five-tick changes among the run's newest ticks."""
    return rank_losers(latest_snapshot(spark, root, run), run.as_of)


def flag_latest_ticks(spark: SparkSession, root: str, run: RunSettings = RunSettings()) -> DataFrame:
    """Every kept tick with whether it is its asset's newest."""
    return flag_latest(run_ticks(spark, root, run)).select("id", "event_time", "is_latest")


def run_event_rows(spark: SparkSession, root: str, run: RunSettings = RunSettings()) -> DataFrame:
    """The event rows the run offers to the events table."""
    return events_table(run_ticks(spark, root, run))


def run_event_metadata(spark: SparkSession, root: str, run: RunSettings = RunSettings()) -> DataFrame:
    """The run's per-event run, delay and status record, one per event id."""
    return metadata_table(run_ticks(spark, root, run))
