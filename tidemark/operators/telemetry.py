"""Stream-health arithmetic over progress records and scraped samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.numeric import threshold_band, valid_number
from tidemark.operators.dedup import first_per_key
from tidemark.operators.freshness import ts_literal

BATCH_KEY = ("query_id", "run_id", "batch_id")
OFFSETS = T.MapType(T.StringType(), T.MapType(T.StringType(), T.LongType()))

# Dashboard colour steps: a partition's lag turns red at 80; the total turns
# amber at 99 and dark red at 100.
PARTITION_LAG_STEPS = ((0, "green"), (80, "red"))
TOTAL_LAG_STEPS = ((0, "green"), (99, "#EAB839"), (100, "dark-red"))


def batch_records(progress: DataFrame) -> DataFrame:
    """One progress record per micro-batch: each batch is polled several
    times, and the latest poll of it is kept."""
    return first_per_key(progress, BATCH_KEY, [F.col("polled_at").desc()])


def batch_metrics(batches: DataFrame) -> DataFrame:
    """Rates and trigger duration per batch; 0 stands in for what is absent."""
    return batches.select(
        "query_name", "query_id", "run_id", "batch_id", "timestamp", "num_input_rows",
        F.coalesce("input_rows_per_second", F.lit(0.0)).alias("input_rows_per_second"),
        F.coalesce("processed_rows_per_second", F.lit(0.0)).alias("processed_rows_per_second"),
        F.coalesce(
            F.try_element_at("duration_ms", F.lit("triggerExecution")), F.lit(0)
        ).cast("bigint").alias("trigger_ms"),
    )


def partition_lag(batches: DataFrame) -> DataFrame:
    """Latest minus processed offset per topic partition, from the first
    source of each batch. Offsets are JSON ``{topic: {partition: offset}}``."""
    source = F.try_element_at("sources", F.lit(1))
    parsed = batches.select(
        "query_name", "query_id", "run_id", "batch_id", "timestamp",
        F.from_json(source["latest_offset"], OFFSETS).alias("_latest"),
        F.from_json(source["end_offset"], OFFSETS).alias("_end"),
    )
    topics = parsed.select(
        "*", F.explode("_latest").alias("topic", "_parts"),
    )
    parts = topics.select(
        "*", F.explode("_parts").alias("_partition", "_offset"),
    )
    processed = F.try_element_at(F.try_element_at("_end", F.col("topic")), F.col("_partition"))
    return parts.select(
        "query_name", "query_id", "run_id", "batch_id", "timestamp", "topic",
        F.col("_partition").try_cast("int").alias("partition"),
        (F.col("_offset") - processed).alias("lag"),
    )


def total_lag(lags: DataFrame) -> DataFrame:
    """Sum of a batch's non-null partition lags; null when all are null."""
    return lags.groupBy(*BATCH_KEY).agg(
        F.first("query_name").alias("query_name"),
        F.first("timestamp").alias("timestamp"),
        F.sum("lag").alias("total_lag"),
    ).select("query_name", "query_id", "run_id", "batch_id", "timestamp", "total_lag")


def lag_alert_levels(lags: DataFrame, totals: DataFrame) -> DataFrame:
    """Each query's newest batch with a known total lag, per partition and in
    total, labelled with the dashboard's colour band."""
    current = first_per_key(
        totals.filter(F.col("total_lag").isNotNull()),
        ["query_id"], [F.col("timestamp").desc(), F.col("batch_id").desc()],
    )
    per_partition = lags.join(current.select(*BATCH_KEY), list(BATCH_KEY), "left_semi").select(
        "query_name", "query_id", F.lit("partition").alias("scope"), "partition",
        F.col("lag").alias("value"),
        threshold_band(F.col("lag"), PARTITION_LAG_STEPS).alias("band"),
    )
    overall = current.select(
        "query_name", "query_id", F.lit("total").alias("scope"),
        F.lit(None).cast("int").alias("partition"), F.col("total_lag").alias("value"),
        threshold_band(F.col("total_lag"), TOTAL_LAG_STEPS).alias("band"),
    )
    return per_partition.unionByName(overall)


def run_history(batches: DataFrame) -> DataFrame:
    """One line per run of a stream query; a run is a restart when the same
    query started earlier under another run id."""
    runs = batches.groupBy("query_id", "run_id").agg(
        F.first("query_name").alias("query_name"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.min("timestamp").alias("started"),
        F.max("timestamp").alias("last_trigger"),
        F.sum("num_input_rows").alias("input_rows"),
    )
    first_start = F.min("started").over(Window.partitionBy("query_id"))
    return runs.select(
        "query_name", "query_id", "run_id", "batches", "first_batch_id", "last_batch_id",
        "started", "last_trigger", "input_rows",
        (first_start < F.col("started")).alias("restarted"),
    )


def state_size_by_hour(batches: DataFrame) -> DataFrame:
    """Hourly size, growth and late drops of a query's first state store."""
    state = F.try_element_at("state_operators", F.lit(1))
    rows = batches.select(
        "query_id", "query_name", F.date_trunc("hour", "timestamp").alias("hour"),
        state.alias("_state"),
    ).filter(F.col("_state").isNotNull())
    return rows.groupBy("query_id", "hour").agg(
        F.first("query_name").alias("query_name"),
        F.count(F.lit(1)).alias("batches"),
        F.max("_state.num_rows_total").alias("max_state_rows"),
        F.sum("_state.num_rows_updated").alias("updated"),
        F.sum("_state.num_rows_dropped_by_watermark").alias("dropped_by_watermark"),
    ).select("query_id", "query_name", "hour", "batches", "max_state_rows", "updated",
             "dropped_by_watermark")


# Scraped samples ----------------------------------------------------------


def series_key(labels: Column) -> Column:
    """A map cannot key a window; its sorted entries can."""
    return F.array_sort(F.map_entries(labels))


def clean_samples(samples: DataFrame, metric: str, name_regex: str | None = None) -> DataFrame:
    """Valid samples of one metric, one per series and time, with a
    ``_series`` key; optionally only containers whose whole ``name`` label
    matches ``name_regex`` (case-sensitive)."""
    rows = samples.filter((F.col("metric") == metric) & valid_number(F.col("value")))
    if name_regex is not None:
        rows = rows.filter(F.col("labels")["name"].rlike(f"^(?:{name_regex})$"))
    rows = rows.withColumn("_series", series_key(F.col("labels")))
    return rows.groupBy("_series", "ts").agg(
        F.first("labels").alias("labels"), F.min("value").alias("value"),
    )


def counter_rate(samples: DataFrame, over_seconds: int = 60) -> DataFrame:
    """Per-second growth of a counter over the trailing window ``(t - over, t]``.

    The increase sums consecutive pairs inside the window, a drop counting as
    a reset (the new reading alone), and is divided by the seconds between the
    window's first and last samples; null with fewer than two samples.
    """
    series = Window.partitionBy("_series").orderBy("_t")
    rows = samples.withColumn("_t", F.unix_micros("ts"))
    previous = F.lag("value").over(series)
    rows = rows.withColumn(
        "_inc", F.when(F.col("value") >= previous, F.col("value") - previous).otherwise(
            F.when(previous.isNotNull(), F.col("value")))
    )
    trailing = series.rangeBetween(-over_seconds * 1_000_000 + 1, 0)
    rows = rows.withColumns({
        "_sum": F.sum("_inc").over(trailing),
        "_lead_inc": F.first("_inc").over(trailing),
        "_n": F.count(F.lit(1)).over(trailing),
        "_t_first": F.min("_t").over(trailing),
    })
    increase = F.coalesce("_sum", F.lit(0.0)) - F.coalesce("_lead_inc", F.lit(0.0))
    seconds = (F.col("_t") - F.col("_t_first")) / F.lit(1_000_000.0)
    return rows.withColumn("rate", F.when(F.col("_n") >= 2, increase / seconds))


def last_valid_sample(samples: DataFrame) -> DataFrame:
    """Newest sample of each series (samples already cleaned)."""
    newest = samples.groupBy("_series").agg(
        F.max(F.struct("ts", "value")).alias("_last"), F.first("labels").alias("labels"),
    )
    return newest.select("_series", "_last.ts", "_last.value", "labels")


def label_columns(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Columns for the named labels of each sample's label map."""
    return [F.col("labels")[n].alias(n) for n in names]


def silences(signals: DataFrame, cadence_sec: dict[str, int], as_of) -> DataFrame:
    """Stretches of more than twice a stage's cadence without a signal
    (``stage``, ``query_id``, ``at``), up to ``as_of``. Equal times count once, so
    what is windowed grows with the time covered, not with the rows stored."""
    times = signals.filter(F.col("at") <= ts_literal(as_of)).distinct()
    following = F.lead("at").over(Window.partitionBy("stage", "query_id").orderBy("at"))
    spans = times.withColumn("silent_to", following)
    silent = F.unix_micros(F.coalesce("silent_to", ts_literal(as_of))) - F.unix_micros("at")
    longest = F.create_map(*[F.lit(x) for pair in cadence_sec.items() for x in pair])[F.col("stage")] * 2_000_000
    return spans.filter(silent > longest).select(
        "stage", "query_id", F.col("at").alias("silent_from"), "silent_to",
        (silent / F.lit(1_000_000.0)).alias("silent_sec"),
    )
