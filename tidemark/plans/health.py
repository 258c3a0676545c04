"""Stream-health reports: progress records of the stream queries and
scraped metric samples, as the monitoring panels show them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import telemetry as tm
from tidemark.sources.tables import TableRoot

OUTAGES_AT = "2026-03-02T06:00:00Z"
# Usual seconds between two signals of a stage.
CADENCE_SEC = {"poll": 30, "stream": 30, "run": 120}


def _batches(spark: SparkSession, root: str) -> DataFrame:
    return tm.batch_records(TableRoot(spark, root).stream_progress)


def stream_batch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rates and trigger duration of every micro-batch of the stream queries."""
    return tm.batch_metrics(_batches(spark, root))


def partition_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch and topic partition, latest minus processed offset."""
    return tm.partition_lag(_batches(spark, root))


def total_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch, the lag summed over its partitions."""
    return tm.total_lag(tm.partition_lag(_batches(spark, root)))


def lag_alert_levels(spark: SparkSession, root: str) -> DataFrame:
    """Each query's current lag per partition and in total, with colour bands."""
    lags = tm.partition_lag(_batches(spark, root))
    return tm.lag_alert_levels(lags, tm.total_lag(lags))


def stream_run_history(spark: SparkSession, root: str) -> DataFrame:
    """One line per run of each stream query: batches, times, rows, restarts."""
    return tm.run_history(_batches(spark, root))


def dedup_state_size(spark: SparkSession, root: str) -> DataFrame:
    """Hourly size, growth and late drops of the stream dedup state."""
    return tm.state_size_by_hour(_batches(spark, root))


def topic_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Per-second growth of each topic partition's offset over the trailing minute."""
    samples = tm.clean_samples(
        TableRoot(spark, root).metric_samples, "kafka_topic_partition_current_offset"
    )
    rates = tm.counter_rate(samples)
    return rates.select(*tm.label_columns(rates, ["topic", "partition", "instance"]), "ts", "rate")


def container_cpu_rate(spark: SparkSession, root: str, name_regex: str = ".*spark.*") -> DataFrame:
    """CPU seconds per second of stream containers over the trailing minute."""
    samples = tm.clean_samples(
        TableRoot(spark, root).metric_samples, "container_cpu_usage_seconds_total", name_regex
    )
    rates = tm.counter_rate(samples)
    return rates.select(*tm.label_columns(rates, ["name", "id"]), "ts", "rate")


def container_memory_last(spark: SparkSession, root: str, name_regex: str = ".*spark.*") -> DataFrame:
    """The last valid memory reading of each stream container."""
    samples = tm.clean_samples(
        TableRoot(spark, root).metric_samples, "container_memory_usage_bytes", name_regex
    )
    last = tm.last_valid_sample(samples)
    return last.select(*tm.label_columns(last, ["name", "id"]), "ts", "value")


def lag_gauge_latest(spark: SparkSession, root: str) -> DataFrame:
    """The last valid scraped consumer lag per topic partition."""
    samples = tm.clean_samples(TableRoot(spark, root).metric_samples, "spark_kafka_lag")
    last = tm.last_valid_sample(samples)
    return last.select(*tm.label_columns(last, ["instance", "topic", "partition"]), "ts", "value")


def stage_outages(spark: SparkSession, root: str, as_of=OUTAGES_AT) -> DataFrame:
    """Silences of polling, each stream query and the scheduled runs that last
    over twice their cadence, those still going on at ``as_of`` included."""
    tables = TableRoot(spark, root)
    polls = tables.market_responses.filter(F.col("status_code") == 200)
    batches = tm.batch_metrics(_batches(spark, root)).filter(F.col("num_input_rows") > 0)
    nobody = F.lit(None).cast("string")
    signals = [
        polls.select(F.lit("poll").alias("stage"), nobody.alias("query_id"), F.col("fetched_at").alias("at")),
        batches.select(F.lit("stream").alias("stage"), "query_id", F.col("timestamp").alias("at")),
        tables.event_history.select(
            F.lit("run").alias("stage"), nobody.alias("query_id"), F.col("ingestion_time").alias("at")),
    ]
    return tm.silences(signals[0].unionByName(signals[1]).unionByName(signals[2]), CADENCE_SEC, as_of)
