"""Data-quality measures of the raw lake, the bronze table and the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets are examined in blocks of this many; a block's offsets are windowed
# together, and gaps across blocks come from one row per block.
OFFSET_BLOCK = 1 << 20
# Records are ordered within buckets of this many seconds of record time.
ARRIVAL_BUCKET_SEC = 60
LATENESS_BUCKETS = (("0", 0.0), ("<=60", 60.0), ("<=600", 600.0), ("<=3600", 3600.0))


def duplicate_counts(lake: DataFrame) -> DataFrame:
    """Per asset id: rows, distinct quotes, re-polls, redeliveries and rows
    without a quote time."""
    rows = lake.filter(F.col("id").isNotNull())
    per_id = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_time").alias("quotes"),
        F.count("event_time").alias("_timed"),
        F.count("event_id").alias("_ided"),
        F.count_distinct("event_id").alias("_ids"),
    )
    return per_id.select(
        "id", "rows", "quotes",
        (F.col("_timed") - F.col("quotes")).alias("repolls"),
        (F.col("_ided") - F.col("_ids")).alias("redelivered"),
        (F.col("rows") - F.col("_timed")).alias("no_time"),
    )


def offset_gaps(lake: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Maximal runs of offsets missing between a partition's smallest and
    largest stored offset.

    A topic partition holds a large share of all rows, so it is never
    windowed whole: gaps inside a block of offsets come from a window over
    that block, and gaps between blocks from one (min, max) row per block.
    """
    # One shuffle serves both steps: rows are hash-partitioned by (partition,
    # block), which clusters every (partition, block, offset) group for the
    # distinct and every block for its window.
    offsets = lake.select(
        "partition", "offset", F.floor(F.col("offset") / F.lit(block)).alias("_block")
    ).repartition("partition", "_block").distinct()
    within = Window.partitionBy("partition", "_block").orderBy("offset")
    windowed = offsets.withColumn("_next", F.lead("offset").over(within))
    inner = windowed.filter(F.col("_next") - F.col("offset") > 1).select("partition", "offset", "_next")
    # Already partitioned by (partition, block): the block bounds need no shuffle.
    blocks = windowed.groupBy("partition", "_block").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi")
    )
    across = blocks.withColumn(
        "_next", F.lead("_lo").over(Window.partitionBy("partition").orderBy("_block"))
    ).filter(F.col("_next") - F.col("_hi") > 1).select(
        "partition", F.col("_hi").alias("offset"), "_next"
    )
    gaps = inner.unionByName(across)
    return gaps.select(
        "partition",
        (F.col("offset") + 1).alias("first_missing"),
        (F.col("_next") - 1).alias("last_missing"),
        (F.col("_next") - F.col("offset") - 1).alias("missing"),
    )


def date_partition_counts(lake: DataFrame) -> DataFrame:
    """Rows, distinct ids and time span per date partition; rows of unknown
    date, some of which have a quote time, form a partition of their own."""
    return lake.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("assets"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def active_assets_per_minute(lake: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Rows and approximately distinct ids per UTC minute.

    A DataSketches HLL sketch per minute (``2^lg_config_k`` buckets, about
    0.8% relative error at 14) keeps small minutes nearly exact, where
    HyperLogLog++ can miss by one of a dozen ids; sketches merge map-side, so
    a minute's ids never gather in one task.
    """
    rows = lake.filter(F.col("id").isNotNull() & F.col("event_time").isNotNull())
    return rows.groupBy(F.date_trunc("minute", "event_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_config_k)).alias("assets"),
    )


def reconcile_by_event_id(bronze: DataFrame, lake: DataFrame) -> DataFrame:
    """Status per event id across two tables, counted per status: one side
    only, both with all prices equal (null equal to null), or differing."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.filter(F.col("event_id").isNotNull()).select(
            "event_id", "current_price", F.lit(name).alias("_side")
        )

    both = side(bronze, "bronze").unionByName(side(lake, "lake"))
    per_id = both.groupBy("event_id").agg(
        F.max(F.col("_side") == "lake").alias("_in_lake"),
        F.max(F.col("_side") == "bronze").alias("_in_bronze"),
        F.count(F.lit(1)).alias("_n"),
        F.count("current_price").alias("_priced"),
        F.min("current_price").alias("_lo"),
        F.max("current_price").alias("_hi"),
    )
    all_equal = (F.col("_priced") == 0) | (
        (F.col("_priced") == F.col("_n")) & (F.col("_lo") == F.col("_hi"))
    )
    status = (
        F.when(~F.col("_in_bronze"), F.lit("lake_only"))
        .when(~F.col("_in_lake"), F.lit("bronze_only"))
        .when(all_equal, F.lit("same"))
        .otherwise(F.lit("differ"))
    )
    return per_id.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("event_ids"))


def lateness_behind_max(records: DataFrame, bucket_sec: int = ARRIVAL_BUCKET_SEC) -> DataFrame:
    """For each record in arrival order (record time, partition, offset), how
    many seconds its event time lies behind the largest event time of all
    records before it (0 when not behind, or first).

    The running maximum is split in two so that no task sees the whole
    stream: a window inside each bucket of record time, and a prefix maximum
    over one row per bucket. Records without a record time count as the first
    of all, but are not returned.
    """
    bucket = F.floor(F.unix_micros("timestamp") / F.lit(bucket_sec * 1_000_000))
    rows = records.withColumn("_bucket", F.coalesce(bucket, F.lit(-(1 << 63))))
    order = [F.col("timestamp"), F.col("partition"), F.col("offset")]
    inside = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = rows.withColumn("_before_in_bucket", F.max("event_time").over(inside))
    # Taken from the windowed rows, a bucket's maximum needs the very shuffle that the
    # window needs, so the records are read and shuffled once for both.
    so_far = F.greatest("_before_in_bucket", "event_time")
    buckets = rows.groupBy("_bucket").agg(F.max(so_far).alias("_bucket_max"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = buckets.select("_bucket", F.max("_bucket_max").over(earlier).alias("_before_bucket"))
    rows = rows.filter(F.col("timestamp").isNotNull()).join(prefix, "_bucket")
    prior = F.greatest("_before_in_bucket", "_before_bucket")
    behind = (F.unix_micros(prior) - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return rows.withColumn(
        "behind_sec", F.when(prior.isNull(), F.lit(0.0)).otherwise(F.greatest(behind, F.lit(0.0)))
    )


def lateness_profile(behind: DataFrame) -> DataFrame:
    """Records per lateness bucket and their share."""
    value = F.col("behind_sec")
    label = F.lit(">3600")
    for name, bound in reversed(LATENESS_BUCKETS):
        label = F.when(value <= bound, F.lit(name)).otherwise(label)
    counts = behind.groupBy(label.alias("bucket")).agg(F.count(F.lit(1)).alias("records"))
    return counts.withColumn(
        "share", F.col("records") / F.sum("records").over(Window.partitionBy())
    )


STALE_SEC = 600


def producer_skew(lake: DataFrame, stale_sec: int = STALE_SEC) -> DataFrame:
    """Per producer, how far send times lead quote times: rows, rows sent
    before their quote time (clock skew), rows sent more than ``stale_sec``
    after it (stale quotes), and the smallest, mean and largest lead in
    seconds. Plain aggregates, combined map-side, so one busy producer is
    spread over all tasks."""
    rows = lake.filter(
        F.col("producer_id").isNotNull()
        & F.col("event_time").isNotNull()
        & F.col("producer_time").isNotNull()
    )
    lead = (F.unix_micros("producer_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return rows.withColumn("_lead", lead).groupBy("producer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_lead") < 0, 1)).alias("ahead"),
        F.count(F.when(F.col("_lead") > stale_sec, 1)).alias("stale"),
        F.min("_lead").alias("min_lead_sec"),
        F.avg("_lead").alias("avg_lead_sec"),
        F.max("_lead").alias("max_lead_sec"),
    )


def symbol_variants(lake: DataFrame) -> DataFrame:
    """Per asset id, how many distinct symbol texts it was quoted with, and
    how many remain once outer blanks are removed and case is folded; more
    texts than cleaned forms means formatting noise, more cleaned forms than
    one a real conflict."""
    rows = lake.filter(F.col("id").isNotNull() & F.col("symbol").isNotNull())
    cleaned = F.lower(F.regexp_replace("symbol", r"^\s+|\s+$", ""))
    return rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("symbol").alias("symbols"),
        F.count_distinct(cleaned).alias("cleaned_symbols"),
    )


def merge_plan(bronze: DataFrame, updates: DataFrame) -> DataFrame:
    """Per date partition, what an upsert of ``updates`` into ``bronze`` on
    ``event_id`` would do: bronze rows there, rows replaced, updates dated
    there, updates inserted, and whether the partition is rewritten (it
    holds a replaced row or receives an update). A null date is its own
    partition. Only one row per partition meets in the final join."""
    keyed_bronze = bronze.filter(F.col("event_id").isNotNull())
    ids = updates.select("event_id")
    per_bronze = bronze.groupBy("event_date").agg(F.count(F.lit(1)).alias("bronze_rows"))
    replaced = keyed_bronze.join(ids, "event_id", "left_semi").groupBy("event_date").agg(
        F.count(F.lit(1)).alias("replaced_rows"))
    per_update = updates.groupBy("event_date").agg(F.count(F.lit(1)).alias("update_rows"))
    inserted = updates.join(keyed_bronze.select("event_id"), "event_id", "left_anti").groupBy(
        "event_date").agg(F.count(F.lit(1)).alias("inserted_rows"))
    dates = (per_bronze.select("event_date").unionByName(per_update.select("event_date"))
             .distinct())

    def attach(left: DataFrame, right: DataFrame) -> DataFrame:
        other = right.withColumnRenamed("event_date", "_d")
        return left.join(other, F.col("event_date").eqNullSafe(F.col("_d")), "left").drop("_d")

    plan = attach(attach(attach(attach(dates, per_bronze), replaced), per_update), inserted)
    counts = ["bronze_rows", "replaced_rows", "update_rows", "inserted_rows"]
    plan = plan.fillna(0, subset=counts)
    return plan.withColumn(
        "rewritten", (F.col("replaced_rows") > 0) | (F.col("update_rows") > 0)
    ).select("event_date", *counts, "rewritten")


# Spacing buckets of consecutive quotes of one asset, as (label, upper bound in seconds).
SPACING_BUCKETS = (("<=1s", 1.0), ("<=10s", 10.0), ("<=60s", 60.0), ("<=600s", 600.0))
SPACING_BLOCK_SEC = 3600


def consecutive_pairs(df: DataFrame, group: str, time_col: str,
                      block_sec: int = SPACING_BLOCK_SEC) -> DataFrame:
    """Every pair of consecutive times within each group, as ``(group, _t,
    _next)`` in microseconds; times must be distinct within a group.

    As for offset gaps, a group is never windowed whole: pairs inside a time
    block come from a window over the block, pairs across blocks from one
    (first, last) row per block.
    """
    rows = df.select(group, F.unix_micros(time_col).alias("_t")).withColumn(
        "_block", F.floor(F.col("_t") / F.lit(block_sec * 1_000_000))
    ).repartition(group, "_block")
    within = Window.partitionBy(group, "_block").orderBy("_t")
    windowed = rows.withColumn("_next", F.lead("_t").over(within))
    inner = windowed.filter(F.col("_next").isNotNull()).select(group, "_t", "_next")
    blocks = windowed.groupBy(group, "_block").agg(F.min("_t").alias("_lo"), F.max("_t").alias("_hi"))
    across = blocks.withColumn(
        "_next", F.lead("_lo").over(Window.partitionBy(group).orderBy("_block"))
    ).filter(F.col("_next").isNotNull()).select(group, F.col("_hi").alias("_t"), "_next")
    return inner.unionByName(across)


def long_gaps(quotes: DataFrame, multiple: int = 5) -> DataFrame:
    """Gaps between an asset's consecutive quotes that exceed ``multiple`` times
    its median spacing: both quotes around the gap, its length and the median."""
    pairs = consecutive_pairs(quotes, "id", "event_time").withColumn("_gap", F.col("_next") - F.col("_t"))
    # Equal spacings are counted first, so a busy asset's rows are combined before they meet.
    usual = pairs.groupBy("id", "_gap").agg(F.count(F.lit(1)).alias("_n")).groupBy("id").agg(
        F.percentile("_gap", 0.5, F.col("_n")).alias("_median")
    )
    return pairs.join(usual, "id").filter(F.col("_gap") > F.col("_median") * multiple).select(
        "id", F.timestamp_micros("_t").alias("gap_start"), F.timestamp_micros("_next").alias("gap_end"),
        (F.col("_gap") / F.lit(1_000_000.0)).alias("gap_sec"),
        (F.col("_median") / F.lit(1_000_000.0)).alias("median_sec"),
    )


def spacing_profile(quotes: DataFrame) -> DataFrame:
    """Per asset, how many gaps between consecutive quotes fall in each
    spacing bucket; a stalled feed shows as long gaps."""
    pairs = consecutive_pairs(quotes, "id", "event_time")
    gap = (F.col("_next") - F.col("_t")) / F.lit(1_000_000.0)
    label = F.lit(">600s")
    for name, bound in reversed(SPACING_BUCKETS):
        label = F.when(gap <= bound, F.lit(name)).otherwise(label)
    return pairs.groupBy("id", label.alias("bucket")).agg(F.count(F.lit(1)).alias("gaps"))
