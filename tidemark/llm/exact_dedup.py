"""Exact deduplication of texts by a stream with keyed state on disk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import documents
from tidemark.session import fresh_folder

#: State lives in RocksDB on the executors' disks, within a fixed share of
#: memory, and is backed up to the checkpoint folder after every batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Else each state partition sets megabytes of disk aside, however small it is.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """``text`` without its ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "")


def file_row() -> Column:
    """Where a row of a Parquet table is stored: its file and place there."""
    return F.concat_ws("#", "_metadata.file_path", "_metadata.row_index")


def arrivals(docs: DataFrame, locator: Column) -> DataFrame:
    """What the stream needs of each document: its id, text digest, length and
    the place its text can be read from again."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.sha2(normalised(F.col("text")), 256).alias("digest"),
        F.coalesce(F.char_length("text"), F.lit(0)).alias("points"),
        locator.alias("locator"),
    )


def seen_texts(records: DataFrame) -> DataFrame:
    """Per digest of a stream of arrivals, the number of documents so far and
    the one to keep: the longest as written, then the smallest id.

    On a stream this is keyed state without expiry: a digest, its count, and
    the kept document's id and locator, never the text itself.
    """
    best = F.max(F.struct("points", (-F.col("doc_id")).alias("order"), "doc_id", "locator"))
    return records.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))


def run_stream(spark: SparkSession, arrived: str, folder: str) -> DataFrame:
    """Bring the state up to date with the ``arrived`` records and return the
    state of every digest. Run again on the same folders, it reads only records
    that are new since."""
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        records = spark.readStream.schema(spark.read.parquet(arrived).schema).parquet(arrived)
        (
            seen_texts(records).writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/checkpoint")
            .foreachBatch(lambda batch, at: batch.write.mode("overwrite").parquet(f"{folder}/seen/batch={at}"))
            .trigger(availableNow=True).start().awaitTermination()
        )
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)
    latest = F.max_by(F.struct("group_size", "best"), "group_size").alias("state")
    return spark.read.parquet(f"{folder}/seen").groupBy("digest").agg(latest).select("digest", "state.*")


def check_bytes(docs: DataFrame, locator: Column, hits: DataFrame) -> None:
    """Compare the full texts of ``hits`` (``locator``, ``digest``) and fail if
    two texts share a digest. Copies are folded before they are shuffled."""
    located = docs.select(locator.alias("locator"), normalised(F.col("text")).alias("text"))
    texts = located.join(hits, "locator").groupBy("digest", "text").agg(F.count(F.lit(1)).alias("copies"))
    mixed = texts.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").limit(1).collect()
    if mixed:
        raise ValueError(f"different texts share the digest {mixed[0]['digest']}")


def deduplicate(docs: DataFrame, locator: Column | None = None) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``), the document that
    stands for its text: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and the kept text's ``keep_locator``.

    Texts are equal when they differ in ASCII white space alone; null is an
    empty text. ``locator`` says where a row's text can be read again, by
    default its id. Rows that repeat an id are copies that all count; those of
    the kept id are all marked kept. An empty table gives no rows.
    """
    spark = docs.sparkSession
    locator = F.col("doc_id").cast("string") if locator is None else locator
    folder = fresh_folder(spark, "exact-dedup")
    arrivals(docs, locator).write.parquet(f"{folder}/arrived")
    seen = run_stream(spark, f"{folder}/arrived", folder)
    records = spark.read.parquet(f"{folder}/arrived")
    check_bytes(docs, locator, records.join(seen.where("group_size > 1"), "digest").select("locator", "digest"))
    keep_id = F.col("best.doc_id")
    return records.join(seen, "digest").select(
        "doc_id", keep_id.alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.col("digest").alias("text_sha256"), F.col("best.locator").alias("keep_locator"),
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of all with the same text."""
    return deduplicate(documents(spark, root), file_row())
