"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SESSION_SETTINGS = {
    # Every clock in the data is UTC; dates, hours and minutes are UTC buckets.
    "spark.sql.session.timeZone": "UTC",
    # A JSON key repeated inside one object keeps its last occurrence.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators rely on and return the session."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder; a
    cluster session must name a shared folder itself.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the working root for one run of one job."""
    return f"{work_root(spark)}/tidemark/{name}-{uuid.uuid4().hex}"


def stage_table(df, name: str):
    """Write ``df`` once as Parquet below the working root and return it read
    back. Later plans that read it several times (as the sliced indicator
    windows do) then scan files instead of recomputing the scans, shuffles
    and windows behind it, and an executor lost afterwards costs no
    recomputation."""
    spark = df.sparkSession
    folder = fresh_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
