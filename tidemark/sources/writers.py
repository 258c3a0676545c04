"""Writing tables: partitioned Parquet appends and replacements, relational
appends and truncating overwrites, and table creation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Parquet timestamps as INT64 microseconds, so that row-group statistics on
# time columns let scans skip data (the INT96 default carries none).
PARQUET_OPTIONS = {"compression": "zstd"}


def _timestamps_as_micros(spark: SparkSession) -> None:
    if spark.conf.get("spark.sql.parquet.outputTimestampType", None) != "TIMESTAMP_MICROS":
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def append_partitioned(df: DataFrame, path: str, partition_by: str | Sequence[str] | None = None) -> None:
    """Append to a Parquet dataset, partitioned when asked; files are sorted
    by the partition columns so that each task writes one file per partition."""
    _timestamps_as_micros(df.sparkSession)
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    writer = (df.sortWithinPartitions(*cols) if cols else df).write.mode("append").options(**PARQUET_OPTIONS)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def replace_dataset(df: DataFrame, path: str, partition_by: str | Sequence[str] | None = None) -> None:
    """Write ``df`` as the whole content of ``path``. ``df`` must not be read
    from ``path`` itself; materialise it elsewhere first."""
    _timestamps_as_micros(df.sparkSession)
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    writer = df.write.mode("overwrite").options(**PARQUET_OPTIONS)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def write_compacted(df: DataFrame, path: str, partition_by: str, order_by: Sequence[str], files: int) -> None:
    """Write ``df`` to the new dataset ``path`` in about ``files`` files, and at
    most one more per partition. Rows are dealt out by ranges of partition and
    order, so a large partition gets several files of like size, small ones one
    each, and every file covers a short stretch that scans can skip. Rows equal
    in ``order_by`` stay in one file, so it should tell all rows apart."""
    _timestamps_as_micros(df.sparkSession)
    order = [partition_by, *order_by]
    rows = df.repartitionByRange(files, *order).sortWithinPartitions(*order)
    rows.write.mode("error").options(**PARQUET_OPTIONS).partitionBy(partition_by).parquet(path)


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a relational table."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def snapshot_overwrite(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace every row of a relational table, keeping the table itself (and
    so its key and types): a truncating overwrite."""
    props = dict(properties or {})
    props["truncate"] = "true"
    df.write.jdbc(url, table, mode="overwrite", properties=props)


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                 partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Create a typed, optionally partitioned catalog table over ``location``
    unless it exists."""
    if spark.catalog.tableExists(name):
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {fmt}{parts} LOCATION '{location}'"
    )
