"""Stored tables as Parquet datasets, with keyed writes.

A dataset is a folder of Parquet files, optionally partitioned. Writes here
assume a single writer at a time: an insert is an anti-join and an append,
and an upsert rewrites the touched partitions from a staged copy. Concurrent
writers need a table format or a database that enforces keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import keyed
from tidemark.session import fresh_folder
from tidemark.sources.writers import append_partitioned, replace_dataset


def _filesystem(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _filesystem(spark, path)
    return fs.exists(hadoop_path)


def remove_staged(spark: SparkSession, folders: list[str]) -> None:
    """Delete stage folders this process created for a write that is done."""
    for folder in folders:
        fs, hadoop_path = _filesystem(spark, folder)
        fs.delete(hadoop_path, True)
    folders.clear()


@dataclass(frozen=True)
class Dataset:
    """One stored table: its path, schema, key and partition column."""

    spark: SparkSession
    path: str
    schema: T.StructType
    keys: Sequence[str] = ()
    partition_by: str | None = None

    def exists(self) -> bool:
        return _exists(self.spark, self.path)

    def ensure(self) -> "Dataset":
        """Create the dataset, empty and typed, unless it exists."""
        if not self.exists():
            empty = self.spark.createDataFrame([], self.schema)
            replace_dataset(empty, self.path, self.partition_by)
        return self

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        append_partitioned(rows.select(*[f.name for f in self.schema.fields]), self.path, self.partition_by)

    def insert_if_absent(self, incoming: DataFrame, bounds: Sequence[str] = ()) -> int:
        """Append the incoming rows whose key is not stored yet and return
        how many there were. ``bounds`` names key columns (times) whose
        incoming range limits which stored rows are compared, so that a long
        history is not scanned whole for every batch."""
        stored = keyed.within_times(self.read(), incoming, bounds) if bounds else self.read()
        staging: list[str] = []
        staged = self._stage(keyed.new_keys(stored, incoming, self.keys), staging)
        self.append(staged)
        added = staged.count()
        remove_staged(self.spark, staging)
        return added

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole content, keeping the table's schema."""
        staging: list[str] = []
        replace_dataset(self._stage(rows, staging), self.path, self.partition_by)
        remove_staged(self.spark, staging)

    def merge(self, updates: DataFrame) -> None:
        """Upsert on the key, rewriting only the partitions that hold a
        matched row or receive an insert."""
        part = self.partition_by
        stored = self.read()
        updates = updates.select(*[f.name for f in self.schema.fields])
        if part is None:
            self.replace(keyed.merge_upsert(stored, updates, self.keys))
            return
        staging: list[str] = []
        updates = self._stage(updates, staging)
        keyed_rows = stored.filter(keyed.has_keys(self.keys))
        hit = keyed_rows.join(updates.select(*self.keys), list(self.keys), "left_semi").select(part)
        # One value per touched partition (a date), so the list is small; as
        # a literal filter it prunes the partitions that are read back.
        touched = [r[0] for r in hit.unionByName(updates.select(part)).distinct().collect()]
        wanted = F.col(part).isin([t for t in touched if t is not None])
        if None in touched:
            wanted = wanted | F.col(part).isNull()
        affected = stored.filter(wanted)
        merged = self._stage(keyed.merge_upsert(affected, updates, self.keys), staging)
        # A dynamic overwrite leaves partitions alone that receive no rows, so
        # those whose every row moved to another partition are emptied first.
        # Their rows are all in ``updates``: repeating a broken-off merge restores them.
        filled = {r[0] for r in merged.select(part).distinct().collect()}
        for value in set(touched) - filled:
            folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
            merged.drop(part).limit(0).write.mode("overwrite").parquet(f"{self.path}/{part}={folder}")
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(part).parquet(self.path))
        remove_staged(self.spark, staging)

    def _stage(self, rows: DataFrame, staging: list[str]) -> DataFrame:
        """Materialise rows in a fresh folder, so that a write never reads
        the files it replaces and a retried task recomputes nothing; the
        folder is recorded in ``staging`` for removal once the write is done."""
        folder = fresh_folder(self.spark, "stage")
        staging.append(folder)
        rows.write.parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)
