"""Serving tables in a relational database, through Spark's JDBC source.

``JdbcTable`` offers the operations of ``Dataset`` (ensure, read, append,
insert_if_absent, replace), so ``run_analytics`` can write to a database as
well as to Parquet. Keys are checked by anti-join, as for Parquet; a primary
key declared in the database still guards against concurrent writers. The
JDBC driver of the database must be on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.operators import keyed
from tidemark.sources.writers import jdbc_append, snapshot_overwrite


@dataclass(frozen=True)
class JdbcTable:
    spark: SparkSession
    url: str
    table: str
    schema: T.StructType
    keys: Sequence[str] = ()
    properties: dict[str, str] = field(default_factory=dict)

    def _columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def exists(self) -> bool:
        try:
            self._query(f"SELECT * FROM {self.table} WHERE 1 = 0").schema
            return True
        except Exception:
            return False

    def ensure(self) -> "JdbcTable":
        """Create the table from the declared schema unless it exists."""
        if not self.exists():
            jdbc_append(self.spark.createDataFrame([], self.schema), self.url, self.table, self.properties)
        return self

    def _query(self, sql: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, f"({sql}) AS q", properties=self.properties)

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table, properties=self.properties).select(*self._columns())

    def append(self, rows: DataFrame) -> None:
        jdbc_append(rows.select(*self._columns()), self.url, self.table, self.properties)

    def insert_if_absent(self, incoming: DataFrame, bounds: Sequence[str] = ()) -> int:
        """Append the incoming rows whose key is not stored yet; the stored
        keys are read with the incoming range of ``bounds`` pushed into the
        database's query."""
        stored = self.spark.read.jdbc(self.url, self.table, properties=self.properties).select(*self.keys)
        if bounds:
            stored = keyed.within_times(stored, incoming, bounds)
        fresh = keyed.new_keys(stored, incoming, self.keys).persist()
        try:
            added = fresh.count()
            if added:
                self.append(fresh)
        finally:
            fresh.unpersist()
        return added

    def replace(self, rows: DataFrame) -> None:
        """Replace every row, keeping the table, its types and its key."""
        snapshot_overwrite(rows.select(*self._columns()), self.url, self.table, self.properties)


@dataclass(frozen=True)
class JdbcServingStore:
    """The six serving tables in one database, named as in a ``ServingStore``
    unless ``names`` gives a table another name."""

    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    names: dict[str, str] = field(default_factory=dict)

    def _table(self, name, schema, keys) -> JdbcTable:
        return JdbcTable(self.spark, self.url, self.names.get(name, name), schema, keys, self.properties)

    @property
    def events(self) -> JdbcTable:
        return self._table("events", schemas.EVENTS, schemas.EVENTS_KEY)

    @property
    def metadata(self) -> JdbcTable:
        return self._table("event_metadata", schemas.METADATA, schemas.METADATA_KEY)

    @property
    def metrics(self) -> JdbcTable:
        return self._table("metrics", schemas.METRICS, schemas.METRICS_KEY)

    @property
    def latest(self) -> JdbcTable:
        return self._table("latest_snapshot", schemas.LATEST, schemas.LATEST_KEY)

    @property
    def gainers(self) -> JdbcTable:
        return self._table("top_gainers", schemas.RANKING, schemas.RANKING_KEY)

    @property
    def losers(self) -> JdbcTable:
        return self._table("top_losers", schemas.RANKING, schemas.RANKING_KEY)

    def tables(self) -> dict[str, JdbcTable]:
        return {"events": self.events, "event_metadata": self.metadata, "metrics": self.metrics,
                "latest_snapshot": self.latest, "top_gainers": self.gainers, "top_losers": self.losers}

    def ensure(self) -> "JdbcServingStore":
        for table in self.tables().values():
            table.ensure()
        return self
