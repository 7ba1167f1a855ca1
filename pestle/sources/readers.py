"""Readers for the operational source tables, backed by files or a relational database."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from pestle.sources.schemas import SCHEMAS, SOURCE_TABLES


class Source(ABC):
    """A set of operational tables, each read with its declared schema."""

    spark: SparkSession

    @property
    def tables_at_once(self) -> int:
        """The maximum number of tables to read concurrently."""
        return len(SOURCE_TABLES)

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read all raw rows of a table."""

    def rows_around(self, table: str, updated_after: datetime) -> DataFrame:
        """Read a transaction table's rows updated after ``updated_after``, plus any older rows stored with them."""
        return self.read(table)

    def survivors(self, table: str) -> DataFrame:
        """Read a table, deduplicated to one row per business key."""
        return SOURCE_TABLES[table].survivors(self.read(table))


@dataclass(frozen=True)
class FileSource(Source):
    """Tables at ``<folder>/<table><suffix>`` in any format Spark reads. The suffix defaults to '.<format>'."""

    spark: SparkSession
    folder: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    suffix: str | None = None

    def read(self, table: str) -> DataFrame:
        suffix = f".{self.format}" if self.suffix is None else self.suffix
        reader = (
            self.spark.read.format(self.format)
            .schema(SCHEMAS[table])
            .options(**self.options)
        )
        return reader.load(f"{self.folder}/{table}{suffix}")


@dataclass(frozen=True)
class JdbcSource(Source):
    """Tables of a database schema, each read over parallel connections partitioned by ``row_id`` range.

    ``options`` are Spark's JDBC options and must include ``url``. The database is a live system, so only a few
    tables are read concurrently.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    schema: str | None = None
    connections: int = 8
    tables_at_once: int = 4

    def read(self, table: str) -> DataFrame:
        declared_schema = StructType.fromDDL(SCHEMAS[table])
        name = f"{self.schema}.{table}" if self.schema else table
        partitioning = {}
        if "row_id" in declared_schema.names:
            low, high = self._load(
                query=f"SELECT MIN(row_id) AS low_id, MAX(row_id) AS high_id FROM {name}"
            ).first()
            if low is not None:
                partitioning = dict(
                    partitionColumn="row_id",
                    lowerBound=low,
                    upperBound=high,
                    numPartitions=self.connections,
                )
        return (
            self._load(dbtable=name, **partitioning)
            .select(*declared_schema.names)
            .to(declared_schema)
        )

    def _load(self, **options: object) -> DataFrame:
        defaults = {"preferTimestampNTZ": "true", "fetchsize": "10000"}
        return (
            self.spark.read.format("jdbc")
            .options(**{**defaults, **self.options, **options})
            .load()
        )


@dataclass(frozen=True)
class FilteredSource(Source):
    """Wraps another source with per-table filters, for example to read the rows that existed on a given day."""

    source: Source
    conditions: Mapping[str, Column]

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    @property
    def tables_at_once(self) -> int:
        return self.source.tables_at_once

    def read(self, table: str) -> DataFrame:
        df = self.source.read(table)
        return df.where(self.conditions[table]) if table in self.conditions else df
