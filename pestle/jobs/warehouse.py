"""Warehouse storage layout: table locations and read access for each layer."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pestle.functions.dates import DayFilter, period_matches_day_filter
from pestle.functions.unknown import UNKNOWN_KEY
from pestle.jobs.control import LoadLog, Watermarks
from pestle.plans.calendar import CALENDAR_TABLE
from pestle.plans.dictionaries import StaticDimension
from pestle.plans.facts import FACTS
from pestle.plans.gold import GOLD_LEVELS, Gold
from pestle.plans.marts import ALL_MARTS, MARTS, MEMBER_SETS, MemberSets
from pestle.plans.model import Fact, SilverTable
from pestle.plans.silver import DIMENSIONS, STATIC_TABLES, Silver
from pestle.plans.static import StaticContent
from pestle.sources.deliveries import MicroBatchStore
from pestle.sources.dimension_table import DimensionTable
from pestle.sources.fact_table import FactTable
from pestle.sources.readers import Source
from pestle.sources.schemas import MASTER_TABLES, SOURCE_TABLES, TRANSACTION_TABLES
from pestle.sources.table import PartitionedTable, Table
from pestle.sources.transaction_copy import BronzeTransactionTable

BY_DAY, BY_MONTH = "date_key", "month_key"


class BronzeLayer(Source):
    """Snapshots of the source tables with audit columns. The ``Source`` interface exposes only the source columns."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = {
            spec.name: Table(spark, f"{root}/{spec.name}") for spec in MASTER_TABLES
        } | {
            spec.name: BronzeTransactionTable(
                spark, f"{root}/{spec.name}", spec.business_id
            )
            for spec in TRANSACTION_TABLES
        }
        self.deliveries = {
            name: MicroBatchStore(spark, f"{root}/{name}_deliveries", spec)
            for name, spec in SOURCE_TABLES.items()
        }

    def read(self, table: str) -> DataFrame:
        if not self.tables[table].exists():
            raise FileNotFoundError(f"bronze has no copy of {table}")
        return self.tables[table].read(SOURCE_TABLES[table].schema)

    def rows_around(self, table: str, updated_after: datetime) -> DataFrame:
        return self.tables[table].read(SOURCE_TABLES[table].schema, updated_after)


class StaticTableStore(StaticContent):
    """Reads the stored lookup tables and calendar, falling back to their declared contents until they are seeded."""

    def __init__(self, tables: Mapping[str, Table]):
        self._tables = tables
        self._fetched: dict[str, tuple[set[str], list[Row]]] = {}

    def dictionary(self, definition: StaticDimension) -> StaticDimension:
        stored_rows = self._fetch(
            definition.name, lambda df: df.select(definition.key, *definition.types)
        )
        entries = tuple(
            tuple(entry) for key, *entry in sorted(stored_rows) if key != UNKNOWN_KEY
        )
        return replace(definition, entries=entries) if stored_rows else definition

    def first_day(self) -> date:
        date_range = self.calendar_span()
        return date_range[0] if date_range else super().first_day()

    def calendar_span(self) -> tuple[date, date] | None:
        """Return the first and last date of the stored calendar, or None if it doesn't exist."""

        def get_date_range(calendar_df: DataFrame) -> DataFrame:
            return calendar_df.where(col("date_key") != UNKNOWN_KEY).agg(
                F.min("calendar_date"), F.max("calendar_date")
            )

        return next(map(tuple, self._fetch(CALENDAR_TABLE, get_date_range)), None)

    def _fetch(self, name: str, query: Callable[[DataFrame], DataFrame]) -> list[Row]:
        """Collect a query's result, cached until the table's files change, so a running stream sees additions cheaply."""
        table = self._tables[name]
        files = table.file_names()
        if name not in self._fetched or self._fetched[name][0] != files:
            self._fetched[name] = files, query(table.read()).collect() if files else []
        return self._fetched[name][1]


class SilverLayer(Silver):
    """Dimensions with their history, facts partitioned by day or by month, and the static tables."""

    # Decoded dimensions are several times their size on disk, and a single load joins each one dozens of times.
    broadcast_share = 1 / 8

    def __init__(self, spark: SparkSession, root: str, fact_partition: str):
        self.dimensions = {
            table.name: DimensionTable(
                spark,
                f"{root}/{table.name}",
                table.key,
                table.natural_key,
                table.keep_history,
                table.unknown,
            )
            for table in DIMENSIONS
        }
        self.facts = {
            fact.name: FactTable(
                spark, f"{root}/{fact.name}", fact_partition, fact.source.business_id
            )
            for fact in FACTS
        }
        self.static = {name: Table(spark, f"{root}/{name}") for name in STATIC_TABLES}
        self.static_content = StaticTableStore(self.static)

    def rows(self, table: SilverTable) -> DataFrame:
        if isinstance(table, Fact):
            return self.facts[table.name].read()
        return (
            self.dimensions[table.name].current().where(col(table.key) != UNKNOWN_KEY)
        )

    def rows_around(self, fact: Fact, day_filter: DayFilter) -> DataFrame:
        return self.rows(fact).where(
            period_matches_day_filter(self.facts[fact.name].partition, day_filter)
        )

    def calendar(self) -> DataFrame:
        return self.static[CALENDAR_TABLE].read()

    def row_identity(self, table: SilverTable) -> Sequence[str]:
        return ["row_key"]


class GoldLayer(Gold):
    """The reporting tables as of the last gold load. Marts and member sets are partitioned by month.

    ``earlier`` holds a snapshot of each mart from before the last load that requested one. ``stock_flows`` is created
    by a stream and kept in sync with the movement fact from then on. The quality gate writes the ``checked`` copies
    of marts and each fact's ``quarantine`` table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.marts = {
            name: PartitionedTable(spark, f"{root}/{name}", BY_MONTH)
            for name in ALL_MARTS | MEMBER_SETS
        }
        self.tables = {
            name: Table(spark, f"{root}/{name}") for name in GOLD_LEVELS
        } | self.marts
        self.earlier = {
            name: Table(spark, f"{root}/{name}_earlier") for name in ALL_MARTS
        }
        self.stock_flows = PartitionedTable(spark, f"{root}/live_stock_flows", BY_MONTH)
        self.checked = {
            name: PartitionedTable(spark, f"{root}/checked_{name}", BY_MONTH)
            for name in MARTS
        }
        self.quarantine = {
            fact.name: Table(spark, f"{root}/quarantine_{fact.name}") for fact in FACTS
        }

    def table(self, name: str) -> DataFrame:
        return self.tables[name].read()

    def keeps(self, member_sets: MemberSets) -> bool:
        return self.marts[member_sets.name].exists()

    def rows_around(self, name: str, day_filter: DayFilter) -> DataFrame:
        return self.table(name).where(
            period_matches_day_filter(self.marts[name].partition, day_filter)
        )


class Warehouse:
    """All layers and control tables under one root directory. The constructor does no I/O; the jobs do the writing.

    New facts are partitioned ``BY_DAY`` by default, so corrections rewrite little data. ``BY_MONTH`` is faster when
    daily partitions would produce small files. Existing facts keep their partitioning.
    """

    def __init__(self, spark: SparkSession, root: str, fact_partition: str = BY_DAY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = BronzeLayer(spark, f"{self.root}/bronze")
        self.silver = SilverLayer(spark, f"{self.root}/silver", fact_partition)
        self.gold = GoldLayer(spark, f"{self.root}/gold")
        self.log = LoadLog(spark, f"{self.root}/control/load_log")
        self.watermarks = Watermarks(spark, f"{self.root}/control/watermarks")

    def create_views(self) -> list[str]:
        """Register temp views for all stored silver and gold tables, the load log and the watermarks; return their names."""
        tables = (
            self.silver.static
            | self.silver.dimensions
            | self.silver.facts
            | self.gold.tables
        )
        for table in (
            self.gold.stock_flows,
            *self.gold.checked.values(),
            *self.gold.quarantine.values(),
        ):
            tables[posixpath.basename(table.path)] = table
        views = {name: table.read() for name, table in tables.items() if table.exists()}
        views |= {"load_log": self.log.read(), "watermarks": self.watermarks.read()}
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return list(views)
