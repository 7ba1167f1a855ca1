"""Declarative model of the silver tables. Load order and reload scope are derived from their foreign keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, isnotnull, lit, to_date, when

from pestle.functions.dates import calendar_attribute, calendar_day
from pestle.functions.unknown import UNKNOWN_KEY
from pestle.operators.dedup import deduplicate_by_key, mark_latest_version
from pestle.plans.dictionaries import StaticDimension
from pestle.plans.static import DEFAULT_STATIC_CONTENT, StaticContent
from pestle.sources.readers import Source
from pestle.sources.schemas import SourceTable


@dataclass(frozen=True, eq=False)
class ForeignKey:
    """A many-to-one relationship, stored as the column ``<name>_key``.

    ``columns`` are the source columns that identify the referenced row. A foreign key without a ``target`` is
    self-referencing. With ``via``, the columns hold a source id that is resolved to the target through that key map.
    """

    name: str
    target: Dimension | None
    columns: Sequence[str]
    via: Dimension | None = None
    may_dangle: bool = False

    @property
    def key(self) -> str:
        return f"{self.name}_key"


@dataclass(frozen=True, eq=False, kw_only=True)
class SilverTable:
    """Base class for silver tables. ``codes`` references static dimensions, whose ``<name>_key`` is computed inline."""

    name: str
    links: Sequence[ForeignKey] = ()
    codes: Mapping[str, StaticDimension] = field(default_factory=dict)

    @property
    def parents(self) -> list[Dimension]:
        """The upstream tables whose keys this table references."""
        return [fk.via or fk.target for fk in self.links if fk.target]

    @property
    def level(self) -> int:
        """The table's level in the load order. Tables at the same level do not depend on each other."""
        return 1 + max((parent.level for parent in self.parents), default=0)


@dataclass(frozen=True, eq=False, kw_only=True)
class Dimension(SilverTable):
    """A dimension or key map.

    ``build`` transforms the ``sources`` into one row per member: natural key, attributes and foreign key columns.
    It also receives the static dimensions in ``codes`` as keyword arguments.

    ``identify`` derives the natural key from the columns of a foreign key to this dimension. A dimension built from
    distinct source values can also define ``describe`` to derive a member's attributes from its natural key, which
    avoids a join unless the foreign key sets ``may_dangle``. ``unknown`` overrides values of the unknown member.
    """

    key: str
    natural_key: Sequence[str]
    sources: Sequence[str]
    build: Callable[..., DataFrame]
    identify: Callable[..., Sequence[Column]] = lambda *values: values
    describe: Callable[..., Mapping[str, Column]] | None = None
    unknown: Mapping[str, Any] = field(default_factory=dict)
    keep_history: bool = True

    @property
    def grain(self) -> Sequence[str]:
        return self.natural_key

    @property
    def parent_ids(self) -> dict[str, str]:
        """A mapping from each self-referencing key column to the parent id column it replaces."""
        return {fk.key: fk.columns[0] for fk in self.links if fk.target is None}

    def members(
        self, source: Source, static: StaticContent = DEFAULT_STATIC_CONTENT
    ) -> DataFrame:
        static_dimensions = {
            name: static.dictionary(dimension) for name, dimension in self.codes.items()
        }
        return self.build(*map(source.read, self.sources), **static_dimensions)


@dataclass(frozen=True, eq=False, kw_only=True)
class Fact(SilverTable):
    """A fact table with one row per business id of its source table, or per id and version.

    ``shape`` adds measures and flags to the deduplicated source rows. Facts retain the source ids and codes
    alongside the surrogate keys, so rows that reference an unknown member can be traced.
    """

    source: SourceTable
    shape: Callable[[DataFrame, date, StaticContent], DataFrame]

    @property
    def sources(self) -> Sequence[str]:
        return (self.source.name,)

    @property
    def grain(self) -> Sequence[str]:
        return (
            [self.source.business_id, self.source.version]
            if self.source.version
            else [self.source.business_id]
        )

    def day(
        self, today: date, static: StaticContent = DEFAULT_STATIC_CONTENT
    ) -> Column:
        """Return the business date if it falls within the calendar, otherwise null."""
        return calendar_day(self.source.business_date, today, static.first_day())

    def keyed_day(self) -> Column:
        """Return the date that a fact row's ``date_key`` represents, or null for the unknown date."""
        return when(col("date_key") != UNKNOWN_KEY, to_date(self.source.business_date))

    @property
    def survivor_flag(self) -> str:
        """The deduplication flag, which is the only column that depends on other rows with the same business id."""
        return "is_latest_version" if self.source.version else "is_src_duplicate"

    def survivors(self, df: DataFrame) -> DataFrame:
        """Deduplicate, keeping the first record of each transaction or the latest report of each case version."""
        if not self.source.version:
            return self.source.survivors(df, self.survivor_flag)
        return mark_latest_version(
            deduplicate_by_key(df, self.grain, [desc("row_id")]),
            *self.grain,
            self.survivor_flag,
        )

    def sole_survivors(self, df: DataFrame) -> DataFrame:
        """Return the same result as :meth:`survivors` without a shuffle, for rows already unique by business id."""
        flag = isnotnull(self.source.version) if self.source.version else lit(False)
        return df.withColumn(self.survivor_flag, flag)

    def shaped(
        self,
        source_rows: DataFrame,
        today: date,
        static: StaticContent = DEFAULT_STATIC_CONTENT,
    ) -> DataFrame:
        """Transform each source row into a fact row, without resolving its foreign keys."""
        fact_df = self.shape(source_rows.drop("created_at"), today, static)
        return fact_df.select(
            "*", calendar_attribute("date_key", self.day(today, static))
        )

    def build(
        self,
        source_rows: DataFrame,
        today: date,
        static: StaticContent = DEFAULT_STATIC_CONTENT,
    ) -> DataFrame:
        return self.shaped(self.survivors(source_rows), today, static)
