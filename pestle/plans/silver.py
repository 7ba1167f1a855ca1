"""Registry of the silver tables and column lookups across their snowflake schema."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pestle.functions.dates import DayFilter
from pestle.functions.unknown import get_unknown_member_value
from pestle.operators.joins import SMALL_INPUT_FRACTION, Lookup, look_up
from pestle.operators.ordering import with_row_number
from pestle.plans import entities, value_lists
from pestle.plans.calendar import CALENDAR_TABLE, calendar
from pestle.plans.dictionaries import STATIC_DIMENSIONS, SOURCE_SYSTEM
from pestle.plans.facts import FACTS
from pestle.plans.model import Dimension, Fact, ForeignKey, SilverTable
from pestle.plans.static import DEFAULT_STATIC_CONTENT, StaticContent
from pestle.runtime import estimate_size_bytes, fits_size_limit
from pestle.sources.readers import Source
from pestle.sources.schemas import SOURCE_TABLES

DIMENSIONS = (
    value_lists.DIM_ACTIVITY_TYPE,
    value_lists.DIM_AE_OUTCOME,
    value_lists.DIM_AE_SERIOUSNESS,
    value_lists.DIM_CHAIN,
    value_lists.DIM_CITY,
    value_lists.DIM_FACILITY,
    value_lists.DIM_MANUFACTURER,
    value_lists.DIM_REGION,
    value_lists.DIM_REPORT_SOURCE,
    value_lists.DIM_SPECIALTY,
    value_lists.DIM_TERRITORY,
    entities.DIM_CLIENT_ACCOUNT,
    entities.DIM_DOCTOR,
    entities.DIM_EMPLOYEE,
    entities.DIM_LEGAL_ENTITY,
    entities.DIM_PRODUCT,
    entities.DIM_WAREHOUSE,
    entities.REF_CLIENT_ACCOUNT,
    entities.REF_DOCTOR,
    entities.REF_EMPLOYEE,
    entities.REF_MOVEMENT_TYPE,
    entities.REF_PRODUCT,
    entities.REF_WAREHOUSE,
)
SILVER_TABLES: dict[str, Dimension | Fact] = {
    table.name: table
    for table in sorted(DIMENSIONS + FACTS, key=lambda table: table.level)
}
STATIC_TABLES = (CALENDAR_TABLE, *[dimension.name for dimension in STATIC_DIMENSIONS])


def _inputs(table: Dimension | Fact) -> list[str]:
    """Return the source, silver and static tables that a table is built from."""
    static_tables = [dimension.name for dimension in table.codes.values()]
    if isinstance(table, Fact):
        static_tables += [CALENDAR_TABLE, SOURCE_SYSTEM.name]
    elif table.name.startswith("ref_"):
        static_tables.append(SOURCE_SYSTEM.name)
    return [*table.sources, *[parent.name for parent in table.parents], *static_tables]


def get_downstream_tables(root: str) -> list[str]:
    """Return the silver tables to reload, in load order, when a source, silver or static table changes."""
    if root not in (*SOURCE_TABLES, *SILVER_TABLES, *STATIC_TABLES):
        raise ValueError(f"{root!r} is neither a source table nor a silver table")
    stale_tables = {root}
    for table in SILVER_TABLES.values():
        if stale_tables.intersection(_inputs(table)):
            stale_tables.add(table.name)
    return [name for name in SILVER_TABLES if name in stale_tables]


def get_path_root_columns(
    table: SilverTable, df: DataFrame, paths: Iterable[str]
) -> list[str]:
    """Return the columns of ``df`` that the paths start from. An aggregate must retain them to resolve the paths."""
    columns: list[str] = []
    for path in paths:
        root = path.partition(".")[0]
        if path in df.columns:
            columns.append(path)
        elif f"{root}_key" in df.columns:
            columns.append(f"{root}_key")
        else:
            columns.extend(_split_path(table, path)[0].columns)
    return list(dict.fromkeys(columns))


def _split_path(table: SilverTable, path: str) -> tuple[ForeignKey, str]:
    """Split a path into its first foreign key and the remaining path, relative to that key's target."""
    root, _, subpath = path.partition(".")
    for fk in table.links:
        if path == fk.key:
            return fk, (fk.target or table).key
        if subpath and root == fk.name:
            return fk, subpath
    raise ValueError(f"{table.name} has no column or link for {path!r}")


def _last_dimension_on_path(table: Dimension, path: str) -> Dimension:
    """Return the last dimension that a path traverses."""
    root, _, subpath = path.partition(".")
    if not subpath or root in table.codes:
        return table
    return _last_dimension_on_path(_split_path(table, path)[0].target or table, subpath)


def _resolve_lookup_target(
    fk: ForeignKey, target: Dimension, paths: Mapping[str, str]
) -> tuple[Dimension, Mapping[str, str]]:
    """Return the table to join a foreign key's source columns to, and the paths relative to that table."""
    if fk.via:
        (next_fk,) = fk.via.links
        return fk.via, {
            name: next_fk.key if path == target.key else f"{next_fk.name}.{path}"
            for name, path in paths.items()
        }
    for next_fk in target.links:
        # A key map that merges no ids is a pass-through, so its join can be skipped if all paths continue past it.
        all_paths_use_fk = all(
            path == next_fk.key or path.startswith(f"{next_fk.name}.")
            for path in paths.values()
        )
        if all_paths_use_fk and next_fk.columns == target.natural_key:
            return next_fk.target, {
                name: _split_path(target, path)[1] for name, path in paths.items()
            }
    return target, paths


class Silver(ABC):
    """Read access to the current state of the silver tables.

    Columns are addressed by dotted paths along foreign keys. From the sales fact, 'customer_ref.account.region.name'
    resolves through the key map and the golden account record to the region name. Unmatched foreign keys fall back
    to the unknown member. Only the foreign keys that the paths use are joined.
    """

    static_content: StaticContent = DEFAULT_STATIC_CONTENT
    # Fraction of the session's broadcast threshold that a dimension may use.
    broadcast_share: float = 1

    @abstractmethod
    def rows(self, table: SilverTable) -> DataFrame:
        """Return the table's current rows, excluding the unknown member."""

    @abstractmethod
    def calendar(self) -> DataFrame:
        """Return the calendar dimension."""

    def rows_around(self, fact: Fact, day_filter: DayFilter) -> DataFrame:
        """Return the fact rows matching ``day_filter``, plus any other rows stored alongside them."""
        return self.rows(fact)

    def row_identity(self, table: SilverTable) -> Sequence[str]:
        """Return the cheapest set of columns that uniquely identifies a row of the table."""
        return table.grain

    def select(self, table: SilverTable, /, *columns: str, **paths: str) -> DataFrame:
        """Select ``columns`` from a table's current rows, followed by ``paths`` aliased to their keyword names."""
        projection = {name: name for name in columns} | paths
        return self.follow(
            self.rows(table), table, projection, self.row_identity(table)
        ).select(*projection)

    def follow(
        self,
        df: DataFrame,
        table: SilverTable,
        paths: Mapping[str, str],
        spread_by: Sequence[str] = (),
        aggregated: bool = False,
    ) -> DataFrame:
        """Enrich a table's rows, or an aggregate of them, with the values at ``paths``.

        Each chain of dimensions is flattened first, so ``df`` is joined once per foreign key regardless of path
        length. ``spread_by`` and ``aggregated`` are passed to :func:`look_up`.
        """
        exprs: dict[str, Column] = {}
        paths_by_fk: dict[ForeignKey, dict[str, str]] = {}
        for name, path in paths.items():
            root = path.partition(".")[0]
            if name == path and path in df.columns:
                continue
            if path in df.columns or root in table.codes:
                exprs[name] = self._local_value(table, path, col)
                continue
            fk, subpath = _split_path(table, path)
            exprs[name] = self._described_value(df, fk, subpath)
            if exprs[name] is None:
                paths_by_fk.setdefault(fk, {})[f"_found_{name}"] = subpath
                exprs[name] = col(f"_found_{name}")
        lookups = [
            self._lookup(df, table, fk, fk_paths)
            for fk, fk_paths in paths_by_fk.items()
        ]
        joined_df = look_up(df, lookups, spread_by, aggregated)
        temp_columns = [name for fk_paths in paths_by_fk.values() for name in fk_paths]
        return joined_df.withColumns(exprs).drop(*temp_columns) if exprs else df

    def _local_value(
        self,
        table: SilverTable,
        path: str,
        resolve_column: Callable[[str], Column | None],
    ) -> Column | None:
        """Resolve a path that needs no join: a column of the table or an attribute of a static dimension."""
        root, _, subpath = path.partition(".")
        if subpath and root in table.codes:
            return self.static_content.dictionary(table.codes[root]).attribute(
                subpath, resolve_column(f"{root}_key")
            )
        return resolve_column(path)

    def _described_value(
        self, df: DataFrame, fk: ForeignKey, path: str
    ) -> Column | None:
        """Derive an attribute of the foreign key's target from the columns of ``df``; return None if it needs a join."""
        target = fk.target
        if (
            fk.key in df.columns
            or fk.may_dangle
            or target is None
            or target.describe is None
        ):
            return None
        return self._local_value(
            target, path, target.describe(*target.identify(*map(col, fk.columns))).get
        )

    def _lookup(
        self,
        df: DataFrame,
        table: SilverTable,
        fk: ForeignKey,
        paths: Mapping[str, str],
    ) -> Lookup:
        """Build a lookup that joins on the surrogate key if ``df`` has it, otherwise on the target's natural key."""
        target = fk.target or table
        if fk.key in df.columns:
            join_keys = {target.key: col(fk.key)}
        else:
            target, paths = _resolve_lookup_target(fk, target, paths)
            join_keys = dict(
                zip(
                    target.natural_key,
                    target.identify(*map(col, fk.columns)),
                    strict=True,
                )
            )
        lookup_df = self.select(target, *join_keys, **paths)
        defaults = {
            name: get_unknown_member_value(
                path.rpartition(".")[2],
                lookup_df.schema[name].dataType,
                _last_dimension_on_path(target, path).unknown,
            )
            for name, path in paths.items()
        }
        lookup = Lookup(
            lookup_df, join_keys, defaults, broadcast_share=self.broadcast_share
        )
        if self.broadcast_share == 1 or lookup.fits_broadcast(SMALL_INPUT_FRACTION):
            return lookup
        if fits_size_limit(df, estimate_size_bytes(self.rows(target))):
            return replace(lookup, broadcast_share=SMALL_INPUT_FRACTION)
        # Surrogate keys are joined onto full-width fact rows, so avoiding a shuffle justifies the full threshold.
        assigns_fact_keys = isinstance(table, Fact) and fk.key not in df.columns
        return replace(lookup, broadcast_share=1) if assigns_fact_keys else lookup


class OnDemandSilver(Silver):
    """Silver tables computed from a source without being materialized. Matches an initial load run on ``today``."""

    def __init__(self, source: Source, today: date):
        self.source = source
        self.today = today
        self._rows: dict[str, DataFrame] = {}

    def rows(self, table: SilverTable) -> DataFrame:
        if table.name not in self._rows:
            if isinstance(table, Fact):
                self._rows[table.name] = table.build(
                    self.source.read(table.source.name), self.today
                )
            else:
                self._rows[table.name] = table.members(self.source)
        return self._rows[table.name]

    def calendar(self) -> DataFrame:
        return calendar(self.source.spark, self.today)

    def select(self, table: SilverTable, /, *columns: str, **paths: str) -> DataFrame:
        """Select columns and paths, generating a dimension's durable key only when it is requested."""
        projection = {name: name for name in columns} | paths
        key_aliases = [
            name
            for name, path in projection.items()
            if isinstance(table, Dimension) and path == table.key
        ]
        if not key_aliases:
            return super().select(table, **projection)
        sort_columns = {f"_order_{name}": name for name in table.natural_key}
        members_df = super().select(
            table,
            **sort_columns,
            **{
                name: path
                for name, path in projection.items()
                if name not in key_aliases
            },
        )
        keyed_df = with_row_number(members_df, list(sort_columns), "_key")
        return keyed_df.select(
            *[
                col("_key").alias(name) if name in key_aliases else name
                for name in projection
            ]
        )
