"""Slowly changing dimensions (SCD): merge full snapshots into a dimension with durable surrogate keys.

A dimension consists of the durable key, the snapshot's columns and the ``AUDIT_COLUMNS``. A row is current while its
``end_date`` is null. Key -1 is the unknown member, which merges never modify.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from pestle.functions.dates import UNKNOWN_DATE
from pestle.functions.sql import literal, quoted
from pestle.functions.unknown import UNKNOWN_KEY, UNKNOWN_TEXT, get_unknown_member_value
from pestle.load import LoadContext
from pestle.operators.joins import SMALL_INPUT_FRACTION, Lookup, look_up, union_by_name
from pestle.operators.ordering import with_row_number
from pestle.operators.schema import validate_columns
from pestle.runtime import key_bytes, checkpoint_with_metrics

AUDIT_COLUMNS = (
    "row_key",
    "start_date",
    "end_date",
    "is_deleted",
    "load_id",
    "load_time",
    "modified_by",
    "modified_at",
)
SEED_LOAD = LoadContext("seed", datetime(2000, 1, 1))

# Values substituted for null during change detection, by data type.
NULL_EQUIVALENTS = (
    (StringType, UNKNOWN_TEXT),
    (BooleanType, True),
    (NumericType, -1),
    ((DateType, TimestampNTZType), UNKNOWN_DATE),
)


class InvalidSnapshotError(ValueError):
    """Raised when merging a snapshot would corrupt the dimension."""


class EmptySnapshotError(InvalidSnapshotError):
    """Raised when a snapshot is empty. ``members`` is the number of members the merge would retire."""

    def __init__(self, member_count: int):
        super().__init__(
            f"the snapshot is empty and would retire {member_count} members"
        )
        self.members = member_count


@dataclass(frozen=True)
class MergeResult:
    """The full dimension after a merge, with counts of added, changed and retired members."""

    rows: DataFrame
    added: int
    changed: int
    retired: int

    @property
    def has_changes(self) -> bool:
        return bool(self.added or self.changed or self.retired)


def build_unknown_member(
    template_df: DataFrame, overrides: Mapping[str, Any] | None = None
) -> DataFrame:
    """Build the unknown member as a single row with the columns of ``template_df``."""
    exprs = [
        f"{_typed_literal(get_unknown_member_value(field.name, field.dataType, overrides), field)} AS {quoted(field.name)}"
        for field in template_df.schema
    ]
    return template_df.sparkSession.range(1, numPartitions=1).selectExpr(*exprs)


def _typed_literal(value: Any, field: StructField) -> str:
    return f"CAST({literal(value)} AS {field.dataType.simpleString()})"


def with_unknown_member(
    members_df: DataFrame, overrides: Mapping[str, Any] | None = None
) -> DataFrame:
    return members_df.unionByName(build_unknown_member(members_df, overrides))


def to_current_versions(
    members_df: DataFrame, key: str, load: LoadContext
) -> DataFrame:
    """Add audit columns to members that already have a durable key, making them current versions as of ``load``."""
    load_time = literal(load.time)
    return members_df.selectExpr(
        f"IF({quoted(key)} = {UNKNOWN_KEY}, {UNKNOWN_KEY}, xxhash64({quoted(key)}, {load_time})) AS row_key",
        "*",
        f"{load_time} AS start_date",
        "CAST(NULL AS timestamp_ntz) AS end_date",
        "false AS is_deleted",
        f"{literal(load.id)} AS load_id",
        f"{load_time} AS load_time",
        "CAST(NULL AS string) AS modified_by",
        "CAST(NULL AS timestamp_ntz) AS modified_at",
    )


def create_dimension(
    template_df: DataFrame, key: str, overrides: Mapping[str, Any] | None = None
) -> DataFrame:
    """Create a dimension containing only the unknown member, for snapshots with the columns of ``template_df``."""
    unknown_df = build_unknown_member(template_df, overrides).select(
        lit(UNKNOWN_KEY).cast("bigint").alias(key), "*"
    )
    return to_current_versions(unknown_df, key, SEED_LOAD)


def current_rows(dimension: DataFrame) -> DataFrame:
    """Return the current versions, including members soft-deleted in place, so fact lookups still resolve them."""
    return dimension.where("end_date IS NULL")


def merge_snapshot(
    dimension: DataFrame,
    snapshot: DataFrame,
    key: str,
    natural_key: Sequence[str],
    load: LoadContext,
    *,
    keep_history: bool = True,
    strict_nulls: bool = False,
    allow_empty: bool = False,
    last_key: int = 0,
) -> MergeResult:
    """Merge a full snapshot into a dimension.

    New members get the next durable keys in natural key order, always above ``last_key``; a member that reappears
    reuses its previous key. With ``keep_history`` (SCD type 2), a change closes the current version and inserts
    a new one, and a member missing from the snapshot is closed and flagged as deleted. Without it (SCD type 1),
    a change overwrites the row, and a missing member is only flagged as deleted.

    Nulls compare equal to their ``NULL_EQUIVALENTS`` entry unless ``strict_nulls`` is set. The snapshot is rejected
    if its columns differ from the dimension's, if a natural key is null or duplicated, if it would close a version
    at or before that version's start, or if it is empty and ``allow_empty`` is not set.
    """
    validate_columns(snapshot.columns, set(dimension.columns) - {key, *AUDIT_COLUMNS})
    diff_df, metrics = checkpoint_with_metrics(
        _compare(dimension, snapshot, key, natural_key, strict_nulls),
        offered="count(_new)",
        repeated="count_if(_copies > 1)",
        keyless=f"count_if({' OR '.join(f'{quoted(name)} IS NULL' for name in natural_key)})",
        backdated=f"count_if(_event IN ('changed', 'retired') AND _since >= {literal(load.time)})",
        added="count_if(_event = 'added')",
        changed="count_if(_event = 'changed')",
        retired="count_if(_event = 'retired')",
        last_key="coalesce(max(_key), 0)",
    )
    if metrics["keyless"] or metrics["repeated"]:
        raise InvalidSnapshotError(
            f"{metrics['keyless']} null and {metrics['repeated']} repeated values of {list(natural_key)}"
        )
    if not metrics["offered"] and not allow_empty:
        raise EmptySnapshotError(metrics["retired"])
    if metrics["backdated"] and keep_history:
        raise InvalidSnapshotError(
            f"{metrics['backdated']} members already have a version from {load.time} or later"
        )

    change_counts = metrics["added"], metrics["changed"], metrics["retired"]
    if not any(change_counts):
        return MergeResult(dimension, *change_counts)

    unaffected_df = dimension.where(
        f"{quoted(key)} = {UNKNOWN_KEY} OR end_date IS NOT NULL"
    )
    updated_df = _update_current_rows(
        diff_df, dimension.columns, snapshot.columns, load, keep_history
    )
    changed_df = diff_df.where(
        "_event = 'changed'" if keep_history else "_event = 'changed' AND _old IS NULL"
    )
    inserts_df = changed_df.selectExpr(f"_key AS {quoted(key)}", "_new.*")
    if metrics["added"]:
        added_df = diff_df.where("_event = 'added'").select("_new.*")
        max_key = max(metrics["last_key"], last_key)
        keyed_df = with_row_number(
            added_df, natural_key, key, after=max_key, row_count=metrics["added"]
        )
        inserts_df = (
            inserts_df.unionByName(keyed_df) if metrics["changed"] else keyed_df
        )
    existing_dfs = (
        [unaffected_df, updated_df] if metrics["last_key"] else [unaffected_df]
    )
    return MergeResult(
        union_by_name([*existing_dfs, to_current_versions(inserts_df, key, load)]),
        *change_counts,
    )


def _latest_versions(dimension: DataFrame, key: str) -> DataFrame:
    """Return the current and deleted versions, which together cover every durable key ever assigned."""
    return dimension.where(
        f"{quoted(key)} != {UNKNOWN_KEY} AND (end_date IS NULL OR is_deleted)"
    )


def _compare(
    dimension: DataFrame,
    snapshot: DataFrame,
    key: str,
    natural_key: Sequence[str],
    strict_nulls: bool,
) -> DataFrame:
    """Return one row per natural key with its current row ``_old``, snapshot row ``_new`` and change type ``_event``.

    Grouping the union of both sides takes one shuffle and also counts duplicate keys, however many there are.
    """
    key_cols = [quoted(name) for name in natural_key]
    existing_df = _latest_versions(dimension, key).selectExpr(
        *key_cols,
        f"{quoted(key)} AS _key",
        "coalesce(end_date, start_date) AS _since",
        "IF(end_date IS NULL, struct(*), NULL) AS _old",
    )
    union_df = union_by_name(
        [existing_df, snapshot.selectExpr(*key_cols, "struct(*) AS _new")]
    )
    paired_df = union_df.groupBy(*key_cols).agg(
        F.expr("max(_key) AS _key"),
        F.expr("max(_since) AS _since"),
        F.expr("first(_old, true) AS _old"),
        F.expr("first(_new, true) AS _new"),
        F.expr("count(_new) AS _copies"),
    )
    is_active = "_old IS NOT NULL AND NOT _old.is_deleted"
    unchanged_exprs = [
        _is_unchanged(field, strict_nulls)
        for field in snapshot.schema
        if field.name not in natural_key
    ]
    return paired_df.selectExpr(
        "*",
        f"""CASE WHEN _new IS NULL THEN IF({is_active}, 'retired', NULL)
                 WHEN _key IS NULL THEN 'added'
                 WHEN NOT ({" AND ".join([is_active, *unchanged_exprs])}) THEN 'changed' END AS _event""",
    )


def _is_unchanged(field: StructField, strict_nulls: bool) -> str:
    old = f"_old.{quoted(field.name)}"
    new = f"_new.{quoted(field.name)}"
    for types, value in () if strict_nulls else NULL_EQUIVALENTS:
        if isinstance(field.dataType, types):
            return f"coalesce({old}, {_typed_literal(value, field)}) = coalesce({new}, {_typed_literal(value, field)})"
    return f"{old} <=> {new}"


def _update_current_rows(
    diff_df: DataFrame,
    columns: Sequence[str],
    attributes: Sequence[str],
    load: LoadContext,
    keep_history: bool,
) -> DataFrame:
    """Return the previously current rows, closing or overwriting those that were changed or retired."""
    updates = {
        "modified_by": literal(load.id),
        "modified_at": literal(load.time),
        "is_deleted": "_event = 'retired'",
    }
    if keep_history:
        updates["end_date"] = literal(load.time)
    else:
        updates |= {
            name: f"IF(_new IS NULL, _old.{quoted(name)}, _new.{quoted(name)})"
            for name in attributes
        }
    exprs = {name: f"_old.{quoted(name)}" for name in columns}
    exprs |= {
        name: f"IF(_event IS NULL, {exprs[name]}, {update})"
        for name, update in updates.items()
    }
    current_df = diff_df.where("_old IS NOT NULL")
    return current_df.selectExpr(
        *[f"{expr} AS {quoted(name)}" for name, expr in exprs.items()]
    )


def with_parent_key(
    snapshot: DataFrame,
    dimension: DataFrame | None,
    key: str,
    natural_key: str,
    parent_id: str,
    parent_key: str,
    last_key: int = 0,
) -> DataFrame:
    """Replace each member's ``parent_id`` with the durable key the parent will have after the snapshot is merged.

    New members are assigned the same keys as in the merge, so a member and its new parent can arrive in the same
    snapshot without creating an extra version. A parent missing from the snapshot maps to the unknown member.
    """
    ids_df = snapshot.selectExpr(
        f"{quoted(natural_key)} AS id", "true AS offered", "CAST(NULL AS bigint) AS key"
    )
    if dimension is not None:
        ids_df = union_by_name(
            [
                ids_df,
                _latest_versions(dimension, key)
                .select(natural_key, key)
                .toDF("id", "key"),
            ]
        )
    ids_df, metrics = checkpoint_with_metrics(
        ids_df.where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.expr("any(offered) AS offered"), F.expr("max(key) AS key")),
        added="count_if(key IS NULL)",
        last_key="coalesce(max(key), 0)",
        bytes=key_bytes("id", "offered"),
    )
    added_df = ids_df.where("key IS NULL").select("id")
    keyed_df = with_row_number(
        added_df,
        ["id"],
        "key",
        after=max(metrics["last_key"], last_key),
        row_count=metrics["added"],
    )
    key_map_df = (
        ids_df.where("offered AND key IS NOT NULL")
        .select("id", "key")
        .unionByName(keyed_df)
    )
    parent_lookup = Lookup(
        key_map_df.toDF("_id", parent_key),
        on={"_id": col(parent_id)},
        defaults={parent_key: UNKNOWN_KEY},
        measured_bytes=metrics["bytes"],
        broadcast_share=SMALL_INPUT_FRACTION,
    )
    return look_up(snapshot, [parent_lookup], spread_by=[natural_key]).drop(parent_id)


def summarize_versions(
    dimension: DataFrame, key: str, natural_key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Summarize members with multiple versions: version count, first and last start dates, and ``extra_aggs``."""
    return (
        dimension.where(col(key) != UNKNOWN_KEY)
        .groupBy(*natural_key)
        .agg(
            count("*").alias("version_cnt"),
            *extra_aggs,
            F.min("start_date").alias("first_start"),
            F.max("start_date").alias("last_start"),
        )
        .where("version_cnt > 1")
    )
