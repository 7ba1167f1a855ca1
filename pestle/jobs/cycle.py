"""Orchestration for jobs that span multiple warehouse layers."""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta

from pestle.jobs.bronze import AuditMetadata, copy_to_bronze
from pestle.jobs.gold import load_gold
from pestle.jobs.silver import load_silver
from pestle.jobs.static import refresh_static_table
from pestle.jobs.warehouse import Warehouse
from pestle.load import LoadContext
from pestle.plans.silver import STATIC_TABLES, get_downstream_tables
from pestle.sources.readers import Source
from pestle.sources.schemas import SOURCE_TABLES


def run_pipeline(
    source: Source,
    warehouse: Warehouse,
    load: LoadContext,
    *,
    force_full: bool = False,
    lookback: timedelta = timedelta(0),
    keep_earlier: Collection[str] = (),
    changed_months: bool = False,
    add_sets: Collection[str] = (),
) -> None:
    """Refresh bronze, silver and gold under one run id. Each layer starts only if the previous one succeeded.

    See :func:`load_silver` and :func:`load_gold` for the options.
    """
    copy_to_bronze(source, warehouse, AuditMetadata(load))
    load_silver(
        warehouse.bronze, warehouse, load, force_full=force_full, lookback=lookback
    )
    load_gold(
        warehouse, load, keep_earlier, changed_months=changed_months, add_sets=add_sets
    )


def reload_downstream(
    root: str,
    source: Source,
    warehouse: Warehouse,
    load: LoadContext,
    *,
    force_full: bool = False,
    without: Collection[str] = (),
) -> list[str]:
    """Reload only the tables downstream of a source or silver table, and return their names.

    If ``root`` is a source table, it is copied to bronze first. If it is a dictionary table or the calendar, any
    missing rows are inserted first; previously added codes and dates are preserved.
    """
    downstream_tables = get_downstream_tables(root)
    if root in SOURCE_TABLES:
        copy_to_bronze(source, warehouse, AuditMetadata(load), only=root)
    elif root in STATIC_TABLES:
        refresh_static_table(root, warehouse, load)
    load_silver(
        warehouse.bronze,
        warehouse,
        load,
        force_full=force_full,
        only=downstream_tables,
        without=without,
    )
    return downstream_tables
