"""Maintain the lookup tables and the calendar. They are append-only, so keys are stable and additions are never lost.

Existing rows pick up a new code or date when they are reloaded; see :func:`pestle.jobs.cycle.reload_downstream`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql.functions import col

from pestle.functions.dates import CALENDAR_START, UNKNOWN_DATE, calendar_end
from pestle.functions.unknown import UNKNOWN_KEY
from pestle.jobs.warehouse import Warehouse
from pestle.load import LoadContext
from pestle.plans.calendar import CALENDAR_TABLE, calendar
from pestle.plans.dictionaries import STATIC_DIMENSIONS
from pestle.runtime import run_concurrently

DICTIONARY_TABLES = {dictionary.name: dictionary for dictionary in STATIC_DIMENSIONS}


def seed_static_tables(warehouse: Warehouse, load: LoadContext) -> None:
    """Create any missing lookup tables and extend the calendar."""
    tables_to_refresh = [
        name
        for name, table in warehouse.silver.static.items()
        if name == CALENDAR_TABLE or not table.exists()
    ]
    run_concurrently(
        warehouse.spark,
        lambda name: refresh_static_table(name, warehouse, load),
        tables_to_refresh,
    )


def refresh_static_table(name: str, warehouse: Warehouse, load: LoadContext) -> None:
    """Add any declared codes missing from a lookup table, or extend the calendar to ten years ahead."""
    if name == CALENDAR_TABLE:
        extend_calendar(warehouse, load)
    else:
        add_codes(name, DICTIONARY_TABLES[name].entries, warehouse, load)


def add_codes(
    name: str, entries: Iterable[Sequence], warehouse: Warehouse, load: LoadContext
) -> None:
    """Append entries under the next available keys, skipping existing codes. Each entry must supply every column."""
    definition = DICTIONARY_TABLES[name]
    table = warehouse.silver.static[name]
    existing = warehouse.silver.static_content.dictionary(definition)
    extended = existing.with_entries(entries)
    if not table.exists():
        table.overwrite(definition.rows(warehouse.spark).coalesce(1))
    if extended != existing:
        table.append(
            extended.rows(warehouse.spark, load)
            .where(col(extended.key) > len(existing.entries))
            .coalesce(1)
        )


def extend_calendar(
    warehouse: Warehouse, load: LoadContext, start_date: date = CALENDAR_START
) -> None:
    """Extend the calendar to cover at least ``start_date`` through ten years after the load date."""
    if start_date <= UNKNOWN_DATE:
        raise ValueError(
            f"the calendar must start after {UNKNOWN_DATE}, which stands for the unknown day"
        )
    table = warehouse.silver.static[CALENDAR_TABLE]
    calendar_df = calendar(warehouse.spark, load.today, min(start_date, CALENDAR_START))
    if not table.exists():
        table.overwrite(calendar_df)
        return
    min_date, max_date = warehouse.silver.static_content.calendar_span()
    if start_date < min_date or max_date < calendar_end(load.today):
        table.append(
            calendar_df.where(
                (col("date_key") != UNKNOWN_KEY)
                & ~col("calendar_date").between(min_date, max_date)
            )
        )
