"""Manually maintained static dimensions. Surrogate keys are positional, so new codes must be appended."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession

from pestle.functions.text import map_codes
from pestle.functions.unknown import UNKNOWN_KEY, UNKNOWN_TEXT
from pestle.load import LoadContext
from pestle.operators.scd import SEED_LOAD, to_current_versions
from pestle.runtime import create_local_df

# Every code is inlined into the query plans that use its dimension. Use a regular dimension for longer lists.
MAX_CODES = 1000


@dataclass(frozen=True)
class StaticDimension:
    """A small, stable dimension looked up with expressions instead of joins. Each entry starts with its code."""

    name: str
    key: str
    columns: str
    entries: tuple[tuple, ...]
    unknown: tuple

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to SQL type."""
        return dict(column.split() for column in self.columns.split(","))

    def with_entries(self, entries: Iterable[Sequence]) -> StaticDimension:
        """Return a copy with entries for new codes appended. Existing codes are left unchanged."""
        entries_by_code = {entry[0]: entry for entry in self.entries}
        for entry in map(tuple, entries):
            if (
                len(entry) != len(self.types)
                or None in entry
                or entry[0] == self.unknown[0]
            ):
                raise ValueError(
                    f"{entry} is no entry for {self.name}, which has the columns {self.columns}"
                )
            entries_by_code.setdefault(entry[0], entry)
        if len(entries_by_code) > MAX_CODES:
            raise ValueError(f"{self.name} may hold {MAX_CODES} codes at most")
        return replace(self, entries=tuple(entries_by_code.values()))

    def key_of(self, code: Column) -> Column:
        keys_by_code = {
            entry[0]: key for key, entry in enumerate(self.entries, start=1)
        }
        return map_codes(code, keys_by_code, UNKNOWN_KEY).cast("bigint")

    def attribute(self, name: str, key: Column) -> Column:
        column_index = list(self.types).index(name)
        values_by_key = {
            key: entry[column_index] for key, entry in enumerate(self.entries, start=1)
        }
        return map_codes(key, values_by_key, self.unknown[column_index]).cast(
            self.types[name]
        )

    def rows(self, spark: SparkSession, load: LoadContext = SEED_LOAD) -> DataFrame:
        """Return the entries as a dimension table, including the unknown member."""
        records = [
            (UNKNOWN_KEY, *self.unknown),
            *[(key, *entry) for key, entry in enumerate(self.entries, start=1)],
        ]
        return to_current_versions(
            create_local_df(spark, records, f"{self.key} bigint, {self.columns}"),
            self.key,
            load,
        )


ERP_SYSTEM_KEY = 1
SOURCE_SYSTEM = StaticDimension(
    "dim_src_system",
    "src_system_key",
    "code int, name string",
    entries=((1, "ERP"),),
    unknown=(UNKNOWN_KEY, UNKNOWN_TEXT),
)

# Invoicing currencies, with their display names for reports.
CURRENCY = StaticDimension(
    "dim_currency",
    "currency_key",
    "code string, name string",
    entries=(
        ("UAH", "грн"),
        ("USD", "usd"),
        ("EUR", "eur"),
    ),
    unknown=(UNKNOWN_TEXT, UNKNOWN_TEXT),
)

# The main groups of the ATC drug classification.
ATC_CLASS = StaticDimension(
    "dim_atc_class",
    "atc_class_key",
    "code string, name string",
    entries=(
        ("A", "Alimentary tract and metabolism"),
        ("B", "Blood and blood forming organs"),
        ("C", "Cardiovascular system"),
        ("D", "Dermatologicals"),
        ("G", "Genito-urinary system and sex hormones"),
        ("H", "Systemic hormonal preparations"),
        ("J", "Antiinfectives for systemic use"),
        ("L", "Antineoplastic and immunomodulating agents"),
        ("M", "Musculo-skeletal system"),
        ("N", "Nervous system"),
        ("P", "Antiparasitic products"),
        ("R", "Respiratory system"),
        ("S", "Sensory organs"),
        ("V", "Various"),
    ),
    unknown=("?", UNKNOWN_TEXT),
)

# Stock movement types. Warehouses enter either the code or the Ukrainian name.
MOVEMENT_TYPE = StaticDimension(
    "dim_movement_type",
    "canonical_key",
    "code string, name string, direction string, qty_sign smallint",
    entries=(
        ("IN", "Прихід", "IN", 1),
        ("OUT", "Видача", "OUT", -1),
        ("TRANSFER", "Переміщення", "TRANSFER", 0),
        ("WRITEOFF", "Списання", "OUT", -1),
    ),
    unknown=(UNKNOWN_TEXT, UNKNOWN_TEXT, UNKNOWN_TEXT, 0),
)

# Order statuses in lifecycle order, with their display names for reports.
ORDER_STATUS = StaticDimension(
    "dim_order_status",
    "status_key",
    "code string, name string, is_sale boolean, is_return boolean, is_cancelled boolean",
    entries=(
        ("NEW", "Нове", False, False, False),
        ("CONFIRMED", "Підтверджене", False, False, False),
        ("SHIPPED", "Відвантажене", True, False, False),
        ("DELIVERED", "Доставлене", True, False, False),
        ("CANCELLED", "Скасоване", False, False, True),
        ("RETURN", "Повернення", False, True, False),
    ),
    unknown=(UNKNOWN_TEXT, UNKNOWN_TEXT, False, False, False),
)

STATIC_DIMENSIONS = (SOURCE_SYSTEM, CURRENCY, ATC_CLASS, MOVEMENT_TYPE, ORDER_STATUS)

# Adverse event grades that regulators treat as serious.
SERIOUS_GRADES = ("Serious", "Critical")


def movement_type_attribute(
    name: str, raw_type: Column, dimension: StaticDimension = MOVEMENT_TYPE
) -> Column:
    """Look up a movement type attribute from a raw value, which may be the code or the Ukrainian name."""
    return dimension.attribute(name, movement_type_key(raw_type, dimension))


def movement_type_key(
    raw_type: Column, dimension: StaticDimension = MOVEMENT_TYPE
) -> Column:
    keys_by_label = {
        label: key
        for key, (code, name, *_) in enumerate(dimension.entries, start=1)
        for label in (code, name)
    }
    return map_codes(raw_type, keys_by_label, UNKNOWN_KEY).cast("bigint")
