"""Quarantine fact rows that fail data quality checks, and publish marts that exclude them.

The regular marts include every row. The gate writes checked copies alongside them and modifies neither them nor silver.
Checks run on the fact's existing rows, so a rejected row is never replaced by a duplicate or an earlier version.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, count, lit, size, when

from pestle.functions.amounts import MONEY_TOTAL_TYPE, coalesce_zero
from pestle.functions.dates import calendar_attribute
from pestle.jobs.gold import replace_gold_table
from pestle.jobs.warehouse import Warehouse
from pestle.load import LOAD_AUDIT_COLUMNS, LoadContext
from pestle.operators.joins import drill_across, union_by_name
from pestle.plans.facts import QUALITY_FLAGS
from pestle.plans.marts import (
    AGG_ADVERSE_EVENT_MONTHLY,
    AGG_INVENTORY_MONTHLY,
    AGG_SALES_MONTHLY,
    Mart,
)
from pestle.plans.model import Fact
from pestle.plans.silver import Silver, get_path_root_columns
from pestle.sources.table import Table

DEFAULT_REJECTION_FLAGS = (
    "is_period_out_of_range",
    "is_amount_inconsistent",
    "is_qty_outlier",
    "is_logical_error",
)
# The marts checked by default, each mapped to the metric that best shows the impact of rejected rows.
PRIMARY_METRICS = {
    AGG_SALES_MONTHLY: "net_amount",
    AGG_INVENTORY_MONTHLY: "qty_writeoff",
    AGG_ADVERSE_EVENT_MONTHLY: "case_cnt",
}
REJECTED_BY = "rejected_by"


@dataclass(frozen=True)
class QualityGate:
    """Rejects rows of ``silver`` that trigger any of the ``flags``, which must be keys of ``QUALITY_FLAGS``."""

    silver: Silver
    warehouse: Warehouse
    flags: Collection[str] = DEFAULT_REJECTION_FLAGS

    def __post_init__(self) -> None:
        if unknown_flags := set(self.flags) - QUALITY_FLAGS.keys():
            raise ValueError(
                f"unknown flags {sorted(unknown_flags)}; choose from {list(QUALITY_FLAGS)}"
            )

    def publish(
        self, load: LoadContext, marts: Sequence[Mart] = tuple(PRIMARY_METRICS)
    ) -> None:
        """Overwrite the quarantine tables of the marts' facts, then the checked marts, and log each write.

        A quarantine table holds each rejected row once, with all the flags it triggered in ``rejected_by``.
        """
        gold = self.warehouse.gold
        outputs = {}
        levels = {}
        for mart in marts:
            quarantine_output = gold.quarantine[mart.fact.name], self._judged(
                mart.fact
            ).where(size(REJECTED_BY) > 0)
            checked_output = gold.checked[mart.name], mart.build(
                self.silver, self._accepted(mart.fact)
            )
            for level, (table, df) in enumerate(
                [quarantine_output, checked_output], start=1
            ):
                outputs[basename(table.path)], levels[basename(table.path)] = (
                    table,
                    df,
                ), level

        def overwrite_table(name: str) -> Table:
            table, df = outputs[name]
            replace_gold_table(table, df, load)
            return table

        self.warehouse.log.run(load, "gold", levels, overwrite_table)

    def effect(self, metrics: Mapping[Mart, str] = PRIMARY_METRICS) -> DataFrame:
        """Return accepted and rejected row counts, and published and rejected metric totals, by fact, month and product.

        Rows without a valid date are grouped under the month 'N/A', which monthly marts do not publish.
        """
        return union_by_name(
            self._effect_on(mart, metric) for mart, metric in metrics.items()
        )

    def _judged(self, fact: Fact) -> DataFrame:
        df = self.silver.rows(fact).drop(*LOAD_AUDIT_COLUMNS)
        flag_exprs = [
            when(col(column) == failing_value, flag)
            for flag, (column, failing_value) in QUALITY_FLAGS.items()
            if flag in self.flags and column in df.columns
        ]
        return df.withColumn(
            REJECTED_BY, array_compact(array(*flag_exprs).cast("array<string>"))
        )

    def _accepted(self, fact: Fact) -> DataFrame:
        return self._judged(fact).where(size(REJECTED_BY) == 0)

    def _effect_on(self, mart: Mart, metric: str) -> DataFrame:
        fact = mart.fact
        gold = self.warehouse.gold
        product_paths = {"product_key": mart.grain["product_key"]}
        grain = ["year_month", *product_paths]

        def aggregate_by_product(df: DataFrame, **aggregations: Column) -> DataFrame:
            group_keys = calendar_attribute(
                "year_month", fact.keyed_day()
            ), *get_path_root_columns(fact, df, product_paths.values())
            aggregated_df = df.groupBy(*group_keys).agg(
                *[agg_expr.alias(name) for name, agg_expr in aggregations.items()]
            )
            return self.silver.follow(aggregated_df, fact, product_paths).select(
                *grain, *aggregations
            )

        quarantine_df = gold.quarantine[fact.name].read()
        rejected_df = self.silver.follow(
            quarantine_df, fact, mart.inputs, self.silver.row_identity(fact)
        )
        summary_dfs = [
            aggregate_by_product(self._accepted(fact), accepted_rows=count("*")),
            aggregate_by_product(
                rejected_df,
                rejected_rows=count("*"),
                rejected_value=mart.figures()[metric],
            ),
            gold.checked[mart.name]
            .read()
            .select(*grain, col(metric).alias("published_value")),
        ]
        return drill_across(summary_dfs, grain).select(
            lit(fact.name).alias("fact_name"),
            *grain,
            *[
                coalesce_zero(name).alias(name)
                for name in ("accepted_rows", "rejected_rows")
            ],
            *[
                coalesce_zero(name).cast(MONEY_TOTAL_TYPE).alias(name)
                for name in ("published_value", "rejected_value")
            ],
        )
