"""Drug-safety reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pestle.operators.joins import drill_across
from pestle.plans.gold import Gold
from pestle.plans.measures import ALL_PERIODS, evaluate_measures, period_label
from pestle.runtime import create_local_df


def count_cases_by_year(gold: Gold) -> DataFrame:
    """Count total, serious and fatal cases by the year of each case's latest report.

    A grand total row is always included, even if there are no cases.
    """
    measures = ["case_cnt", "serious_cnt", "fatal_cnt"]
    counts_df = evaluate_measures(gold, measures, subtotals=["year_num"]).select(
        period_label(["year_num"]), *measures
    )
    zero_total_df = create_local_df(
        counts_df.sparkSession,
        [(ALL_PERIODS, 0, 0, 0)],
        counts_df.schema.toNullable().toDDL(),
    )
    return drill_across([counts_df, zero_total_df], ["period"])
