"""Reports on field force activity, prescriptions and promotion effectiveness."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from pestle.functions.amounts import coalesce_zero
from pestle.functions.text import clean_text, map_codes
from pestle.functions.unknown import UNKNOWN_TEXT, coalesce_unknown
from pestle.operators.joins import Lookup, look_up, union_by_name
from pestle.operators.ordering import with_row_number, top_k
from pestle.plans.entities import DIM_DOCTOR
from pestle.plans.facts import FCT_VISIT
from pestle.plans.gold import Gold
from pestle.plans.measures import evaluate_measures, period_label
from pestle.plans.silver import Silver, get_path_root_columns
from pestle.runtime import checkpoint_with_metrics
from pestle.sources.readers import Source

# Maps each field activity type to its (category, channel).
ACTIVITY_KINDS = {
    "Visit": ("Visit", "F2F"),
    "RoundTable": ("Event", "F2F"),
    "Symposium": ("Event", "F2F"),
    "EDetailing": ("Call", "Remote"),
}


def visits_by_rep(gold: Gold, year: int, month: int | None = None) -> DataFrame:
    """Return visits and samples per employee name for a year, or for one month of that year."""
    period_filter = (
        {"year_num": year} if month is None else {"month_start": date(year, month, 1)}
    )
    return evaluate_measures(
        gold, ["visit_cnt", "samples_qty"], ["employee_name"], period_filter
    )


def samples_by_product(gold: Gold) -> DataFrame:
    """Return the number of samples distributed and promotional visits per product name."""
    return evaluate_measures(gold, ["samples_qty", "visit_cnt"], ["product_name"])


def promotion_vs_sales(gold: Gold, year: int) -> DataFrame:
    """Return visits, prescriptions and sales per product name for a year."""
    measures = ["visit_cnt", "prescriptions_cnt", "sales_amount", "sales_per_visit"]
    totals_df = evaluate_measures(
        gold,
        [f"promo_{name}" for name in measures],
        ["product_name"],
        {"year_num": year},
    )
    return totals_df.toDF("product_name", *measures)


def high_effort_low_sales(gold: Gold, year: int, k: int = 10) -> DataFrame:
    """Return the ``k`` product names with the lowest sales per visit among those with at least the mean visit count."""
    totals_df = evaluate_measures(
        gold,
        ["visit_cnt", "sales_amount", "sales_per_visit"],
        ["product_name"],
        {"year_num": year},
    )
    promoted_df, metrics = checkpoint_with_metrics(
        totals_df.where("visit_cnt > 0"), mean="avg(visit_cnt)"
    )
    return top_k(
        promoted_df.where(col("visit_cnt") >= metrics["mean"]),
        ["sales_per_visit", "product_name"],
        k,
    )


def prescriptions_by_specialty(gold: Gold) -> DataFrame:
    """Rank all medical specialties by prescription count."""
    measures = ["prescriptions_cnt", "patients_cnt", "prescriptions_per_patient"]
    totals_df = evaluate_measures(gold, measures, ["specialty"]).withColumn(
        "descending", -col("prescriptions_cnt")
    )
    ranked_df = with_row_number(totals_df, ["descending", "specialty"], "position")
    return ranked_df.select(col("position").cast("int"), "specialty", *measures)


def doctor_coverage(gold: Gold) -> DataFrame:
    """Return visits, samples and doctor counts per product name and month, plus a subtotal across all months.

    Doctor counts are non-additive, so they are omitted from the subtotal.
    """
    measures = ["visit_cnt", "samples_qty", "doctors_covered", "doctors_prescribing"]
    coverage_df = evaluate_measures(
        gold, measures, ["product_name"], subtotals=["year_month"]
    )
    return coverage_df.select("product_name", period_label(["year_month"]), *measures)


def target_coverage(silver: Silver, year: int) -> DataFrame:
    """Return the share of target doctors visited in a year, by region and segment. Each doctor is counted once."""
    pruned_df = silver.rows_around(FCT_VISIT, lambda day: F.year(day) == year)
    visits_df = pruned_df.where(
        col("date_key").between(year * 10000 + 101, year * 10000 + 1231)
    )
    doctor_paths = {"doctor_key": "doctor_ref.doctor_key"}
    source_id_counts_df = visits_df.groupBy(
        *get_path_root_columns(FCT_VISIT, visits_df, doctor_paths.values())
    ).count()
    visit_counts_df = (
        silver.follow(source_id_counts_df, FCT_VISIT, doctor_paths)
        .groupBy("doctor_key")
        .agg(F.sum("count").alias("visits"))
    )
    doctors_df = silver.select(
        DIM_DOCTOR, "doctor_key", "segment", "target_flag", region="region.name"
    )
    return (
        doctors_df.where("target_flag")
        .join(visit_counts_df, "doctor_key", "left")
        .groupBy("region", "segment")
        .agg(
            count("*").alias("target_doctors"),
            count("visits").alias("doctors_visited"),
            coalesce_zero(F.sum("visits")).alias("visit_cnt"),
            (count("visits") / count("*")).alias("coverage"),
        )
    )


def visit_mix(source: Source) -> DataFrame:
    """Summarize field activities by type: total count, completed count (non-null duration) and average duration."""
    activity_type = col("activity_type")
    attribute_cols = [
        map_codes(
            activity_type,
            {name: attrs[i] for name, attrs in ACTIVITY_KINDS.items()},
            UNKNOWN_TEXT,
        ).alias(column)
        for i, column in enumerate(["category", "channel"])
    ]
    return (
        source.survivors("doctor_visits")
        .groupBy(coalesce_unknown(clean_text(activity_type)).alias("activity_type"))
        .agg(
            count("*").alias("visit_cnt"),
            count("duration_min").alias("completed_cnt"),
            avg("duration_min").alias("avg_duration_min"),
        )
        .select(*attribute_cols, "*")
    )


def promotion_prescription_mismatches(source: Source) -> DataFrame:
    """Return (doctor, product) pairs that have visits but no prescriptions, or vice versa.

    Only doctors and products present in the master tables are included.
    """
    pair_keys = ["doctor_id", "product_id"]
    events_df = union_by_name(
        source.survivors(table).select(
            *pair_keys, lit(table == "doctor_visits").alias("is_visit")
        )
        for table in ("doctor_visits", "prescriptions")
    )
    by_pair = events_df.dropna().groupBy(*pair_keys)
    counts_df = by_pair.agg(
        count("*").alias("row_cnt"), count_if("is_visit").alias("visits")
    )
    master_lookups = [
        Lookup.by(
            source.read(table)
            .select(key)
            .distinct()
            .withColumn(f"in_{table}", lit(True)),
            key,
        )
        for table, key in (("doctors", "doctor_id"), ("products", "product_id"))
    ]
    mismatches_df = look_up(
        counts_df.where("visits IN (0, row_cnt)"),
        master_lookups,
        spread_by=pair_keys,
        aggregated=True,
    )
    side = when(col("visits") > 0, "promoted_only").otherwise("prescribed_only")
    return mismatches_df.where("in_doctors AND in_products").select(
        *pair_keys, side.alias("side"), "row_cnt"
    )
