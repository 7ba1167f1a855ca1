"""Field activity by each doctor's point-in-time segment. The data marts only expose the current segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest

from pestle.functions.amounts import coalesce_zero
from pestle.functions.dates import calendar_attribute
from pestle.functions.unknown import UNKNOWN_KEY, coalesce_unknown
from pestle.operators.joins import Lookup, look_up, union_by_name
from pestle.operators.point_in_time import point_in_time_join
from pestle.operators.scd import current_rows
from pestle.plans.entities import DIM_DOCTOR, REF_DOCTOR
from pestle.plans.facts import FCT_PRESCRIPTION, FCT_VISIT
from pestle.plans.model import Fact
from pestle.plans.silver import Silver

MEASURE_COLUMNS = ("visit_cnt", "samples_qty", "prescriptions_cnt")


def get_activity_by_segment(
    silver: Silver, key_map: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Sum visits, samples and prescriptions by month and the golden record's ``segment_then`` and ``segment_now``.

    ``key_map`` and ``doctors`` must contain the full SCD history. Both are joined as of the activity date, so an id
    is tracked across merges and splits. Activity before an id's first version is evaluated as of that version's
    start, using the golden record that the id mapped to at that time.
    """
    key_map = key_map.where(col(REF_DOCTOR.key) != UNKNOWN_KEY)
    id_mappings = key_map.select("doctor_id", "golden_id", "start_date", "end_date")
    doctors = doctors.where(col(DIM_DOCTOR.key) != UNKNOWN_KEY)
    segments = doctors.selectExpr(
        "doctor_id AS golden_id", "segment", "start_date", "end_date"
    )
    visits = _aggregate_by_doctor_and_day(
        silver, FCT_VISIT, visit_cnt=count("*"), samples_qty=F.sum("samples_qty")
    )
    prescriptions = _aggregate_by_doctor_and_day(
        silver, FCT_PRESCRIPTION, prescriptions_cnt=F.sum("prescriptions_count")
    )

    day = col("day").cast("timestamp_ntz")
    grain_cols = ["doctor_id", "day"]
    mapped_df = point_in_time_join(
        union_by_name([visits, prescriptions]), id_mappings, "doctor_id", day
    )
    as_of_df = mapped_df.select(
        *grain_cols,
        *MEASURE_COLUMNS,
        "golden_id",
        greatest(day, "start_date").alias("as_of"),
    )
    activity = point_in_time_join(
        as_of_df,
        segments,
        "golden_id",
        col("as_of"),
        grain_cols,
        first_version_covers_past=False,
    )
    segment_lookup = Lookup.by(
        current_rows(segments).selectExpr("golden_id", "segment AS segment_now"),
        "golden_id",
    )
    current_segments = look_up(
        current_rows(id_mappings), [segment_lookup], ["doctor_id"]
    ).select("doctor_id", "segment_now")
    grouped = look_up(activity, [Lookup.by(current_segments, "doctor_id")]).groupBy(
        calendar_attribute("year_month", col("day")),
        coalesce_unknown("segment").alias("segment_then"),
        coalesce_unknown("segment_now").alias("segment_now"),
    )
    return grouped.agg(
        *[coalesce_zero(F.sum(name)).alias(name) for name in MEASURE_COLUMNS]
    )


def _aggregate_by_doctor_and_day(
    silver: Silver, fact: Fact, **aggregates: Column
) -> DataFrame:
    """Pre-aggregate a fact to one row per doctor id and day, which bounds the size of the join input."""
    known_date_df = silver.rows(fact).where(col("date_key") != UNKNOWN_KEY)
    grouped = known_date_df.groupBy("doctor_id", fact.keyed_day().alias("day"))
    return grouped.agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
