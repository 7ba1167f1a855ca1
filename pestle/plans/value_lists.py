"""Dimensions that have no master table and are built from the distinct values in other tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, trim

from pestle.functions.text import clean_text, normalize_upper, is_one_of, map_codes
from pestle.functions.unknown import UNKNOWN_TEXT, coalesce_unknown
from pestle.operators.joins import union_by_name
from pestle.plans.model import Dimension, ForeignKey

SEVERITY_RANKS = {"Non-serious": 1, "Serious": 2, "Critical": 3}


def distinct_values(
    dfs: Sequence[DataFrame], column: str, output_column: str
) -> DataFrame:
    """Return a column's distinct cleaned values, including old row versions. Excludes 'N/A', the unknown member."""
    values_df = union_by_name(df.select(column) for df in dfs).select(
        clean_text(column).alias(output_column)
    )
    return values_df.where(col(output_column) != UNKNOWN_TEXT).distinct()


def _define_value_list(
    entity: str,
    column: str,
    sources: Sequence[str],
    derive_attributes: Callable[[Column], Mapping[str, Column]] = lambda _: {},
) -> Dimension:
    def describe(value: Column) -> dict[str, Column]:
        return {
            "member_id": coalesce_unknown(value),
            "name": coalesce_unknown(value),
            **derive_attributes(value),
        }

    def build(*dfs: DataFrame) -> DataFrame:
        member_id = col("member_id")
        return distinct_values(dfs, column, "member_id").withColumns(
            {"name": member_id, **derive_attributes(member_id)}
        )

    return Dimension(
        name=f"dim_{entity}",
        key=f"{entity.removeprefix('ae_')}_key",
        natural_key=["member_id"],
        sources=sources,
        build=build,
        identify=lambda value: [clean_text(value)],
        describe=describe,
    )


DIM_REGION = _define_value_list(
    "region", "region", ["customers", "doctors", "warehouses", "adverse_events"]
)
DIM_TERRITORY = _define_value_list("territory", "territory", ["employees"])
DIM_CHAIN = _define_value_list("chain", "chain_name", ["customers"])
DIM_MANUFACTURER = _define_value_list("manufacturer", "manufacturer", ["products"])
DIM_ACTIVITY_TYPE = _define_value_list(
    "activity_type",
    "activity_type",
    ["doctor_visits"],
    lambda activity: {
        "is_remote": is_one_of(activity, "EDetailing"),
        "is_group_event": is_one_of(activity, "RoundTable", "Symposium"),
    },
)
DIM_AE_SERIOUSNESS = _define_value_list(
    "ae_seriousness",
    "seriousness",
    ["adverse_events"],
    lambda grade: {
        "severity_rank": map_codes(grade, SEVERITY_RANKS, 0).cast("smallint")
    },
)
DIM_AE_OUTCOME = _define_value_list(
    "ae_outcome",
    "outcome",
    ["adverse_events"],
    lambda outcome: {
        "is_fatal": is_one_of(outcome, "Fatal"),
        "is_recovered": is_one_of(outcome, "Recovered", "Recovered with sequelae"),
    },
)
DIM_REPORT_SOURCE = _define_value_list(
    "report_source",
    "report_source",
    ["adverse_events"],
    lambda reporter: {"is_hcp_reported": is_one_of(reporter, "HCP")},
)


def _deduplicate_ignoring_case(
    df: DataFrame, id_column: str, name_column: str, *attributes: str
) -> DataFrame:
    """Deduplicate case-insensitively on ``name_column``, keeping the minimum spelling and minimum of each attribute.

    Normalizing and sorting strings is slow, so the input is first reduced to distinct spellings. That step uses a count
    because Spark would optimize away a plain ``distinct`` here. The final filter is on the name because Spark would push
    a filter on the id down below that step.
    """
    spellings_df = (
        df.groupBy(col(name_column).alias("name"), *attributes)
        .count()
        .where("count > 0")
    )
    min_exprs = [F.min(trim(column)).alias(column) for column in ("name", *attributes)]
    members_df = spellings_df.groupBy(normalize_upper("name").alias(id_column)).agg(
        *min_exprs
    )
    return members_df.where(normalize_upper("name") != UNKNOWN_TEXT)


def _build_specialties(doctors: DataFrame) -> DataFrame:
    """Deduplicate specialties, whose casing varies in the source, using the minimum spelling as the display name."""
    return _deduplicate_ignoring_case(doctors, "member_id", "specialty")


DIM_SPECIALTY = Dimension(
    name="dim_specialty",
    key="specialty_key",
    natural_key=["member_id"],
    sources=["doctors"],
    build=_build_specialties,
    identify=lambda specialty: [normalize_upper(specialty)],
)


def _city_natural_key(region: Column, city: Column) -> list[Column]:
    """Build a city's natural key: a 'region|city' id plus the name, needed because either value may contain '|'."""
    return [
        concat(coalesce_unknown(clean_text(region)), lit("|"), clean_text(city)),
        clean_text(city),
    ]


def _build_cities(*dfs: DataFrame) -> DataFrame:
    city_id, name = _city_natural_key(col("region"), col("city"))
    locations_df = union_by_name(df.select("region", "city") for df in dfs)
    region = coalesce_unknown(clean_text("region"))
    cities_df = locations_df.select(
        city_id.alias("city_id"), name.alias("name"), region.alias("region")
    )
    return cities_df.where("name IS NOT NULL").distinct()


DIM_CITY = Dimension(
    name="dim_city",
    key="city_key",
    natural_key=["city_id", "name"],
    sources=["customers", "doctors", "warehouses"],
    build=_build_cities,
    identify=_city_natural_key,
    describe=lambda city_id, name: {
        "city_id": coalesce_unknown(city_id),
        "name": coalesce_unknown(name),
    },
    links=[ForeignKey("region", DIM_REGION, ["region"])],
)


def _build_facilities(doctors: DataFrame) -> DataFrame:
    """Return one row per facility in the doctor records, taking the minimum name, region and city independently."""
    return _deduplicate_ignoring_case(
        doctors, "facility_id", "lpu_name", "region", "city"
    )


DIM_FACILITY = Dimension(
    name="dim_facility",
    key="facility_key",
    natural_key=["facility_id"],
    sources=["doctors"],
    build=_build_facilities,
    identify=lambda facility: [normalize_upper(facility)],
    # The minimum region and minimum city may come from different records, so the pair may not exist in dim_city.
    links=[
        ForeignKey("region", DIM_REGION, ["region"]),
        ForeignKey("city", DIM_CITY, ["region", "city"], may_dangle=True),
    ],
    keep_history=False,
)
