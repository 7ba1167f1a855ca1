"""End-to-end tests against a full warehouse built from the edge-case dataset through the CLI."""

import re
from collections import Counter
from datetime import date, datetime

import pytest

from pestle import cli
from pestle.functions.dates import CALENDAR_ATTRIBUTES
from pestle.jobs.cycle import reload_downstream
from pestle.jobs.gold import load_gold, replace_gold_table
from pestle.jobs.silver import load_silver
from pestle.load import LoadContext
from pestle.plans.gold import ENTITY_ATTRIBUTES, GOLD_LEVELS, OnDemandGold
from pestle.plans.marts import AGG_VISIT_MONTHLY
from pestle.plans.measures import MEASURES, evaluate_measures
from pestle.plans.silver import SILVER_TABLES, OnDemandSilver, get_downstream_tables
from pestle.queries.statements import read_statements
from pestle.reports import models, monitoring, promotion, safety, sales, stock
from pestle.sources.csv_files import read_csv
from tests.support import (
    MemorySource,
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)

STATEMENTS = read_statements()
# The reference query for ref_movement_type adds lookup columns that the stored key mapping table does not have.
TABLES_WITH_REFERENCE_SQL = STATEMENTS.keys() - {"ref_movement_type"}
JULY = date(2026, 7, 1)
LATER_LOAD = LoadContext("later", datetime(2026, 8, 14, 12))


def test_all_tables_are_logged_in_dependency_order(built):
    log = {entry.object_name: entry for entry in built.log.read("first").collect()}
    assert log.keys() == SILVER_TABLES.keys() | GOLD_LEVELS.keys()
    assert {entry.status for entry in log.values()} == {"Success"}
    for table in SILVER_TABLES.values():
        assert all(
            log[parent.name].finished_at <= log[table.name].started_at
            for parent in table.parents
        )
    assert max(log[name].finished_at for name in SILVER_TABLES) <= min(
        log[name].started_at for name in GOLD_LEVELS
    )


@pytest.fixture(scope="module")
def views(built):
    return built.create_views()


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in [*SILVER_TABLES, *GOLD_LEVELS]
        if name in TABLES_WITH_REFERENCE_SQL
    ],
)
def test_stored_tables_match_reference_sql(spark, views, odd_folder, name):
    columns, expected = run_sql(odd_folder, STATEMENTS[name])
    assert name in views
    assert_same_rows(spark.table(name).select(*columns).collect(), expected)


REPORTS = {
    "top_products_by_sales": lambda warehouse: sales.get_top_products(
        warehouse.gold, 2026
    ),
    "sales_by_region": lambda warehouse: sales.get_sales_by_region(
        warehouse.gold, JULY
    ),
    "rx_otc_by_quarter": lambda warehouse: sales.rx_otc_by_quarter(warehouse.gold),
    "client_measures_by_period": lambda warehouse: sales.summarize_clients_by_period(
        warehouse.gold
    ),
    "year_over_year": lambda warehouse: sales.year_over_year(warehouse.gold),
    "visits_by_rep": lambda warehouse: promotion.visits_by_rep(warehouse.gold, 2026, 7),
    "promo_vs_sales": lambda warehouse: promotion.promotion_vs_sales(
        warehouse.gold, 2026
    ),
    "doctor_coverage_measures": lambda warehouse: promotion.doctor_coverage(
        warehouse.gold
    ),
    "writeoffs_by_warehouse": lambda warehouse: stock.writeoffs_by_warehouse(
        warehouse.gold, 2026
    ),
    "serious_case_counts": lambda warehouse: safety.count_cases_by_year(warehouse.gold),
    "promo_response_fit": lambda warehouse: models.fit_promotion_response(
        warehouse.gold, date(2024, 1, 1), JULY
    ),
    "full_measure_catalogue": lambda warehouse: evaluate_measures(
        warehouse.gold, list(MEASURES), ["year_month", "rx_otc"]
    ),
    "quality_flag_summary": lambda warehouse: monitoring.quality_flags_by_month(
        warehouse.silver
    ),
    "unknown_member_summary": lambda warehouse: monitoring.unknown_member_counts(
        warehouse.silver
    ),
    "layer_reconciliation": lambda warehouse: monitoring.reconcile_sales(
        warehouse.bronze, warehouse.silver, warehouse.gold, LATER_LOAD.today
    ),
}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_on_stored_tables_match_reference_sql(built, odd_folder, name):
    assert_matches_sql(REPORTS[name](built), odd_folder, STATEMENTS[name])


def test_attributes_are_consistent_across_gold_silver_and_bronze(built):
    attributes = [
        *CALENDAR_ATTRIBUTES,
        *[name for names in ENTITY_ATTRIBUTES.values() for name in names],
        "currency",
    ]
    readers = [
        built.gold,
        OnDemandGold(built.silver),
        OnDemandGold(OnDemandSilver(built.bronze, LATER_LOAD.today)),
    ]
    stored_result, *on_demand_results = [
        Counter(
            evaluate_measures(
                gold, ["daily_packs"], attributes, {"fiscal_year": [2026, -1]}
            ).collect()
        )
        for gold in readers
    ]
    assert stored_result and on_demand_results == [stored_result, stored_result]


@pytest.mark.parametrize(
    ("measure", "is_live", "partition"),
    [
        ("sales_amount", False, "month_key"),
        ("daily_packs", False, "month_key"),
        ("sales_amount", True, "date_key"),
    ],
)
def test_period_filter_prunes_mart_and_fact_partitions(
    built, measure, is_live, partition
):
    gold = OnDemandGold(built.silver) if is_live else built.gold
    plan = get_physical_plan(
        evaluate_measures(gold, [measure], where={"fiscal_year": 2026})
    )
    assert re.search(rf"PartitionFilters: \[[^]]*{partition}", plan)


@pytest.mark.parametrize(
    ("attribute", "known", "unknown"),
    [
        ("region", "case_cnt", "qty_in"),
        ("employee_name", "visit_cnt", "prescriptions_cnt"),
        ("warehouse_name", "movement_cnt", "sales_per_visit"),
        ("calendar_date", "daily_packs", "sales_amount"),
    ],
)
def test_grouping_all_measures_returns_null_where_mart_lacks_attribute(
    built, attribute, known, unknown
):
    result_df = evaluate_measures(built.gold, list(MEASURES), [attribute])
    (total,) = evaluate_measures(built.gold, [known]).first()
    assert collect_sorted_tuples(
        result_df.selectExpr(f"sum({known})", f"count({unknown})")
    ) == [(total, 0)]


def test_failed_gold_write_leaves_existing_table_readable(copy):
    for name in ("agg_sales_monthly", "gold_dim_product"):
        table = copy.gold.tables[name]
        count_before = copy.gold.table(name).count()
        failing_df = (
            table.read()
            .drop("load_id", "load_time")
            .where("assert_true(product_key < 3) IS NULL")
        )
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            replace_gold_table(table, failing_df, LATER_LOAD)
        assert table.read().count() == count_before > 0


def test_coverage_is_null_unless_filtered_to_single_month(built):
    def get_doctors_covered(**filters):
        return evaluate_measures(
            built.gold, ["doctors_covered"], where=filters
        ).first()[0]

    assert (
        get_doctors_covered(year_month="2026-07")
        == get_doctors_covered(year_num=2026, month_num=[7])
        > 0
    )
    assert (
        get_doctors_covered(year_num=2026, month_name_short="JUL")
        == get_doctors_covered(month_year="JUL-2026")
        == get_doctors_covered(month_key=202607)
    )
    assert get_doctors_covered(year_num=2026) is None
    assert get_doctors_covered(year_month=["2026-07", "2026-08"]) is None


@pytest.mark.parametrize(
    ("measure", "attribute"),
    [
        ("sales_amount", "calendar_date"),
        ("visit_cnt", "warehouse_name"),
        ("profit", "year_num"),
    ],
)
def test_rejects_unsupported_measure_and_attribute_combination(
    built, measure, attribute
):
    with pytest.raises(ValueError):
        evaluate_measures(built.gold, [measure], [attribute])


def test_cli_exports_measures_and_prints_query_results(spark, built, tmp_path, capsys):
    warehouse_args = ["--warehouse", built.root]
    measures_args = [
        "measures",
        "sales_amount",
        "--by",
        "year_month",
        "--where",
        "year_num=2026",
    ]
    cli.main([*measures_args, "--csv", str(tmp_path), *warehouse_args])
    expected_df = sales.get_monthly_trend(built.gold, 2026)
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path), expected_df.schema)
    ) == collect_sorted_tuples(expected_df)
    cli.main(
        [
            "sql",
            "SELECT max(year_month) FROM gold_dim_date WHERE date_key > 0",
            *warehouse_args,
        ]
    )
    assert "2036-08" in capsys.readouterr().out
    cli.main(["history", "--table", "fct_sales", *warehouse_args])
    assert capsys.readouterr().out.count("Success") == 1


def test_cli_runs_query_without_warehouse(spark, odd_folder, capsys):
    cli.main(["query", "visit_mix", odd_folder])
    assert "EDetailing" in capsys.readouterr().out


def test_reloading_unchanged_source_rewrites_no_files(copy):
    files_before = list_data_files(f"{copy.root}/silver") | list_data_files(
        f"{copy.root}/control/watermarks"
    )
    load_silver(copy.bronze, copy, LATER_LOAD)
    assert (
        list_data_files(f"{copy.root}/silver")
        | list_data_files(f"{copy.root}/control/watermarks")
        == files_before
    )


def test_reload_modifies_only_root_and_downstream_tables(spark, copy):
    files_before = list_data_files(copy.root)
    source = MemorySource(
        spark, doctor_visits=[{"visit_id": "V", "activity_type": "Webinar"}]
    )
    assert reload_downstream(
        "doctor_visits", source, copy, LATER_LOAD, force_full=True
    ) == ["dim_activity_type", "fct_visit"]
    changed_tables = {
        path.relative_to(copy.root).parts[1]
        for path in files_before ^ list_data_files(copy.root)
    }
    assert changed_tables == {
        "doctor_visits",
        "dim_activity_type",
        "fct_visit",
        "load_log",
        "watermarks",
    }
    assert collect_sorted_tuples(copy.log.read("later"), "object_name") == [
        ("dim_activity_type",),
        ("fct_visit",),
    ]
    assert collect_sorted_tuples(
        copy.silver.select(SILVER_TABLES["fct_visit"], activity="activity_type.name")
    ) == [("Webinar",)]


@pytest.mark.parametrize(
    ("root", "dimensions"),
    [("dim_date", []), ("dim_atc_class", ["dim_product", "ref_product"])],
)
def test_reload_from_static_table_logs_exactly_its_downstream_tables(
    copy, root, dimensions
):
    reload_downstream(root, copy.bronze, copy, LATER_LOAD)
    logged_tables = [
        name for (name,) in collect_sorted_tuples(copy.log.read("later"), "object_name")
    ]
    assert logged_tables == sorted([*dimensions, *copy.silver.facts])


def test_gold_load_rerun_still_reports_restatements(spark, copy, monkeypatch):
    mart = AGG_VISIT_MONTHLY
    monkeypatch.setattr("pestle.jobs.gold.GOLD_LEVELS", {mart.name: 1})
    monkeypatch.setattr(
        type(spark.range(0)), "createOrReplaceTempView", lambda *_: None
    )
    published_rows = collect_sorted_tuples(
        copy.gold.table(mart.name).where("year_month = '2026-07'"),
        *mart.grain,
        "visit_cnt",
    )
    visits_table = copy.silver.facts["fct_visit"]
    visits_table.overwrite(visits_table.read().where("month_key != 202607"))
    for _ in range(2):
        load_gold(copy, LATER_LOAD, keep_earlier=[mart.name])
    restated_rows = collect_sorted_tuples(
        monitoring.find_restatements(copy, mart, ["visit_cnt"])
    )
    assert published_rows and restated_rows == [
        (JULY, *row, 0) for row in published_rows
    ]


def test_cli_collapse_switches_dimension_to_scd1(copy):
    cli.main(["collapse", "dim_doctor", "--warehouse", copy.root])
    assert (
        not copy.silver.dimensions["dim_doctor"].keep_history
        and copy.silver.dimensions["dim_product"].keep_history
    )


def test_reload_rejects_unknown_root_before_writing(spark, warehouse):
    with pytest.raises(ValueError, match="neither"):
        reload_downstream("invoices", MemorySource(spark), warehouse, LATER_LOAD)
    assert not list_data_files(warehouse.root)


@pytest.mark.parametrize(
    ("root", "count"),
    [
        ("sales_orders", 1),
        ("products", 8),
        ("customers", 16),
        ("adverse_events", 17),
        ("ref_product", 6),
    ],
)
def test_shared_dimensions_widen_reload_scope(root, count):
    assert len(get_downstream_tables(root)) == count
