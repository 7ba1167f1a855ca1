"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

from __future__ import annotations

import argparse
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pestle.jobs.bronze import AuditMetadata, append_to_bronze, copy_to_bronze
from pestle.jobs.cycle import reload_downstream, run_pipeline
from pestle.jobs.gold import load_gold
from pestle.jobs.history import HISTORIES, backfill_history
from pestle.jobs.quality_gate import DEFAULT_REJECTION_FLAGS, QualityGate
from pestle.jobs.repair import fact_drift, repair_fact, repair_unknown_keys
from pestle.jobs.silver import load_silver
from pestle.jobs.static import DICTIONARY_TABLES, add_codes, extend_calendar
from pestle.jobs.warehouse import BY_DAY, BY_MONTH, Warehouse
from pestle.load import LoadContext, utc_now
from pestle.plans.calendar import CALENDAR_TABLE
from pestle.plans.facts import FACTS, QUALITY_FLAGS
from pestle.plans.marts import ALL_MARTS, MEMBER_SETS
from pestle.plans.measures import MEASURES, evaluate_distinct_count, evaluate_measures
from pestle.plans.silver import DIMENSIONS, SILVER_TABLES
from pestle.queries.catalogue import QUERIES
from pestle.reports.monitoring import load_history, find_restatements
from pestle.session import get_session
from pestle.sources.csv_files import write_csv
from pestle.sources.readers import FileSource, JdbcSource, Source
from pestle.sources.schemas import SOURCE_TABLES
from pestle.streaming.facts import FactStream
from pestle.streaming.stock_flows import StockFlowStream

STOCK_FLOWS = "stock_flows"
FACT_PARTITION_SCHEMES = {"day": BY_DAY, "month": BY_MONTH}


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _parse_typed_value(text: str, sql_type: str) -> str | int | bool:
    if sql_type != "boolean":
        return text if sql_type == "string" else int(text)
    if text not in ("true", "false"):
        raise ValueError(f"expected true or false, got {text!r}")
    return text == "true"


def _load(args: argparse.Namespace) -> LoadContext:
    return LoadContext(args.load_id or uuid.uuid4().hex, args.time or utc_now())


def _build_source(args: argparse.Namespace, warehouse: Warehouse) -> Source:
    options = dict(args.option)
    if args.source.startswith("jdbc:"):
        return JdbcSource(warehouse.spark, {"url": args.source, **options}, args.schema)
    return FileSource(warehouse.spark, args.source, args.format, options)


def _warehouse(args: argparse.Namespace, spark: SparkSession) -> Warehouse:
    return Warehouse(spark, args.warehouse, FACT_PARTITION_SCHEMES[args.facts_by])


def _output_results(df: DataFrame, args: argparse.Namespace) -> None:
    if args.csv:
        write_csv(df, args.csv)
    else:
        df.show(args.show, truncate=False)


def _run_bronze(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Copy the source tables to bronze."""
    source = _build_source(args, warehouse)
    audit_metadata = AuditMetadata(
        _load(args), args.executor_run_id, args.business_time
    )
    if args.mode == "append":
        append_to_bronze(source, warehouse, audit_metadata, args.table)
    else:
        copy_to_bronze(
            source,
            warehouse,
            audit_metadata,
            args.table,
            via_staging=args.mode == "staged",
        )


def _silver(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Merge dimensions and load facts from bronze into silver."""
    options = dict(
        force_full=args.force_full, only=args.only, lookback=args.lookback_days
    )
    load_silver(
        warehouse.bronze, warehouse, _load(args), without=args.without, **options
    )


def _get_gold_options(args: argparse.Namespace) -> dict:
    return {
        name: getattr(args, name)
        for name in ("keep_earlier", "changed_months", "add_sets")
    }


def _run_gold(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Rebuild the reporting tables from silver, or refresh only the changed months of each mart."""
    load_gold(warehouse, _load(args), **_get_gold_options(args))


def _run_all_layers(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Run the bronze, silver and gold loads in order."""
    options = dict(
        force_full=args.force_full,
        lookback=args.lookback_days,
        **_get_gold_options(args),
    )
    run_pipeline(_build_source(args, warehouse), warehouse, _load(args), **options)


def _run_quality_gate(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Quarantine flagged fact rows, publish validated marts without them, and report the impact."""
    gate = QualityGate(warehouse.silver, warehouse, args.flags)
    gate.publish(_load(args))
    _output_results(gate.effect().orderBy("rejected_rows", ascending=False), args)


def _run_reload(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Reload the silver tables downstream of a given table."""
    source = _build_source(args, warehouse)
    options = dict(force_full=args.force_full, without=args.without)
    reload_downstream(args.root, source, warehouse, _load(args), **options)


def _run_add_code(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Add a code to a dictionary table, reload its dependent tables, and report the number of repaired rows."""
    load = _load(args)
    column_types = DICTIONARY_TABLES[args.dictionary].types
    if len(args.values) != len(column_types):
        raise ValueError(
            f"an entry of {args.dictionary} has these values: {', '.join(column_types)}"
        )
    add_codes(
        args.dictionary,
        [list(map(_parse_typed_value, args.values, column_types.values()))],
        warehouse,
        load,
    )
    _output_results(
        repair_unknown_keys(
            args.dictionary, warehouse.bronze, warehouse, load, args.without
        ),
        args,
    )


def _run_extend_calendar(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Extend the calendar to an earlier start date, reload the facts, and report the number of repaired rows."""
    load = _load(args)
    extend_calendar(warehouse, load, args.first_day)
    _output_results(
        repair_unknown_keys(
            CALENDAR_TABLE, warehouse.bronze, warehouse, load, args.without
        ),
        args,
    )


def _run_drift_check(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """List the rows where a stored fact table differs from bronze, and optionally reload it."""
    job = repair_fact if args.repair else fact_drift
    fact = SILVER_TABLES[args.fact]
    drift_df = job(
        fact, warehouse.bronze, warehouse, _load(args), args.columns, args.without
    )
    json_exprs = [f"to_json({side}) AS {side}" for side in ("stored", "source")]
    _output_results(drift_df.selectExpr(*fact.grain, "drift", *json_exprs), args)


def _show_restatements(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """List the mart metrics that have changed since the snapshot taken with --keep-earlier."""
    _output_results(
        find_restatements(warehouse, ALL_MARTS[args.mart], args.figures), args
    )


def _run_collapse_history(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Permanently drop a dimension's expired versions and switch it to in-place updates (SCD Type 1)."""
    warehouse.silver.dimensions[args.dimension].collapse_history()


def _run_backfill(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Backfill an entity's history from the source's audit trail into history/<entity>."""
    path = f"{warehouse.root}/history/{args.entity}"
    source = _build_source(args, warehouse)
    backfill_history(args.entity, source, path, args.at, allow_empty=args.allow_empty)


def _run_stream(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Stream new files from the source directory into a fact table or the monthly stock flows."""
    options = dict(format=args.format, options=dict(args.option), without=args.without)
    if args.target == STOCK_FLOWS:
        stream = StockFlowStream(args.source, warehouse, **options)
    else:
        stream = FactStream(
            SILVER_TABLES[args.target], args.source, warehouse, **options
        )
    stream.start(args.every).awaitTermination()


def _parse_filters(args: argparse.Namespace) -> dict[str, list[str]]:
    filters: dict[str, list[str]] = {}
    for attribute, value in args.where:
        filters.setdefault(attribute, []).append(value)
    return filters


def _run_measures(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Evaluate business measures on the gold layer."""
    result_df = evaluate_measures(
        warehouse.gold, args.measures, args.by, _parse_filters(args)
    )
    _output_results(result_df.orderBy(*args.by) if args.by else result_df, args)


def _run_distinct_count(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Compute exact distinct counts of clients or doctors from the monthly sets stored with --add-sets."""
    result_df = evaluate_distinct_count(
        warehouse.gold, MEMBER_SETS[args.sets], "members", args.by, _parse_filters(args)
    )
    _output_results(result_df.orderBy(*args.by) if args.by else result_df, args)


def _run_sql(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Run a SQL query over the silver and gold tables."""
    warehouse.create_views()
    _output_results(warehouse.spark.sql(args.query), args)


def _show_load_history(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Show the load log, newest first, with the current watermarks."""
    history_df = load_history(warehouse, args.load_id, args.table)
    _output_results(history_df.orderBy("started_at", ascending=False), args)


def _run_query(args: argparse.Namespace, spark: SparkSession) -> None:
    """Run a predefined query directly on a directory of source tables."""
    _output_results(QUERIES[args.name](spark, args.folder), args)


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(9))
    (
        session,
        load,
        source,
        full_refresh,
        lookback,
        partial_load,
        marts,
        slicing,
        output,
    ) = parent_parsers
    session.add_argument(
        "--master", help="such as 'local[*]'; leave it out under spark-submit"
    )
    session.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        help="a Spark setting, NAME=VALUE",
    )
    load.add_argument("--load-id", help="default: a random id")
    load.add_argument(
        "--time",
        type=datetime.fromisoformat,
        help="the load's time, UTC unless it has an offset",
    )
    source.add_argument("--source", required=True, help="a folder or a JDBC URL")
    source.add_argument(
        "--format", default="parquet", help="format of the source files"
    )
    source.add_argument("--schema", help="database schema of a JDBC source")
    source.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        help="a Spark reader option, NAME=VALUE",
    )
    full_refresh.add_argument(
        "--force-full",
        action="store_true",
        help="rebuild the facts instead of upserting",
    )
    lookback.add_argument(
        "--lookback-days",
        type=_parse_days,
        default=timedelta(0),
        help="reach behind the watermarks",
    )
    partial_load.add_argument(
        "--without",
        nargs="+",
        default=[],
        metavar="DIMENSION",
        help="may be missing; keys stay -1",
    )
    marts.add_argument(
        "--changed-months",
        action="store_true",
        help="replace only the months that differ",
    )
    marts.add_argument(
        "--add-sets",
        nargs="+",
        default=[],
        choices=MEMBER_SETS,
        help="keep these from now on",
    )
    marts.add_argument(
        "--keep-earlier",
        nargs="+",
        default=[],
        choices=ALL_MARTS,
        metavar="MART",
        help="copy it first",
    )
    slicing.add_argument("--by", nargs="+", default=[], metavar="ATTRIBUTE")
    slicing.add_argument(
        "--where",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="ATTRIBUTE=VALUE",
    )
    output.add_argument(
        "--csv", metavar="FOLDER", help="export the whole result instead of showing it"
    )
    output.add_argument("--show", type=int, default=50, metavar="ROWS")

    parser = argparse.ArgumentParser(prog="pestle", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[*parents, session],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.add_argument(
            "--warehouse", required=True, help="root folder of the warehouse"
        )
        subparser.add_argument(
            "--facts-by",
            choices=FACT_PARTITION_SCHEMES,
            default="day",
            help="partitions of new facts",
        )
        subparser.set_defaults(
            run=lambda args, spark: handler(args, _warehouse(args, spark))
        )
        return subparser

    add_command("cycle", _run_all_layers, load, source, full_refresh, lookback, marts)
    bronze_parser = add_command("bronze", _run_bronze, load, source)
    bronze_parser.add_argument("--table", choices=SOURCE_TABLES, help="default: all")
    bronze_parser.add_argument(
        "--mode", choices=["replace", "staged", "append"], default="replace"
    )
    bronze_parser.add_argument(
        "--executor-run-id", help="the calling orchestrator's run id"
    )
    bronze_parser.add_argument("--business-time", type=datetime.fromisoformat)
    silver_parser = add_command(
        "silver", _silver, load, full_refresh, lookback, partial_load
    )
    silver_parser.add_argument(
        "--only", nargs="+", choices=SILVER_TABLES, metavar="TABLE"
    )
    add_command("gold", _run_gold, load, marts)
    gate_parser = add_command("gate", _run_quality_gate, load, output)
    gate_parser.add_argument(
        "--flags",
        nargs="+",
        default=DEFAULT_REJECTION_FLAGS,
        choices=QUALITY_FLAGS,
        help="what rejects a row",
    )
    add_command(
        "reload", _run_reload, load, source, full_refresh, partial_load
    ).add_argument("root", help="a source table or silver table")
    add_code_parser = add_command("add-code", _run_add_code, load, partial_load, output)
    add_code_parser.add_argument("dictionary", choices=DICTIONARY_TABLES)
    add_code_parser.add_argument(
        "values",
        nargs="+",
        metavar="VALUE",
        help="the code, its name and any further columns",
    )
    extend_calendar_parser = add_command(
        "extend-calendar", _run_extend_calendar, load, partial_load, output
    )
    extend_calendar_parser.add_argument("first_day", type=date.fromisoformat)
    drift_parser = add_command("drift", _run_drift_check, load, partial_load, output)
    drift_parser.add_argument("fact", choices=[fact.name for fact in FACTS])
    drift_parser.add_argument(
        "--columns",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="default: all but the load's stamps",
    )
    drift_parser.add_argument(
        "--repair",
        action="store_true",
        help="then reload the fact and check that nothing differs",
    )
    restated_parser = add_command("restated", _show_restatements, output)
    restated_parser.add_argument("mart", choices=ALL_MARTS)
    restated_parser.add_argument("figures", nargs="+", metavar="COLUMN")
    collapse_parser = add_command("collapse", _run_collapse_history)
    collapse_parser.add_argument(
        "dimension", choices=[table.name for table in DIMENSIONS], metavar="DIMENSION"
    )
    backfill_parser = add_command("backfill", _run_backfill, source)
    backfill_parser.add_argument("entity", choices=HISTORIES)
    backfill_parser.add_argument(
        "--at",
        nargs="+",
        type=datetime.fromisoformat,
        required=True,
        help="the snapshot times",
    )
    backfill_parser.add_argument(
        "--allow-empty",
        action="store_true",
        help="accept times before the first record",
    )
    stream_parser = add_command("stream", _run_stream, source, partial_load)
    stream_parser.add_argument(
        "target", choices=[*[fact.name for fact in FACTS], STOCK_FLOWS]
    )
    stream_parser.add_argument(
        "--every",
        help="keep running and look for files this often, such as '5 minutes'",
    )
    measures_parser = add_command("measures", _run_measures, slicing, output)
    measures_parser.add_argument(
        "measures", nargs="+", choices=MEASURES, metavar="MEASURE"
    )
    add_command("distinct", _run_distinct_count, slicing, output).add_argument(
        "sets", choices=MEMBER_SETS
    )
    add_command("sql", _run_sql, output).add_argument("query")
    history_parser = add_command("history", _show_load_history, output)
    history_parser.add_argument("--load-id")
    history_parser.add_argument("--table")

    query_parser = subparsers.add_parser(
        "query",
        parents=[output, session],
        help=_run_query.__doc__,
        description="\n".join(
            f"{name}: {query_fn.__doc__}" for name, query_fn in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("folder")
    query_parser.set_defaults(run=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pestle").setLevel(logging.INFO)
    args.run(args, get_session(args.master, dict(args.conf)))
