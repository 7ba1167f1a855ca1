import random
import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet
import pytest

from pestle.jobs.bookmarks import FingerprintCheckpoint
from pestle.jobs.bronze import AuditMetadata, copy_to_bronze
from pestle.jobs.silver import MissingDimensionError, load_silver
from pestle.jobs.static import add_codes
from pestle.jobs.warehouse import Warehouse
from pestle.load import LoadContext
from pestle.plans.facts import FCT_ADVERSE_EVENT, FCT_SALES
from pestle.plans.silver import OnDemandSilver
from pestle.sources import deliveries
from pestle.sources.fact_table import FactTable
from pestle.sources.readers import FileSource
from pestle.streaming.facts import FactStream
from pestle.streaming.stock_flows import StockFlowStream
from tests.support import (
    ALL_DIMENSION_NAMES,
    MemorySource,
    list_data_files,
    count_written_rows,
    collect_sorted_tuples,
    unreadable,
    write_file,
)

NOW = datetime(2026, 8, 14, 9)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.mark.parametrize(
    "fact", [FCT_SALES, FCT_ADVERSE_EVENT], ids=lambda fact: fact.name
)
def test_overlapping_out_of_order_micro_batches_match_batch_result(
    spark, odd_folder, warehouse, landing, fact
):
    rows = pyarrow.parquet.read_table(
        f"{odd_folder}/{fact.source.name}.parquet"
    ).to_pylist()
    random.Random(3).shuffle(rows)
    micro_batches = [rows[0::3] + rows[:20] * 2, rows[1::3], [], rows[2::3] + rows[:40]]
    for batch_id, micro_batch in enumerate(micro_batches):
        write_file(landing / f"{batch_id}.parquet", fact.source.name, micro_batch)
        reopened = Warehouse(spark, warehouse.root)
        FactStream(
            fact, str(landing), reopened, clock=lambda: NOW, without=ALL_DIMENSION_NAMES
        ).catch_up()
    expected_df = (
        OnDemandSilver(FileSource(spark, odd_folder), NOW.date())
        .rows(fact)
        .withColumnRenamed("row_id", "row_key")
    )
    assert collect_sorted_tuples(
        warehouse.silver.rows(fact), *expected_df.columns
    ) == collect_sorted_tuples(expected_df)
    assert warehouse.bronze.deliveries[fact.source.name].read().count() == sum(
        map(len, micro_batches)
    )


@pytest.mark.parametrize("limit", ["10m", "512"])
def test_micro_batch_ranks_only_duplicate_ids(
    spark, warehouse, landing, monkeypatch, set_broadcast_limit, limit
):
    def make_micro_batch(order_lines):
        records = [
            {"row_id": row_id, "order_line_id": f"L{line}"}
            for row_id, line in order_lines
        ]
        return MemorySource(spark, sales_orders=records).read("sales_orders")

    def spy_on_ranking(existing_df, incoming_df):
        ranked_counts.append(incoming_df.count())
        return FactStream._winners(stream, existing_df, incoming_df)

    set_broadcast_limit(limit)
    stream = FactStream(
        FCT_SALES,
        str(landing),
        warehouse,
        clock=lambda: NOW,
        without=ALL_DIMENSION_NAMES,
    )
    ranked_counts = []
    monkeypatch.setattr(stream, "_winners", spy_on_ranking)
    first_batch = [(1000 + line, line) for line in range(100)]
    second_batch = [(2000 * (line % 2) + line, line) for line in range(60, 600)] + [
        (5000, 599)
    ]
    stream.take_delivery(make_micro_batch(first_batch), 0)
    stream.take_delivery(make_micro_batch(second_batch), 1)
    assert ranked_counts[0] == 0 and 42 <= ranked_counts[1] < 60
    expected_df = FCT_SALES.build(
        make_micro_batch(first_batch + second_batch), NOW.date()
    ).withColumnRenamed("row_id", "row_key")
    assert collect_sorted_tuples(
        warehouse.silver.rows(FCT_SALES), *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


def test_replay_is_idempotent_and_updated_row_is_upserted(spark, warehouse, landing):
    def make_micro_batch(**values):
        return MemorySource(
            spark, sales_orders=[{"order_line_id": "L", **values}]
        ).read("sales_orders")

    stream = FactStream(FCT_SALES, str(landing), warehouse, without=ALL_DIMENSION_NAMES)
    stream.take_delivery(make_micro_batch(status="NEW"), 0)
    rows_before = collect_sorted_tuples(warehouse.silver.rows(FCT_SALES))
    stream.take_delivery(make_micro_batch(status="NEW"), 0)
    assert collect_sorted_tuples(warehouse.silver.rows(FCT_SALES)) == rows_before
    assert warehouse.bronze.deliveries["sales_orders"].read().count() == 1
    stream.take_delivery(make_micro_batch(status="SHIPPED", updated_at=NOW), 1)
    assert collect_sorted_tuples(
        warehouse.silver.rows(FCT_SALES), "status", "is_src_duplicate"
    ) == [("SHIPPED", False)]


@pytest.mark.parametrize(
    "step",
    [(FactTable, "_swap_in"), (FingerprintCheckpoint, "stale_months")],
    ids=["fact", "totals"],
)
def test_superseded_movement_is_removed_from_its_month_despite_interrupted_write(
    warehouse, landing, monkeypatch, step
):
    def write_movement(row_id, month, quantity):
        movement = {
            "row_id": row_id,
            "movement_id": "M",
            "movement_type": "Прихід",
            "quantity": quantity,
        }
        movement["movement_date"] = datetime(2026, month, 5)
        write_file(landing / f"{row_id}.parquet", "inventory_movements", [movement])

    def simulate_crash(*_):
        raise OSError("power cut")

    stream = StockFlowStream(str(landing), warehouse, without=ALL_DIMENSION_NAMES)
    write_movement(row_id=2, month=1, quantity=10)
    stream.catch_up()
    assert collect_sorted_tuples(
        stream.totals.read(), "month_start", "movement_cnt", "qty_net"
    ) == [(date(2026, 1, 1), 1, 10)]
    write_movement(row_id=1, month=2, quantity=7)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(*step, simulate_crash)
        stream.catch_up()
    stream.catch_up()
    assert collect_sorted_tuples(
        stream.totals.read(), "month_start", "movement_cnt", "qty_net"
    ) == [(date(2026, 2, 1), 1, 7)]
    assert collect_sorted_tuples(
        warehouse.silver.rows(stream.fact), "row_key", "is_src_duplicate"
    ) == [(1, True)]


def test_totals_are_backfilled_from_existing_movements(spark, warehouse, landing):
    def make_source(month):
        record = {
            "row_id": month,
            "movement_id": f"M{month}",
            "movement_date": datetime(2026, month, 5),
        }
        return MemorySource(spark, inventory_movements=[record])

    load_silver(
        make_source(1),
        warehouse,
        LoadContext("batch", NOW),
        only=["fct_inventory_movement"],
        without=ALL_DIMENSION_NAMES,
    )
    stream = StockFlowStream(str(landing), warehouse, without=ALL_DIMENSION_NAMES)
    stream.take_delivery(make_source(2).read("inventory_movements"), 0)
    assert collect_sorted_tuples(stream.totals.read(), "month_start") == [
        (date(2026, 1, 1),),
        (date(2026, 2, 1),),
    ]


def test_micro_batch_preserves_totals_of_other_groups_in_same_month(
    spark, warehouse, landing
):
    stream = StockFlowStream(str(landing), warehouse, without=ALL_DIMENSION_NAMES)
    for batch_id, product_id in enumerate([None, "P", None], start=1):
        movement = {
            "row_id": batch_id,
            "movement_id": f"M{batch_id}",
            "product_id": product_id,
            "movement_type": "IN",
        }
        movement |= {
            "quantity": 10**batch_id,
            "movement_date": datetime(2026, 1, batch_id),
        }
        stream.take_delivery(
            MemorySource(spark, inventory_movements=[movement]).read(
                "inventory_movements"
            ),
            batch_id,
        )
    assert collect_sorted_tuples(stream.totals.read(), "product_id", "qty_in") == [
        (None, 1010),
        ("P", 100),
    ]


def test_stream_raises_when_dimensions_are_missing(spark, warehouse, landing):
    with pytest.raises(MissingDimensionError):
        FactStream(FCT_SALES, str(landing), warehouse).take_delivery(
            MemorySource(spark).read("sales_orders"), 0
        )


def test_full_load_keeps_rows_streamed_since_bronze_reload_and_resolves_their_keys(
    spark, warehouse, landing
):
    def run_full_load(source, source_table):
        copy_to_bronze(
            source,
            warehouse,
            AuditMetadata(LoadContext("copy", NOW)),
            only=source_table,
        )
        table_names = ["dim_client_account", "ref_client_account", "fct_sales"]
        load_silver(
            warehouse.bronze,
            warehouse,
            LoadContext("full", NOW),
            force_full=True,
            only=table_names,
            without=ALL_DIMENSION_NAMES,
        )
        return collect_sorted_tuples(
            warehouse.silver.rows(FCT_SALES),
            "order_line_id",
            "customer_ref_key",
            "is_src_duplicate",
        )

    shared_line = {"row_id": 1, "order_line_id": "both"}
    order_lines = [
        shared_line,
        {
            "row_id": 2,
            "order_line_id": "streamed",
            "customer_id": "C",
            "updated_at": NOW,
        },
    ]
    stream = FactStream(FCT_SALES, str(landing), warehouse, without=ALL_DIMENSION_NAMES)
    stream.take_delivery(
        MemorySource(spark, sales_orders=order_lines).read("sales_orders"), 0
    )
    source = MemorySource(
        spark, customers=[{"customer_id": "C"}], sales_orders=[shared_line]
    )
    expected = [("both", -1, False), ("streamed", 1, False)]
    assert run_full_load(source, "customers") == expected
    assert warehouse.watermarks.get("fct_sales") == NOW
    assert run_full_load(source, "sales_orders") == expected[:1]
    stream.take_delivery(
        MemorySource(spark, sales_orders=order_lines).read("sales_orders"), 1
    )
    assert run_full_load(source, "customers") == expected
    assert warehouse.watermarks.get("fct_sales") == NOW


def test_stream_resumes_after_full_load_and_resolves_new_dimension_code(
    spark, warehouse, landing
):
    def ingest_order_line(row_id, order_line_id):
        record = {"row_id": row_id, "order_line_id": order_line_id, "currency": "PLN"}
        write_file(landing / f"{row_id}.parquet", "sales_orders", [record])
        stream.catch_up()

    stream = FactStream(FCT_SALES, str(landing), warehouse, without=ALL_DIMENSION_NAMES)
    weekly_load = LoadContext("weekly", NOW)
    ingest_order_line(1, "early")
    batch_warehouse = Warehouse(spark, warehouse.root)
    load_silver(
        batch_warehouse.bronze,
        batch_warehouse,
        weekly_load,
        force_full=True,
        only=["fct_sales"],
        without=ALL_DIMENSION_NAMES,
    )
    add_codes("dim_currency", [("PLN", "zł")], batch_warehouse, weekly_load)
    ingest_order_line(2, "late")
    order_lines = collect_sorted_tuples(
        warehouse.silver.rows(FCT_SALES), "order_line_id", "load_id", "currency_key"
    )
    assert order_lines == [("early", "weekly", -1), ("late", "delivery-1", 4)]


def make_movements_source(spark, *months):
    """Return a source with one inventory movement per month, using the month number as its row ID."""
    month_timestamps = [(month, datetime(2026, month, 5)) for month in months]
    records = [
        {
            "row_id": month,
            "movement_id": f"M{month}",
            "movement_date": ts,
            "updated_at": ts,
        }
        for month, ts in month_timestamps
    ]
    return MemorySource(spark, inventory_movements=records)


def process_micro_batch(stream, batch_id, *months):
    stream.take_delivery(
        make_movements_source(stream.warehouse.spark, *months).read(
            "inventory_movements"
        ),
        batch_id,
    )


def reload_bronze(warehouse, *months):
    copy_to_bronze(
        make_movements_source(warehouse.spark, *months),
        warehouse,
        AuditMetadata(LoadContext("copy")),
        only="inventory_movements",
    )


def run_batch_load(warehouse, **load_options):
    reopened = Warehouse(warehouse.spark, warehouse.root)
    table_names = ["fct_inventory_movement"]
    load_silver(
        reopened.bronze,
        reopened,
        LoadContext("batch", NOW),
        only=table_names,
        without=ALL_DIMENSION_NAMES,
        **load_options,
    )


def check_stored_months(stream):
    """Assert that the monthly totals match the stored movements, and return their month numbers."""
    months = [
        month
        for (month,) in collect_sorted_tuples(
            stream.warehouse.silver.rows(stream.fact), "row_key"
        )
    ]
    assert collect_sorted_tuples(stream.totals.read(), "month_key", "movement_cnt") == [
        (202600 + month, 1) for month in months
    ]
    return months


def test_bronze_reload_expires_earlier_micro_batches_and_totals_stay_in_sync(
    warehouse, landing
):
    stream = StockFlowStream(str(landing), warehouse, without=ALL_DIMENSION_NAMES)
    process_micro_batch(stream, 0, 1, 2)
    reload_bronze(warehouse, 1, 3)
    run_batch_load(warehouse)
    assert check_stored_months(stream) == [1, 2, 3]
    process_micro_batch(stream, 1, 4)
    run_batch_load(warehouse, force_full=True)
    assert check_stored_months(stream) == [1, 3, 4]

    files_before = list_data_files(warehouse.root)
    process_micro_batch(stream, 0, 1, 2)
    assert list_data_files(warehouse.root) == files_before
    process_micro_batch(stream, 1, 4)
    assert check_stored_months(stream) == [1, 3, 4]
    assert collect_sorted_tuples(stream.deliveries.read(), "row_id", "delivery_id") == [
        (4, 1)
    ]


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_first_batch_load_after_streaming_writes_only_fact_and_index(
    spark, warehouse, landing, set_broadcast_limit, limit
):
    def make_source(movement_ids):
        records = [
            {"row_id": row_id, "movement_id": movement_id, "movement_date": NOW}
            for row_id, movement_id in movement_ids.items()
        ]
        return MemorySource(
            spark,
            inventory_movements=[record | {"updated_at": NOW} for record in records],
        )

    set_broadcast_limit(limit)
    stream = StockFlowStream(str(landing), warehouse, without=ALL_DIMENSION_NAMES)
    shared_ids = {n: f"M{n}" for n in range(1000)}
    stream.take_delivery(
        make_source(shared_ids | {2000: "only streamed", 2001: None}).read(
            "inventory_movements"
        ),
        0,
    )
    batch_source = make_source(
        shared_ids | {3000: "only copied", 3001: None, 3002: "M7"}
    )
    copy_to_bronze(
        batch_source,
        warehouse,
        AuditMetadata(LoadContext("copy")),
        only="inventory_movements",
    )
    rows_written = count_written_rows(spark, lambda: run_batch_load(warehouse))
    assert collect_sorted_tuples(
        warehouse.silver.rows(stream.fact), "row_key", "load_id", "is_src_duplicate"
    ) == [
        *[(row_id, "batch", row_id == 7) for row_id in shared_ids],
        (2000, "delivery-0", False),
        (2001, "delivery-0", False),
        (3000, "batch", False),
    ]
    assert collect_sorted_tuples(
        stream.totals.read(), "month_start", "movement_cnt"
    ) == [(date(2026, 8, 1), 1003)]
    assert warehouse.watermarks.get(stream.fact.name) == NOW
    assert rows_written < 2 * 1003 + 100


def test_micro_batch_is_retained_after_concurrent_or_failed_bronze_reload(
    spark, warehouse, landing
):
    class SlowSource(MemorySource):
        def read(self, table):
            process_micro_batch(stream, 1, 2)
            return super().read(table)

    stream = StockFlowStream(str(landing), warehouse, without=ALL_DIMENSION_NAMES)
    process_micro_batch(stream, 0, 1)
    copy_to_bronze(
        SlowSource(spark),
        warehouse,
        AuditMetadata(LoadContext("slow")),
        only="inventory_movements",
    )
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        copy_to_bronze(
            FileSource(spark, str(landing)),
            warehouse,
            AuditMetadata(LoadContext("lost")),
            only="inventory_movements",
        )
    run_batch_load(warehouse, force_full=True)
    assert check_stored_months(stream) == [2]


def test_micro_batches_are_compacted_and_expired_files_are_deleted_without_being_read(
    spark, warehouse, monkeypatch
):
    def list_input_dirs():
        return {Path(file_path).parent for file_path in batch_store.read().inputFiles()}

    monkeypatch.setattr(deliveries, "MAX_RECENT", 2)
    batch_store = warehouse.bronze.deliveries["inventory_movements"]
    for batch_id in range(1, 9):
        batch_store.keep(
            make_movements_source(spark, batch_id).read("inventory_movements"), batch_id
        )
        assert len(list_input_dirs()) <= 3
    run_batch_load(warehouse, force_full=True)
    assert len(list_input_dirs()) == 1 and collect_sorted_tuples(
        batch_store.read(), "row_id", "delivery_id"
    ) == [(n, n) for n in range(1, 9)]

    (compacted_dir,) = list_input_dirs()
    expired_files = list_data_files(str(compacted_dir).removeprefix("file:"))
    reload_bronze(warehouse, 1)
    with unreadable(expired_files):
        assert not batch_store.exists() and batch_store.read().isEmpty()
    run_batch_load(warehouse, force_full=True)
    assert (
        not expired_files & list_data_files(warehouse.root)
        and batch_store.last_id() == 8
    )


def test_stream_with_new_checkpoint_is_not_treated_as_replay(warehouse, landing):
    stream = FactStream(FCT_SALES, str(landing), warehouse, without=ALL_DIMENSION_NAMES)
    write_file(
        landing / "1.parquet", "sales_orders", [{"row_id": 1, "order_line_id": "early"}]
    )
    stream.catch_up()
    stream.deliveries.retire(0)
    shutil.rmtree(stream.checkpoint_folder)
    write_file(
        landing / "2.parquet", "sales_orders", [{"row_id": 2, "order_line_id": "late"}]
    )
    stream.catch_up()
    order_lines = collect_sorted_tuples(
        warehouse.silver.rows(FCT_SALES), "order_line_id", "load_id"
    )
    assert order_lines == [("early", "delivery-0"), ("late", "delivery-1")]
