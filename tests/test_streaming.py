"""Tests that streaming jobs produce exact results from incremental input after a mid-batch failure and restart."""

import shutil
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import building
from tests.awkward_data import generate_edge_case_tables
from tests.comparing import (
    assert_frames_equal,
    measure_io_bytes,
    measure_peak_task_memory,
    query,
    collect_sorted_rows,
    count_input_rows,
    count_shuffled_rows,
)
from tillroll.plans.cleaning_sql import CLEAN_LINES, REJECTED_LINES
from tillroll.plans.normalize_sql import PRICED_LINES
from tillroll.sources.dataset import Dataset
from tillroll.sources.lines import SOURCE_HEADERS
from tillroll.streaming import customers, inbox, lines, state
from tillroll.warehouse.schema import REJECTED_FILES
from tillroll.warehouse.table import Table


@pytest.fixture
def play(monkeypatch):
    """Run a job after each input batch. The second run fails just after writing the given table and is retried."""
    monkeypatch.setattr(state, "COMPACT_EVERY", 1)

    def run_batches(start_query, batch_writers, fail_after: str) -> None:
        original_publish = Table._publish

        def publish_and_fail(table, staged, target):
            original_publish(table, staged, target)
            if table.spec.name == fail_after:
                raise OSError("power cut")

        for batch_index, write_batch in enumerate(batch_writers):
            write_batch()
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="power cut"
                ):
                    patch.setattr(Table, "_publish", publish_and_fail)
                    start_query().awaitTermination()
            start_query().awaitTermination()

    return run_batches


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "inbox")


def make_batch_writers(df, folder: str, *predicates: str) -> list:
    return [
        lambda predicate=predicate: df.filter(predicate).write.parquet(folder, "append")
        for predicate in predicates
    ]


def orders_by_customer() -> list[tuple[str, list[dict]]]:
    histories = defaultdict(list)
    for order in sorted(
        generate_edge_case_tables()["stored_orders"],
        key=lambda order: order["invoice_date"],
    ):
        histories[order["customer_id"]].append(order)
    del histories[None]
    return sorted(histories.items())


DELIVERY_FILTERS = ("delivery_no < 3", "delivery_no BETWEEN 3 AND 5", "delivery_no > 5")


@pytest.mark.parametrize("fail_after", ["clean_lines", "clean_lines_keys"])
def test_streaming_cleaning_matches_batch_cleaning(
    spark, warehouse, awkward_dir, folder, play, fail_after
):
    batch_writers = make_batch_writers(
        spark.read.parquet(f"{awkward_dir}/invoice_lines.parquet"),
        folder,
        *DELIVERY_FILTERS,
    )
    play(
        lambda: lines.start_cleaning(lines.read_lines_stream(spark, folder), warehouse),
        batch_writers,
        fail_after,
    )
    assert_frames_equal(
        warehouse.table(lines.CLEAN_LINES).read(), query(awkward_dir, CLEAN_LINES)
    )
    assert_frames_equal(
        warehouse.removed_lines.read(), query(awkward_dir, REJECTED_LINES)
    )


def test_late_lines_update_weekly_demand_exactly_once(
    spark, warehouse, awkward_dir, folder, play
):
    batch_writers = make_batch_writers(
        Dataset(spark, awkward_dir).lines, folder, *DELIVERY_FILTERS
    )
    play(
        lambda: lines.start_weekly_demand(
            lines.read_lines_stream(spark, folder), warehouse
        ),
        batch_writers,
        "live_demand",
    )
    sales_by_product_week = defaultdict(list)
    priced_lines = query(awkward_dir, PRICED_LINES).select(
        ["stock_code", "invoice_date", "quantity", "line_total"]
    )
    for stock_code, invoice_date, *amounts in map(
        dict.values, priced_lines.drop_null().to_pylist()
    ):
        sales_by_product_week[
            stock_code, invoice_date.date() - timedelta(invoice_date.weekday())
        ].append((1, *amounts))
    expected = sorted(
        (*key, *map(sum, zip(*sales, strict=True)))
        for key, sales in sales_by_product_week.items()
    )
    assert collect_sorted_rows(warehouse.table(lines.LIVE_DEMAND).read()) == expected


def test_ledger_records_insert_metrics_per_delivery(spark, warehouse, folder, play):
    deliveries_df = building.lines(
        spark,
        {"delivery_no": 1},
        {"delivery_no": 1, "stock_code": "new", "description": None},
        {"delivery_no": 2},
        {"delivery_no": 2, "stock_code": "new"},
        {"delivery_no": 3, "stock_code": "new"},
        {"delivery_no": 3, "invoice_no": "101", "customer_id": "2", "quantity": 10},
        {"delivery_no": 4, "customer_id": None},
    )
    batch_writers = make_batch_writers(
        deliveries_df, folder, "delivery_no = 1", "delivery_no > 1"
    )
    play(
        lambda: lines.start_ingestion(
            lines.read_lines_stream(spark, folder), warehouse
        ),
        batch_writers,
        "orders",
    )
    assert collect_sorted_rows(warehouse.table(lines.DELIVERIES).read()) == [
        (1, 1, 1, 1, 1, Decimal(3)),
        (2, 0, 1, 0, 1, Decimal(3)),
        (3, 1, 0, 1, 1, Decimal(15)),
        (4, 0, 0, 0, 0, Decimal(0)),
    ]
    assert collect_sorted_rows(warehouse.order_items.read(), "item_id", "order_id") == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]


def test_delivery_with_existing_order_avoids_extra_shuffles_and_scans(
    spark, warehouse, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    folder = str(tmp_path / "inbox")
    existing_items_df = building.items(spark, {"stock_code": "0"})
    warehouse.restore(
        orders=building.orders(spark, {"invoice_no": "0"}),
        order_items=existing_items_df,
    )
    building.make_long_description_lines(spark, folder)
    input_row_counts = []

    def run_ingestion() -> None:
        lines.start_ingestion(
            lines.read_lines_stream(spark, folder), warehouse
        ).awaitTermination()

    # The shuffle budget covers each line's hash, the line itself for ID assignment, and a few rows per invoice.
    assert (
        count_shuffled_rows(
            spark,
            lambda: input_row_counts.append(count_input_rows(spark, run_ingestion)),
        )
        < 3.5 * 20_000
    )
    assert input_row_counts[0] < 11 * 20_000
    assert collect_sorted_rows(warehouse.table(lines.DELIVERIES).read()) == [
        (1, 1, 10, 1_999, 19_999, Decimal(59_997))
    ]


def test_ledger_retains_row_for_null_delivery_no(spark, warehouse, folder):
    null_delivery_line = {"src_pos": 9, "delivery_no": None, "customer_id": None}
    building.lines(spark, {}, null_delivery_line, null_delivery_line).write.parquet(
        folder
    )
    lines.start_ingestion(
        lines.read_lines_stream(spark, folder), warehouse
    ).awaitTermination()
    building.lines(spark).write.parquet(folder, "append")
    lines.start_ingestion(
        lines.read_lines_stream(spark, folder), warehouse
    ).awaitTermination()
    assert collect_sorted_rows(warehouse.table(lines.DELIVERIES).read()) == [
        (None, 0, 0, 0, 0, 0),
        (1, 1, 1, 1, 1, 3),
    ]


def test_totals_include_items_arriving_before_or_after_their_order(
    spark, warehouse, awkward_dir, folder, play
):
    dataset = Dataset(spark, awkward_dir)

    def write_batch(batch_index: int) -> None:
        dataset.orders.filter(
            F.pmod("order_id", F.lit(3)) == batch_index
        ).write.parquet(f"{folder}/orders", "append")
        dataset.items.filter(F.pmod("item_id", F.lit(3)) == batch_index).write.parquet(
            f"{folder}/items", "append"
        )

    def start_query():
        streams = customers.read_orders_stream(
            spark, f"{folder}/orders"
        ), customers.read_items_stream(spark, f"{folder}/items")
        return customers.start_totals_stream(*streams, warehouse)

    play(
        start_query,
        [lambda i=i: write_batch(i) for i in range(3)],
        "customer_totals_orders",
    )
    order_totals, expected = defaultdict(int), []
    for item in generate_edge_case_tables()["stored_order_items"]:
        order_totals[item["order_id"]] += item["quantity"] * item["unit_price"]
    for customer_id, orders in orders_by_customer():
        invoices = {order["invoice_no"] for order in orders}
        spend = sum(order_totals[order["order_id"]] for order in orders)
        expected.append(
            (
                customer_id,
                orders[0]["invoice_date"],
                orders[-1]["invoice_date"],
                len(invoices),
                spend,
            )
        )
    assert collect_sorted_rows(customers.get_current_totals(warehouse)) == expected


def test_late_orders_extend_and_merge_activity_spells(
    spark, warehouse, awkward_dir, folder, play
):
    predicates = ("order_id < 300", "order_id BETWEEN 300 AND 800", "order_id > 800")
    batch_writers = make_batch_writers(
        Dataset(spark, awkward_dir).orders, folder, *predicates
    )
    play(
        lambda: customers.start_spells_stream(
            customers.read_orders_stream(spark, folder), warehouse
        ),
        batch_writers,
        "customer_spells",
    )
    as_of_date = max(
        order["invoice_date"] for order in generate_edge_case_tables()["stored_orders"]
    ).date()
    expected = []
    for customer_id, orders in orders_by_customer():
        spells = []
        for order_date in (order["invoice_date"].date() for order in orders):
            if not spells or (order_date - spells[-1][-1]).days > 90:
                spells.append([])
            spells[-1].append(order_date)
        for spell_dates in spells:
            churned_on = (
                spell_dates[-1] + timedelta(91)
                if (as_of_date - spell_dates[-1]).days >= 91
                else None
            )
            expected.append(
                (
                    customer_id,
                    spell_dates[0],
                    spell_dates[-1],
                    len(spell_dates),
                    churned_on,
                    spell_dates is not spells[-1],
                )
            )
    assert collect_sorted_rows(customers.get_churn_events(warehouse)) == expected
    versions_df = warehouse.table(customers.CUSTOMER_SPELLS).read()
    compacted_df = versions_df.join(
        versions_df.filter("batch_no = 2").select("shard"), "shard", "left_semi"
    )
    prior_version_counts_df = (
        compacted_df.filter("batch_no < 2")
        .groupBy("customer_id")
        .agg(F.count_distinct("batch_no"))
    )
    assert {count for _, count in prior_version_counts_df.collect()} == {1}


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("job", [lines.start_cleaning, lines.start_weekly_demand])
def test_small_batch_does_not_shuffle_existing_rows_from_same_months(
    spark, warehouse, folder, job
):
    history_df = building.lines(spark, {}).withColumn(
        "src_pos", F.explode(F.sequence(F.lit(1), F.lit(20_025)))
    )
    history_df = history_df.withColumns(
        {"src_pos": F.col("src_pos").cast("long"), "invoice_no": F.hex("src_pos")}
    )
    write_large_batch, write_small_batch = make_batch_writers(
        history_df, folder, "src_pos <= 20000", "src_pos > 20000"
    )

    def run_job() -> None:
        job(lines.read_lines_stream(spark, folder), warehouse).awaitTermination()

    write_large_batch()
    run_job()
    write_small_batch()
    assert 25 <= count_shuffled_rows(spark, run_job) < 300


def test_inbox_ingests_each_workbook_once_and_tolerates_invalid_files(
    warehouse, tmp_path, folder, play, caplog
):
    # The two non-workbook payloads are synthetic.
    one_row_workbook = building.workbook([SOURCE_HEADERS, [1]])
    two_row_workbook = building.workbook([SOURCE_HEADERS, [2], [3]])
    batches = [
        {"a.xlsx": one_row_workbook, "b.xlsx": b"not a workbook"},
        {
            "c.xlsx": two_row_workbook,
            "d.xlsx": two_row_workbook,
            "e.xlsx": one_row_workbook,
            "f.xlsx": building.workbook([SOURCE_HEADERS[1:], [4]]),
        },
        {"g.xlsx": b"not a workbook", "h i.xlsx": b""},
        {"j.xlsx": b"", ".k.xlsx.part": one_row_workbook[:50]},
    ]

    def write_batch(batch_index: int) -> None:
        (tmp_path / "wave").mkdir()
        for name, content in batches[batch_index].items():
            (tmp_path / "wave" / name).write_bytes(content)
        shutil.move(tmp_path / "wave", f"{folder}/{batch_index}")

    play(
        lambda: inbox.start_inbox_stream(folder, warehouse),
        [lambda i=i: write_batch(i) for i in range(4)],
        "inbox_ledger",
    )
    assert collect_sorted_rows(inbox.build_inbox_report(warehouse)) == [
        ("a.xlsx", "passed", None, 1),
        ("b.xlsx", "unreadable", None, 0),
        ("c.xlsx", "passed", None, 2),
        ("d.xlsx", "resent", "c.xlsx", 0),
        ("e.xlsx", "resent", "a.xlsx", 0),
        ("f.xlsx", "missing_columns", None, 0),
        ("g.xlsx", "resent", "b.xlsx", 0),
        ("h i.xlsx", "unreadable", None, 0),
        ("j.xlsx", "resent", "h i.xlsx", 0),
    ]
    assert collect_sorted_rows(warehouse.table(REJECTED_FILES).read(), "file_name") == [
        ("b.xlsx",),
        ("f.xlsx",),
        ("h i.xlsx",),
    ]
    assert "1 file(s) in" in caplog.text


def test_streamed_lines_are_written_only_once(spark, warehouse, folder):
    building.make_long_description_lines(spark, folder)
    stream_df = lines.read_lines_stream(spark, folder)
    # The descriptions take a little over 10 MB when compressed.
    assert (
        measure_io_bytes(
            spark, lambda: lines.start_cleaning(stream_df, warehouse).awaitTermination()
        )
        < 16_000_000
    )
    assert warehouse.table(lines.CLEAN_LINES).read().count() == 20_000


def test_task_memory_is_bounded_for_large_file_and_its_redelivery(
    spark, warehouse, folder
):
    large_df = (
        spark.range(0, 2_000_010, 1, 1)
        .toDF("src_pos")
        .crossJoin(building.lines(spark, {}).drop("src_pos"))
    )
    large_df = large_df.withColumn("invoice_no", F.col("src_pos").cast("string"))

    def run_batches() -> None:
        for write_batch in make_batch_writers(
            large_df, folder, "src_pos < 2000000", "src_pos >= 10"
        ):
            write_batch()
            lines.start_weekly_demand(
                lines.read_lines_stream(spark, folder), warehouse
            ).awaitTermination()

    assert 0 < measure_peak_task_memory(spark, run_batches) < 200_000_000
    assert collect_sorted_rows(
        warehouse.table(lines.LIVE_DEMAND).read(), "line_count", "revenue"
    ) == [(2_000_010, 6_000_030)]
