"""Tests for schema validation, cleaning and normalization, using hand-crafted invoice lines."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.building import lines
from tests.comparing import get_executed_plan, collect_sorted_rows
from tillroll.marts.demand import compute_weekly_sales_from_lines
from tillroll.operators import cleaning, normalize
from tillroll.runtime.frames import create_arrow_dataframe
from tillroll.sources.dataset import SCHEMAS
from tillroll.sources.lines import SOURCE_COLUMNS, validate_source_schema


def day(day_of_month: int) -> datetime:
    return datetime(2011, 1, day_of_month)


@pytest.fixture(params=[1, 5], ids=["one partition", "shuffled"])
def edge_lines(spark, request):
    rows = [
        (0, "100", "007", " x-large mug ", 2, day(2), 1.00, "1", None),
        (1, "100", "007", "OTHER", 2, day(2), 1.00, "2", "DE"),
        (2, "101", "007", None, 3, day(3), 1.01, "1 ", "FR "),
        (3, "c102", "POST ", "FEE", 1, day(1), 5.00, "1", "UK"),
        (4, "103", "m", "12PK", 1, day(4), 0.001, " ", "UK"),
        (5, "C104", "POST", "FEE", -1, day(5), 0.0, None, "UK"),
        (6, "105", "008", "CUP", 1, day(5), 2.00, None, "UK"),
        (7, "106", "009", None, None, day(6), 3.00, "3", "ES"),
    ]
    return validate_source_schema(
        create_arrow_dataframe(
            spark, reversed(rows), SCHEMAS["cancelled_lines"]
        ).repartition(request.param)
    )


def test_renames_source_headers_and_preserves_extra_columns(spark):
    expected_df = lines(spark, {}, {})
    validated_df = validate_source_schema(
        expected_df.withColumnsRenamed(
            {name: header for header, name, _ in SOURCE_COLUMNS}
        )
    )
    assert (validated_df.dtypes, collect_sorted_rows(validated_df)) == (
        expected_df.dtypes,
        collect_sorted_rows(expected_df),
    )


def test_validation_error_lists_missing_and_wrong_case_columns(spark):
    with pytest.raises(
        ValueError, match="missing expected columns: Customer ID .*, Country"
    ):
        validate_source_schema(
            lines(spark, {}).drop("customer_id").withColumnRenamed("country", "COUNTRY")
        )


def test_rejection_reason_is_first_failed_rule(spark):
    cases = [
        ({}, None),
        ({"invoice_no": "C1", "customer_id": None, "quantity": -1}, "cancellation"),
        ({"customer_id": None, "quantity": 0}, "no_customer"),
        ({"quantity": 0, "unit_price": 0.0}, "quantity"),
        ({"unit_price": -0.0, "stock_code": "POST"}, "price"),
        *(({"stock_code": code}, "non_product") for code in cleaning.FEE_CODES),
        ({"customer_id": "2", "description": "OTHER"}, "duplicate"),
        ({"stock_code": "007 "}, None),
        *(({name: None}, None) for name in cleaning.DUPLICATE_KEY),
        ({"unit_price": float("nan")}, "duplicate"),
    ]
    raw_df = validate_source_schema(lines(spark, *(line for line, _ in cases)))
    expected_reasons = [
        (position, reason) for position, (_, reason) in enumerate(cases, 1)
    ]
    assert (
        collect_sorted_rows(cleaning.classify(raw_df), "src_pos", "reason")
        == expected_reasons
    )
    assert collect_sorted_rows(cleaning.clean(raw_df), "src_pos") == [
        (position,) for position, reason in expected_reasons if not reason
    ]


def test_guest_lines_are_filtered_before_deduplication(spark):
    raw_df = lines(spark, {"customer_id": None}, {})
    assert collect_sorted_rows(cleaning.clean(raw_df), "src_pos") == [(2,)]
    assert collect_sorted_rows(
        cleaning.clean(raw_df, cleaning.CleaningRules(keep_guests=True)), "src_pos"
    ) == [(1,)]


def test_cleaning_rules_are_configurable(spark):
    rules = cleaning.CleaningRules(cancellation_prefix="R", fee_codes=("FREIGHT",))
    raw_df = lines(
        spark,
        {"invoice_no": "C1"},
        {"invoice_no": "R1"},
        {"stock_code": "POST"},
        {"stock_code": "FREIGHT"},
    )
    assert collect_sorted_rows(cleaning.clean(raw_df, rules), "src_pos") == [(1,), (3,)]


def test_audit_accounts_for_every_line(edge_lines):
    assert [row[1:] for row in collect_sorted_rows(cleaning.audit(edge_lines))] == [
        ("cancellation", 8, 1, 7, 12.5),
        ("no_customer", 7, 1, 6, 12.5),
        ("quantity", 6, 0, 6, 0.0),
        ("price", 6, 0, 6, 0.0),
        ("non_product", 6, 0, 6, 0.0),
        ("duplicate", 6, 1, 5, 12.5),
        ("total", 8, 3, 5, 37.5),
    ]


def test_audit_percentages_are_null_for_empty_input(spark):
    assert (
        collect_sorted_rows(cleaning.audit(lines(spark)), "rows_in", "percent_removed")
        == [(0, None)] * 7
    )


def test_normalizes_lines_into_four_tables(edge_lines):
    tables = normalize.normalize(cleaning.clean(edge_lines))
    assert list(tables) == ["customers", "products", "orders", "order_items"]
    assert collect_sorted_rows(tables["customers"]) == [
        ("", "UK", date(2011, 1, 4)),
        ("1", "FR", date(2011, 1, 1)),
        ("3", "ES", date(2011, 1, 6)),
    ]
    assert collect_sorted_rows(tables["products"]) == [
        ("007", "X-Large Mug", 1.005),
        ("009", None, 3.0),
        ("POST", "Fee", 5.0),
        ("m", "12Pk", 0.001),
    ]
    assert collect_sorted_rows(tables["orders"], "invoice_no") == collect_sorted_rows(
        tables["order_items"], "invoice_no"
    )
    totals = [
        total
        for _, total in collect_sorted_rows(
            tables["order_items"], "src_pos", "line_total"
        )
    ]
    assert totals == [*map(Decimal, ("2.00", "3.03", "5.00", "0.00")), None]


def test_order_uses_first_non_null_value_per_column(spark):
    raw_df = lines(
        spark,
        {"invoice_date": None, "country": None},
        {"invoice_date": day(9), "country": None, "customer_id": "2"},
        {"invoice_date": day(1), "country": ""},
    )
    assert collect_sorted_rows(normalize.build_orders(raw_df)) == [
        ("100", "1", day(9), "")
    ]


def test_product_description_treats_null_dates_as_latest(spark):
    raw_df = lines(
        spark,
        *(
            {"invoice_date": None, "description": description}
            for description in ("a", "b", None)
        ),
        {}
    )
    assert collect_sorted_rows(normalize.build_products(raw_df), "description") == [
        ("b",)
    ]


def test_computes_weekly_sales_from_raw_lines(edge_lines):
    weekly_df = (
        compute_weekly_sales_from_lines(edge_lines)
        .filter("stock_code = '007'")
        .drop("stock_code")
    )
    assert collect_sorted_rows(weekly_df) == [
        (date(2010, 12, 27), 2, Decimal("2.00")),
        (date(2011, 1, 3), 3, Decimal("3.03")),
    ]


def test_cleaning_plan_has_one_shuffle_partial_aggregation_and_no_python_udfs(spark):
    plan = get_executed_plan(cleaning.clean(lines(spark, {}, {}, {})))
    assert plan.count("Exchange") == 1
    assert "partial_min_by" in plan
    assert "Python" not in plan
