"""Tests comparing text, money and date expressions with their Python equivalents."""

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions import dates, money, text
from tillroll.runtime.frames import create_arrow_dataframe

property_test_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
EDGE_CASE_CHARACTERS = "aZ ~-'/$\\1ßŉǆİéÉЗз和ª́\U0001f600" + text.WHITE_SPACE


def apply(spark, column_fn, data_type: str, values) -> list:
    df = create_arrow_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def test_title_case_capitalizes_after_any_uncased_character(spark):
    examples = {
        "X-LARGE": "X-Large",
        "BAKER'S 12PK": "Baker'S 12Pk",
        "和a": "和A",
        "a~ b": "A~ B",
        "": "",
        None: None,
    }
    assert apply(spark, text.title_case, "STRING", examples) == list(examples.values())


@property_test_settings
@given(
    texts=st.lists(
        st.text(EDGE_CASE_CHARACTERS[:24], max_size=12), min_size=60, max_size=60
    )
)
def test_title_case_matches_python(spark, texts):
    assert apply(spark, text.title_case, "STRING", texts) == [
        value.title() for value in texts
    ]


@property_test_settings
@given(
    texts=st.lists(st.text(EDGE_CASE_CHARACTERS, max_size=6), min_size=60, max_size=60)
)
def test_strip_matches_python(spark, texts):
    assert apply(spark, text.strip, "STRING", texts) == [
        value.strip() for value in texts
    ]


def test_long_text_is_processed_without_truncation(spark):
    long_text = "ab-" * 100_000 + "." * 100_000 + "END"
    assert apply(
        spark,
        lambda value: text.title_case(text.strip(value)),
        "STRING",
        [f" {long_text}\t"],
    ) == [long_text.title()]


def test_stored_price_uses_decimal_rounding_and_is_null_on_overflow(spark):
    prices = [1.005, 2.675, 0.001, 99999999.994, 99999999.995, float("inf"), None]
    expected = [
        *map(Decimal, ("1.01", "2.68", "0.00", "99999999.99")),
        None,
        None,
        None,
    ]
    assert apply(spark, money.stored_price, "DOUBLE", prices) == expected


def test_catalogue_price_tolerates_floating_point_error(spark):
    assert apply(spark, money.catalogue_price, "DOUBLE", [1.0049999999999]) == [
        Decimal("1.01")
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 8, 2 * 10**12 + 1])
def test_ratios_round_half_up_without_double_rounding(spark, count):
    amounts = list(
        map(
            Decimal,
            ("0", "0.01", "-0.01", "0.04", "-1.05", "10000000000.00", "9" * 26 + ".99"),
        )
    )
    with localcontext(prec=60):
        expected = [
            (amount / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for amount in amounts
        ]
    assert (
        apply(
            spark,
            lambda amount: money.rounded_ratio(amount, F.lit(count), 2),
            money.TOTAL_TYPE,
            amounts,
        )
        == expected
    )


def test_weeks_start_on_monday(spark):
    timestamps = [
        datetime(2024, 1, 7, 23, 59),
        datetime(2024, 1, 8),
        datetime(1969, 12, 31),
    ]
    expected = [date(2024, 1, 1), date(2024, 1, 8), date(1969, 12, 29)]
    assert apply(spark, dates.week_start, "TIMESTAMP_NTZ", timestamps) == expected


def test_ntz_timestamps_are_treated_as_utc_even_in_session_dst_gap(spark):
    timestamps = [
        datetime(2023, 9, 24, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(9999, 12, 31, 1, 2, 3, 4),
    ]
    expected_micros = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert (
        apply(
            spark,
            lambda ts: F.unix_micros(dates.ntz_to_timestamp(ts)),
            "TIMESTAMP_NTZ",
            timestamps,
        )
        == expected_micros
    )
    assert (
        apply(
            spark,
            lambda ts: dates.timestamp_to_ntz(dates.ntz_to_timestamp(ts)),
            "TIMESTAMP_NTZ",
            timestamps,
        )
        == timestamps
    )


def test_timezone_aware_literal_is_converted_to_utc(spark):
    aware_datetime = datetime(2024, 1, 1, tzinfo=UTC).astimezone(
        timezone(timedelta(hours=5))
    )
    assert spark.range(1).select(dates.timestamp_ntz_lit(aware_datetime)).first()[
        0
    ] == datetime(2024, 1, 1)


def test_month_starts_cross_year_boundary():
    assert dates.month_starts(date(2022, 12, 9), date(2023, 1, 1)) == [
        date(2022, 12, 1),
        date(2023, 1, 1),
    ]
