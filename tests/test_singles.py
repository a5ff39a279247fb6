"""Tests that splitting off unique rows before deduplication does not change the results."""

import pytest

from tests.building import lines, make_long_description_lines
from tests.comparing import (
    assert_frames_equal,
    measure_io_bytes,
    get_executed_plan,
    collect_sorted_rows,
    count_input_rows,
)
from tillroll.operators import cleaning, singles
from tillroll.sources.lines import union_inputs


@pytest.fixture(params=[singles.BITMAP_BYTES, -1], ids=["broadcast", "shuffled"])
def scattered(spark, monkeypatch, request):
    monkeypatch.setattr(singles, "BITMAP_BYTES", request.param)
    positions = [
        -(2**63),
        -4097,
        -65,
        -1,
        0,
        63,
        64,
        4032,
        4095,
        4096,
        2**40,
        2**63 - 1,
    ]
    boundary_rows = [
        {"src_pos": position, "quantity": i % 9 + 1}
        for i, position in enumerate(positions)
    ]
    # The first two rows have different keys with colliding hashes. The last two share a source position.
    edge_case_rows = [
        {"src_pos": 200, "invoice_no": None, "stock_code": "x"},
        {"src_pos": 201, "invoice_no": "x", "stock_code": None},
        {"src_pos": None, "quantity": 40},
        {"src_pos": 300, "quantity": 1},
        {"src_pos": 300, "quantity": 50},
    ]
    return lines(spark, *boundary_rows, *edge_case_rows)


def test_only_unique_rows_bypass_deduplication(spark, scattered, monkeypatch):
    seen_df = lines(spark, {"src_pos": -9, "quantity": 5})
    expected = collect_sorted_rows(cleaning.classify(scattered, seen=seen_df))
    monkeypatch.setattr(singles, "SMALL_INPUT_BYTES", 0)
    unique_df, _ = singles.split_unique_rows(scattered, cleaning.DUPLICATE_KEY, seen_df)
    assert collect_sorted_rows(unique_df, "src_pos") == [
        (-1,),
        (63,),
        (64,),
        (4032,),
        (4095,),
    ]
    assert collect_sorted_rows(cleaning.classify(scattered, seen=seen_df)) == expected


@pytest.mark.parametrize(
    "chosen",
    ["quantity != 50", "quantity = 1", "quantity = 0"],
    ids=["mixed", "copies", "empty"],
)
def test_materializing_duplicate_candidates_preserves_rejection_reasons(
    scattered, monkeypatch, chosen
):
    raw_df = scattered.filter(chosen)
    expected = collect_sorted_rows(cleaning.classify(raw_df))
    monkeypatch.setattr(singles, "SMALL_INPUT_BYTES", 0)
    assert collect_sorted_rows(cleaning.classify(raw_df)) == expected


def test_duplicates_are_detected_in_two_passes(spark, tmp_path):
    raw_df = make_long_description_lines(spark, tmp_path / "raw")
    assert (
        count_input_rows(spark, lambda: cleaning.classify(raw_df))
        < 2.5 * raw_df.count()
    )


def test_splitting_unique_rows_preserves_deduplication_result(scattered, monkeypatch):
    expected = collect_sorted_rows(cleaning.drop_duplicates(scattered))
    monkeypatch.setattr(singles, "SMALL_INPUT_BYTES", 0)
    assert collect_sorted_rows(cleaning.drop_duplicates(scattered)) == expected


def test_deduplication_does_not_shuffle_unique_rows(spark, tmp_path):
    raw_df = make_long_description_lines(spark, tmp_path / "raw")
    results = []
    duplicates_df = raw_df.filter("src_pos < 50").withColumn(
        "src_pos", raw_df["src_pos"] + 50_000
    )
    assert (
        measure_io_bytes(
            spark,
            lambda: results.append(
                cleaning.drop_duplicates(raw_df.union(duplicates_df)).toArrow()
            ),
        )
        < 1_000_000
    )
    assert_frames_equal(results[0], raw_df)


def test_reading_unioned_inputs_does_not_recompute_position_join(spark):
    unioned_df = union_inputs([lines(spark, {}), lines(spark, {}, {})])
    assert "Join" not in get_executed_plan(unioned_df)
    assert collect_sorted_rows(unioned_df, "src_pos") == [(1,), (2,), (3,)]
