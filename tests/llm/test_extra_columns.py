"""Test that operators preserve input columns, even when their names collide with internal columns."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.building import documents, generate_text
from tillroll.llm.mixing import MixConfig, mix_sources
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.substring_dedup import remove_repeated_windows
from tillroll.llm.suffix_dedup import remove_repeated_bytes
from tillroll.llm.toxicity import score_toxicity

EXTRA_COLUMNS = (
    "source",
    "_key",
    "_KEY_",
    "_computed",
    "_place",
    "_starts",
    "_suspects",
    "_firsts",
)


def mixed(rows):
    return mix_sources(rows, MixConfig([1])).documents()


@pytest.mark.parametrize(
    "operator, ids",
    [
        (score_toxicity, [0, 1, 2]),
        (remove_repeated_windows, [0, 1, 2]),
        (remove_repeated_bytes, [0, 1, 2]),
        (drop_near_duplicates, [0, 2]),
        (mixed, [0, 1, 2]),
    ],
)
def test_internal_columns_do_not_overwrite_input_columns(spark, operator, ids):
    docs = documents(
        spark, [generate_text(0, 60), generate_text(0, 60), generate_text(1, 60)]
    )
    result_df = operator(
        docs.withColumns({name: F.lit(name) for name in EXTRA_COLUMNS})
    )
    assert collect_sorted_rows(result_df, "doc_id", *EXTRA_COLUMNS) == [
        (doc_id, *EXTRA_COLUMNS) for doc_id in ids
    ]
    assert [name for name in result_df.columns if name.startswith("_")] == list(
        EXTRA_COLUMNS[1:]
    )
