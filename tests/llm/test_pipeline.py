"""Tests that each pipeline stage affects only the documents designed to trigger it. All texts are synthetic."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.building import (
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)
from tillroll.llm.main_text import main_text
from tillroll.llm.steps import settle
from tillroll.runtime.frames import create_arrow_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
QUESTION = generate_text("question", 30)
PASSAGE = generate_text("passage", 60)
ORIGINAL = generate_text("original", 300)
TEXTS = {
    1: f"{generate_text(1, 40)} you stup1d idiot",
    2: ORIGINAL,
    3: ORIGINAL,
    4: replace_random_words(ORIGINAL, 4, 2),
    5: f"{generate_text(5, 200)}<{PASSAGE}é",
    6: f"{generate_text(6, 200)}>{PASSAGE}è!",
    7: PASSAGE,
    8: f"{generate_text(8, 100)} {QUESTION}",
    9: None,
    10: generate_text(10, 100_000),
    None: generate_text(11, 80),
}


def corpus(spark, texts: dict):
    rows = [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in texts.items()
    ]
    return create_arrow_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def write_tables(spark, data_dir, texts: dict) -> str:
    corpus(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    create_arrow_dataframe(
        spark, [(1, 1), (2, 0)], "doc_id BIGINT, toxic INT"
    ).write.parquet(f"{data_dir}/labels.parquet")
    create_arrow_dataframe(
        spark, [(1, QUESTION)], "item_id BIGINT, text STRING"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_output_with_duplicate_rows_and_conflicting_columns(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, TEXTS)
    docs_df = corpus(spark, TEXTS).union(corpus(spark, {2: ORIGINAL}))
    docs_df = add_conflicting_columns(
        docs_df, "score", "predicted", "n_removed", "contaminated", "_key"
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = settle(stage(spark, docs_df, data_dir))
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        ]
    assert ids_by_stage == {
        "toxicity": [None, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10],
        "near_dedup": [None, 2, 5, 6, 7, 8, 9, 10],
        "suffix_dedup": [None, 2, 5, 6, 8, 9, 10],
        "decontamination": [None, 2, 5, 6, 9, 10],
        "mixing": [None, 2, 5, 6, 10],
    }
    expected = TEXTS | {6: f"{generate_text(6, 200)}>!"}
    for row in docs_df.collect():
        assert (row.text, row.n_chars, row.score) == (
            expected[row.doc_id],
            len(row.text),
            "extra",
        )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_toxic, corpus_pipeline.drop_contaminated]
)
def test_filter_stage_evaluates_udf_once_without_shuffle(spark, small_dir, stage):
    filtered_df = stage(
        spark, spark.read.parquet(f"{small_dir}/documents.parquet"), small_dir
    ).filter(F.col("doc_id") >= 0)
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, {})).collect() == []


def test_pickled_task_code_runs_without_library_installed(tmp_path):
    script = "import pickle, sys; sys.modules['tillroll'] = None; print(pickle.load(sys.stdin.buffer)('<p>works'))"
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(main_text),
        capture_output=True,
    )
    assert result.stdout.strip() == b"works", result.stderr
