"""End-to-end tests of the built-in jobs against reference SQL, brute-force results and held-out labels."""

import hashlib
import html
import re
import zlib

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_frames_equal, query
from tests.llm import brute_force
from tests.llm.building import collect_by_doc_id
from tillroll.llm import jobs, jobs_sql
from tillroll.llm.__main__ import main
from tillroll.llm.labelled import is_held_out


def read_texts(data_dir: str) -> list[str]:
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.mark.parametrize(
    "name", ["decontamination", "substring_dedup", "page_archives"]
)
def test_job_matches_reference_sql(spark, small_dir, name):
    assert_frames_equal(
        getattr(jobs, name)(spark, small_dir),
        query(small_dir, getattr(jobs_sql, name.upper())),
    )


def test_suffix_dedup_span_counts_and_digests_match_brute_force(spark, small_dir):
    reference_results = brute_force.repeated_bytes(read_texts(small_dir), 100)
    expected = [
        (len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for spans, kept_bytes in reference_results
    ]
    assert (
        collect_by_doc_id(jobs.suffix_dedup(spark, small_dir), "n_spans", "kept_sha256")
        == expected
    )


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions = (
        jobs.toxicity(spark, data_dir)
        .join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    outcomes = [(row.toxic, row.predicted) for row in predictions if row.held_out]
    tp, fn, fp = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) > 0.93 and tp / (tp + fp) > 0.95
    # Low-quality texts are garbled, and some are still labelled toxic even though no abusive words remain.
    high_quality_predictions = [
        row.predicted
        for row in predictions
        if row.held_out and row.toxic and row.quality
    ]
    assert sum(high_quality_predictions) / len(high_quality_predictions) > 0.97


def test_quality_accuracy_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = jobs.read_table(spark, data_dir, "labels").filter(is_held_out())
    predictions = jobs.quality(spark, data_dir).join(held_out_df, "doc_id").collect()
    assert (
        sum((row.probability >= 0.5) == row.quality for row in predictions)
        / len(predictions)
        > 0.97
    )


def test_cli_writes_article_text_for_each_page(spark, small_dir, tmp_path):
    def extract_article(page: str) -> str:
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    main(["page_texts", small_dir, str(tmp_path / "texts")], spark)
    pages = pq.read_table(f"{small_dir}/pages.parquet").sort_by("page_id")
    texts = pq.read_table(tmp_path / "texts").sort_by("page_id")
    assert texts["text"].to_pylist() == list(
        map(extract_article, pages["html"].to_pylist())
    )
