"""Built-in corpus jobs with production settings. Each takes ``(spark, data_dir)`` and returns a report.

``data_dir`` contains ``documents``, ``labels``, ``benchmark`` and ``pages``, each as ``<name>.parquet``.
Reports contain digests instead of full text; call the operators directly to get the text.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import warc
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.labelled import is_held_out
from tillroll.llm.lexicon import Lexicon
from tillroll.llm.main_text import extract_main_text
from tillroll.llm.mixing import MixConfig, mix_sources
from tillroll.llm.near_duplicates import find_duplicate_clusters
from tillroll.llm.quality import METRIC_COLUMNS, score_quality, train_quality_model
from tillroll.llm.substring_dedup import remove_repeated_windows
from tillroll.llm.suffix_dedup import remove_repeated_bytes
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.toxicity import learn_lexicon, score_toxicity
from tillroll.runtime.scratch import new_scratch_path

RECIPE = MixConfig(weights=(5, 2, 1), budget_share=1.0, max_epochs=3)
TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding those held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return learn_lexicon(
        read_table(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a learned lexicon, and flag documents held out from training."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"),
        train_toxicity_lexicon(spark, data_dir),
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, along with its source's size and target."""
    return mix_sources(read_table(spark, data_dir, "documents"), RECIPE).per_document()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_duplicate_clusters(read_table(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matched item IDs."""
    overlap_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context limit. Vocabularies are in TOKENIZER_DIR."""
    vocab_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), vocab_path)
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and the results of the base rules and a newly trained classifier."""
    documents = read_table(spark, data_dir, "documents")
    scored_df = score_quality(
        documents, train_quality_model(documents, read_training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "probability"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first. Report removal counts and an output digest per document."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 35-word windows. Report removal counts and an output digest per document."""
    deduped_df = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared scratch directory, then read them back and index the records."""
    archive_path = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_path)
    index_df = warc.index_records(warc.read_archives(spark, archive_path))
    return index_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


JOBS = (
    toxicity,
    source_mix,
    near_duplicates,
    decontamination,
    token_counts,
    quality,
    suffix_dedup,
    substring_dedup,
    page_texts,
    page_archives,
)
