"""Build a training mix from a raw corpus: toxicity filtering, deduplication, decontamination and mixing.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the session, the previous stage's output and the data directory. Null texts are treated as
empty, texts are processed in full, and empty input gives empty output. Columns outside the ``documents`` schema
are preserved, even if an operator outputs a column of the same name; only the last stage can overwrite them.
"""

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import jobs
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.steps import settle
from tillroll.llm.suffix_dedup import remove_repeated_bytes
from tillroll.llm.toxicity import score_toxicity
from tillroll.runtime import scratch
from tillroll.runtime.session import session_builder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon trained on labelled data. Keeps empty texts and ignores ids."""
    lexicon = jobs.train_toxicity_lexicon(spark, sf_dir)
    return _apply_preserving_columns(
        docs, lambda df: score_toxicity(df, lexicon).filter("predicted = 0")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping each cluster's lowest id (nulls last). Empty texts form one cluster."""
    return _apply_preserving_columns(docs, drop_near_duplicates)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in a lower-id document or earlier in the same one. Drop documents this empties.

    ``n_chars`` is recomputed for shortened texts. Rows with nothing removed, such as null texts, are unchanged.
    """

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        has_removals = F.col("n_removed") > 0
        kept_text = F.col("kept_bytes").cast("string")
        updates = {"text": kept_text, "n_chars": F.length(kept_text)}
        deduped_df = remove_repeated_bytes(df, whole_characters=True).filter(
            ~has_removals | (kept_text != "")
        )
        return deduped_df.withColumns(
            {
                name: F.when(has_removals, updates[name]).otherwise(F.col(name))
                for name in updates
                if name in df.columns
            }
        )

    return _apply_preserving_columns(docs, deduplicate_passages)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Keeps empty texts and ignores ids."""
    benchmark_df = jobs.read_table(spark, sf_dir, "benchmark")
    return _apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark_df).filter("NOT contaminated")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy, with its ``size``, ``epoch`` and ``position``. Excludes texts with no words."""
    return mix_sources(docs, jobs.RECIPE).documents()


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and return the columns of ``docs``, temporarily renaming extra ones to avoid collisions."""
    aliases = [
        name if name in ("doc_id", "text", "n_chars") else f"extra_{n}"
        for n, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    session = session_builder("tillroll-corpus").getOrCreate()
    with scratch.scope(session):
        run(session, data_dir).orderBy("position").write.parquet(output_dir)
