"""Bounded sampling of labelled texts for classifier training."""

from bisect import bisect
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import utf8
from tillroll.llm.steps import settle


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set for classifier evaluation. False for null ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
) -> DataFrame:
    """Sample distinct, untruncated texts with a binary ``label`` from ``label_col`` and the sampling hash ``draw``.

    Ids are sampled in hash order, up to ``max_rows`` texts or ``max_bytes`` in total. Texts larger than a
    quarter of ``max_bytes`` are skipped, as are null ids and labels. Conflicting labels for an id or a text are
    resolved by majority vote, with ties going to 1. If an id has several texts, the first in sort order is used.
    """
    majority_label = F.round(F.avg("label")).cast("int").alias("label")
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    labels_by_id = (
        valid_labels.groupBy("doc_id")
        .agg(majority_label)
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    sampled_labels = F.broadcast(labels_by_id.orderBy("draw").limit(max_rows))
    texts = documents.select("doc_id", utf8().alias("text")).filter(
        F.length("text") <= max_bytes // 4
    )
    texts_by_id = (
        texts.join(sampled_labels, "doc_id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )
    sample = settle(
        texts_by_id.groupBy("text").agg(majority_label, F.min("draw").alias("draw"))
    )

    sizes = sorted(sample.select("draw", F.length("text")).collect())
    num_within_budget = bisect(list(accumulate(size for _, size in sizes)), max_bytes)
    return (
        sample
        if num_within_budget == len(sizes)
        else sample.filter(F.col("draw") < sizes[num_within_budget].draw)
    )
