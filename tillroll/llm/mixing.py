"""Source mixing to target weights by weighted fair queueing, using only DataFrame operations.

Each source's documents are shuffled into a queue that repeats once per epoch. A copy's virtual finish
time is its queue's cumulative word count, including that copy, divided by the source's target. All copies are
sorted by finish time and truncated at the budget, so every prefix of the mix also has the target proportions.

Running totals for the queues and the mix are computed over sampled ranges, so no source has to fit in a
single task and the number of sources is unbounded.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.steps import first_per_key, settle, row_hash
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import add_running_aggregates
from tillroll.runtime.frames import unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is either a mapping from source to weight, which excludes unlisted sources, or a sequence assigned
    round-robin to the sources in code point order, nulls last. The mix is limited to ``budget_share`` of the total
    word count. Each target is capped at ``max_epochs`` times its source's size; the excess is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.budget_share < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "A recipe needs weights and an epoch, and no weight or budget may be negative"
            )


@dataclass(frozen=True)
class MixResult:
    """The result of mixing. ``schedule`` has one row per ``corpus`` row and epoch; ``admitted`` flags selected copies."""

    corpus: DataFrame
    schedule: DataFrame

    def per_document(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source``."""
        document_cols = "doc_id", "size", "source_size", "target"
        selected_words = F.sum(
            F.when(F.col("admitted"), F.col("size")).otherwise(0)
        ).alias("taken")
        return (
            self.schedule.groupBy("source", "place", *document_cols)
            .agg(selected_words)
            .select(*document_cols, "taken", "source")
        )

    def documents(self) -> DataFrame:
        """Return each selected copy with its ``size``, zero-based ``epoch`` and word offset ``position``.

        Existing columns with the same names are replaced. Sort by ``position`` to get the mixed stream.
        """
        key_col = unique_column_name(self.corpus, "_key")
        selected_copies = self.schedule.filter("admitted").select(
            F.col("_key").alias(key_col), "size", "epoch", "position"
        )
        keyed_corpus = self.corpus.withColumn(key_col, row_hash(self.corpus)).drop(
            "size", "epoch", "position"
        )
        return (
            first_per_key(keyed_corpus, key_col, key_col)
            .join(selected_copies, key_col)
            .drop(key_col)
        )


def mix_sources(documents: DataFrame, config: MixConfig) -> MixResult:
    """Mix ``documents`` by ``source``. Sizes are word counts of the full text, split on ASCII whitespace.

    Documents are never split, so a source misses its target by at most about one document. A null source is
    treated like any other. Null and empty texts have size 0 and are never selected. Duplicate rows and rows with
    null or duplicate ids are each queued separately. Ties in finish time are broken by source. The result is
    deterministic for the same rows and seed, regardless of partitioning. Empty input returns no rows.
    """
    document_sizes = settle(
        documents.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
            .cast("long")
            .alias("size"),
            row_hash(documents).alias("_key"),
        )
    )
    targets, budget = _compute_source_targets(document_sizes, config)
    randomized = document_sizes.withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "doc_id")
    )
    queues = add_running_aggregates(
        randomized,
        ["source"],
        ["draw", "_key"],
        {"queued": F.col("size"), "place": F.lit(1)},
    )
    queues = settle(
        lookup_join(queues.drop("draw"), targets, ["source"], match_nulls=True)
    )

    copies = queues.withColumn(
        "epoch", F.explode(F.lit(list(range(config.max_epochs))))
    )
    finish_time = F.try_divide(
        F.col("epoch") * F.col("source_size") + F.col("queued"), "target"
    )
    sort_order = [
        F.asc_nulls_last("finish"),
        F.asc_nulls_last("source"),
        "epoch",
        "place",
    ]
    schedule = add_running_aggregates(
        copies.withColumn("finish", finish_time), [], sort_order, {"end": F.col("size")}
    )
    is_selected = (F.col("end") <= budget) & (F.col("size") > 0) & (F.col("target") > 0)
    return MixResult(
        documents,
        schedule.withColumns(
            {"position": F.col("end") - F.col("size"), "admitted": is_selected}
        ),
    )


def _compute_source_targets(
    document_sizes: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return each source's ``source_size`` and ``target``, and the total word budget.

    Redistribution converges to the number of words per unit weight at which the targets fill the budget. Capping
    any subset of sources and redistributing the remainder gives a lower bound on that rate, exact for the right subset.
    That subset is a prefix of the sources sorted by cap / weight, so the rate is the maximum over those prefixes.
    """
    sources = _assign_weights(
        settle(
            document_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        ),
        config.weights,
    )
    sources = settle(
        sources.withColumn("cap", F.col("source_size") * config.max_epochs)
    )
    budget = config.budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    active_sources = sources.filter("weight > 0").withColumn(
        "fills_at", F.col("cap") / F.col("weight")
    )
    running_totals = add_running_aggregates(
        active_sources,
        [],
        ["fills_at", "source"],
        {"caps": F.col("cap"), "weights": F.col("weight")},
        totals=True,
    )
    remaining_words = budget - (F.col("caps") - F.col("cap"))
    remaining_weight = F.col("weights_total") - F.col("weights") + F.col("weight")
    words_per_weight = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return (
        sources.select(
            "source",
            "source_size",
            F.least("cap", words_per_weight * F.col("weight")).alias("target"),
        ),
        budget,
    )


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    numbered_sources = add_running_aggregates(
        sources, [], [F.asc_nulls_last("source")], {"number": F.lit(1)}
    )
    weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered_sources.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
    ).drop("number")
