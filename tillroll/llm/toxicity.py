"""Toxicity scoring with a weighted lexicon, and lexicon training from labelled data.

A text's score is ``1 - exp(-density)``, where density is the total weight of its matches per hundred words.
Interpreted as a probability, this is a noisy-OR over the matches, which is the model used to fit the weights.
"""

from collections import Counter
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.batches import (
    BatchFunction,
    add_columns,
    map_batches,
    vectorize,
    utf8,
)
from tillroll.llm.labelled import sample_labelled_documents
from tillroll.llm.lexicon import ENGLISH_INSULTS, Lexicon, LexiconMatcher, fold

_STEM_LENGTHS = range(4, 9)
# Minimum log-likelihood ratio of a term's toxicity rate against the base rate of all texts.
_MIN_EVIDENCE = 4.0
# Baseline density of a text with no matches, which accounts for toxic texts that no term explains.
_LEAK_PROBABILITY = 0.01
_RIDGE_PENALTY = 1.0
_FITTING_STEPS = 300
_MIN_WEIGHT = 0.1


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS, threshold: float = 0.3
) -> DataFrame:
    """Add each text's ``score`` from 0 to 1, ``predicted`` (1 if ``score >= threshold``) and matched ``terms``.

    Existing columns with these names are overwritten. Only ``text`` is read, in full, so duplicate texts get
    the same score regardless of id. A null or empty text scores 0. Empty input returns no rows.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    if min(weights, default=0) < 0:
        raise ValueError(
            "A term cannot have a negative weight; list harmless uses as exceptions"
        )

    def make_batch_fn() -> BatchFunction:
        matcher = LexiconMatcher(lexicon)

        def score_text(text: bytes) -> tuple:
            rates = matcher.rates(text)
            density = sum(weights[term_id] * rate for term_id, rate in rates.items())
            return 1 - np.exp(-density), sorted(terms[term_id] for term_id in rates)

        return vectorize(score_text)

    scored_df = add_columns(
        documents, "score DOUBLE, terms ARRAY<STRING>", make_batch_fn, utf8()
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = ENGLISH_INSULTS,
    max_rows: int = 20_000,
    max_bytes: int = 128 << 20,
    max_terms: int = 5_000,
) -> Lexicon:
    """Extend and reweight ``seed_lexicon`` to fit ``labels`` (``doc_id``, ``toxic``), preserving its exceptions.

    Trains on a ``sample_labelled_documents`` sample capped at ``max_rows`` and ``max_bytes``. Spark selects up to
    ``max_terms`` words and stems associated with toxic texts. Their weights are fitted jointly, so a word that
    only co-occurs with an insult gets no weight. Without labels, the result equals ``seed_lexicon``.
    """
    sample_df = sample_labelled_documents(
        documents, labels, "toxic", max_rows, max_bytes
    )
    priors = dict.fromkeys(_select_toxic_terms(sample_df, max_terms), 0.0) | dict(
        seed_lexicon.weights
    )
    candidates = Lexicon(priors, seed_lexicon.exceptions)

    def make_batch_fn() -> BatchFunction:
        matcher = LexiconMatcher(candidates)
        return vectorize(lambda text: (list(matcher.rates(text).items()),))

    matched_df = add_columns(
        sample_df,
        "rates ARRAY<STRUCT<term: INT, rate: DOUBLE>>",
        make_batch_fn,
        F.col("text"),
    )
    examples = matched_df.select("draw", "label", "rates").toArrow().sort_by("draw")
    weights = _fit_weights(examples, np.array(list(priors.values()))).round(4).tolist()
    selected_weights = {
        term: weight
        for term, weight in zip(priors, weights, strict=True)
        if weight >= _MIN_WEIGHT
    }
    return Lexicon(selected_weights, seed_lexicon.exceptions)


def _select_toxic_terms(sample_df: DataFrame, max_terms: int) -> list[str]:
    """Return terms that occur mostly in toxic texts, at a rate significantly above chance, most significant first.

    A stem must match more toxic texts than any longer term it prefixes; otherwise ``loser`` would also add ``lose*``.
    """
    base_rate = sample_df.agg(
        (F.count_if(F.col("label") == 1) + 1) / (F.count("*") + 2)
    ).first()[0]
    batch_counts_df = map_batches(
        sample_df.select("text", "label"),
        "term STRING, texts BIGINT, toxic BIGINT",
        _count_terms,
    )
    term_counts_df = batch_counts_df.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )

    def llr_component(count: Column, expected_rate: float) -> Column:
        return F.coalesce(
            count * F.ln(count / F.col("texts") / expected_rate), F.lit(0.0)
        )

    llr = llr_component(F.col("toxic"), base_rate) + llr_component(
        F.col("texts") - F.col("toxic"), 1 - base_rate
    )
    significant_df = term_counts_df.filter(
        (F.col("toxic") / F.col("texts") >= (1 + base_rate) / 2)
        & (llr >= _MIN_EVIDENCE)
    )
    toxic_counts = dict(
        significant_df.orderBy(llr.desc(), "term")
        .limit(max_terms)
        .select("term", "toxic")
        .collect()
    )
    redundant_stems = {
        stem
        for term in toxic_counts
        for stem in _stems([term.rstrip("*")]) - {term}
        if toxic_counts.get(stem) == toxic_counts[term]
    }
    return [term for term in toxic_counts if term not in redundant_stems]


def _stems(words: Collection[str]) -> set[str]:
    return {
        f"{word[:size]}*"
        for size in _STEM_LENGTHS
        for word in words
        if len(word) >= size
    }


def _count_terms(texts: pa.Array, labels: pa.Array) -> tuple:
    doc_counts, toxic_counts = Counter(), Counter()
    for text, label in zip(texts.to_pylist(), labels.to_pylist(), strict=True):
        words = set(fold(text.decode(errors="replace")))
        terms = words | _stems(words)
        doc_counts.update(terms)
        toxic_counts.update(terms if label else ())
    return (
        list(doc_counts),
        list(doc_counts.values()),
        [toxic_counts.get(term, 0) for term in doc_counts],
    )


def _fit_weights(examples: pa.Table, priors: np.ndarray) -> np.ndarray:
    """Fit the noisy-OR weights by expectation maximisation, with an L2 penalty on deviation from ``priors``."""
    matches, offsets = arrays.flatten_list_array(examples["rates"].combine_chunks())
    term_ids, rates = (field.to_numpy() for field in matches.flatten())
    labels = examples["label"].to_numpy()
    exposure = np.bincount(term_ids, rates, len(priors)) - _RIDGE_PENALTY * priors
    weights = np.ones(len(priors))
    for _ in range(_FITTING_STEPS):
        scores = 1 - np.exp(
            -_LEAK_PROBABILITY - arrays.sum_per_text(weights[term_ids] * rates, offsets)
        )
        expected_counts = weights * np.bincount(
            term_ids,
            rates * arrays.repeat_per_value(labels / scores, offsets),
            len(priors),
        )
        weights = (
            np.sqrt(exposure**2 + 4 * _RIDGE_PENALTY * expected_counts) - exposure
        ) / (2 * _RIDGE_PENALTY)
    return weights
