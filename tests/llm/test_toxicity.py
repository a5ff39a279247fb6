"""Tests for lexicon matching on obfuscated text and for lexicon learning. The abusive texts are synthetic."""

import math
import random

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.building import (
    collect_by_doc_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tillroll.llm.labelled import sample_labelled_documents
from tillroll.llm.lexicon import (
    ENGLISH_INSULTS,
    PRIOR_WORDS,
    Lexicon,
    LexiconMatcher,
    fold,
)
from tillroll.llm.toxicity import learn_lexicon, score_toxicity
from tillroll.runtime.frames import create_arrow_dataframe

LEXICON = Lexicon(
    {"idiot": 2.0, "loser*": 1.0, "trash": 1.0, "shut up": 0.5},
    ("idiot proof", "take out the trash"),
)


def find_matched_terms(text: str) -> list[str]:
    return [
        list(LEXICON.weights)[term_index]
        for term_index in sorted(LexiconMatcher(LEXICON).rates(text.encode()))
    ]


@pytest.mark.parametrize(
    "text",
    [
        "IDIOT!",
        "1d10t",
        "idi07",
        "іdіоt",
        "ΙDΙΟΤ",
        "ｉｄｉｏｔ",
        "id\N{ZERO WIDTH SPACE}iot",
        "@idiot",
        "idiot$$$",
    ],
)
def test_matches_obfuscated_terms(text):
    assert find_matched_terms(f"you {text} there") == ["idiot"]


@pytest.mark.parametrize(
    "text, terms",
    [
        ("1osers, tr@$h", ["loser*", "trash"]),
        ("shut \n up", ["shut up"]),
        ("closer idiotic trashy shut upstairs", []),
        ("Idiot-proof: take out the trash.", []),
        ("idiot proof, idiot", ["idiot"]),
    ],
)
def test_handles_stems_phrases_word_boundaries_and_allowlist(text, terms):
    assert find_matched_terms(text) == terms


def test_normalization_preserves_numbers_and_accents():
    assert fold("455 cafés for $5") == ["455", "cafés", "for", "5"]


def test_scores_reflect_term_density_over_full_text(spark):
    texts = [
        "idiot trash idiot",
        f"{generate_text(0, 200_000)} idiot",
        generate_text(1, 30),
        "",
        None,
    ]
    expected = [
        1 - math.exp(-100 * weight / (word_count + PRIOR_WORDS))
        for weight, word_count in [(5, 3), (2, 200_001)]
    ]
    scored_rows = collect_by_doc_id(
        score_toxicity(documents(spark, texts), LEXICON), "score", "predicted", "terms"
    )
    assert [row[0] for row in scored_rows] == pytest.approx([*expected, 0, 0, 0])
    assert [row[1:] for row in scored_rows] == [
        (1, ["idiot", "trash"]),
        (0, ["idiot"]),
        (0, []),
        (0, []),
        (0, []),
    ]


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_inputs(spark):
    docs_df = add_conflicting_columns(
        documents(spark, ["idiot", "idiot", "fine"], [1, 1, None]), "score", "predicted"
    )
    assert collect_sorted_rows(score_toxicity(docs_df), "doc_id", "predicted") == [
        (None, 0),
        (1, 1),
        (1, 1),
    ]
    assert (
        collect_sorted_rows(score_toxicity(docs_df, Lexicon({})), "predicted")
        == [(0,)] * 3
    )
    assert score_toxicity(documents(spark, [])).collect() == []
    assert (
        learn_lexicon(
            docs_df, create_arrow_dataframe(spark, [], "doc_id BIGINT, toxic INT")
        )
        == ENGLISH_INSULTS
    )


def test_learned_lexicon_generalizes_to_unseen_texts_and_suffixes(spark):
    rng = random.Random(0)
    toxic_flags = [doc_id % 6 == 0 for doc_id in range(900)]
    insults = [
        f"{rng.choice(['zug', 'vrax', 'plif'])} skuzz{generate_text(doc_id, 1)}"
        for doc_id in range(900)
    ]
    texts = [
        f"{generate_text(doc_id, 80)} {insults[doc_id] * is_toxic}"
        for doc_id, is_toxic in enumerate(toxic_flags)
    ]
    # Flip every 50th label to simulate label noise.
    label_rows = [
        (doc_id, int(toxic_flags[doc_id] != (doc_id % 50 == 1)))
        for doc_id in range(600)
    ] + [(None, 1), (7, None)]
    docs_df = documents(spark, [*texts, f"{generate_text('new', 40)} skuzzwyx"])
    lexicon = learn_lexicon(
        docs_df, create_arrow_dataframe(spark, label_rows, "doc_id BIGINT, toxic INT")
    )
    predictions = [
        bool(predicted)
        for (predicted,) in collect_by_doc_id(
            score_toxicity(docs_df, lexicon), "predicted"
        )
    ]
    assert predictions[600:] == [*toxic_flags[600:], True]


def test_sampling_respects_limits_and_resolves_conflicting_labels(spark):
    docs_df = documents(
        spark,
        [f"text {doc_id:03}" for doc_id in range(100)] + ["x" * 30],
        [*range(100), 100],
    )
    votes = [(doc_id, label) for doc_id in range(101) for label in (0, 1, doc_id % 2)]
    labels_df = create_arrow_dataframe(spark, votes, "doc_id BIGINT, toxic INT")
    sampled_rows = collect_sorted_rows(
        sample_labelled_documents(docs_df.union(docs_df), labels_df, "toxic", 20, 100),
        "text",
        "label",
    )
    assert len(sampled_rows) == 12 and all(
        label == int(text[5:]) % 2 for text, label in sampled_rows
    )
    assert (
        sample_labelled_documents(docs_df, labels_df, "toxic", 20, 10_000).count() == 20
    )
