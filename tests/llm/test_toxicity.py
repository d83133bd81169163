"""Tests for toxicity classification with positive-unlabelled (PU) learning."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from acquaint.llm import toxicity, words
from tests.frames import frame, rows
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents_df,
    make_documents_from_texts,
    generate_text,
    with_conflicting_columns,
)

# Nonsense words used as placeholder insults.
INSULTS = ["grobnak", "vexlout", "snarfle", "drubwit"]

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_texts(seeds: range) -> list[str]:
    """Generate one text per seed, appending two insults to every fifth text."""
    return [
        " ".join(
            [
                generate_text(n, 20 + n % 90),
                *random.Random(n).choices(INSULTS, k=2 * (n % 5 == 0)),
            ]
        )
        for n in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (None, 1),
        (301, None),
        (0, 1),
    ]
    docs_df = with_conflicting_columns(
        make_documents_from_texts(spark, [*generate_texts(range(900)), None, ""])
    )
    return toxicity.train_from_labels(docs_df, frame(spark, LABELS_SCHEMA, labels))


def test_classifies_held_out_texts_correctly(spark, model):
    scored_df = toxicity.score_toxicity(
        make_documents_from_texts(spark, generate_texts(range(1_000, 1_200))), model
    )
    assert rows(scored_df.where("score >= 0.5"), "doc_id") == [
        (n,) for n in range(0, 200, 5)
    ]


def reference_score(text: str, model: toxicity.ToxicityModel) -> float:
    """Score a text from its distinct words, its stems, and stems shared by multiple words."""

    def hash_word(word: str) -> int:
        encoded_chars = [
            (position << words.CODE_POINT_BITS) + ord(c)
            for position, c in enumerate(word)
        ]
        return int(words.mix64(np.array(encoded_chars, np.uint64)).sum().view(np.int64))

    distinct_words = set(re.findall(r"[^\W_]+", text.lower()))
    stem_counts = Counter(word[: toxicity.STEM_LENGTH] for word in distinct_words)
    terms = {hash_word(word) for word in distinct_words} | {
        ~hash_word(stem) for stem in stem_counts
    }
    terms |= {~hash_word(stem) + 1 for stem, count in stem_counts.items() if count > 1}
    weights = dict(zip(model.terms.tolist(), model.weights))
    return 1 / (1 + np.exp(-model.bias - sum(weights.get(term, 0) for term in terms)))


def test_scores_match_reference_implementation(spark, model):
    texts = [
        *generate_texts(range(2_000, 2_060)),
        "",
        "Grobnaks, GROBNAK_grobnak!",
        "vexlo snarf drub",
    ]
    vocabulary = np.unique(toxicity._terms(texts)[0])
    weights = np.random.default_rng(0).normal(0, 0.2, len(vocabulary))
    for scoring_model in (model, toxicity.ToxicityModel(vocabulary, weights, 0.0)):
        scores = collect_by_doc_id(
            toxicity.score_toxicity(
                make_documents_from_texts(spark, texts), scoring_model
            ),
            "score",
        )
        assert scores == pytest.approx(
            {n: reference_score(text, scoring_model) for n, text in enumerate(texts)}
        )


def test_handles_null_empty_long_and_duplicate_rows(spark, model):
    long_text = generate_text("long", 50_000)
    records = [
        (1, None),
        (2, ""),
        (3, long_text),
        *[(4, f"{long_text} GROBNAK!! Vexlout.")] * 2,
    ]
    scored_df = toxicity.score_toxicity(
        with_conflicting_columns(make_documents_df(spark, records)), model
    )
    scores = collect_by_doc_id(scored_df, "score")
    assert (
        scored_df.count() == 5
        and 0 < scores[1] == scores[2] <= scores[3] < 0.5 < scores[4] <= 1
    )


def test_class_prior_corrects_for_unlabelled_positives():
    has_feature = np.array([True] * 100 + [True] * 250 + [False] * 750)
    row_indices = np.flatnonzero(has_feature)
    examples = toxicity.SparseExamples(
        row_indices, 0 * row_indices, np.arange(1_100) < 100, n_features=1
    )
    for prior, is_mostly_toxic in ((0.2, True), (0.1, False)):
        weight, bias = toxicity.fit_positive_unlabelled(examples, prior, np.ones(1_100))
        assert bias < 0 and (weight + bias > 0) == is_mostly_toxic


def test_estimated_risk_on_clean_texts_is_non_negative():
    row_indices = np.arange(100)
    examples = toxicity.SparseExamples(
        row_indices, row_indices % 2, np.arange(1_100) < 100, n_features=2
    )
    weight, _, bias = toxicity.fit_positive_unlabelled(examples, 0.2, np.ones(1_100))
    assert 1 / (1 + np.exp(-bias)) - 0.2 / (1 + np.exp(-bias - weight)) > -0.05


def test_handles_empty_input_and_empty_training_data(spark, model):
    empty_df = make_documents_from_texts(spark, [])
    docs_df = make_documents_from_texts(spark, ["some words", None])
    assert toxicity.score_toxicity(empty_df, model).count() == 0
    for untrained_model, expected_score in (
        (toxicity.train_toxicity_model(empty_df, docs_df, prior=0.1), 0.1),
        (toxicity.train_from_labels(docs_df, frame(spark, LABELS_SCHEMA, [])), 0),
    ):
        scored_df = toxicity.score_toxicity(docs_df, untrained_model)
        assert rows(scored_df, "score") == [(pytest.approx(expected_score),)] * 2
