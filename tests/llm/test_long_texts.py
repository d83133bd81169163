"""Test that chunked decoding of long texts matches unchunked results and uses bounded memory."""

import random
import tracemalloc

import numpy as np
import pytest

from acquaint.llm import language, secret_tagger
from acquaint.llm.words import lower_case
from tests.llm.corpora import generate_text

# The key-like strings below are fake test data.
FRAGMENTS = [
    *("key", "the", "Wort", "слово", "αβγ", "q7Xw2LmP9z", "5f0c1e7a", "12", "x" * 90),
    *("=", "==", '"', "-", "_", "\U0001f600", "\0", "\u0301"),
]


def generate_fuzz_text(seed: int, separators: list[str]) -> str:
    rng = random.Random(seed)
    return (
        "".join(rng.choice(separators) + rng.choice(FRAGMENTS) for _ in range(150))
        + separators[-1]
    )


FUZZ_TEXTS = [
    generate_fuzz_text(0, [""]),
    generate_fuzz_text(1, [""] * 20 + [" "]),
    generate_fuzz_text(2, ["", " ", "\n", " " * 70]),
]


def measure_peak_memory(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def tagger():
    """Build a tagger with random weights, so an error in any feature changes the decoded path."""
    rng = np.random.default_rng(0)
    vocabulary = np.unique(
        secret_tagger.tokenize_texts(FRAGMENTS).hashes(lower_case()).view(np.int64)
    )
    weights = rng.normal(size=(secret_tagger.FEATURE_OFFSETS[-1], 3)).astype(np.float32)
    transitions = rng.normal(size=(3, 3))
    transitions[secret_tagger.OUTSIDE, secret_tagger.INSIDE] = (
        secret_tagger.IMPOSSIBLE_SCORE
    )
    return secret_tagger.SecretTagger(vocabulary, weights, transitions)


@pytest.fixture(scope="module")
def model():
    """Build a model with random weights for three languages, none of which uses Greek script."""
    weights = (
        np.random.default_rng(0)
        .normal(0, 4, (language.NUM_BUCKETS, 3))
        .astype(np.float32)
    )
    candidates = np.ones((language.NUM_SCRIPTS, 3), bool)
    candidates[1 + list(language.SCRIPT_RANGES).index("Greek")] = False
    return language.LanguageModel(("a", "b", "c"), weights, candidates)


@pytest.mark.parametrize("size", [1, 7, 64, 500])
def test_secret_spans_are_independent_of_chunk_size(tagger, size):
    texts = [*FUZZ_TEXTS, "", " " * 600, "x" * 600, "k"]
    unchunked = tagger.spans(texts)
    assert all(unchunked[: len(FUZZ_TEXTS)])
    assert tagger.spans(texts, size) == unchunked


def test_batched_tagging_matches_single_text_tagging(tagger):
    assert [tagger.spans([text])[0] for text in FUZZ_TEXTS] == tagger.spans(FUZZ_TEXTS)


@pytest.mark.parametrize("size", [1, 7, 64, 500])
def test_language_labels_are_independent_of_chunk_size(model, size, monkeypatch):
    texts = [*FUZZ_TEXTS, "", "1 " * 600, "x" * 600, "αβγ " * 200, "k"]
    unchunked = language._label_texts(texts, model, 5.0)
    assert all(len(spans) > 3 for *_, spans in unchunked[: len(FUZZ_TEXTS)])
    monkeypatch.setattr(language.LanguageModel, "chunk_bytes", size)
    expected = [(lang, pytest.approx(score), spans) for lang, score, spans in unchunked]
    assert language._label_texts(texts, model, 5.0) == expected


@pytest.mark.parametrize("gap", [" ", ","])
def test_peak_memory_does_not_grow_with_text_length(tagger, model, gap, monkeypatch):
    monkeypatch.setattr(language.LanguageModel, "chunk_bytes", 50_000)
    conservative_tagger = secret_tagger.SecretTagger(
        tagger.vocabulary, tagger.weights + np.float32([5, 0, 0]), tagger.transitions
    )
    short_text = (generate_text(0, 20_000) + " ").replace(" ", gap)
    long_text = 8 * short_text
    for decode in (
        lambda text: conservative_tagger.spans([text], 50_000),
        lambda text: language._label_texts([text], model, 60.0),
    ):
        decode("warm up")
        assert measure_peak_memory(
            lambda: decode(long_text)
        ) < 1.5 * measure_peak_memory(lambda: decode(short_text))
