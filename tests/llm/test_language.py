"""Test language identification and span segmentation on synthetic text."""

import numpy as np
import pytest
import regex

from acquaint.llm import language
from acquaint.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from acquaint.llm.words import GOLDEN_GAMMA
from tests.frames import rows
from tests.llm.brute_force import viterbi_path
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents_df,
    make_documents_from_texts,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = ["en", "de", "ru", "en"]


@pytest.fixture(scope="module")
def model(spark):
    entries = [
        (n, generate_text(n, 80, lang), lang) for n, lang in enumerate(LANGUAGES * 10)
    ]
    edge_cases = [
        (None, None, "xx"),
        (98, "12 34", "yy"),
        (99, generate_text(0, 50, "de"), None),
    ]
    return train_language_model(
        with_conflicting_columns(make_documents_df(spark, entries + edge_cases))
    )


def reference_word_scores(word: str, model: language.LanguageModel) -> np.ndarray:
    """Compute per-language scores for a Latin or Cyrillic word, one n-gram at a time."""
    chars = f"{word.lower()} "
    total = np.zeros(len(model.languages))
    for position in range(len(chars)):
        ngram_hash = 1
        for char in chars[position::-1].ljust(4, "\0")[:4]:
            ngram_hash = (ngram_hash + ord(char)) * int(GOLDEN_GAMMA) % 2**64
            total += model.weights[ngram_hash >> (64 - language.BUCKET_BITS)] / 4
    is_cyrillic = bool(regex.match(r"\p{Cyrillic}", word))
    script_mask = np.array([(lang == "ru") == is_cyrillic for lang in model.languages])
    relative_scores = np.maximum(
        total - total[script_mask].max(), -language.WORD_EVIDENCE
    )
    return np.where(script_mask, relative_scores, language.EXCLUDED_SCORE)


def reference_label(text: str, model: language.LanguageModel) -> tuple:
    """Compute the language, score and spans of a text, one word at a time."""
    words = list(regex.finditer(r"\p{Latin}+|\p{Cyrillic}+", text))
    scores = np.array([reference_word_scores(word[0], model) for word in words])
    path = viterbi_path(
        scores, language.SWITCH_PENALTY * (np.eye(len(model.languages)) - 1)
    )
    spans = []
    for word, state, prev_state in zip(words, path, [None, *path]):
        start = spans.pop()[0] if state == prev_state else word.start()
        spans.append((start, word.end(), model.languages[state]))
    majority_state = max(range(len(model.languages)), key=path.count)
    logits = scores[np.equal(path, majority_state)].sum(axis=0)
    score = (
        path.count(majority_state)
        / len(path)
        / np.exp(logits - logits[majority_state]).sum()
    )
    return model.languages[majority_state], pytest.approx(score, rel=1e-4), spans


def test_labels_match_reference(spark, model):
    rng = np.random.default_rng(0)
    parts = [
        generate_text(n, rng.integers(1, 90), rng.choice(LANGUAGES)).title()
        for n in range(160)
    ]
    texts = [
        ", 7 ".join(parts[start : start + 1 + start % 9]) for start in range(0, 160, 4)
    ]
    result = identify_languages(make_documents_from_texts(spark, texts), model)
    assert rows(result, "doc_id", "lang_pred", "score", "spans") == [
        (n, *reference_label(text, model)) for n, text in enumerate(texts)
    ]


def test_language_limit_is_configurable(spark):
    docs = make_documents_df(
        spark, [(n, generate_text(n, 5), f"l{n}") for n in range(260)]
    ).coalesce(1)
    with pytest.raises(ValueError, match="raise most_languages"):
        train_language_model(docs)
    assert len(train_language_model(docs, most_languages=260).languages) == 260


def test_training_skips_languages_without_words(model):
    assert model.languages == ("en", "de", "ru")


def test_identifies_language_of_unseen_texts(spark, model):
    sizes = [3, 10, 200, 40_000]
    cases = [
        (generate_text(("new", n), n, lang), lang)
        for lang in LANGUAGES[:3]
        for n in sizes
    ]
    result = identify_languages(
        make_documents_from_texts(spark, [text for text, _ in cases]), model
    )
    assert collect_by_doc_id(result, "spans") == {
        n: [(0, len(t), lang)] for n, (t, lang) in enumerate(cases)
    }
    assert min(collect_by_doc_id(result, "score").values()) > 0.99


def test_mixed_text_is_split_at_language_boundaries(spark, model):
    parts = {
        "en": generate_text(1, 20, "en"),
        "de": generate_text(2, 70, "de"),
        "ru": generate_text(3, 10, "ru"),
    }
    text = "\U0001f600 " + ". ".join(parts.values())
    [row] = identify_languages(
        make_documents_from_texts(spark, [text]), model
    ).collect()
    assert {span.lang: text[span.start : span.end] for span in row.spans} == parts
    assert (row.lang_pred, row.score) == ("de", pytest.approx(0.7))


def test_single_foreign_word_starts_span_only_on_script_change_by_default(spark, model):
    texts = [
        f"{generate_text(1, 9)} {generate_text(2, 1, lang)} {generate_text(3, 9)}"
        for lang in ("de", "ru")
    ]
    docs = make_documents_from_texts(spark, texts)
    spans = collect_by_doc_id(identify_languages(docs, model), "spans.lang")
    assert spans == {0: ["en"], 1: ["en", "ru", "en"]}
    assert collect_by_doc_id(identify_languages(docs, model, 1), "spans.lang")[0] == [
        "en",
        "de",
        "en",
    ]


def test_edge_case_rows(spark, model):
    entries = [
        (1, None),
        (2, ""),
        (3, "12 ?! \u0301"),
        (4, "αβγ δεζ"),
        *[(5, generate_text(1, 30))] * 2,
    ]
    docs = with_conflicting_columns(make_documents_df(spark, entries))
    assert rows(identify_languages(docs, model), "doc_id", "lang_pred", "score") == [
        *[(n, "und", 0) for n in (1, 2, 3)],
        *[(4, "en", 0), (5, "en", 1), (5, "en", 1)],
    ]
    assert (
        drop_unidentified(docs, model).collect() == docs.where("doc_id = 5").collect()
    )


def test_empty_inputs(spark, model):
    assert identify_languages(make_documents_from_texts(spark, []), model).count() == 0
    untrained = train_language_model(make_documents_from_texts(spark, []))
    docs = make_documents_from_texts(spark, ["words", "1"])
    assert collect_by_doc_id(identify_languages(docs, untrained), "lang_pred") == {
        0: "und",
        1: "und",
    }
    assert rows(drop_unidentified(docs, untrained), "text") == [("words",)]
