"""Tests for pattern-based secret detection and for the tagger on secrets no pattern matches."""

import hashlib
import random
from string import ascii_letters, ascii_uppercase, digits

import pytest

from acquaint.llm import queries
from acquaint.llm.secret_patterns import bootstrap_examples, find_pattern_spans
from acquaint.llm.secret_scan import find_secrets, redact_secrets, train_secret_tagger
from tests.frames import rows
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents_df,
    make_documents_from_texts,
    generate_text,
    with_conflicting_columns,
)

# All credentials in this file are fake and used only for testing.
HEX_SECRET = "5f0c1e7a9b3d4c2e8f6a0b1c7d9e3f24"
ACCESS_KEY = "AKIA" + "TESTONLY0MADE7UP"
NON_PATTERN_SECRETS = {
    "Authorization: Bearer {}": "q7Xw2LmP9zRt4VbN8cKd1HsY6gFj3AeU",
    "use {}": "ghp_Zx81Lq0WmT5vB2nR7cYk4JdS9fHa3GpE6uOi",
    "signed with {}": "9F3C7A1E5B0D8246C7E1A9F3B5D70864",
    "the password is {}": "tr0ub4Dor93x",
}


@pytest.fixture(scope="module")
def tagger(spark):
    docs_df = with_conflicting_columns(
        make_documents_from_texts(
            spark, [None, "", *(f"{generate_text(n, 40)}." for n in range(900))]
        )
    )
    return train_secret_tagger(bootstrap_examples(docs_df))


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        (
            f'\U0001f600 Api_Key" : "{HEX_SECRET}"',
            [("assign", 14, 46), ("hex", 14, 46)],
        ),
        ("password=short secret: token: abcdefgh", []),
        ("to\u212aen=abcdefgh token=\tabcdefgh", []),
        (f"x{ACCESS_KEY}x {ACCESS_KEY[:-1]}", [("access", 1, 21)]),
        (f"g{HEX_SECRET[:24]}G {HEX_SECRET[:23]}", [("hex", 1, 25)]),
    ],
)
def test_patterns_match_leftmost_and_drop_short_matches(text, spans):
    assert find_pattern_spans(text) == spans


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(1, f'\U0001f600 Api_Key" : "{HEX_SECRET}" token=short')]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected_spans = "assign:2:46,hex:14:46"
    assert rows(queries.secret_spans(spark, str(tmp_path)).drop("spans")) == [
        (1, 1, 0, 1, hashlib.sha256(expected_spans.encode()).hexdigest())
    ]


def test_tagger_detects_secrets_missed_by_patterns(spark, tagger):
    texts = [
        f"{generate_text(1, 30)} {template.format(secret)} {generate_text(2, 30)}"
        for template, secret in NON_PATTERN_SECRETS.items()
    ]
    spans_by_doc = collect_by_doc_id(
        find_secrets(make_documents_from_texts(spark, texts), tagger), "spans"
    )
    assert [
        [(span.kind, texts[n][span.start : span.end]) for span in spans_by_doc[n]]
        for n in sorted(spans_by_doc)
    ] == [[("crf", secret)] for secret in NON_PATTERN_SECRETS.values()]


def test_tagger_generalizes_to_unseen_secret_formats(tagger, record_property):
    formats = [
        *(
            (prefix, ascii_letters + digits, 30)
            for prefix in ("glpat-", "npm_", "hf_", "SG.")
        ),
        ("dop_v1_", "0123456789abcdef", 64),
        ("ASIA", ascii_uppercase + digits, 16),
    ]
    templates = ["export X={}", "login with {}", "<key>{}</key>", "'{}',", "{}"]
    rng, texts, secrets = random.Random(0), [], []
    for n, (prefix, alphabet, length) in enumerate(formats * 100):
        secrets.append("".join(rng.choices(alphabet, k=length)))
        texts.append(
            f"{generate_text(n, 30)} {templates[n % 5].format(prefix + secrets[-1])} {generate_text(-n, 30)}"
        )
    predictions = zip(texts, secrets, tagger.spans(texts))
    is_true_positive = [
        secret in text[start:end]
        for text, secret, spans in predictions
        for start, end in spans
    ]
    precision = sum(is_true_positive) / len(is_true_positive)
    recall = sum(is_true_positive) / len(secrets)
    record_property("precision and recall", (precision, recall))
    assert precision > 0.9 and recall > 0.9


def test_clean_text_has_no_spans(spark, tagger):
    texts = [
        *(
            generate_text(("clean", n), 300, lang)
            for n in range(20)
            for lang in ("en", "de", "ru")
        ),
        "Call 555-0100 by 2024-05-17 about version 3.11, or see https://docs.example.org/a/12.",
        "The password is required, and INTERNATIONALIZATION of getUserAccountName is a token step.",
    ]
    assert not any(
        collect_by_doc_id(
            find_secrets(make_documents_from_texts(spark, texts), tagger), "spans"
        ).values()
    )


def test_redaction_masks_each_secret_once_and_preserves_other_data(spark, tagger):
    long_text = generate_text("long", 30_000)
    texts = {
        1: None,
        2: "",
        3: f"{long_text} {ACCESS_KEY}",
        4: f'a token = "{HEX_SECRET}" and {HEX_SECRET} end',
    }
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*texts.items(), (2, "")])
    )
    redacted_df = redact_secrets(docs_df, tagger, mask="#")
    assert collect_by_doc_id(redacted_df, "text") == texts | {
        3: f"{long_text} #",
        4: 'a token = "#" and # end',
    }
    assert redacted_df.drop("text").collect() == docs_df.drop("text").collect()
    assert (
        rows(find_secrets(docs_df, tagger).where("doc_id < 3"), "spans") == [([],)] * 3
    )


def test_handles_empty_input_and_empty_training_data(spark, tagger):
    assert find_secrets(make_documents_from_texts(spark, []), tagger).count() == 0
    untrained_tagger = train_secret_tagger(
        bootstrap_examples(make_documents_from_texts(spark, []))
    )
    secrets_df = find_secrets(
        make_documents_from_texts(spark, [f"words {HEX_SECRET}"]), untrained_tagger
    )
    assert collect_by_doc_id(secrets_df, "spans") == {0: [("hex", 6, 38)]}
