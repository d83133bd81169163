"""Test branch-and-bound phrase mining against exhaustive phrase counting."""

import random

import pytest

from acquaint.llm import collocations
from acquaint.llm.collocations import mine_phrases, scaled_ratio_sql
from tests.frames import frame, rows
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns


def make_corpus_df(spark, entries):
    return with_conflicting_columns(frame(spark, "text string, lang string", entries))


def generate_text_with_phrases(seed: object, num_terms: int) -> str:
    """Generate synthetic text with skewed word frequencies and some fixed phrases."""
    rng = random.Random(f"{seed}")
    terms = [f"w{n}" for n in range(25)] + [
        "New\tYORK",
        "w1 a b",
        "c d w2",
        "é É",
        "e f g h",
        ".",
    ]
    weights = [1 / (n + 1) for n in range(25)] + [0.1] * 6
    return " ".join(rng.choices(terms, weights, k=num_terms))


@pytest.fixture(scope="module")
def entries():
    tied = ". ".join(
        f"{x}1 {x}2" for x in ["\uff5e", "\U0001f600", *"zyxv"] for _ in range(4)
    )
    return [
        *(
            (generate_text_with_phrases(n, 400), ["en", "de", None, "und"][n % 4])
            for n in range(24)
        ),
        *[(generate_text_with_phrases("long", 30_000), "en"), ("ha " * 50, "fr")] * 2,
        *((text, "tied") for text in (tied, None, "", " \t", "?!")),
        ("too few words", "es"),
    ]


def test_phrases_match_reference_for_all_languages(spark, entries):
    result = mine_phrases(make_corpus_df(spark, entries), top=5_000, least_count=3)
    assert rows(result) == brute_force.top_collocations(entries, 5_000, 3)


def test_pruning_preserves_top_phrases_and_ties(cluster, entries, monkeypatch):
    prefix_counts = []
    original_triple_counts = collocations._triple_counts

    def spy_triple_counts(segments, prefixes, *args):
        prefix_counts.append(prefixes.count())
        return original_triple_counts(segments, prefixes, *args)

    monkeypatch.setattr(collocations, "_triple_counts", spy_triple_counts)
    result = mine_phrases(make_corpus_df(cluster, entries), top=3, least_count=3)
    assert rows(result) == brute_force.top_collocations(entries, 3, 3)
    assert sum(prefix_counts) < 150


def test_high_scoring_trigram_with_low_scoring_prefix_is_found_in_later_pass(spark):
    distractors = [f"rare{n} the" for n in range(30)]
    distractors += [f"a{n} b{m}" for n in range(3) for m in range(3)]
    filler = [
        f"{word} once{n}"
        for word, count in (("of", 500), ("x", 2))
        for n in range(count)
    ]
    entries = [(".".join([*distractors, "x of z"] * 10 + filler), "en")]
    result = rows(mine_phrases(make_corpus_df(spark, entries), top=1))
    assert (
        result == brute_force.top_collocations(entries, 1, 10)
        and result[0][2] == "x of z"
    )


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (10**15 - 1, 10**15, 10**15),
        (3 * 10**14, 3 * 10**14, 9 * 10**14 + 1),
        (7, 7, 7),
    ]
    df = frame(spark, "a long, l long, r long", counts)
    scores = df.selectExpr("*", scaled_ratio_sql(("a", "a"), ("l", "r")) + " AS score")
    assert rows(scores) == sorted(
        (a, x, y, 10**6 * a * a // (x * y)) for a, x, y in counts
    )


def test_empty_input_has_no_phrases(spark):
    result = mine_phrases(make_corpus_df(spark, []))
    assert (
        result.count() == 0
        and [dtype for _, dtype in result.dtypes].count("bigint") == 6
    )
