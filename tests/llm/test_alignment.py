"""Test word-by-word span alignment against a byte-level reference run on whole texts."""

import random
from itertools import accumulate

import pytest

from acquaint.llm import token_spans
from acquaint.llm.alignment import (
    align_tokens,
    count_links,
    score_alignments,
    unpack_tokens,
)
from acquaint.llm.corpus import default_sentencepiece_model_file, default_tokenizer_file
from acquaint.llm.token_spans import TokenAligner, TokenizerPair
from acquaint.plans.lineage import spool
from acquaint.settings import BROADCAST_BYTES, TILE_ROWS
from tests.frames import rows
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    make_documents_from_texts,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *(
        "a",
        "the",
        "'s",
        "'",
        "é",
        "ß",
        "7",
        "12",
        "!",
        "..",
        "龘",
        "日本",
        "\U0001f9ff",
        "\0",
    ),
    *(
        " ",
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\u00a0",
        "\u0085",
        "\u3000",
        "\u001c",
    ),
    *("\u0301", "\u200b", "\ufffd", "<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>"),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  ",
    "a ",
    " a",
    "un\u2581spellable word",
    "x" * 3_000,
]
REPORT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.from_files(
        default_tokenizer_file(), default_sentencepiece_model_file()
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    fuzzed = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(1_500)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *fuzzed,
        *[generate_text(1, 30, "ru")] * 40,
        generate_text(2, 60_000, "de"),
    ]


@pytest.fixture(scope="module")
def reports(texts):
    return [
        (n, *report) for n, report in enumerate(brute_force.alignment_reports(texts))
    ]


def test_token_ids_and_end_offsets_match_unchunked_tokenization(spark, pair, texts):
    def get_ids_and_ends(side):
        return [token_id for token_id, _ in side], list(
            accumulate(len(token_bytes) for _, token_bytes in side)
        )

    tokens = brute_force.tokenize_unchunked(texts)
    aligned = unpack_tokens(align_tokens(make_documents_from_texts(spark, texts), pair))
    assert rows(aligned, "doc_id", "a_ids", "a_ends", "b_ids", "b_ends") == [
        (n, *get_ids_and_ends(a), *get_ids_and_ends(b))
        for n, (a, b) in enumerate(tokens)
    ]
    assert "Exchange" not in get_physical_plan(aligned)


@pytest.mark.parametrize(
    "broadcast_bytes", [10**8, 1_000], ids=["broadcast", "mostly_joined"]
)
def test_scores_match_reference(spark, pair, texts, reports, broadcast_bytes):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, broadcast_bytes)
    session.conf.set(TILE_ROWS.key, 8)
    aligned = spool(
        align_tokens(
            with_conflicting_columns(make_documents_from_texts(session, texts)), pair
        )
    )
    scored = score_alignments(aligned, count_links(aligned))
    assert rows(scored.selectExpr("doc_id", *REPORT_COLUMNS)) == reports
    assert {"a.b", "rest", "key"} <= set(scored.columns)


def test_duplicate_rows_count_twice_and_all_ties_are_marked_best(spark, pair):
    docs = make_documents_df(spark, [(1, "nicht"), (1, "nicht"), (None, None)])
    [(a, b)] = brute_force.tokenize_unchunked(["nicht"])
    assert len(b) == 1 < len(a)
    counts = count_links(align_tokens(docs, pair))
    assert rows(counts) == sorted((token_id, b[0][0], 2, True) for token_id, _ in a)


def test_cache_state_does_not_affect_alignment(pair, texts, monkeypatch):
    monkeypatch.setattr(token_spans, "MEMO_BYTES", 5_000)
    aligner, texts = TokenAligner(pair), texts[:400]
    unbatched = [
        aligner.align([text or ""])[0].as_py() for text in texts for _ in range(2)
    ]
    batched = aligner.align([text or "" for text in texts]).to_pylist()
    assert unbatched[::2] == unbatched[1::2] == batched


def test_splitting_unspaced_texts_at_every_boundary_preserves_alignment(
    pair, monkeypatch
):
    rng = random.Random(1)
    fragments = [
        *(fragment for fragment in FRAGMENTS if fragment != " "),
        *"。，_²ー-/'",
        "'ll",
        "\U00031350",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(600)]
    texts += ["one.two.un\u2581spellable.end", "\u2581one.two"]
    unchunked = TokenAligner(pair).align(texts).to_pylist()
    monkeypatch.setattr(token_spans, "BYTES_AT_ONCE", 1)
    assert TokenAligner(pair).align(texts).to_pylist() == unchunked
    assert all(unchunked[:-2]) and not any(unchunked[-2:])


@pytest.mark.parametrize(
    "unit", ["今日は晴れです。", '{"id":17,"ok":true},', "QUJD0123\n"]
)
def test_long_unspaced_text_is_encoded_in_small_chunks(pair, monkeypatch, unit):
    aligner = TokenAligner(pair)
    chunk_sizes = []
    text = unit * 8_000
    original_align_run = aligner._align_run
    monkeypatch.setattr(
        aligner,
        "_align_run",
        lambda words: chunk_sizes.append(sum(map(len, words)))
        or original_align_run(words),
    )
    assert aligner.align([text]).to_pylist() == original_align_run(
        [f" {text}".encode()]
    )
    assert max(chunk_sizes) < 4 * token_spans.BYTES_AT_ONCE


@pytest.mark.parametrize("entries", [[], [None]], ids=["empty", "null"])
def test_empty_or_null_input_has_no_links(spark, pair, entries):
    aligned = align_tokens(make_documents_from_texts(spark, entries), pair)
    scored = score_alignments(aligned, count_links(aligned))
    assert rows(scored, *REPORT_COLUMNS) == [(0, 0, 0, 0, 0, 0, "")] * len(entries)
