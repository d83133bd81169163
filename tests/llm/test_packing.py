"""Tests for tokenization, splitting documents into pieces, and sequence packing."""

import os
import random
from bisect import bisect_left, insort
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from acquaint.llm.corpus import default_tokenizer_file
from acquaint.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_into_pieces,
    pack_fewest_bins,
    pack_pieces,
)
from acquaint.llm.tokenization import TokenEncoder
from tests.frames import frame, rows
from tests.llm.corpora import (
    make_documents_df,
    make_documents_from_texts,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \t\n\r\0\x1c\x85\u00a0\u2003a'Zé1²½字\u0301\U0001f600.-",
    "'s",
    "'LL",
    "  ",
    "the",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    encoder = TokenEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=n % 40)) for n in range(2_000)]
    for text in [*texts, "a <|endoftext|> b", "ab" * 5_000, " " * 1_100_000 + "a"]:
        assert (
            encoder.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize(
    ("lengths", "bins"),
    [
        ([5, 4, 4, 3, 2, 2], [[5, 3, 2], [4, 4, 2]]),
        ([6, 3, 2, 2], [[6, 2, 2], [3]]),
        ([6, 3, 2], [[6, 3], [2]]),
        ([9, 5, 5], [[9], [5, 5]]),
    ],
)
def test_best_two_fit_swaps_smallest_piece_for_pair_only_if_bin_gets_fuller(
    lengths, bins
):
    assert list(best_two_fit(np.array(lengths), capacity=10)) == bins


def best_fit_decreasing(lengths: np.ndarray) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(best_fit_index)
                if best_fit_index < len(remaining_capacities)
                else 1024
            )
            - length,
        )
    return len(remaining_capacities)


@pytest.mark.parametrize(("shortest", "longest"), [(200, 500), (1, 1023), (1, 600)])
def test_packing_needs_no_more_bins_than_best_fit_decreasing(shortest, longest):
    lengths = np.random.default_rng(0).integers(shortest, longest, 3_000)
    bins = pack_fewest_bins(lengths, 1024)
    assert sorted(sum(bins, [])) == sorted(lengths) and max(map(sum, bins)) <= 1024
    assert len(bins) <= best_fit_decreasing(lengths)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        generate_text(0, 20_000),
        *(generate_text(n, n) for n in range(90)),
    ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(make_documents_from_texts(spark, texts)),
        default_tokenizer_file(),
        2,
        64,
    )
    packed_df = pack_pieces(pieces_df, capacity=64, shard_pieces=30)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert all(len(row.ids) == 4 * row.n_tokens <= 4 * 64 for row in sequences.values())

    restored_ids = defaultdict(list)
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        assert piece.start == len(restored_ids[piece.doc_id])
        assert piece.length == 64 or piece.piece == 0
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        restored_ids[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    assert restored_ids == {
        n: [*tokenizer.encode(text or "").ids, 2] for n, text in enumerate(texts)
    }


def test_duplicate_rows_and_null_ids_get_distinct_offsets(spark):
    docs_df = make_documents_df(spark, [(1, "a"), (1, "a"), (None, "a")])
    packed_df = pack_pieces(tokenize_into_pieces(docs_df, default_tokenizer_file(), 2))
    assert rows(packed_df, "offset") == [(0,), (2,), (4,)]


def test_invalid_utf8_is_tokenized_as_replacement_character(spark):
    # The first row is synthetic test data with a deliberately invalid UTF-8 byte.
    docs_df = spark.sql(
        "VALUES (0, string(X'61FF')), (1, 'a\ufffd') AS docs(doc_id, text)"
    )
    invalid_row, replacement_row = rows(
        tokenize_into_pieces(docs_df, default_tokenizer_file(), 2), "ids"
    )
    assert invalid_row == replacement_row


def test_pieces_with_invalid_lengths_are_left_unassigned(spark):
    records = [(length, "mine", "old") for length in (None, 0, 11, 10, 3)]
    packed_df = pack_pieces(
        frame(spark, "length int, row_id string, offset string", records), 10
    )
    assert packed_df.count() == 5
    assert rows(packed_df.dropna(), "length", "row_id", "offset") == [
        (3, "mine", 0),
        (10, "mine", 0),
    ]


def test_empty_input_returns_no_sequences(spark):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_documents_from_texts(spark, []), default_tokenizer_file(), 2
        )
    )
    assert assemble_sequences(packed_df).count() == 0
