"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for secrets.

A token is a sequence of letters and digits, or of one repeated punctuation mark. Each token gets a
BIO tag (begin, inside or outside a secret) based on its shape, neighbors and file-level features.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain
from string import digits, hexdigits, punctuation

import numpy as np
import pandas as pd

from acquaint.llm.chains import forward_backward, viterbi, viterbi_chunked
from acquaint.llm.training import minimize
from acquaint.llm.words import (
    WordSpans,
    alphanumerics,
    lengths_to_offsets,
    all_characters,
    chunk_at_word_boundaries,
    lower_case,
    offsets_to_segment_ids,
    split_words,
)

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
IMPOSSIBLE_SCORE = -1e3

# Texts with more code points than this are tagged in chunks.
TEXT_CHUNK_SIZE = 1 << 20

# Bit flags for character kinds. A token's shape combines its character kinds and its size bin.
LOWER, UPPER, DIGIT, BEYOND_HEX, SYMBOL = (1 << bit for bit in range(5))
NUM_KINDS = 2 * SYMBOL
SIZE_BIN_EDGES = (1, 2, 3, 4, 6, 8, 12, 16, 20, 24, 32)
NUM_SIZE_BINS = len(SIZE_BIN_EDGES) + 1
NUM_SHAPES = NUM_KINDS * NUM_SIZE_BINS

# Use an explicit vocabulary rather than hash buckets so that no word collides with "password".
MOST_WORDS, LEAST_WORD_USES = 1 << 12, 10
WORD_OFFSETS = (-3, -2, -1, 0, 1)
SHAPE_OFFSETS = (-1, 1)

# Bin edges for classifying a file by its fractions of symbol tokens and of tokens with digits.
SHARE_BIN_EDGES = (0.02, 0.1, 0.3)
NUM_FILE_CLASSES = (len(SHARE_BIN_EDGES) + 1) ** 2

# Cardinality of each feature, in the order returned by ``extract_token_features``.
SHAPE_CARDINALITIES = (
    *(2, 2, NUM_SIZE_BINS),
    *(
        NUM_KINDS,
        NUM_SIZE_BINS,
        NUM_SIZE_BINS,
        NUM_SHAPES,
        NUM_SIZE_BINS * NUM_SIZE_BINS,
        NUM_FILE_CLASSES * NUM_KINDS,
    ),
    *[2 * NUM_SHAPES + 1] * len(SHAPE_OFFSETS),
)
TOUCHES_PREVIOUS = 0
WILDEST = 2
OWN_KINDS = 3
KINDS_IN_FILE = 8
FEATURE_OFFSETS = lengths_to_offsets(
    [*SHAPE_CARDINALITIES, *[MOST_WORDS + 1] * len(WORD_OFFSETS)]
).astype(np.int32)


@dataclass(frozen=True)
class SecretTagger:
    """A trained CRF: vocabulary hashes, ``weights[feature value, tag]`` and ``transitions``."""

    vocabulary: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def spans(
        self, texts: list[str], chunk_size: int = TEXT_CHUNK_SIZE
    ) -> list[list[tuple[int, int]]]:
        """Return the ``(start, end)`` of each secret in each text, using Viterbi decoding.

        ``chunk_size`` limits memory use for long texts and does not affect the result.
        """
        spans_by_text = self._spans_together(
            [text if len(text) <= chunk_size else "" for text in texts]
        )
        for row, text in enumerate(texts):
            if len(text) > chunk_size:
                spans_by_text[row] = self._spans_in_pieces(
                    ChunkedText(text, chunk_size)
                )
        return spans_by_text

    def scores(
        self, feature_indices: Iterable[np.ndarray], can_continue: np.ndarray
    ) -> np.ndarray:
        """Return each token's emission score for each tag. A secret cannot span whitespace."""
        scores = sum(self.weights.take(indices, axis=0) for indices in feature_indices)
        scores[~can_continue, INSIDE] = IMPOSSIBLE_SCORE
        return scores

    def _scores_of(self, features: list[np.ndarray], tokens: WordSpans) -> np.ndarray:
        feature_indices = _iter_feature_indices(
            features, tokens.bounds, self.vocabulary
        )
        return self.scores(feature_indices, features[TOUCHES_PREVIOUS])

    def _spans_together(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        tokens = tokenize_texts(texts)
        scores = self._scores_of(extract_token_features(tokens), tokens)
        first_tokens, last_tokens = _find_secret_boundaries(
            viterbi(scores, tokens.bounds, self.transitions)
        )
        spans_by_text = [[] for _ in texts]
        rows = tokens.owners[first_tokens]
        for row, start, end in zip(
            rows, tokens.starts[first_tokens], tokens.ends[last_tokens]
        ):
            spans_by_text[row].append(
                (int(start - tokens.origins[row]), int(end - tokens.origins[row]))
            )
        return spans_by_text

    def _spans_in_pieces(self, chunked_text: ChunkedText) -> list[tuple[int, int]]:
        def score_chunk(chunk: Piece) -> tuple[np.ndarray, np.ndarray]:
            tokens, features, in_chunk = chunked_text.describe(chunk)
            offsets = np.array([tokens.starts[in_chunk], tokens.ends[in_chunk]])
            return (
                self._scores_of(features, tokens)[in_chunk],
                offsets - offsets[0, 0] + chunk.start,
            )

        starts, ends, next_tag = [], [], OUTSIDE
        for _, offsets, tags in viterbi_chunked(
            chunked_text.pieces, score_chunk, self.transitions
        ):
            first_tokens, last_tokens = _find_secret_boundaries(tags, next_tag)
            starts += offsets[0, first_tokens].tolist()
            ends += offsets[1, last_tokens].tolist()
            next_tag = tags[0]
        return list(zip(sorted(starts), sorted(ends)))


@dataclass
class Piece:
    """A token-aligned chunk of text, with its context tokens in ``before`` and ``after``.

    ``stretches`` holds the ids of its first and last run. A run is a sequence of tokens with no
    whitespace between them, and may span many chunks.
    """

    start: int
    end: int
    stretches: tuple[int, int]
    before: list[str]
    after: str = ""


class ChunkedText:
    """A text split into chunks whose token features match those of the unsplit text.

    A first pass collects the cross-chunk state that features need: the context tokens, the maximum
    character kind changes (``WILDEST``) of each run at a chunk boundary, and the file class.
    """

    def __init__(self, text: str, chunk_size: int):
        self._text = text
        self._wildest = Counter()
        self.pieces = []
        token_counts = np.zeros((3, 1), np.int64)
        last_run = 0
        context = []
        for chunk_slice in chunk_at_word_boundaries(
            text, _build_token_class_table(), chunk_size
        ):
            tokens = tokenize_texts([text[chunk_slice]])
            if not len(tokens.starts):
                continue
            features = extract_token_features(tokens)
            starts, ends = (
                np.array([tokens.starts, tokens.ends])
                - tokens.origins[0]
                + chunk_slice.start
            )
            first_run = last_run + bool(self._gap(starts[0] - 1))
            last_run = first_run + np.count_nonzero(~features[TOUCHES_PREVIOUS][1:])
            for run_id, max_changes in zip(
                (first_run, last_run), features[WILDEST][[0, -1]]
            ):
                self._wildest[run_id] = max(self._wildest[run_id], max_changes)
            token_counts += _count_file_tokens(features[OWN_KINDS], tokens.bounds)
            if self.pieces:
                self.pieces[-1].after = text[starts[0] : ends[0]]
            self.pieces.append(
                Piece(int(starts[0]), int(ends[-1]), (first_run, last_run), context)
            )
            tail = slice(min(WORD_OFFSETS), None)
            context = [
                *context,
                *(text[a:b] for a, b in zip(starts[tail], ends[tail])),
            ][tail]
        [self._file_class] = _classify_files(token_counts)

    def describe(self, chunk: Piece) -> tuple[WordSpans, list[np.ndarray], slice]:
        """Return a chunk's tokens with context, their features, and a slice excluding context."""
        before = " ".join(chunk.before) + self._gap(chunk.start - 1)
        after = self._gap(chunk.end) + chunk.after
        tokens = tokenize_texts([before + self._text[chunk.start : chunk.end] + after])
        features = extract_token_features(tokens)
        in_chunk = slice(len(chunk.before), len(tokens.starts) - bool(chunk.after))
        run_ids = chunk.stretches[0] + lengths_to_offsets(
            ~features[TOUCHES_PREVIOUS][in_chunk][1:]
        )
        for run_id in chunk.stretches:
            features[WILDEST][in_chunk][run_ids == run_id] = self._wildest[run_id]
        features[KINDS_IN_FILE] = self._file_class * NUM_KINDS + features[OWN_KINDS]
        return tokens, features, in_chunk

    def _gap(self, position: int) -> str:
        """Return an empty string if ``position`` is inside a token, otherwise a space."""
        is_token = (
            0 <= position < len(self._text)
            and _build_token_class_table()[ord(self._text[position])]
        )
        return "" if is_token else " "


def tokenize_texts(texts: list[str]) -> WordSpans:
    """Split the texts into tokens."""
    return split_words(texts, _build_token_class_table())


def extract_token_features(tokens: WordSpans) -> list[np.ndarray]:
    """Return one per-token array for each shape and file feature, followed by the word hashes."""
    char_kinds = _build_character_kind_table().take(tokens.codes)
    kinds = np.bitwise_or.reduceat(char_kinds, tokens.starts).astype(np.int32)
    is_change = np.diff(char_kinds & (LOWER | UPPER | DIGIT), prepend=np.uint8(0)) != 0
    is_change[tokens.starts] = is_change[tokens.ends] = False
    change_bins = _bin_sizes(np.add.reduceat(is_change, tokens.starts, dtype=np.int32))
    size_bins = _bin_sizes(tokens.lengths)
    shapes = kinds * NUM_SIZE_BINS + size_bins
    text_ids = tokens.owners
    is_adjacent = {
        -1: char_kinds[tokens.ends] > 0,
        1: char_kinds[tokens.starts - 1] > 0,
    }
    # Per whitespace-delimited run, the maximum character kind changes in any token with a digit.
    run_starts = np.flatnonzero(~is_adjacent[1])
    max_changes = np.maximum.reduceat(change_bins * (kinds & DIGIT > 0), run_starts)
    file_classes = _classify_files(_count_file_tokens(kinds, tokens.bounds)).take(
        text_ids
    )
    return [
        *(
            is_adjacent[1],
            is_adjacent[-1],
            max_changes.take(np.cumsum(~is_adjacent[1]) - 1),
        ),
        *(
            kinds,
            size_bins,
            change_bins,
            shapes,
            change_bins * NUM_SIZE_BINS + size_bins,
            file_classes * NUM_KINDS + kinds,
        ),
        *(
            _get_neighbour_values(2 * shapes + is_adjacent[offset], text_ids, offset)
            for offset in SHAPE_OFFSETS
        ),
        tokens.hashes(lower_case()).view(np.int64),
    ]


def tag_tokens(tokens: WordSpans, secrets: list[tuple[int, int]]) -> np.ndarray:
    """Return BIO tags for one text's tokens. A token is part of any secret that it overlaps."""
    tags = np.full(len(tokens.starts), OUTSIDE)
    for start, end in sorted(secrets, reverse=True):
        first_token = np.searchsorted(tokens.ends, tokens.origins[0] + start, "right")
        span_tags = tags[
            first_token : np.searchsorted(tokens.starts, tokens.origins[0] + end)
        ]
        span_tags[:1], span_tags[1:] = BEGIN, INSIDE
    follows_space = tokens.starts != np.roll(tokens.ends, 1)
    return np.where(follows_space, np.minimum(tags, BEGIN), tags)


def fit_tagger(
    features: np.ndarray,
    tags: np.ndarray,
    bounds: np.ndarray,
    l2: float,
    iterations: int,
) -> SecretTagger:
    """Fit the CRF by L2-regularized maximum likelihood. Without data, it detects no secrets."""
    words, counts = np.unique(features[-1], return_counts=True)
    most_frequent = np.argsort(-counts, kind="stable")[:MOST_WORDS]
    vocabulary = words[most_frequent[counts[most_frequent] >= LEAST_WORD_USES]]
    active_features, feature_indices = np.unique(
        [*_iter_feature_indices(features, bounds, vocabulary)], return_inverse=True
    )
    has_previous = np.ones(len(tags), bool)
    has_previous[bounds[:-1]] = False
    observed_tags = np.eye(len(TAGS))[tags]
    observed_transitions = np.zeros((len(TAGS), len(TAGS)))
    np.add.at(
        observed_transitions, (np.roll(tags, 1)[has_previous], tags[has_previous]), 1
    )
    transition_mask = np.zeros_like(observed_transitions)
    transition_mask[OUTSIDE, INSIDE] = IMPOSSIBLE_SCORE

    def build_tagger(params: np.ndarray) -> SecretTagger:
        weights, transitions = np.split(
            params.reshape(-1, len(TAGS)), [len(active_features)]
        )
        return SecretTagger(vocabulary, weights, transitions + transition_mask)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        tagger = build_tagger(params)
        scores = tagger.scores(
            feature_indices, has_previous & (features[TOUCHES_PREVIOUS] > 0)
        )
        log_partition, marginals, expected_transitions = forward_backward(
            scores, bounds, tagger.transitions
        )
        path_score = (scores * observed_tags).sum() + (
            tagger.transitions * observed_transitions
        ).sum()
        gradients_by_tag = [
            sum(
                np.bincount(indices, errors, len(active_features))
                for indices in feature_indices
            )
            for errors in (marginals - observed_tags).T.copy()
        ]
        gradient = np.vstack(
            [
                np.transpose(gradients_by_tag),
                expected_transitions - observed_transitions,
            ]
        ).ravel()
        return (
            log_partition - path_score + l2 / 2 * (params**2).sum(),
            gradient + l2 * params,
        )

    initial_params = np.zeros((len(active_features) + len(TAGS)) * len(TAGS))
    fitted = build_tagger(minimize(objective, initial_params, iterations))
    weights = np.zeros((FEATURE_OFFSETS[-1], len(TAGS)), np.float32)
    weights[active_features] = fitted.weights
    return SecretTagger(vocabulary, weights, fitted.transitions)


def _iter_feature_indices(
    features: Sequence[np.ndarray], bounds: np.ndarray, vocabulary: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each feature, every token's row index in the weight matrix."""
    word_ids = pd.Index(vocabulary).get_indexer(features[-1])
    text_ids = offsets_to_segment_ids(bounds)
    word_features = (
        _get_neighbour_values(word_ids, text_ids, offset) for offset in WORD_OFFSETS
    )
    return map(np.add, chain(features[:-1], word_features), FEATURE_OFFSETS)


def _get_neighbour_values(
    values: np.ndarray, text_ids: np.ndarray, offset: int
) -> np.ndarray:
    """Return the value of the token at ``offset`` plus one, or 0 if that is outside the text."""
    neighbor_text_ids = np.pad(text_ids, abs(offset), constant_values=-1)[
        abs(offset) + offset :
    ]
    return np.roll(values + 1, -offset) * (
        neighbor_text_ids[: len(text_ids)] == text_ids
    )


def _bin_sizes(counts: np.ndarray) -> np.ndarray:
    bin_lookup = np.digitize(np.arange(SIZE_BIN_EDGES[-1] + 1), SIZE_BIN_EDGES).astype(
        np.int32
    )
    return bin_lookup.take(counts, mode="clip")


def _find_secret_boundaries(
    tags: np.ndarray, next_tag: int = OUTSIDE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first tokens and of the last tokens of the secrets."""
    is_last = (tags != OUTSIDE) & (np.append(tags, next_tag)[1:] != INSIDE)
    return np.flatnonzero(tags == BEGIN), np.flatnonzero(is_last)


def _count_file_tokens(kinds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count all tokens, symbol tokens and tokens with a digit in each file."""
    cumulative_counts = (
        lengths_to_offsets(kinds & kind > 0)[bounds] for kind in (SYMBOL, DIGIT)
    )
    return np.diff([bounds, *cumulative_counts])


def _classify_files(counts: np.ndarray) -> np.ndarray:
    symbol_bins, digit_bins = np.digitize(
        counts[1:] / np.maximum(counts[0], 1), SHARE_BIN_EDGES
    )
    return symbol_bins * (len(SHARE_BIN_EDGES) + 1) + digit_bins


@cache
def _build_token_class_table() -> np.ndarray:
    table = np.where(alphanumerics(), 1, 2).astype(np.uint8) * ~np.char.isspace(
        all_characters()
    )
    table[list(map(ord, punctuation))] = list(map(ord, punctuation))
    return table


@cache
def _build_character_kind_table() -> np.ndarray:
    letter_kinds = (
        np.where(np.char.isupper(all_characters()), np.uint8(UPPER), LOWER) | BEYOND_HEX
    )
    table = np.where(alphanumerics(), letter_kinds, SYMBOL) * (
        _build_token_class_table() > 0
    )
    table[list(map(ord, hexdigits))] ^= BEYOND_HEX
    table[list(map(ord, digits))] = DIGIT
    return table
