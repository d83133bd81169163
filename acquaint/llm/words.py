"""Vectorized word tokenization and shingling for batches of texts, using NumPy."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

NUM_CODE_POINTS = sys.maxunicode + 1
CODE_POINT_BITS = sys.maxunicode.bit_length()

# Number of words hashed per batch, small enough for their characters to fit in the CPU cache.
WORDS_PER_BATCH = 1 << 13

# All cased letters are in the first two Unicode planes.
CASED_CODE_POINTS = 0x20000

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class WordSpans:
    """Word offsets for a batch of texts, where word ``i`` is ``codes[starts[i]:ends[i]]``.

    Text ``t`` starts at ``codes[origins[t]]`` and contains words ``bounds[t]:bounds[t + 1]``.
    """

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each word in code points."""
        return self.ends - self.starts

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.bounds)

    def hashes(self, char_map: np.ndarray, max_chars: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, normalizing its code points with ``char_map``.

        If ``max_chars`` is set, only that many leading characters of each word are hashed.
        """
        lengths = (
            self.lengths if max_chars is None else np.minimum(self.lengths, max_chars)
        )
        hashes = np.empty(len(lengths), np.uint64)
        for start in range(0, len(lengths), WORDS_PER_BATCH):
            batch = slice(start, start + WORDS_PER_BATCH)
            positions = positions_in_segments(lengths[batch])
            terms = positions << CODE_POINT_BITS
            terms += char_map.take(
                self.codes.take(
                    positions + np.repeat(self.starts[batch], lengths[batch])
                )
            )
            hashes[batch] = np.add.reduceat(
                mix64(terms.view(np.uint64)), lengths_to_offsets(lengths[batch])[:-1]
            )
        return hashes


def split_words(texts: Sequence[str], class_table: np.ndarray) -> WordSpans:
    """Tokenize texts into maximal runs of code points with the same character class.

    Class 0 marks separators and must include the newline character.
    """
    codes = _to_code_points("\n".join(["", *texts, ""]))
    classes = class_table.take(codes)
    boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    word_runs = np.flatnonzero(classes.take(boundaries))
    starts = boundaries.take(word_runs)
    ends = boundaries.take(word_runs + 1)
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    return WordSpans(
        codes, starts, ends, text_offsets, np.searchsorted(starts, text_offsets)
    )


def chunk_at_word_boundaries(
    text: str, class_table: np.ndarray, size: int
) -> list[slice]:
    """Return slices of ``text`` of about ``size`` code points, extended to avoid splitting words."""
    split_points = [0]
    for position in range(size, len(text), size):
        classes = class_table.take(
            _to_code_points(text[position - 1 : position + size])
        )
        is_boundary = (classes[1:] != classes[:-1]) | (classes[1:] == 0)
        if is_boundary.any():
            split_points.append(position + int(is_boundary.argmax()))
    return list(map(slice, split_points, [*split_points[1:], len(text)]))


def shingle_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles, in order, and each text's offsets into them.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    word_counts, padding = np.diff(offsets), width - 1
    starts = offsets[:-1] + padding * np.arange(len(word_counts))
    padded = np.zeros(len(hashes) + padding * (len(word_counts) + 1), np.uint64)
    padded[concat_ranges(starts, word_counts)] = hashes
    combined = np.zeros(len(padded) - padding, np.uint64)
    for shift in range(width):
        combined *= GOLDEN_GAMMA
        combined += padded[shift : shift + len(combined)]
    shingle_counts = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
    return mix64(
        combined.take(concat_ranges(starts, shingle_counts))
    ), lengths_to_offsets(shingle_counts)


def unique_per_segment(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct values of each segment delimited by ``offsets``."""
    unique_values = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        sorted_values = np.sort(values[start:end])
        is_first = np.ones(len(sorted_values), bool)
        is_first[1:] = sorted_values[1:] != sorted_values[:-1]
        unique_values.append(sorted_values[is_first])
    return unique_values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    return concat_ranges(np.zeros(len(lengths), np.int64), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def all_characters() -> np.ndarray:
    """Return every code point as a string, for building lookup tables."""
    return np.arange(NUM_CODE_POINTS, dtype=np.uint32).view("U1")


@cache
def alphanumerics() -> np.ndarray:
    """Return a character class table that treats runs of letters and digits as words."""
    return np.char.isalnum(all_characters()).astype(np.uint8)


@cache
def lower_case(below: int = CASED_CODE_POINTS) -> np.ndarray:
    """Return a lookup table that lowercases only the code points less than ``below``."""
    table = np.arange(NUM_CODE_POINTS, dtype=np.uint32)
    table[:below] = [ord(chr(code).lower()[0]) for code in range(below)]
    return table


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
