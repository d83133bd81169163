"""Sliding-window matching of text segments against benchmark items.

An item-length window slides over a segment one word at a time. Its SimHashes retrieve candidates
among items of that length, which are verified by exact weighted shingle similarity. Items are
grouped into small buckets (``Shelf``) with their own Hamming indexes. A segment probes only buckets
with which it shares a rare shingle, and skips windows with too little overlap; neither
optimisation causes false negatives.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np

from acquaint.arguments import require_positive, require_share
from acquaint.llm.hamming import (
    FINGERPRINT_BITS,
    HammingIndex,
    compute_simhashes,
    compute_cumulative_votes,
)
from acquaint.llm.sieves import might_contain
from acquaint.llm.words import (
    alphanumerics,
    lengths_to_offsets,
    lower_case,
    mix64,
    concat_ranges,
    shingle_hashes,
    split_words,
)

# Unicode blocks of scripts written without spaces between words.
UNSPACED_BLOCKS = {
    "Thai and Lao": (0x0E00, 0x0EFF),
    "Myanmar": (0x1000, 0x109F),
    "Khmer": (0x1780, 0x17FF),
    "Han marks": (0x3005, 0x3007),
    "Kana": (0x3040, 0x30FF),
    "Han": (0x3400, 0x9FFF),
    "Han compatibility": (0xF900, 0xFAFF),
    "Han extensions": (0x20000, 0x323AF),
}
UNSPACED_RE = re.compile(
    f"[{''.join(f'{a:c}-{b:c}' for a, b in UNSPACED_BLOCKS.values())}]+"
)

BUCKET_ITEMS = 32
MAX_CACHED_BUCKETS = 128

# Window start positions per segment; longer runs of text are split into overlapping segments.
SEGMENT_WINDOWS = 1 << 12

# Slack on pruning bounds, so that floating-point error cannot rule out a match.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a window to a benchmark item.

    Words are runs of letters and digits after Unicode normalisation and case folding; in scripts
    without spaces, each character is a word. An item shorter than ``shingle_words`` becomes a
    single shingle. Shingles that occur in more items get lower weights, so a prompt shared by all
    items contributes little. At least one of ``simhashes`` independent 64-bit fingerprints must be
    within Hamming distance ``radius``, and the shared weight must be at least ``threshold`` of the
    two sides' mean weight. ``blocks`` affects only performance.

    At exactly the default threshold, a fingerprint falls outside the radius about 1 time in 5, and
    all four do about 1 time in 600. A complete verbatim quote is never missed.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    radius: int = 17
    blocks: int = 6
    simhashes: int = 4

    def __post_init__(self) -> None:
        require_positive(shingle_words=self.shingle_words, simhashes=self.simhashes)
        require_share(
            threshold=self.threshold, radius_share=self.radius / FINGERPRINT_BITS
        )
        if not 4 <= self.blocks <= FINGERPRINT_BITS:
            raise ValueError(
                f"blocks must lie from 4 to {FINGERPRINT_BITS}, not {self.blocks}"
            )

    @property
    def least_share(self) -> float:
        """The minimum fraction of either side's weight that must overlap in a match."""
        return self.threshold / (2 - self.threshold) - ROUNDING_TOLERANCE

    def votes(self, shingles: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        """Return the cumulative SimHash votes for each fingerprint, using a different seed each."""
        seeds = np.arange(self.simhashes, dtype=np.uint64)
        return [
            compute_cumulative_votes(mix64(shingles.view(np.uint64) + seed), weights)
            for seed in seeds
        ]


class Item(NamedTuple):
    """A benchmark item, represented as weighted shingles of ``width`` words."""

    item_id: int | None
    width: int
    shingles: np.ndarray
    weights: np.ndarray


class Segment(NamedTuple):
    """Consecutive shingles from word offset ``first``; ``is_whole`` if they cover the full text."""

    first: int
    width: int
    is_whole: bool
    shingles: np.ndarray


def hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word, as defined by ``MatchConfig``, and each text's word offsets."""
    words = split_words(list(map(_normalize_text, texts)), alphanumerics())
    return words.hashes(lower_case()), words.bounds


@dataclass(frozen=True)
class Prefilter:
    """Finds candidate segments using only a bounded-size summary of the benchmark.

    ``masks`` is an approximate membership filter over the benchmark's shingles. ``lengths`` maps
    each shingle width to the minimum and maximum number of shingles per item.
    """

    masks: np.ndarray
    lengths: dict[int, tuple[int, int]]
    least_share: float

    def stretches(self, texts: list[str]) -> list[list[Segment]]:
        """Return, for each text, segments that together cover every window that could match."""
        words = hash_words(texts)
        segments = [[] for _ in texts]
        for width, (min_length, max_length) in self.lengths.items():
            shingles, offsets = shingle_hashes(*words, width)
            shingles = shingles.view(np.int64)
            for text_idx, start, end, is_whole in self._dense_runs(
                shingles, offsets, min_length
            ):
                for low in range(start, end, SEGMENT_WINDOWS):
                    high = min(low + SEGMENT_WINDOWS + max_length - 1, end)
                    first_word = low - int(offsets[text_idx])
                    covers_text = is_whole and high - low == end - start
                    segments[text_idx].append(
                        Segment(first_word, width, covers_text, shingles[low:high])
                    )
        return segments

    def _dense_runs(
        self, shingles: np.ndarray, offsets: np.ndarray, min_length: int
    ) -> Iterator:
        """Return runs of shingles inside any span with a filter hit rate of at least ``least_share``.

        Shingles absent from the benchmark have the maximum weight, so every match is such a span.
        """
        surplus = np.append(
            0, np.cumsum(might_contain(self.masks, shingles) - self.least_share)
        )
        suffix_max = np.maximum.accumulate(surplus[:0:-1])[::-1]
        dense_idx = np.flatnonzero(suffix_max >= np.minimum.accumulate(surplus[:-1]))
        text_idx = np.searchsorted(offsets, dense_idx, "right") - 1
        run_offsets = np.flatnonzero(np.diff(dense_idx + text_idx, prepend=-2) > 1)
        text_idx, starts, sizes = (
            text_idx[run_offsets],
            dense_idx[run_offsets],
            np.diff(run_offsets, append=len(dense_idx)),
        )
        is_whole = sizes == np.diff(offsets)[text_idx]
        keep_mask = is_whole | (sizes >= min_length)
        return zip(
            *(
                x[keep_mask].tolist()
                for x in (text_idx, starts, starts + sizes, is_whole)
            )
        )


class BenchmarkShard:
    """A subset of a benchmark's items, bucketed by shingle width and item length."""

    def __init__(self, items: list[Item], matching: MatchConfig):
        self._matching, self._shelves = matching, []
        for _, group in groupby(sorted(items, key=_get_item_shape), _get_item_shape):
            group = list(group)
            self._shelves += [
                group[i : i + BUCKET_ITEMS] for i in range(0, len(group), BUCKET_ITEMS)
            ]
        anchors = [
            np.unique(
                np.concatenate(
                    [_anchors(item, matching.least_share) for item in bucket]
                )
            )
            for bucket in self._shelves
        ]
        order = np.argsort(np.concatenate(anchors))
        self._anchors = np.concatenate(anchors)[order]
        self._shelf_of = np.repeat(np.arange(len(anchors)), list(map(len, anchors)))[
            order
        ]

    def matches(self, segment: Segment, weights: np.ndarray) -> list[tuple]:
        """Return ``(similarity, item_id, start, end)`` for each matching item's best window.

        Ties go to the earliest window. Offsets are in words, relative to the start of the segment.
        """
        low, high = (
            self._anchors.searchsorted(segment.shingles, side)
            for side in ("left", "right")
        )
        bucket_ids = np.unique(self._shelf_of[concat_ranges(low, high - low)]).tolist()
        return [
            match
            for i in bucket_ids
            for match in _load_bucket(self, i).matches(segment, weights)
        ]

    def open(self, shelf: int) -> "Shelf":
        """Build the index for bucket number ``shelf``."""
        return Shelf(self._shelves[shelf], self._matching)


class Shelf:
    """A small bucket of equal-length items, with one Hamming index per SimHash seed."""

    def __init__(self, items: list[Item], matching: MatchConfig):
        self._items = items
        self._matching = matching
        self._length = len(items[0].shingles)
        shingles = np.concatenate([item.shingles for item in items])
        self._vocabulary, offsets = (
            np.unique(shingles),
            np.arange(len(items) + 1) * self._length,
        )
        self._indexes = [
            HammingIndex(
                compute_simhashes(votes, offsets[:-1], offsets[1:]),
                matching.radius,
                matching.blocks,
            )
            for votes in matching.votes(
                shingles, np.concatenate([item.weights for item in items])
            )
        ]

    def matches(self, segment: Segment, weights: np.ndarray) -> Iterator[tuple]:
        """Yield this bucket's matches, as described in ``BenchmarkShard.matches``.

        A complete text that is shorter than the items is treated as a single window.
        """
        shingles, best_by_item = segment.shingles, {}
        length = min(self._length, len(shingles)) if segment.is_whole else self._length
        for start, item_idx in sorted(self._candidates(shingles, weights, length)):
            window = slice(start, start + length)
            similarity = _weighted_dice(
                shingles[window], weights[window], self._items[item_idx]
            )
            if (
                similarity >= self._matching.threshold
                and similarity > best_by_item.get(item_idx, (0,))[0]
            ):
                best_by_item[item_idx] = similarity, start
        for item_idx, (similarity, start) in best_by_item.items():
            yield similarity, self._items[
                item_idx
            ].item_id, start, start + length + segment.width - 1

    def _candidates(
        self, shingles: np.ndarray, weights: np.ndarray, length: int
    ) -> set[tuple]:
        """Return ``(window start, item index)`` pairs with fingerprints within the Hamming radius."""
        positions = self._vocabulary.searchsorted(shingles) % len(self._vocabulary)
        in_vocabulary = self._vocabulary[positions] == shingles
        max_overlap, window_weight = (
            prefix_sums[length:] - prefix_sums[:-length]
            for prefix_sums in (
                lengths_to_offsets(weights * in_vocabulary),
                lengths_to_offsets(weights),
            )
        )
        starts = np.flatnonzero(
            max_overlap >= self._matching.least_share * window_weight
        )
        if not len(starts):
            return set()
        candidates = set()
        for index, votes in zip(self._indexes, self._matching.votes(shingles, weights)):
            window_idx, item_idx = index.within_radius(
                compute_simhashes(votes, starts, starts + length)
            )
            candidates.update(zip(starts[window_idx].tolist(), item_idx.tolist()))
        return candidates


@lru_cache(maxsize=MAX_CACHED_BUCKETS)
def _load_bucket(shard: BenchmarkShard, shelf: int) -> Shelf:
    return shard.open(shelf)


def _normalize_text(text: str) -> str:
    folded = unicodedata.normalize("NFKC", text).casefold()
    return (
        folded
        if folded.isascii()
        else UNSPACED_RE.sub(lambda match: f" {' '.join(match[0])} ", folded)
    )


def _get_item_shape(item: Item) -> tuple[int, int]:
    return item.width, len(item.shingles)


def _anchors(item: Item, least_share: float) -> np.ndarray:
    """Return an item's shingles for prefix filtering; any match contains at least one of them.

    Drops the lowest-weight shingles, whose combined weight is too small to produce a match.
    """
    order = np.argsort(item.weights, kind="stable")
    cumulative_weights = np.cumsum(item.weights[order], dtype=np.int64)
    return item.shingles[
        order[cumulative_weights >= least_share * cumulative_weights[-1]]
    ]


def _weighted_dice(shingles: np.ndarray, weights: np.ndarray, item: Item) -> float:
    """Return the weighted Dice coefficient of a window's and an item's shingle multisets."""
    weight_by_shingle = dict(zip(shingles.tolist(), weights.tolist()))
    intersection = Counter(shingles.tolist()) & Counter(item.shingles.tolist())
    shared_weight = sum(
        weight_by_shingle[shingle] * count for shingle, count in intersection.items()
    )
    return 2 * shared_weight / int(weights.sum() + item.weights.sum())
