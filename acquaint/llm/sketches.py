"""Compare the shingle sets in a tile: filter by bottom-k sketch, then verify with exact Jaccard."""

import math
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import accumulate

import numpy as np

from acquaint.arguments import require_positive, require_share
from acquaint.llm.words import (
    NUM_CODE_POINTS,
    lengths_to_offsets,
    lower_case,
    shingle_hashes,
    unique_per_segment,
    split_words,
)

ASCII_SIZE = 128
WHITE_SPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match at a shingle Jaccard similarity of ``percent`` or more.

    Words are split on ASCII whitespace, A-Z is lowercased, and each shingle is identified by a
    64-bit hash. For a pair exactly at the threshold, the false negative rate of the sketch filter
    is at most ``miss_rate``; it is much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        require_positive(
            shingle_words=self.shingle_words,
            percent=self.percent,
            sketch_size=self.sketch_size,
        )
        require_share(threshold=self.percent / 100, miss_rate=self.miss_rate)
        if not self.least_agreement:
            raise ValueError("sketch_size is too small for this percent and miss_rate")

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of shared hashes in a full union sketch (a binomial quantile)."""
        k, p = self.sketch_size, self.percent / 100
        pmf = (math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def least_overlaps(self) -> list[int]:
        """Return the minimum overlap with a matching text's sketch, indexed by sketch length.

        Any set similar to a small set fits entirely in its sketch, so the exact threshold applies.
        """
        return [
            (
                math.ceil(length * self.percent / 100)
                if 100 * length <= self.percent * self.sketch_size
                else min(self.least_agreement, math.ceil(length * self.percent / 100))
            )
            for length in range(self.sketch_size + 1)
        ]

    def shingle_sets(self, texts: list[str]) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes; its bottom-k sketch is a prefix."""
        words = split_words(texts, _build_word_character_table())
        hashes = words.hashes(lower_case(ASCII_SIZE))
        shingles, offsets = shingle_hashes(hashes, words.bounds, self.shingle_words)
        return unique_per_segment(shingles.view(np.int64), offsets)


def find_connected_components(
    sets: list[np.ndarray], is_connected: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Return the index of the component root for each set. Sets must be non-empty.

    Sets flagged in ``is_connected`` start in the same component. The breadth-first search only
    compares against unvisited sets, so duplicates of a text cost one comparison each.
    """
    tile = _Tile(sets, config)
    roots = np.arange(len(sets))
    component = np.flatnonzero(is_connected).tolist()
    unvisited = np.flatnonzero(~is_connected)
    while component or len(unvisited):
        if not component:
            component = [unvisited[0]]
            unvisited = unvisited[1:]
        for node in component:
            if not len(unvisited):
                break
            is_similar = tile.passes_estimate(node, unvisited)
            if is_similar.any():
                is_similar[is_similar] = tile.is_similar(node, unvisited[is_similar])
                component += unvisited[is_similar].tolist()
                unvisited = unvisited[~is_similar]
        roots[component] = component[0]
        component = []
    return roots


class _Tile:
    """Shingle sets encoded as dense ranks, so that a membership test is an array lookup."""

    def __init__(self, sets: list[np.ndarray], config: SimilarityConfig):
        self._similarity = config
        self._sizes = np.array([len(values) for values in sets])
        distinct, ranks = np.unique(np.concatenate(sets), return_inverse=True)
        self._sets = np.split(ranks, lengths_to_offsets(self._sizes)[1:-1])
        self._sketches = np.full((len(sets), config.sketch_size), len(distinct))
        for sketch, values in zip(self._sketches, self._sets):
            sketch[: len(values)] = values[: len(sketch)]
        self._places = np.zeros(len(distinct) + 1, np.int32)

    def passes_estimate(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of candidates that share enough of the union's k smallest values."""
        k = self._similarity.sketch_size
        positions = self._places_in(self._sets[query][:k], self._sketches[candidates])
        is_shared = positions > 0
        cumulative_shared = is_shared.cumsum(axis=1)
        union_ranks = positions + np.arange(1, k + 1) - cumulative_shared
        num_matches = (is_shared & (union_ranks <= k)).sum(axis=1)
        union_sketch_sizes = np.minimum(
            self._sizes[query] + self._sizes[candidates] - cumulative_shared[:, -1], k
        )
        return num_matches * k >= self._similarity.least_agreement * union_sketch_sizes

    def is_similar(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of candidates whose exact Jaccard similarity meets the threshold."""
        values = np.concatenate([self._sets[candidate] for candidate in candidates])
        is_shared = self._places_in(self._sets[query], values) > 0
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
        union_sizes = self._sizes[query] + self._sizes[candidates] - intersection_sizes
        return 100 * intersection_sizes >= self._similarity.percent * union_sizes

    def _places_in(self, reference: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the 1-based position of each value in ``reference``, or 0 if it is absent."""
        self._places[reference] = np.arange(1, len(reference) + 1)
        positions = self._places.take(values)
        self._places[reference] = 0
        return positions


@cache
def _build_word_character_table() -> np.ndarray:
    table = np.ones(NUM_CODE_POINTS, np.uint8)
    table[list(map(ord, WHITE_SPACE))] = 0
    return table
