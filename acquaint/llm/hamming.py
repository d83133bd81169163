"""SimHash fingerprints (Charikar, 2002) and an index for exact Hamming radius search."""

from functools import cache

import numpy as np

from acquaint.llm.words import lengths_to_offsets, concat_ranges

FINGERPRINT_BITS = 64


def compute_cumulative_votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return prefix sums of the hashes' weighted per-bit votes, for fingerprinting any window."""
    bits = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, FINGERPRINT_BITS).view(np.int8)
    )
    votes = np.zeros((len(hashes) + 1, FINGERPRINT_BITS), np.int32)
    np.cumsum((2 * bits - 1) * weights[:, None], axis=0, dtype=np.int32, out=votes[1:])
    return votes


def compute_simhashes(
    votes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the SimHash of each window ``starts[i]:ends[i]`` by weighted majority vote per bit."""
    return np.packbits(votes.take(ends, axis=0) - votes.take(starts, axis=0) > 0).view(
        np.uint64
    )


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints within ``radius`` of each other differ by at most ``radius // blocks`` bits in at
    least one block. Each fingerprint is indexed under every such variant of each of its blocks, so
    lookups have no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, blocks: int):
        self._stored, self._radius = fingerprints, radius
        block_edges = np.linspace(0, FINGERPRINT_BITS, blocks + 1).astype(int).tolist()
        self._tables = []
        for low, high in zip(block_edges, block_edges[1:]):
            flip_masks = _build_flip_masks(high - low, radius // blocks)
            keys = (
                _extract_bits(fingerprints, low, high)[:, None] ^ flip_masks
            ).ravel()
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            offsets = lengths_to_offsets(np.bincount(keys, minlength=1 << (high - low)))
            self._tables.append((low, high, offsets, postings))

    def within_radius(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and stored fingerprint indices of all pairs within the radius."""
        encoded_pairs = []
        for low, high, offsets, postings in self._tables:
            keys = _extract_bits(queries, low, high)
            bucket_sizes = offsets[keys + 1] - offsets[keys]
            query_idx = np.repeat(np.arange(len(keys)), bucket_sizes)
            stored_idx = postings[concat_ranges(offsets[keys], bucket_sizes)]
            is_match = (
                np.bitwise_count(queries[query_idx] ^ self._stored[stored_idx])
                <= self._radius
            )
            encoded_pairs.append(
                query_idx[is_match] * len(self._stored) + stored_idx[is_match]
            )
        return np.divmod(np.unique(np.concatenate(encoded_pairs)), len(self._stored))


def _extract_bits(values: np.ndarray, low: int, high: int) -> np.ndarray:
    return (values >> np.uint64(low)).view(np.int64) & ((1 << (high - low)) - 1)


@cache
def _build_flip_masks(width: int, most: int) -> np.ndarray:
    """Return all ``width``-bit masks with no more than ``most`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << width)) <= most)
