"""Tests for the array routines used by the operators, checked against brute-force search."""

from itertools import product

import numpy as np
import pytest

from acquaint.llm import chains, hamming, training, words
from tests.llm.brute_force import viterbi_path

LENGTHS = [3, 0, 5, 1, 5]


def path_scores(scores: np.ndarray, transitions: np.ndarray) -> dict[tuple, float]:
    return {
        path: scores[range(len(path)), path].sum()
        + transitions[path[:-1], path[1:]].sum()
        for path in product(range(len(transitions)), repeat=len(scores))
    }


@pytest.fixture(params=range(4))
def chain(request):
    rng = np.random.default_rng(request.param)
    return (
        rng.normal(size=(sum(LENGTHS), 3)),
        words.lengths_to_offsets(LENGTHS),
        rng.normal(size=(3, 3)),
    )


def test_viterbi_finds_best_path_for_each_chain(chain):
    scores, offsets, transitions = chain
    paths_per_chain = [
        path_scores(chain_scores, transitions)
        for chain_scores in np.split(scores, offsets[1:-1])
    ]
    expected = [
        state for paths in paths_per_chain for state in max(paths, key=paths.get)
    ]
    assert chains.viterbi(*chain).tolist() == expected


def test_viterbi_supports_linear_time_switching_penalty(chain):
    scores, offsets, _ = chain
    transitions = 0.7 * (np.eye(3) - 1)

    def apply_switching_penalty(state_scores):
        return np.maximum(state_scores, state_scores.max(axis=1, keepdims=True) - 0.7)

    paths_per_chain = [
        path_scores(chain_scores, transitions)
        for chain_scores in np.split(scores, offsets[1:-1])
    ]
    expected = [
        state for paths in paths_per_chain for state in max(paths, key=paths.get)
    ]
    assert (
        chains.viterbi(scores, offsets, transitions, apply_switching_penalty).tolist()
        == expected
    )


@pytest.mark.parametrize("stickiness", [0, 3, 10_000])
def test_viterbi_is_exact_on_long_chains_even_if_paths_never_converge(stickiness):
    rng = np.random.default_rng(stickiness)
    offsets = words.lengths_to_offsets([1_700, 0, 1, 900])
    scores = rng.integers(-2, 3, (offsets[-1], 4)).astype(float)
    transitions = rng.integers(-1, 2, (4, 4)) + stickiness * (np.eye(4) - 1)
    expected_paths = [
        viterbi_path(chain_scores, transitions)
        for chain_scores in np.split(scores, offsets[1:-1])
    ]
    assert chains.viterbi(scores, offsets, transitions).tolist() == sum(
        expected_paths, []
    )

    chunks = np.split(scores[:1_700], [0, 1, 600, 600, 1_699])
    decoded = chains.viterbi_chunked(chunks, lambda chunk: (chunk, None), transitions)
    assert (
        np.concatenate([states for *_, states in decoded][::-1]).tolist()
        == expected_paths[0]
    )


def test_viterbi_decodes_long_chain_in_few_vectorized_steps():
    scores = np.random.default_rng(0).normal(size=(200_000, 3))
    batch_sizes = []

    def apply_switching_penalty(state_scores):
        batch_sizes.append(len(state_scores))
        return np.maximum(state_scores, state_scores.max(axis=1, keepdims=True) - 2)

    chains.viterbi(
        scores, np.array([0, len(scores)]), 2 * (np.eye(3) - 1), apply_switching_penalty
    )
    assert len(batch_sizes) < 500 and sum(batch_sizes) < 1.2 * len(scores)


def test_forward_backward_matches_sum_over_all_paths(chain):
    scores, offsets, transitions = chain
    total_log_z = 0
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, chain_scores in zip(offsets, np.split(scores, offsets[1:-1])):
        paths = path_scores(chain_scores, transitions)
        total_log_z += (log_z := np.logaddexp.reduce(list(paths.values())))
        for path, score in paths.items():
            marginals[start + np.arange(len(path)), path] += np.exp(score - log_z)
            np.add.at(transition_counts, (path[:-1], path[1:]), np.exp(score - log_z))
    assert all(
        map(
            np.allclose,
            chains.forward_backward(*chain),
            (total_log_z, marginals, transition_counts),
        )
    )


@pytest.mark.parametrize(("radius", "blocks"), [(3, 4), (7, 4), (17, 6), (20, 7)])
def test_hamming_index_radius_search_matches_brute_force(radius, blocks):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=400, dtype=np.uint64)
    flipped_bits = [
        rng.choice(64, radius + i % 3 - 1, replace=False) for i in range(400)
    ]
    queries = fingerprints ^ np.array(
        [sum(1 << int(bit) for bit in bits) for bits in flipped_bits], np.uint64
    )
    matches = hamming.HammingIndex(fingerprints, radius, blocks).within_radius(queries)
    assert np.array_equal(
        matches, np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    )


def test_window_simhash_from_prefix_sums_matches_direct_computation():
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**63, size=50)
    weights = rng.integers(1, 30, 50).astype(np.int16)
    [simhash] = hamming.compute_simhashes(
        hamming.compute_cumulative_votes(hashes, weights), [7], [31]
    )
    votes = [(weights * (2 * (hashes >> bit & 1) - 1))[7:31].sum() for bit in range(64)]
    assert simhash == sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)


def test_word_hashes_are_equal_iff_lowercased_words_are_equal():
    tokens = words.split_words(
        ["Ab, ba \U0001f600 ÀB", "", "àb ab\0a"], words.alphanumerics()
    )
    hashes = tokens.hashes(words.lower_case()).tolist()
    assert [hashes.index(value) for value in hashes] == [0, 1, 2, 2, 0, 5]
    assert tokens.bounds.tolist() == [0, 3, 3, 6]
    assert (tokens.starts - tokens.origins[tokens.owners]).tolist() == [
        0,
        4,
        9,
        0,
        3,
        6,
    ]


def test_minimize_solves_ill_conditioned_quadratic():
    scales = np.array([1.0, 30.0, 900.0])
    target = np.array([3.0, -2.0, 1.0])

    def objective(point):
        return (scales * (point - target) ** 2).sum(), 2 * scales * (point - target)

    assert training.minimize(objective, np.zeros(3), 40, tolerance=0) == pytest.approx(
        target
    )
