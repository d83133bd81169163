"""Single-machine reference implementations of the algorithms, used as test oracles."""

from collections import Counter, defaultdict

import numpy as np


def build_neighbor_sets(arcs: list[tuple]) -> dict[int, set[int]]:
    """Map each source to its distinct out-neighbours."""
    neighbors = defaultdict(set)
    for src, dst in arcs:
        neighbors[src].add(dst)
    return dict(neighbors)


def top_k_by_mutual_friends(
    adjacency: dict[int, set[int]], k: int
) -> dict[int, list[tuple]]:
    """Return each user's top ``k`` ``(candidate, mutual friend count)`` pairs."""
    top_k = {}
    for user, friends in adjacency.items():
        counts = Counter(
            candidate
            for friend in friends
            for candidate in adjacency[friend] - friends - {user}
        )
        if counts:
            top_k[user] = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[
                :k
            ]
    return top_k


def core_numbers(adjacency: dict[int, set[int]]) -> dict[int, int]:
    """Compute core numbers by repeatedly removing users of degree at most ``k``, for rising ``k``."""
    remaining, cores, k = set(adjacency), {}, 0
    while remaining:
        to_remove = {
            user for user in remaining if len(adjacency[user] & remaining) <= k
        }
        cores.update(dict.fromkeys(to_remove, k))
        remaining -= to_remove
        k += not to_remove
    return cores


def k_hop_neighborhood_sizes(
    adjacency: dict[int, set[int]], max_hops: int
) -> list[dict[int, int]]:
    """Count the other users that each user can reach within 1 to ``max_hops`` hops."""
    bitsets, sizes = {user: 1 << bit for bit, user in enumerate(adjacency)}, []
    for _ in range(max_hops):
        next_bitsets = dict(bitsets)
        for user, friends in adjacency.items():
            for friend in friends:
                next_bitsets[user] |= bitsets[friend]
        bitsets = next_bitsets
        sizes.append({user: bitset.bit_count() - 1 for user, bitset in bitsets.items()})
    return sizes


def personalized_pagerank(
    arcs: list[tuple], users: list[int], steps: int
) -> dict[int, dict]:
    """Return each user's positive masses after ``steps`` steps with restart probability 0.2."""
    node_ids, indices = np.unique(
        [node for arc in arcs for node in arc] + users, return_inverse=True
    )
    src, dst = indices[: 2 * len(arcs)].reshape(-1, 2).T
    transition_probs = 0.8 / np.bincount(src)[src]
    masses = {}
    for user, seed_index in zip(users, indices[2 * len(arcs) :]):
        mass = np.zeros(len(node_ids))
        mass[seed_index] = 1
        for _ in range(steps):
            mass = np.bincount(dst, mass[src] * transition_probs, len(node_ids))
            mass[seed_index] += 1 - mass.sum()
        masses[user] = dict(zip(node_ids[mass > 0].tolist(), mass[mass > 0].tolist()))
    return masses
