"""Tests that three-hop paths are shuffled in batches rather than as one row per path."""

import numpy as np
import pytest

from acquaint import settings
from acquaint.operators.three_hops import recommend_three_hop_paths
from tests.frames import make_edges_df, rows
from tests.shuffles import shuffled, with_low_broadcast_threshold


@pytest.mark.parametrize("is_cut", [False, True])
def test_counts_are_exact_with_fewer_rows_shuffled_than_pairs(spark, is_cut):
    session, adjacency = with_low_broadcast_threshold(spark), np.zeros((300, 300), int)
    adjacency[tuple(np.random.default_rng(0).integers(300, size=(2, 1_500)))] = 1
    adjacency = (adjacency | adjacency.T) * (1 - np.eye(300, dtype=int))
    if is_cut:
        session.conf.set(settings.HOT_VERTEX_ARCS.key, 50)
        session.conf.set(settings.HUB_DEGREE.key, int(adjacency.sum(axis=0).max()) - 1)
    two_hop_counts = adjacency @ adjacency
    three_hop_counts = adjacency @ adjacency @ adjacency
    with shuffled(session) as shuffle_metrics:
        actual = rows(
            recommend_three_hop_paths(
                make_edges_df(session, np.argwhere(adjacency).tolist())
            )
        )
    assert actual == [
        (
            user,
            rank,
            candidate,
            two_hop_counts[user, candidate],
            three_hop_counts[user, candidate],
        )
        for user, user_scores in enumerate(
            (20 * two_hop_counts + three_hop_counts) * (1 - adjacency - np.eye(300))
        )
        for rank, candidate in enumerate(np.argsort(-user_scores, kind="stable")[:5], 1)
        if user_scores[candidate]
    ]
    assert 0 < shuffle_metrics.rows < np.count_nonzero(three_hop_counts) / 2
