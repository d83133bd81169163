"""Tests for restricting link strength training to the edges that its random walks can reach."""

from itertools import pairwise

import numpy as np
from acquaint.operators.graph import reachable_subgraph
from tests.frames import make_edges_df, rows, make_users_df


def test_returns_full_graph_when_reachable_set_is_too_large_to_broadcast(cluster):
    chain = list(pairwise(range(6)))
    assert (
        rows(
            reachable_subgraph(
                make_edges_df(cluster, chain), make_users_df(cluster, [0]), 2
            )
        )
        == chain
    )
