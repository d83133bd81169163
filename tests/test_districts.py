"""Test that local communities ignore graph partitioning and shuffle mostly boundary rows."""

import random
from itertools import combinations

import pytest

from acquaint.operators.graph import friendships
from acquaint.settings import SUBGRAPH_EDGES, HUB_DEGREE, TILE_ROWS
from acquaint.walks.communities import local_communities
from tests import brute_force
from tests.frames import make_edges_df, rows, make_users_df
from tests.shuffles import shuffled, with_low_broadcast_threshold


def reference_communities(links, users, steps):
    arcs = sorted({arc for a, b in links if a != b for arc in [(a, b), (b, a)]})
    friends = brute_force.build_neighbor_sets(arcs)
    result = []
    for user, mass in brute_force.personalized_pagerank(arcs, users, steps).items():
        sweep_order = sorted(
            mass, key=lambda n: (n != user, -round(mass[n] / len(friends[n]), 12), n)
        )
        cuts = []
        for size in range(1, len(sweep_order) + 1):
            members = set(sweep_order[:size])
            if (volume := sum(len(friends[n]) for n in members)) <= len(arcs) // 2:
                cuts.append(
                    (sum(len(friends[n] - members) for n in members) / volume, size)
                )
        conductance, size = min(cuts)
        result += [
            (user, n, rank, conductance) for rank, n in enumerate(sweep_order[:size], 1)
        ]
    return sorted(result)


def test_communities_across_many_subgraphs_match_brute_force(spark):
    session = with_low_broadcast_threshold(spark)
    rng = random.Random(3)
    for setting, value in ((SUBGRAPH_EDGES, 12), (HUB_DEGREE, 7), (TILE_ROWS, 8)):
        session.conf.set(setting.key, value)
    groups = [range(start, start + 15) for start in range(100, 190, 15)]
    links = [tuple(rng.sample(group, 2)) for group in groups for _ in range(35)]
    links += [(900, user) for user in range(100, 190, 4)] + [
        (114, 115),
        (800, 801),
        (801, 802),
    ]
    users = [100, 114, 152, 800, 900]
    friends = friendships(make_edges_df(session, links, "string"))
    communities_df = local_communities(
        friends, make_users_df(session, users, "string"), iterations=7
    )
    expected = reference_communities(links, users, 7)
    assert rows(communities_df) == [
        (str(user), str(member), *rest) for user, member, *rest in expected
    ]


def test_extra_iterations_do_not_shuffle_subgraph_interior_rows(spark):
    session = with_low_broadcast_threshold(spark)
    shuffle_row_counts = []
    session.conf.set(SUBGRAPH_EDGES.key, 500)
    groups = [range(start, start + 10) for start in range(0, 500, 10)]
    links = [link for group in groups for link in combinations([*group, 999], 2)]
    friends = friendships(make_edges_df(session, links))
    users = make_users_df(session, [0])
    for iterations in (3, 5):
        with shuffled(session) as shuffle_metrics:
            communities_df = local_communities(friends, users, iterations=iterations)
        shuffle_row_counts.append(shuffle_metrics.rows)
        assert rows(communities_df, "member_id") == [(user,) for user in groups[0]]
    assert shuffle_row_counts[1] - shuffle_row_counts[0] < 500
