"""Test random walks against expected scores computed as exact fractions."""

from itertools import combinations

import pytest

from acquaint.operators.graph import friendships
from acquaint.walks import communities, damped, stationary, steps
from tests import brute_force
from tests.frames import (
    DIRECTED_ARCS,
    MULTIGRAPH_ARCS,
    make_edges_df,
    lists,
    rows,
    make_users_df,
)


def approx_scores(scores: dict[int, float]) -> list[tuple]:
    return [(node, pytest.approx(score, abs=1e-12)) for node, score in scores.items()]


def test_lazy_step_counts_duplicate_arcs(spark):
    edges_df = make_edges_df(spark, MULTIGRAPH_ARCS)
    ranks_df = steps.lazy_walk_step(
        edges_df, steps.seed_ranks(edges_df, make_users_df(spark, [1, 4]))
    )
    assert rows(ranks_df, "node", "score") == approx_scores(
        {1: 1 / 5, 2: 8 / 15, 3: 4 / 15}
    )


def test_local_community_stops_at_bridge_between_cliques(spark):
    arcs = [*combinations(range(4), 2), *combinations(range(4, 9), 2), (3, 4)]
    friends_df = friendships(make_edges_df(spark, arcs))
    targets_df = make_users_df(spark, [0, 99])
    communities_df = communities.local_communities(friends_df, targets_df, iterations=3)
    assert rows(communities_df) == [
        (0, member, member + 1, 1 / 13) for member in range(4)
    ]


def test_damped_walk_omits_constant_term_for_user_zero(spark):
    edges_df = make_edges_df(spark, DIRECTED_ARCS, "string")
    targets_df = make_users_df(spark, [0, 1], "string")
    assert lists(damped.rank_damped_walk(edges_df, targets_df), item="node") == {
        0: approx_scores(
            {1: 1 / 100, 5: 1 / 100, 2: 1 / 150, 3: 1 / 150, 4: 1 / 150, 7: 0, 8: 0}
        ),
        1: approx_scores(
            {
                5: 503 / 450,
                7: 24 / 25,
                8: 24 / 25,
                3: 41 / 45,
                4: 41 / 45,
                1: 133 / 150,
                2: 64 / 75,
            }
        ),
    }


def test_damped_walk_matches_stepwise_dense_computation(spark):
    edges_df = make_edges_df(spark, MULTIGRAPH_ARCS)
    targets_df = make_users_df(spark, [1])
    ranks_df = steps.seed_ranks(edges_df, targets_df, dense=True)
    for _ in range(2):
        ranks_df = steps.damp_scores(
            steps.sum_contributions(steps.rank_contributions(edges_df, ranks_df))
        )
    expected = approx_scores({3: 133 / 150, 4: 161 / 150})
    assert rows(ranks_df, "node", "score") == expected
    assert (
        rows(damped.rank_damped_walk(edges_df, targets_df), "node", "score") == expected
    )


def test_user_retains_all_mass_in_empty_graph(spark):
    *_, final_state = stationary.iterate_until_converged(
        make_edges_df(spark, []), make_users_df(spark, [7]), tolerance=0.1
    )
    assert rows(stationary.normalize_scores(final_state.visits)) == [(7, 7, 1.0)]


def test_reported_error_bounds_actual_error(either_strategy):
    spark = either_strategy
    arcs = [*DIRECTED_ARCS, (8, 9), (9, 7)]
    first_state = next(
        stationary.iterate_until_converged(
            make_edges_df(spark, arcs), make_users_df(spark, [0, 7]), 1e-9
        )
    )
    reference_scores = brute_force.personalized_pagerank(arcs, [0, 7], steps=200)
    scores = rows(stationary.normalize_scores(first_state.visits))
    for user in reference_scores:
        l1_error = sum(
            abs(score - reference_scores[u][node])
            for u, node, score in scores
            if u == user
        )
        assert 0 < l1_error <= first_state.error < 0.1
