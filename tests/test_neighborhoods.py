"""Tests for graph views, pairs and path-counting recommenders on small, hand-checkable graphs."""

import pytest

from acquaint.operators import evaluation, graph, pairs, recommenders, sampling
from acquaint.operators.ranking import top_k_per_user
from tests.frames import (
    DIRECTED_ARCS,
    MULTIGRAPH_ARCS,
    SOCIAL_ARCS,
    make_edges_df,
    frame,
    lists,
    rows,
    make_users_df,
)

parametrize_id_types = pytest.mark.parametrize("ids", ["bigint", "string"])


def test_duplicate_edges_count_in_neighbors_and_degree_but_not_existing_friends(spark):
    edges = make_edges_df(spark, MULTIGRAPH_ARCS)
    targets = make_users_df(spark, [1])
    assert rows(graph.neighbors_of(edges, targets)) == [(1, 2), (1, 2), (1, 3)]
    assert rows(graph.existing_friends(edges, targets)) == [(1, 2), (1, 3)]
    assert rows(graph.out_degree(edges)) == [(1, 3), (2, 1), (3, 2)]


def test_mutual_friend_sets_and_unlinked_pairs(spark):
    edges = make_edges_df(spark, DIRECTED_ARCS)
    mutual_sets = pairs.mutual_friend_sets(pairs.wedges(edges))
    canonical_pairs = [
        (1, 3, [0]),
        (1, 5, [3]),
        (2, 3, [1]),
        (2, 4, [1]),
        (3, 4, [1, 2]),
        (3, 5, [2]),
    ]
    canonical_pairs.append((4, 5, [2]))
    assert rows(mutual_sets, "a", "b", "mutual") == sorted(
        canonical_pairs + [(b, a, mutual) for a, b, mutual in canonical_pairs]
    )
    assert rows(pairs.unlinked_pairs(mutual_sets, edges), "a", "b") == [
        (1, 5),
        (3, 4),
        (4, 3),
        (5, 1),
    ]


@parametrize_id_types
def test_connectors_are_unreciprocated_in_neighbors(spark, ids):
    edges = make_edges_df(spark, DIRECTED_ARCS, ids)
    targets = make_users_df(spark, [0, 3, 4, 5], ids)
    assert lists(recommenders.recommend_connectors(edges, targets)) == {
        3: [(2, 2), (0, 1)],
        4: [(1, 2), (2, 2)],
        5: [(2, 2), (3, 1)],
    }


def test_connectors_match_counts_from_exploded_mutual_friend_sets(spark):
    edges = make_edges_df(spark, DIRECTED_ARCS + MULTIGRAPH_ARCS)
    candidates = pairs.explode_mutuals(pairs.mutual_friend_sets(pairs.wedges(edges)))
    expected = top_k_per_user(
        pairs.count_candidates(pairs.exclude_friends(candidates, edges))
    )
    assert lists(recommenders.recommend_connectors(edges)) == lists(expected)


def test_symmetric_graph_has_no_connectors(spark):
    assert recommenders.recommend_connectors(
        make_edges_df(spark, SOCIAL_ARCS)
    ).isEmpty()


@parametrize_id_types
def test_friends_of_friends_include_self_and_count_duplicate_edges(spark, ids):
    edges = make_edges_df(spark, [*MULTIGRAPH_ARCS, (3, 1), (2, 4)], ids)
    recs = recommenders.recommend_friends_of_friends(
        edges, make_users_df(spark, [1, 4], ids)
    )
    assert lists(recs) == {1: [(4, 5), (1, 1)]}


@parametrize_id_types
def test_common_friends_exclude_self_and_existing_friends(spark, ids):
    edges = make_edges_df(spark, SOCIAL_ARCS, ids)
    targets = make_users_df(spark, [1, 6], ids)
    assert lists(recommenders.recommend_common_friends(edges, targets)) == {
        1: [(4, 2), (5, 1)],
        6: [(3, 2), (2, 1)],
    }


def test_common_friends_match_friends_of_friends_excluding_self(spark):
    edges = make_edges_df(spark, SOCIAL_ARCS)
    columns = ["user_id", "candidate_id", "score"]
    expected = recommenders.recommend_friends_of_friends(edges, k=9).where(
        "user_id != candidate_id"
    )
    assert rows(recommenders.recommend_common_friends(edges, k=9), *columns) == rows(
        expected, *columns
    )


def test_recall_counts_duplicate_heldout_friends(spark):
    heldout_rows = [(1, 4), (1, 6), (6, 3), (6, 3), (6, 1), (9, None)]
    ground_truth = frame(spark, "user_id bigint, friend_id bigint", heldout_rows)
    metrics = evaluation.evaluate_recommender(
        recommenders.recommend_common_friends,
        make_edges_df(spark, SOCIAL_ARCS),
        ground_truth,
        k=2,
    )
    assert rows(metrics) == [(3, 5, 4, 2, 50.0, 40.0)]


def test_sampling_depends_on_seed_but_not_row_order(spark):
    arcs = [(0, friend) for friend in range(1, 60)]
    sample = rows(sampling.sample_friends(make_edges_df(spark, arcs), 5, seed=3))
    assert (
        rows(
            sampling.sample_friends(
                make_edges_df(spark, arcs[::-1]).coalesce(1), 5, seed=3
            )
        )
        == sample
    )
    assert (
        rows(sampling.sample_friends(make_edges_df(spark, arcs), 5, seed=4)) != sample
    )
