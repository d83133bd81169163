"""Test approximate, randomized and iterative queries against brute-force references."""

import math
from collections import defaultdict

import numpy as np
import pytest

from acquaint.queries import (
    evaluation,
    feeds,
    neighborhoods,
    sql,
    structure,
    text_files,
    walks,
)
from tests import brute_force
from tests.cases import Outcome, parametrize_datasets


def get_friend_sets(outcome: Outcome) -> dict[int, set[int]]:
    return brute_force.build_neighbor_sets(outcome.rows(sql.FRIENDS, "FROM friends"))


def get_scores_by_user(outcome: Outcome, item_col: str) -> dict[int, dict[int, float]]:
    scores = defaultdict(dict)
    for user, node, score in outcome.rows(
        f"SELECT user_id, {item_col}, score FROM result"
    ):
        assert node not in scores[user]
        scores[user][node] = score
    return scores


def get_target_users(outcome: Outcome) -> list[int]:
    return [
        user for (user,) in outcome.rows(sql.users_cte("target_users"), "FROM users")
    ]


@parametrize_datasets(
    walks.converged_personalized_pagerank, "sf0.01", "odd", "cluster", "empty"
)
def test_converged_pagerank_is_within_tolerance(outcome):
    arcs = outcome.rows(sql.ARCS, "FROM arcs")
    expected = brute_force.personalized_pagerank(
        arcs, get_target_users(outcome), steps=200
    )
    actual = get_scores_by_user(outcome, "node")
    assert actual.keys() == expected.keys()
    for user, exact in expected.items():
        assert actual[user].keys() <= exact.keys() and min(actual[user].values()) > 0
        assert (
            sum(abs(actual[user].get(node, 0) - exact[node]) for node in exact) <= 1e-4
        )


@parametrize_datasets(feeds.stream_pagerank_scores, "sf0.01", "odd")
def test_streaming_pagerank_is_within_tolerance_on_final_graph(outcome):
    arcs = outcome.rows(f"SELECT src, dst FROM ({feeds.MERGED_EDGES_SQL})")
    expected = brute_force.personalized_pagerank(
        arcs, get_target_users(outcome), steps=200
    )
    actual = get_scores_by_user(outcome, "node")
    assert actual.keys() == expected.keys()
    for user, exact in expected.items():
        assert (
            {node for node in exact if exact[node] >= 0.002}
            <= actual[user].keys()
            <= exact.keys()
        )
        assert all(
            abs(score - exact[node]) <= 0.001 for node, score in actual[user].items()
        )


@parametrize_datasets(walks.approx_pagerank_all_users, "sf0.001", "cluster")
def test_approx_pagerank_is_within_tolerance_for_most_users(outcome):
    arcs = outcome.rows(sql.ARCS, "FROM arcs")
    neighbors = brute_force.build_neighbor_sets(arcs)
    actual = get_scores_by_user(outcome, "candidate_id")
    within_tolerance = []
    for user, masses in brute_force.personalized_pagerank(
        arcs, list(neighbors), steps=15
    ).items():
        exact = {
            node: masses[node] for node in masses.keys() - neighbors[user] - {user}
        }
        recs = actual[user]
        assert len(recs) <= 5 and recs.keys() <= exact.keys()
        if exact:
            threshold = min(exact[node] for node in recs) if len(recs) == 5 else 0
            scores_match = all(
                abs(score - exact[node]) <= 0.01 for node, score in recs.items()
            )
            within_tolerance.append(
                scores_match
                and all(
                    exact[n] <= threshold + 0.01 for n in exact.keys() - recs.keys()
                )
            )
    assert np.mean(within_tolerance) >= 0.95


@parametrize_datasets(structure.core_numbers, "sf0.01", "cluster", "empty")
def test_core_numbers_match_peeling_algorithm(outcome):
    friends = get_friend_sets(outcome)
    cores = brute_force.core_numbers(friends)
    expected = [
        (user, len(neighbors), cores[user]) for user, neighbors in friends.items()
    ]
    assert sorted(outcome.rows("FROM result")) == sorted(expected)


@parametrize_datasets(structure.approx_two_hop_reach, "sf0.01", "cluster")
def test_two_hop_reach_is_within_ten_percent(outcome):
    friends = get_friend_sets(outcome)
    degrees, reaches = brute_force.k_hop_neighborhood_sizes(friends, 2)
    result = outcome.rows("FROM result")
    assert {user: degree for user, degree, _ in result} == degrees
    assert all(reach >= degree for _, degree, reach in result)
    within_tolerance = [
        abs(reach - reaches[user]) <= max(1, reaches[user] / 10)
        for user, _, reach in result
    ]
    assert np.mean(within_tolerance) >= 0.95


@parametrize_datasets(structure.approx_hop_plot, "sf0.01", "odd", "empty")
def test_hop_plot_is_within_ten_percent(outcome):
    friends = get_friend_sets(outcome)
    hops, n_users, n_pairs = zip(*outcome.rows("FROM result ORDER BY hops"))
    assert hops == (1, 2, 3, 4, 5, 6) and set(n_users) == {len(friends)}
    assert list(n_pairs) == sorted(n_pairs) and n_pairs[-1] <= len(friends) * (
        len(friends) - 1
    )
    expected = [
        sum(sizes.values())
        for sizes in brute_force.k_hop_neighborhood_sizes(friends, 6)
    ]
    assert n_pairs == pytest.approx(expected, rel=0.1)


@parametrize_datasets(structure.approx_degree_quantiles, "sf0.01", "odd")
def test_degree_quantiles_are_within_rank_error(outcome):
    assert outcome.table.num_rows == 8
    for direction, permille, degree, n_users, max_degree in outcome.rows("FROM result"):
        endpoint_col = {"out": "src", "in": "dst"}[direction]
        counts = outcome.rows(
            sql.ARCS, f"SELECT count(*) FROM arcs GROUP BY {endpoint_col} ORDER BY 1"
        )
        assert (n_users, max_degree) == (len(counts), counts[-1][0])
        ranks = [rank for rank, (count,) in enumerate(counts, 1) if count == degree]
        assert (
            min(abs(r - n_users * permille / 1000) for r in ranks)
            <= 1 + 0.0005 * n_users
        )


@parametrize_datasets(neighborhoods.sample_friend_lists, "sf0.01", "odd")
def test_friend_samples_are_unbiased_and_weighted(outcome):
    friends = get_friend_sets(outcome)
    sampled = defaultdict(list)
    for user, friend, degree, weight in outcome.rows("FROM result"):
        assert (degree, weight) == (len(friends[user]), degree / min(degree, 20))
        sampled[user].append(sorted(friends[user]).index(friend))
    assert all(
        len(set(sampled[u])) == len(sampled[u]) == min(len(f), 20)
        for u, f in friends.items()
    )
    positions = [
        (i + 0.5) / len(f)
        for u, f in friends.items()
        if len(f) > 20
        for i in sampled[u]
    ]
    assert abs(np.mean(positions) - 0.5) <= 1.5 / math.sqrt(len(positions))


@parametrize_datasets(text_files.make_holdout_split, "sf0.01", "odd")
def test_split_holds_out_five_friends_without_leakage(outcome):
    friends = get_friend_sets(outcome)
    train, test, withheld = (
        set(outcome.rows(f"SELECT src, dst FROM result WHERE usage = '{usage}'"))
        for usage in ("train", "test", "withheld")
    )
    assert brute_force.build_neighbor_sets(train | test | withheld) == friends
    assert outcome.table.num_rows == sum(map(len, friends.values()))
    eligible = {user for user, neighbors in friends.items() if len(neighbors) >= 10}
    heldout = brute_force.build_neighbor_sets(test)
    assert heldout.keys() <= eligible and len(heldout) == min(100, len(eligible))
    assert {len(neighbors) for neighbors in heldout.values()} == {5}
    assert withheld == {(dst, src) for src, dst in test} - test


@parametrize_datasets(evaluation.recall_confidence_intervals, "sf0.01", "odd")
def test_recall_intervals_match_reference_bootstrap(outcome):
    samples = defaultdict(list)
    for split, model, *sample in outcome.rows(
        sql.MODEL_LISTS,
        sql.GROUND_TRUTH,
        sql.TARGETS,
        sql.LABELED_RECS,
        """SELECT split_name, model, count(*) FILTER (is_hit), n_test
        FROM targets CROSS JOIN (SELECT DISTINCT model FROM usable)
        LEFT JOIN marked USING (split_name, model, user_id)
        WHERE n_test > 0 GROUP BY split_name, model, user_id, n_test ORDER BY ALL""",
    ):
        samples[split, model].append(sample)
    assert outcome.table.num_rows == len(samples)
    for split, model, recall, low, high in outcome.rows("FROM result"):
        hits, n_test = np.array(samples[split, model]).T
        assert recall == pytest.approx(100 * hits.sum() / n_test.sum())
        assert 0 <= low <= high <= 100
        resample_idx = np.random.default_rng(7).integers(
            len(hits), size=(20_000, len(hits))
        )
        bounds = np.percentile(
            100 * hits[resample_idx].sum(1) / n_test[resample_idx].sum(1), [2.5, 97.5]
        )
        assert [low, high] == pytest.approx(
            bounds, abs=np.ptp(bounds) / 10 + 100 / n_test.sum()
        )
