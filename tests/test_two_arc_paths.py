"""Tests that two-hop paths for all users are counted by shuffling whole adjacency lists."""

from collections import Counter

from acquaint.operators.recommenders import recommend_friends_of_friends
from tests.frames import make_edges_df, lists
from tests.shuffles import shuffled, with_low_broadcast_threshold


def test_paths_are_counted_with_few_shuffled_rows_per_edge(spark):
    session = with_low_broadcast_threshold(spark)
    arcs = [
        (user, (user + offset) % 100) for user in range(100) for offset in range(1, 21)
    ]
    arcs += [(0, 1), (1, 21), (1, 21), (7, 7), (30, 10)]
    with shuffled(session) as shuffle_metrics:
        actual = lists(
            recommend_friends_of_friends(make_edges_df(session, arcs).coalesce(1), k=3)
        )
    adjacency_lists = {
        user: [dst for src, dst in arcs if src == user] for user in range(100)
    }
    for user, neighbours in adjacency_lists.items():
        path_counts = Counter(
            candidate
            for neighbour in neighbours
            for candidate in adjacency_lists[neighbour]
            if candidate not in neighbours
        )
        assert (
            actual[user]
            == sorted(path_counts.items(), key=lambda item: (-item[1], item[0]))[:3]
        )
    assert shuffle_metrics.rows < 3 * len(arcs) + 5 * len(adjacency_lists)
