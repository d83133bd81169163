"""Tests that sharding partitions the edges once for clustering, contraction and all node moves."""

from itertools import combinations

from acquaint.operators.graph import friendships
from acquaint.operators.sharding import assign_shards
from acquaint.plans.joins import join_endpoint_labels
from acquaint.plans.routes import MessageRouter
from acquaint.plans.sizes import measure
from tests.frames import make_edges_df, rows, make_star_graph


def test_friendships_are_partitioned_once(spark, monkeypatch):
    session = spark.newSession()
    enter_calls = []
    original_enter = MessageRouter.__enter__

    def enter_spy(router):
        enter_calls.append(router._arcs.sparkSession is session)
        return original_enter(router)

    monkeypatch.setattr(MessageRouter, "__enter__", enter_spy)
    cliques = [(n + a, n + b) for n in (10, 20) for a, b in combinations(range(6), 2)]
    assignments = rows(
        assign_shards(friendships(make_edges_df(session, cliques)), shards=2)
    )
    assert (
        len(assignments) == 12
        and len({(user // 10, shard) for user, shard in assignments}) == 2
    )
    assert sum(enter_calls) == 1


def test_labels_are_joined_to_both_endpoints_of_hub_edges(cluster):
    labels = measure(cluster.range(41).selectExpr("id AS node", "-id AS label"))
    labelled_edges = join_endpoint_labels(
        friendships(make_star_graph(cluster, 40)), labels
    )
    assert rows(labelled_edges, "src", "dst", "src_label", "dst_label") == sorted(
        (a, b, -a, -b) for leaf in range(1, 41) for a, b in [(0, leaf), (leaf, 0)]
    )
