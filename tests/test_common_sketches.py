"""Test that a sketch shared by many users is not replicated along their arcs."""

from itertools import pairwise

from acquaint.operators import graph, sketches
from acquaint.plans.routes import MessageRouter
from tests import brute_force
from tests.frames import make_edges_df, rows


def test_hub_neighborhoods_expand_without_sending_shared_sketches(spark, monkeypatch):
    session = spark.newSession()
    message_counts = []
    send = MessageRouter.send

    def spy_send(router, state):
        messages = send(router, state)
        if state.sparkSession is session and "ball" in state.columns:
            message_counts.append(messages.count())
        return messages

    monkeypatch.setattr(MessageRouter, "send", spy_send)
    arcs = [*((0, leaf) for leaf in range(1, 51)), *pairwise(range(50, 55))]
    friends = {
        user: {a + b - user for a, b in arcs if user in (a, b)} for user in range(55)
    }
    actual = rows(
        sketches.hop_plot(graph.friendships(make_edges_df(session, arcs)), max_hops=5)
    )
    expected = [
        sum(sizes.values())
        for sizes in brute_force.k_hop_neighborhood_sizes(friends, 5)
    ]
    assert actual == [(hops, 55, n_pairs) for hops, n_pairs in enumerate(expected, 1)]
    assert (
        message_counts[0] == 2 * len(arcs) + 55
        and max(message_counts[1:]) < message_counts[0] / 2
    )
