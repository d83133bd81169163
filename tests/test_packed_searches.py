"""Tests that searches reaching a vertex in the same iteration are packed into a single row."""

from acquaint.operators import graph, propagation
from acquaint.plans.routes import MessageRouter
from tests.frames import make_edges_df, rows, make_users_df


def test_targets_with_same_neighbors_share_messages(spark, monkeypatch):
    session = spark.newSession()
    message_counts = []
    original_send = MessageRouter.send

    def send_spy(router, state):
        messages = original_send(router, state)
        if state.sparkSession is session:
            message_counts.append(messages.where("length > 0").count())
        return messages

    monkeypatch.setattr(MessageRouter, "send", send_spy)
    hubs, leaves = [9, 10, 11], list(range(100, 120))
    arcs = [(hub, leaf) for hub in hubs for leaf in leaves]
    friends = graph.friendships(make_edges_df(session, arcs, "string"))
    distances = propagation.degrees_of_separation(
        friends, make_users_df(session, leaves, "string")
    )
    assert rows(distances) == sorted(
        [(str(leaf), str(hub), 1, str(hub)) for hub, leaf in arcs]
        + [(str(a), str(b), 2, "10") for a in leaves for b in leaves if a != b]
    )
    assert max(message_counts) <= 2 * len(arcs)
