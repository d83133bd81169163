"""Test that once few core number estimates change, only the affected users are recomputed."""

from itertools import combinations, pairwise

from acquaint.operators import graph, propagation
from acquaint.plans.routes import STEPS_PER_CHECKPOINT, MessageRouter
from acquaint.settings import TASK_ROWS
from tests import brute_force
from tests.frames import make_edges_df, rows


def test_converged_users_send_no_messages(spark, monkeypatch):
    session = spark.newSession()
    message_counts = []
    send = MessageRouter.send
    session.conf.set(TASK_ROWS.key, 500)

    def spy_send(router, state):
        messages = send(router, state)
        if state.sparkSession is session:
            message_counts.append(messages.count())
        return messages

    monkeypatch.setattr(MessageRouter, "send", spy_send)
    arcs = [
        (n + a, n + b) for n in range(0, 200, 4) for a, b in combinations(range(4), 2)
    ]
    arcs += pairwise([0, *range(1_000, 1_008)])
    cores = propagation.core_numbers(graph.friendships(make_edges_df(session, arcs)))
    friends = brute_force.build_neighbor_sets(arcs + [(dst, src) for src, dst in arcs])
    assert dict(rows(cores, "user_id", "core_number")) == brute_force.core_numbers(
        friends
    )
    assert 0 < max(message_counts[STEPS_PER_CHECKPOINT:]) < 20
