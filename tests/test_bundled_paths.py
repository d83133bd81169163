"""Test that two-hop paths through a mutual friend are joined in batches on large graphs."""

from acquaint.operators import graph, introductions, recommenders
from acquaint.plans import joins
from acquaint.settings import BROADCAST_BYTES, HOT_VERTEX_ARCS
from tests.frames import lists, make_star_graph


def test_join_produces_one_row_per_friendship(spark, monkeypatch):
    session, join_row_counts = spark.newSession(), []
    session.conf.set(BROADCAST_BYTES.key, 100)
    session.conf.set(HOT_VERTEX_ARCS.key, 10)

    def spy_fan_out(left, *args):
        paths = joins.fan_out(left, *args)
        if left.sparkSession is session:
            join_row_counts.append(paths.count())
        return paths

    monkeypatch.setattr(introductions, "fan_out", spy_fan_out)
    actual = lists(
        recommenders.most_mutual_friends(
            graph.friendships(make_star_graph(session, 30)), k=1
        )
    )
    assert actual == {user: [(2 if user == 1 else 1, 1)] for user in range(1, 31)}
    assert join_row_counts == [60]
