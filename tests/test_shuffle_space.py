"""Tests that iterative jobs retain shuffle output for the current iteration only."""

import pytest

from acquaint.learning import embeddings
from acquaint.plans import lineage
from acquaint.plans.routes import MessageRouter
from tests.frames import make_edges_df, rows


def test_checkpointed_iteration_releases_shuffle_output(spark, monkeypatch):
    session = spark.newSession()
    checkpoint_inputs = []
    original_checkpoint = lineage.checkpoint

    def checkpoint_spy(df):
        if df.sparkSession is session:
            checkpoint_inputs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(lineage, "checkpoint", checkpoint_spy)
    state = lineage.rolling_store()(
        session.range(20).selectExpr("id DIV 5 AS id").distinct()
    )
    dependency = (
        checkpoint_inputs[0]._jdf.queryExecution().toRdd().dependencies().head()
    )
    while dependency.getClass().getSimpleName() != "ShuffleDependency":
        dependency = dependency.rdd().dependencies().head()
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    assert not tracker.containsShuffle(dependency.shuffleId())
    assert rows(state) == [(0,), (1,), (2,), (3,)]


def test_embedding_vector_is_shuffled_once_per_community(spark, monkeypatch):
    session = spark.newSession()
    message_counts = []
    original_send = MessageRouter.send

    def send_spy(router, state):
        messages = original_send(router, state)
        if state.sparkSession is session and "x0" in state.columns:
            message_counts.append(messages.count())
        return messages

    monkeypatch.setattr(MessageRouter, "send", send_spy)
    clique = make_edges_df(
        session, [(a, b) for a in range(12) for b in range(12) if a != b]
    )
    embedding_rows = rows(
        embeddings.learn_embeddings(clique, dimensions=2, iterations=1)
    )
    assert message_counts == [12]
    assert embedding_rows == [
        (user, 11, pytest.approx(embedding_rows[0][2])) for user in range(12)
    ]
