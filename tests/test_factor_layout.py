"""Test that factors small enough for a single task are fitted in that task, without joins."""

import numpy as np
import pytest

from acquaint import settings
from acquaint.learning import factors
from acquaint.operators.graph import friendships
from tests.frames import make_edges_df, rows


def test_per_factor_fit_matches_join_based_fit(spark, monkeypatch):
    default_session = spark.newSession()
    limited_session = spark.newSession()
    join_sessions = []
    limited_session.conf.set(settings.TASK_ROWS.key, 10)
    limited_session.conf.set(settings.HOT_VERTEX_ARCS.key, 4)
    explained_ends = factors._explained_ends

    def spy_explained_ends(links, loadings):
        join_sessions.append(links.sparkSession)
        return explained_ends(links, loadings)

    monkeypatch.setattr(factors, "_explained_ends", spy_explained_ends)
    arcs = np.random.default_rng(0).integers(60, size=(120, 2)).tolist()
    per_factor, join_based = (
        rows(
            factors.learn_factors(
                friendships(make_edges_df(session, arcs)), iterations=4
            )
        )
        for session in (default_session, limited_session)
    )
    assert per_factor == [
        (user, factor, pytest.approx(x, rel=1e-12)) for user, factor, x in join_based
    ]
    assert (
        join_sessions.count(default_session),
        join_sessions.count(limited_session),
    ) == (0, 4)
