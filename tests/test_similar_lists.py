"""Tests for the similarity join, which compares short lists in place and long ones by member."""

from itertools import combinations

import numpy as np

from acquaint.operators.similarity import similar_lists
from acquaint.settings import HUB_DEGREE
from tests.frames import make_edges_df, rows
from tests.shuffles import shuffled, with_low_broadcast_threshold

RNG = np.random.default_rng(0)
FRIEND_SETS = [
    set(RNG.choice(24, RNG.integers(3, 18), replace=False).tolist()) for _ in range(150)
]
ARCS = [
    (user, member) for user, members in enumerate(FRIEND_SETS) for member in members
]
EXPECTED_SIMILAR_PAIRS = [
    (a, b, len(x & y), len(x & y) / len(x | y))
    for (a, x), (b, y) in combinations(enumerate(FRIEND_SETS), 2)
    if min(len(x), len(y)) >= 5 and 2 * len(x & y) >= len(x | y)
]


def test_candidate_pairs_of_short_lists_are_not_shuffled(spark):
    session = with_low_broadcast_threshold(spark)
    with shuffled(session) as shuffle_metrics:
        assert (
            rows(similar_lists(make_edges_df(session, ARCS))) == EXPECTED_SIMILAR_PAIRS
        )
    assert 0 < shuffle_metrics.rows < 6 * len(ARCS)


def test_pairs_of_short_and_long_lists_are_not_duplicated(spark):
    session = spark.newSession()
    session.conf.set(HUB_DEGREE.key, 12)
    assert rows(similar_lists(make_edges_df(session, ARCS))) == EXPECTED_SIMILAR_PAIRS
