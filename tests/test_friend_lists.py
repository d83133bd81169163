"""Test that counting mutual friends shuffles few rows per arc when friend lists are short."""

import math

import pytest

from acquaint.operators import graph, pairs, recommenders, studies
from acquaint.plans.lineage import checkpoint
from tests.frames import lists, rows
from tests.shuffles import shuffled, with_low_broadcast_threshold
from tests.stops import link_events

USERS, REACH = 200, 10
NUM_ARCS = 2 * REACH * USERS


@pytest.fixture(scope="module")
def ring(spark):
    """A ring lattice where each user is friends with the nearest ``REACH`` users on each side."""
    dst_expr = f"explode(transform(sequence(1, {REACH}), step -> (id + step) % {USERS})) AS dst"
    edges = (
        with_low_broadcast_threshold(spark)
        .range(USERS)
        .selectExpr("id AS src", dst_expr)
    )
    return checkpoint(graph.friendships(edges))


def nearest_non_friends(user: int, score: object) -> list[tuple]:
    return [
        (other, score)
        for other in sorted((user + sign * (REACH + 1)) % USERS for sign in (-1, 1))
    ]


@pytest.mark.parametrize("served", [150, None])
def test_most_mutual_friends(ring, served):
    targets = served and ring.sparkSession.range(served).toDF("user_id")
    with shuffled(ring.sparkSession) as shuffle_metrics:
        actual = lists(recommenders.most_mutual_friends(ring, targets, k=2))
    assert actual == {
        user: nearest_non_friends(user, REACH) for user in range(served or USERS)
    }
    assert 0 < shuffle_metrics.rows < 2.5 * NUM_ARCS


def test_adamic_adar(ring):
    with shuffled(ring.sparkSession) as shuffle_metrics:
        actual = lists(recommenders.recommend_adamic_adar(ring, k=2))
    score = pytest.approx(REACH / math.log(2 * REACH))
    assert actual == {user: nearest_non_friends(user, score) for user in range(USERS)}
    assert 0 < shuffle_metrics.rows < 2.5 * NUM_ARCS


def test_closure_rates(ring):
    events = link_events(
        ring.sparkSession, ["add 11>0 at 0", "add 1>2 at 0", "add 0>99 at 0"]
    )
    with shuffled(ring.sparkSession) as shuffle_metrics:
        rates = rows(studies.closure_rates(ring, events).drop("link_rate"))
    assert rates == [
        (n_mutual, USERS, int(n_mutual == REACH)) for n_mutual in range(1, REACH + 1)
    ]
    assert 0 < shuffle_metrics.rows < 4.5 * NUM_ARCS


def test_mutual_friend_counts(ring):
    with shuffled(ring.sparkSession) as shuffle_metrics:
        counts = rows(pairs.mutual_friend_counts(ring))
    assert len(counts) == NUM_ARCS and (0, REACH + 1, REACH) in counts
    assert sum(n_mutual for _, _, n_mutual in counts) == USERS * math.comb(2 * REACH, 2)
    assert 0 < shuffle_metrics.rows < 2.5 * NUM_ARCS


def test_reciprocal_pairs(ring):
    with shuffled(ring.sparkSession) as shuffle_metrics:
        actual = rows(
            recommenders.reciprocal_pairs(recommenders.most_mutual_friends(ring, k=2))
        )
    assert len(actual) == USERS and actual[0] == (0, REACH + 1, REACH, 1, 1)
    assert 0 < shuffle_metrics.rows < 2.6 * NUM_ARCS
