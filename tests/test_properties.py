"""Property-based tests for invariants that must hold on any graph."""

import gc
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from acquaint.operators import graph, propagation, recommenders
from acquaint.settings import HUB_DEGREE
from acquaint.walks.steps import transitions
from tests import brute_force
from tests.frames import make_edges_df, lists, rows, make_users_df

IDS = st.integers(0, 13)
MULTIGRAPHS = st.lists(st.tuples(IDS, IDS), min_size=1, max_size=40)
DENSE_GRAPHS = st.lists(st.tuples(IDS, IDS), min_size=25, max_size=70, unique=True)


@pytest.fixture(scope="module", autouse=True)
def _restore_collector_callbacks():
    """Restore ``gc.callbacks`` after this module's tests.

    Hypothesis leaves behind a callback that keeps modules alive, which DuckDB reports as a leak.
    """
    original_callbacks = list(gc.callbacks)
    yield
    gc.callbacks[:] = original_callbacks


def test_core_numbers_match_brute_force_on_long_chains(spark):
    rng, arcs = random.Random(3), []
    for start in range(0, 2_000, 200):
        width = rng.randint(1, 3)
        chain = range(start, start + 150)
        arcs += [(user, user + step) for user in chain for step in range(1, width + 1)]
        arcs += [tuple(rng.sample(chain[:60], 2)) for _ in range(rng.randint(0, 25))]
    friends = brute_force.build_neighbor_sets(arcs + [(dst, src) for src, dst in arcs])
    cores = propagation.core_numbers(graph.friendships(make_edges_df(spark, arcs)))
    assert dict(rows(cores, "user_id", "core_number")) == brute_force.core_numbers(
        friends
    )


@settings(deadline=None, derandomize=True, database=None, max_examples=3)
@given(
    st.lists(DENSE_GRAPHS, min_size=6, max_size=6), st.integers(0, 6), st.integers(1, 4)
)
def test_recommendations_match_brute_force_for_any_hub_threshold(
    spark, graphs, hub_degree, k
):
    session = spark.newSession()
    session.conf.set(HUB_DEGREE.key, hub_degree)
    arcs = [
        (100 * n + src, 100 * n + dst)
        for n, subgraph in enumerate(graphs)
        for src, dst in subgraph
    ]
    friends = brute_force.build_neighbor_sets(
        [p for s, d in arcs if s != d for p in ((s, d), (d, s))]
    )
    recs = recommenders.most_mutual_friends(
        graph.friendships(make_edges_df(session, arcs)), k=k
    )
    assert lists(recs) == brute_force.top_k_by_mutual_friends(friends, k)
