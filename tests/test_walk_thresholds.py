"""Test that thresholded random walks stay within their error and cost bounds."""

import random

import numpy as np
import pytest

from acquaint.jobs.text_jobs import run_lazy_walk
from tests import brute_force
from tests.frames import frame, lists, rows, make_users_df, write_text

SIZE = 150
STEPS = 6
USERS = list(range(0, 150, 6))


@pytest.fixture(scope="module")
def arcs():
    """Return arcs between nearby nodes and a hub, with duplicates, self-loops and dangling nodes."""
    rng = random.Random(5)
    local_arcs = [
        (u, (u + rng.randint(0, 9)) % SIZE)
        for u in range(SIZE)
        if u % 11
        for _ in range(4)
    ]
    return [
        *local_arcs,
        *((u, 1) for u in range(2, SIZE, 3) if u % 11),
        *((1, u) for u in range(SIZE)),
    ]


def compute_lazy_walk_scores(arcs):
    adjacency = np.zeros((SIZE, SIZE))
    np.add.at(adjacency, tuple(zip(*arcs)), 1)
    out_degrees = adjacency.sum(axis=1, keepdims=True)
    transition = 0.8 * adjacency / np.maximum(out_degrees, 1) + 0.2 * np.eye(SIZE) * (
        out_degrees > 0
    )
    scores = np.linalg.matrix_power(transition, STEPS)
    return {user: dict(enumerate(scores[user])) for user in USERS}


def compute_non_friend_pagerank_scores(arcs):
    neighbors = brute_force.build_neighbor_sets(arcs)
    return {
        user: {
            node: scores[node]
            for node in scores.keys() - neighbors.get(user, set()) - {user}
        }
        for user, scores in brute_force.personalized_pagerank(
            arcs, USERS, STEPS
        ).items()
    }


def test_lazy_walk_job_writes_dropped_mass(spark, tmp_path):
    training_path = write_text(
        tmp_path / "train.txt", "1 2", "2 3", "2 4", "2 5", "2 6"
    )
    write_text(tmp_path / "heldout" / "split" / "test.txt", "1 3")
    heldout_path = f"{tmp_path}/heldout"
    output_path = f"{tmp_path}/out"
    result_df = run_lazy_walk(
        spark,
        training_path,
        heldout_path,
        output_path,
        k=1,
        iterations=2,
        threshold=0.17,
    )
    assert rows(result_df, "user_id", "recommended") == [("1", ["1"])]
    assert rows(spark.read.parquet(f"{output_path}/dropped_mass")) == [("1", 1.0, 0)]
