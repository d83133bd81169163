"""A synthetic graph of disjoint rings, which keeps every random walk close to its source."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from acquaint.sources.tables import SCHEMAS
from tests.frames import frame

RING_SIZE = 5
USERS = list(range(150))


def ring_successor(user: int, steps: int) -> int:
    """Return the user ``steps`` hops ahead on the same ring."""
    return user - user % RING_SIZE + (user + steps) % RING_SIZE


RING_ARCS = [(user, ring_successor(user, 1)) for user in USERS]


def make_ring_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Return the edges and a holdout split pairing each user with the one two hops ahead."""
    edges = frame(spark, SCHEMAS["edges"], [(*arc, 1.0, None) for arc in RING_ARCS])
    heldout = [("split1", user, ring_successor(user, 2)) for user in USERS]
    return edges, frame(
        spark, "split_name string, user_id bigint, friend_id bigint", heldout
    )
