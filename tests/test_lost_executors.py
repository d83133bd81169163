"""Tests that iterative jobs return the same rows despite repeated executor loss."""

from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from acquaint.operators import graph, propagation
from tests.frames import make_edges_df, rows, make_users_df

STEPS = 7


def test_executor_loss_forces_recomputation_of_cached_and_shuffled_rows(spark, losses):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda value: call_count.add(1) or value, "bigint")
    cached_df = spark.range(5).select(counting_udf("id")).repartition(2).persist()
    assert rows(cached_df) == rows(cached_df) and call_count.value == 5
    losses.strike()
    assert len(rows(cached_df)) == 5 and call_count.value == 10
    cached_df.unpersist()


def test_core_numbers_are_unchanged_by_executor_loss(spark, losses):
    edges = make_edges_df(spark, [*combinations(range(4), 2), *pairwise(range(3, 30))])
    cores = propagation.core_numbers(graph.friendships(edges))
    losses.strike()
    assert rows(cores, "user_id", "core_number") == [
        (n, 3 if n < 4 else 1) for n in range(30)
    ]
