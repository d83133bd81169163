"""Test bit-sliced vector search against brute-force inner products."""

import math

import numpy as np
import pytest

from acquaint.llm.bit_slices import build_index, quantize, search_index
from tests.frames import frame, rows
from tests.llm import brute_force
from tests.llm.corpora import get_physical_plan, with_conflicting_columns


def make_quantized_vectors(spark, entries):
    return quantize(
        with_conflicting_columns(
            frame(spark, "vec_id bigint, embedding array<double>", entries)
        )
    )


@pytest.mark.parametrize("spread", [0.001, 1, 100_000], ids=["ties", "usual", "huge"])
def test_search_over_many_blocks_is_exact(cluster, spread):
    vectors = dict(
        enumerate(np.random.default_rng(0).normal(0, spread, (300, 7)).tolist(), -100)
    )
    df = make_quantized_vectors(cluster, list(vectors.items()))
    index = build_index(df, block_cells=700)
    result = search_index(index, df.where("vec_id % 10 = 0"), batch_queries=8)
    assert index.count() == 4
    assert rows(result) == brute_force.nearest_vectors(
        vectors, list(range(-100, 200, 10)), 10
    )
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Cartesian", "NestedLoop", "Broadcast")
    )


def test_small_query_set_does_not_shuffle_index_blocks(spark):
    df = make_quantized_vectors(spark, [(n, [n, 1.0]) for n in range(50)])
    result = search_index(build_index(df, block_cells=20), df, k=1, batch_queries=8)
    assert "hashpartitioning(block" not in get_physical_plan(result)
    assert rows(result, "query_id", "vec_id") == list(enumerate([1, *[49] * 48, 48]))


def test_edge_case_vectors(spark):
    valid = {
        1: [0.5, -0.25],
        2: [0.0, 0.0],
        3: [],
        4: [-0.3, 0.1, 9.0],
        5: [0.5, -0.25],
        6: [1.0],
    }
    invalid = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf], [1e300, 1.0]]
    entries = [
        *valid.items(),
        (1, valid[1]),
        (None, [1.0, 1.0]),
        *enumerate(invalid, 10),
    ]
    df = make_quantized_vectors(spark, entries)
    result = search_index(build_index(df), df)
    assert rows(result) == brute_force.nearest_vectors(valid, list(valid), 10)


def test_large_components_score_exactly_within_int64_range(spark):
    df = make_quantized_vectors(
        spark, [(0, [1e12, 1.0]), (1, [1e12, 0.0]), (2, [-1.0, 0.5])]
    )
    result = search_index(build_index(df), df.where("vec_id = 0"))
    assert rows(result) == [(0, 1, 1, 2**63 - 1), (0, 2, 2, 2**19 - 2**20 * 10**12)]


def test_duplicate_vectors_break_ties_by_id(spark):
    df = make_quantized_vectors(spark, [(n, [0.5, 0.5]) for n in range(3_000)])
    result = search_index(
        build_index(df, block_cells=2_000), df.where("vec_id = 1"), k=3
    )
    assert rows(result) == [
        (1, rank, vec_id, 2 * 512**2) for rank, vec_id in enumerate((0, 2, 3), 1)
    ]


@pytest.mark.parametrize("entries", [[], [(0, [1.0])], [(0, [])]])
def test_returns_no_rows_without_candidates(spark, entries):
    df = make_quantized_vectors(spark, entries)
    assert search_index(build_index(df), df).count() == 0
