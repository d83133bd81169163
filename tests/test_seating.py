"""Tests that a hub every user links to does not stop neighbours from sharing fetched edges."""

import pytest

from acquaint.jobs.table_jobs import run_evaluation_grid, run_personalized_pagerank
from acquaint.jobs.text_jobs import run_lazy_walk
from acquaint.operators.graph import smallest_vertices
from tests.frames import make_edges_df, lists, rows, write_text


def test_smallest_vertices_include_those_without_outgoing_edges(spark):
    edges = make_edges_df(spark, [(9, 1), (9, 1), (4, 9), (5, 7), (0, None)])
    assert rows(smallest_vertices(edges, 2)) == [(1,), (4,)]
    assert rows(smallest_vertices(edges, 4)) == [(1,), (4,), (5,), (7,)]
