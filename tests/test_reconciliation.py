"""Tests for reconciling a new export of edge files against the stored graph."""

import pytest

from acquaint.jobs.loading import reconcile_edge_export
from acquaint.sources.scans import MalformedLineError
from tests.frames import make_edges_df, parse_arcs, rows, write_text


def test_writes_changes_and_quarantines_malformed_lines(spark, tmp_path):
    stored_edges = make_edges_df(spark, parse_arcs("1>2 1>2 3-4 5>5 6>7 8>9"))
    # The last line is deliberately malformed.
    export_path = write_text(
        tmp_path / "export.txt", "01 +2 x", "3\t4", "7 6", "9 9", "9 9", "8,9"
    )
    output = tmp_path / "out"

    with pytest.raises(MalformedLineError, match="8,9"):
        reconcile_edge_export(stored_edges, export_path, str(output), strict=True)
    assert not (output / "changes").exists()

    reconcile_edge_export(stored_edges, export_path, str(output))
    assert rows(spark.read.parquet(str(output / "rejected_lines")), "line") == [
        ("8,9",)
    ]
    assert rows(spark.read.parquet(str(output / "changes"))) == [
        (4, 3, "remove", True),
        (5, 5, "remove", False),
        (6, 7, "remove", True),
        (7, 6, "add", True),
        (8, 9, "remove", False),
        (9, 9, "add", False),
    ]
