"""Helpers for building small link event feeds and simulating mid-batch job failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from acquaint.sources.files import reserve_output_dir
from acquaint.sources.tables import SCHEMAS
from acquaint.sources.versioned import AppendTable
from tests.frames import frame, parse_arcs, write_text
from tests.odd_tables import BASE_TIME


def make_full_edges_df(spark: SparkSession, arcs: list[tuple]) -> DataFrame:
    """Build a DataFrame with the full edges schema and null weights and timestamps."""
    return frame(spark, SCHEMAS["edges"], [(*arc, None, None) for arc in arcs])


def link_events(spark: SparkSession, event_specs: list[str]) -> DataFrame:
    """Build link events from specs such as ``add 1>2 at 30``.

    Event times are minutes after ``BASE_TIME``, and the events arrive one day apart.
    """
    events = []
    for event_id, spec in enumerate(event_specs):
        event_type, arc, _, minute = spec.split()
        timestamps = BASE_TIME + timedelta(minutes=int(minute)), BASE_TIME + timedelta(
            days=event_id + 1
        )
        events.append((event_id, *parse_arcs(arc)[0], event_type, *timestamps))
    return frame(spark, SCHEMAS["link_events"], events)


def write_partial_output(spark: SparkSession, output_dir: Path) -> None:
    """Create an output directory as left behind by a job interrupted mid-write."""
    reserve_output_dir(spark, str(output_dir))
    write_text(output_dir / "part-00007", "half written")


@contextmanager
def stop_before_writing(table: Path, version: int) -> Iterator[None]:
    """Fail the enclosed job when it writes the given table version, leaving a corrupt file."""
    original_write = AppendTable.write

    def write_or_fail(
        self: AppendTable, write_version: int, changes: DataFrame
    ) -> None:
        if (self.path, write_version) == (str(table), version):
            reserve_output_dir(self.spark, self.path)
            write_text(
                table / f"version={version}" / "part-00000.parquet", "half written"
            )
            raise RuntimeError("stopped on purpose")
        original_write(self, write_version, changes)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        monkeypatch.setattr(AppendTable, "write", write_or_fail)
        yield
