"""Tests that a batch of link events looks up its pairs with a single read of the stored arcs."""

from acquaint.sources.tables import SCHEMAS
from acquaint.streaming.graph import ConfirmedFriendships
from tests.frames import frame, parse_arcs, rows
from tests.stops import link_events


def test_batch_reads_stored_arcs_once(spark, tmp_path, monkeypatch):
    edges = frame(
        spark,
        SCHEMAS["edges"],
        [(*arc, 1.0, None) for arc in parse_arcs("1-2 3>4 5-6")],
    )
    job = ConfirmedFriendships(edges, str(tmp_path))
    read_calls = []
    original_read = job.links.arcs.read

    def read_spy(*args, **kwargs):
        read_calls.append(args)
        return original_read(*args, **kwargs)

    monkeypatch.setattr(job.links.arcs, "read", read_spy)
    job.apply(
        1, link_events(spark, ["remove 2>1 at 0", "add 4>3 at 5", "add 7>8 at 6"])
    )
    assert rows(job.result(), "a", "b", "was_confirmed") == [
        (3, 4, False),
        (5, 6, True),
    ]
    assert len(read_calls) == 1
