"""Tests that ``link_periods`` scales to larger graphs by adding tasks, keeping task size bounded."""

from acquaint.operators.events import link_periods
from acquaint.plans.lineage import checkpoint
from acquaint.settings import HOT_VERTEX_ARCS, TASK_ROWS
from tests.frames import max_partition_fraction, rows, make_star_graph
from tests.shuffles import shuffled, with_low_broadcast_threshold
from tests.stops import link_events


def test_arcs_per_partition_are_bounded(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS.key, 100)
    edges = make_star_graph(session, 3_000).selectExpr(
        "*", "timestamp(NULL) AS added_at"
    )
    periods = checkpoint(link_periods(edges, link_events(session, ["remove 1>0 at 5"])))
    assert (periods.count(), periods.where("valid_to IS NULL").count()) == (
        3_000,
        2_999,
    )
    assert max_partition_fraction(periods) * 3_000 < 150


def test_events_are_shuffled_once_and_skew_handling_gives_same_periods(spark):
    event_types = ["add", "add", "remove", "remove", "add", "remove", "add"]
    events = [
        f"{event_type} {src}>0 at {ts}"
        for src in range(1, 21)
        for ts, event_type in enumerate(event_types)
    ]

    def collect_periods(session):
        edges = make_star_graph(session, 10).selectExpr(
            "*", "timestamp(NULL) AS added_at"
        )
        return rows(
            link_periods(edges, link_events(session, [*events, "add 30>0 at 1"]))
        )

    baseline_session = with_low_broadcast_threshold(spark)
    skew_session = spark.newSession()
    skew_session.conf.set(HOT_VERTEX_ARCS.key, 3)
    with shuffled(baseline_session) as shuffle_metrics:
        periods = collect_periods(baseline_session)
    assert len(periods) == 3 * 20 + 1 and periods == collect_periods(skew_session)
    assert 0 < shuffle_metrics.rows < 2.5 * len(events)
