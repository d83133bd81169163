"""Test replaying suggestions against late and out-of-order events."""

from datetime import timedelta

from acquaint.operators.hindsight import replay_suggestions
from acquaint.sources.tables import SCHEMAS
from tests.frames import make_edges_df, frame, parse_arcs, rows
from tests.odd_tables import BASE_TIME
from tests.stops import link_events

MINUTES_PER_DAY = 24 * 60


def test_arrival_time_graph_lags_event_time_graph(spark):
    # These events arrive after one, two, three and four days, respectively.
    event_specs = [
        "remove 1>3 at 20",
        "add 1>3 at 10",
        "add 2>1 at 30",
        "remove 2>4 at 5",
    ]
    expected = {
        20: (2, 2, False, False),
        21: (2, 1, False, False),
        MINUTES_PER_DAY: (2, 1, False, True),
        MINUTES_PER_DAY + 1: (1, 1, False, True),
        2 * MINUTES_PER_DAY + 1: (1, 1, False, True),
        9 * MINUTES_PER_DAY: (1, 1, True, True),
    }
    suggestions = [
        (minute, 2, 1, BASE_TIME + timedelta(minutes=minute), None)
        for minute in expected
    ]
    edge_cases = [
        (n, *pair, BASE_TIME, None)
        for n, pair in enumerate([(8, 9), (1, 1), (1, None)])
    ]
    replayed_df = replay_suggestions(
        frame(spark, SCHEMAS["suggestions"], suggestions + edge_cases),
        make_edges_df(spark, parse_arcs("1>3 3>2 4>1 2-4")),
        link_events(spark, event_specs),
    )
    assert rows(replayed_df) == [
        (0, 0, 0, False, False),
        *((n, *values) for n, values in expected.items()),
    ]
