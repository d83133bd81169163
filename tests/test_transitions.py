"""Tests that computing transition probabilities on a large graph shuffles the edges once."""

from acquaint.walks.steps import transitions
from tests.frames import make_edges_df, rows
from tests.shuffles import shuffled, with_low_broadcast_threshold


def test_edges_are_aggregated_and_normalized_in_one_shuffle(spark):
    session = with_low_broadcast_threshold(spark)
    arcs = [(user, user + offset) for user in range(100) for offset in range(1, 21)]
    with shuffled(session) as shuffle_metrics:
        probabilities = rows(transitions(make_edges_df(session, arcs).coalesce(1)))
    assert probabilities == [(*arc, 1 / 20) for arc in arcs]
    assert shuffle_metrics.rows < 1.5 * len(arcs)
