"""Bitemporal views of the graph: as it was known at a point in time, and as it actually was.

An event applies to the ``actual`` view after its event time, and to the ``known`` view once it has
also arrived. Timestamps are in microseconds, and a change takes effect strictly after its own.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.operators.events import filter_valid_events
from acquaint.operators.graph import UNORDERED_PAIR, to_bidirectional_arcs, out_degree
from acquaint.plans.joins import fan_out, lookup_join
from acquaint.plans.lineage import checkpoint, tidy
from acquaint.plans.ordering import running_totals
from acquaint.plans.sizes import MeasuredTable, measure

DAWN, DUSK = f"{-(2**63) + 1}L", f"{2**63 - 1}L"
VIEWS = ("known", "actual")
PERIOD_COLUMNS = ("since", "until", *VIEWS)


def friendship_periods(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return friendship validity periods per view as ``(a, b, since, until, known, actual)``.

    Two users are friends while an arc exists in either direction. ``since`` is exclusive and
    ``until`` is inclusive. An arc's state comes from its latest event by time and id, so an older
    event that arrives late does not override it. Periods never overlap within a pair and view.
    """
    valid_events = (
        filter_valid_events(events).where("src != dst").selectExpr("*", *UNORDERED_PAIR)
    )
    event_pairs = measure(valid_events.select("a", "b").distinct())
    snapshot = edges.where("src != dst").selectExpr("src", "dst", *UNORDERED_PAIR)
    static_pairs = (
        lookup_join(snapshot, event_pairs, ["a", "b"], "left_anti")
        .select("a", "b")
        .distinct()
    )

    timeline = checkpoint(
        _build_timeline(
            lookup_join(snapshot, event_pairs, ["a", "b"], "left_semi"), valid_events
        )
    )
    join_keys = ["a", "b", "known", "step"]
    next_steps = timeline.selectExpr(
        "a", "b", "known", "step - 1 AS step", "since AS until"
    )
    linked = timeline.where("forward.present OR backward.present").join(
        next_steps, join_keys, "left"
    )
    return linked.selectExpr(
        "a",
        "b",
        "since",
        f"nvl(until, {DUSK}) AS until",
        "known",
        "NOT known AS actual",
    ).union(static_pairs.selectExpr("a", "b", DAWN, DUSK, "true", "true"))


@tidy
def replay_suggestions(
    suggestions: DataFrame, edges: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute each suggestion's mutual friend count and link status as of when it was shown.

    Returns ``(suggestion_id, known_mutual, actual_mutual, known_linked, actual_linked)``, excluding
    self-suggestions. Each period in which a pair has a mutual friend, or is linked, increments a
    counter at its start and decrements it at its end. Suggestions read the running totals, so a
    pair is evaluated once however often it is shown, and only its lower-degree user is expanded.
    """
    impressions = suggestions.selectExpr(
        "suggestion_id", "user_id src", "candidate_id dst", "shown_at"
    )
    impressions = impressions.where("src != dst").selectExpr(
        "suggestion_id",
        *UNORDERED_PAIR,
        "unix_micros(shown_at) AS moment",
        "false AS is_change",
    )
    pairs = measure(impressions.select("a", "b").distinct())
    periods = measure(
        to_bidirectional_arcs(friendship_periods(edges, events), *PERIOD_COLUMNS)
    )
    linked = lookup_join(
        periods.frame.toDF("a", "b", *PERIOD_COLUMNS), pairs, ["a", "b"], "left_semi"
    )
    intervals = _mutual_friend_periods(pairs.frame, periods).selectExpr(
        "*", "'mutual' AS kind"
    )
    intervals = intervals.union(linked.selectExpr("*", "'linked'"))

    counters = {
        f"{view}_{kind}": f"sum(if({view} AND kind = '{kind}', sign, 0))"
        for kind in ("mutual", "linked")
        for view in VIEWS
    }
    deltas = (
        intervals.selectExpr("*", "stack(2, since, 1, until, -1) AS (moment, sign)")
        .where(f"moment < {DUSK}")
        .groupBy("a", "b", "moment", F.lit(True).alias("is_change"))
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in counters.items()))
    )
    timeline = checkpoint(
        deltas.unionByName(impressions, allowMissingColumns=True).fillna(0, [*counters])
    )
    agg_funcs = dict.fromkeys(counters, F.sum)
    totals = running_totals(timeline, ["a", "b"], ["moment", "is_change"], **agg_funcs)
    return totals.where("NOT is_change").selectExpr(
        "suggestion_id",
        *(f"{view}_mutual" for view in VIEWS),
        *(f"{view}_linked > 0 AS {view}_linked" for view in VIEWS),
    )


def _build_timeline(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Return the latest entry in each direction for every pair, view and numbered ``step``."""
    event_time = "unix_micros(event_time)"
    known_time = "unix_micros(greatest(event_time, arrived_at))"
    entries = events.selectExpr(
        "a", "b", "src", event_time, known_time, "event_id", "kind = 'add'"
    ).union(snapshot.selectExpr("a", "b", "src", DAWN, DAWN, "0L", "true"))
    view_entries = entries.toDF(
        "a", "b", "src", "happened", "arrived", "id", "present"
    ).selectExpr("*", "stack(2, true, arrived, false, happened) AS (known, since)")
    latest_expr = "max(struct(happened, id, present))"
    updates = view_entries.groupBy("a", "b", "known", "since").agg(
        F.expr(f"{latest_expr} FILTER (WHERE src = a) AS forward"),
        F.expr(f"{latest_expr} FILTER (WHERE src = b) AS backward"),
        F.expr("1L AS step"),
    )
    agg_funcs = {"forward": F.max, "backward": F.max, "step": F.sum}
    return running_totals(
        checkpoint(updates), ["a", "b", "known"], ["since"], **agg_funcs
    )


def _mutual_friend_periods(pairs: DataFrame, periods: MeasuredTable) -> DataFrame:
    """For each pair and mutual friend, return the periods in which both friendships overlap."""
    degrees = measure(out_degree(periods.frame))
    for endpoint in ("a", "b"):
        pairs = fan_out(
            pairs,
            degrees.view(f"src AS {endpoint}", f"degree AS {endpoint}_size"),
            [endpoint],
        )
    endpoint_exprs = [
        "if(a_size <= b_size, a, b) AS src",
        "if(a_size <= b_size, b, a) AS other",
    ]
    src_periods = fan_out(
        pairs.selectExpr("a", "b", *endpoint_exprs), periods, ["src"], ["a", "b"]
    )
    other_periods = periods.view(
        "src AS other", "dst", *(f"{name} AS other_{name}" for name in PERIOD_COLUMNS)
    )
    overlaps = fan_out(src_periods, other_periods, ["other", "dst"]).selectExpr(
        *(
            "a",
            "b",
            "greatest(since, other_since) AS since",
            "least(until, other_until) AS until",
        ),
        *(f"{view} AND other_{view} AS {view}" for view in VIEWS),
    )
    return overlaps.where("since < until AND (known OR actual)")
