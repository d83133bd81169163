"""Process link add and remove events, which may be late, duplicated or incomplete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.operators.graph import HAS_BOTH_IDS, arcs
from acquaint.plans.joins import lookup_join
from acquaint.plans.lineage import checkpoint
from acquaint.plans.ordering import positions
from acquaint.plans.sizes import measure
from acquaint.settings import HOT_VERTEX_ARCS, get_partition_count_for_rows

ARC_COLUMNS = ("src", "dst")
IS_VALID_EVENT = (
    f"({HAS_BOTH_IDS} AND event_time IS NOT NULL AND kind IN ('add', 'remove')) IS TRUE"
)

# Projects an edge row to the initial entry of its arc's timeline.
ARC_ENTRY_EXPRS = (*ARC_COLUMNS, "false", "added_at", "NULL", "true")


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return events with both ids, an event time and a kind of exactly ``add`` or ``remove``."""
    return events.where(IS_VALID_EVENT)


def filter_add_events(events: DataFrame) -> DataFrame:
    """Return the valid events that add a link."""
    return filter_valid_events(events).where("kind = 'add'")


def filter_invalid_events(events: DataFrame) -> DataFrame:
    """Return the events that fail validation, each with a ``reason``."""
    return events.where(f"NOT ({IS_VALID_EVENT})").selectExpr(
        "*",
        f"""CASE WHEN NOT ({HAS_BOTH_IDS}) THEN 'missing id'
                 WHEN event_time IS NULL THEN 'missing time'
                 ELSE 'unknown kind' END AS reason""",
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest valid event per arc as ``(src, dst, event_time, event_id, present)``."""
    latest = F.expr(
        "max(struct(event_time, event_id, kind = 'add' AS present)) AS last"
    )
    return (
        filter_valid_events(events)
        .groupBy(*ARC_COLUMNS)
        .agg(latest)
        .select(*ARC_COLUMNS, "last.*")
    )


def deduplicate_arcs(edges: DataFrame) -> DataFrame:
    """Deduplicate arcs, keeping the earliest non-null ``added_at``."""
    return (
        edges.where(HAS_BOTH_IDS)
        .groupBy(*ARC_COLUMNS)
        .agg(F.expr("min(added_at) AS added_at"))
    )


def arcs_before_and_after(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return all arcs in either input, with ``was_present`` before events and ``present`` after."""
    snapshot = arcs(edges).selectExpr(
        *ARC_COLUMNS, "true AS listed", "boolean(NULL) AS decided"
    )
    updates = get_latest_events(events).selectExpr(*ARC_COLUMNS, "false", "present")
    return (
        snapshot.union(updates)
        .groupBy(*ARC_COLUMNS)
        .agg(
            F.expr("max(listed) AS was_present"),
            F.expr("coalesce(max(decided), true) AS present"),
        )
    )


def friendships_before_and_after(arc_states: DataFrame, *agg_exprs: str) -> DataFrame:
    """Flag pairs ``a < b`` with both arcs before (``were_friends``) and after (``are_friends``)."""
    flag_exprs = [
        "count_if(was_present) = 2 AS were_friends",
        "count_if(present) = 2 AS are_friends",
    ]
    return (
        arc_states.where("src != dst")
        .groupBy(F.expr("least(src, dst) AS a"), F.expr("greatest(src, dst) AS b"))
        .agg(*map(F.expr, [*flag_exprs, *agg_exprs]))
    )


def link_periods(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return each link's validity periods as ``(src, dst, period_no, valid_from, valid_to)``.

    Only events that change an arc's state matter. These transitions alternately open and close a
    period, so their row numbers give the period number. Edges and events are shuffled once, with a
    partition count that scales with the input. Only hot arcs, which have very many events, are
    split across partitions.
    """
    spark = edges.sparkSession
    event_entries = filter_valid_events(events).selectExpr(
        *ARC_COLUMNS,
        "true AS is_event",
        "event_time AS moment",
        "event_id",
        "kind = 'add' AS present",
    )
    entries = event_entries.union(
        edges.where(HAS_BOTH_IDS).selectExpr(*ARC_ENTRY_EXPRS)
    )
    n_partitions = get_partition_count_for_rows(spark, entries.count())
    hot_arcs = (
        event_entries.groupBy(*ARC_COLUMNS)
        .count()
        .where(f"count > {HOT_VERTEX_ARCS.of(spark)}")
    )
    hot_arcs = measure(hot_arcs.select(*ARC_COLUMNS))
    if not hot_arcs.rows:
        return _build_periods_by_arc(entries, n_partitions)
    regular_periods = _build_periods_by_arc(
        lookup_join(entries, hot_arcs, ARC_COLUMNS, "left_anti"), n_partitions
    )
    hot_edges, event_entries = (
        lookup_join(df, hot_arcs, ARC_COLUMNS, "left_semi")
        for df in (edges, event_entries)
    )
    hot_entries = event_entries.distinct().union(
        deduplicate_arcs(hot_edges).selectExpr(*ARC_ENTRY_EXPRS)
    )
    return regular_periods.union(_build_periods_range_partitioned(hot_entries))


def graph_as_of(periods: DataFrame, timestamp: str) -> DataFrame:
    """Return the arcs valid at the ISO ``timestamp``; a null ``valid_from`` is unbounded."""
    as_of = F.lit(timestamp).cast("timestamp")
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of)
    not_ended = F.isnull("valid_to") | (F.col("valid_to") > as_of)
    return periods.where(has_started & not_ended).select(*ARC_COLUMNS).distinct()


def _build_periods_by_arc(entries: DataFrame, n_partitions: int) -> DataFrame:
    """Build periods for arcs that each fit in one task. Duplicate entries never change state."""
    window = (
        "OVER (PARTITION BY src, dst ORDER BY is_event, moment NULLS LAST, event_id)"
    )
    return (
        entries.repartition(n_partitions, *ARC_COLUMNS)
        .selectExpr("*", f"lag(present, 1, false) {window} AS was_present")
        .where("present != was_present")
        .selectExpr(
            "*", f"row_number() {window} AS turn", f"lead(moment) {window} AS valid_to"
        )
        .where("present")
        .selectExpr(
            *ARC_COLUMNS,
            "(turn + 1) DIV 2 AS period_no",
            "moment AS valid_from",
            "valid_to",
        )
    )


def _build_periods_range_partitioned(entries: DataFrame) -> DataFrame:
    """Build periods from deduplicated entries, using range partitioning to number the rows."""
    timeline = checkpoint(
        positions(entries, ARC_COLUMNS, ["is_event", "moment", "event_id"], "step")
    )
    previous = timeline.selectExpr(
        *ARC_COLUMNS, "step + 1 AS step", "present AS was_present"
    )
    transitions = timeline.join(previous, [*ARC_COLUMNS, "step"], "left").where(
        "present != (was_present IS TRUE)"
    )
    return (
        positions(
            transitions.select(*ARC_COLUMNS, "step", "moment", "present"),
            ARC_COLUMNS,
            ["step"],
            "turn",
        )
        .groupBy(*ARC_COLUMNS, F.expr("(turn + 1) DIV 2 AS period_no"))
        .agg(
            F.expr("max(moment) FILTER (WHERE present) AS valid_from"),
            F.expr("max(moment) FILTER (WHERE NOT present) AS valid_to"),
        )
    )
