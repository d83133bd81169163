"""Batch jobs that update stored tables from link events."""

from pyspark.sql import DataFrame, SparkSession

from acquaint.arguments import require_positive
from acquaint.jobs.link_store import LinkStore
from acquaint.operators.events import (
    arcs_before_and_after,
    friendships_before_and_after,
    link_periods,
)
from acquaint.operators.graph import to_bidirectional_arcs
from acquaint.operators.ranking import DEFAULT_K
from acquaint.operators.recommenders import most_mutual_friends
from acquaint.plans.joins import lookup_join
from acquaint.plans.lineage import checkpoint, observed
from acquaint.plans.sizes import MeasuredTable, measure
from acquaint.sources.tables import write_table
from acquaint.sources.versioned import AppendTable, UpsertTable
from acquaint.walks.stationary import normalize_scores, iterate_until_converged
from acquaint.walks.steps import DEFAULT_RESTART_PROB

RECOMMENDATION_SCHEMA = "user_id bigint, rank bigint, candidate_id bigint, score bigint"
FRIENDS_SCHEMA = "a bigint, b bigint, are_friends boolean"
VISITS_SCHEMA = "user_id bigint, node bigint, score double"


def merge_link_events(
    edges: DataFrame, events: DataFrame, output: str, batches: int = 3
) -> DataFrame:
    """Merge link events into the edge table in ``output`` and return the updated table.

    Events not merged by an earlier run are applied in ``batches`` equal arrival-time windows.
    Each batch first records its event ids, so an interrupted batch resumes with the same events
    and a rerun with more events merges only the new ones.
    """
    require_positive(batches=batches)
    store = LinkStore(edges.sparkSession, output)
    merge_log = AppendTable(
        edges.sparkSession, f"{output}/merged_events", "event_id bigint"
    )
    store.start_from(edges)

    def merge_batch(version: int) -> None:
        store.merge(
            version,
            lookup_join(events, merge_log.changes(version), ["event_id"], "left_semi"),
        )

    logged_versions = merge_log.versions()
    if logged_versions:
        merge_batch(logged_versions[-1])
    arrivals = events.select("event_id", "arrived_at").distinct()
    pending_events, arrival_range = observed(
        arrivals.join(merge_log.read(), "event_id", "left_anti"),
        first="min(unix_micros(arrived_at))",
        last="max(unix_micros(arrived_at))",
    )
    if arrival_range["first"] is not None:
        window_micros = (arrival_range["last"] - arrival_range["first"]) // batches + 1
        for batch_index in range(batches):
            version = len(logged_versions) + batch_index + 1
            in_batch = f"(unix_micros(arrived_at) - ({arrival_range['first']})) DIV {window_micros} = {batch_index}"
            merge_log.write(version, pending_events.where(in_batch))
            merge_batch(version)
    return store.current()


def build_link_history(edges: DataFrame, events: DataFrame, output: str) -> DataFrame:
    """Write the validity intervals of each link to ``output/history``."""
    return write_table(link_periods(edges, events), f"{output}/history")


def get_recommendation_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the recommendation table that ``refresh_recommendations`` maintains in ``output``."""
    return UpsertTable(
        spark, f"{output}/recommendations", RECOMMENDATION_SCHEMA, ["user_id", "rank"]
    )


def refresh_recommendations(
    edges: DataFrame, events: DataFrame, output: str, k: int = DEFAULT_K
) -> DataFrame:
    """Incrementally update ``output/recommendations`` after applying ``events`` to ``edges``.

    The table holds each user's top non-friends, ranked by mutual confirmed friends. A refresh
    first records the friendship changes since the last refresh as a new version. This makes it
    resumable and idempotent, and a rerun with more events applies only the new changes. Only the
    endpoints of changed friendships and their friends are recomputed, and only changed rows are
    written. Returns the recommendations that differ from those of the initial graph.
    """
    require_positive(k=k)
    recs_table = get_recommendation_table(edges.sparkSession, output)
    friendship_table = UpsertTable(
        edges.sparkSession, f"{output}/friendships", FRIENDS_SCHEMA, ["a", "b"]
    )
    pairs = checkpoint(
        friendships_before_and_after(arcs_before_and_after(edges, events))
    )
    friendship_table.write(
        0, pairs.where("were_friends").selectExpr("a", "b", "true AS are_friends")
    )

    current_friendships = pairs.where("are_friends").select("a", "b", "are_friends")
    friendship_changes = measure(
        friendship_table.differences(
            old=friendship_table.read(), new=current_friendships
        )
    )
    if friendship_changes.rows:
        friendship_table.write(
            len(friendship_table.versions()), friendship_changes.frame
        )
    for version in sorted(
        set(friendship_table.versions()) - set(recs_table.versions())
    ):
        friends = measure(to_bidirectional_arcs(friendship_table.read(version)))
        if not version:
            recs_table.write(0, most_mutual_friends(friends, k=k))
            continue
        affected_users = _find_affected_users(
            friends, friendship_table.changes(version)
        )
        updated_recs = most_mutual_friends(friends, affected_users.frame, k)
        recs_table.write(
            version,
            recs_table.differences(
                recs_table.read(version - 1, affected_users), updated_recs
            ),
        )

    old_recs = recs_table.read(0).toDF(
        *recs_table.keys, "old_candidate_id", "old_score"
    )
    new_recs = recs_table.read().toDF(*recs_table.keys, "new_candidate_id", "new_score")
    is_unchanged = "old_candidate_id <=> new_candidate_id AND old_score <=> new_score"
    return old_recs.join(new_recs, recs_table.keys, "full").where(
        f"NOT ({is_unchanged})"
    )


def converge_pagerank(
    edges: DataFrame,
    targets: DataFrame,
    output: str,
    tolerance: float = 1e-4,
    restart: float = DEFAULT_RESTART_PROB,
) -> DataFrame:
    """Write each target's full personalized PageRank, within ``tolerance``, to ``output/scores``.

    Progress is checkpointed in ``output/progress``, and a rerun resumes from the latest checkpoint.
    """
    progress_table = AppendTable(
        edges.sparkSession, f"{output}/progress", VISITS_SCHEMA
    )
    n_checkpoints = len(progress_table.versions())
    initial_visits = (
        progress_table.changes(n_checkpoints - 1) if n_checkpoints else None
    )
    for stage in iterate_until_converged(
        edges, targets, tolerance, restart, initial_visits
    ):
        progress_table.write(n_checkpoints, stage.visits)
        n_checkpoints += 1
    return write_table(
        normalize_scores(progress_table.changes(n_checkpoints - 1)), f"{output}/scores"
    )


def _find_affected_users(
    friends: MeasuredTable, friendship_changes: DataFrame
) -> MeasuredTable:
    """Return the users whose friends, or friends of friends, have changed."""
    changed_users = measure(
        to_bidirectional_arcs(friendship_changes).select("src").distinct()
    )
    neighbors = lookup_join(
        friends.frame, changed_users, ["src"], "left_semi"
    ).selectExpr("dst AS user_id")
    return measure(neighbors.union(changed_users.frame).distinct())
