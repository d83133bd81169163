"""Offline analyses of mutual-friend recommendation quality across users and over time.

In this module, two users are friends only if each lists the other.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.operators.evaluation import eval_counts, precision_recall
from acquaint.operators.events import filter_add_events
from acquaint.operators.friend_lists import FriendLists
from acquaint.operators.graph import (
    UNORDERED_PAIR,
    to_bidirectional_arcs,
    confirmed_friendships,
    linked_pairs,
    out_degree,
)
from acquaint.operators.introductions import Introductions
from acquaint.operators.ranking import DEFAULT_K, PAIR_COLUMNS
from acquaint.operators.recommenders import most_mutual_friends
from acquaint.operators.similarity import shared_friend_counts
from acquaint.plans.concurrency import run_concurrently
from acquaint.plans.joins import lookup_join, union_all
from acquaint.plans.lineage import checkpoint
from acquaint.plans.sizes import measure


def accuracy_by_degree(
    edges: DataFrame, truth: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Compute precision and recall per ``degree_band`` (degree rounded down to a power of two)."""
    friends = measure(confirmed_friendships(edges))
    bands = out_degree(friends.frame).selectExpr(
        "src AS user_id", "shiftleft(1L, length(bin(degree)) - 1) AS degree_band"
    )
    banded_truth = checkpoint(
        lookup_join(truth, bands, ["user_id"], "left").fillna(0, ["degree_band"])
    )
    return precision_recall(
        eval_counts(most_mutual_friends(friends, truth, k), banded_truth)
    )


def temporal_backtest(
    edges: DataFrame,
    cutoffs: Sequence[date],
    horizon_months: int = 3,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Recommend from the graph as of each cutoff and evaluate against subsequent friendships.

    Cutoffs are at midnight UTC, and a friendship starts when its second direction is added. The
    snapshots are processed concurrently.
    """
    cutoff_dates = F.lit(sorted(set(cutoffs)))
    confirmed_pairs = linked_pairs(
        edges.where("src != dst AND added_at IS NOT NULL"),
        "min(added_at) FILTER (WHERE src < dst) AS first",
        "min(added_at) FILTER (WHERE src > dst) AS second",
    ).where("forward AND backward")
    start_date_expr = (
        "date_from_unix_date(int(floor(unix_seconds(greatest(first, second)) / 86400)))"
    )
    links = checkpoint(
        to_bidirectional_arcs(
            confirmed_pairs.selectExpr("a", "b", f"{start_date_expr} AS start"), "start"
        )
    )
    new_links = links.withColumn("cutoff", F.explode(cutoff_dates))
    new_links = new_links.where(
        f"start >= cutoff AND start < add_months(cutoff, {horizon_months})"
    )
    key_by_cutoff = "struct(cutoff, {} AS id) AS {}".format

    def recommend_as_of(cutoff: date) -> DataFrame:
        snapshot = links.where(F.col("start") < cutoff).drop("start")
        targets = new_links.where(F.col("cutoff") == cutoff).selectExpr(
            "src AS user_id"
        )
        top_recs = most_mutual_friends(snapshot, targets, k).withColumn(
            "cutoff", F.lit(cutoff)
        )
        return top_recs.selectExpr(
            "rank", "score", *(key_by_cutoff(name, name) for name in PAIR_COLUMNS)
        )

    tasks = [partial(recommend_as_of, cutoff) for cutoff in sorted(set(cutoffs))]
    recs = union_all(run_concurrently(edges.sparkSession, tasks))
    truth = new_links.selectExpr(
        "cutoff", key_by_cutoff("src", "user_id"), key_by_cutoff("dst", "friend_id")
    )
    all_cutoffs = edges.sparkSession.tvf.explode(cutoff_dates).toDF("cutoff")
    return precision_recall(
        all_cutoffs.join(eval_counts(recs, truth), "cutoff", "left").fillna(0)
    )


def closure_rates(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Count unlinked pairs and the fraction that later linked, by number of mutual friends.

    Pairs are aggregated in the tasks that generate them. Pairs around hubs are counted without
    being enumerated, and the few that are already linked, or link later, are looked up separately.
    """
    links = checkpoint(linked_pairs(edges.where("src != dst")))
    friends = measure(to_bidirectional_arcs(links.where("forward AND backward")))
    ever_linked = checkpoint(
        links.selectExpr("a AS user_id", "b AS candidate_id", "true AS was_linked")
        .union(filter_add_events(events).selectExpr(*UNORDERED_PAIR, "false"))
        .groupBy(*PAIR_COLUMNS)
        .agg(F.expr("bool_or(was_linked) AS was_linked"))
    )
    friend_lists = FriendLists(friends)
    if friend_lists.are_short:
        unlinked = friend_lists.pairs(ever_linked).where("was_linked IS NOT TRUE")
        counts = unlinked.selectExpr(
            "n_mutual", "1 AS n_pairs", "nvl2(was_linked, 1, 0) n_linked"
        )
    else:
        corrections = shared_friend_counts(ever_linked, friends).selectExpr(
            "n_mutual",
            "if(was_linked, -1, 0) AS n_pairs",
            "if(was_linked, 0, 1) AS n_linked",
        )
        all_pair_counts = (
            Introductions.through_friends(friends)
            .census()
            .selectExpr("*", "0 AS n_linked")
        )
        counts = all_pair_counts.union(corrections)
    return (
        counts.groupBy("n_mutual")
        .agg(F.expr("sum(n_pairs) AS n_pairs"), F.expr("sum(n_linked) AS n_linked"))
        .where("n_pairs > 0")
        .selectExpr("*", "n_linked / n_pairs AS link_rate")
    )
