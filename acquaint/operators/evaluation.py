"""Evaluate recommendations against held-out friendships.

``truth`` has ``user_id`` and ``friend_id``; a null ``friend_id`` marks a user with no held-out
friends. Any other columns, such as ``split_name``, define groups that are evaluated separately.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.functions.scores import percentage
from acquaint.operators.graph import distinct_users
from acquaint.operators.ranking import DEFAULT_K, ranked_lists
from acquaint.plans.joins import cross_join_labels

DEFAULT_KS = (1, 2, 5)

# A function of (edges, targets, k) that returns (user_id, rank, candidate_id, score).
Recommender = Callable[[DataFrame, DataFrame, int], DataFrame]


def get_group_columns(truth: DataFrame) -> list[str]:
    """Return the grouping columns of ``truth``."""
    return [name for name in truth.columns if name not in ("user_id", "friend_id")]


def truth_sets(truth: DataFrame) -> DataFrame:
    """Return each target's sorted, distinct ``friends`` and ``n_tokens``, counting duplicates."""
    return _aggregate_per_target(
        truth,
        "sort_array(collect_set(friend_id)) AS friends",
        "count(friend_id) AS n_tokens",
    )


def truth_sizes(truth: DataFrame) -> DataFrame:
    """Count held-out friends per target, with duplicates, as ``n_test`` (recall's denominator)."""
    return _aggregate_per_target(truth, "count(friend_id) AS n_test")


def mark_hits(recs: DataFrame, truth: DataFrame) -> DataFrame:
    """Return recommendations for each group's targets, flagging held-out friends as ``is_hit``."""
    group_cols = get_group_columns(truth)
    targets = truth.select(*group_cols, "user_id").distinct()
    held_out = truth.distinct().selectExpr(
        *group_cols, "user_id", "friend_id AS candidate_id", "true AS is_hit"
    )
    return (
        recs.join(targets, "user_id")
        .join(held_out, [*group_cols, "user_id", "candidate_id"], "left")
        .selectExpr(*group_cols, *recs.columns, "is_hit IS NOT NULL AS is_hit")
    )


def evaluate_lists(recs: DataFrame, truth: DataFrame) -> DataFrame:
    """Return one row per target with its ``recommended`` list, ``n_test`` and ``hit_ranks``.

    Looking up each held-out friend in the user's list needs only one join and one aggregation.
    """
    rank_expr = "array_position(recommended, friend_id)"
    return _aggregate_per_target(
        ranked_lists(recs, truth),
        "count(friend_id) AS n_test",
        f"sort_array(collect_set({rank_expr}) FILTER (WHERE {rank_expr} > 0)) AS hit_ranks",
    )


def eval_counts(recs: DataFrame, truth: DataFrame) -> DataFrame:
    """Count users, held-out friends, recommendations and hits for each group."""
    grouped = evaluate_lists(recs, truth).groupBy(*get_group_columns(truth))
    return grouped.agg(
        F.expr("count(*) AS n_users"),
        F.expr("coalesce(sum(n_test), 0) AS test_total"),
        F.expr("coalesce(sum(size(recommended)), 0) AS pred_total"),
        F.expr("coalesce(sum(size(hit_ranks)), 0) AS hits"),
    )


def precision_recall(totals: DataFrame) -> DataFrame:
    """Add micro-averaged ``precision_pct`` and ``recall_pct``; a zero denominator yields 0."""
    return totals.withColumns(
        {
            "precision_pct": percentage("hits", "pred_total"),
            "recall_pct": percentage("hits", "test_total"),
        }
    )


def evaluate_recommender(
    recommender: Recommender, edges: DataFrame, truth: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Recommend to every held-out user and return each group's counts, precision and recall."""
    return precision_recall(
        eval_counts(recommender(edges, distinct_users(truth), k), truth)
    )


def evaluate_grid(
    recs: DataFrame,
    truth: DataFrame,
    variants: DataFrame,
    ks: Sequence[int] = DEFAULT_KS,
) -> DataFrame:
    """Counts, precision and recall for every group, variant and list length.

    ``variants`` lists the recommenders being compared, and ``recs`` carries its columns. Lists
    are ranked once to the largest length; a variant that recommends nothing still gets rows.
    """
    group_cols = get_group_columns(truth)
    grid_keys = [*group_cols, *variants.columns, "k"]
    explode_k = f"explode(array({', '.join(map(str, sorted(set(ks))))})) AS k"
    counts = (
        mark_hits(recs, truth)
        .selectExpr("*", explode_k)
        .where("rank <= k")
        .groupBy(*grid_keys)
        .agg(F.expr("count(*) AS pred_total"), F.expr("count_if(is_hit) AS hits"))
    )
    totals = (
        truth_sizes(truth).groupBy(*group_cols).agg(F.expr("sum(n_test) AS test_total"))
    )
    grid = cross_join_labels(totals, variants).selectExpr("*", explode_k)
    return precision_recall(
        grid.join(counts, grid_keys, "left").fillna(
            0, ["test_total", "pred_total", "hits"]
        )
    )


def _aggregate_per_target(truth: DataFrame, *agg_exprs: str) -> DataFrame:
    grouped = truth.where("user_id IS NOT NULL").groupBy(
        *get_group_columns(truth), "user_id"
    )
    return grouped.agg(*map(F.expr, agg_exprs))
