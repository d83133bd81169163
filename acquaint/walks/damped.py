"""Damped score propagation that ranks the whole graph for each user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.arguments import require_positive, require_share
from acquaint.functions.scores import double_literal, desc_rounded
from acquaint.operators.graph import distinct_users
from acquaint.plans.joins import lookup_join, cross_join_labels
from acquaint.plans.lineage import checkpoint
from acquaint.plans.ordering import positions
from acquaint.plans.sizes import measure
from acquaint.walks.steps import (
    DEFAULT_RESTART_PROB,
    has_teleport_term,
    propagate_ranks,
    sum_contributions,
    transitions,
)

DEFAULT_DAMPED_ITERATIONS = 2


def rank_damped_walk(
    edges: DataFrame,
    targets: DataFrame,
    follow: float = DEFAULT_RESTART_PROB,
    iterations: int = DEFAULT_DAMPED_ITERATIONS,
) -> DataFrame:
    """Return ``(user_id, node, score, rank)`` for each target and each vertex active at the end.

    The result equals dense ``seed_ranks`` followed by ``rank_contributions``,
    ``sum_contributions`` and ``damp_scores`` in each iteration, with ``follow`` as the damping
    factor, so only vertices that receive a contribution stay active. Since the update is linear,
    it is computed in two parts: one dense walk shared by all users, stored under a null
    ``user_id``, and one sparse walk per user, seeded with a score of 1 at that user.
    """
    require_positive(iterations=iterations)
    require_share(follow=follow)
    transition_probs = measure(transitions(edges))
    users = measure(distinct_users(targets))
    ranks = users.frame.selectExpr("user_id", "user_id AS node", "1D AS score").union(
        transition_probs.frame.select("src").distinct().selectExpr("NULL", "src", "0D")
    )
    damping_expr = f"{double_literal(follow)} * score + if(user_id IS NULL, {double_literal(1 - follow)}, 0) AS score"
    for _ in range(iterations):
        contribution_sums = sum_contributions(propagate_ranks(transition_probs, ranks))
        ranks = checkpoint(
            contribution_sums.selectExpr("user_id", "node", damping_expr)
        )

    shared_scores = ranks.where("user_id IS NULL").selectExpr("node", "score AS shared")
    user_scores = ranks.where("user_id IS NOT NULL").withColumnRenamed("score", "own")
    score = F.when(has_teleport_term(), F.col("shared")).otherwise(0.0) + F.expr(
        "coalesce(own, 0)"
    )
    scores = lookup_join(
        cross_join_labels(shared_scores, users),
        user_scores,
        ["user_id", "node"],
        "left",
    )
    return positions(
        scores.select("user_id", "node", score.alias("score")),
        ["user_id"],
        [desc_rounded(), "node"],
    )
