"""PageRank scores for every vertex: global, and personalised to a given error tolerance."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.arguments import require_positive, require_share
from acquaint.functions.scores import double_literal
from acquaint.operators.graph import distinct_users
from acquaint.plans.joins import lookup_join
from acquaint.plans.lineage import (
    checkpoint,
    observed,
    release,
    rolling_store,
    spool,
    tidy,
)
from acquaint.plans.routes import STEPS_PER_CHECKPOINT, MessageRouter
from acquaint.plans.sizes import measure
from acquaint.walks.packs import Packs, seat_users
from acquaint.walks.steps import DEFAULT_ITERATIONS, DEFAULT_RESTART_PROB, transitions

# Maximum number of steps between progress reports.
STEPS_PER_STAGE = 15


@tidy
def global_pagerank(
    edges: DataFrame,
    restart: float = DEFAULT_RESTART_PROB,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Return ``(user_id, score)`` for every arc endpoint; the scores sum to 1.

    Mass from restarts and dangling nodes is redistributed uniformly. Its total is a single
    number, collected as an observed metric while each iteration is checkpointed.
    """
    require_positive(iterations=iterations)
    require_share(restart=restart)
    transition_df = checkpoint(transitions(edges))
    # Zero-weight self-loops keep vertices without incoming arcs in the state.
    nodes = measure(
        transition_df.selectExpr("explode(array(src, dst)) AS node").distinct()
    )
    num_nodes = max(nodes.rows, 1)
    store = rolling_store()
    ranks = nodes.frame.selectExpr("node", f"{double_literal(1 / num_nodes)} AS score")
    with MessageRouter(
        transition_df.union(nodes.frame.selectExpr("node", "node", "0D"))
    ) as router:
        incoming_score = F.expr(
            f"{double_literal(1 - restart)} * sum(score * share) AS score"
        )
        for _ in range(iterations):
            ranks, metrics = observed(
                router.send(ranks).groupBy("node").agg(incoming_score),
                store,
                mass="sum(score)",
            )
            teleport_score = (1 - (metrics["mass"] or 0)) / num_nodes
            ranks = ranks.selectExpr(
                "node", f"score + {double_literal(teleport_score)} AS score"
            )
    return ranks.toDF("user_id", "score")


@dataclass(frozen=True)
class ConvergenceState:
    """The result of one stage of ``iterate_until_converged``.

    ``visits`` is ``(user_id, node, score)`` before normalisation. After ``normalize_scores``, the
    L1 error of each user's scores is at most ``error``. ``visits`` stays materialised only until
    the next stage is requested.
    """

    visits: DataFrame
    error: float


def iterate_until_converged(
    edges: DataFrame,
    targets: DataFrame,
    tolerance: float,
    restart: float = DEFAULT_RESTART_PROB,
    initial_scores: DataFrame | None = None,
    by_residual: bool = False,
) -> Iterator[ConvergenceState]:
    """Iterate personalised PageRank, yielding progress, until its error is within ``tolerance``.

    Returning the mass of dangling nodes to the user only rescales the stationary scores, so that
    mass is dropped here and restored by ``normalize_scores``, which at most doubles the relative
    error. Each step contracts the distance to the fixed point by a factor of ``1 - restart``, so
    the change over a stage bounds the error. To warm-start, pass any earlier ``visits`` as
    ``initial_scores``, even from an older graph; the closer they are, the fewer steps are needed.

    With ``by_residual``, the last stage is a single step. Its error bound then also holds on a
    modified graph, after adding the result of ``compute_drift_bound``.
    """
    if not (0 < restart < 1 and 0 < tolerance < 1):
        raise ValueError("restart and tolerance must lie strictly between 0 and 1")
    transition_table = measure(transitions(edges), spool)
    users = measure(distinct_users(targets))
    damping = 1 - restart
    packs = Packs(seat_users(users, transition_table.frame))
    restart_mass = checkpoint(packs.at_home(restart))
    state = checkpoint(
        restart_mass if initial_scores is None else packs.pack(initial_scores)
    )
    steps = STEPS_PER_STAGE if initial_scores is None else STEPS_PER_CHECKPOINT
    store = rolling_store()
    with MessageRouter(transition_table) as router:
        while True:
            prev_state = state
            for step in range(1, steps + 1):
                contribs = packs.scaled(
                    router.send(state), f"{double_literal(damping)} * share"
                )
                state = packs.total(contribs, restart_mass)
                if step % STEPS_PER_CHECKPOINT == 0 and step < steps:
                    state = store(state)
            state = checkpoint(state)
            contraction = damping**steps
            error = (
                2
                * _max_relative_change(packs, prev_state, state)
                * contraction
                / (1 - contraction)
            )
            release(prev_state)
            yield ConvergenceState(packs.unpack(state), error)
            if error <= tolerance and (steps == 1 or not by_residual):
                return
            steps = min(
                STEPS_PER_STAGE,
                _estimate_remaining_steps(max(error, tolerance), tolerance, restart),
            )


def compute_drift_bound(
    scores: DataFrame, adjacency_diff: DataFrame, restart: float = DEFAULT_RESTART_PROB
) -> float:
    """Return an upper bound on the L1 error that edge changes add to any user's ``scores``.

    ``adjacency_diff`` is ``(src, was_present, present)`` for all arcs of the vertices whose arcs
    changed. One step reroutes a fraction of such a vertex's score, which counts at both the old
    and the new destination. Later steps amplify that by at most ``1 / restart``, and normalising
    at most doubles it.
    """
    max_degree = "greatest(count_if(was_present), count_if(present))"
    rerouted = F.expr(
        f"1 - try_divide(count_if(was_present AND present), {max_degree}) AS rerouted"
    )
    affected_scores = lookup_join(
        scores,
        adjacency_diff.groupBy(F.col("src").alias("node")).agg(rerouted),
        ["node"],
    )
    rerouted_mass = affected_scores.groupBy("user_id").agg(
        F.expr("sum(score * rerouted) AS mass")
    )
    return (
        4
        * (1 - restart)
        / restart
        * (rerouted_mass.agg(F.max("mass")).first()[0] or 0.0)
    )


def normalize_scores(scores: DataFrame) -> DataFrame:
    """Scale each user's scores so that they sum to 1."""
    totals = scores.groupBy("user_id").agg(F.expr("sum(score) AS total"))
    scaled = lookup_join(scores, totals, ["user_id"]).withColumn(
        "score", F.expr("score / total")
    )
    return scaled.select(*scores.columns)


def _estimate_remaining_steps(error: float, tolerance: float, restart: float) -> int:
    return max(1, math.ceil(math.log(tolerance / error, 1 - restart)))


def _max_relative_change(packs: Packs, before: DataFrame, after: DataFrame) -> float:
    """Return the largest per-user L1 distance between two states, relative to that user's mass."""
    deltas = packs.total(after, packs.scaled(before, "-1"))
    combined = deltas.selectExpr("*", "true AS is_move").union(
        after.selectExpr("*", "false")
    )
    change_exprs = [
        f"try_divide(sum(abs({col})) FILTER (WHERE is_move), sum({col}) FILTER (WHERE NOT is_move))"
        for col in packs.columns
    ]
    per_pack = combined.groupBy("pack").agg(
        F.expr(f"greatest(0D, {', '.join(change_exprs)}) AS change")
    )
    return per_pack.agg(F.max("change")).first()[0] or 0.0
