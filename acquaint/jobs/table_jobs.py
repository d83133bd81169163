"""Jobs that run recommenders on an edge table and evaluate them against a held-out table.

Each job validates its inputs and writes edge rows with a missing id to ``output/rejected_edges``.
Rerunning a job overwrites its previous output, whether complete or partial.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.functions.lines import SUMMARY_COLUMNS
from acquaint.jobs.publishing import EvaluationResults
from acquaint.operators.evaluation import DEFAULT_KS, Recommender
from acquaint.operators.graph import HAS_BOTH_IDS
from acquaint.operators.ranking import DEFAULT_K
from acquaint.operators.recommenders import (
    recommend_common_friends,
    recommend_connectors,
)
from acquaint.plans.concurrency import run_concurrently
from acquaint.plans.joins import union_all
from acquaint.plans.lineage import checkpoint, tidy
from acquaint.sources.tables import resolve_id_type, require_columns, write_table
from acquaint.walks.everyone import approximate_ppr
from acquaint.walks.recommenders import recommend_lazy_walk, recommend_ppr
from acquaint.walks.steps import DEFAULT_ITERATIONS, DEFAULT_RESTART_PROB


def run_common_friends(
    edges: DataFrame, heldout: DataFrame, output: str, k: int = DEFAULT_K
) -> DataFrame:
    """Recommend by mutual friends for the held-out users and write ``SPLIT/common_result_K``.

    Returns every recommendation with its split and an ``is_hit`` flag.
    """
    return _run_recommender(
        edges, heldout, output, "common", recommend_common_friends, k
    )


@tidy
def run_personalized_pagerank(
    edges: DataFrame,
    heldout: DataFrame,
    output: str,
    k: int = DEFAULT_K,
    restart: float = DEFAULT_RESTART_PROB,
    iterations: int = DEFAULT_ITERATIONS,
    tolerance: float = 0.0,
) -> DataFrame:
    """Recommend by personalized PageRank and write ``SPLIT/pagerank_result_K``.

    Returns every recommendation with its split and an ``is_hit`` flag. Exact scores cost
    O(users * arcs). A nonzero ``tolerance``, such as 0.01, approximates them at a cost linear in
    the graph size.
    """
    exact_ppr = partial(recommend_ppr, progress=f"{output}/waves")
    ppr_fn = partial(approximate_ppr, tolerance=tolerance) if tolerance else exact_ppr
    recommender = partial(ppr_fn, restart=restart, iterations=iterations)
    return _run_recommender(edges, heldout, output, "pagerank", recommender, k)


@tidy
def run_evaluation_grid(
    edges: DataFrame, heldout: DataFrame, output: str, ks: Sequence[int] = DEFAULT_KS
) -> DataFrame:
    """Evaluate the connector and lazy walk recommenders for every split and k, and return metrics.

    Each recommender runs once, for the users of all splits at the largest k.
    """
    truth = validate_inputs(edges, heldout, output)
    lazy_walk = partial(recommend_lazy_walk, progress=f"{output}/waves")
    recommenders = {"cf": recommend_connectors, "ppr": lazy_walk}

    def evaluate(algo: str) -> DataFrame:
        recs = recommenders[algo](edges, truth, max(ks))
        results = EvaluationResults(recs, truth, algo, ks)
        results.publish(output)
        return results.metrics.withColumn("algo", F.lit(algo))

    metrics = run_concurrently(
        edges.sparkSession, [partial(evaluate, algo) for algo in recommenders]
    )
    return union_all(metrics).select("split_name", "algo", "k", *SUMMARY_COLUMNS)


def validate_inputs(edges: DataFrame, heldout: DataFrame, output: str) -> DataFrame:
    """Validate both schemas, quarantine edges with a missing id and return valid held-out rows."""
    require_columns(heldout, "the held-out table", "split_name")
    edge_id_type = resolve_id_type(edges, "the edge table", "src", "dst")
    if (
        resolve_id_type(heldout, "the held-out table", "user_id", "friend_id")
        != edge_id_type
    ):
        raise ValueError(
            "the edge table and the held-out table must have the same id type"
        )
    write_table(edges.where(f"NOT ({HAS_BOTH_IDS})"), f"{output}/rejected_edges")
    return heldout.where("user_id IS NOT NULL").select(
        "split_name", "user_id", "friend_id"
    )


def _run_recommender(
    edges: DataFrame,
    heldout: DataFrame,
    output: str,
    algo: str,
    recommender: Recommender,
    k: int,
) -> DataFrame:
    truth = validate_inputs(edges, heldout, output)
    recs = checkpoint(recommender(edges, truth, k))
    results = EvaluationResults(recs, truth, algo, [k])
    results.publish(output)
    return results.lists.join(recs, "user_id").selectExpr(
        "split_name", *recs.columns, "array_contains(hit_ranks, rank) AS is_hit"
    )
