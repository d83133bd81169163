"""Metrics for comparing models by their scores: ``(model, user_id, candidate_id, score)``.

``truth`` is ``(split_name, user_id, friend_id)``. Every split and model gets a row, even if the
model scores none of the split's users.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.operators.evaluation import mark_hits, truth_sizes
from acquaint.operators.ranking import (
    DEFAULT_K,
    collect_in_rank_order,
    top_k_per_model,
    top_k_per_user,
    clean_scores,
)
from acquaint.plans.joins import cross_join_labels
from acquaint.plans.lineage import checkpoint
from acquaint.plans.sizes import MeasuredTable, measure

TARGET_KEYS = ["split_name", "user_id"]
SPLIT_MODEL_KEYS = ["split_name", "model"]


def ranking_quality(
    scores: DataFrame, truth: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Compute hit rate, MRR, MAP and NDCG at ``k``, averaged over each split's target users."""
    truth = checkpoint(truth.dropna().distinct())
    labeled_recs, models = _mark_model_hits(scores, truth, k)
    truth_counts = truth_sizes(truth)
    hits = labeled_recs.where("is_hit").groupBy(*TARGET_KEYS, "model")
    hit_ranks = hits.agg(F.expr("sort_array(collect_list(rank)) AS ranks")).join(
        truth_counts, TARGET_KEYS
    )

    def build_dcg_expr(ranks: str) -> str:
        return f"aggregate({ranks}, 0D, (total, r) -> total + 1 / log2(r + 1))"

    max_hits = f"least(n_test, {k})"
    precision_sum = (
        "aggregate(ranks, 0D, (total, r) -> total + array_position(ranks, r) / r)"
    )
    metrics = {
        "hit_rate": "1",
        "mrr": "1 / ranks[0]",
        "mean_ap": f"{precision_sum} / {max_hits}",
        "ndcg": f"{build_dcg_expr('ranks')} / {build_dcg_expr(f'sequence(1, {max_hits})')}",
    }
    metric_sums = hit_ranks.groupBy(*SPLIT_MODEL_KEYS).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in metrics.items())
    )
    split_models = cross_join_labels(
        truth_counts.groupBy("split_name").agg(F.expr("count(*) AS n_users")), models
    )
    mean_exprs = [f"coalesce({name}, 0) / n_users AS {name}" for name in metrics]
    return split_models.join(metric_sums, SPLIT_MODEL_KEYS, "left").selectExpr(
        *SPLIT_MODEL_KEYS, "n_users", *mean_exprs
    )


def head_to_head(scores: DataFrame, truth: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Count wins, draws and shared recommendations for each split and pair of models.

    A model wins a target user if it has more hits for that user than the other model. Wins are
    computed as the users with a hit, minus those for whom the other model has at least as many.
    """
    labeled_recs, models = _mark_model_hits(scores, truth, k)
    labeled_recs = checkpoint(labeled_recs)
    hits = (
        labeled_recs.where("is_hit")
        .groupBy(*TARGET_KEYS, "model")
        .agg(F.expr("count(*) AS hits"))
    )
    pair_keys = ["split_name", "model_a", "model_b"]
    non_win_counts = (
        _model_pairs(hits, TARGET_KEYS)
        .groupBy(*pair_keys)
        .agg(
            F.expr("count_if(hits_a <= hits_b) AS held_a"),
            F.expr("count_if(hits_b <= hits_a) AS held_b"),
        )
    )
    recs = labeled_recs.select(*TARGET_KEYS, "candidate_id", "is_hit", "model")
    overlap_counts = (
        _model_pairs(recs, [*TARGET_KEYS, "candidate_id", "is_hit"])
        .groupBy(*pair_keys)
        .agg(
            F.expr("count(*) AS shared_picks"),
            F.expr("count_if(is_hit) AS shared_hits"),
        )
    )
    split_sizes = (
        truth_sizes(truth).groupBy("split_name").agg(F.expr("count(*) AS n_users"))
    )
    hit_user_counts = hits.groupBy(*SPLIT_MODEL_KEYS).agg(F.expr("count(*) AS served"))
    model_stats = checkpoint(
        cross_join_labels(split_sizes, models).join(
            hit_user_counts, SPLIT_MODEL_KEYS, "left"
        )
    )
    return (
        _model_pairs(model_stats, ["split_name", "n_users"])
        .join(non_win_counts, pair_keys, "left")
        .join(overlap_counts, pair_keys, "left")
        .fillna(0)
        .selectExpr("*", "served_a - held_a AS wins_a", "served_b - held_b AS wins_b")
        .selectExpr("*", "n_users - wins_a - wins_b AS draws")
        .select(*pair_keys, "wins_a", "wins_b", "draws", "shared_picks", "shared_hits")
    )


def recall_intervals(
    scores: DataFrame,
    truth: DataFrame,
    k: int = DEFAULT_K,
    confidence: float = 0.95,
    replicates: int = 20_000,
    seed: int = 1,
) -> DataFrame:
    """Compute each model's recall and its bootstrap confidence interval over a split's targets.

    Target users with the same number of hits and held-out friends are interchangeable. Spark
    aggregates them into a small histogram, so each resample is a single multinomial draw over it.
    """
    truth = truth.dropna()
    labeled_recs, models = _mark_model_hits(scores, truth, k)
    hits = labeled_recs.groupBy(*TARGET_KEYS, "model").agg(
        F.expr("count_if(is_hit) AS hits")
    )
    histogram = (
        cross_join_labels(truth_sizes(truth), models)
        .join(hits, [*TARGET_KEYS, "model"], "left")
        .groupBy(*SPLIT_MODEL_KEYS, "n_test", F.expr("coalesce(hits, 0) AS hits"))
        .agg(F.expr("count(*) AS users"))
    )

    def bootstrap_recall(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        sorted_group = group.sort_values(["n_test", "hits"])
        n_test, n_hits, user_counts = (
            sorted_group[["n_test", "hits", "users"]].to_numpy().T
        )
        n_users = user_counts.sum()
        samples = np.random.default_rng(seed).multinomial(
            n_users, user_counts / n_users, replicates
        )
        recalls = samples @ n_hits / (samples @ n_test) * 100
        bounds = np.quantile(recalls, [(1 - confidence) / 2, (1 + confidence) / 2])
        return pd.DataFrame(
            [(*key, user_counts @ n_hits / (user_counts @ n_test) * 100, *bounds)]
        )

    schema = "split_name string, model string, recall_pct double, low_pct double, high_pct double"
    return histogram.groupBy(*SPLIT_MODEL_KEYS).applyInPandas(bootstrap_recall, schema)


def exposure_metrics(scores: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Compute list diversity and candidate exposure inequality for each model.

    The Gini coefficient is computed from the exposure histogram: a candidate's exposure is added
    once for each less exposed candidate and subtracted once for each more exposed candidate.
    """
    valid_scores = checkpoint(clean_scores(scores))
    recs = checkpoint(top_k_per_user(valid_scores, k, by=["model"]))
    diversity = (
        recs.groupBy("model", "user_id")
        .agg(F.expr(f"{collect_in_rank_order('candidate_id')} AS list"))
        .groupBy("model")
        .agg(
            F.expr("count(*) AS n_users"),
            F.expr("count(DISTINCT list) AS n_distinct_lists"),
        )
    )
    histogram = (
        valid_scores.unionByName(recs, allowMissingColumns=True)
        .groupBy("model", "candidate_id")
        .agg(F.expr("count(rank) AS exposure"))
        .groupBy("model", "exposure")
        .agg(F.expr("count(*) AS n"), F.expr("min(candidate_id) AS smallest"))
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY model ORDER BY exposure) AS up_to",
            "sum(n) OVER (PARTITION BY model ORDER BY exposure DESC) AS down_to",
        )
    )
    exposure_stats = histogram.groupBy("model").agg(
        F.expr("sum(n) AS n_candidates"),
        F.expr("sum(if(exposure > 0, n, 0)) AS n_shown"),
        F.expr("max_by(smallest, exposure) AS top_candidate_id"),
        F.expr("max(exposure) AS top_exposure"),
        F.expr(
            "sum(double(n) * exposure * (up_to - down_to)) / sum(n) / sum(n * exposure) AS gini"
        ),
    )
    return diversity.join(exposure_stats, "model")


def _mark_model_hits(
    scores: DataFrame, truth: DataFrame, k: int
) -> tuple[DataFrame, MeasuredTable]:
    recs = checkpoint(top_k_per_model(scores, k))
    return mark_hits(recs, truth), measure(recs.select("model").distinct())


def _model_pairs(df: DataFrame, keys: list[str]) -> DataFrame:
    """Self-join on ``keys`` to pair up models. Each key must have at most one row per model."""
    value_columns = [name for name in df.columns if name not in keys]
    left, right = (
        df.selectExpr(*keys, *(f"{c} AS {c}_{suffix}" for c in value_columns))
        for suffix in "ab"
    )
    return left.join(right, keys).where("model_a < model_b")
