"""Predict whether a user will accept a friend suggestion."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.learning.logistic import fit_logistic, log_odds_sql
from acquaint.operators.graph import friendships
from acquaint.operators.ranking import PAIR_COLUMNS
from acquaint.operators.similarity import link_features
from acquaint.plans.concurrency import run_concurrently
from acquaint.plans.joins import lookup_join
from acquaint.plans.lineage import checkpoint
from acquaint.plans.ordering import positions
from acquaint.sources.files import reserve_output_dir
from acquaint.sources.tables import write_table

PREDICTION_COLUMNS = ("suggestion_id", *PAIR_COLUMNS, "probability")

FEATURE_EXPRESSIONS = (
    "ln(1 + n_mutual)",
    "ln(1 + adamic_adar)",
    "sqrt(resource_allocation)",
    "sqrt(jaccard)",
    "ln(1 + user_degree)",
    "ln(1 + candidate_degree)",
    "are_friends",
    "user_id = candidate_id",
)


def learn_acceptance(
    suggestions: DataFrame, edges: DataFrame, output: str, cutoff: datetime
) -> DataFrame:
    """Train on labelled suggestions shown before ``cutoff`` and score those shown from then on.

    Saves the model to ``output/model`` and its metrics on the later labels to ``output/quality``.
    Returns ``(suggestion_id, user_id, candidate_id, probability)``.
    """
    features_df = checkpoint(_with_features(suggestions, edges))
    is_before_cutoff = F.col("shown_at") < cutoff
    train_df = features_df.where(is_before_cutoff).where("accepted IS NOT NULL")
    model = fit_logistic(
        train_df.withColumnRenamed("accepted", "label"), len(FEATURE_EXPRESSIONS)
    )
    predictions = _predict_probability(features_df.where(~is_before_cutoff), model)
    run_concurrently(
        edges.sparkSession,
        [
            lambda: model.write()
            .overwrite()
            .save(reserve_output_dir(edges.sparkSession, f"{output}/model")),
            lambda: write_table(evaluate_predictions(predictions), f"{output}/quality"),
        ],
    )
    return predictions.select(*PREDICTION_COLUMNS)


def score_suggestions(
    suggestions: DataFrame, edges: DataFrame, output: str
) -> DataFrame:
    """Score suggestions with the model that ``learn_acceptance`` saved in ``output``."""
    model = LogisticRegressionModel.load(f"{output}/model")
    return _predict_probability(_with_features(suggestions, edges), model).select(
        *PREDICTION_COLUMNS
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute ``n_labelled``, the exact ROC ``auc`` and the ``mean_squared_error``.

    AUC is derived from the mean rank of the accepted rows, using average ranks for ties.
    """
    labelled = predictions.where("accepted IS NOT NULL")
    tie_groups = (
        positions(labelled, [], ["probability", "suggestion_id"])
        .groupBy("probability")
        .agg(
            F.expr("avg(rank) AS rank"),
            F.expr("count_if(accepted) AS yes"),
            F.expr("count_if(NOT accepted) AS no"),
        )
    )
    mean_rank = "try_divide(sum(yes * rank), sum(yes))"
    squared_errors = "sum(yes * pow(1 - probability, 2) + no * pow(probability, 2))"
    return tie_groups.selectExpr(
        "coalesce(sum(yes + no), 0) AS n_labelled",
        f"try_divide({mean_rank} - (sum(yes) + 1) / 2, sum(no)) AS auc",
        f"{squared_errors} / sum(yes + no) AS mean_squared_error",
    )


def _with_features(suggestions: DataFrame, edges: DataFrame) -> DataFrame:
    valid_df = suggestions.dropna(subset=PAIR_COLUMNS)
    features_sql = ", ".join(
        f"coalesce(double({feature}), 0)" for feature in FEATURE_EXPRESSIONS
    )
    return lookup_join(
        valid_df, link_features(valid_df, friendships(edges)), PAIR_COLUMNS, "left"
    ).selectExpr(*suggestions.columns, f"array({features_sql}) AS features")


def _predict_probability(
    features_df: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    return features_df.selectExpr(
        "* EXCEPT (features)", f"1 / (1 + exp(-{log_odds_sql(model)})) AS probability"
    )
