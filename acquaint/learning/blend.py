"""Train an ensemble that blends the scores of several models."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acquaint.learning.logistic import fit_logistic, log_odds_sql
from acquaint.operators.evaluation import mark_hits
from acquaint.operators.graph import distinct_users
from acquaint.operators.ranking import (
    DEFAULT_K,
    PAIR_COLUMNS,
    top_k_per_user,
    clean_scores,
)
from acquaint.operators.recommenders import RECOMMENDATION_COLUMNS
from acquaint.plans.joins import lookup_join
from acquaint.plans.lineage import checkpoint
from acquaint.plans.ordering import positions
from acquaint.plans.sizes import MeasuredTable, measure
from acquaint.sources.files import reserve_output_dir
from acquaint.sources.tables import write_table

# Features each model contributes for a pair it scores: a presence indicator and the scaled score.
FEATURE_EXPRESSIONS = (
    "1",
    "asinh(least(greatest((score - middle) / spread, -1e9), 1e9))",
)


class Blend:
    """A logistic regression over model scores, each scaled by median and interquartile range."""

    def __init__(self, scales: MeasuredTable, model: LogisticRegressionModel):
        self._scales, self._model = scales, model

    @classmethod
    def learn(cls, scores: DataFrame, truth: DataFrame) -> "Blend":
        """Fit on the scored candidates of the users in ``truth``, with held-out friends as positives."""
        training = checkpoint(_filter_scores_by_users(scores, truth))
        quartiles = training.groupBy("model").agg(
            F.expr("percentile_approx(score, array(0.25, 0.5, 0.75)) AS q")
        )
        scales = measure(
            positions(quartiles, [], ["model"], "slot").selectExpr(
                "model",
                "slot",
                "q[1] AS middle",
                "if(q[2] > q[0], q[2] - q[0], 1) AS spread",
            )
        )
        examples = mark_hits(
            _build_features(training, scales), truth.select("user_id", "friend_id")
        )
        examples = checkpoint(examples.selectExpr("features", "is_hit AS label"))
        return cls(
            scales,
            fit_logistic(examples, len(_slots(scales)) * len(FEATURE_EXPRESSIONS)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Blend":
        """Load a blend written by ``save``."""
        scales = measure(spark.read.parquet(f"{path}/scales"))
        return cls(scales, LogisticRegressionModel.load(f"{path}/model"))

    def save(self, path: str) -> None:
        """Write the scaling parameters and the model under ``path``."""
        scales = write_table(self._scales.frame, f"{path}/scales")
        self._model.write().overwrite().save(
            reserve_output_dir(scales.sparkSession, f"{path}/model")
        )

    def recommend(
        self, scores: DataFrame, targets: DataFrame, k: int = DEFAULT_K
    ) -> DataFrame:
        """Return each target's top ``k`` by log-odds, among the candidates scored by any model."""
        features_df = _build_features(
            _filter_scores_by_users(scores, targets), self._scales
        )
        blended = features_df.selectExpr(
            *PAIR_COLUMNS, f"{log_odds_sql(self._model)} AS score"
        )
        return top_k_per_user(blended, k).select(*RECOMMENDATION_COLUMNS)


def run_blend(
    scores: DataFrame,
    training: DataFrame,
    targets: DataFrame,
    output: str,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Fit a blend on the held-out table ``training``, save it to ``output/blend`` and recommend."""
    blend = Blend.learn(scores, training)
    blend.save(f"{output}/blend")
    return blend.recommend(scores, targets, k)


def _filter_scores_by_users(scores: DataFrame, users: DataFrame) -> DataFrame:
    return clean_scores(
        lookup_join(scores, distinct_users(users), ["user_id"], "left_semi")
    )


def _slots(scales: MeasuredTable) -> range:
    return range(1, max(scales.rows, 1) + 1)


def _build_features(scores: DataFrame, scales: MeasuredTable) -> DataFrame:
    features_sql = ", ".join(
        f"sum(if(slot = {slot}, double({feature}), 0))"
        for slot in _slots(scales)
        for feature in FEATURE_EXPRESSIONS
    )
    scores_with_scales = lookup_join(scores, measure(scales), ["model"], "left")
    return scores_with_scales.groupBy(*PAIR_COLUMNS).agg(
        F.expr(f"array({features_sql}) AS features")
    )
