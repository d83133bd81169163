"""Logistic regression on an array column, shared by the acceptance model and the blend."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from acquaint.functions.scores import double_literal


def fit_logistic(examples: DataFrame, n_features: int) -> LogisticRegressionModel:
    """Fit a logistic regression on an array column ``features`` and a boolean ``label``.

    Add-one smoothing (one all-zero example per class) keeps the coefficients finite when the input
    is empty or contains only one class.
    """
    smoothing_df = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {n_features}) AS features", "double(id) AS label"
    )
    train_df = examples.selectExpr("features", "double(label) AS label").union(
        smoothing_df
    )
    estimator = LogisticRegression(
        family="binomial", regParam=1e-4, maxIter=50, tol=1e-4
    )
    return estimator.fit(train_df.withColumn("features", array_to_vector("features")))


def log_odds_sql(model: LogisticRegressionModel) -> str:
    """Build a SQL expression for the model's log-odds from the array column ``features``."""
    weights = model.coefficients.toArray()
    terms = [
        f"{double_literal(weight)} * features[{i}]" for i, weight in enumerate(weights)
    ]
    return f"({' + '.join([double_literal(model.intercept), *terms])})"
