"""Queries that train a model and run inference in a single call."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from acquaint.learning import acceptance, blend, embeddings, factors, supervised_walk
from acquaint.plans.lineage import new_work_dir
from acquaint.queries import inputs
from acquaint.sources.tables import read_table

ACCEPTANCE_CUTOFF = datetime(2025, 1, 22, tzinfo=timezone.utc)
TRAINING_SPLIT = "split1"
TESTING_SPLIT = "split2"


def learned_acceptance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on suggestions before the cutoff and predict acceptance probability for later ones."""
    return acceptance.learn_acceptance(
        read_table(spark, data_dir, "suggestions"),
        inputs.edges(spark, data_dir),
        new_work_dir(spark, "acceptance"),
        ACCEPTANCE_CUTOFF,
    )


def learned_score_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a blend of all model scores on the training split and recommend for the test split."""
    return blend.run_blend(
        inputs.scores(spark, data_dir),
        training=_load_heldout_split(spark, data_dir, TRAINING_SPLIT),
        targets=_load_heldout_split(spark, data_dir, TESTING_SPLIT).select("user_id"),
        output=new_work_dir(spark, "blend"),
    )


def factor_model_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a latent factor model on confirmed friendships and recommend for the held-out users."""
    edges = inputs.edges(spark, data_dir)
    targets = inputs.read_heldout(spark, data_dir)
    return factors.run_factor_model(
        edges, targets.select("user_id"), new_work_dir(spark, "factors")
    )


def user_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 32-dimensional embedding for each user with a confirmed friend."""
    edges = inputs.edges(spark, data_dir)
    heldout = inputs.read_heldout(spark, data_dir)
    return embeddings.run_embeddings(edges, heldout, new_work_dir(spark, "embeddings"))


def supervised_walk_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn PageRank edge weights on the training split and recommend for the test split."""
    return supervised_walk.run_supervised_walk(
        inputs.edges(spark, data_dir),
        training=_load_heldout_split(spark, data_dir, TRAINING_SPLIT),
        testing=_load_heldout_split(spark, data_dir, TESTING_SPLIT),
        output=new_work_dir(spark, "supervised-walk"),
    )


def _load_heldout_split(
    spark: SparkSession, data_dir: str, split_name: str
) -> DataFrame:
    return (
        inputs.read_heldout(spark, data_dir)
        .where(f"split_name = '{split_name}'")
        .drop("split_name")
    )
