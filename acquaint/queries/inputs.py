"""Readers that load the standard tables in the formats expected by operators and jobs."""

from pyspark.sql import DataFrame, SparkSession

from acquaint.operators.ranking import clean_scores
from acquaint.plans.lineage import new_work_dir
from acquaint.sources.tables import read_table
from acquaint.sources.text import unpack_lines
from acquaint.streaming.base import replay_as_stream


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the edges of the training graph."""
    return read_table(spark, data_dir, "edges")


def read_heldout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the friendships held out from the training graph, labeled by split."""
    return read_table(spark, data_dir, "heldout_links")


def read_chosen_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the target users selected for full rankings."""
    return read_table(spark, data_dir, "target_users")


def link_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the graph's change feed of link add and remove events."""
    return read_table(spark, data_dir, "link_events")


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the candidate scores produced by external models."""
    return read_table(spark, data_dir, "candidate_scores")


def read_scores_as_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid candidate scores as random-walk state, with one walk per model and user."""
    return clean_scores(scores(spark, data_dir)).withColumnRenamed(
        "candidate_id", "node"
    )


def export_text_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Export the lines in ``table_name`` as text files in a new directory and return its path."""
    lines = read_table(spark, data_dir, table_name)
    return unpack_lines(lines, lines.columns[0], new_work_dir(spark, table_name))


def read_feed_stream(
    spark: SparkSession, data_dir: str, table_name: str, arrival: str = "arrived_at"
) -> DataFrame:
    """Replay a stored feed as a stream, ordered by the ``arrival`` column."""
    return replay_as_stream(
        read_table(spark, data_dir, table_name),
        arrival,
        new_work_dir(spark, table_name),
    )
