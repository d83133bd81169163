"""Evaluate recommendation lists and write them with their summary metrics."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.operators.evaluation import precision_recall, evaluate_lists
from acquaint.plans.concurrency import run_concurrently
from acquaint.plans.lineage import checkpoint
from acquaint.plans.sizes import collect_bounded
from acquaint.sources.files import folder_name
from acquaint.sources.sinks import (
    result_path,
    sink_eval_summary,
    sink_lists,
    summary_path,
)
from acquaint.sources.tables import create_literal_table


class EvaluationResults:
    """One recommender's lists for each split's target users, evaluated at one or more values of k.

    Args:
        recs: recommendations up to the largest k; lists for smaller k are prefixes of these.
        truth: ground truth as ``(split_name, user_id, friend_id)``.
        algo: the algorithm name used in the result file names.
        ks: the list lengths to evaluate.
    """

    def __init__(self, recs: DataFrame, truth: DataFrame, algo: str, ks: Sequence[int]):
        self.algo = algo
        self.lists = checkpoint(
            evaluate_lists(recs, truth).orderBy("split_name", "user_id")
        )
        lists_by_k = self.lists.withColumn("k", F.explode(F.lit(sorted(set(ks)))))
        counts = lists_by_k.groupBy("split_name", "k").agg(
            F.expr("sum(n_test) AS test_total"),
            F.expr("sum(least(size(recommended), k)) AS pred_total"),
            F.expr("sum(size(filter(hit_ranks, rank -> rank <= k))) AS hits"),
        )
        metrics = precision_recall(counts)
        rows = [row.asDict() for row in collect_bounded(metrics, "result folders")]
        self.totals = {(row["split_name"], row["k"]): row for row in rows}
        self.metrics = create_literal_table(truth.sparkSession, metrics.schema, rows)

    def writes(self, split: str, k: int, output_dir: str) -> list[Callable[[], str]]:
        """Return the actions that write one split's ``ALGO_result_K`` and ``ALGO_summary_K``."""
        in_split = F.col("split_name") == split
        rec_lists = self.lists.where(in_split).withColumn(
            "recommended", F.slice("recommended", 1, k)
        )
        summary = self.metrics.where(in_split).where(f"k = {k}")
        return [
            partial(sink_lists, rec_lists, result_path(output_dir, self.algo, k)),
            partial(sink_eval_summary, summary, summary_path(output_dir, self.algo, k)),
        ]

    def publish(self, output: str) -> None:
        """Write the results for every split and k under ``output/SPLIT``."""
        actions = [
            action
            for split, k in self.totals
            for action in self.writes(split, k, f"{output}/{folder_name(split)}")
        ]
        run_concurrently(self.lists.sparkSession, actions)
