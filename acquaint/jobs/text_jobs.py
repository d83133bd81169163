"""Jobs that read text files and write result files.

Each job writes malformed edge lines to ``output/rejected_lines`` and, if ``strict``, fails with
an error identifying one of them. Rerunning a job overwrites any complete or partial output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acquaint.arguments import require_positive
from acquaint.functions.lines import format_pair_line
from acquaint.jobs.publishing import EvaluationResults
from acquaint.operators.evaluation import Recommender, precision_recall
from acquaint.operators.pairs import (
    count_candidates,
    exclude_friends,
    repeat_candidates,
    two_hop_counts,
)
from acquaint.operators.ranking import DEFAULT_K, PAIR_COLUMNS, sort_by_score
from acquaint.operators.recommenders import recommend_connectors
from acquaint.plans.lineage import checkpoint, tidy
from acquaint.sources.scans import (
    parse_saved_lists,
    scan_edges_int,
    scan_edges_str,
    scan_id_list,
    scan_ground_truth,
)
from acquaint.sources.sinks import (
    write_candidate_counts,
    write_candidate_ids,
    write_scores,
)
from acquaint.sources.tables import write_table
from acquaint.sources.text import read_lines
from acquaint.walks.damped import DEFAULT_DAMPED_ITERATIONS, rank_damped_walk
from acquaint.walks.recommenders import recommend_lazy_walk
from acquaint.walks.steps import DEFAULT_ITERATIONS, DEFAULT_RESTART_PROB

REJECTED_LINES = "rejected_lines"


def run_connectors(
    spark: SparkSession,
    training: str,
    heldout: str,
    output: str,
    k: int = DEFAULT_K,
    strict: bool = False,
) -> DataFrame:
    """Recommend unreciprocated in-neighbors to held-out users and publish ``SPLIT/cf_result_K``.

    Returns each target's recommendations and hit count, with the split's precision and recall.
    """
    return _run_recommender(
        spark, training, heldout, output, "cf", recommend_connectors, k, strict
    )


@tidy
def run_lazy_walk(
    spark: SparkSession,
    training: str,
    heldout: str,
    output: str,
    k: int = DEFAULT_K,
    stay: float = DEFAULT_RESTART_PROB,
    iterations: int = DEFAULT_ITERATIONS,
    strict: bool = False,
    threshold: float = 0.0,
) -> DataFrame:
    """Recommend to held-out users with a lazy random walk and publish ``SPLIT/ppr_result_K``.

    Returns each target's recommendations and hit count, with the split's precision and recall.
    If ``threshold`` is set (e.g. 0.00001), probability mass below it is not propagated, and
    ``output/dropped_mass`` reports each user's dropped mass and how many of their results are
    guaranteed despite the pruning.
    """

    def recommender(edges: DataFrame, targets: DataFrame, k: int) -> DataFrame:
        waves_path = f"{output}/waves"
        recs = recommend_lazy_walk(
            edges, targets, k, stay, iterations, waves_path, threshold
        )
        if threshold:
            certain_count = F.expr("count_if(is_certain) AS n_certain")
            dropped_mass = recs.groupBy("user_id", "dropped_mass").agg(certain_count)
            write_table(dropped_mass, f"{output}/dropped_mass")
        return recs

    return _run_recommender(
        spark, training, heldout, output, "ppr", recommender, k, strict
    )


def run_two_hop_count(
    spark: SparkSession,
    training: str,
    output: str,
    target: int,
    k: int = DEFAULT_K,
    strict: bool = False,
) -> DataFrame:
    """Count and rank one user's friends of friends.

    Writes one line per two-hop path to ``output/candidate_ids``. The ranking is computed by reading
    that output back, so ``output/candidate_counts`` is always consistent with it.
    """
    require_positive(k=k)
    edges = _read_integer_edges(spark, training, output, strict)
    path_counts = two_hop_counts(edges, _create_single_user_df(spark, target))
    non_friends = exclude_friends(path_counts, edges.where(F.col("src") == target))
    id_list = write_candidate_ids(
        repeat_candidates(non_friends), f"{output}/candidate_ids"
    )

    candidates = (
        scan_id_list(spark, id_list).select(F.lit(target), "id").toDF(*PAIR_COLUMNS)
    )
    ranked = checkpoint(sort_by_score(count_candidates(candidates).drop("user_id")))
    write_candidate_counts(ranked, f"{output}/candidate_counts")
    return ranked.withColumns(
        {
            "recommended": F.expr(f"rank <= {k}"),
            "line": format_pair_line("score", "candidate_id"),
        }
    )


def run_damped_walk(
    spark: SparkSession,
    training: str,
    output: str,
    target: int,
    follow: float = DEFAULT_RESTART_PROB,
    iterations: int = DEFAULT_DAMPED_ITERATIONS,
    strict: bool = False,
) -> DataFrame:
    """Rank all nodes for one user by damped propagation and publish ``output/scores``."""
    edges = _read_integer_edges(spark, training, output, strict)
    ranks = rank_damped_walk(
        edges, _create_single_user_df(spark, target), follow, iterations
    )
    ranks = checkpoint(ranks.drop("user_id"))
    write_scores(ranks, f"{output}/scores")
    return ranks


def score_saved_lists(
    spark: SparkSession,
    results: str,
    heldout: str,
    output: str,
    extension: str = ".txt",
) -> DataFrame:
    """Recount the precision and recall of every ``SPLIT/ALGO_result_K`` file below ``results``.

    Writes the table ``output/metrics`` and names the files that don't fit the pattern in
    ``output/unrecognized_files``. Folders published by this package have an empty ``extension``.
    """
    saved_lists = checkpoint(parse_saved_lists(read_lines(spark, results), extension))
    unrecognized_files = (
        saved_lists.where("k IS NULL")
        .groupBy("file_name")
        .agg(F.expr("count(*) AS n_lines"))
    )
    write_table(unrecognized_files, f"{output}/unrecognized_files")

    truth = scan_ground_truth(spark, heldout).dropna()
    truth = checkpoint(truth.groupBy(*truth.columns).agg(F.expr("count(*) AS copies")))
    file_columns = ["file_name", "split_name", "algo", "k"]
    counts = (
        saved_lists.where("k IS NOT NULL")
        .selectExpr(*file_columns, "user_id", "explode_outer(listed) AS friend_id")
        .distinct()
        .join(truth, ["split_name", "user_id", "friend_id"], "left")
        .groupBy(*file_columns)
        .agg(F.expr("count(friend_id) AS pred_total"), F.expr("count(copies) AS hits"))
    )
    totals = truth.groupBy("split_name").agg(F.expr("sum(copies) AS held_out"))
    metrics = counts.join(totals, "split_name", "left").selectExpr(
        *file_columns, "coalesce(held_out, 0) AS test_total", "pred_total", "hits"
    )
    return write_table(precision_recall(metrics), f"{output}/metrics")


def _run_recommender(
    spark: SparkSession,
    training: str,
    heldout: str,
    output: str,
    algo: str,
    recommender: Recommender,
    k: int,
    strict: bool,
) -> DataFrame:
    require_positive(k=k)
    edges = scan_edges_str(
        spark, training, quarantine=f"{output}/{REJECTED_LINES}", strict=strict
    )
    truth = scan_ground_truth(spark, heldout)
    results = EvaluationResults(recommender(edges, truth, k), truth, algo, [k])
    results.publish(output)
    return results.lists.join(results.metrics.drop("hits"), "split_name").selectExpr(
        "split_name",
        "user_id",
        "recommended",
        "n_test",
        "bigint(size(hit_ranks)) AS hits",
        "precision_pct",
        "recall_pct",
    )


def _read_integer_edges(
    spark: SparkSession, training: str, output: str, strict: bool
) -> DataFrame:
    quarantine_path = f"{output}/{REJECTED_LINES}"
    return scan_edges_int(spark, training, quarantine=quarantine_path, strict=strict)


def _create_single_user_df(spark: SparkSession, user_id: int) -> DataFrame:
    return spark.sql("SELECT bigint(:user_id) AS user_id", {"user_id": user_id})
