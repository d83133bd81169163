"""Run a batch job from the command line.

Each job's options are derived from its function's parameters. Tables are passed as Parquet paths.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from acquaint.jobs import (
    launcher,
    loading,
    maintenance,
    sharding,
    table_jobs,
    text_jobs,
)
from acquaint.learning import acceptance, blend, embeddings, factors, supervised_walk
from acquaint.operators.hindsight import replay_suggestions
from acquaint.plans.lineage import Workspace
from acquaint.session import build_session

JOBS: dict[str, Callable[..., DataFrame]] = {
    "connectors": text_jobs.run_connectors,
    "lazy-walk": text_jobs.run_lazy_walk,
    "two-hop": text_jobs.run_two_hop_count,
    "damped-walk": text_jobs.run_damped_walk,
    "score-saved-lists": text_jobs.score_saved_lists,
    "common-friends": table_jobs.run_common_friends,
    "pagerank": table_jobs.run_personalized_pagerank,
    "grid": table_jobs.run_evaluation_grid,
    "runs": launcher.run_configured,
    "load-edges": loading.load_integer_edges,
    "reconcile-edges": loading.reconcile_edge_export,
    "index-edges": loading.index_string_edges,
    "load-heldout": loading.load_heldout_sets,
    "make-split": loading.make_holdout_split,
    "export-lines": loading.export_recommendation_lines,
    "merge-events": maintenance.merge_link_events,
    "link-history": maintenance.build_link_history,
    "refresh": maintenance.refresh_recommendations,
    "converge-pagerank": maintenance.converge_pagerank,
    "shard-graph": sharding.shard_graph,
    "replay-suggestions": replay_suggestions,
    "learn-acceptance": acceptance.learn_acceptance,
    "score-suggestions": acceptance.score_suggestions,
    "learn-blend": blend.run_blend,
    "learn-factors": factors.run_factor_model,
    "learn-embeddings": embeddings.run_embeddings,
    "learn-walk": supervised_walk.run_supervised_walk,
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="acquaint", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        for parameter in inspect.signature(job, eval_str=True).parameters.values():
            if parameter.annotation is not SparkSession:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_build_option_kwargs(parameter),
                )
        subparser.add_argument(
            "--result", metavar="PARQUET", help="new folder for the job's table"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job named in ``arguments``, then write its result or show the first rows."""
    options = vars(build_parser().parse_args(arguments))
    job = JOBS[options.pop("job")]
    result_path = options.pop("result")
    spark = SparkSession.getActiveSession() or build_session()
    for name, parameter in inspect.signature(job, eval_str=True).parameters.items():
        if parameter.annotation is SparkSession:
            options[name] = spark
        elif parameter.annotation is DataFrame:
            options[name] = spark.read.parquet(options[name])
    with Workspace():
        result = job(**options)
        if result_path:
            result.write.parquet(result_path)
        else:
            result.show(truncate=False)


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, object]:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    if parameter.annotation is DataFrame:
        return {"required": True, "metavar": "PARQUET"}
    if parameter.annotation is datetime:
        return {"required": True, "type": datetime.fromisoformat, "metavar": "ISO_TIME"}
    if parameter.annotation == Sequence[int]:
        return {"type": int, "nargs": "+", "default": parameter.default}
    if parameter.default is parameter.empty:
        return {"required": True, "type": parameter.annotation}
    return {
        "type": parameter.annotation,
        "default": parameter.default,
        "help": "default %(default)s",
    }
