"""Run the experiments in a settings table as one resumable batch."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acquaint.arguments import require_positive, require_share
from acquaint.jobs.publishing import EvaluationResults
from acquaint.jobs.table_jobs import validate_inputs
from acquaint.operators.evaluation import Recommender
from acquaint.operators.recommenders import recommend_connectors
from acquaint.plans.concurrency import run_concurrently
from acquaint.plans.lineage import Workspace
from acquaint.plans.sizes import collect_bounded
from acquaint.sources.files import reserve_output_dir, is_complete, overwrite_writer
from acquaint.sources.tables import create_literal_table, require_columns
from acquaint.walks.recommenders import recommend_lazy_walk

# The ``program`` value that selects the lazy walk. Any other value, or null, selects connectors.
WALK_PROGRAM = "PPR"

OUTCOME_SCHEMA = (
    "run_id bigint, algo string, status string, reason string, "
    "test_total bigint, pred_total bigint, hits bigint, settings string"
)


@dataclass(frozen=True)
class RunConfig:
    """One row of the settings table. ``alpha`` is the lazy walk's stay probability."""

    run_id: int
    program: str | None
    split_name: str | None
    alpha: float | None
    iterations: int | None
    k: int | None

    @property
    def algo(self) -> str:
        """The algorithm name used in the run's result file names."""
        return "ppr" if self.program == WALK_PROGRAM else "cf"

    @property
    def method(self) -> tuple:
        """The settings that determine the scores. Runs with equal methods share one computation."""
        return (
            (self.algo, self.alpha, self.iterations)
            if self.algo == "ppr"
            else (self.algo,)
        )

    def recommender(self, progress: str) -> Recommender:
        """Return the recommender selected by ``program``. A walk resumes from ``progress``."""
        if self.algo == "ppr":
            return partial(
                recommend_lazy_walk,
                stay=self.alpha,
                iterations=self.iterations,
                progress=progress,
            )
        return recommend_connectors

    def objection(self, valid_splits: set[str]) -> str | None:
        """Validate the run and return the rejection reason, or None if it is valid."""
        if self.split_name not in valid_splits:
            return f"split {self.split_name!r} has no target"
        try:
            require_positive(k=self.k)
            if self.algo == "ppr":
                require_positive(iterations=self.iterations)
                require_share(alpha=self.alpha)
        except ValueError as error:
            return str(error)
        return None


def run_configured(
    settings: DataFrame, edges: DataFrame, heldout: DataFrame, output: str
) -> DataFrame:
    """Validate and execute every run in ``settings``, and return one outcome per run.

    Each run writes its lists and summary to ``output/run_ID`` and writes its ``outcome`` there
    last. Runs that already have an outcome for the same settings are skipped.
    """
    spark = settings.sparkSession
    columns = [field.name for field in fields(RunConfig)]
    require_columns(settings, "the settings table", *columns)
    runs = [
        RunConfig(*row) for row in collect_bounded(settings.select(*columns), "runs")
    ]
    completed_settings = {
        row.settings
        for row in collect_bounded(_read_outcomes(spark, runs, output), "runs")
    }

    truth = validate_inputs(edges, heldout, output)
    valid_splits = {
        row[0]
        for row in collect_bounded(truth.select("split_name").distinct(), "splits")
    }
    runs_by_method = defaultdict(list)
    rejection_actions = []
    for run in runs:
        if repr(run) in completed_settings:
            continue
        if reason := run.objection(valid_splits):
            rejection_actions.append(
                partial(_record, spark, run, output, status="rejected", reason=reason)
            )
        else:
            runs_by_method[run.method].append(run)
    run_actions = [
        partial(_execute_runs, group, edges, truth, output)
        for group in runs_by_method.values()
    ]
    with Workspace():
        run_concurrently(spark, run_actions + rejection_actions)
    return _read_outcomes(spark, runs, output).drop("settings")


def _execute_runs(
    runs: Sequence[RunConfig], edges: DataFrame, truth: DataFrame, output: str
) -> None:
    spark = edges.sparkSession
    ks = [run.k for run in runs]
    truth = truth.where(F.col("split_name").isin({run.split_name for run in runs}))
    recs = runs[0].recommender(f"{output}/waves")(edges, truth, max(ks))
    results = EvaluationResults(recs, truth, runs[0].algo, ks)

    def write_run_results(run: RunConfig) -> None:
        for write in results.writes(run.split_name, run.k, _get_run_dir(run, output)):
            write()
        _record(
            spark, run, output, status="done", **results.totals[run.split_name, run.k]
        )

    run_concurrently(spark, [partial(write_run_results, run) for run in runs])


def _get_run_dir(run: RunConfig, output: str) -> str:
    return f"{output}/run_{run.run_id}"


def _record(
    spark: SparkSession, run: RunConfig, output: str, **outcome: object
) -> None:
    row = {"run_id": run.run_id, "algo": run.algo, "settings": repr(run), **outcome}
    outcome_df = create_literal_table(spark, OUTCOME_SCHEMA, [row])
    overwrite_writer(outcome_df).json(
        reserve_output_dir(spark, f"{_get_run_dir(run, output)}/outcome")
    )


def _read_outcomes(
    spark: SparkSession, runs: Iterable[RunConfig], output: str
) -> DataFrame:
    paths = (f"{_get_run_dir(run, output)}/outcome" for run in runs)
    completed_paths = [path for path in paths if is_complete(spark, path)]
    if not completed_paths:
        return create_literal_table(spark, OUTCOME_SCHEMA)
    return spark.read.schema(OUTCOME_SCHEMA).json(completed_paths)
