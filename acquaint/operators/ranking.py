"""Rank scored candidates by descending score, breaking ties by ascending id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.arguments import require_positive
from acquaint.functions.scores import is_finite
from acquaint.plans.joins import fan_out, lookup_join
from acquaint.plans.lineage import checkpoint
from acquaint.plans.ordering import SortOrder, positions, top_per_group

DEFAULT_K = 5
PAIR_COLUMNS = ("user_id", "candidate_id")


def clean_scores(scores: DataFrame) -> DataFrame:
    """Drop null ids and non-finite scores, then keep the highest score per model and pair."""
    non_null_scores = scores.where("user_id IS NOT NULL AND candidate_id IS NOT NULL")
    finite_scores = non_null_scores.where(is_finite("score"))
    return finite_scores.groupBy("model", *PAIR_COLUMNS).agg(
        F.expr("max(score) AS score")
    )


def sort_by_score(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a ``rank`` to every row, either globally or within each ``by`` group."""
    return positions(scores, by, _score_sort_order(scores, by))


def top_k(scores: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the global top ``k`` rows with their ``rank``."""
    require_positive(k=k)
    return sort_by_score(
        checkpoint(scores.orderBy(*_score_sort_order(scores)).limit(k))
    )


def top_k_per_user(
    scores: DataFrame, k: int = DEFAULT_K, by: Sequence[str] = ()
) -> DataFrame:
    """Return each user's top ``k`` candidates with their ``rank``, within each ``by`` group."""
    require_positive(k=k)
    return top_per_group(scores, [*by, "user_id"], [F.desc("score"), "candidate_id"], k)


def top_k_per_model(scores: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Clean raw model scores and return the top ``k`` candidates per model and user."""
    return top_k_per_user(clean_scores(scores), k, by=["model"])


def score_percentiles(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``rank`` and ``share_at_or_below`` within each group, to make score scales comparable.

    The number of rows above a score is its minimum rank minus one, so one sort gives both columns.
    """
    ranked = checkpoint(sort_by_score(scores, by))
    group_sizes = ranked.groupBy(*by).agg(F.expr("count(*) AS total"))
    counts_above = ranked.groupBy(*by, "score").agg(F.expr("min(rank) - 1 AS above"))
    percentiles = fan_out(counts_above, group_sizes, by).selectExpr(
        *by, "score", "(total - above) / total AS share_at_or_below"
    )
    return fan_out(ranked, percentiles, [*by, "score"]).select(
        *ranked.columns, "share_at_or_below"
    )


def collect_in_rank_order(column: str) -> str:
    """Build a SQL aggregate that collects ``column`` of a top-k group into a rank-ordered array."""
    return f"sort_array(collect_list(struct(rank, {column}))).{column}"


def ranked_lists(
    recs: DataFrame, targets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add a rank-ordered ``recommended`` array to ``targets``, empty for users without ``recs``."""
    keys = [*by, "user_id"]
    rec_lists = recs.groupBy(*keys).agg(
        F.expr(f"{collect_in_rank_order('candidate_id')} AS listed")
    )
    return lookup_join(targets, rec_lists, keys, "left").selectExpr(
        *targets.columns, "coalesce(listed, array()) AS recommended"
    )


def _score_sort_order(scores: DataFrame, by: Sequence[str] = ()) -> SortOrder:
    return [
        F.desc("score"),
        *(name for name in scores.columns if name not in ("score", *by)),
    ]
