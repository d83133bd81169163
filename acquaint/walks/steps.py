"""Single steps of a random walk.

``ranks`` has one row per walk and vertex: ``node``, ``score`` and any key columns that identify the
walk, such as ``user_id``. This package uses three distinct probabilities: ``stay`` for remaining at
a vertex, ``follow`` for moving along an arc and ``restart`` for returning to the user.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acquaint.arguments import require_share
from acquaint.functions.scores import double_literal, is_finite
from acquaint.operators.graph import HAS_BOTH_IDS, arcs, distinct_users
from acquaint.plans.joins import fan_out, lookup_join, cross_join_labels
from acquaint.plans.lineage import observed, spool
from acquaint.plans.sizes import Table, measure
from acquaint.settings import TILE_ROWS, get_partition_count_for_rows

DEFAULT_RESTART_PROB = 0.2
DEFAULT_ITERATIONS = 15


def transitions(
    edges: DataFrame, weight: Column | None = None, stay: float = 0.0
) -> DataFrame:
    """Return ``(src, dst, share)``, where ``share`` is each arc's transition probability.

    Probabilities are uniform over a source's rows in ``edges``, or proportional to ``weight``; rows
    whose weight is not a finite positive number are dropped. ``stay`` adds a self-loop to each
    source. Dangling nodes (those without out-arcs) get no row.
    """
    require_share(stay=stay)
    weight_col = F.lit(1.0) if weight is None else weight
    weighted_edges = edges.where(HAS_BOTH_IDS).select(
        "src", "dst", weight_col.alias("strength")
    )
    weighted_edges = weighted_edges.where("strength > 0").where(is_finite("strength"))
    spark = edges.sparkSession
    totals = weighted_edges.groupBy("src").agg(
        F.expr("count(*) AS n_arcs"), F.expr("sum(strength) AS total")
    )
    totals, metrics = observed(totals, spool, n_arcs="coalesce(sum(n_arcs), 0)")
    # Each source is aggregated in one task. Hubs are salted to avoid skew, so join in their totals.
    hubs = measure(totals.where(f"n_arcs > {TILE_ROWS.of(spark)}").drop("n_arcs"))
    merged_edges = (
        lookup_join(weighted_edges, hubs, ["src"], "left")
        .selectExpr("*", "if(total IS NULL, 0, hash(dst)) AS piece")
        .repartition(
            get_partition_count_for_rows(spark, metrics["n_arcs"]), "src", "piece"
        )
        .groupBy("src", "piece", "dst")
        .agg(F.expr("sum(strength) AS strength"), F.expr("max(total) AS total"))
    )
    total_expr = "coalesce(total, sum(strength) OVER (PARTITION BY src, piece))"
    transition_df = merged_edges.selectExpr(
        "src", "dst", f"{double_literal(1 - stay)} * (strength / {total_expr}) AS share"
    )
    if not stay:
        return transition_df
    return transition_df.union(totals.selectExpr("src", "src", double_literal(stay)))


def find_dangling_nodes(transition_df: DataFrame) -> DataFrame:
    """Return the vertices with in-arcs but no out-arcs, as ``node``."""
    endpoints = transition_df.selectExpr(
        "stack(2, src, true, dst, false) AS (node, leaves)"
    )
    node_flags = endpoints.groupBy("node").agg(F.expr("bool_or(leaves) AS leaves"))
    return node_flags.where("NOT leaves").select("node")


def seed_ranks(edges: DataFrame, targets: DataFrame, dense: bool = False) -> DataFrame:
    """Assign score 1 to each target with an out-arc and, if ``dense``, 0 to all other sources."""
    sources = arcs(edges).selectExpr("src AS node").distinct()
    users = distinct_users(targets)
    if dense:
        return cross_join_labels(sources, users).selectExpr(
            "user_id", "node", "double(node = user_id) AS score"
        )
    seeds = users.selectExpr("user_id", "user_id AS node", "1D AS score")
    return seeds.join(sources, "node", "left_semi").select(*seeds.columns)


def propagate_ranks(transition_table: Table, ranks: DataFrame) -> DataFrame:
    """Return one row per walk and arc: the destination ``node`` and the ``share`` it receives."""
    walk_keys = _get_walk_key_columns(ranks)
    joined = fan_out(
        ranks.withColumnRenamed("node", "src"),
        transition_table,
        ["src"],
        [*walk_keys, "src"],
    )
    return joined.selectExpr(*walk_keys, "dst AS node", "score * share AS share")


def rank_contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return each vertex's contribution along each distinct out-arc; dangling nodes have none."""
    return propagate_ranks(transitions(edges), ranks)


def sum_contributions(contribs: DataFrame) -> DataFrame:
    """Sum the contributions that each vertex receives into its new ``score``."""
    return contribs.groupBy(*_get_walk_key_columns(contribs), "node").agg(
        F.expr("sum(share) AS score")
    )


def lazy_walk_step(
    edges: DataFrame, ranks: DataFrame, stay: float = DEFAULT_RESTART_PROB
) -> DataFrame:
    """Retain the fraction ``stay`` of each score and propagate the rest; dangling mass is lost."""
    return sum_contributions(propagate_ranks(transitions(edges, stay=stay), ranks))


def has_teleport_term() -> Column:
    """Whether a user's damped scores include the teleport term: true for all users except id 0."""
    return F.expr("string(user_id) != '0'")


def damp_scores(ranks: DataFrame, follow: float = DEFAULT_RESTART_PROB) -> DataFrame:
    """Apply ``follow * score + (1 - follow)``; see ``has_teleport_term`` for the constant term."""
    require_share(follow=follow)
    teleport_term = F.when(has_teleport_term(), 1 - follow).otherwise(0.0)
    return ranks.withColumn("score", F.col("score") * follow + teleport_term)


def _get_walk_key_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in ("node", "score", "share")]
