"""Count mutual friends across a whole graph by shuffling adjacency lists.

Any two members of an adjacency list have its owner as a mutual friend. Each list is therefore
replicated to its members' partitions, then exploded and aggregated locally. This avoids joins,
broadcasts and shuffling individual paths or pairs, but requires lists short enough to replicate.
For graphs with very high-degree vertices, see ``introductions``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.operators.graph import adjacency, arcs, out_degree
from acquaint.operators.introductions import DEFERRAL_COST
from acquaint.operators.ranking import PAIR_COLUMNS
from acquaint.plans.joins import fan_out, lookup_join
from acquaint.plans.lineage import spool
from acquaint.plans.sizes import MeasuredTable, measure
from acquaint.settings import HOT_VERTEX_ARCS, HUB_DEGREE, get_partition_count_for_rows


class FriendLists:
    """Adjacency lists of a graph of distinct arcs. Use only when ``are_short`` is true."""

    def __init__(self, graph: MeasuredTable):
        spark = graph.frame.sparkSession
        degrees = out_degree(graph.frame).selectExpr(
            "degree", "pow(degree, 2) AS paths"
        )
        hub_paths_expr = f"sum(paths) FILTER (WHERE degree > {HUB_DEGREE.of(spark)})"
        stats = degrees.selectExpr("max(degree)", "sum(paths)", hub_paths_expr).first()
        max_degree, n_paths, n_hub_paths = (int(value or 0) for value in stats)
        self.are_short = (
            max_degree <= HOT_VERTEX_ARCS.of(spark)
            and n_hub_paths <= DEFERRAL_COST * graph.rows
        )
        self._tasks = get_partition_count_for_rows(spark, n_paths)
        self._lists = adjacency(
            graph.frame.repartition(
                get_partition_count_for_rows(spark, graph.rows), "src"
            )
        )

    def strangers(
        self, weight_expr: str = "1L", users: MeasuredTable | None = None
    ) -> DataFrame:
        """Pair each of ``users`` with every non-friend who has a mutual friend with them.

        The graph must be symmetric. ``n_mutual`` counts the mutual friends, and ``score`` sums
        ``weight_expr``, a SQL expression over each one's ``degree``. The result is partitioned by
        user, so ranking it needs no shuffle.
        """
        adj_lists = self._lists.selectExpr("*", "size(friends) AS degree")
        messages = adj_lists.selectExpr(
            "*", f"{weight_expr} AS weight", "explode(friends) AS user_id"
        )
        if users is not None and users.is_small:
            messages = lookup_join(messages, users, ["user_id"], "left_semi")
        messages = messages.repartition(self._tasks, "user_id")
        if users is not None and not users.is_small:
            messages = lookup_join(messages, users, ["user_id"], "left_semi")
        return (
            messages.selectExpr(
                "*", "posexplode(array_prepend(friends, src)) AS (place, candidate_id)"
            )
            .where("user_id != candidate_id")
            .groupBy(*PAIR_COLUMNS)
            .agg(
                F.expr("sum(weight) AS score"),
                F.expr("count(*) AS n_mutual"),
                F.expr("bool_or(place = 0) AS is_friend"),
            )
            .where("NOT is_friend")
            .drop("is_friend")
        )

    def pairs(self, pair_attrs: DataFrame | None = None) -> DataFrame:
        """Count the lists containing each pair ``user_id < candidate_id`` as ``n_mutual``.

        ``pair_attrs`` must have one row per pair. Its other columns are added to matching pairs
        and are null for the rest.
        """
        messages = self._lists.selectExpr(
            "friends", "posexplode(friends) AS (place, user_id)"
        )
        messages = messages.where("place + 1 < size(friends)").selectExpr(
            "user_id",
            "slice(friends, place + 2, size(friends)) AS later",
            "true AS is_path",
        )
        attr_cols = [] if pair_attrs is None else pair_attrs.drop(*PAIR_COLUMNS).columns
        if pair_attrs is not None:
            attr_rows = pair_attrs.selectExpr(
                "* EXCEPT (candidate_id)", "array(candidate_id) AS later"
            )
            messages = messages.unionByName(attr_rows, allowMissingColumns=True)
        return (
            messages.repartition(self._tasks, "user_id")
            .selectExpr("*", "explode(later) AS candidate_id")
            .groupBy(*PAIR_COLUMNS)
            .agg(
                F.expr("count(is_path) AS n_mutual"),
                *(F.max(name).alias(name) for name in attr_cols),
            )
            .where("n_mutual > 0")
        )


def count_two_hop_paths(edges: DataFrame) -> DataFrame | None:
    """Count two-hop paths from each user to every vertex they do not list, as ``score``.

    Each adjacency list is sent to its owner's in-neighbours, once per arc, and to the owner so
    that direct neighbours can be excluded. The result is partitioned by user. Returns ``None`` if
    the lists are too large to replicate this way.
    """
    spark, graph = edges.sparkSession, arcs(edges)
    endpoints = graph.selectExpr("stack(2, src, true, dst, false) AS (node, leaves)")
    degrees = endpoints.groupBy("node").agg(
        F.expr("count_if(leaves) AS listed"),
        F.expr("double(count_if(NOT leaves)) AS listers"),
    )
    paths_expr = "sum(listers * listed)"
    hub_paths_expr = (
        f"{paths_expr} FILTER (WHERE least(listers, listed) > {HUB_DEGREE.of(spark)})"
    )
    stats = degrees.selectExpr(
        "sum(listed)", "max(listed)", paths_expr, hub_paths_expr
    ).first()
    n_arcs, max_degree, n_paths, n_hub_paths = (int(value or 0) for value in stats)
    if max_degree > HOT_VERTEX_ARCS.of(spark) or n_hub_paths > DEFERRAL_COST * n_arcs:
        return None
    adj_lists = measure(
        adjacency(
            graph.repartition(get_partition_count_for_rows(spark, n_arcs), "src")
        ),
        spool,
    )
    messages = fan_out(graph, adj_lists.view("src AS dst", "friends"), ["dst"])
    messages = messages.selectExpr("src AS user_id", "friends", "false AS is_own")
    return (
        messages.union(adj_lists.frame.selectExpr("src", "friends", "true"))
        .repartition(get_partition_count_for_rows(spark, n_paths), "user_id")
        .selectExpr("user_id", "is_own", "explode(friends) AS candidate_id")
        .groupBy(*PAIR_COLUMNS)
        .agg(F.expr("count(*) AS score"), F.expr("bool_or(is_own) AS is_listed"))
        .where("NOT is_listed")
        .drop("is_listed")
    )
