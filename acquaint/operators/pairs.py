"""Full enumeration of two-hop neighbourhoods.

These operators return every path or pair, so their output is quadratic in the length of a friend
list. The work is balanced across tasks, but cannot be avoided. To rank candidates, use
``acquaint.operators.recommenders``, which never enumerates the pairs around a hub.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.operators.friend_lists import FriendLists
from acquaint.operators.graph import (
    UNORDERED_PAIR,
    arcs,
    count_arc_copies,
    distinct_users,
    neighbors_of,
    two_hop_subgraph,
)
from acquaint.operators.ranking import PAIR_COLUMNS
from acquaint.plans.joins import fan_out, lookup_join
from acquaint.plans.sizes import Table, measure
from acquaint.settings import get_partition_count

# Maximum number of rows exploded from one array when expanding counts back into repeated rows.
COPIES_PER_CHUNK = 100_000


def wedges(edges: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Return ``(a, b, via)`` for every ordered pair of distinct out-neighbours of ``via``.

    If ``targets`` is given, only wedges where ``a`` is a target are returned.
    """
    users = None if targets is None else measure(distinct_users(targets))
    if users is not None:
        edges = two_hop_subgraph(edges, users, listers=True)
    graph = measure(arcs(edges).distinct())
    left_arcs = graph.frame.toDF("via", "a")
    if users is not None:
        left_arcs = lookup_join(
            left_arcs, users.view("user_id AS a"), ["a"], "left_semi"
        )
    joined = fan_out(
        left_arcs, graph.view("src AS via", "dst AS b"), ["via"], ["via", "a"]
    )
    return joined.where("a != b").select("a", "b", "via")


def ordered_wedges(graph: Table) -> DataFrame:
    """Return the wedges with ``a < b``. The arcs must already be deduplicated."""
    graph = measure(graph)
    right_arcs = graph.view("src AS via", "dst AS b")
    return fan_out(graph.frame.toDF("via", "a"), right_arcs, ["via"], ["a"]).where(
        "a < b"
    )


def mutual_friend_counts(graph: Table) -> DataFrame:
    """Return ``(a, b, n_mutual)`` with ``a < b``. The arcs must already be deduplicated."""
    graph = measure(graph)
    friend_lists = FriendLists(graph)
    if friend_lists.are_short:
        return friend_lists.pairs().toDF("a", "b", "n_mutual")
    return ordered_wedges(graph).groupBy("a", "b").agg(F.expr("count(*) AS n_mutual"))


def mutual_friend_sets(wedge_rows: DataFrame) -> DataFrame:
    """Return ``(a, b, mutual, n_mutual)``, where ``mutual`` is the sorted common in-neighbours."""
    mutual_sets = wedge_rows.groupBy("a", "b").agg(
        F.expr("sort_array(collect_list(via)) AS mutual")
    )
    return mutual_sets.selectExpr("*", "bigint(size(mutual)) AS n_mutual")


def mirror_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both orders. Aggregating one order and mirroring it halves the shuffle."""
    return pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)", "* EXCEPT (a, b)")


def filter_target_pairs(pairs: DataFrame, targets: DataFrame) -> DataFrame:
    """Keep the pairs where ``a`` is a target user."""
    return lookup_join(pairs, distinct_users(targets).toDF("a"), ["a"], "left_semi")


def explode_mutuals(pairs: DataFrame) -> DataFrame:
    """Explode each pair's mutual friends into ``(user_id, candidate_id)`` rows for user ``a``."""
    return pairs.selectExpr("a AS user_id", "explode(mutual) AS candidate_id")


def unlinked_pairs(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Keep the pairs with no arc between them in either direction."""
    undirected_edges = (
        arcs(edges).selectExpr(*UNORDERED_PAIR).distinct().toDF("low", "high")
    )
    keyed_pairs = pairs.selectExpr("*", "least(a, b) AS low", "greatest(a, b) AS high")
    return keyed_pairs.join(undirected_edges, ["low", "high"], "left_anti").drop(
        "low", "high"
    )


def target_mutual_friends(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each target's wedges, flagging whether it has arcs to ``via_id`` and ``other_id``."""
    neighbors = measure(neighbors_of(edges, distinct_users(targets)).distinct())
    wedge_rows = wedges(edges, targets).toDF("user_id", "other_id", "via_id")
    for role in ("via", "other"):
        flags = neighbors.view(
            "user_id", f"friend_id AS {role}_id", f"true AS {role}_listed"
        )
        wedge_rows = lookup_join(wedge_rows, flags, ["user_id", f"{role}_id"], "left")
    return wedge_rows.select(
        "user_id", "other_id", "via_id", "via_listed", "other_listed"
    ).fillna(False)


def two_hop_counts(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Count two-hop paths as ``(user_id, candidate_id, score)``. Duplicate arcs multiply counts."""
    users = measure(distinct_users(targets))
    graph = measure(count_arc_copies(two_hop_subgraph(edges, users)))
    first_hops = lookup_join(
        graph.frame.toDF("user_id", "via", "ways"), users, ["user_id"], "left_semi"
    )
    second_hops = graph.view("src AS via", "dst AS candidate_id", "copies")
    paths = fan_out(first_hops, second_hops, ["via"], ["user_id"])
    return paths.groupBy(*PAIR_COLUMNS).agg(F.expr("sum(ways * copies) AS score"))


def two_hop(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """``(user_id, candidate_id)`` once per two-arc path, including paths back to the user."""
    return repeat_candidates(two_hop_counts(edges, targets))


def repeat_candidates(counts: DataFrame) -> DataFrame:
    """Repeat each pair ``score`` times; the inverse of ``count_candidates``.

    Large counts are split into chunks and expanded across many tasks.
    """
    chunks = counts.selectExpr(
        "*", f"explode(sequence(1L, score, {COPIES_PER_CHUNK})) AS start"
    )
    repartitioned = chunks.repartition(
        get_partition_count(counts.sparkSession), *PAIR_COLUMNS, "start"
    )
    repeat_expr = (
        f"explode(sequence(start, least(score, start + {COPIES_PER_CHUNK - 1})))"
    )
    return repartitioned.selectExpr(*PAIR_COLUMNS, repeat_expr).select(*PAIR_COLUMNS)


def exclude_friends(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop rows whose user already has an arc to the candidate, without deduplicating the rest."""
    friend_pairs = arcs(edges).distinct().toDF(*PAIR_COLUMNS)
    return candidates.join(friend_pairs, list(PAIR_COLUMNS), "left_anti").select(
        *candidates.columns
    )


def count_candidates(candidates: DataFrame) -> DataFrame:
    """Count the occurrences of each candidate per user as ``(user_id, candidate_id, score)``."""
    return candidates.groupBy(*PAIR_COLUMNS).agg(F.expr("count(*) AS score"))
