"""Graph views derived from an edge list.

``edges`` is any DataFrame with ``src`` and ``dst``, where each row means that ``src`` lists ``dst``
as a friend. Ids may be integers or strings. Duplicates, self-loops and null ids are allowed.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.plans.joins import lookup_join
from acquaint.plans.lineage import rolling_store, spool
from acquaint.plans.sizes import Table, measure

HAS_BOTH_IDS = "src IS NOT NULL AND dst IS NOT NULL"
UNORDERED_PAIR = ("least(src, dst) AS a", "greatest(src, dst) AS b")


def arcs(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` for rows with both ids, keeping duplicates and self-loops."""
    return edges.where(HAS_BOTH_IDS).select("src", "dst")


def count_arc_copies(edges: DataFrame) -> DataFrame:
    """Return each distinct arc with its row count as ``copies``."""
    return arcs(edges).groupBy("src", "dst").agg(F.expr("count(*) AS copies"))


def diff_arcs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the arcs to ``add`` and ``remove`` to turn ``before`` into ``after``.

    The columns are ``(src, dst, kind, direction_only)``. Duplicates count once and self-loops are
    kept. A change is ``direction_only`` if the two users are linked in both snapshots. Both
    directions of a pair are compared in a single aggregation.
    """
    combined = (
        arcs(before)
        .selectExpr("*", "true AS was")
        .union(arcs(after).selectExpr("*", "false"))
    )
    pairs = combined.groupBy(*map(F.expr, UNORDERED_PAIR)).agg(
        F.expr("bool_or(was AND src <= dst) AS was_ab"),
        F.expr("bool_or(was AND src > dst) AS was_ba"),
        F.expr("bool_or(NOT was AND src <= dst) AS is_ab"),
        F.expr("bool_or(NOT was AND src > dst) AS is_ba"),
    )
    directed = pairs.selectExpr(
        "stack(2, a, b, was_ab, is_ab, b, a, was_ba, is_ba) AS (src, dst, was_held, is_held)",
        "(was_ab OR was_ba) AND (is_ab OR is_ba) AS direction_only",
    )
    return directed.where("was_held != is_held").selectExpr(
        "src", "dst", "if(is_held, 'add', 'remove') AS kind", "direction_only"
    )


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct arc endpoints as ``node``."""
    return arcs(edges).selectExpr("explode(array(src, dst)) AS node").distinct()


def smallest_vertices(edges: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` smallest vertex ids without computing the full vertex set.

    The largest of any ``n`` distinct sources is an upper bound, which is used to prune the edges.
    """
    sources = arcs(edges).select("src").distinct().orderBy("src").limit(n)
    n_sources, upper_bound = sources.selectExpr("count(*)", "max(src)").first()
    if n_sources == n:
        edges = edges.where(
            (F.col("src") <= upper_bound) | (F.col("dst") <= upper_bound)
        )
        return (
            vertices(edges).where(F.col("node") <= upper_bound).orderBy("node").limit(n)
        )
    return vertices(edges).orderBy("node").limit(n)


def distinct_users(df: DataFrame) -> DataFrame:
    """Return the distinct, non-null ``user_id`` values."""
    return df.where("user_id IS NOT NULL").select("user_id").distinct()


def out_degree(edges: DataFrame) -> DataFrame:
    """Return ``(src, degree)``, counting duplicate arcs."""
    return arcs(edges).groupBy("src").agg(F.expr("count(*) AS degree"))


def adjacency(edges: DataFrame) -> DataFrame:
    """Return each user's sorted adjacency list as ``(src, friends)``, keeping duplicates.

    Each list must fit in a single row, so use this only where lists are known to be short.
    """
    return (
        arcs(edges)
        .groupBy("src")
        .agg(F.expr("sort_array(collect_list(dst)) AS friends"))
    )


def neighbors_of(edges: DataFrame, targets: Table) -> DataFrame:
    """Return ``(user_id, friend_id)`` for each target's outgoing arcs, keeping duplicates."""
    neighbors = arcs(edges).toDF("user_id", "friend_id")
    return lookup_join(neighbors, measure(targets), ["user_id"], "left_semi")


def existing_friends(edges: DataFrame, targets: Table) -> DataFrame:
    """Return the distinct ``(user_id, friend_id)`` pairs of each target's outgoing arcs."""
    return neighbors_of(edges, targets).distinct()


def two_hop_subgraph(
    edges: DataFrame, targets: Table, listers: bool = False
) -> DataFrame:
    """Return the outgoing arcs of the targets and their out-neighbours, keeping duplicates.

    With ``listers``, in-neighbours are used instead of out-neighbours. For a small target set this
    costs two scans and does not shuffle the graph.
    """
    endpoint_cols = ["friend_id", "user_id"] if listers else ["user_id", "friend_id"]
    incident_arcs = lookup_join(
        arcs(edges).toDF(*endpoint_cols), measure(targets), ["user_id"], "left_semi"
    )
    sources = incident_arcs.selectExpr(
        "explode(array(user_id, friend_id)) AS src"
    ).distinct()
    return lookup_join(arcs(edges), measure(sources), ["src"], "left_semi")


def reachable_subgraph(edges: DataFrame, users: Table, max_hops: int) -> DataFrame:
    """Return the rows of ``edges`` reachable within ``max_hops`` of the distinct ``users``.

    Each hop scans the graph without shuffling it. Once the visited set is too large to broadcast,
    pruning is no longer worthwhile and all rows are returned.
    """
    start_nodes = measure(users).frame.selectExpr("user_id AS src", "true AS is_new")
    store = rolling_store()
    visited = measure(start_nodes, store)
    for _ in range(max_hops - 1):
        frontier = replace(visited, frame=visited.frame.where("is_new"))
        neighbors = lookup_join(arcs(edges), frontier, ["src"], "left_semi").selectExpr(
            "dst", "true"
        )
        combined = visited.frame.selectExpr("src", "false AS is_new").union(neighbors)
        previous_count = visited.rows
        visited = measure(
            combined.groupBy("src").agg(F.expr("bool_and(is_new) AS is_new")), store
        )
        if not visited.is_small:
            return edges
        if visited.rows == previous_count:
            break
    return spool(
        lookup_join(edges, visited, ["src"], "left_semi").select(*edges.columns)
    )


def linked_pairs(edges: DataFrame, *agg_exprs: str) -> DataFrame:
    """Return one row per linked pair ``a <= b``, using a single shuffle.

    ``forward`` is true if a lists b, and ``backward`` if b lists a. Any additional SQL
    ``agg_exprs`` are computed over the pair's rows.
    """
    all_exprs = [
        "bool_or(src <= dst) AS forward",
        "bool_or(src >= dst) AS backward",
        *agg_exprs,
    ]
    pairs = edges.where(HAS_BOTH_IDS).selectExpr("*", *UNORDERED_PAIR)
    return pairs.groupBy("a", "b").agg(*map(F.expr, all_exprs))


def to_bidirectional_arcs(pairs: DataFrame, *columns: str) -> DataFrame:
    """Expand each pair ``(a, b)`` into two arcs ``(src, dst)``, keeping the given ``columns``."""
    return pairs.selectExpr("stack(2, a, b, b, a) AS (src, dst)", *columns)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each arc and its reverse once; ``listed`` and ``listed_back`` flag which exist."""
    directions = linked_pairs(edges).selectExpr(
        "*", "explode(if(a = b, array(true), array(true, false))) AS from_a"
    )
    return directions.selectExpr(
        "if(from_a, a, b) AS src",
        "if(from_a, b, a) AS dst",
        "if(from_a, forward, backward) AS listed",
        "if(from_a, backward, forward) AS listed_back",
    )


def friendships(edges: DataFrame) -> DataFrame:
    """Return the symmetric, simple graph of users linked in either direction."""
    return to_bidirectional_arcs(
        edges.where("src != dst").selectExpr(*UNORDERED_PAIR).distinct()
    )


def confirmed_friendships(edges: DataFrame) -> DataFrame:
    """Return the symmetric, simple graph of users linked in both directions."""
    return to_bidirectional_arcs(
        linked_pairs(edges.where("src != dst")).where("forward AND backward")
    )


def with_self_loops(friends: DataFrame) -> DataFrame:
    """Add a self-loop, flagged ``is_self``, to every vertex of a symmetric graph."""
    self_loops = (
        friends.select("src")
        .distinct()
        .selectExpr("src", "src AS dst", "true AS is_self")
    )
    return friends.selectExpr("src", "dst", "false AS is_self").union(self_loops)


def degree_profile(edges: DataFrame) -> DataFrame:
    """Count each user's arcs, distinct neighbours, self-loops and rows whose other id is null.

    Because ``least`` and ``greatest`` skip nulls, a row with one null id is grouped with the
    self-loops of its other id. It is not counted as an arc, as those comparisons evaluate to null.
    """
    pairs = (
        edges.selectExpr("src", "dst", *UNORDERED_PAIR)
        .where("a IS NOT NULL")
        .groupBy("a", "b")
        .agg(
            F.expr("count_if(src <= dst) AS up"),
            F.expr("count_if(src >= dst) AS down"),
            F.expr(f"count_if(NOT ({HAS_BOTH_IDS})) AS broken"),
        )
    )
    endpoints = pairs.selectExpr(
        "stack(2, true, a, up, down, false, b, down, up) AS (is_a, user_id, leaving, entering)",
        "a != b AS is_other",
        "broken",
    ).where("is_a OR is_other")
    return endpoints.groupBy("user_id").agg(
        F.expr("sum(leaving) AS out_arcs"),
        F.expr("sum(entering) AS in_arcs"),
        F.expr("count_if(is_other AND leaving > 0) AS n_listed"),
        F.expr("count_if(is_other AND entering > 0) AS n_listers"),
        F.expr("count_if(is_other AND leaving > 0 AND entering > 0) AS n_reciprocal"),
        F.expr("sum(if(is_other, 0, leaving)) AS self_loops"),
        F.expr("sum(broken) AS broken_rows"),
    )
