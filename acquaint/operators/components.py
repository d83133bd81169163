"""Connected components of the whole graph and of each user's ego network."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.operators.graph import UNORDERED_PAIR, arcs
from acquaint.operators.triangles import triangles
from acquaint.plans.joins import fan_out, lookup_join
from acquaint.plans.lineage import checkpoint, scratch, spool
from acquaint.plans.sizes import MeasuredTable, measure
from acquaint.settings import RESIDUAL_EDGES, get_partition_count

# Small graphs are batched into groups of roughly this many links.
LINKS_PER_GROUP = 20_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(user_id, component_id, component_size)``, labeled by the smallest member id."""
    links = arcs(edges).selectExpr("0 AS scope", *UNORDERED_PAIR).distinct()
    return _label_components(component_roots(links)).selectExpr(
        "node AS user_id", "smallest AS component_id", "size AS component_size"
    )


def friend_circles(friends: DataFrame) -> DataFrame:
    """Find the connected components among each user's friends, excluding the user.

    Returns ``(user_id, friend_id, circle_id, circle_size)``. Each triangle containing a user
    contributes one link between that user's friends: the edge opposite the user.
    """
    links = measure(friends.where("src < dst").toDF("a", "b"))
    ego_links = triangles(links).selectExpr(
        "stack(3, x, y, z, y, x, z, z, x, y) AS (scope, a, b)"
    )
    self_loops = links.frame.selectExpr("stack(2, a, b, b, b, a, a)")
    return _label_components(component_roots(ego_links.union(self_loops))).selectExpr(
        "scope AS user_id",
        "node AS friend_id",
        "smallest AS circle_id",
        "size AS circle_size",
    )


def component_roots(links: DataFrame) -> DataFrame:
    """Return ``(scope, node, root)`` for links ``(scope, a, b)``, with one graph per scope.

    Two nodes in a scope share a root if and only if they are connected. Large graphs are reduced
    by randomised contraction (Boegeholz, Brand and Todor, 2020), which takes a logarithmic number
    of iterations regardless of diameter. Small enough graphs are resolved within a single task.
    """
    links = measure(links)
    large_scopes = _find_large_scopes(links)
    if not large_scopes.rows:
        return _resolve_roots_locally(links.frame, links.rows)
    small_roots = _resolve_roots_locally(
        lookup_join(links.frame, large_scopes, ["scope"], "left_anti"), links.rows
    )

    remaining = lookup_join(links.frame, large_scopes, ["scope"], "left_semi")
    levels = []
    with scratch(remaining.sparkSession) as store:
        while large_scopes.rows:
            levels.append(measure(_pick_leaders(remaining, seed=len(levels)), store))
            links = measure(_contract_links(remaining, levels[-1]))
            remaining, large_scopes = links.frame, _find_large_scopes(links)

        roots = _resolve_roots_locally(remaining, links.rows)
        for leaders in reversed(levels):
            leader_roots = roots.withColumnRenamed("node", "leader")
            joined = fan_out(
                leaders.frame, leader_roots, ["scope", "leader"], how="left"
            )
            roots = joined.selectExpr("scope", "node", "coalesce(root, leader) AS root")
        return spool(roots).union(small_roots)


def _find_large_scopes(links: MeasuredTable) -> MeasuredTable:
    limit = RESIDUAL_EDGES.of(links.frame.sparkSession)
    scopes = (
        links.frame.groupBy("scope").count().where(f"count > {limit}").select("scope")
    )
    return (
        measure(scopes) if links.rows > limit else MeasuredTable(scopes, rows=0, size=0)
    )


def _pick_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Pick each node's leader: the node itself or the neighbour with the lowest seeded hash."""
    candidates = links.selectExpr(
        "scope", "stack(4, a, a, a, b, b, a, b, b) AS (node, option)"
    )
    leader = F.expr(f"min_by(option, xxhash64({seed}, option)) AS leader")
    return candidates.groupBy("scope", "node").agg(leader)


def _contract_links(links: DataFrame, leaders: MeasuredTable) -> DataFrame:
    for endpoint, leader_col in (("a", "src"), ("b", "dst")):
        mapping = leaders.view(
            "scope", f"node AS {endpoint}", f"leader AS {leader_col}"
        )
        links = fan_out(links, mapping, ["scope", endpoint])
    return links.where("src != dst").selectExpr("scope", *UNORDERED_PAIR).distinct()


def _resolve_roots_locally(links: DataFrame, n_links: int) -> DataFrame:
    def union_find(pdf: pd.DataFrame) -> pd.DataFrame:
        endpoints = pdf.melt("scope", ["a", "b"], value_name="node")[["scope", "node"]]
        pairs = (
            endpoints.groupby(["scope", "node"], sort=False)
            .ngroup()
            .to_numpy()
            .reshape(2, -1)
        )
        nodes = endpoints.drop_duplicates()
        parent = np.arange(len(nodes))
        while pairs.size:
            np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            pairs = parent[pairs]
            pairs = pairs[:, pairs[0] != pairs[1]]
        return nodes.assign(root=nodes["node"].to_numpy()[parent])

    n_groups = n_links // LINKS_PER_GROUP + 1
    schema = links.selectExpr("scope", "a AS node", "a AS root").schema
    bucketed = links.selectExpr("*", f"pmod(xxhash64(scope), {n_groups}) AS group")
    partitioned = bucketed.repartition(
        min(n_groups, get_partition_count(links.sparkSession)), "group"
    )
    return partitioned.groupBy("group").applyInPandas(union_find, schema)


def _label_components(roots: DataFrame) -> DataFrame:
    roots = checkpoint(roots)
    components = roots.groupBy("scope", "root").agg(
        F.expr("min(node) AS smallest"), F.expr("count(*) AS size")
    )
    return fan_out(roots, components, ["scope", "root"])
