"""Strongly connected components: maximal sets of mutually reachable nodes in a directed graph."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.operators.components import component_roots
from acquaint.operators.graph import arcs, confirmed_friendships, vertices
from acquaint.plans.joins import fan_out, union_all
from acquaint.plans.lineage import Store, observed, scratch, spool
from acquaint.plans.sizes import MeasuredTable, measure


def strong_components(edges: DataFrame) -> DataFrame:
    """Return ``(user_id, component_id, component_size, kind)``, using the smallest member as id.

    ``kind`` describes how a random walk without restart behaves. It can leave an ``open``
    component, never leaves a ``trap`` (which may be just a self-loop), and loses its probability
    mass at a ``dead_end``.

    Users connected by reciprocal friendships are contracted first, which greatly shrinks a social
    graph before the directed search.
    """
    with scratch(edges.sparkSession) as store:
        reciprocal = confirmed_friendships(edges).where("src < dst")
        friend_roots = component_roots(
            reciprocal.selectExpr("0 AS scope", "src AS a", "dst AS b")
        )
        friend_roots = measure(friend_roots.select("node", "root"), store)
        contracted = store(
            _replace_ids_with_roots(arcs(edges), friend_roots, "src", "dst").distinct()
        )
        pivots = measure(_find_component_roots(contracted, store), store)

        members = vertices(edges).selectExpr("node AS user_id", "node AS pivot")
        members = store(
            _replace_ids_with_roots(
                _replace_ids_with_roots(members, friend_roots, "pivot"), pivots, "pivot"
            )
        )
        kinds = (
            _replace_ids_with_roots(contracted, pivots, "src", "dst")
            .groupBy(F.expr("src AS pivot"))
            .agg(F.expr("if(bool_or(src != dst), 'open', 'trap') AS kind"))
        )
        components = (
            members.groupBy("pivot")
            .agg(
                F.expr("min(user_id) AS component_id"),
                F.expr("count(*) AS component_size"),
            )
            .join(kinds, "pivot", "left")
            .fillna({"kind": "dead_end"})
        )
        return spool(
            fan_out(members, measure(components, store), ["pivot"]).drop("pivot")
        )


def _replace_ids_with_roots(
    rows: DataFrame, roots: MeasuredTable, *columns: str
) -> DataFrame:
    """Replace each id in ``columns`` by its ``root``, if it has one."""
    for column in columns:
        joined = fan_out(
            rows, roots.view(f"node AS {column}", "root"), [column], how="left"
        )
        rows = joined.withColumn(column, F.coalesce("root", column)).select(
            *rows.columns
        )
    return rows


def _find_component_roots(graph: DataFrame, store: Store) -> DataFrame:
    """Return ``(node, root)`` with one root per component. Omitted nodes are singletons.

    All members of a component share the same forward (``ahead``) and backward (``behind``) label.
    Where the two are equal, the component is resolved. Arcs whose endpoints have different labels
    are on no cycle and are dropped. The remainder splits into ever smaller subgraphs, which are
    searched in parallel.
    """
    remaining = measure(graph.where("src != dst"), store)
    root_dfs = [graph.selectExpr("src AS node", "src AS root").limit(0)]
    while remaining.rows:
        labels = _min_reachable_nodes(remaining.frame, len(root_dfs), store)
        root_dfs.append(
            labels.frame.where("ahead = behind").selectExpr("node", "ahead AS root")
        )
        labelled = remaining.frame
        for endpoint in ("src", "dst"):
            endpoint_labels = labels.view(
                f"node AS {endpoint}", f"struct(ahead, behind) AS {endpoint}_part"
            )
            labelled = fan_out(labelled, endpoint_labels, [endpoint])
        unresolved = labelled.where(
            "src_part = dst_part AND src_part.ahead != src_part.behind"
        )
        remaining = measure(unresolved.select("src", "dst"), store)
    return union_all(root_dfs)


def _min_reachable_nodes(edges: DataFrame, seed: int, store: Store) -> MeasuredTable:
    """Return ``(node, ahead, behind)``: the lowest-hash node reachable forward and backward.

    Each node reads the labels of its neighbours and of the node that is its current label. This
    pointer jumping speeds up convergence on long chains.
    """
    neighbours = edges.selectExpr(
        "stack(4, true, src, dst, false, dst, src, true, dst, dst, false, src, src)"
        " AS (is_ahead, node, via)"
    )
    min_label_expr = f"min_by(find, xxhash64({seed}, find))"
    with scratch(edges.sparkSession) as iteration_store:
        labels = measure(
            neighbours.selectExpr("is_ahead", "node", "node AS find").distinct(),
            iteration_store,
        )
        while True:
            current = labels.frame.select("is_ahead", "node", "find")
            via_labels = labels.view("is_ahead", "node AS via", "find")
            messages = fan_out(
                neighbours.union(current), via_labels, ["is_ahead", "via"]
            )
            updated = (
                messages.selectExpr(*current.columns, "NULL AS before")
                .union(current.selectExpr("*", "find"))
                .groupBy("is_ahead", "node")
                .agg(
                    F.expr(f"{min_label_expr} AS find"),
                    F.expr(f"{min_label_expr} != max(before) AS is_new"),
                )
            )
            updated, metrics = observed(
                updated, iteration_store, improved="count_if(is_new)"
            )
            labels = replace(labels, frame=updated)
            if not metrics["improved"]:
                break
        node_labels = updated.groupBy("node").agg(
            F.expr("max(find) FILTER (WHERE is_ahead) AS ahead"),
            F.expr("max(find) FILTER (WHERE NOT is_ahead) AS behind"),
        )
        return measure(node_labels, store)
