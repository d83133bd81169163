"""Balanced partitioning of a symmetric, simple graph into shards that co-locate friends.

Users are clustered hierarchically. Sorting them by cluster, coarsest level first, gives a linear
embedding in which friends are close, and this is split into equal ranges to form the shards (Aydin,
Bateni and Mirrokni, 2016). Balanced label propagation then moves users to shards that hold more of
their friends, subject to shard capacity (Ugander and Backstrom, 2013).
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.arguments import require_positive
from acquaint.plans.joins import fan_out
from acquaint.plans.lineage import rolling_store, spool, tidy
from acquaint.plans.ordering import positions, top_per_group
from acquaint.plans.routes import STEPS_PER_CHECKPOINT, MessageRouter
from acquaint.plans.sizes import MeasuredTable, measure

DEFAULT_SHARDS = 16

# Coarsening stops at this many clusters per shard, or once a level retains more than this
# fraction of the previous level's nodes.
CLUSTERS_PER_SHARD = 8
STALL_RATIO = 0.8


@tidy
def assign_shards(
    friends: DataFrame,
    shards: int = DEFAULT_SHARDS,
    slack_percent: int = 5,
    passes: int = 2,
) -> DataFrame:
    """Return ``(user_id, shard)`` for every user with a friend, with shards numbered from 0.

    No shard exceeds the average size by more than ``slack_percent``, rounded up, at any point
    during the refinement ``passes``.
    """
    require_positive(shards=shards)
    edges = measure(friends.selectExpr("src", "dst", "1L AS weight"), spool)
    with MessageRouter(edges) as router:
        hierarchy = measure(
            _build_cluster_hierarchy(edges, router, CLUSTERS_PER_SHARD * shards), spool
        )
        shard_expr = f"int((rank - 1) * {shards} DIV {max(hierarchy.rows, 1)}) AS shard"
        store = rolling_store(spool)
        assignments = store(
            positions(hierarchy.frame, [], ["path"]).selectExpr("node", shard_expr)
        )
        capacity = -(-(100 + max(slack_percent, 0)) * hierarchy.rows // (100 * shards))
        for _ in range(passes):
            assignments = store(_refine_shards(router, assignments, capacity))
    return assignments.toDF("user_id", "shard")


def _build_cluster_hierarchy(
    edges: MeasuredTable, user_router: MessageRouter, target_clusters: int
) -> DataFrame:
    """Return each ``node`` with its cluster ``path``, from the coarsest level down to itself."""
    graph = edges.frame
    levels = []
    store = rolling_store(spool)
    while True:
        with (
            MessageRouter(graph.where("src != dst"))
            if levels
            else nullcontext(user_router)
        ) as router:
            levels.append(_assign_clusters(graph, router, seed=len(levels)))
            has_stalled = (
                len(levels) > 1 and levels[-1].rows > STALL_RATIO * levels[-2].rows
            )
            if levels[-1].rows <= target_clusters or has_stalled:
                break
            graph = store(_coarsen_graph(graph, router, levels[-1]))

    paths = levels.pop().frame.selectExpr("node", "array(label, node) AS path")
    for level in reversed(levels):
        parent_paths = fan_out(
            level.frame, paths.toDF("label", "path"), ["label"], how="left"
        )
        paths = parent_paths.selectExpr(
            "node", "array_append(nvl(path, array(label)), node) AS path"
        )
    return paths


def _assign_clusters(
    graph: DataFrame, router: MessageRouter, seed: int
) -> MeasuredTable:
    """Assign a ``label`` to each ``node`` with a neighbour, using a few label propagation steps.

    A node's vote (``pull``) is the edge weight divided by its own volume, so hubs have little
    influence. Its vote for its current label (``hold``) equals its strongest neighbour's vote.
    """
    volumes = graph.groupBy(F.expr("src AS node")).agg(
        F.expr("sum(weight) AS volume"), F.expr("bool_or(src != dst) AS has_neighbor")
    )
    volumes = spool(
        volumes.where("has_neighbor").selectExpr("node", "node AS label", "volume")
    )
    vote_order = [F.desc("pull"), F.expr(f"xxhash64({seed}, label)").desc()]

    def send_votes(labels: DataFrame) -> DataFrame:
        return router.send(labels).selectExpr(
            "node", "label", "weight / volume AS pull"
        )

    def select_top_votes(votes: DataFrame) -> DataFrame:
        return top_per_group(votes, ["node"], vote_order, 1)

    # All labels are distinct initially, so the strongest neighbour ties with the node itself.
    initial_label_expr = (
        f"if(xxhash64({seed}, label) > xxhash64({seed}, node), label, node) AS label"
    )
    initial_labels = select_top_votes(send_votes(volumes)).selectExpr(
        "node", initial_label_expr, "pull AS hold"
    )
    store = rolling_store(spool)
    labels = store(initial_labels.join(volumes.drop("label"), "node"))
    for _ in range(STEPS_PER_CHECKPOINT - 1):
        votes = send_votes(labels).union(labels.select("node", "label", "hold"))
        votes = (
            router.deliver(votes)
            .groupBy("node", "label")
            .agg(F.expr("sum(pull) AS pull"))
        )
        new_labels = select_top_votes(votes).select("node", "label")
        labels = store(new_labels.join(labels.drop("label"), "node"))
    return measure(labels.select("node", "label"), store)


def _coarsen_graph(
    graph: DataFrame, router: MessageRouter, labels: MeasuredTable
) -> DataFrame:
    """Contract each cluster to one node, keeping internal weight in its volume as a self-loop."""
    total_weight = F.expr("sum(weight) AS weight")
    incoming = (
        router.send(labels.frame)
        .groupBy("node", F.expr("label AS src"))
        .agg(total_weight)
    )
    self_loops = graph.where("src = dst").selectExpr("dst", "NULL", "weight")
    labelled = fan_out(spool(incoming.union(self_loops)), labels, ["node"])
    return labelled.groupBy(
        F.expr("nvl(src, label) AS src"), F.expr("label AS dst")
    ).agg(total_weight)


def _refine_shards(
    router: MessageRouter, assignments: DataFrame, capacity: int
) -> DataFrame:
    """Move the users with the highest gain to the shard that holds most of their friends.

    Each pair of shards swaps equal numbers of users. The remaining requests share the target
    shard's spare capacity proportionally.
    """
    friend_counts = (
        router.send(assignments)
        .groupBy("node", "shard")
        .count()
        .toDF("node", "wanted", "friends")
    )
    move_requests = spool(
        friend_counts.join(assignments, "node")
        .groupBy("node", "shard")
        .agg(
            F.expr("max(struct(friends, wanted)).wanted AS wanted"),
            F.expr("max(friends) - max(if(wanted = shard, friends, 0)) AS gain"),
        )
        .where("gain > 0")
    )
    bidirectional_expr = (
        "stack(2, shard, wanted, 1, wanted, shard, 0) AS (shard, wanted, is_own)"
    )
    spare_capacity = assignments.groupBy(F.expr("shard AS wanted")).agg(
        F.expr(f"{capacity} - count(*) AS room")
    )
    quotas = (
        move_requests.selectExpr(bidirectional_expr)
        .groupBy("shard", "wanted")
        .agg(
            F.expr("sum(is_own) AS asked"),
            F.expr("least(sum(is_own), sum(1 - is_own)) AS swaps"),
        )
        .join(spare_capacity, "wanted")
        .selectExpr("*", "sum(asked - swaps) OVER (PARTITION BY wanted) AS surplus")
        .selectExpr(
            "*",
            "swaps + (asked - swaps) * room DIV greatest(surplus, room, 1) AS quota",
        )
    )
    ranked_requests = positions(
        move_requests, ["shard", "wanted"], [F.desc("gain"), "node"]
    )
    moves = fan_out(ranked_requests, quotas, ["shard", "wanted"]).where("rank <= quota")
    with_moves = assignments.join(moves.select("node", "wanted"), "node", "left")
    return with_moves.selectExpr("node", "nvl(wanted, shard) AS shard")
