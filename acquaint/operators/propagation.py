"""Iterative algorithms on a symmetric, simple graph: communities, shortest paths and k-cores."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.arguments import require_positive
from acquaint.functions.arrays import as_lists, numbered
from acquaint.operators.components import component_roots
from acquaint.operators.graph import distinct_users, out_degree, with_self_loops
from acquaint.plans.joins import fan_out, lookup_join
from acquaint.plans.lineage import (
    Workspace,
    checkpoint,
    checkpoint_step,
    observed,
    rolling_store,
    scratch,
    spool,
)
from acquaint.plans.ordering import positions
from acquaint.plans.routes import STEPS_PER_CHECKPOINT, MessageRouter
from acquaint.plans.sizes import MeasuredTable, measure
from acquaint.settings import TASK_ROWS, get_partition_count_for_rows

# Maximum number of targets whose shortest-path state is packed into one row.
TARGETS_PER_BATCH = 16

# Switch to sparse updates once there are more than this many users per decreased estimate.
USERS_PER_DECREASE = 4

# A node whose estimate decreased sends its neighbours a delta that moves its vote to the new level.
# Each node sends itself the votes received so far, capped at its own level, plus a zero-vote
# sentinel that marks that level.
DELTA_VOTES = "array(struct(estimate level, 1L votes), struct(before level, -1L votes))"
RETAINED_VOTES = (
    "array_append(transform(heard, h -> struct(least(h.level, estimate) level, h.votes votes)), "
    "struct(estimate level, 0L votes))"
)


def label_propagation(friends: DataFrame, iterations: int = 15) -> DataFrame:
    """Return ``(user_id, community_id, community_size)`` from synchronous label propagation.

    In each iteration, a node takes the most frequent label among its neighbours and itself. Ties
    go to the smaller label.
    """
    require_positive(iterations=iterations)
    edges = measure(with_self_loops(friends))
    labels = edges.frame.where("is_self").selectExpr("src AS node", "src AS label")
    store = rolling_store()
    with MessageRouter(edges.view("src", "dst")) as router:
        for iteration in range(1, iterations + 1):
            label_counts = (
                router.deliver(router.send(labels)).groupBy("node", "label").count()
            )
            labels = label_counts.groupBy("node").agg(
                F.expr("min(struct(-count, label)).label AS label")
            )
            if iteration % STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
                labels = store(labels)
    return fan_out(labels, labels.groupBy("label").count(), ["label"]).selectExpr(
        "node AS user_id", "label AS community_id", "count AS community_size"
    )


def degrees_of_separation(friends: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``(user_id, node, hops, first_friend_id)`` for every node reachable from a target.

    Chains of degree-2 nodes are contracted first, so that the search, which runs from all targets
    at once, crosses a chain of any length in one step. Distances to chain nodes are filled in last.
    Only newly improved distances are sent to neighbours; the rest are retained through self-loops.
    """
    users = measure(distinct_users(targets))
    direct_arcs, shortcuts = _contract_chains(measure(friends, spool), users)
    junction_arcs = direct_arcs.union(shortcuts.where("NOT from_chain")).where(
        "src != dst"
    )
    junctions = (
        direct_arcs.union(shortcuts).where("NOT from_chain").select("src").distinct()
    )
    edges = junction_arcs.select("src", "dst", "length", "first")
    edges = edges.union(junctions.selectExpr("src", "src", "0L", "NULL"))
    junction_paths = _search_shortest_paths(
        measure(edges.selectExpr("*", "length > 0 AS is_onward"), spool), users
    )
    arcs_into_chains = shortcuts.where("from_chain").selectExpr(
        "dst AS node", "src", "length", "last AS first"
    )
    chain_paths = (
        fan_out(junction_paths, arcs_into_chains, ["node"])
        .drop("node")
        .withColumnRenamed("src", "node")
    )
    return junction_paths.union(_keep_shortest_paths(chain_paths)).where("hops > 0")


def core_numbers(friends: DataFrame) -> DataFrame:
    """Compute the exact k-core decomposition as ``(user_id, degree, core_number)``.

    Estimates start at the degree and decrease to the h-index of the neighbours' estimates
    (Montresor, De Pellegrini and Miorandi, 2013). Each node keeps a histogram of its neighbours'
    estimates, so after the first step only decreases are sent. Once those are sparse in a large
    graph, only the nodes that receive them are recomputed. A decrease moves along a chain by one
    node per step, so whenever convergence slows, whole chains are lowered at once.
    """
    edges = measure(with_self_loops(spool(friends)), spool)
    degrees = measure(
        out_degree(edges.frame.where("NOT is_self")).toDF("node", "degree"), spool
    )
    empty_histogram = (
        "cast(array() AS array<struct<level: bigint, votes: bigint>>) AS heard"
    )
    estimates = degrees.view(
        "node", "degree AS estimate", "0L AS before", empty_histogram
    ).frame
    spark = friends.sparkSession
    retain_latest = rolling_store(lambda df: df)
    prev_decreases = math.inf
    is_large = edges.rows > TASK_ROWS.of(spark)
    num_partitions = get_partition_count_for_rows(spark, edges.rows)
    with MessageRouter(edges, ["is_self"]) as router:
        while True:
            with Workspace() as workspace:
                if is_large and prev_decreases * USERS_PER_DECREASE < degrees.rows:
                    estimates = _propagate_decreases(
                        router, estimates, degrees.rows, num_partitions
                    )
                else:
                    for _ in range(STEPS_PER_CHECKPOINT):
                        estimates = _compute_h_indexes(
                            router.send(_build_vote_messages(estimates)), num_partitions
                        )
                decrease_count_expr = "count_if(estimate < before)"
                estimates, metrics = observed(
                    estimates, workspace.keep, falls=decrease_count_expr
                )
            retain_latest(estimates)
            if not metrics["falls"]:
                break
            if metrics["falls"] > prev_decreases / 2:
                estimates = spool(_cascade_decreases(edges.frame, estimates))
            prev_decreases = metrics["falls"]
    return estimates.join(degrees.frame, "node").selectExpr(
        "node AS user_id", "degree", "estimate AS core_number"
    )


def _contract_chains(
    friends: MeasuredTable, users: MeasuredTable
) -> tuple[DataFrame, DataFrame]:
    """Return the direct arcs between junctions, and all other arcs extended to the next junction.

    A junction is any node that is in ``users`` or whose degree is not 2. An extended arc has a
    ``length``, the ``first`` node after its source and the ``last`` node before its destination.
    Each pass doubles the lengths (pointer jumping). A cycle without a junction is unreachable and
    is dropped.
    """
    chain_nodes = (
        out_degree(friends.frame).where("degree = 2").selectExpr("src AS user_id")
    )
    chain_nodes = measure(lookup_join(chain_nodes, users, ["user_id"], "left_anti"))
    flagged_arcs = friends.frame
    for end, flag in (("src", "from_chain"), ("dst", "is_open")):
        flags = chain_nodes.view(f"user_id AS {end}", f"true AS {flag}")
        flagged_arcs = fan_out(flagged_arcs, flags, [end], how="left")
    start = ["src", "first", "from_chain"]
    end = ["dst", "last", "is_open"]
    flagged_arcs = flagged_arcs.fillna(False).selectExpr(
        "*", "dst AS first", "src AS last"
    )
    flagged_arcs = spool(flagged_arcs.selectExpr(*start, *end, "1L AS length"))

    shortcuts = flagged_arcs.where("from_chain OR is_open")
    prev_open_count = math.inf
    with scratch(flagged_arcs.sparkSession) as store:
        while True:
            prefixes = shortcuts.where("is_open").selectExpr(
                *start, "length", "dst via", "last back"
            )
            suffixes = shortcuts.where("from_chain")
            suffixes = suffixes.selectExpr(
                *end, "length AS more", "src AS via", "first AS onward"
            )
            extended = prefixes.join(suffixes, "via").where("onward != back")
            extended = extended.selectExpr(*start, *end, "length + more")
            shortcuts, metrics = observed(
                shortcuts.where("NOT is_open").union(extended),
                store,
                n_open="count_if(is_open)",
            )
            if metrics["n_open"] in (0, prev_open_count):
                break
            prev_open_count = metrics["n_open"]
        return flagged_arcs.where("NOT (from_chain OR is_open)"), spool(
            shortcuts.where("NOT is_open")
        )


def _search_shortest_paths(edges: MeasuredTable, users: MeasuredTable) -> DataFrame:
    """Return ``(user_id, node, hops, first_friend_id)`` for each junction reachable over ``edges``.

    Users are batched (``pack``) with one column each, so searches that reach a node in the same
    step share a row. A path (``way``) is encoded as one integer that sorts by hop count and then by
    the rank (``place``) of the first friend. Its lowest bit marks it as new, so an existing path
    wins a tie.
    """
    batch_size = max(1, min(TARGETS_PER_BATCH, users.rows))
    path_columns = [f"way{slot}" for slot in range(batch_size)]
    user_slots = measure(positions(users.frame, [], ["user_id"])).view(
        "user_id",
        f"(rank - 1) DIV {batch_size} AS pack",
        f"int((rank - 1) % {batch_size}) AS slot",
    )
    source_edges = lookup_join(
        edges.frame, users.view("user_id AS src"), ["src"], "left_semi"
    )
    first_friends = checkpoint(
        source_edges.where("is_onward").select("first").distinct()
    )
    first_friends = measure(positions(first_friends, [], ["first"], "place"))
    hop_stride = 2 * (first_friends.rows + 1)

    initial_paths = [
        f"if(slot = {slot}, 1L, NULL) AS {column}"
        for slot, column in enumerate(path_columns)
    ]
    state = user_slots.frame.selectExpr("pack", "user_id AS node", *initial_paths)
    store = rolling_store()
    has_new_path = " OR ".join(f"{column} % 2 = 1" for column in path_columns)
    routing_expr = (
        f"explode(if({has_new_path}, array(false, true), array(false))) AS is_onward"
    )
    extend_template = (
        f"if({{0}} % 2 = 1, {{0}} + {hop_stride} * length + 2 * place, NULL)"
    )
    min_template = f"min(if(length = 0, {{0}} - {{0}} % 2, {extend_template})) AS {{0}}"
    with MessageRouter(edges, ["is_onward"]) as router:
        for step in count(1):
            messages = router.send(state.selectExpr("*", routing_expr))
            if step == 1:
                messages = fan_out(messages, first_friends, ["first"], how="left")
            else:
                messages = messages.withColumn("place", F.lit(0))
            state = messages.groupBy("pack", "node").agg(
                *(F.expr(min_template.format(column)) for column in path_columns)
            )
            if step % STEPS_PER_CHECKPOINT == 0:
                state, metrics = observed(
                    state, store, improved=f"count_if({has_new_path})"
                )
                if not metrics["improved"]:
                    break
    unpivoted = state.selectExpr(
        "pack", "node", f"posexplode(array({', '.join(path_columns)})) AS (slot, way)"
    )
    decoded = lookup_join(
        unpivoted.where("way IS NOT NULL"), user_slots, ["pack", "slot"]
    ).selectExpr(
        "user_id",
        "node",
        f"way DIV {hop_stride} AS hops",
        f"way % {hop_stride} DIV 2 AS place",
    )
    paths = fan_out(decoded, first_friends, ["place"], how="left")
    return paths.selectExpr("user_id", "node", "hops", "first AS first_friend_id")


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    """Keep the shortest path per user and node, breaking ties by the smaller first friend id."""
    path_struct = "struct(hops + length hops, coalesce(first_friend_id, first) via)"
    shortest = paths.groupBy("user_id", "node").agg(
        F.expr(f"min({path_struct}) AS way")
    )
    return shortest.selectExpr(
        "user_id", "node", "way.hops", "way.via AS first_friend_id"
    )


def _build_vote_messages(estimates: DataFrame) -> DataFrame:
    """Build each node's message to itself, and one to its neighbours if its estimate changed."""
    routing_expr = (
        "explode(if(estimate = before, array(true), array(true, false))) AS is_self"
    )
    votes_expr = f"if(is_self, {RETAINED_VOTES}, {DELTA_VOTES}) AS ballots"
    return estimates.selectExpr("*", routing_expr).selectExpr(
        "node", "is_self", votes_expr
    )


def _propagate_decreases(
    router: MessageRouter, estimates: DataFrame, num_users: int, num_partitions: int
) -> DataFrame:
    """Run a few sparse steps that update only the nodes that sent or received a decrease."""
    active = measure(estimates.where("estimate < before"))
    for _ in range(STEPS_PER_CHECKPOINT):
        decreased = active.frame.where("estimate < before")
        updates = router.send(
            decreased.selectExpr("node", "false AS is_self", "estimate", "before")
        )
        updates = measure(updates, checkpoint_step)
        if not updates.rows:
            break
        recipients = lookup_join(
            estimates, _measure_nodes(updates), ["node"], "left_semi"
        )
        newly_active = lookup_join(
            recipients, _measure_nodes(active), ["node"], "left_anti"
        )
        active_estimates = active.frame.unionByName(newly_active)
        messages = active_estimates.selectExpr("node", f"{RETAINED_VOTES} AS ballots")
        messages = messages.union(updates.frame.selectExpr("node", DELTA_VOTES))
        step_partitions = min(
            num_partitions,
            num_partitions
            * USERS_PER_DECREASE
            * (active.rows + updates.rows)
            // num_users
            + 1,
        )
        active = measure(_compute_h_indexes(messages, step_partitions), checkpoint_step)
    inactive = lookup_join(estimates, _measure_nodes(active), ["node"], "left_anti")
    return inactive.unionByName(active.frame)


def _measure_nodes(table: MeasuredTable) -> MeasuredTable:
    """Select ``node``, deduplicating and remeasuring a large table in case it becomes broadcastable."""
    if table.is_small:
        return table.view("node")
    return measure(table.frame.select("node").distinct(), checkpoint_step)


def _compute_h_indexes(messages: DataFrame, num_partitions: int) -> DataFrame:
    """Compute each node's h-index from the votes in ``ballots``.

    ``before`` is the estimate last sent to the node's neighbours. Votes are pre-aggregated, so a
    task receives one row per node and distinct level, which is a small number even for a hub.
    """

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (non_empty_batches := [batch for batch in batches if len(batch)]):
            return
        table = pa.Table.from_batches(non_empty_batches)
        node_index, node_ids = numbered(table["node"])
        order = np.lexsort((-table["level"].to_numpy(), node_index))
        level, votes, is_own = (
            table[c].to_numpy()[order] for c in ("level", "votes", "is_own")
        )
        node_index = node_index[order]
        offsets = node_index.searchsorted(np.arange(len(node_ids)))
        cumulative_votes = votes.cumsum()
        cumulative_votes -= (cumulative_votes - votes)[offsets][node_index]
        histogram = pa.StructArray.from_arrays(
            [level, votes], ["level", "votes"]
        ).filter(votes != 0)
        yield pa.record_batch(
            {
                "node": node_ids,
                "estimate": np.maximum.reduceat(
                    np.minimum(level, cumulative_votes), offsets
                ),
                "before": np.maximum.reduceat(level * is_own, offsets),
                "heard": as_lists(node_index[votes != 0], len(node_ids), histogram),
                "had_no_slack": np.logical_or.reduceat(
                    is_own & (cumulative_votes <= level), offsets
                ),
            }
        )

    schema = (
        f"node {messages.schema['node'].dataType.simpleString()}, estimate bigint, before bigint, "
        "heard array<struct<level: bigint, votes: bigint>>, had_no_slack boolean"
    )
    return (
        messages.selectExpr("node", "inline_outer(ballots)")
        .where("level > 0")
        .groupBy("node", "level")
        .agg(F.expr("bool_or(votes = 0) AS is_own"), F.expr("sum(votes) AS votes"))
        .repartition(num_partitions, "node")
        .mapInArrow(compute_partition, schema)
    )


def _cascade_decreases(edges: DataFrame, estimates: DataFrame) -> DataFrame:
    """Lower every estimate that is guaranteed to drop because of the last step's decreases.

    A node has no slack if it has no more supporting neighbours than its estimate requires, so it
    decreases as soon as a neighbour at the same level does. A connected component of such nodes
    can therefore be lowered as a whole once any of them has decreased.
    """
    no_slack_nodes = measure(estimates.where("had_no_slack").select("node", "before"))
    same_level_edges = fan_out(
        edges, no_slack_nodes.view("node AS src", "before AS scope"), ["src"]
    )
    same_level_edges = fan_out(
        same_level_edges,
        no_slack_nodes.view("node AS dst", "before AS scope"),
        ["dst", "scope"],
    )
    components = component_roots(
        same_level_edges.selectExpr("scope", "src AS a", "dst AS b").where("a < b")
    )
    with_roots = checkpoint(estimates.join(components, "node", "left"))
    decreased_roots = (
        with_roots.where("estimate < before")
        .selectExpr("root", "true AS falls")
        .distinct()
    )
    return fan_out(with_roots, decreased_roots, ["root"], how="left").selectExpr(
        "node",
        "if(falls, least(estimate, before - 1), estimate) AS estimate",
        "before",
        "heard",
        "had_no_slack",
    )
