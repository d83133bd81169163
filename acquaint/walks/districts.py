"""Exact random walks over a whole symmetric graph, using locality-based edge partitioning.

Each edge is assigned to one subgraph (the ``district`` column), along with most nearby edges. A
vertex with edges in several subgraphs is a boundary vertex. Mass propagates locally within a
subgraph's row, so each step shuffles only the mass that reaches boundary vertices. The partitioning
never affects the results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acquaint.functions.arrays import numbered
from acquaint.plans.joins import lookup_join, union_all
from acquaint.plans.lineage import checkpoint, checkpoint_step, release, rolling_store
from acquaint.plans.routes import MessageRouter
from acquaint.plans.sizes import MeasuredTable, measure
from acquaint.settings import SUBGRAPH_EDGES, HUB_DEGREE, get_partition_count_for_rows

# Vertices are grouped by the minimum vertex hash within this many hops, excluding hubs.
LABEL_PROPAGATION_STEPS = 6

# Steps between mass checkpoints, each of which is shuffled once. In between, a subgraph recomputes
# its masses from the last checkpoint and the boundary inflow received since then.
MAX_REPLAY_STEPS = 5


class PartitionedGraph:
    """A symmetric, simple graph with its ``(src, degree)`` table, stored as one row per subgraph.

    A vertex has a local index (``place``) in each subgraph that contains it. Use as a context
    manager, and materialise results before exiting it.
    """

    def __init__(self, edges: MeasuredTable, degrees: MeasuredTable):
        self._tasks = get_partition_count_for_rows(edges.frame.sparkSession, edges.rows)
        self._ids = edges.frame.schema["src"].dataType.simpleString()
        schema = f"district bigint, nodes array<{self._ids}>, degrees array<bigint>, ends binary"
        assigned_edges = self._dealt(
            _assign_edges_to_subgraphs(edges, degrees, self._tasks)
        )
        subgraphs = checkpoint_step(
            assigned_edges.groupBy("district").applyInArrow(
                _make_subgraph_indexer(), schema
            )
        )
        self._members = subgraphs.selectExpr(
            "district", "posexplode(arrays_zip(nodes, degrees)) AS (place, member)"
        ).selectExpr(
            "district", "place", "member.nodes AS node", "member.degrees AS part"
        )
        node_stats = self._members.groupBy("node").agg(
            F.expr("sum(part) AS degree"),
            F.expr("min(district) AS owner"),
            F.expr("count(*) > 1 AS is_shared"),
        )
        shared_nodes = measure(node_stats.where("is_shared"), checkpoint_step)
        boundary = checkpoint_step(lookup_join(self._members, shared_nodes, ["node"]))
        boundary_expr = "collect_list(struct(node, place, degree, district = owner AS is_own)) AS border"
        boundary_lists = (
            self._dealt(boundary).groupBy("district").agg(F.expr(boundary_expr))
        )
        self._layout = checkpoint_step(
            _join_on_subgraph(self._dealt(subgraphs.drop("degrees")), boundary_lists)
        )
        self._posts = MessageRouter(
            boundary.selectExpr("node AS src", "district AS dst", "place")
        )

    def __enter__(self) -> PartitionedGraph:
        self._posts.__enter__()
        return self

    def __exit__(self, *error: object) -> None:
        self._posts.__exit__(*error)

    def walk(self, users: MeasuredTable, restart: float, iterations: int) -> DataFrame:
        """Run personalised PageRank for each ``(user_id, seat)``; ``seat`` is a 0-based walk index.

        Returns ``(seat, node, per_friend, is_home, district, place)`` for every positive mass,
        where ``per_friend`` is the degree-normalised mass and ``is_home`` marks the seed vertex.
        ``district`` is null for boundary vertices.
        """
        seed_nodes = users.view("user_id AS node", "seat")
        seeds = self._dealt(lookup_join(self._members, seed_nodes, ["node"])).groupBy(
            "district"
        )
        seeds = seeds.agg(F.expr("collect_list(struct(place, seat)) AS homes"))
        static_df = self._held(
            _join_on_subgraph(self._dealt(self._layout), self._dealt(checkpoint(seeds)))
        )
        initial_state = static_df
        cached_dfs = [static_df]
        store = rolling_store(checkpoint)
        try:
            for remaining in range(iterations, 0, -MAX_REPLAY_STEPS):
                output_cols = (
                    static_df.columns if remaining <= MAX_REPLAY_STEPS else ["district"]
                )
                steps = min(remaining, MAX_REPLAY_STEPS)
                state, inflows = self._advanced(
                    initial_state, users.rows, restart, steps
                )
                mass = _make_mass_udf(users.rows, restart, steps)(
                    _to_state_struct(state)
                )
                mass_df = store(state.select(*output_cols, mass.alias("mass")))
                for inflow in inflows:
                    release(inflow)
                if len(cached_dfs) > 1:
                    cached_dfs.pop().unpersist()
                if remaining > MAX_REPLAY_STEPS:
                    cached_dfs.append(self._held(self._dealt(mass_df)))
                    initial_state = _join_on_subgraph(*cached_dfs)
        finally:
            for df in cached_dfs:
                df.unpersist()
        schema = f"seat int, node {self._ids}, per_friend double, is_home boolean"
        return mass_df.mapInArrow(
            _make_mass_extractor(users.rows), f"{schema}, district bigint, place int"
        )

    def gains(self, ranked: DataFrame, num_partitions: int) -> DataFrame:
        """Compute the change in volume and cut size as each ``walk`` row is added in ``rank`` order.

        Returns ``(seat, rank, volume, leaving)``: the changes in the sweep set's arc count and in
        the number of arcs leaving it. A boundary vertex has one partial row per subgraph.
        """
        interior = ranked.where("district IS NOT NULL").select(
            "district", "place", "seat", "rank"
        )
        boundary = self._posts.send(
            ranked.where("district IS NULL").select("node", "seat", "rank")
        )
        ranks = interior.unionByName(boundary.withColumnRenamed("node", "district"))
        ranks, endpoints = (
            df.repartition(num_partitions, "district").groupBy("district")
            for df in (ranks, self._layout.select("district", "ends"))
        )
        schema = "seat int, rank bigint, volume bigint, leaving bigint"
        return ranks.cogroup(endpoints).applyInArrow(_make_gain_calculator(), schema)

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._tasks, "district")

    def _held(self, df: DataFrame) -> DataFrame:
        df.persist().write.format("noop").mode("append").save()
        return df

    def _advanced(
        self, initial_state: DataFrame, num_walks: int, restart: float, steps: int
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return the subgraphs with the ``inflow`` of their next ``steps``, and its checkpoints.

        A boundary vertex's inflow is the total mass it receives from all subgraphs in one step.
        """
        state, inflows = initial_state, []
        mass_sums = F.array(
            *(F.expr(f"sum(masses[{walk_id}])") for walk_id in range(num_walks))
        ).alias("masses")
        for step in range(steps):
            outflow = _make_outflow_udf(num_walks, restart, step)(
                _to_state_struct(state)
            ).alias("outflow")
            partials = state.where("border IS NOT NULL").select("border", outflow)
            partials = partials.selectExpr(
                "inline(arrays_zip(border.node, outflow)) AS (node, masses)"
            )
            totals = (
                partials.where("array_max(masses) > 0").groupBy("node").agg(mass_sums)
            )
            messages = self._posts.send(totals).withColumnRenamed("node", "district")
            inflows.append(checkpoint(messages.withColumn("step", F.lit(step))))
            inflow = self._dealt(union_all(inflows)).groupBy("district")
            inflow = inflow.agg(
                F.expr("collect_list(struct(step, place, masses)) AS inflow")
            )
            state = _join_on_subgraph(initial_state, inflow)
        return state, inflows


def _to_state_struct(state: DataFrame) -> Column:
    return F.struct(*state.drop("nodes").columns)


def _join_on_subgraph(subgraphs: DataFrame, other: DataFrame) -> DataFrame:
    return subgraphs.join(other.hint("shuffle_hash"), "district", "left")


def _assign_edges_to_subgraphs(
    edges: MeasuredTable, degrees: MeasuredTable, num_partitions: int
) -> DataFrame:
    """Assign each undirected edge to one ``district``, preferring that of a non-hub endpoint."""
    spark = edges.frame.sparkSession
    arcs_per_subgraph = 2 * SUBGRAPH_EDGES.of(spark)
    hubs = measure(degrees.frame.where(f"degree > {HUB_DEGREE.of(spark)}"))
    flagged = edges.frame.select("src", "dst")
    for endpoint in ("src", "dst"):
        flagged = lookup_join(
            flagged,
            hubs.view(f"src AS {endpoint}", f"true AS {endpoint}_hub"),
            [endpoint],
            "left",
        )
    flagged = flagged.fillna(False, ["src_hub", "dst_hub"])

    labels = _propagate_labels(flagged.where("NOT src_hub"), num_partitions)
    split_counts = labels.groupBy("label").agg(
        F.expr(f"sum(degree) DIV {arcs_per_subgraph} + 1 AS pieces")
    )
    split_labels = lookup_join(
        labels,
        measure(split_counts.where("pieces > 1"), checkpoint_step),
        ["label"],
        "left",
    )
    salt = "pmod(xxhash64(node), coalesce(pieces, 1))"
    num_subgraphs = edges.rows // arcs_per_subgraph + 1
    owners = split_labels.selectExpr(
        "node AS src", f"pmod(xxhash64(label, {salt}), {num_subgraphs}) AS district"
    )
    local_edges = flagged.where("NOT src_hub AND (dst_hub OR src < dst)").select(
        "src", "dst"
    )
    local_edges = local_edges.repartition(num_partitions, "src").join(
        owners.repartition(num_partitions, "src").hint("merge"), "src"
    )
    hub_edges = flagged.where("src_hub AND dst_hub AND src < dst")
    hashed_subgraph = f"pmod(xxhash64(src, dst), {num_subgraphs}) AS district"
    return local_edges.unionByName(hub_edges.selectExpr("src", "dst", hashed_subgraph))


def _propagate_labels(arcs: DataFrame, num_partitions: int) -> DataFrame:
    """Return ``(node, degree, label)`` per source vertex; labels do not cross ``dst_hub`` arcs."""
    adjacency = arcs.repartition(num_partitions, "src").groupBy("src")
    adjacency = adjacency.agg(
        F.expr("collect_list(dst) FILTER (WHERE NOT dst_hub) AS dst"),
        F.expr("count(*) AS degree"),
        F.expr("least(hash(src), min(hash(dst)) FILTER (WHERE NOT dst_hub)) AS label"),
    )
    adjacency = measure(adjacency, checkpoint_step)
    store = rolling_store()
    labels = adjacency.frame.selectExpr(
        "src AS node", "degree", "label", "true AS is_new"
    )
    with MessageRouter(adjacency.view("src", "dst")) as router:
        for _ in range(LABEL_PROPAGATION_STEPS - 1):
            messages = router.send(labels.where("is_new").select("node", "label"))
            received = messages.selectExpr("explode(node) AS node", "label")
            received = received.repartition(num_partitions, "node").groupBy("node")
            received = received.agg(F.expr("min(label) AS heard")).hint("shuffle_hash")
            joined = labels.repartition(num_partitions, "node").join(
                received, "node", "left"
            )
            update_exprs = ["least(label, heard) AS label", "heard < label AS is_new"]
            labels = store(joined.selectExpr("node", "degree", *update_exprs))
    return labels


def _make_subgraph_indexer() -> Callable[[pa.Table], pa.Table]:
    """Build a function that packs a subgraph's edges into one row, with local indices in ``ends``."""

    def index_subgraph(edges: pa.Table) -> pa.Table:
        local_indices, node_ids = numbered(edges["src"], edges["dst"])
        return pa.table(
            {
                "district": edges["district"][:1],
                "nodes": pa.ListArray.from_arrays([0, len(node_ids)], node_ids),
                "degrees": [np.bincount(local_indices)],
                "ends": [local_indices.astype(np.int32).tobytes()],
            }
        )

    return index_subgraph


def _make_walk_replayer(
    num_walks: int, restart: float, steps: int
) -> Callable[[pa.StructScalar], tuple]:
    """Build a function that replays ``steps`` steps of a subgraph's walks from its stored ``mass``.

    The function returns the masses by walk and local index, the degrees, the seed mask, and a
    function that propagates masses one step along the subgraph's edges.
    """

    def replay(row: pa.StructScalar) -> tuple:
        src = np.frombuffer(row["ends"].as_buffer(), np.int32).astype(np.int64)
        degrees = np.bincount(src)
        dst = np.roll(src, len(src) // 2)
        is_seed = np.zeros((num_walks, len(degrees)), bool)
        if boundary := row["border"].values:
            degrees[boundary.field("place").to_numpy()] = boundary.field(
                "degree"
            ).to_numpy()
        if seeds := row["homes"].values:
            is_seed[seeds.field("seat").to_numpy(), seeds.field("place").to_numpy()] = (
                True
            )

        def propagate(mass: np.ndarray) -> np.ndarray:
            contribs = (1 - restart) / degrees * mass
            return np.array(
                [
                    np.bincount(dst, walk_contribs[src], len(degrees))
                    for walk_contribs in contribs
                ]
            )

        mass = is_seed.astype(np.float64)
        if "mass" in row:
            mass = np.frombuffer(row["mass"].as_buffer()).reshape(num_walks, -1)
        for step in range(steps):
            mass = propagate(mass)
            if inflow := row["inflow"].values:
                inflow = inflow.filter(inflow.field("step").to_numpy() == step)
                totals = (
                    inflow.field("masses").flatten().to_numpy().reshape(-1, num_walks)
                )
                mass[:, inflow.field("place").to_numpy()] = totals.T
            mass[is_seed] += restart
        return mass, degrees, is_seed, propagate

    return replay


def _make_mass_udf(
    num_walks: int, restart: float, steps: int
) -> Callable[[Column], Column]:
    """Build a UDF that computes a subgraph's ``mass`` after ``steps`` steps with known inflow."""
    replay = _make_walk_replayer(num_walks, restart, steps)

    def compute_masses(rows: pa.Array) -> pa.Array:
        return pa.array([replay(row)[0].tobytes() for row in rows], pa.binary())

    return F.arrow_udf(compute_masses, "binary")


def _make_outflow_udf(
    num_walks: int, restart: float, steps: int
) -> Callable[[Column], Column]:
    """Build a UDF for the mass a subgraph sends to each boundary vertex in step ``steps + 1``."""
    replay = _make_walk_replayer(num_walks, restart, steps)

    def compute_row_outflow(row: pa.StructScalar) -> list[np.ndarray]:
        mass, _, _, propagate = replay(row)
        return list(propagate(mass).T[row["border"].values.field("place").to_numpy()])

    def compute_outflow(rows: pa.Array) -> pa.Array:
        return pa.array(
            [compute_row_outflow(row) for row in rows], pa.list_(pa.list_(pa.float64()))
        )

    return F.arrow_udf(compute_outflow, "array<array<double>>")


def _make_mass_extractor(
    num_walks: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a function that emits positive masses. Only a boundary vertex's owner emits it."""
    decode_state = _make_walk_replayer(num_walks, restart=0.0, steps=0)

    def extract_masses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            mass, degrees, is_seed, _ = decode_state(row)
            is_owned = np.ones(len(degrees), bool)
            is_boundary = np.zeros(len(degrees), bool)
            if boundary := row["border"].values:
                local_indices = boundary.field("place").to_numpy()
                is_owned[local_indices] = boundary.field("is_own").to_numpy(
                    zero_copy_only=False
                )
                is_boundary[local_indices] = True
            walk_ids, local_indices = np.nonzero((mass > 0) & is_owned)
            subgraph_ids = np.full(len(local_indices), row["district"].as_py())
            yield pa.record_batch(
                {
                    "seat": walk_ids.astype(np.int32),
                    "node": row["nodes"].values.take(local_indices),
                    "per_friend": mass[walk_ids, local_indices]
                    / degrees[local_indices],
                    "is_home": is_seed[walk_ids, local_indices],
                    "district": pa.array(subgraph_ids, mask=is_boundary[local_indices]),
                    "place": local_indices.astype(np.int32),
                }
            )

    return extract_masses


def _make_gain_calculator() -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that computes one subgraph's ``gains`` from its ranks and edges."""

    def compute_gains(ranks: pa.Table, subgraph: pa.Table) -> pa.Table:
        endpoints = np.frombuffer(subgraph["ends"][0].as_buffer(), np.int32).astype(
            np.int64
        )
        degrees, (src, dst) = np.bincount(endpoints), endpoints.reshape(2, -1)
        walk_ids, local_indices, rank_values = (
            ranks[name].to_numpy() for name in ("seat", "place", "rank")
        )
        num_earlier_neighbors = np.zeros(len(ranks), np.int64)
        for walk_id in np.unique(walk_ids):
            walk_rows = np.flatnonzero(walk_ids == walk_id)
            node_ranks = np.full(len(degrees), np.iinfo(np.int64).max)
            node_ranks[local_indices[walk_rows]] = rank_values[walk_rows]
            later_endpoints = np.where(node_ranks[src] > node_ranks[dst], src, dst)
            num_earlier_neighbors[walk_rows] = np.bincount(
                later_endpoints, minlength=len(degrees)
            )[local_indices[walk_rows]]
        volume = degrees[local_indices]
        columns = {
            "seat": walk_ids,
            "rank": rank_values,
            "volume": volume,
            "leaving": volume - 2 * num_earlier_neighbors,
        }
        return pa.table(columns)

    return compute_gains
