"""Local community detection by a sweep cut over personalized PageRank (Andersen, Chung and Lang)."""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.functions.scores import double_literal, desc_rounded
from acquaint.operators.graph import distinct_users, out_degree
from acquaint.plans.joins import lookup_join
from acquaint.plans.lineage import spool, tidy
from acquaint.plans.ordering import positions
from acquaint.plans.sizes import MeasuredTable, measure
from acquaint.settings import TILE_ROWS, get_partition_count_for_rows
from acquaint.walks.districts import PartitionedGraph
from acquaint.walks.recommenders import restarting_walk
from acquaint.walks.steps import DEFAULT_ITERATIONS, DEFAULT_RESTART_PROB
from acquaint.walks.waves import Walk, Waves

# Degree-normalized scores are far smaller than raw scores, so they are compared at higher precision.
SWEEP_DECIMALS = 12

# Limits row size: a graph partition's row holds one score per vertex for each user in the batch.
MAX_USERS_PER_BATCH = 100


@tidy
def local_communities(
    friends: DataFrame,
    targets: DataFrame,
    restart: float = DEFAULT_RESTART_PROB,
    iterations: int = DEFAULT_ITERATIONS,
    progress: str | None = None,
) -> DataFrame:
    """Return ``(user_id, member_id, rank, conductance)`` per target in a symmetric, simple graph.

    The target ranks first, followed by all vertices with a nonzero score, ordered by
    degree-normalized score. The community is the prefix of that order with the lowest conductance
    (the fraction of its members' arcs that leave it). It holds at most half of all arcs, and ties
    go to the shortest prefix. Targets are processed in batches, which are saved to the
    ``progress`` directory if one is given. Targets with no friends produce no rows.
    """
    walk = restarting_walk([restart], [iterations])
    links = measure(friends)
    degrees = measure(out_degree(links.frame))
    users_with_friends = degrees.view("src AS user_id")
    users = measure(
        lookup_join(
            distinct_users(targets), users_with_friends, ["user_id"], "left_semi"
        )
    )

    id_type = links.frame.schema["src"].dataType.simpleString()
    schema = f"user_id {id_type}, member_id {id_type}, rank bigint, conductance double"
    user_batches = _SubgraphUserBatches(links, degrees, users, walk)
    communities = user_batches.run(
        partial(_find_best_cuts, walk, degrees.rows, links.rows // 2), schema, progress
    )
    return communities.drop("restart", "iterations")


class _SubgraphUserBatches(Waves):
    """Processes batches of users over a ``PartitionedGraph``.

    The result callback receives the graph and the batch's ``(user_id, seat)`` table, where
    ``seat`` is the user's index in the batch.
    """

    def __init__(
        self,
        links: MeasuredTable,
        degrees: MeasuredTable,
        users: MeasuredTable,
        walk: Walk,
    ):
        super().__init__(links.view("src", "dst", "1D AS share"), users, walk)
        self._links, self._degrees = links, degrees
        self._wave_users = min(self._wave_users, MAX_USERS_PER_BATCH)
        self._count = -(-users.rows // self._wave_users)

    def _routes(self) -> PartitionedGraph:
        return PartitionedGraph(self._links, self._degrees)

    def _digests(
        self,
        graph: PartitionedGraph,
        batch_id: int,
        result_fn: Callable[[PartitionedGraph, MeasuredTable], DataFrame],
    ) -> Iterator[DataFrame]:
        [restart], [iterations] = self._walk.restarts, self._walk.iterations
        batch_result = result_fn(graph, self._walkers(batch_id))
        yield batch_result.selectExpr(
            "*", f"{double_literal(restart)} AS restart", f"{iterations} AS iterations"
        )


def _find_best_cuts(
    walk: Walk,
    n_vertices: int,
    n_links: int,
    districts: PartitionedGraph,
    walkers: MeasuredTable,
) -> DataFrame:
    n_partitions = get_partition_count_for_rows(
        walkers.frame.sparkSession, n_vertices * walkers.rows
    )
    scores = districts.walk(walkers, walk.restarts[0], walk.iterations[0])
    order = [F.desc("is_home"), desc_rounded("per_friend", SWEEP_DECIMALS), "node"]
    ranked = positions(scores, ["seat"], order, slices=n_partitions)
    best_cuts = (
        _compute_sweep_totals(
            spool(districts.gains(ranked, n_partitions)), n_partitions
        )
        .where(f"volume <= {n_links}")
        .groupBy("seat")
        .agg(
            F.expr("min(struct(leaving / volume AS conductance, rank AS size)) AS cut")
        )
    )
    user_cuts = measure(lookup_join(best_cuts, walkers, ["seat"]))
    members = lookup_join(ranked, user_cuts, ["seat"]).where("rank <= cut.size")
    return members.selectExpr("user_id", "node AS member_id", "rank", "cut.conductance")


def _compute_sweep_totals(deltas: DataFrame, n_partitions: int) -> DataFrame:
    """Compute the ``volume`` and cut size (``leaving``) of every prefix of each user's ranking.

    Ranks are contiguous, so they can be split into blocks without a sort. Prefix sums are computed
    within each block and then offset by the totals of the preceding blocks.
    """
    deltas = deltas.selectExpr(
        "*", f"rank DIV {TILE_ROWS.of(deltas.sparkSession)} AS stretch"
    )
    sum_cols = ("volume", "leaving")
    keys = ["seat", "stretch"]
    block_totals = deltas.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offset_template = (
        "sum({0}) OVER (PARTITION BY seat ORDER BY stretch) - {0} AS {0}_before"
    )
    cumsum_template = "sum({0}) OVER (PARTITION BY seat, stretch ORDER BY rank) AS {0}"
    block_offsets = measure(
        block_totals.selectExpr(*keys, *map(offset_template.format, sum_cols))
    )
    cumsums = deltas.repartition(n_partitions, *keys).selectExpr(
        *keys, "rank", *map(cumsum_template.format, sum_cols)
    )
    total_exprs = [f"{name} + {name}_before AS {name}" for name in sum_cols]
    return lookup_join(cumsums, block_offsets, keys).selectExpr(
        "seat", "rank", *total_exprs
    )
