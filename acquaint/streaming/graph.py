"""Streaming jobs that incrementally maintain the graph and its derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acquaint.functions.scores import double_literal
from acquaint.jobs.link_store import LinkStore
from acquaint.jobs.maintenance import VISITS_SCHEMA
from acquaint.operators.events import ARC_COLUMNS, friendships_before_and_after
from acquaint.operators.graph import to_bidirectional_arcs, linked_pairs
from acquaint.operators.pairs import mutual_friend_counts
from acquaint.plans.concurrency import run_concurrently
from acquaint.plans.joins import fan_out
from acquaint.plans.lineage import checkpoint, spool
from acquaint.sources.scans import (
    REJECTED_LINES_SCHEMA,
    select_valid_arcs,
    parse_integer_edges,
    rejected_lines,
)
from acquaint.sources.tables import create_literal_table
from acquaint.sources.versioned import AppendTable, CounterTable, UpsertTable
from acquaint.streaming.base import StreamJob
from acquaint.walks.stationary import (
    compute_drift_bound,
    normalize_scores,
    iterate_until_converged,
)
from acquaint.walks.steps import DEFAULT_RESTART_PROB

FRIENDSHIP_SCHEMA = (
    "a bigint, b bigint, was_confirmed boolean, last_event_time timestamp"
)
FRIEND_SCHEMA = "src bigint, dst bigint, are_friends boolean"
DRIFT_STATE_SCHEMA = "settled_in bigint, drift double"
CONVERGED_SCORES_SCHEMA = "node bigint, user_id bigint, visits double, score double"


class EdgeFileIngest(StreamJob):
    """Appends arcs parsed from a ``(file_name, line)`` stream and maintains per-user degrees."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.edges = AppendTable(spark, f"{output}/edges", "src bigint, dst bigint")
        self.rejected = AppendTable(
            spark, f"{output}/rejected_lines", REJECTED_LINES_SCHEMA
        )
        self.degrees = CounterTable(
            spark,
            f"{output}/degrees",
            "user_id bigint, out_degree bigint, in_degree bigint",
            keys=["user_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_integer_edges(stream.select("file_name", "line"))

    def apply(self, version: int, batch: DataFrame) -> None:
        arcs = select_valid_arcs(batch)
        degree_deltas = (
            arcs.selectExpr("stack(2, src, true, dst, false) AS (user_id, leaves)")
            .groupBy("user_id")
            .agg(
                F.expr("count_if(leaves) AS out_degree"),
                F.expr("count_if(NOT leaves) AS in_degree"),
            )
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.edges.write(version, arcs),
                lambda: self.rejected.write(version, rejected_lines(batch)),
                lambda: self.degrees.write(version, degree_deltas),
            ],
        )

    def result(self) -> DataFrame:
        return self.degrees.read()


class ConfirmedFriendships(StreamJob):
    """Maintains the mutually linked pairs ``a < b`` from ``edges`` and a stream of link events."""

    def __init__(self, edges: DataFrame, output: str):
        super().__init__(edges.sparkSession, output)
        self.links = LinkStore(self.spark, output)
        self.friendships = UpsertTable(
            self.spark, f"{output}/friendships", FRIENDSHIP_SCHEMA, keys=["a", "b"]
        )
        confirmed = linked_pairs(edges.where("src != dst")).where(
            "forward AND backward"
        )
        confirmed = confirmed.selectExpr("a", "b", "true AS was_confirmed")
        run_concurrently(
            self.spark,
            [
                lambda: self.links.start_from(edges),
                lambda: self.friendships.write(0, confirmed),
            ],
        )

    def apply(self, version: int, batch: DataFrame) -> None:
        self._store_friendships(version, self._merged_pairs(version, batch))

    def result(self) -> DataFrame:
        return self.friendships.read()

    def _merged_pairs(self, version: int, batch: DataFrame) -> DataFrame:
        pairs = friendships_before_and_after(
            self.links.merge_pairs(version, batch),
            "NOT bool_or(is_new) AS was_confirmed",
            "max(changed_at) FILTER (WHERE last_event_id IS NOT NULL) AS last_event_time",
            "bool_or(is_written) AS is_written",
        )
        return pairs.where("is_written AND (were_friends OR are_friends)").drop(
            "is_written"
        )

    def _store_friendships(self, version: int, pairs: DataFrame) -> None:
        value_exprs = [
            f"if(are_friends, {name}, NULL) AS {name}"
            for name in self.friendships.values
        ]
        self.friendships.write(version, pairs.selectExpr("a", "b", *value_exprs))


class MutualFriendCounts(ConfirmedFriendships):
    """Maintains friendships and each pair's mutual friend count by applying per-batch deltas.

    Adjacency lists are bucketed by user, so a batch reads only those of the affected users.
    """

    def __init__(self, edges: DataFrame, output: str):
        super().__init__(edges, output)
        self.counts = CounterTable(
            self.spark,
            f"{output}/counts",
            "a bigint, b bigint, n_mutual bigint",
            keys=["a", "b"],
        )
        self.friends = UpsertTable(
            self.spark,
            f"{output}/friends",
            FRIEND_SCHEMA,
            keys=ARC_COLUMNS,
            bucketed=True,
        )
        self.friends.write(
            0, to_bidirectional_arcs(self.friendships.changes(0), "true AS are_friends")
        )
        if not self.counts.has(0):
            self.counts.write(
                0,
                mutual_friend_counts(
                    to_bidirectional_arcs(self.friendships.changes(0))
                ),
            )

    def apply(self, version: int, batch: DataFrame) -> None:
        pairs = checkpoint(self._merged_pairs(version, batch))
        changed_pairs = pairs.where("were_friends != are_friends")
        friend_updates = to_bidirectional_arcs(
            changed_pairs, "nullif(are_friends, false) AS are_friends"
        )
        run_concurrently(
            self.spark,
            [
                lambda: self._store_friendships(version, pairs),
                lambda: self.friends.write(version, friend_updates),
                lambda: self.counts.write(
                    version, self._count_changes(version, changed_pairs)
                ),
            ],
        )

    def result(self) -> DataFrame:
        friends = self.friendships.read().selectExpr("a", "b", "true AS are_friends")
        return self.counts.read().join(friends, ["a", "b"], "left").fillna(False)

    def _count_changes(self, version: int, changed_pairs: DataFrame) -> DataFrame:
        """Compute count deltas as DA + AD + DD, for old adjacency matrix A and signed changes D."""
        delta_arcs = to_bidirectional_arcs(
            changed_pairs, "if(are_friends, 1L, -1L) AS sign"
        )
        previous_arcs = self.friends.read(
            version - 1, matching=delta_arcs.select("src").distinct()
        )
        neighbor_arcs = previous_arcs.selectExpr(*ARC_COLUMNS, "1L", "false").union(
            delta_arcs.selectExpr("*", "true")
        )
        neighbor_arcs = neighbor_arcs.toDF("src", "other", "other_sign", "is_flip")
        return (
            fan_out(delta_arcs, neighbor_arcs, ["src"], ["src", "dst"])
            .where("if(is_flip, dst < other, dst != other)")
            .groupBy(
                F.expr("least(dst, other) AS a"), F.expr("greatest(dst, other) AS b")
            )
            .agg(F.expr("sum(sign * other_sign) AS n_mutual"))
            .where("n_mutual != 0")
        )


class PageRankScores(StreamJob):
    """Maintains the targets' personalized PageRank within ``tolerance`` as links change.

    Scores converge to half the tolerance, leaving the other half as an error budget for drift. A
    batch reads only the scores and arcs of users whose adjacency lists changed, and adds a proven
    upper bound on its drift to the ``ledger`` table. The full graph is read only when the budget
    is exceeded, and iteration then warm-starts from the last converged scores. Only scores above
    the tolerance are published, which excludes vertices that are no longer reachable.
    """

    def __init__(
        self,
        edges: DataFrame,
        targets: DataFrame,
        output: str,
        tolerance: float = 0.001,
        restart: float = DEFAULT_RESTART_PROB,
    ):
        super().__init__(edges.sparkSession, output)
        self._targets = targets
        self._tolerance = tolerance
        self._restart = restart
        self.links = LinkStore(self.spark, output)
        self.ledger = AppendTable(self.spark, f"{output}/ledger", DRIFT_STATE_SCHEMA)
        self.scores = AppendTable(self.spark, f"{output}/scores", VISITS_SCHEMA)
        self.links.start_from(edges)

    def apply(self, version: int, batch: DataFrame) -> None:
        self.links.merge(version, batch)
        self._publish(version)

    def result(self) -> DataFrame:
        if not self.scores.versions():
            self._publish(0)
        return self.scores.changes(self.scores.versions()[-1])

    def _publish(self, version: int) -> None:
        if not self.ledger.has(version):
            drift_state = create_literal_table(
                self.spark, DRIFT_STATE_SCHEMA, [self._ledger_entry(version)]
            )
            self.ledger.write(version, drift_state)
        converged_version = self.ledger.changes(version).first()["settled_in"]
        is_recomputed = converged_version == version
        scores = (
            self._settled(version).read()
            if is_recomputed
            else self.scores.changes(version - 1)
        )
        self.scores.write(
            version, scores.where(f"score > {double_literal(self._tolerance)}")
        )

    def _ledger_entry(self, version: int) -> dict[str, float]:
        """Return a version's drift state, recomputing the scores if drift exceeds the budget.

        Two distributions differ at any vertex by at most half their L1 distance, so the
        convergence error and the drift may each reach the tolerance in L1 norm.
        """
        initial_scores = None
        if self.scores.has(version - 1):
            converged_version, drift = self.ledger.changes(version - 1).first()
            converged_table = self._settled(converged_version)
            changed_nodes = self.links.changed_listers(version).toDF("node")
            affected_scores = checkpoint(converged_table.read(matching=changed_nodes))
            adjacency = self.links.before_and_after(
                version, affected_scores.selectExpr("node AS src").distinct()
            )
            drift += compute_drift_bound(affected_scores, adjacency, self._restart)
            if drift <= self._tolerance:
                return {"settled_in": converged_version, "drift": drift}
            initial_scores = converged_table.read().selectExpr(
                "user_id", "node", "visits AS score"
            )
        if not self._settled(version).has(0):
            graph = spool(self.links.current(version).select(*ARC_COLUMNS))
            *_, last_iteration = iterate_until_converged(
                graph,
                self._targets,
                self._tolerance,
                self._restart,
                initial_scores,
                by_residual=True,
            )
            self._settled(version).write(
                0,
                normalize_scores(last_iteration.visits.selectExpr("*", "score visits")),
            )
        return {"settled_in": version, "drift": 0.0}

    def _settled(self, version: int) -> UpsertTable:
        """Return the table of all converged scores computed at ``version``, bucketed by vertex."""
        path = f"{self.output}/settled/{version}"
        return UpsertTable(
            self.spark,
            path,
            CONVERGED_SCORES_SCHEMA,
            ["node", "user_id"],
            bucketed=True,
        )
