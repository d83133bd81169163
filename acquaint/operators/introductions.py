"""Exact top-k recommendations by mutual friends, without enumerating the pairs around hubs.

A two-hop path runs from a user through an intermediate vertex (``via``) to a candidate. A
candidate's score is the total weight of the vias that connect it to the user. Enumerating every
path is quadratic in the degree of a hub: an account that a third of all users list produces more
pairs than any cluster could hold.

To avoid this, each user and each candidate *defers* their hubs:

* A path is expanded unless both endpoints defer its via. For the resulting pairs, the hubs that
  both endpoints defer are added afterwards, which makes their score exact.
* All other pairs are connected only by deferred hubs. They are scored between whole groups of
  users and candidates; see ``hub_groups``.

Nothing is capped or sampled: a hub that is not deferred is expanded like any other via. Many
accounts with identical edges may share more hubs than fit in a row, but such equivalent
candidates get the same score from every user, so paths are expanded only to the first few.

On a large graph, individual paths are never shuffled. The candidates of a via are shuffled to each
user's partition as arrays (``bundle``), then exploded, aggregated and ranked there.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from acquaint.arguments import require_positive
from acquaint.functions.scores import RANKING_DECIMALS, desc_rounded
from acquaint.operators.hub_groups import SHARED_COUNT, SHARED_WEIGHT, HubGroups
from acquaint.operators.ranking import PAIR_COLUMNS
from acquaint.plans.concurrency import run_concurrently
from acquaint.plans.joins import fan_out, lookup_join
from acquaint.plans.lineage import checkpoint
from acquaint.plans.ordering import top_per_group
from acquaint.plans.sizes import MeasuredTable, Table, measure
from acquaint.settings import (
    HOT_VERTEX_ARCS,
    HUB_DEGREE,
    TILE_ROWS,
    get_partition_count_for_rows,
)

# Each expanded path carries the deferred hubs of both endpoints, so limit them to bound row size.
MAX_DEFERRED_HUBS = 64

# Deferral costs about as much as expanding this many paths per arc, so it is skipped below that.
DEFERRAL_COST = 4

# Expected number of expanded paths per arc, used to size the aggregation stage.
PATHS_PER_ARC = 8

# Scores that differ by more than this cannot tie after rounding.
TIE_MARGIN = 10.0 ** (1 - RANKING_DECIMALS)

TOTAL_WEIGHT = "aggregate(weights, 0D, (total, weight) -> total + weight)"

PAIR_AGGREGATES = (
    "sum(weight) + max(hub_weight) AS score",
    "count(*) + max(hub_count) AS n_mutual",
    "bigint(max(hub_count)) AS n_deferred",
)


class Introductions:
    """Score candidates by the two-hop paths that connect them to users.

    Args:
        user_edges: distinct ``(user_id, via)`` with a positive ``weight``; read several times.
        candidate_edges: distinct ``(via, candidate_id)``. Any additional columns are candidate
            attributes, used as ascending tie-breakers ahead of the id.
        excluded: distinct ``(user_id, candidate_id)`` that must not be recommended.
        allow_self: whether users may be recommended to themselves.
    """

    def __init__(
        self,
        user_edges: DataFrame,
        candidate_edges: Table,
        excluded: Table,
        allow_self: bool = False,
    ):
        self._reach = user_edges
        self._members = measure(candidate_edges)
        self._excluded = measure(excluded)
        self._allow_self = allow_self
        tiebreak_columns = [
            c for c in self._members.frame.columns if c not in ("via", "candidate_id")
        ]
        self._candidate = [*tiebreak_columns, "candidate_id"]
        has_integer_weights = isinstance(
            user_edges.schema["weight"].dataType, IntegralType
        )
        self._highest_first = F.desc("score") if has_integer_weights else desc_rounded()

        spark = user_edges.sparkSession
        hubs = self._hubs = _hubs(user_edges, self._members.frame)
        hub_path_count = hubs.frame.agg(F.sum("paths")).first()[0] if hubs.rows else 0
        self.has_hubs = hub_path_count > DEFERRAL_COST * self._members.rows
        if self.has_hubs:
            self._user_hubs, self._candidate_hubs = run_concurrently(
                spark,
                [
                    lambda: _select_deferred_hubs(
                        user_edges, hubs, ["user_id"], hubs="via", weights="weight"
                    ),
                    lambda: _select_deferred_hubs(
                        self._members.frame, hubs, self._candidate, theirs="via"
                    ),
                ],
            )

    @classmethod
    def through_friends(
        cls, friends: Table, users: Table | None = None
    ) -> Introductions:
        """Build a friend-of-friend scorer for ``users`` (default: all) from a symmetric graph."""
        friends = measure(friends)
        user_edges = friends.frame.selectExpr(
            "src AS user_id", "dst AS via", "1L AS weight"
        )
        if users is not None:
            user_edges = lookup_join(user_edges, users, ["user_id"], "left_semi")
        candidate_edges = friends.view("src AS via", "dst AS candidate_id")
        return cls(
            user_edges,
            candidate_edges,
            excluded=friends.view("src AS user_id", "dst AS candidate_id"),
        )

    def best(self, k: int) -> DataFrame:
        """Return each user's top ``k`` candidates, with ``score``, ``n_mutual`` and ``rank``."""
        require_positive(k=k)
        if not self.has_hubs:
            return self._top(self.followed_pairs(), k)

        def rank_expanded_pairs() -> DataFrame:
            pairs = self._followed(
                self._without_spare_twins(k), "true", allowed_only=True
            )
            return checkpoint(self._top(pairs.drop("n_deferred"), k))

        top_pairs, _ = run_concurrently(
            self._reach.sparkSession, [rank_expanded_pairs, lambda: self._groups]
        )
        # Skip users whose total hub weight is below their current k-th best score.
        thresholds = top_pairs.where(f"rank = {k}").selectExpr(
            "user_id", f"score - {TIE_MARGIN} AS bar"
        )
        user_hubs = self._user_hubs.frame.join(thresholds, "user_id", "left")
        hub_scores = self._offers(
            user_hubs.where(f"bar IS NULL OR {TOTAL_WEIGHT} >= bar").drop("bar"), k
        )
        return self._top(
            self._highest(top_pairs.drop("rank").unionByName(hub_scores)), k
        )

    def followed_pairs(self, condition: str = "true") -> DataFrame:
        """Return exact scores for allowed pairs that meet ``condition`` and have an expanded path."""
        return self._followed(self._members.frame, condition, allowed_only=True).drop(
            "n_deferred"
        )

    def census(self) -> DataFrame:
        """Return the ``(n_mutual, n_pairs)`` histogram of unordered pairs in a symmetric graph.

        Excluded pairs are counted too. All pairs are first bucketed by their shared deferred hubs,
        and those with an expanded path are then moved to the bucket for their exact count.
        """
        counts = self._followed(
            self._members.frame, "user_id < candidate_id"
        ).selectExpr("stack(2, n_mutual, 1L, n_deferred, -1L) AS (n_mutual, n_pairs)")
        if self.has_hubs:
            counts = counts.union(self._groups.census())
        with_mutuals = counts.where("n_mutual > 0")
        return with_mutuals.groupBy("n_mutual").agg(F.expr("sum(n_pairs) AS n_pairs"))

    def hub_pairs(
        self, k: int, min_weight: float, users: Table | None = None
    ) -> DataFrame:
        """Return at least the top ``k`` allowed candidates, scored by deferred hubs only.

        Only ``users`` with a total hub weight of at least ``min_weight`` are included. A score is
        exact if the pair has no expanded path, and a lower bound otherwise.
        """
        user_hubs = self._user_hubs.frame.where(f"{TOTAL_WEIGHT} >= {min_weight}")
        if users is not None:
            user_hubs = lookup_join(user_hubs, users, ["user_id"], "left_semi")
        return self._offers(user_hubs, k)

    @cached_property
    def _groups(self) -> HubGroups:
        return HubGroups(self._user_hubs, self._candidate_hubs, self._candidate)

    @cached_property
    def _is_worth_bundling(self) -> bool:
        """Whether the graph is large, and enough of it is queried, to justify bundling.

        Bundling requires sorting all candidate edges.
        """
        return (
            not self._members.is_small and 2 * self._reach.count() > self._members.rows
        )

    def _offers(self, user_hubs: DataFrame, k: int) -> DataFrame:
        requests = with_scan_depth(user_hubs, self._excluded.frame, k)
        return self._allowed(self._groups.offers(requests, self._highest_first))

    def _without_spare_twins(self, k: int) -> DataFrame:
        """Prune candidate edges, keeping ``k`` + 1 candidates with the same vias and exclusions."""
        candidate_edges = self._members.frame
        at_hub_limit = self._candidate_hubs.frame.where(
            f"size(theirs) = {MAX_DEFERRED_HUBS}"
        )
        if at_hub_limit.count() <= HUB_DEGREE.of(candidate_edges.sparkSession):
            return candidate_edges
        all_edges = candidate_edges.unionByName(
            self._excluded.frame, allowMissingColumns=True
        )
        hash_columns = ["first_half", "second_half"]
        hash_input = "via IS NULL, via, user_id"
        fingerprints = all_edges.groupBy("candidate_id").agg(
            *(
                F.expr(f"bit_xor(xxhash64('{h}', {hash_input})) AS {h}")
                for h in hash_columns
            ),
            *(F.max(column).alias(column) for column in self._candidate[:-1]),
        )
        top_candidates = top_per_group(
            fingerprints, hash_columns, self._candidate, k + 1
        )
        return lookup_join(
            candidate_edges,
            top_candidates.select("candidate_id"),
            ["candidate_id"],
            "left_semi",
        )

    def _followed(
        self, candidate_edges: DataFrame, condition: str, allowed_only: bool = False
    ) -> DataFrame:
        if self._is_worth_bundling:
            return self._followed_in_bundles(candidate_edges, condition, allowed_only)
        enriched_edges = (
            self._with_hubs(candidate_edges) if self.has_hubs else self._members
        )
        paths = self._paths(enriched_edges, self._candidate).where(condition)
        pairs = paths.groupBy("user_id", *self._candidate).agg(
            *map(F.expr, PAIR_AGGREGATES)
        )
        return self._allowed(pairs) if allowed_only else pairs

    def _followed_in_bundles(
        self, candidate_edges: DataFrame, condition: str, allowed_only: bool
    ) -> DataFrame:
        """Score pairs by shuffling arrays of candidates instead of individual paths.

        Excluded pairs are unioned with the paths as bundles with a null weight.
        """
        tiebreak_columns = self._candidate[:-1]
        tile_rows = TILE_ROWS.of(candidate_edges.sparkSession)
        large_vias = measure(
            candidate_edges.groupBy("via").count().where(f"count > {tile_rows}")
        )
        candidate_edges = (
            self._with_hubs(candidate_edges) if self.has_hubs else candidate_edges
        )
        salt = F.expr(
            f"pmod(xxhash64(candidate_id), coalesce(count, 0) DIV {tile_rows} + 1) AS piece"
        )
        bundles = (
            lookup_join(candidate_edges, large_vias, ["via"], "left")
            .groupBy(*candidate_edges.drop("candidate_id").columns, salt)
            .agg(F.expr("collect_list(candidate_id) AS bundle"))
        )
        bundled_paths = self._paths(
            bundles.drop("piece"), [*tiebreak_columns, "bundle"]
        )
        loads = self._loads(large_vias)
        if allowed_only:
            exclusions = self._excluded.frame.selectExpr(
                "user_id", "array(candidate_id) AS bundle"
            )
            bundled_paths = bundled_paths.unionByName(
                exclusions, allowMissingColumns=True
            )
            loads = loads.union(exclusions.selectExpr("user_id", "1"))
            if not self._allow_self:
                condition = f"({condition}) AND user_id != candidate_id"
        num_partitions = get_partition_count_for_rows(
            candidate_edges.sparkSession, PATHS_PER_ARC * self._members.rows
        )
        aggregates = [
            *(f"max({column}) AS {column}" for column in tiebreak_columns),
            *PAIR_AGGREGATES,
        ]
        return (
            _explode_bundles_by_user(bundled_paths, loads, num_partitions)
            .where(condition)
            .groupBy("user_id", "lane", "candidate_id")
            .agg(
                *map(F.expr, aggregates), F.expr("bool_or(weight IS NULL) AS is_barred")
            )
            .where("NOT is_barred")
            .select("user_id", *self._candidate, "score", "n_mutual", "n_deferred")
        )

    def _loads(self, large_vias: MeasuredTable) -> DataFrame:
        """Estimate ``(user_id, load)``: 1 per via, or the candidate count of a large, expanded via."""
        expanded_vias = large_vias
        if self.has_hubs:
            expanded_vias = measure(
                lookup_join(large_vias.frame, self._hubs, ["via"], "left_anti")
            )
        loads = lookup_join(self._reach, expanded_vias, ["via"], "left")
        loads = loads.selectExpr("user_id", "coalesce(count, 1) AS load")
        if not self.has_hubs:
            return loads
        at_hub_limit = self._user_hubs.frame.where(f"size(hubs) = {MAX_DEFERRED_HUBS}")
        return loads.union(at_hub_limit.selectExpr("user_id", f"{self._members.rows}L"))

    def _with_hubs(self, candidate_edges: DataFrame) -> DataFrame:
        candidate_edges = lookup_join(
            candidate_edges, self._candidate_hubs, self._candidate, "left"
        )
        return candidate_edges.selectExpr(
            "*", "array_contains(theirs, via) IS TRUE AS deferred"
        )

    def _paths(self, candidate_edges: Table, ends: Sequence[str]) -> DataFrame:
        """Return the expanded paths, with the weight and count of the hubs both endpoints defer."""
        user_edges = self._reach
        join_keys = ["via"]
        shared_hub_exprs = ["0 AS hub_weight", "0 AS hub_count"]
        if self.has_hubs:
            user_edges = lookup_join(user_edges, self._user_hubs, ["user_id"], "left")
            user_edges = lookup_join(
                user_edges, self._hubs.view("via", "true AS is_hub"), ["via"], "left"
            )
            is_undeferred_hub = "is_hub AND array_contains(hubs, via) IS NOT TRUE"
            user_edges = user_edges.selectExpr(
                "* EXCEPT (is_hub)",
                f"explode(if({is_undeferred_hub}, array(false, true), array(false))) AS deferred",
            )
            join_keys.append("deferred")
            shared_hub_exprs = [
                f"{SHARED_WEIGHT} AS hub_weight",
                f"{SHARED_COUNT} AS hub_count",
            ]
        paths = fan_out(user_edges, candidate_edges, join_keys, ["user_id"])
        return paths.selectExpr("user_id", *ends, "weight", *shared_hub_exprs)

    def _allowed(self, pairs: DataFrame) -> DataFrame:
        if not self._allow_self:
            pairs = pairs.where("user_id != candidate_id")
        return lookup_join(pairs, self._excluded, PAIR_COLUMNS, "left_anti")

    def _highest(self, pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("user_id", *self._candidate).agg(
            F.expr("max(score) AS score"), F.expr("max(n_mutual) AS n_mutual")
        )

    def _top(self, pairs: DataFrame, k: int) -> DataFrame:
        return top_per_group(
            pairs, ["user_id"], [self._highest_first, *self._candidate], k
        )


def with_scan_depth(users: DataFrame, excluded: DataFrame, k: int) -> DataFrame:
    """Add ``depth``: how many entries of a candidate list to scan to find ``k`` allowed ones."""
    exclusion_counts = excluded.groupBy("user_id").agg(F.expr("count(*) AS barred"))
    return users.join(exclusion_counts, "user_id", "left").selectExpr(
        *users.columns, f"coalesce(barred, 0) + {k} + 1 AS depth"
    )


def _explode_bundles_by_user(
    bundled_paths: DataFrame, loads: DataFrame, num_partitions: int
) -> DataFrame:
    """Explode each ``bundle`` into ``candidate_id`` rows, partitioned by ``user_id`` and ``lane``.

    ``lane`` is a salt that is constant for most users. If a user's ``load`` is too large for one
    task, their candidates are hashed across many salt values to avoid skew.
    """
    user_loads = loads.groupBy("user_id").agg(F.expr("sum(load) AS load"))
    skewed_users = measure(
        user_loads.where(f"load > {HOT_VERTEX_ARCS.of(bundled_paths.sparkSession)}")
    )
    position_expr = (
        "explode(if(load IS NULL, array(0), sequence(1, size(bundle)))) AS place"
    )
    return (
        lookup_join(bundled_paths, skewed_users, ["user_id"], "left")
        .selectExpr("* EXCEPT (load)", position_expr)
        .withColumn("bundle", F.expr("if(place = 0, bundle, slice(bundle, place, 1))"))
        .selectExpr("* EXCEPT (place)", "if(place = 0, 0, hash(bundle)) AS lane")
        .repartition(num_partitions, "user_id", "lane")
        .selectExpr("* EXCEPT (bundle)", "explode_outer(bundle) AS candidate_id")
    )


def _hubs(user_edges: DataFrame, candidate_edges: DataFrame) -> MeasuredTable:
    """Find the vias with both many users and many candidates, and count their ``paths``."""
    return measure(
        user_edges.selectExpr("via", "true AS is_user")
        .union(candidate_edges.selectExpr("via", "false"))
        .groupBy("via")
        .agg(
            F.expr("count_if(is_user) AS users"),
            F.expr("count_if(NOT is_user) AS candidates"),
        )
        .where(f"least(users, candidates) > {HUB_DEGREE.of(user_edges.sparkSession)}")
        .selectExpr("via", "double(users) * candidates AS paths")
    )


def _select_deferred_hubs(
    edges: DataFrame,
    hub_sizes: MeasuredTable,
    keys: Sequence[str],
    **array_columns: str,
) -> MeasuredTable:
    """Collect each key's largest hubs into parallel arrays of the given columns, sorted by id."""
    largest_hubs = top_per_group(
        lookup_join(edges, hub_sizes, ["via"]),
        keys,
        [F.desc("paths"), "via"],
        MAX_DEFERRED_HUBS,
    )
    entries_expr = f"sort_array(collect_list(struct({', '.join(array_columns.values())}))) AS entries"
    columns = [f"entries.{column} AS {name}" for name, column in array_columns.items()]
    return measure(
        largest_hubs.groupBy(*keys)
        .agg(F.expr(entries_expr))
        .selectExpr(*keys, *columns)
    )
