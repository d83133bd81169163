"""Score user-candidate pairs using only their shared hubs.

Users with the same set of hubs form a group, and overlaps are scored between groups, which are far
fewer than users. Two groups are joined on any shared hub that is not a *leader* in both. A hub is
a leader when it appears in so many groups that joining them pairwise would cost more than doubling
the number of subsets of the group's leaders. Groups that share only leaders are instead matched
through one sorted candidate list per subset, so this optimization works for any number of hubs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acquaint.plans.joins import fan_out
from acquaint.plans.lineage import observed
from acquaint.plans.ordering import join_top_rows, top_per_group
from acquaint.plans.sizes import MeasuredTable, measure
from acquaint.settings import HUB_DEGREE

_SHARED_HUBS = "filter(theirs, hub -> array_contains(hubs, hub))"
_ADD_WEIGHT = "(total, hub) -> total + get(weights, int(array_position(hubs, hub)) - 1)"

# Total weight and count of the hubs present in both ``hubs`` and ``theirs``.
SHARED_WEIGHT = (
    f"coalesce(aggregate({_SHARED_HUBS}, get(weights, 0) * 0, {_ADD_WEIGHT}), 0)"
)
SHARED_COUNT = f"bigint(coalesce(array_size({_SHARED_HUBS}), 0))"

# Group count threshold for the first leader, as a fraction of HUB_DEGREE; doubles for each next one.
TOP_FRACTION = 1 / 16


class HubGroups:
    """``users`` and ``candidates`` grouped by their set of hubs.

    Args:
        users: ``(user_id, hubs, weights)`` with the hubs in ascending order.
        candidates: the ``tie_order`` columns, which end in ``candidate_id``, and ``theirs``.
    """

    def __init__(
        self, users: MeasuredTable, candidates: MeasuredTable, tie_order: Sequence[str]
    ):
        self._candidates = candidates.frame
        self._tie_order = tie_order
        group_hubs = (
            users.frame.selectExpr("hubs AS own", "true AS is_user")
            .union(candidates.frame.selectExpr("theirs", "false"))
            .groupBy("own", "is_user")
            .agg(F.expr("count(*) AS size"))
            .selectExpr("*", "explode(own) AS via")
        )
        groups_per_hub = group_hubs.groupBy("via").agg(
            F.expr("least(count_if(is_user), count_if(NOT is_user)) AS groups")
        )
        threshold = max(HUB_DEGREE.of(group_hubs.sparkSession) * TOP_FRACTION, 1)
        sorted_hubs_expr = "sort_array(collect_list(struct(groups, via)), false)"
        leaders_expr = f"filter({sorted_hubs_expr}, (hub, place) -> hub.groups > {threshold} * pow(2, place)).via"
        self._groups = measure(
            fan_out(group_hubs, groups_per_hub, ["via"])
            .groupBy("own", "is_user", "size")
            .agg(F.expr(f"sort_array({leaders_expr}) AS leaders"))
        )

    def offers(self, requests: DataFrame, score_order: Column) -> DataFrame:
        """Return the top ``depth`` candidates by ``score`` for each user row in ``requests``."""
        requests, metrics = observed(requests, deepest="max(depth)")
        max_depth = metrics["deepest"] or 1
        group_keys = ["hubs", "weights"]
        hub_set_keys = ["hub_set", "is_whole"]

        group_pairs = self._meetings().selectExpr(
            "hubs", "theirs AS hub_set", "true AS is_whole"
        )
        group_requests = requests.groupBy(*group_keys).agg(
            F.expr("max(depth) AS depth")
        )
        group_requests = fan_out(
            group_requests,
            group_pairs.union(self._subsets("is_user").drop("size")),
            ["hubs"],
        )
        top_candidates = top_per_group(
            self._candidates, ["theirs"], self._tie_order, max_depth
        ).drop("rank")
        full_sets = self._groups.frame.where("NOT is_user").selectExpr(
            "own", "own", "true"
        )
        hub_sets = (
            self._subsets("NOT is_user")
            .drop("size")
            .union(full_sets)
            .toDF("theirs", *hub_set_keys)
        )
        candidate_lists = fan_out(top_candidates, hub_sets, ["theirs"])

        scored = (
            join_top_rows(
                group_requests,
                candidate_lists,
                hub_set_keys,
                self._tie_order,
                deepest=max_depth,
            )
            .select(*group_keys, *self._candidates.columns)
            .distinct()
            .selectExpr(
                "* EXCEPT (theirs)",
                f"{SHARED_WEIGHT} score",
                f"{SHARED_COUNT} n_mutual",
            )
        )
        order = [score_order, *self._tie_order]
        return join_top_rows(
            requests, scored, group_keys, order, deepest=max_depth
        ).drop(*group_keys)

    def census(self) -> DataFrame:
        """Return signed ``(n_mutual, n_pairs)`` rows that sum to a histogram of shared hubs.

        The graph must be symmetric. The number of pairs sharing exactly j leaders is derived from
        the user count of each subset by inclusion-exclusion. Pairs whose groups are joined directly
        are then moved to the bin for their true shared hub count.
        """
        coefficient = (
            "pow(-1, i - j) * (factorial(i) DIV factorial(j) DIV factorial(i - j))"
        )
        leader_histogram = (
            self._subsets("is_user")
            .groupBy("hub_set")
            .agg(F.expr("sum(size) * (sum(size) - 1) DIV 2 AS n"))
            .selectExpr(
                "n", "size(hub_set) AS i", "explode(sequence(1, size(hub_set))) AS j"
            )
            .selectExpr("j AS n_mutual", f"bigint({coefficient}) * n AS n_pairs")
        )
        corrections = (
            self._meetings()
            .where("hubs <= theirs")
            .selectExpr(
                "*",
                "if(hubs = theirs, size * (size - 1) DIV 2, size * their_size) AS n",
            )
            .selectExpr(f"stack(2, {SHARED_COUNT}, n, n_leaders, -n)")
        )
        return leader_histogram.union(corrections)

    def _meetings(self) -> DataFrame:
        """Return the distinct pairs of groups sharing a hub that is not a leader in both."""
        group_hubs = self._groups.frame.selectExpr("*", "explode(own) AS via")
        group_hubs = group_hubs.selectExpr("*", "array_contains(leaders, via) AS leads")
        join_key_expr = "explode(if(leads, array(false), array(false, true))) AS leads"
        user_groups = group_hubs.where("is_user").selectExpr(
            "via", "own hubs", "size", "leaders", join_key_expr
        )
        candidate_groups = group_hubs.where("NOT is_user").selectExpr(
            "via",
            "leads",
            "own AS theirs",
            "size AS their_size",
            "leaders AS their_leaders",
        )
        shared_leaders = (
            "bigint(size(array_intersect(leaders, their_leaders))) AS n_leaders"
        )
        joined = fan_out(user_groups, candidate_groups, ["via", "leads"], ["hubs"])
        return joined.selectExpr(
            "hubs", "theirs", "size", "their_size", shared_leaders
        ).distinct()

    def _subsets(self, predicate: str) -> DataFrame:
        """Expand each group matching ``predicate`` to a row per non-empty subset of its leaders."""
        mask_expr = "explode(sequence(1L, shiftleft(1L, size(leaders)) - 1)) AS mask"
        subset_expr = (
            "filter(leaders, (hub, place) -> getbit(mask, place) = 1) AS hub_set"
        )
        groups = self._groups.frame.where(f"{predicate} AND size(leaders) > 0")
        return groups.selectExpr("*", mask_expr).selectExpr(
            "own", subset_expr, "false AS is_whole", "size"
        )
