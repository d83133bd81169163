"""Friend recommendations from exact two-hop and three-hop path counts, with supernode handling.

Between two non-friends every walk of length three is a path, so the counts are entries of powers
of the adjacency matrix. Paths through ordinary users are enumerated. A supernode would connect
nearly every pair of users, so its paths are counted without enumeration: they depend only on how
each endpoint is connected to the supernodes. Users who are friends with the same set of supernodes
form a group called a ``circle``, and all users in one circle rank the members of another in the
same order. A user is joined only to the circles of supernodes within two hops, so supernodes in
different parts of the graph increase the cost additively rather than multiplicatively.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.arguments import require_positive
from acquaint.operators.graph import adjacency, out_degree
from acquaint.operators.introductions import with_scan_depth
from acquaint.operators.ranking import DEFAULT_K, PAIR_COLUMNS
from acquaint.plans.joins import fan_out, lookup_join
from acquaint.plans.lineage import checkpoint
from acquaint.plans.ordering import join_top_ranked_rows, positions, top_per_group
from acquaint.plans.sizes import MeasuredTable, Table, measure
from acquaint.settings import HOT_VERTEX_ARCS, HUB_DEGREE, get_partition_count_for_rows

# Path counts through a supernode, computed from the ``_SupernodeTies`` columns of both endpoints.
# The supernode is the middle vertex, adjacent to the user, or adjacent to the candidate only.
_SUM_TIES_TEMPLATE = "aggregate({}, 0L, (total, tie) -> total + if(array_contains({}, tie.giant), tie.{}, 0))"
PATHS_VIA_MIDDLE = "bigint(array_size(array_intersect(direct, their_direct)))"
PATHS_VIA_FIRST = _SUM_TIES_TEMPLATE.format("their_ties", "direct", "shared")
PATHS_VIA_SECOND = _SUM_TIES_TEMPLATE.format("ties", "their_direct", "ordinary")

# Supernode handling needs extra passes, so smaller hubs are treated as supernodes only if that
# saves this many rows per arc.
MIN_SAVING = 20

# Expected number of three-hop walks per endpoint pair, used to size the aggregation stage.
WALKS_PER_PAIR = 2


def recommend_three_hop_paths(
    friends: Table, k: int = DEFAULT_K, two_hop_weight: int = 20
) -> DataFrame:
    """Return each user's top ``k`` non-friends, scored by ``two_hop_weight * paths2 + paths3``."""
    require_positive(k=k)
    friends = measure(friends)
    score_expr = f"{two_hop_weight} * paths2 + paths3"

    def select_top_k(candidates: DataFrame) -> DataFrame:
        ranked = top_per_group(
            candidates, ["user_id"], [F.expr(score_expr).desc(), "candidate_id"], k
        )
        return ranked.select("user_id", "rank", "candidate_id", "paths2", "paths3")

    def rank_non_friends(pairs: DataFrame) -> DataFrame:
        friend_pairs = friends.view("src AS user_id", "dst AS candidate_id")
        return select_top_k(
            lookup_join(
                pairs.where("user_id != candidate_id"),
                friend_pairs,
                PAIR_COLUMNS,
                "left_anti",
            )
        )

    supernodes = _find_supernodes(friends)
    if not supernodes.rows:
        return select_top_k(_count_non_supernode_paths(friends, supernodes))

    ties = _SupernodeTies(friends, supernodes)
    enumerated = rank_non_friends(
        ties.add_to(_count_non_supernode_paths(friends, supernodes))
    )
    # Counts from ``offers`` omit the enumerated paths, so they apply only to pairs that have none.
    return rank_non_friends(
        enumerated.drop("rank")
        .unionByName(ties.offers(k, score_expr))
        .groupBy(*PAIR_COLUMNS)
        .agg(F.expr("max(paths2) AS paths2"), F.expr("max(paths3) AS paths3"))
    )


def _find_supernodes(friends: MeasuredTable) -> MeasuredTable:
    """Return the hubs, as ``src``, whose paths are cheaper to count than to enumerate.

    Hubs whose degree exceeds the square root of the edge count always qualify. Below that, the
    degree threshold is halved repeatedly and the value with the lowest estimated cost is used.
    """
    min_threshold = HUB_DEGREE.of(friends.frame.sparkSession)
    threshold = max(min_threshold, math.isqrt(friends.rows // 2))
    hubs = measure(out_degree(friends.frame).where(f"degree > {min_threshold}"))
    if not hubs.frame.where(f"degree <= {threshold}").isEmpty():
        thresholds = {
            max(threshold >> halvings, min_threshold)
            for halvings in range(threshold.bit_length())
        }
        costs = _estimate_rows_by_threshold(friends, hubs, sorted(thresholds))
        costs[threshold] -= MIN_SAVING * friends.rows
        threshold = min(sorted(costs), key=costs.get)
    return measure(hubs.frame.where(f"degree > {threshold}").select("src"))


def _estimate_rows_by_threshold(
    friends: MeasuredTable, hubs: MeasuredTable, thresholds: list[int]
) -> dict[int, float]:
    """Estimate the rows the hubs generate per degree threshold, if those above it are supernodes.

    Enumerating a hub's paths pairs each of its friends with every user two hops from it. Counting
    pairs each circle among its friends with those users instead, but every additional supernode
    may split the circles further.
    """
    degrees = out_degree(friends.frame).toDF("dst", "onward")
    hub_arcs = checkpoint(
        lookup_join(lookup_join(friends.frame, hubs, ["src"]), degrees, ["dst"])
    )
    hub_arcs = hub_arcs.withColumn("bar", F.explode(F.lit(thresholds)))
    circles = hub_arcs.where("degree > bar").groupBy("bar", "dst")
    circles = circles.agg(F.expr("bit_xor(xxhash64(src)) AS circle"))
    counting_cost = "count(DISTINCT circle) * sum(double(onward))"
    enumeration_cost = "degree * sum(if(onward > bar, 1D, onward))"
    per_hub = lookup_join(hub_arcs, circles, ["bar", "dst"], "left").groupBy(
        "bar", "src", "degree"
    )
    per_hub = per_hub.agg(
        F.expr(f"if(degree > bar, {counting_cost}, {enumeration_cost}) AS cost")
    )
    return dict(per_hub.groupBy("bar").sum("cost").collect())


def _count_non_supernode_paths(
    friends: MeasuredTable, supernodes: MeasuredTable
) -> DataFrame:
    """Count the paths that avoid supernodes, to everyone but the user and their ordinary friends.

    Neither paths nor pairs are shuffled. Each user sends their friends arrays of partial counts
    for the users they reach in one and two hops, and each recipient's arrays are exploded and
    aggregated in a single task. Only arrays sent to a hub are split into single entries, which
    are salted (``lane``) across partitions.
    """
    spark = friends.frame.sparkSession
    ordinary_arcs = _exclude_supernodes(friends.frame, supernodes)
    degrees = measure(out_degree(friends.frame))
    hubs = degrees.frame.where(f"degree > {HUB_DEGREE.of(spark)}")
    hubs = measure(hubs.selectExpr("src AS user_id", "true AS is_hub"))
    two_hop_walks = int(
        _exclude_supernodes(degrees.frame, supernodes)
        .agg(F.sum(F.pow("degree", 2)))
        .first()[0]
        or 0
    )
    num_partitions = get_partition_count_for_rows(
        spark, two_hop_walks**2 // max(WALKS_PER_PAIR * friends.rows, 1)
    )

    adjacency_lists = adjacency(
        ordinary_arcs.repartition(
            get_partition_count_for_rows(spark, friends.rows), "src"
        )
    )
    columns = ["candidate_id", "paths2", "paths3"]
    messages = _build_partial_counts(
        adjacency_lists, supernodes, get_partition_count_for_rows(spark, two_hop_walks)
    ).selectExpr("explode(readers) AS user_id", "src", *columns)
    if hubs.rows:
        position_expr = (
            "explode(if(is_hub, sequence(1, size(candidate_id)), array(0))) AS place"
        )
        slice_exprs = [
            f"if(place = 0, {name}, slice({name}, place, 1)) AS {name}"
            for name in columns
        ]
        messages = (
            lookup_join(messages, hubs, ["user_id"], "left")
            .selectExpr("*", position_expr)
            .selectExpr("user_id", "src", "place", *slice_exprs)
            .selectExpr(
                "* EXCEPT (place)", "if(place = 0, 0, hash(candidate_id)) AS lane"
            )
        )
    partition_keys = ["user_id", "lane"] if hubs.rows else ["user_id"]
    return (
        messages.repartition(num_partitions, *partition_keys)
        .selectExpr(
            "* EXCEPT (candidate_id)", "posexplode(candidate_id) AS (place, reached)"
        )
        .where("user_id != reached")
        .groupBy(*partition_keys, F.expr("reached AS candidate_id"))
        .agg(
            F.expr("count_if(paths2[place]) AS paths2"),
            F.expr("sum(paths3[place]) AS paths3"),
            F.expr("bool_or(reached = src) AS is_friend"),
        )
        .where("NOT is_friend")
        .select("user_id", *columns)
    )


def _build_partial_counts(
    adjacency_lists: DataFrame, supernodes: MeasuredTable, num_partitions: int
) -> DataFrame:
    """Build the path counts that each ordinary ``src`` contributes to its friends (``readers``).

    ``candidate_id``, ``paths2`` and ``paths3`` are parallel arrays, which include ``src`` itself.
    Long arrays are split into chunks, each of which is addressed to all readers.
    """
    neighbor_lists = adjacency_lists.selectExpr(
        "explode(friends) AS src", "friends", "src AS sender"
    )
    window_clause = "ORDER BY src = sender, sender ROWS UNBOUNDED PRECEDING"
    cumulative_size = f"sum(size(friends)) OVER (PARTITION BY src {window_clause})"
    entry_expr = "struct(is_reader AND piece = 0 AS paths2, paths3, candidate_id)"
    return (
        _exclude_supernodes(neighbor_lists, supernodes)
        .union(adjacency_lists.select("src", "friends", "src"))
        .repartition(num_partitions, "src")
        .selectExpr(
            "*",
            f"{cumulative_size} DIV {HOT_VERTEX_ARCS.of(adjacency_lists.sparkSession)} AS last",
        )
        .selectExpr("*", "explode(sequence(if(src = sender, 0, last), last)) AS piece")
        .selectExpr("*", "explode(friends) AS candidate_id")
        .groupBy("src", "piece", "candidate_id")
        .agg(
            F.expr("bool_or(src = sender) AS is_reader"),
            F.expr("int(count_if(src != sender)) AS paths3"),
        )
        .groupBy("src", "piece")
        .agg(
            F.expr("collect_list(candidate_id) FILTER (WHERE is_reader) AS readers"),
            F.expr(f"sort_array(collect_list({entry_expr})) AS entries"),
        )
        .select(
            "src", "readers", "entries.candidate_id", "entries.paths2", "entries.paths3"
        )
    )


def _exclude_supernodes(rows: DataFrame, supernodes: MeasuredTable) -> DataFrame:
    return (
        lookup_join(rows, supernodes, ["src"], "left_anti") if supernodes.rows else rows
    )


class _SupernodeTies:
    """The supernode connections of every user within two hops of a supernode.

    ``direct`` lists the supernodes that are the user's friends, and a ``circle`` is identified by
    its smallest user ID. Each entry of ``ties`` holds a supernode (``giant``), the number of mutual
    friends the user has with it (``shared``), and how many of those are not supernodes
    (``ordinary``).
    """

    def __init__(self, friends: MeasuredTable, supernodes: MeasuredTable):
        self._friends = friends
        one_hop = lookup_join(friends.frame, supernodes, ["src"], "left_semi").toDF(
            "giant", "src"
        )
        flagged = lookup_join(
            one_hop, supernodes.view("src", "true AS is_giant"), ["src"], "left"
        )
        two_hop = fan_out(flagged, friends, ["src"], ["giant", "src"])
        users = checkpoint(
            one_hop.selectExpr(
                "giant", "src AS user_id", "1 AS length", "boolean(NULL) AS is_giant"
            )
            .union(two_hop.selectExpr("giant", "dst", "2", "is_giant"))
            .groupBy("user_id", "giant")
            .agg(
                F.expr("bool_or(length = 1) AS is_direct"),
                F.expr("count_if(length = 2) AS shared"),
                F.expr("count_if(length = 2 AND is_giant IS NULL) AS ordinary"),
            )
            .groupBy("user_id")
            .agg(
                F.expr(
                    "sort_array(collect_list(giant) FILTER (WHERE is_direct)) AS direct"
                ),
                F.expr("collect_list(struct(giant, shared, ordinary)) AS ties"),
            )
        )
        circle_aggs = (F.expr("min(user_id) AS circle"), F.expr("count(*) AS members"))
        self._circles = measure(users.groupBy("direct").agg(*circle_aggs))
        self._users = measure(
            fan_out(users, self._circles.view("direct", "circle"), ["direct"])
        )
        candidate_columns = [
            f"{name} AS their_{name}" for name in ("circle", "direct", "ties")
        ]
        self._candidates = self._users.view(
            "user_id AS candidate_id", *candidate_columns
        )

    def add_to(self, pairs: DataFrame) -> DataFrame:
        """Add the paths through supernodes to the path counts in ``pairs``."""
        pairs = lookup_join(pairs, self._users, ["user_id"], "left")
        return lookup_join(
            pairs, self._candidates, ["candidate_id"], "left"
        ).selectExpr(
            *PAIR_COLUMNS,
            f"paths2 + coalesce({PATHS_VIA_MIDDLE}, 0) AS paths2",
            f"paths3 + coalesce({PATHS_VIA_FIRST} + {PATHS_VIA_SECOND}, 0) AS paths3",
        )

    def offers(self, k: int, score_expr: str) -> DataFrame:
        """Return at least each user's top ``k`` non-friends, scored by supernode paths only.

        For each pair of circles, a ranked candidate list holds the members of the second that are
        tied to a supernode of the first. All other members score only through the user's own ties
        to their supernodes, so they are read from a plain list of their circle, ordered by ID.
        The plain list may also return a tied member with too low a score, which never displaces
        another candidate. Lists are pruned per user: one is read only if its top score reaches
        the best cutoff score of any single list long enough to fill the user's results.
        """
        list_keys = ["circle", "their_circle", "is_tied"]
        nearby_circles = self._near_circles()
        order = [F.expr(score_expr).desc(), "candidate_id"]
        ranked = positions(self._rosters(nearby_circles), list_keys, order, "place")
        top_scores = ranked.where("is_tied AND place = 1").selectExpr(
            *list_keys, f"{score_expr} AS highest"
        )
        candidate_circles = self._circles.view(
            "circle AS their_circle", "direct AS their_direct"
        )
        top_scores = lookup_join(top_scores, candidate_circles, ["their_circle"])

        users = checkpoint(
            with_scan_depth(
                self._users.frame, self._friends.frame.toDF(*PAIR_COLUMNS), k
            )
        )
        depths = measure(users.select("circle", "depth").distinct())
        cutoff_scores = ranked.selectExpr(
            *list_keys, "place AS depth", f"{score_expr} AS lowest"
        )
        cutoff_scores = lookup_join(
            cutoff_scores, depths, ["circle", "depth"], "left_semi"
        )
        score_ranges = fan_out(top_scores, depths, ["circle"]).join(
            cutoff_scores, [*list_keys, "depth"], "left"
        )
        request_columns = [
            "user_id",
            "depth",
            *list_keys,
            "highest",
            "lowest",
            f"{PATHS_VIA_SECOND} AS bonus",
        ]
        requests = (
            fan_out(users, score_ranges, ["circle", "depth"], ["user_id"])
            .selectExpr(*request_columns)
            .union(
                _plain_candidate_requests(nearby_circles, users).selectExpr(
                    *request_columns
                )
            )
            .selectExpr("*", "max(lowest + bonus) OVER (PARTITION BY user_id) AS bar")
            .where("highest + bonus >= greatest(bar, 1)")
        )
        candidates = join_top_ranked_rows(checkpoint(requests), ranked, list_keys)
        candidates = candidates.selectExpr(
            *PAIR_COLUMNS, "paths2", "paths3 + bonus AS paths3"
        )
        return candidates.where("paths2 + paths3 > 0")

    def _near_circles(self) -> DataFrame:
        """Return one row per user and circle, where the user is tied to a supernode of the circle."""
        circles = self._circles.frame.selectExpr(
            "circle AS near_circle",
            "direct AS near_direct",
            "members",
            "explode(direct) AS giant",
        )
        user_ties = self._users.frame.selectExpr("*", "explode(ties.giant) AS giant")
        nearby_circles = fan_out(user_ties, circles, ["giant"], ["user_id"])
        return nearby_circles.where(
            "giant = array_min(array_intersect(ties.giant, near_direct))"
        )

    def _rosters(self, nearby_circles: DataFrame) -> DataFrame:
        candidate_columns = [
            f"{name} AS their_{name}" for name in ("circle", "direct", "ties")
        ]
        candidates = nearby_circles.selectExpr(
            "user_id",
            *candidate_columns,
            "near_circle AS circle",
            "near_direct AS direct",
        )
        tied_candidates = candidates.selectExpr(
            *("circle", "their_circle", "true AS is_tied", "user_id AS candidate_id"),
            *(f"{PATHS_VIA_MIDDLE} AS paths2", f"{PATHS_VIA_FIRST} AS paths3"),
        )
        plain_candidates = self._users.frame.where("array_size(direct) > 0")
        return tied_candidates.union(
            plain_candidates.selectExpr(
                "circle", "circle", "false", "user_id", "0L", "0L"
            )
        )


def _plain_candidate_requests(nearby_circles: DataFrame, users: DataFrame) -> DataFrame:
    """Build a request for each plain candidate list that a user needs.

    Circles that share a supernode with the user are skipped, since all their members are tied.
    """
    disjoint_circles = nearby_circles.where("NOT arrays_overlap(direct, near_direct)")
    return lookup_join(
        disjoint_circles, users.select("user_id", "depth"), ["user_id"]
    ).selectExpr(
        *("user_id", "depth", "ties", "near_direct AS their_direct"),
        *("near_circle AS circle", "near_circle AS their_circle", "false AS is_tied"),
        *("0L AS highest", "if(members >= depth, 0L, NULL) AS lowest"),
    )
