"""Friend recommenders based on a user's two-hop neighbourhood.

Each returns ``(user_id, rank, candidate_id, ...)`` with up to ``k`` rows per user. ``targets`` is
any table with a ``user_id`` column; if omitted, recommendations are computed for all users.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.arguments import require_positive
from acquaint.functions.scores import desc_rounded
from acquaint.operators.friend_lists import FriendLists, count_two_hop_paths
from acquaint.operators.graph import (
    arcs,
    to_bidirectional_arcs,
    confirmed_friendships,
    count_arc_copies,
    distinct_users,
    friendships,
    out_degree,
    two_hop_subgraph,
    symmetrize_edges,
)
from acquaint.operators.introductions import Introductions, with_scan_depth
from acquaint.operators.ranking import DEFAULT_K, PAIR_COLUMNS, top_k, top_k_per_user
from acquaint.plans.joins import fan_out, lookup_join
from acquaint.plans.lineage import checkpoint, observed
from acquaint.plans.ordering import join_top_rows, top_per_group
from acquaint.plans.sizes import MeasuredTable, Table, measure

RECOMMENDATION_COLUMNS = ("user_id", "rank", "candidate_id", "score")

# Building all adjacency lists is only worthwhile with at least one target per this many arcs.
ARCS_PER_TARGET = 32


def recommend_connectors(
    edges: DataFrame, targets: DataFrame | None = None, k: int = DEFAULT_K
) -> DataFrame:
    """Recommend the sources of unreciprocated incoming arcs, scored by how many others they list.

    This is equivalent to counting how often each source occurs in the user's mutual-friend sets,
    without materializing those sets. A symmetric graph yields no rows.
    """
    users = _users(targets)
    if users is not None:
        edges = two_hop_subgraph(edges, users, listers=True)
    listed_arcs = checkpoint(symmetrize_edges(edges).where("listed").drop("listed"))
    scores = out_degree(listed_arcs).where("degree > 1")
    scores = scores.selectExpr("src AS candidate_id", "degree - 1 AS score")
    unreciprocated = (
        listed_arcs.where("NOT listed_back").select("dst", "src").toDF(*PAIR_COLUMNS)
    )
    scored = fan_out(_filter_to_users(unreciprocated, users), scores, ["candidate_id"])
    return top_k_per_user(scored, k).select(*RECOMMENDATION_COLUMNS)


def recommend_friends_of_friends(
    edges: DataFrame, targets: DataFrame | None = None, k: int = DEFAULT_K
) -> DataFrame:
    """Recommend vertices the user does not list, scored by the number of two-hop paths.

    Duplicate arcs multiply the path count, and users can be their own candidates. Without
    ``targets``, paths are counted from adjacency lists if these are short enough. Otherwise each
    intermediate vertex is split by arc multiplicity, so that all candidates in one group have the
    same weight for a given user.
    """
    users = _users(targets)
    if users is None and (paths := count_two_hop_paths(edges)) is not None:
        require_positive(k=k)
        top_recs = top_per_group(
            paths, ["user_id"], [F.desc("score"), "candidate_id"], k
        )
        return top_recs.select(*RECOMMENDATION_COLUMNS)
    graph = measure(
        count_arc_copies(edges if users is None else two_hop_subgraph(edges, users))
    )
    via_groups = graph.frame.selectExpr("src AS dst", "copies AS onward").distinct()
    first_hops = _filter_to_users(
        graph.frame.withColumnRenamed("src", "user_id"), users
    )
    weighted_hops = fan_out(first_hops, via_groups, ["dst"]).selectExpr(
        "user_id",
        "struct(dst AS id, onward AS copies) AS via",
        "copies * onward AS weight",
    )
    second_hops = graph.view("struct(src AS id, copies) AS via", "dst AS candidate_id")
    scorer = Introductions(
        checkpoint(weighted_hops), second_hops, _as_pairs(graph), allow_self=True
    )
    return scorer.best(k).select(*RECOMMENDATION_COLUMNS)


def recommend_common_friends(
    edges: DataFrame, targets: DataFrame | None = None, k: int = DEFAULT_K
) -> DataFrame:
    """Rank non-friends by mutual friend count; an arc in either direction is a friendship."""
    users = _users(targets)
    if users is None:
        friends = friendships(edges)
    else:
        symmetric_arcs = to_bidirectional_arcs(
            arcs(edges).where("src != dst").toDF("a", "b")
        )
        friends = two_hop_subgraph(symmetric_arcs, users).distinct()
    return (
        Introductions.through_friends(friends, users)
        .best(k)
        .select(*RECOMMENDATION_COLUMNS)
    )


def most_mutual_friends(
    friends: Table, targets: DataFrame | None = None, k: int = DEFAULT_K
) -> DataFrame:
    """Rank non-friends by mutual friend count. The graph must already be symmetric and simple."""
    friends, users = measure(friends), _users(targets)
    if friend_lists := _get_short_friend_lists(friends, users):
        order = [F.desc("score"), "candidate_id"]
        top_recs = top_per_group(
            friend_lists.strangers(users=users), ["user_id"], order, k
        )
    else:
        top_recs = Introductions.through_friends(friends, users).best(k)
    return top_recs.select(*RECOMMENDATION_COLUMNS)


def recommend_adamic_adar(
    friends: Table, targets: DataFrame | None = None, k: int = DEFAULT_K
) -> DataFrame:
    """Rank non-friends by the sum of 1 / ln(degree) over mutual friends; adds ``n_mutual``."""
    friends, users = measure(friends), _users(targets)
    if friend_lists := _get_short_friend_lists(friends, users):
        scored = friend_lists.strangers("try_divide(1, ln(degree))", users)
        top_recs = top_per_group(
            scored, ["user_id"], [desc_rounded(), "candidate_id"], k
        )
        return top_recs.select(*RECOMMENDATION_COLUMNS, "n_mutual")
    weights = out_degree(friends.frame).where("degree > 1")
    weights = weights.selectExpr("src AS via", "1 / ln(degree) AS weight")
    first_hops = _filter_to_users(friends.frame.toDF("user_id", "via"), users)
    weighted_hops = fan_out(first_hops, weights, ["via"])
    scorer = Introductions(weighted_hops, _as_members(friends), _as_pairs(friends))
    return scorer.best(k).select(*RECOMMENDATION_COLUMNS, "n_mutual")


def recommend_with_fallback(
    edges: DataFrame, targets: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Rank accounts by mutual confirmed friends, then popularity, which also fills short lists.

    An account's popularity is the number of other users who list it. Accounts that the target
    already lists are excluded.
    """
    targets = measure(distinct_users(targets))
    distinct_arcs = checkpoint(
        edges.where("src != dst").select("src", "dst").distinct()
    )
    friends = checkpoint(confirmed_friendships(distinct_arcs))
    excluded = measure(
        lookup_join(
            distinct_arcs.toDF(*PAIR_COLUMNS), targets, ["user_id"], "left_semi"
        )
    )
    accounts = measure(
        distinct_arcs.groupBy(F.expr("dst AS candidate_id")).agg(
            F.expr("-count(*) AS obscurity")
        )
    )
    tie_breakers = ["obscurity", "candidate_id"]

    first_hops = friends.selectExpr("src AS user_id", "dst AS via", "1L AS weight")
    first_hops = lookup_join(first_hops, targets, ["user_id"], "left_semi")
    second_hops = fan_out(
        friends.toDF("via", "candidate_id"), accounts, ["candidate_id"]
    )
    mutual_recs = (
        Introductions(first_hops, second_hops, excluded).best(k).drop("rank", "score")
    )
    scan_depths = with_scan_depth(targets.frame, excluded.frame, k)
    popular = join_top_rows(scan_depths, accounts.frame, [], tie_breakers)
    popular = lookup_join(
        popular.where("user_id != candidate_id"), excluded, PAIR_COLUMNS, "left_anti"
    )

    merged = (
        mutual_recs.unionByName(popular.selectExpr("*", "0L AS n_mutual"))
        .groupBy("user_id", *tie_breakers)
        .agg(F.expr("max(n_mutual) AS n_mutual"))
    )
    return top_per_group(
        merged, ["user_id"], [F.desc("n_mutual"), *tie_breakers], k
    ).selectExpr(
        "user_id",
        "rank",
        "candidate_id",
        "n_mutual",
        "-obscurity AS popularity",
        "n_mutual = 0 AS is_fallback",
    )


def reciprocal_pairs(recs: DataFrame) -> DataFrame:
    """Return pairs ``a < b`` recommended to each other, with their score and both ranks."""
    return (
        recs.groupBy(
            F.expr("least(user_id, candidate_id) AS a"),
            F.expr("greatest(user_id, candidate_id) AS b"),
        )
        .agg(
            F.expr("max(score) AS score"),
            F.expr("max(rank) FILTER (WHERE user_id < candidate_id) AS rank_for_a"),
            F.expr("max(rank) FILTER (WHERE user_id > candidate_id) AS rank_for_b"),
        )
        .dropna()
    )


def top_missing_links(friends: Table, limit: int = 1000) -> DataFrame:
    """Return the top ``limit`` non-friend pairs by mutual friends as ``(rank, a, b, n_mutual)``."""
    require_positive(limit=limit)
    scorer = Introductions.through_friends(friends)
    pair_exprs = [
        "least(user_id, candidate_id) AS a",
        "greatest(user_id, candidate_id) AS b",
        "score",
    ]
    order = [F.desc("score"), "a", "b"]
    scored_pairs = scorer.followed_pairs("user_id < candidate_id").selectExpr(
        *pair_exprs
    )
    top_pairs, metrics = observed(
        scored_pairs.orderBy(*order).limit(limit),
        bar=f"if(count(*) = {limit}, min(score), 0)",
    )
    if scorer.has_hubs:
        # Pairs connected only through hubs may still qualify. If one does, each of its users' best
        # hub pair ranks at least as high, so at most 2 * limit users need to be checked.
        best_per_user = top_k_per_user(
            scorer.hub_pairs(1, metrics["bar"]), 1
        ).selectExpr("user_id", *pair_exprs)
        users_to_check = (
            best_per_user.orderBy(*order).limit(2 * limit).select("user_id")
        )
        top_pairs = (
            top_pairs.union(
                scorer.hub_pairs(limit, metrics["bar"], users_to_check).selectExpr(
                    *pair_exprs
                )
            )
            .groupBy("a", "b")
            .agg(F.expr("max(score) AS score"))
        )
    return top_k(top_pairs, limit).selectExpr("rank", "a", "b", "score AS n_mutual")


def _users(targets: DataFrame | None) -> MeasuredTable | None:
    return None if targets is None else measure(distinct_users(targets))


def _get_short_friend_lists(
    friends: MeasuredTable, users: MeasuredTable | None
) -> FriendLists | None:
    """Return all friend lists, or None if ``users`` is small or any list is too long to copy."""
    if users is not None and users.rows * ARCS_PER_TARGET < friends.rows:
        return None
    friend_lists = FriendLists(friends)
    return friend_lists if friend_lists.are_short else None


def _filter_to_users(frame: DataFrame, users: MeasuredTable | None) -> DataFrame:
    return (
        frame if users is None else lookup_join(frame, users, ["user_id"], "left_semi")
    )


def _as_members(graph: MeasuredTable) -> MeasuredTable:
    return graph.view("src AS via", "dst AS candidate_id")


def _as_pairs(graph: MeasuredTable) -> MeasuredTable:
    return graph.view("src AS user_id", "dst AS candidate_id")
