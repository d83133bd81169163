"""A latent factor model of friendship with sparse, non-negative factors.

The expected number of links between two users is the inner product of their factors, fitted by
expectation maximisation (EM; Ball, Karrer and Newman, 2011). The model has one factor per small
community instead of a few dozen for the whole network. Only users who share a factor have a
positive inner product, so the exact top candidates can be found with a join rather than by
scoring all pairs of users.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.functions.scores import double_literal
from acquaint.operators.friend_lists import FriendLists
from acquaint.operators.graph import (
    confirmed_friendships,
    distinct_users,
    neighbors_of,
    with_self_loops,
)
from acquaint.operators.introductions import with_scan_depth
from acquaint.operators.propagation import label_propagation
from acquaint.operators.ranking import DEFAULT_K, PAIR_COLUMNS, top_k_per_user
from acquaint.operators.recommenders import RECOMMENDATION_COLUMNS
from acquaint.plans.joins import fan_out, lookup_join, union_all
from acquaint.plans.lineage import checkpoint, rolling_store, scratch, spool
from acquaint.plans.ordering import join_top_rows, positions
from acquaint.plans.routes import STEPS_PER_CHECKPOINT
from acquaint.plans.sizes import MeasuredTable, Table, measure
from acquaint.settings import HUB_DEGREE, TASK_ROWS, get_partition_count_for_rows
from acquaint.sources.tables import write_table

SEEDING_ITERATIONS = 3

# Multiplier for the scan depth in the factor rankings, for users whose top k is not yet final.
DEPTH_GROWTH_FACTOR = 4

# Smoothing that keeps a loading positive even if its factor explains none of the user's links.
PRIOR_ENDPOINT_COUNT = 0.01


def run_factor_model(
    edges: DataFrame, targets: DataFrame, output: str, k: int = DEFAULT_K
) -> DataFrame:
    """Fit factors on reciprocal friendships, write ``output/factors`` and recommend with them."""
    friends = measure(confirmed_friendships(edges))
    factors = measure(
        learn_factors(friends), partial(write_table, path=f"{output}/factors")
    )
    return recommend_by_factors(factors, friends, targets, k)


def learn_factors(friends: Table, iterations: int = 3) -> DataFrame:
    """Fit factors on a symmetric graph and return the non-zero ``(user_id, factor, loading)`` rows.

    Factors are initialized from the communities found by a few label propagation iterations. Each
    user is a member of their own community and of all their friends' communities.
    """
    friends = measure(friends)
    seeds = label_propagation(friends.frame, SEEDING_ITERATIONS)
    seeds = seeds.selectExpr("user_id AS dst", "community_id AS factor")
    endpoint_counts = (
        fan_out(with_self_loops(friends.frame), seeds, ["dst"])
        .groupBy(F.expr("src AS user_id"), "factor")
        .agg(F.expr("double(count(*)) AS ends"))
    )
    with scratch(endpoint_counts.sparkSession) as store:
        endpoint_counts = store(endpoint_counts)
        find_shared_factors = (
            _intersect_shared_factors
            if FriendLists(friends).are_short
            else _join_shared_factors
        )
        links = store(find_shared_factors(friends, endpoint_counts))
        factor_sizes = links.groupBy("factor").count()
        max_size, total_size = factor_sizes.selectExpr(
            "nvl(max(count), 0)", "nvl(sum(count), 0)"
        ).first()
        if 2 * max_size <= TASK_ROWS.of(endpoint_counts.sparkSession):
            num_partitions = get_partition_count_for_rows(
                endpoint_counts.sparkSession, 2 * total_size
            )
            return spool(
                _fit_per_factor(links, endpoint_counts, iterations, num_partitions)
            )
        for _ in range(iterations):
            endpoint_counts = store(
                _explained_ends(
                    links, measure(_estimate_loadings(endpoint_counts), store)
                )
            )
        return spool(_estimate_loadings(endpoint_counts))


def recommend_by_factors(
    factors: Table, friends: Table, targets: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return the top ``k`` non-friends by inner product for each target that has a friend.

    Uses the threshold algorithm (Fagin, Lotem and Naor, 2003): each factor's members are ranked by
    loading, and the rankings are scanned to increasing depth until no unseen candidate can enter
    the user's top ``k``. Candidates with no shared factor score 0, so short result lists are padded
    with the smallest ids.
    """
    factors = measure(factors)
    friends = measure(friends)
    known_pairs = measure(
        neighbors_of(friends.frame, distinct_users(targets)).toDF(*PAIR_COLUMNS)
    )
    members = factors.frame.selectExpr(
        "factor", "user_id AS candidate_id", "loading AS theirs"
    )
    rankings = measure(
        positions(members, ["factor"], [F.desc("theirs"), "candidate_id"], "place")
    )
    pending_users = measure(known_pairs.frame.select("user_id").distinct())
    all_candidates = friends.frame.selectExpr("src AS candidate_id").distinct()
    fallback_pairs = join_top_rows(
        with_scan_depth(pending_users.frame, known_pairs.frame, k),
        all_candidates,
        [],
        PAIR_COLUMNS[1:],
    )

    score_dfs = [
        _exclude_known_pairs(fallback_pairs, known_pairs).selectExpr(
            *PAIR_COLUMNS, "0D AS score"
        )
    ]
    depth = HUB_DEGREE.of(targets.sparkSession) + 1
    while pending_users.rows:
        user_factors = lookup_join(
            factors.frame, pending_users, ["user_id"], "left_semi"
        )
        top_k, pending_users = _scan_factor_rankings(
            user_factors, rankings, known_pairs, depth, k
        )
        score_dfs.append(
            lookup_join(top_k, pending_users, ["user_id"], "left_anti").drop("rank")
        )
        depth *= DEPTH_GROWTH_FACTOR
    scores = (
        union_all(score_dfs).groupBy(*PAIR_COLUMNS).agg(F.expr("max(score) AS score"))
    )
    return top_k_per_user(scores, k).select(*RECOMMENDATION_COLUMNS)


def _scan_factor_rankings(
    own: DataFrame,
    rankings: MeasuredTable,
    known_pairs: MeasuredTable,
    depth: int,
    k: int,
) -> tuple[DataFrame, MeasuredTable]:
    """Scan the rankings to ``depth``; return each user's top ``k`` and the users needing more depth.

    ``own`` holds the factor loadings of the users to score. An unseen candidate's score is bounded
    by the summed contributions of the next member of every partially scanned ranking. To tie with
    that bound, the candidate cannot precede any of those members in id order.
    """
    next_members = rankings.frame.where(f"place = {depth + 1}")
    next_members = next_members.selectExpr(
        "factor", "candidate_id AS next_id", "theirs AS next_loading"
    )
    own = checkpoint(lookup_join(own, next_members, ["factor"], "left"))
    partially_scanned = own.where("next_id IS NOT NULL")

    scanned_rows = fan_out(
        own, rankings.frame.where(f"place <= {depth}"), ["factor"], ["user_id"]
    )
    fully_scanned_sum = F.expr("sum(if(next_id IS NULL, loading * theirs, 0)) AS term")
    candidates = checkpoint(
        _exclude_known_pairs(
            scanned_rows.groupBy(*PAIR_COLUMNS).agg(fully_scanned_sum), known_pairs
        )
    )
    lookups = fan_out(
        candidates,
        partially_scanned.select("user_id", "factor", "loading"),
        ["user_id"],
    )
    remaining_terms = lookup_join(
        lookups, rankings, ["factor", "candidate_id"]
    ).selectExpr(*PAIR_COLUMNS, "loading * theirs")
    scores = (
        candidates.union(remaining_terms)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.expr("sum(term) AS score"))
    )
    top_k = checkpoint(top_k_per_user(scores, k))

    upper_bounds = partially_scanned.groupBy("user_id").agg(
        F.expr("sum(loading * next_loading) AS bound"),
        F.expr("max(next_id) AS next_id"),
    )
    is_final = "score > bound OR score = bound AND candidate_id <= next_id"
    bounds_with_kth_score = upper_bounds.join(
        top_k.where(f"rank = {k}"), "user_id", "left"
    )
    return top_k, measure(
        bounds_with_kth_score.where(f"({is_final}) IS NOT TRUE").select("user_id"),
        spool,
    )


def _exclude_known_pairs(pairs: DataFrame, known_pairs: MeasuredTable) -> DataFrame:
    return lookup_join(
        pairs.where("user_id != candidate_id"), known_pairs, PAIR_COLUMNS, "left_anti"
    )


def _join_shared_factors(friends: MeasuredTable, memberships: DataFrame) -> DataFrame:
    """Return a row per link and shared factor, probing from the endpoint with fewer factors."""
    factor_counts = measure(memberships.groupBy("user_id").count())
    links = friends.frame
    for endpoint in ("src", "dst"):
        links = fan_out(
            links,
            factor_counts.view(f"user_id AS {endpoint}", f"count AS at_{endpoint}"),
            [endpoint],
        )
    links = links.where("at_src < at_dst OR at_src = at_dst AND src < dst").select(
        "src", "dst"
    )
    links_with_src_factors = fan_out(
        links, memberships.selectExpr("user_id AS src", "factor"), ["src"]
    )
    dst_factors = memberships.selectExpr("user_id AS dst", "factor")
    return fan_out(links_with_src_factors, dst_factors, ["dst", "factor"])


def _intersect_shared_factors(
    friends: MeasuredTable, memberships: DataFrame
) -> DataFrame:
    """Variant of ``_join_shared_factors`` for short friend lists, where a user's factors fit in a row."""
    num_partitions = get_partition_count_for_rows(
        memberships.sparkSession, friends.rows
    )
    user_factors = memberships.repartition(num_partitions, "user_id").groupBy("user_id")
    user_factors = user_factors.agg(
        F.expr("sort_array(collect_list(factor)) AS factors")
    )
    links = friends.frame.where("src < dst")
    for endpoint in ("src", "dst"):
        links = links.repartition(num_partitions, endpoint).join(
            user_factors.toDF(endpoint, f"at_{endpoint}").hint("merge"), endpoint
        )
    return links.selectExpr(
        "src", "dst", "explode(array_intersect(at_src, at_dst)) AS factor"
    )


def _fit_per_factor(
    links: DataFrame, ends: DataFrame, iterations: int, num_partitions: int
) -> DataFrame:
    """Compute the loadings after ``iterations`` of ``_explained_ends``, if each factor fits in a task.

    A factor's loadings depend only on its own links, so no joins are needed. Each iteration
    repartitions by factor to estimate loadings, then by link to normalize each link's shares. A row
    with a null ``dst`` holds a member's initial or prior endpoint count, independent of any link.
    """
    members = ends.selectExpr(
        "user_id AS src", "NULL AS dst", "factor", "ends AS share"
    )
    priors = members.withColumn("share", F.lit(PRIOR_ENDPOINT_COUNT))
    build_loading_sql = (
        "{0} / sqrt(sum({1}) OVER (PARTITION BY factor)) AS loading".format
    )
    share_sql = (
        "try_divide(product, sum(product) OVER (PARTITION BY src, dst)) AS share"
    )

    def explode_endpoints(shares: DataFrame) -> DataFrame:
        endpoints = shares.repartition(num_partitions, "factor").selectExpr(
            "*", "stack(2, src, dst) AS user_id"
        )
        return endpoints.where("user_id IS NOT NULL")

    shares = links.selectExpr("src", "dst", "factor", "0D AS share").union(members)
    store = rolling_store()
    for iteration in range(iterations):
        if iteration and iteration % STEPS_PER_CHECKPOINT == 0:
            shares = store(shares)
        shares = (
            explode_endpoints(shares)
            .selectExpr("*", "sum(share) OVER (PARTITION BY factor, user_id) AS ends")
            .selectExpr("*", build_loading_sql("ends", "share"))
            .where("dst IS NOT NULL")
            .groupBy("src", "dst", "factor")
            .agg(F.expr("min(loading) * max(loading) AS product"))
            .repartition(num_partitions, "src", "dst")
            .selectExpr("src", "dst", "factor", share_sql)
            .union(priors)
        )
    totals = (
        explode_endpoints(shares)
        .groupBy("user_id", "factor")
        .agg(F.expr("sum(share) AS ends"))
    )
    return totals.selectExpr("user_id", "factor", build_loading_sql("ends", "ends"))


def _explained_ends(links: DataFrame, factors: MeasuredTable) -> DataFrame:
    """E-step: split each link among its factors and sum the shares per user and factor as ``ends``."""
    for endpoint in ("src", "dst"):
        loadings = factors.view(
            f"user_id AS {endpoint}", "factor", f"loading AS at_{endpoint}"
        )
        links = fan_out(links, loadings, [endpoint, "factor"])
    share_sql = (
        "try_divide(at_src * at_dst, sum(at_src * at_dst) OVER (PARTITION BY src, dst))"
    )
    return (
        links.selectExpr("src", "dst", "factor", f"{share_sql} AS share")
        .selectExpr("explode(array(src, dst)) AS user_id", "factor", "share")
        .union(
            factors.frame.selectExpr(
                "user_id", "factor", double_literal(PRIOR_ENDPOINT_COUNT)
            )
        )
        .groupBy("user_id", "factor")
        .agg(F.expr("sum(share) AS ends"))
    )


def _estimate_loadings(ends: DataFrame) -> DataFrame:
    """M-step: compute maximum-likelihood loadings from the endpoint counts per user and factor."""
    totals = ends.groupBy("factor").agg(F.expr("sum(ends) AS total"))
    counts_with_totals = fan_out(ends, totals, ["factor"])
    return counts_with_totals.selectExpr(
        "user_id", "factor", "ends / sqrt(total) AS loading"
    )
