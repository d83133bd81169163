"""Neighbourhood similarity measures for pairs of users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.functions.scores import double_literal
from acquaint.operators.graph import arcs, out_degree
from acquaint.operators.ranking import (
    DEFAULT_K,
    PAIR_COLUMNS,
    collect_in_rank_order,
    top_k_per_user,
    clean_scores,
)
from acquaint.plans.joins import fan_out, lookup_join
from acquaint.plans.lineage import checkpoint
from acquaint.plans.ordering import positions, top_per_group
from acquaint.plans.sizes import MeasuredTable, Table, measure
from acquaint.settings import HUB_DEGREE, get_partition_count_for_rows

# Prevents floating-point error from pushing an integer bound above its exact value.
EPSILON = 1e-9

PAIR_DEGREE_COLUMNS = (*PAIR_COLUMNS, "user_degree", "candidate_degree")


def shared_friend_counts(pairs: DataFrame, friends: Table) -> DataFrame:
    """Add ``n_mutual`` to distinct ``pairs``, dropping self-pairs and those with no mutuals."""
    friends = measure(friends)
    pair_degrees = _with_degrees(pairs, measure(out_degree(friends.frame)))
    mutual_friends = _intersect_friend_lists(pair_degrees, friends)
    return mutual_friends.groupBy(*pairs.columns).agg(F.expr("count(*) AS n_mutual"))


def link_features(pairs: DataFrame, friends: Table) -> DataFrame:
    """Compute degrees and standard similarity scores for each distinct pair of different users."""
    friends = measure(friends)
    degrees = measure(out_degree(friends.frame))
    pair_degrees = _with_degrees(pairs.select(*PAIR_COLUMNS).distinct(), degrees)
    overlap = (
        _shared_friends_with_degrees(pair_degrees, friends, degrees)
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.expr("count(*) AS n_mutual"),
            F.expr("sum(1 / ln(degree)) AS adamic_adar"),
            F.expr("sum(1 / degree) AS resource_allocation"),
        )
    )
    linked = friends.view("src AS user_id", "dst AS candidate_id", "true AS linked")
    features = lookup_join(pair_degrees, linked, PAIR_COLUMNS, "left").join(
        overlap, list(PAIR_COLUMNS), "left"
    )
    return features.fillna(
        0, ["n_mutual", "adamic_adar", "resource_allocation"]
    ).selectExpr(
        *pair_degrees.columns,
        "n_mutual",
        "n_mutual / greatest(user_degree + candidate_degree - n_mutual, 1) AS jaccard",
        "adamic_adar",
        "resource_allocation",
        "linked IS NOT NULL AS are_friends",
    )


def explain_recommendations(
    scores: DataFrame, friends: Table, k: int = DEFAULT_K, n_named: int = 3
) -> DataFrame:
    """Return each model's top ``k`` non-friends per user, with ``n_mutual`` and example friends.

    ``named`` holds up to ``n_named`` mutual friends. Those with the lowest degree come first,
    as they are the most informative about a pair.
    """
    friends = measure(friends)
    degrees = measure(out_degree(friends.frame))
    candidates = clean_scores(scores).where("user_id != candidate_id")
    non_friends = lookup_join(
        candidates,
        friends.view("src AS user_id", "dst AS candidate_id"),
        PAIR_COLUMNS,
        "left_anti",
    )
    top_recs = checkpoint(top_k_per_user(non_friends, k, by=["model"]))

    pair_degrees = _with_degrees(top_recs.select(*PAIR_COLUMNS).distinct(), degrees)
    mutual_friends = checkpoint(
        _shared_friends_with_degrees(pair_degrees, friends, degrees)
    )
    counts = mutual_friends.groupBy(*PAIR_COLUMNS).agg(F.expr("count(*) AS n_mutual"))
    top_mutuals = top_per_group(
        mutual_friends, PAIR_COLUMNS, ["degree", "via"], n_named
    )
    named_friends = top_mutuals.groupBy(*PAIR_COLUMNS).agg(
        F.expr(f"{collect_in_rank_order('via')} AS named")
    )
    return top_recs.join(
        counts.join(named_friends, list(PAIR_COLUMNS)), list(PAIR_COLUMNS), "left"
    ).selectExpr(
        "model",
        "user_id",
        "rank",
        "candidate_id",
        "coalesce(n_mutual, 0) AS n_mutual",
        "coalesce(named, array()) AS named",
    )


def similar_lists(
    edges: DataFrame, threshold: float = 0.5, min_size: int = 5
) -> DataFrame:
    """Return all pairs ``a < b`` whose lists have a Jaccard similarity of at least ``threshold``.

    This is an exact set-similarity join with prefix filtering (Xiao, Wang, Lin and Yu, 2008). With
    lists sorted rarest member first, two similar lists must overlap in their prefixes, so popular
    accounts rarely generate candidates. Each candidate pair is then verified on the full lists.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"threshold must lie above 0 and at most at 1, not {threshold}"
        )
    distinct_arcs = measure(arcs(edges).distinct())
    hub_degree = HUB_DEGREE.of(edges.sparkSession)
    # Sizes of the hub lists and of any list long enough to be similar to one.
    long_list_sizes = measure(
        out_degree(distinct_arcs.frame).where(
            f"degree >= {int(threshold * hub_degree)}"
        )
    )
    popularity = distinct_arcs.frame.groupBy("dst").agg(F.expr("count(*) AS listers"))
    entries = lookup_join(
        fan_out(distinct_arcs.frame, popularity, ["dst"]),
        long_list_sizes,
        ["src"],
        "left",
    )
    entries = checkpoint(entries)

    short_entries = entries.where(f"nvl(degree, 0) <= {hub_degree}")
    short_entries = short_entries.repartition(
        get_partition_count_for_rows(edges.sparkSession, distinct_arcs.rows), "src"
    )
    counts = _short_list_overlaps(short_entries, threshold, min_size)
    if long_list_sizes.rows:
        long_entries = measure(entries.where(f"degree >= {min_size}"))
        counts = counts.union(_long_list_overlaps(long_entries, threshold, hub_degree))
    return counts.selectExpr(
        "least(user_id, candidate_id) AS a",
        "greatest(user_id, candidate_id) AS b",
        "n_shared",
        "n_shared / (user_degree + candidate_degree - n_shared) AS jaccard",
    ).where(f"jaccard >= {double_literal(threshold)}")


def _short_list_overlaps(
    entries: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Compute ``n_shared`` for candidate pairs of short lists.

    Each prefix row carries its full list, so a pair is verified without another join. Keeping only
    the match on its rarest shared member deduplicates the pair.
    """
    sorted_list = F.expr("sort_array(collect_list(struct(listers, dst))).dst AS list")
    lists = checkpoint(
        entries.groupBy("src").agg(sorted_list).where(f"size(list) >= {min_size}")
    )
    ranked_entries = lists.selectExpr(
        "*", "posexplode(list) AS (place, via)"
    ).selectExpr(
        "via",
        "src AS id",
        "bigint(size(list)) AS degree",
        "size(list) - place AS rest",
        "list",
    )
    rarer_members_expr = (
        "slice(candidate_list, 1, int(candidate_degree) - candidate_rest)"
    )
    return (
        _meetings(ranked_entries, threshold)
        .where(
            f"NOT exists({rarer_members_expr}, member -> array_contains(user_list, member))"
        )
        .withColumn(
            "n_shared",
            F.expr("bigint(size(array_intersect(user_list, candidate_list)))"),
        )
        .select(*PAIR_DEGREE_COLUMNS, "n_shared")
    )


def _long_list_overlaps(
    entries: MeasuredTable, threshold: float, hub_degree: int
) -> DataFrame:
    """Compute ``n_shared`` for candidate pairs with a list longer than ``hub_degree``."""
    ranked_entries = positions(
        entries.frame, ["src"], ["listers", "dst"], "place"
    ).selectExpr("dst AS via", "src AS id", "degree", "degree - place + 1 AS rest")
    candidates = _meetings(ranked_entries, threshold).where(
        f"user_degree > {hub_degree}"
    )
    shared_members = _intersect_friend_lists(
        checkpoint(candidates.select(*PAIR_DEGREE_COLUMNS).distinct()), entries
    )
    return shared_members.groupBy(*PAIR_DEGREE_COLUMNS).agg(
        F.expr("count(*) AS n_shared")
    )


def _meetings(ranked_entries: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs by self-joining list prefixes on ``via``, with a positional filter.

    The candidate's list is never longer than the user's. ``rest`` is the number of list members
    from ``via`` onward.
    """
    min_overlap_ratio = double_literal(threshold / (1 + threshold) - EPSILON)
    probe_prefix = ranked_entries.where(
        f"rest >= {double_literal(threshold - EPSILON)} * degree"
    )
    index_prefix = probe_prefix.where(f"rest >= 2 * {min_overlap_ratio} * degree")
    probe_prefix, index_prefix = (
        df.toDF("via", *(f"{side}_{name}" for name in ranked_entries.columns[1:]))
        for df, side in ((probe_prefix, "user"), (index_prefix, "candidate"))
    )
    return (
        fan_out(probe_prefix, index_prefix, ["via"], ["user_id"])
        .where("(candidate_degree, candidate_id) < (user_degree, user_id)")
        .where(
            f"least(user_rest, candidate_rest) >= {min_overlap_ratio} * (user_degree + candidate_degree)"
        )
    )


def _with_degrees(pairs: DataFrame, degrees: MeasuredTable) -> DataFrame:
    pair_degrees = pairs.where("user_id != candidate_id")
    for side in ("user", "candidate"):
        side_degrees = degrees.view(f"src AS {side}_id", f"degree AS {side}_degree")
        pair_degrees = lookup_join(pair_degrees, side_degrees, [f"{side}_id"], "left")
    degree_columns = ["user_degree", "candidate_degree"]
    return checkpoint(
        pair_degrees.select(*pairs.columns, *degree_columns).fillna(0, degree_columns)
    )


def _shared_friends_with_degrees(
    pair_degrees: DataFrame, friends: MeasuredTable, degrees: MeasuredTable
) -> DataFrame:
    mutual_friends = _intersect_friend_lists(pair_degrees, friends).select(
        *PAIR_COLUMNS, "via"
    )
    return lookup_join(mutual_friends, degrees.view("src AS via", "degree"), ["via"])


def _intersect_friend_lists(pair_degrees: DataFrame, graph: MeasuredTable) -> DataFrame:
    """Return one row per pair and shared ``via``.

    Only the shorter list is expanded. The longer one, which may be a hub's, is just semi-joined.
    """
    oriented = pair_degrees.selectExpr(
        "*",
        "if(user_degree < candidate_degree, user_id, candidate_id) AS shorter",
        "if(user_degree < candidate_degree, candidate_id, user_id) AS longer",
    )
    expanded = fan_out(
        oriented, graph.view("src AS shorter", "dst AS via"), ["shorter"], PAIR_COLUMNS
    )
    return lookup_join(
        expanded,
        graph.view("src AS longer", "dst AS via"),
        ["longer", "via"],
        "left_semi",
    )
