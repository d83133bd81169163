"""Queries for adjacency lists, degrees, user pairs and paths."""

from pyspark.sql import DataFrame, SparkSession

from acquaint.operators import graph, pairs, sampling, similarity
from acquaint.operators.ranking import PAIR_COLUMNS
from acquaint.queries import inputs, sql
from acquaint.sources.tables import read_table

_HELDOUT_USERS = sql.users_cte("heldout_links")
_WEDGES = f"""{sql.DISTINCT_ARCS},
    wedges AS (
        SELECT x.dst AS a, y.dst AS b, src AS via
        FROM arcs x JOIN arcs y USING (src) WHERE x.dst <> y.dst)"""
_MUTUAL_SETS_SELECT = (
    "SELECT a, b, list_sort(list(via)) AS mutual, count(*) AS n_mutual FROM wedges"
)


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's adjacency list."""
    return graph.adjacency(inputs.edges(spark, data_dir))


FRIEND_LISTS_SQL = sql.build_query(
    sql.ARCS, "SELECT src, list_sort(list(dst)) AS friends FROM arcs GROUP BY ALL"
)


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's adjacency list with its degree and distinct neighbour count."""
    return adjacency(spark, data_dir).selectExpr(
        "*",
        "bigint(size(friends)) AS degree",
        "bigint(size(array_distinct(friends))) AS distinct_degree",
    )


FRIEND_LISTS_WITH_DEGREE_SQL = sql.build_query(
    sql.ARCS,
    """SELECT src, list_sort(list(dst)) friends, count(*) degree,
        count(DISTINCT dst) distinct_degree
    FROM arcs GROUP BY ALL""",
)


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's out-degree."""
    return graph.out_degree(inputs.edges(spark, data_dir))


OUT_DEGREES_SQL = sql.build_query(
    sql.ARCS, "SELECT src, count(*) AS degree FROM arcs GROUP BY ALL"
)


def vertex_degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vertex's edges by type to find hubs, dangling nodes, duplicates and self-loops."""
    return graph.degree_profile(inputs.edges(spark, data_dir))


DEGREE_PROFILE_SQL = sql.build_query(
    """ends AS (
        SELECT src AS user_id, dst AS other, true AS leaves FROM edges
        UNION ALL SELECT dst, src, false FROM edges)""",
    """SELECT user_id, count(other) FILTER (leaves) AS out_arcs,
        count(other) FILTER (NOT leaves) AS in_arcs,
        count(DISTINCT other) FILTER (leaves AND other <> user_id) AS n_listed,
        count(DISTINCT other) FILTER (NOT leaves AND other <> user_id) AS n_listers,
        n_listed + n_listers - count(DISTINCT other) FILTER (other <> user_id) AS n_reciprocal,
        count(*) FILTER (leaves AND other = user_id) AS self_loops,
        count(*) FILTER (other IS NULL) AS broken_rows
    FROM ends WHERE user_id IS NOT NULL GROUP BY user_id""",
)


def symmetrize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undirected graph, flagging which directions of each edge exist in the input."""
    return graph.symmetrize_edges(inputs.edges(spark, data_dir))


SYMMETRIC_EDGES_SQL = sql.build_query(
    sql.DISTINCT_ARCS,
    """SELECT coalesce(x.src, y.dst) AS src, coalesce(x.dst, y.src) AS dst,
        x.src IS NOT NULL AS listed, y.src IS NOT NULL AS listed_back
    FROM arcs x FULL JOIN arcs y ON x.src = y.dst AND x.dst = y.src""",
)


def neighbors_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out users' out-neighbours, keeping duplicates."""
    targets = graph.distinct_users(inputs.read_heldout(spark, data_dir))
    return graph.neighbors_of(inputs.edges(spark, data_dir), targets)


NEIGHBORS_SQL = sql.build_query(
    sql.ARCS,
    _HELDOUT_USERS,
    "SELECT user_id, dst AS friend_id FROM users JOIN arcs ON src = user_id",
)


def existing_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out users' distinct out-neighbours."""
    targets = graph.distinct_users(inputs.read_heldout(spark, data_dir))
    return graph.existing_friends(inputs.edges(spark, data_dir), targets)


EXISTING_FRIENDS_SQL = f"SELECT DISTINCT * FROM ({NEIGHBORS_SQL})"


def wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each held-out user with other users, one row per common in-neighbour."""
    return pairs.wedges(
        inputs.edges(spark, data_dir), inputs.read_heldout(spark, data_dir)
    )


WEDGES_SQL = sql.build_query(
    _WEDGES, _HELDOUT_USERS, "FROM wedges SEMI JOIN users ON a = user_id"
)


def mutual_friend_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the set of common in-neighbours for each pair of users that has any."""
    distinct_arcs = graph.arcs(inputs.edges(spark, data_dir)).distinct()
    return pairs.mirror_pairs(
        pairs.mutual_friend_sets(pairs.ordered_wedges(distinct_arcs))
    )


MUTUAL_FRIEND_SETS_SQL = sql.build_query(_WEDGES, f"{_MUTUAL_SETS_SELECT} GROUP BY ALL")


def unlinked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-adjacent pairs of users that have a common in-neighbour."""
    edges = inputs.edges(spark, data_dir)
    counts = pairs.mutual_friend_counts(graph.arcs(edges).distinct())
    return pairs.mirror_pairs(pairs.unlinked_pairs(counts, edges))


UNLINKED_PAIRS_SQL = sql.build_query(
    _WEDGES,
    sql.FRIENDS,
    """SELECT a, b, count(*) AS n_mutual
    FROM wedges ANTI JOIN friends ON src = a AND dst = b GROUP BY ALL""",
)


def pairs_of_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mutual-friend sets of pairs whose first member is a held-out user."""
    return pairs.mutual_friend_sets(wedges(spark, data_dir))


TARGET_PAIRS_SQL = sql.build_query(
    _WEDGES,
    _HELDOUT_USERS,
    f"{_MUTUAL_SETS_SELECT} SEMI JOIN users ON a = user_id GROUP BY ALL",
)


def explode_mutuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each held-out user's mutual-friend sets into one candidate row per set member."""
    return pairs.explode_mutuals(pairs_of_user(spark, data_dir))


MUTUAL_CANDIDATES_SQL = sql.build_query(
    _WEDGES,
    _HELDOUT_USERS,
    "SELECT user_id, via AS candidate_id FROM wedges JOIN users ON a = user_id",
)


def count_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each candidate was suggested to each user."""
    suggestions = read_table(spark, data_dir, "suggestions")
    return pairs.count_candidates(
        suggestions.dropna(subset=["user_id", "candidate_id"])
    )


CANDIDATE_COUNTS_SQL = """
    SELECT user_id, candidate_id, count(*) AS score FROM suggestions
    WHERE user_id IS NOT NULL AND candidate_id IS NOT NULL GROUP BY ALL"""


def target_mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each target user with other users, one row per common in-neighbour."""
    targets = inputs.read_chosen_users(spark, data_dir)
    return pairs.target_mutual_friends(inputs.edges(spark, data_dir), targets)


TARGET_MUTUAL_FRIENDS_SQL = sql.build_query(
    _WEDGES,
    sql.users_cte("target_users"),
    """SELECT user_id, b AS other_id, via AS via_id,
        EXISTS (FROM arcs WHERE src = a AND dst = via) AS via_listed,
        EXISTS (FROM arcs WHERE src = a AND dst = b) AS other_listed
    FROM wedges JOIN users ON a = user_id""",
)


def two_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every two-hop path that starts at a held-out user."""
    return pairs.two_hop(
        inputs.edges(spark, data_dir), inputs.read_heldout(spark, data_dir)
    )


TWO_HOP_SQL = sql.build_query(
    sql.ARCS,
    _HELDOUT_USERS,
    """SELECT user_id, y.dst AS candidate_id
    FROM users JOIN arcs x ON x.src = user_id JOIN arcs y ON y.src = x.dst""",
)


def exclude_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored candidates that are not out-neighbours of their user, keeping duplicates."""
    candidates = inputs.scores(spark, data_dir).select(*PAIR_COLUMNS).dropna()
    return pairs.exclude_friends(candidates, inputs.edges(spark, data_dir))


NON_FRIEND_CANDIDATES_SQL = """
    SELECT user_id, candidate_id
    FROM candidate_scores ANTI JOIN edges ON src = user_id AND dst = candidate_id
    WHERE user_id IS NOT NULL AND candidate_id IS NOT NULL"""


def pair_link_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard neighbourhood similarity scores for each suggested pair."""
    friends = graph.friendships(inputs.edges(spark, data_dir))
    return similarity.link_features(read_table(spark, data_dir, "suggestions"), friends)


LINK_FEATURES_SQL = sql.build_query(
    sql.FRIENDS,
    sql.DEGREES,
    """pairs AS (SELECT DISTINCT user_id, candidate_id
    FROM suggestions WHERE user_id <> candidate_id)""",
    """shared AS (
        SELECT user_id, candidate_id, degree FROM pairs JOIN friends x ON x.src = user_id
        JOIN friends y ON y.src = candidate_id AND y.dst = x.dst JOIN degrees ON node = x.dst)""",
    """SELECT user_id, candidate_id,
        (SELECT count(*) FROM friends WHERE src = user_id) AS user_degree,
        (SELECT count(*) FROM friends WHERE src = candidate_id) AS candidate_degree,
        count(degree) AS n_mutual,
        coalesce(n_mutual / nullif(
            (SELECT count(*) FROM friends WHERE src = user_id)
            + (SELECT count(*) FROM friends WHERE src = candidate_id) - n_mutual, 0), 0) AS jaccard,
        coalesce(sum(1 / ln(degree)), 0) AS adamic_adar,
        coalesce(sum(1 / degree), 0) AS resource_allocation,
        EXISTS (FROM friends WHERE src = user_id AND dst = candidate_id) AS are_friends
    FROM pairs LEFT JOIN shared USING (user_id, candidate_id) GROUP BY user_id, candidate_id""",
)


def similar_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs with at least five friends each and a Jaccard similarity >= 0.5."""
    return similarity.similar_lists(inputs.edges(spark, data_dir))


SIMILAR_LISTS_SQL = sql.build_query(
    sql.DISTINCT_ARCS,
    "sized AS (SELECT *, count(*) OVER (PARTITION BY src) AS n FROM arcs QUALIFY n >= 5)",
    """SELECT x.src AS a, y.src AS b, count(*) AS n_shared,
        n_shared / (x.n + y.n - n_shared) jaccard
    FROM sized x JOIN sized y ON x.dst = y.dst AND x.src < y.src
    GROUP BY a, b, x.n, y.n HAVING jaccard >= 0.5""",
)


def sample_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 20 friends per user, with weights."""
    return sampling.sample_friend_lists(
        graph.friendships(inputs.edges(spark, data_dir))
    )
