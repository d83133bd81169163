"""Queries for ranking precomputed scores and running the path-counting recommenders."""

from pyspark.sql import DataFrame, SparkSession

from acquaint.operators import (
    allocation,
    graph,
    ranking,
    recommenders,
    similarity,
    three_hops,
)
from acquaint.queries import inputs, sql
from acquaint.sources.tables import read_table


def sort_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all valid scores globally in descending order."""
    return ranking.sort_by_score(ranking.clean_scores(inputs.scores(spark, data_dir)))


SORTED_SCORES_SQL = sql.build_query(
    sql.VALID_SCORES,
    """SELECT *, row_number() OVER (ORDER BY score DESC, model, user_id, candidate_id) AS rank
    FROM usable""",
)


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest valid scores."""
    return ranking.top_k(ranking.clean_scores(inputs.scores(spark, data_dir)))


HIGHEST_SCORES_SQL = f"{SORTED_SCORES_SQL} QUALIFY rank <= 5"


def top_k_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five candidates per model and user."""
    recs = ranking.top_k_per_model(inputs.scores(spark, data_dir))
    return recs.select("model", *recommenders.RECOMMENDATION_COLUMNS)


MODEL_LISTS_SQL = sql.build_query(
    sql.MODEL_LISTS, "SELECT model, user_id, rank, candidate_id, score FROM recs"
)


def allocate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's top-five lists, capping each candidate at five appearances."""
    scores = inputs.scores(spark, data_dir)
    edges = inputs.edges(spark, data_dir)
    return allocation.allocate_recommendations(scores, edges)


def global_score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank and percentile of each user-candidate pair within its model."""
    valid_scores = ranking.clean_scores(inputs.scores(spark, data_dir))
    return ranking.score_percentiles(valid_scores, by=["model"])


SCORE_PERCENTILES_SQL = sql.build_query(
    sql.VALID_SCORES,
    """SELECT *,
        row_number() OVER (PARTITION BY model ORDER BY score DESC, user_id, candidate_id) AS rank,
        cume_dist() OVER (PARTITION BY model ORDER BY score) AS share_at_or_below
    FROM usable""",
)


def recommend_connectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's unreciprocated in-neighbours with the highest out-degree."""
    return recommenders.recommend_connectors(inputs.edges(spark, data_dir))


CONNECTORS_SQL = sql.build_query(
    sql.ARCS, sql.CONNECTORS, sql.top_k_cte(), sql.RECOMMENDATIONS
)


def recommend_friends_of_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top five vertices by two-hop path count, excluding out-neighbours."""
    return recommenders.recommend_friends_of_friends(inputs.edges(spark, data_dir))


FRIENDS_OF_FRIENDS_SQL = sql.build_query(
    sql.ARCS, sql.TWO_HOP_PATHS, sql.top_k_cte(), sql.RECOMMENDATIONS
)


def recommend_common_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top five non-friends by mutual friend count ("people you may know")."""
    return recommenders.recommend_common_friends(inputs.edges(spark, data_dir))


COMMON_FRIENDS_SQL = sql.build_query(
    sql.FRIENDS, sql.MUTUAL_FRIENDS, sql.top_k_cte(), sql.RECOMMENDATIONS
)


def strongest_missing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1,000 pairs of non-friends by mutual friend count."""
    return recommenders.top_missing_links(
        graph.friendships(inputs.edges(spark, data_dir))
    )


MISSING_LINKS_SQL = sql.build_query(
    sql.FRIENDS,
    sql.MUTUAL_FRIENDS,
    """SELECT row_number() OVER (ORDER BY score DESC, user_id, candidate_id) AS rank,
        user_id AS a, candidate_id AS b, score AS n_mutual
    FROM scored WHERE user_id < candidate_id QUALIFY rank <= 1000""",
)


def recommend_adamic_adar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top five candidates by Adamic-Adar index."""
    return recommenders.recommend_adamic_adar(
        _load_confirmed_friendships(spark, data_dir)
    )


ADAMIC_ADAR_SQL = sql.build_query(
    sql.CONFIRMED_FRIENDS,
    sql.DEGREES,
    """scored AS (
        SELECT x.src AS user_id, y.dst AS candidate_id, sum(1 / ln(degree)) score, count(*) n_mutual
        FROM friends x JOIN friends y ON x.dst = y.src AND x.src <> y.dst
        JOIN degrees ON node = x.dst
        ANTI JOIN friends z ON z.src = x.src AND z.dst = y.dst GROUP BY ALL)""",
    sql.top_k_cte(sql.ROUNDED_SCORE_ORDER),
    "SELECT user_id, rank, candidate_id, score, n_mutual FROM recs",
)


def recommend_three_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top five by two-hop and down-weighted three-hop path counts."""
    return three_hops.recommend_three_hop_paths(
        _load_confirmed_friendships(spark, data_dir)
    )


THREE_HOP_PATHS_SQL = sql.build_query(
    sql.CONFIRMED_FRIENDS,
    "two AS (SELECT x.src, y.dst FROM friends x JOIN friends y ON x.dst = y.src)",
    "three AS (SELECT x.src, y.dst FROM two x JOIN friends y ON x.dst = y.src)",
    """scored AS (
        SELECT src AS user_id, dst AS candidate_id,
            count(*) FILTER (n = 2) AS paths2, count(*) FILTER (n = 3) AS paths3
        FROM (SELECT *, 2 AS n FROM two UNION ALL SELECT *, 3 FROM three)
        ANTI JOIN friends USING (src, dst) WHERE src <> dst GROUP BY ALL)""",
    sql.top_k_cte("20 * paths2 + paths3 DESC"),
    "SELECT user_id, rank, candidate_id, paths2, paths3 FROM recs",
)


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five candidates per requesting user, falling back to popular accounts."""
    requests = read_table(spark, data_dir, "rec_requests")
    return recommenders.recommend_with_fallback(inputs.edges(spark, data_dir), requests)


FALLBACK_LISTS_SQL = sql.build_query(
    sql.CONFIRMED_FRIENDS,
    sql.users_cte("rec_requests"),
    """accounts AS (
        SELECT dst AS candidate_id, count(DISTINCT src) AS popularity
        FROM edges WHERE src <> dst GROUP BY ALL)""",
    """shared AS (
        SELECT x.src AS user_id, y.dst AS candidate_id, count(*) AS n
        FROM friends x JOIN friends y ON x.dst = y.src GROUP BY ALL)""",
    """scored AS (
        SELECT user_id, candidate_id, coalesce(n, 0) AS n_mutual, popularity
        FROM users CROSS JOIN accounts LEFT JOIN shared USING (user_id, candidate_id)
        ANTI JOIN edges ON src = user_id AND dst = candidate_id WHERE user_id <> candidate_id)""",
    sql.top_k_cte("n_mutual DESC, popularity DESC"),
    "SELECT user_id, rank, candidate_id, n_mutual, popularity, n_mutual = 0 is_fallback FROM recs",
)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top recommendations with a mutual friend count and up to three examples."""
    friends = graph.friendships(inputs.edges(spark, data_dir))
    return similarity.explain_recommendations(inputs.scores(spark, data_dir), friends)


EXPLANATIONS_SQL = sql.build_query(
    sql.FRIENDS,
    sql.DEGREES,
    sql.VALID_SCORES,
    """scored AS (
        FROM usable ANTI JOIN friends ON src = user_id AND dst = candidate_id
        WHERE user_id <> candidate_id)""",
    sql.top_k_cte(by="model, user_id"),
    """shared AS (
        SELECT model, user_id, rank, node, degree FROM recs JOIN friends x ON x.src = user_id
        JOIN friends y ON y.src = candidate_id AND y.dst = x.dst JOIN degrees ON node = x.dst)""",
    """SELECT model, user_id, rank, candidate_id, count(node) AS n_mutual,
        coalesce(list(node ORDER BY degree, node) FILTER (node IS NOT NULL), [])[:3] AS named
    FROM recs LEFT JOIN shared USING (model, user_id, rank) GROUP BY ALL""",
)


def reciprocal_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of users who are in each other's top five by mutual friend count."""
    recs = recommenders.most_mutual_friends(
        _load_confirmed_friendships(spark, data_dir)
    )
    return recommenders.reciprocal_pairs(recs).withColumnRenamed("score", "n_mutual")


RECIPROCAL_PAIRS_SQL = sql.build_query(
    sql.CONFIRMED_FRIENDS,
    sql.MUTUAL_FRIENDS,
    sql.top_k_cte(),
    """SELECT x.user_id AS a, y.user_id AS b, x.score n_mutual, x.rank rank_for_a, y.rank rank_for_b
    FROM recs x JOIN recs y ON x.candidate_id = y.user_id AND y.candidate_id = x.user_id
    WHERE x.user_id < y.user_id""",
)


def _load_confirmed_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.confirmed_friendships(inputs.edges(spark, data_dir))
