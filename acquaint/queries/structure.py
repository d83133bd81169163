"""Queries for graph structure: triangles, components, communities, distances and k-cores."""

from pyspark.sql import DataFrame, SparkSession

from acquaint.jobs.sharding import shard_graph
from acquaint.operators import components, graph, propagation, sketches, triangles
from acquaint.operators.strong_components import strong_components
from acquaint.plans.lineage import new_work_dir
from acquaint.queries import inputs, sql
from acquaint.walks.communities import local_communities

_EGO_NETWORK_EDGES = """among AS (
    SELECT x.src AS user_id, z.src, z.dst
    FROM friends z JOIN friends x ON x.dst = z.src
    SEMI JOIN friends y ON y.src = x.src AND y.dst = z.dst)"""


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return triangles.triangle_counts(inputs.edges(spark, data_dir))


TRIANGLE_COUNTS_SQL = sql.build_query(
    sql.FRIENDS,
    sql.DEGREES,
    _EGO_NETWORK_EDGES,
    """SELECT node AS user_id, degree, count(src) // 2 AS triangles,
        if(degree = 1, 0, count(src) / (degree * (degree - 1))) AS clustering
    FROM degrees LEFT JOIN among ON node = among.user_id GROUP BY node, degree""",
)


def mutual_friends_when_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each friendship's mutual friends, both now and as of its creation time."""
    return triangles.mutual_friends_when_added(inputs.edges(spark, data_dir))


MUTUAL_FRIENDS_WHEN_ADDED_SQL = sql.build_query(
    """links AS (
        SELECT least(src, dst) AS a, greatest(src, dst) AS b, min(added_at) AS since
        FROM edges WHERE src <> dst GROUP BY ALL)""",
    "friends AS (FROM links UNION ALL SELECT b, a, since FROM links)",
    """shared AS (
        SELECT l.a, l.b, x.b AS via, x.since < l.since AND y.since < l.since AS earlier
        FROM links l JOIN friends x ON x.a = l.a JOIN friends y ON y.a = l.b AND y.b = x.b)""",
    """SELECT a, b, since, count(via) AS mutual_now,
        if(since IS NULL, NULL, count(*) FILTER (earlier)) AS mutual_before
    FROM links LEFT JOIN shared USING (a, b) GROUP BY a, b, since""",
)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's connected component."""
    return components.connected_components(inputs.edges(spark, data_dir))


COMPONENTS_SQL = sql.build_query(
    sql.ARCS,
    sql.NODES,
    sql.FRIENDS,
    """reached(origin, node) AS (
        SELECT node, node FROM nodes ANTI JOIN friends ON src = node AND dst < node
        UNION SELECT origin, dst FROM reached JOIN friends ON src = node WHERE dst > origin)""",
    """SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size
    FROM (SELECT node AS user_id, min(origin) AS component_id FROM reached GROUP BY ALL)""",
)


def strongly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's strongly connected component and whether it has outgoing edges."""
    return strong_components(inputs.edges(spark, data_dir))


def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's confirmed friends into circles (components of the ego network)."""
    return components.friend_circles(
        graph.confirmed_friendships(inputs.edges(spark, data_dir))
    )


FRIEND_CIRCLES_SQL = sql.build_query(
    sql.CONFIRMED_FRIENDS,
    _EGO_NETWORK_EDGES,
    """reached(user_id, origin, src) AS (
        SELECT src, dst, dst FROM friends
        UNION SELECT user_id, origin, dst FROM reached JOIN among USING (user_id, src))""",
    """SELECT *, count(*) OVER (PARTITION BY user_id, circle_id) AS circle_size
    FROM (SELECT user_id, src AS friend_id, min(origin) AS circle_id FROM reached GROUP BY ALL)""",
)


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest-path length and first hop from each target to every reachable user."""
    friends = graph.friendships(inputs.edges(spark, data_dir))
    return propagation.degrees_of_separation(
        friends, inputs.read_chosen_users(spark, data_dir)
    )


SEPARATION_SQL = sql.build_query(
    sql.FRIENDS,
    sql.users_cte("target_users"),
    """found(user_id, node, hops, first_friend_id) USING KEY (user_id, node) AS (
        SELECT user_id, dst, 1::BIGINT, dst FROM users JOIN friends ON src = user_id
        UNION ALL
        SELECT f.user_id, dst, min(f.hops) + 1, min(f.first_friend_id)
        FROM found f JOIN friends ON src = f.node AND dst <> f.user_id
        ANTI JOIN recurring.found seen ON seen.user_id = f.user_id AND seen.node = dst
        GROUP BY ALL)""",
    "FROM found",
)


def label_propagation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user a community by label propagation over confirmed friendships."""
    return propagation.label_propagation(
        graph.confirmed_friendships(inputs.edges(spark, data_dir))
    )


COMMUNITIES_SQL = sql.build_query(
    sql.CONFIRMED_FRIENDS,
    "voters AS (FROM friends UNION SELECT src, src FROM friends)",
    """labelled(step, node, community_id) AS (
        SELECT DISTINCT 0, src, src FROM friends
        UNION ALL
        SELECT step + 1, dst, first(community_id ORDER BY votes DESC, community_id) FROM (
            SELECT step, dst, community_id, count(*) AS votes
            FROM labelled JOIN voters ON src = node WHERE step < 15 GROUP BY ALL)
        GROUP BY ALL)""",
    """SELECT node AS user_id, community_id, count(*)
        OVER (PARTITION BY community_id) community_size
    FROM labelled WHERE step = 15""",
)


def target_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each target user's local community using a minimum-conductance sweep cut."""
    friends = graph.friendships(inputs.edges(spark, data_dir))
    return local_communities(friends, inputs.read_chosen_users(spark, data_dir))


LOCAL_COMMUNITIES_SQL = sql.build_query(
    sql.FRIENDS,
    sql.DEGREES,
    """walk(step, user_id, node, mass) AS (
        SELECT 0, node, node, 1::DOUBLE FROM degrees SEMI JOIN target_users ON user_id = node
        UNION ALL
        SELECT step + 1, user_id, node, sum(part) FROM (
            SELECT step, user_id, dst AS node, 0.8 * mass / degree AS part
            FROM walk JOIN degrees USING (node) JOIN friends ON src = walk.node
            UNION ALL SELECT step, user_id, user_id, 0.2 * mass FROM walk)
        WHERE step < 15 GROUP BY ALL)""",
    """ranked AS MATERIALIZED (
        SELECT user_id, node, degree, row_number() OVER (PARTITION BY user_id
            ORDER BY node <> user_id, round(mass / degree, 12) DESC, node) AS rank
        FROM walk JOIN degrees USING (node) WHERE step = 15)""",
    """steps AS (
        SELECT x.user_id, x.rank, x.degree, sum(if(y.rank < x.rank, -1, 1)) AS leaving
        FROM ranked x JOIN friends ON src = x.node
        LEFT JOIN ranked y ON y.user_id = x.user_id AND y.node = dst GROUP BY ALL)""",
    """cuts AS (
        SELECT user_id, rank AS size, sum(degree) OVER so_far AS volume,
            sum(leaving) OVER so_far / volume AS conductance
        FROM steps WINDOW so_far AS (PARTITION BY user_id ORDER BY rank))""",
    """SELECT user_id, node AS member_id, rank, conductance FROM ranked JOIN (
        FROM cuts WHERE 2 * volume <= (SELECT count(*) FROM friends)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY conductance, size) = 1
    ) USING (user_id) WHERE rank <= size""",
)


def shard_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition users into 16 balanced shards that co-locate friends."""
    return shard_graph(inputs.edges(spark, data_dir), new_work_dir(spark, "shards"))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's core number in the k-core decomposition."""
    return propagation.core_numbers(graph.friendships(inputs.edges(spark, data_dir)))


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users within two hops of each user."""
    return sketches.two_hop_reach(graph.friendships(inputs.edges(spark, data_dir)))


def approx_hop_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of user pairs within each distance from one to six hops."""
    return sketches.hop_plot(graph.friendships(inputs.edges(spark, data_dir)))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the in- and out-degrees."""
    return sketches.degree_quantiles(inputs.edges(spark, data_dir))
