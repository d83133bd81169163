"""Queries that update tables from the event feeds, in batch or by replaying a feed as a stream."""

from pyspark.sql import DataFrame, SparkSession

from acquaint.jobs import maintenance
from acquaint.operators.events import graph_as_of, link_periods
from acquaint.operators.hindsight import replay_suggestions
from acquaint.plans.lineage import new_work_dir
from acquaint.queries import inputs, sql
from acquaint.sources.files import glob_paths
from acquaint.sources.tables import read_table
from acquaint.sources.text import stream_lines
from acquaint.streaming import activity, graph, serving
from acquaint.streaming.base import DEFAULT_BATCHES

SNAPSHOT_TIME = "2025-01-15T00:00:00Z"

_VALID_EVENTS_CTE = """valid AS (
    SELECT DISTINCT * FROM link_events
    WHERE src IS NOT NULL AND dst IS NOT NULL AND event_time IS NOT NULL
        AND kind IN ('add', 'remove'))"""
_ADD_EVENTS_CTES = f"{_VALID_EVENTS_CTE}, adds AS (SELECT *, epoch_us(event_time) AS t FROM valid WHERE kind = 'add')"
_LISTED_ARCS_CTE = """listed AS (
    SELECT src, dst, min(added_at) AS added_at, true AS is_listed FROM edges
    WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL)"""
_MERGED_EDGES_CTES = f"""{_VALID_EVENTS_CTE}, {_LISTED_ARCS_CTE},
    deciding AS (
        FROM valid QUALIFY 1 = row_number() OVER (
            PARTITION BY src, dst ORDER BY event_time DESC, event_id DESC)),
    merged AS (FROM listed FULL JOIN deciding USING (src, dst) WHERE kind IS DISTINCT
    FROM 'remove')"""
_MERGED_FRIENDS_CTE = sql.CONFIRMED_FRIENDS.replace("edges", "merged")
_MICROS_PER_HOUR = 3_600_000_000


def merge_link_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the link events into the stored edge table and return the result."""
    return maintenance.merge_link_events(
        inputs.edges(spark, data_dir),
        inputs.link_events(spark, data_dir),
        new_work_dir(spark, "links"),
    )


MERGED_EDGES_SQL = sql.build_query(
    _MERGED_EDGES_CTES,
    """SELECT src, dst, coalesce(event_time, added_at) AS changed_at, event_id AS last_event_id,
        is_listed IS NULL AS is_new
    FROM merged""",
)


def link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the link history table (SCD Type 2), with one row per link and validity period."""
    edges = inputs.edges(spark, data_dir)
    events = inputs.link_events(spark, data_dir)
    return maintenance.build_link_history(edges, events, new_work_dir(spark, "history"))


LINK_PERIODS_SQL = sql.build_query(
    _VALID_EVENTS_CTE,
    _LISTED_ARCS_CTE,
    """timeline AS (
        SELECT src, dst, 0 AS step, 'add' AS kind, added_at AS moment FROM listed
        UNION ALL
        SELECT src, dst, row_number() OVER (ORDER BY event_time, event_id), kind, event_time
        FROM valid)""",
    """turns AS (
        FROM timeline
        QUALIFY kind <> lag(kind, 1, 'remove') OVER (PARTITION BY src, dst ORDER BY step))""",
    """SELECT src, dst, count(*) FILTER (kind = 'add') OVER arc AS period_no,
        moment AS valid_from, lead(moment) OVER arc AS valid_to
    FROM turns WINDOW arc AS (PARTITION BY src, dst ORDER BY step) QUALIFY kind = 'add'""",
)


def links_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the graph as of ``SNAPSHOT_TIME`` (mid-feed) from the link validity periods."""
    periods = link_periods(
        inputs.edges(spark, data_dir), inputs.link_events(spark, data_dir)
    )
    return graph_as_of(periods, SNAPSHOT_TIME)


PAST_LINKS_SQL = f"""
    SELECT DISTINCT src, dst FROM ({LINK_PERIODS_SQL})
    WHERE coalesce(valid_from <= '{SNAPSHOT_TIME}', true)
        AND coalesce(valid_to > '{SNAPSHOT_TIME}', true)"""


def replay_suggestion_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each suggestion's mutual friends when shown, with and without late-arriving events."""
    edges = inputs.edges(spark, data_dir)
    events = inputs.link_events(spark, data_dir)
    return replay_suggestions(read_table(spark, data_dir, "suggestions"), edges, events)


REPLAYED_SUGGESTIONS_SQL = sql.build_query(
    """entries AS (
        SELECT src, dst, epoch_us(event_time) AS happened, epoch_us(arrived_at) AS arrived,
            event_id, kind = 'add' AS present
        FROM link_events WHERE src <> dst AND event_time IS NOT NULL AND kind IN ('add', 'remove')
        UNION SELECT src, dst, -(1::BIGINT << 62), -(1::BIGINT << 62), 0, true
        FROM edges WHERE src <> dst)""",
    """ends AS (
        SELECT suggestion_id, epoch_us(shown_at) AS shown, unnest([user_id, candidate_id]) AS own,
            unnest([candidate_id, user_id]) AS other
        FROM suggestions WHERE user_id <> candidate_id)""",
    """arcs AS (
        SELECT suggestion_id, own, other, friend, src,
            last(present ORDER BY happened, event_id) FILTER (arrived < shown) AS known,
            last(present ORDER BY happened, event_id) AS actual
        FROM ends JOIN (SELECT *, unnest([src, dst]) AS own, unnest([dst, src]) AS friend
            FROM entries) USING (own)
        WHERE happened < shown GROUP BY ALL)""",
    """near AS (
        SELECT suggestion_id, friend, bool_or(friend = other) AS is_other,
            count(DISTINCT own) FILTER (known) AS known, count(DISTINCT own) FILTER (actual) actual
        FROM arcs GROUP BY suggestion_id, friend)""",
    """SELECT suggestion_id, count(*) FILTER (known = 2) AS known_mutual,
        count(*) FILTER (actual = 2) AS actual_mutual,
        count(*) FILTER (is_other AND known > 0) > 0 AS known_linked,
        count(*) FILTER (is_other AND actual > 0) > 0 AS actual_linked
    FROM (SELECT DISTINCT suggestion_id FROM ends) LEFT JOIN near USING (suggestion_id)
    GROUP BY suggestion_id""",
)


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored recommendations from the link events and return the changed rows."""
    edges = inputs.edges(spark, data_dir)
    events = inputs.link_events(spark, data_dir)
    return maintenance.refresh_recommendations(
        edges, events, new_work_dir(spark, "refresh")
    )


_RECOMMENDATIONS_SQL_PARTS = (sql.MUTUAL_FRIENDS, sql.top_k_cte(), sql.RECOMMENDATIONS)
CHANGED_RECOMMENDATIONS_SQL = sql.build_query(
    _MERGED_EDGES_CTES,
    f"earlier AS ({sql.build_query(sql.CONFIRMED_FRIENDS, *_RECOMMENDATIONS_SQL_PARTS)})",
    f"later AS ({sql.build_query(_MERGED_FRIENDS_CTE, *_RECOMMENDATIONS_SQL_PARTS)})",
    """SELECT user_id, rank, o.candidate_id AS old_candidate_id, o.score AS old_score,
        n.candidate_id AS new_candidate_id, n.score AS new_score
    FROM earlier o FULL JOIN later n USING (user_id, rank)
    WHERE o.candidate_id IS DISTINCT FROM n.candidate_id OR o.score IS DISTINCT FROM n.score""",
)


def stream_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the edge files as a stream and return each user's in-degree and out-degree."""
    input_dir = inputs.export_text_files(spark, data_dir, "edge_lines")
    files_per_batch = len(glob_paths(spark, f"{input_dir}/*/part-*")) // DEFAULT_BATCHES
    job = graph.EdgeFileIngest(spark, new_work_dir(spark, "ingest"))
    return job.catch_up(stream_lines(spark, input_dir, max(files_per_batch, 1)))


INGESTED_DEGREES_SQL = sql.build_query(
    sql.INTEGER_ARCS,
    sql.NODES,
    """SELECT node AS user_id, (SELECT count(*) FROM arcs WHERE src = node) AS out_degree,
        (SELECT count(*) FROM arcs WHERE dst = node) AS in_degree
    FROM nodes""",
)


def stream_confirmed_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the link events and return the confirmed (reciprocal) friendships."""
    job = graph.ConfirmedFriendships(
        inputs.edges(spark, data_dir), new_work_dir(spark, "confirmed")
    )
    return job.catch_up(inputs.read_feed_stream(spark, data_dir, "link_events"))


CONFIRMED_FRIENDSHIPS_SQL = sql.build_query(
    _MERGED_EDGES_CTES,
    """SELECT x.src AS a, x.dst AS b, coalesce(x.is_listed AND y.is_listed, false) AS was_confirmed,
        greatest(x.event_time, y.event_time) AS last_event_time
    FROM merged x JOIN merged y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst""",
)


def stream_mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the link events and return the mutual friend count for each user pair."""
    job = graph.MutualFriendCounts(
        inputs.edges(spark, data_dir), new_work_dir(spark, "mutual")
    )
    return job.catch_up(inputs.read_feed_stream(spark, data_dir, "link_events"))


MUTUAL_FRIEND_COUNTS_SQL = sql.build_query(
    _MERGED_EDGES_CTES,
    _MERGED_FRIENDS_CTE,
    """SELECT *, EXISTS (FROM friends WHERE src = a AND dst = b) AS are_friends FROM (
        SELECT x.dst AS a, y.dst AS b, count(*) AS n_mutual
        FROM friends x JOIN friends y USING (src) WHERE x.dst < y.dst GROUP BY ALL)""",
)


def stream_pagerank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the link events and return personalized PageRank scores for the target users."""
    edges = inputs.edges(spark, data_dir)
    targets = inputs.read_chosen_users(spark, data_dir)
    job = graph.PageRankScores(edges, targets, new_work_dir(spark, "live-pagerank"))
    return job.catch_up(inputs.read_feed_stream(spark, data_dir, "link_events"))


def stream_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recommendation requests and return one response per request."""
    job = serving.RecommendationResponses(
        inputs.edges(spark, data_dir), new_work_dir(spark, "answers")
    )
    return job.catch_up(inputs.read_feed_stream(spark, data_dir, "rec_requests"))


ANSWERS_SQL = sql.build_query(
    sql.CONFIRMED_FRIENDS,
    sql.MUTUAL_FRIENDS,
    """lists AS (
        SELECT user_id, list(candidate_id ORDER BY score DESC, candidate_id) AS best
        FROM scored GROUP BY ALL)""",
    "asked AS (SELECT DISTINCT request_id, user_id, coalesce(k, 5) AS k FROM rec_requests)",
    """SELECT request_id, user_id, k, if(user_id IS NULL OR k < 1, 'rejected', 'served') AS status,
        if(status = 'served', coalesce(best, [])[:k], NULL) AS recommended
    FROM asked LEFT JOIN lists USING (user_id)""",
)


def stream_suggestion_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching link adds in the 24 hours after each streamed suggestion."""
    job = serving.SuggestionConversions(spark, new_work_dir(spark, "conversions"))
    suggestions = inputs.read_feed_stream(
        spark, data_dir, "suggestions", arrival="shown_at"
    )
    return job.catch_up(
        suggestions, inputs.read_feed_stream(spark, data_dir, "link_events")
    )


CONVERSIONS_SQL = sql.build_query(
    _ADD_EVENTS_CTES,
    f"""SELECT suggestion_id, count(event_id) AS n_adds, min(event_time) AS converted_at
    FROM suggestions LEFT JOIN adds ON src = user_id AND dst = candidate_id
        AND t - epoch_us(shown_at) BETWEEN 0 AND {24 * _MICROS_PER_HOUR}
    GROUP BY ALL""",
)


def stream_link_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the streamed link events into hourly windows."""
    job = activity.LinkActivity(spark, new_work_dir(spark, "activity"))
    return job.catch_up(inputs.read_feed_stream(spark, data_dir, "link_events"))


HOURLY_ACTIVITY_SQL = sql.build_query(
    _VALID_EVENTS_CTE,
    f"""SELECT to_timestamp(floor(epoch_us(event_time) / {_MICROS_PER_HOUR}) * 3600) AS hour_start,
        count(*) FILTER (kind = 'add') AS n_adds, count(*) FILTER (kind = 'remove') AS n_removes,
        count(DISTINCT src) AS n_users,
        count(*) FILTER (epoch_us(arrived_at) - epoch_us(event_time) > {_MICROS_PER_HOUR}) AS n_late
    FROM valid GROUP BY ALL""",
)


def stream_trending_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the link events and return the five most-added users per 24-hour sliding window."""
    job = activity.TrendingUsers(spark, new_work_dir(spark, "trending"))
    return job.catch_up(inputs.read_feed_stream(spark, data_dir, "link_events"))


TRENDING_USERS_SQL = sql.build_query(
    _ADD_EVENTS_CTES,
    f"""scored AS (
        SELECT to_timestamp((floor(t / {6 * _MICROS_PER_HOUR}) - earlier) * 21600) AS window_start,
            dst AS candidate_id, count(DISTINCT src) AS score
        FROM adds CROSS JOIN range(4) r(earlier) WHERE src <> dst GROUP BY ALL)""",
    sql.top_k_cte(by="window_start"),
    "SELECT window_start, rank, candidate_id AS user_id, score AS n_listers FROM recs",
)


def stream_listing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's streamed link adds and flag burst sessions."""
    job = activity.LinkAddBursts(spark, new_work_dir(spark, "bursts"))
    return job.catch_up(inputs.read_feed_stream(spark, data_dir, "link_events"))


LISTING_SESSIONS_SQL = sql.build_query(
    _ADD_EVENTS_CTES,
    "paused AS (SELECT *, t - lag(t) OVER (PARTITION BY src ORDER BY t) AS pause FROM adds)",
    f"""numbered AS (
        SELECT *, count(*) FILTER (pause >= {_MICROS_PER_HOUR // 2}) OVER (PARTITION BY src ORDER BY t) AS n
        FROM paused)""",
    """SELECT src AS user_id, min(event_time) AS first_at, max(event_time) AS last_at,
        count(*) AS n_adds, count(DISTINCT dst) AS n_listed, n_listed >= 10 AS is_burst
    FROM numbered GROUP BY src, n""",
)
