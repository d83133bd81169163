"""Queries for reading, loading, auditing and writing the text file formats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acquaint.functions.lines import SUMMARY_COLUMNS, extract_numbers
from acquaint.jobs import loading
from acquaint.operators import audits, evaluation, graph, pairs, ranking, recommenders
from acquaint.plans.lineage import new_work_dir
from acquaint.queries import inputs, sql
from acquaint.sources import scans, sinks
from acquaint.sources.tables import read_table
from acquaint.sources.text import read_lines, read_split_lines


def scan_edges_str(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the edge files with opaque string ids, quarantining malformed lines."""
    edges_path = inputs.export_text_files(spark, data_dir, "edge_lines")
    return scans.scan_edges_str(
        spark, edges_path, quarantine=new_work_dir(spark, "rejected_lines")
    )


STRING_EDGES_SQL = sql.build_query(sql.STRING_ARCS, "FROM arcs")


def scan_edges_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the edge files with integer ids, quarantining malformed lines."""
    edges_path = inputs.export_text_files(spark, data_dir, "edge_lines")
    return scans.scan_edges_int(
        spark, edges_path, quarantine=new_work_dir(spark, "rejected_lines")
    )


INTEGER_EDGES_SQL = sql.build_query(sql.INTEGER_ARCS, "FROM arcs")


def scan_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the held-out files into one ground-truth row per friend token."""
    return scans.scan_ground_truth(
        spark, inputs.export_text_files(spark, data_dir, "heldout_lines")
    )


HELDOUT_TOKENS_SQL = sql.build_query(sql.TEXT_GROUND_TRUTH, "FROM truth")


def scan_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the source id from each line of the edge files, quarantining malformed lines."""
    edges_path = inputs.export_text_files(spark, data_dir, "edge_lines")
    return scans.scan_id_list(
        spark, edges_path, quarantine=new_work_dir(spark, "rejected_lines")
    )


LEADING_IDS_SQL = f"""
    SELECT {sql.parse_bigint("t[1]")} AS id, 1::BIGINT AS n
    FROM (SELECT {sql.WHITESPACE_TOKENS} AS t FROM edge_lines) WHERE id IS NOT NULL"""


def load_integer_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edge files into a typed table of deduplicated edges with occurrence counts."""
    edges_path = inputs.export_text_files(spark, data_dir, "edge_lines")
    return loading.load_integer_edges(spark, edges_path, new_work_dir(spark, "edges"))


COUNTED_EDGES_SQL = sql.build_query(
    sql.INTEGER_ARCS, "SELECT *, count(*) copies FROM arcs GROUP BY ALL"
)


def reconcile_edge_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge additions and removals that make the stored graph match the edge files."""
    export_path = inputs.export_text_files(spark, data_dir, "edge_lines")
    output_dir = new_work_dir(spark, "changes")
    return loading.reconcile_edge_export(
        inputs.edges(spark, data_dir), export_path, output_dir
    )


ARC_CHANGES_SQL = sql.build_query(
    sql.INTEGER_ARCS,
    "held AS (SELECT src, dst FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL)",
    """SELECT *, 'add' AS kind,
        EXISTS (FROM held WHERE src = c.dst AND dst = c.src) AS direction_only
    FROM (FROM arcs EXCEPT FROM held) c
    UNION ALL
    SELECT *, 'remove', EXISTS (FROM arcs WHERE src = c.dst AND dst = c.src)
    FROM (FROM held EXCEPT FROM arcs) c""",
)


def index_string_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the string-id edges and assign each endpoint a dense integer index."""
    edges_path = inputs.export_text_files(spark, data_dir, "edge_lines")
    return loading.index_string_edges(spark, edges_path, new_work_dir(spark, "index"))


INDEXED_EDGES_SQL = sql.build_query(
    sql.STRING_ARCS,
    sql.NODES,
    "numbers AS (SELECT node, row_number() OVER (ORDER BY node) - 1 AS n FROM nodes)",
    """SELECT src, dst, s.n AS src_index, d.n AS dst_index, count(*) AS copies
    FROM arcs JOIN numbers s ON s.node = src JOIN numbers d ON d.node = dst GROUP BY ALL""",
)


def audit_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines per edge file that the string and integer parsers reject or disagree on."""
    return audits.audit_edge_lines(read_table(spark, data_dir, "edge_lines"))


EDGE_FILE_AUDIT_SQL = sql.build_query(
    f"cut AS (SELECT file_name, {sql.SPACE_TOKENS} AS t, {sql.WHITESPACE_TOKENS} AS w FROM edge_lines)",
    f"parsed AS (SELECT *, {sql.parse_bigint('w[1]')} AS src, {sql.parse_bigint('w[2]')} AS dst FROM cut)",
    """SELECT file_name, count(*) AS n_lines, count(*) FILTER (len(w) = 0) AS n_blank,
        count(*) FILTER (len(t) < 2) AS string_rejected,
        count(*) FILTER (src IS NULL OR dst IS NULL) AS integer_rejected,
        count(*) FILTER (len(t) > 1 AND src IS NOT NULL AND dst IS NOT NULL
            AND t[:2] <> [src::VARCHAR, dst::VARCHAR]) AS n_differing
    FROM parsed GROUP BY ALL""",
)


def load_heldout_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the held-out files as one friend set per split and user."""
    heldout_path = inputs.export_text_files(spark, data_dir, "heldout_lines")
    return loading.load_heldout_sets(
        spark, heldout_path, new_work_dir(spark, "heldout")
    )


HELDOUT_SETS_SQL = f"""
    SELECT split_name, t[1] AS user_id, list_sort(list_distinct(flatten(list(t[2:])))) AS friends,
        sum(len(t) - 1)::BIGINT AS n_tokens, count(*) AS n_lines
    FROM (SELECT split_name, {sql.SPACE_TOKENS} AS t FROM heldout_lines) WHERE len(t) > 0 GROUP BY ALL"""


def audit_saved_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lists per result file that are short, inconsistent, or contain duplicates or the user."""
    lines = read_table(spark, data_dir, "saved_list_lines")
    return audits.audit_saved_lists(scans.parse_saved_lists(lines))


SAVED_LIST_AUDIT_SQL = sql.build_query(
    sql.SAVED_LISTS,
    """longest AS (
        SELECT split_name, algo, t[1] AS user_id, list(t) AS lists
        FROM (FROM saved QUALIFY k = max(k) OVER (PARTITION BY split_name, algo)) GROUP BY ALL)""",
    """SELECT file_name, count(t[1]) AS n_lines, count(DISTINCT t[1]) AS n_users,
        count(t[1]) FILTER (len(t) <= k) AS n_short,
        count(t[1]) FILTER (list_contains(t[2:], t[1])) AS n_self,
        count(t[1]) FILTER (list_unique(t[2:]) < len(t) - 1) AS n_repeating,
        count(t[1]) FILTER (len([x FOR x IN lists IF x[:len(t)] = t]) = 0) AS n_contradicting
    FROM (SELECT *, t[1] AS user_id FROM saved) LEFT JOIN longest USING (split_name, algo, user_id)
    GROUP BY ALL""",
)


def export_recommendation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one result line per model and requesting user, then read the published files back."""
    return loading.export_recommendation_lines(
        inputs.scores(spark, data_dir),
        read_table(spark, data_dir, "rec_requests"),
        inputs.edges(spark, data_dir),
        new_work_dir(spark, "export"),
    )


EXPORTED_LINES_SQL = sql.build_query(
    sql.VALID_SCORES,
    sql.users_cte("rec_requests"),
    """scored AS (
        FROM usable ANTI JOIN edges ON src = user_id AND dst = candidate_id
        WHERE user_id <> candidate_id)""",
    sql.top_k_cte(by="model, user_id"),
    """SELECT model, user_id,
        concat_ws(' ', user_id, string_agg(candidate_id, ' ' ORDER BY rank)) AS line,
        count(rank) AS n_recommended
    FROM users CROSS JOIN (SELECT DISTINCT model FROM candidate_scores)
    LEFT JOIN recs USING (model, user_id) GROUP BY model, user_id""",
)


def make_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a new holdout split of 100 users with five held-out friends each."""
    return loading.make_holdout_split(
        inputs.edges(spark, data_dir), new_work_dir(spark, "split")
    )


def sink_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the held-out users' connector recommendations to a result file and read it back."""
    targets = graph.distinct_users(inputs.read_heldout(spark, data_dir))
    recs = recommenders.recommend_connectors(inputs.edges(spark, data_dir), targets)
    output_dir = new_work_dir(spark, "lists")
    path = sinks.write_recommendations(
        recs, targets, output_dir, "cf", ranking.DEFAULT_K
    )
    return read_lines(spark, path).select("line")


RESULT_LINES_SQL = sql.build_query(
    sql.ARCS,
    sql.users_cte("heldout_links"),
    sql.CONNECTORS,
    sql.top_k_cte(),
    """SELECT concat_ws(' ', user_id, string_agg(candidate_id, ' ' ORDER BY rank)) AS line
    FROM users LEFT JOIN recs USING (user_id) GROUP BY user_id""",
)


def sink_eval_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the connector recommender's evaluation summary per split and parse it back."""
    metrics = evaluation.evaluate_recommender(
        recommenders.recommend_connectors,
        inputs.edges(spark, data_dir),
        inputs.read_heldout(spark, data_dir),
    )
    split_dirs = sinks.sink_eval_summary(
        metrics, new_work_dir(spark, "summary"), by="split_name"
    )
    metric_columns = _parse_numeric_columns(like=metrics.select(*SUMMARY_COLUMNS))
    return read_split_lines(spark, split_dirs).select("split_name", *metric_columns)


SUMMARY_FIGURES_SQL = sql.build_query(
    sql.ARCS,
    sql.CONNECTORS,
    sql.top_k_cte(),
    sql.SPLIT_TOTALS,
    f"SELECT split_name, test_total, pred_total, hits, {sql.METRIC_PERCENTAGES} FROM totals",
)


def sink_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the held-out users' two-hop candidate ids, one line per path, and read them back."""
    paths = pairs.two_hop(
        inputs.edges(spark, data_dir), inputs.read_heldout(spark, data_dir)
    )
    return read_lines(
        spark, sinks.write_candidate_ids(paths, new_work_dir(spark, "ids"))
    ).select("line")


CANDIDATE_ID_LINES_SQL = sql.build_query(
    sql.ARCS,
    sql.users_cte("heldout_links"),
    """SELECT y.dst::VARCHAR line
    FROM users JOIN arcs x ON x.src = user_id JOIN arcs y ON y.src = x.dst""",
)


def sink_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each candidate's suggestion count as a ``(count, id)`` line and read it back."""
    suggestions = read_table(spark, data_dir, "suggestions").where(
        "candidate_id IS NOT NULL"
    )
    counts = suggestions.groupBy("candidate_id").agg(F.expr("count(*) AS score"))
    path = sinks.write_candidate_counts(counts, new_work_dir(spark, "counts"))
    return read_lines(spark, path).select("line")


CANDIDATE_COUNT_LINES_SQL = """
    SELECT format('({}, {})', count(*), candidate_id) AS line
    FROM suggestions WHERE candidate_id IS NOT NULL GROUP BY candidate_id"""


def sink_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each candidate's maximum valid score as an ``(id, score)`` line and parse it back."""
    valid_scores = ranking.clean_scores(inputs.scores(spark, data_dir))
    max_scores = valid_scores.groupBy(F.expr("candidate_id AS node")).agg(
        F.expr("max(score) AS score")
    )
    return _read_exported_table(
        sinks.write_scores(max_scores, new_work_dir(spark, "scores")), like=max_scores
    )


BEST_SCORES_SQL = sql.build_query(
    sql.VALID_SCORES,
    "SELECT candidate_id AS node, max(score) AS score FROM usable GROUP BY ALL",
)


def _read_exported_table(path: str, like: DataFrame) -> DataFrame:
    return read_lines(like.sparkSession, path).select(*_parse_numeric_columns(like))


def _parse_numeric_columns(like: DataFrame) -> list[Column]:
    numbers = extract_numbers("line")
    return [
        numbers[i].cast(field.dataType).alias(field.name)
        for i, field in enumerate(like.schema)
    ]
