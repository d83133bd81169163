"""Queries that run the end-to-end jobs with default settings, each in its own output directory."""

from pyspark.sql import DataFrame, SparkSession

from acquaint.jobs import launcher, table_jobs, text_jobs
from acquaint.plans.lineage import new_work_dir
from acquaint.queries import inputs, sql
from acquaint.sources.tables import read_table

# Default target user IDs for the two single-user jobs.
TWO_HOP_TARGET = 1183
DAMPED_WALK_TARGET = 3640

_LIST_METRICS_SQL_PARTS = (
    sql.TARGETS,
    sql.LABELED_RECS,
    """lists AS (
        SELECT split_name, user_id, n_test, count(*) FILTER (is_hit) AS found,
            coalesce(list(candidate_id ORDER BY rank) FILTER (rank > 0), []) AS recommended
        FROM targets LEFT JOIN marked USING (split_name, user_id) GROUP BY ALL)""",
    """totals AS (
        SELECT split_name, sum(n_test) test_total, sum(len(recommended)) pred_total, sum(found) hits
        FROM lists GROUP BY ALL)""",
    f"""SELECT split_name, user_id, recommended, n_test, found AS hits, precision_pct, recall_pct
    FROM lists JOIN (SELECT split_name, {sql.METRIC_PERCENTAGES} FROM totals) USING (split_name)""",
)
_LABELED_RECS_SQL_PARTS = (
    sql.GROUND_TRUTH,
    sql.TARGETS,
    sql.LABELED_RECS,
    "SELECT split_name, user_id, rank, candidate_id, score, is_hit FROM marked",
)


def connector_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each held-out user's unreciprocated in-neighbors from text input and evaluate."""
    return text_jobs.run_connectors(
        spark,
        training=inputs.export_text_files(spark, data_dir, "edge_lines"),
        heldout=inputs.export_text_files(spark, data_dir, "heldout_lines"),
        output=new_work_dir(spark, "connectors"),
    )


CONNECTOR_LISTS_SQL = sql.build_query(
    sql.STRING_ARCS,
    sql.TEXT_GROUND_TRUTH,
    sql.CONNECTORS,
    sql.top_k_cte(),
    *_LIST_METRICS_SQL_PARTS,
)


def lazy_walk_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and evaluate lazy random walk recommendations per held-out user from text input."""
    return text_jobs.run_lazy_walk(
        spark,
        training=inputs.export_text_files(spark, data_dir, "edge_lines"),
        heldout=inputs.export_text_files(spark, data_dir, "heldout_lines"),
        output=new_work_dir(spark, "lazy-walk"),
    )


LAZY_WALK_LISTS_SQL = sql.build_query(
    sql.STRING_ARCS,
    sql.TEXT_GROUND_TRUTH,
    sql.users_cte("truth"),
    sql.LAZY_WALK,
    sql.top_k_cte(sql.ROUNDED_SCORE_ORDER),
    *_LIST_METRICS_SQL_PARTS,
)


def two_hop_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank one user's friends of friends by two-hop path count, reading edges from text files."""
    training_dir = inputs.export_text_files(spark, data_dir, "edge_lines")
    output_dir = new_work_dir(spark, "two-hop")
    return text_jobs.run_two_hop_count(spark, training_dir, output_dir, TWO_HOP_TARGET)


TWO_HOP_RANKING_SQL = sql.build_query(
    sql.INTEGER_ARCS,
    sql.TWO_HOP_PATHS,
    f"""SELECT candidate_id, score, row_number() OVER (ORDER BY score DESC, candidate_id) AS rank,
        rank <= 5 AS recommended, '(' || score || ', ' || candidate_id || ')' AS line
    FROM scored WHERE user_id = {TWO_HOP_TARGET}""",
)


def damped_walk_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all nodes for one user by damped propagation, reading edges from text files."""
    training_dir = inputs.export_text_files(spark, data_dir, "edge_lines")
    output_dir = new_work_dir(spark, "damped-walk")
    return text_jobs.run_damped_walk(
        spark, training_dir, output_dir, DAMPED_WALK_TARGET
    )


DAMPED_RANKING_SQL = sql.build_query(
    sql.INTEGER_ARCS,
    f"users AS (SELECT {DAMPED_WALK_TARGET}::BIGINT AS user_id)",
    sql.DAMPED_WALK,
    "SELECT node, score, rank FROM ranked",
)


def common_friends_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and evaluate each held-out user's top five non-friends by mutual friend count."""
    return table_jobs.run_common_friends(
        inputs.edges(spark, data_dir),
        inputs.read_heldout(spark, data_dir),
        new_work_dir(spark, "common"),
    )


COMMON_FRIEND_HITS_SQL = sql.build_query(
    sql.FRIENDS, sql.MUTUAL_FRIENDS, sql.top_k_cte(), *_LABELED_RECS_SQL_PARTS
)


def personalized_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and evaluate each held-out user's top five candidates by personalized PageRank."""
    return table_jobs.run_personalized_pagerank(
        inputs.edges(spark, data_dir),
        inputs.read_heldout(spark, data_dir),
        new_work_dir(spark, "pagerank"),
    )


PAGERANK_HITS_SQL = sql.build_query(
    sql.ARCS,
    sql.users_cte("heldout_links"),
    sql.personalized_pagerank_ctes(),
    sql.top_k_cte(sql.ROUNDED_SCORE_ORDER),
    *_LABELED_RECS_SQL_PARTS,
)


def configured_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute the runs configured in ``run_settings`` and return the outcome of each."""
    outcomes = launcher.run_configured(
        read_table(spark, data_dir, "run_settings"),
        inputs.edges(spark, data_dir),
        inputs.read_heldout(spark, data_dir),
        new_work_dir(spark, "runs"),
    )
    return outcomes.drop("reason")


RUN_OUTCOMES_SQL = sql.build_query(
    sql.ARCS,
    sql.NODES,
    sql.GROUND_TRUTH,
    sql.TARGETS,
    sql.CONNECTORS,
    "runs AS (SELECT *, if(program = 'PPR', 'ppr', 'cf') AS algo FROM run_settings)",
    """served AS (
        FROM runs JOIN targets USING (split_name)
        WHERE k > 0 AND (algo = 'cf' OR iterations > 0 AND alpha BETWEEN 0 AND 1))""",
    """moves AS (
        SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM arcs
        UNION ALL SELECT DISTINCT src, src, NULL FROM arcs)""",
    """walk(remaining, run_id, alpha, user_id, node, mass) AS (
        SELECT iterations, run_id, alpha, user_id, user_id, 1::DOUBLE FROM served WHERE algo = 'ppr'
        UNION ALL
        SELECT remaining - 1, run_id, alpha, user_id, dst,
            sum(mass * coalesce((1 - alpha) * share, alpha))
        FROM walk JOIN moves ON node = src WHERE remaining > 0 GROUP BY ALL)""",
    """candidates AS (
        SELECT served.*, candidate_id, score::DOUBLE AS score
        FROM served JOIN scored USING (user_id) WHERE algo = 'cf'
        UNION ALL
        SELECT served.*, node, round(coalesce(mass, 0), 10) FROM served CROSS JOIN nodes
        LEFT JOIN (FROM walk WHERE remaining = 0) USING (run_id, user_id, node)
        WHERE algo = 'ppr')""",
    """recs AS (
        SELECT run_id, split_name, user_id, candidate_id AS friend_id FROM candidates
        QUALIFY k >= row_number() OVER (
            PARTITION BY run_id, user_id ORDER BY score DESC, candidate_id))""",
    """totals AS (
        SELECT run_id, sum(n_test)::BIGINT AS test_total,
            (SELECT count(*) FROM recs WHERE run_id = served.run_id) AS pred_total,
            (SELECT count(*) FROM recs SEMI JOIN truth USING (split_name, user_id, friend_id)
                WHERE run_id = served.run_id) AS hits
        FROM served GROUP BY run_id)""",
    """SELECT run_id, algo, if(hits IS NULL, 'rejected', 'done') status, test_total, pred_total,
        hits
    FROM runs LEFT JOIN totals USING (run_id)""",
)


def evaluation_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute connector and lazy-walk precision and recall on every split at k = 1, 2 and 5."""
    return table_jobs.run_evaluation_grid(
        inputs.edges(spark, data_dir),
        inputs.read_heldout(spark, data_dir),
        new_work_dir(spark, "grid"),
    )


EXPERIMENT_GRID_SQL = sql.build_query(
    sql.ARCS,
    sql.users_cte("heldout_links"),
    f"""recs AS (
        SELECT 'cf' AS algo, user_id, candidate_id, rank
        FROM ({sql.build_query(sql.CONNECTORS, sql.top_k_cte(), "FROM recs")})
        UNION ALL
        SELECT 'ppr', user_id, candidate_id, rank
        FROM ({sql.build_query(sql.LAZY_WALK, sql.top_k_cte(sql.ROUNDED_SCORE_ORDER), "FROM recs")}))""",
    *sql.evaluation_grid_parts("algo", "SELECT unnest(['cf', 'ppr'])"),
)


def score_saved_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recounted precision and recall of every saved result file."""
    return text_jobs.score_saved_lists(
        spark,
        results=inputs.export_text_files(spark, data_dir, "saved_list_lines"),
        heldout=inputs.export_text_files(spark, data_dir, "heldout_lines"),
        output=new_work_dir(spark, "saved-lists"),
    )


SAVED_LIST_METRICS_SQL = sql.build_query(
    sql.SAVED_LISTS,
    sql.TEXT_GROUND_TRUTH,
    """picks AS (
        SELECT DISTINCT file_name, split_name, t[1] AS user_id, unnest(t[2:]) friend_id
        FROM saved)""",
    """totals AS (
        SELECT *, (SELECT count(friend_id) FROM truth WHERE split_name = f.split_name) test_total,
            (SELECT count(*) FROM picks WHERE file_name = f.file_name) AS pred_total,
            (SELECT count(*) FROM picks SEMI JOIN truth USING (split_name, user_id, friend_id)
                WHERE file_name = f.file_name) AS hits
        FROM (SELECT DISTINCT file_name, split_name, algo, k FROM saved) f)""",
    f"SELECT *, {sql.METRIC_PERCENTAGES} FROM totals",
)
