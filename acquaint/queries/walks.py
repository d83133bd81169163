"""Random walk and PageRank queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acquaint.jobs import maintenance
from acquaint.plans.lineage import new_work_dir
from acquaint.queries import inputs, sql
from acquaint.walks import damped, everyone, recommenders, stationary, steps, tuning

_HELDOUT_USERS = sql.users_cte("heldout_links")


def _contributions_ctes(condition: str = "true") -> str:
    return f"""{sql.ARCS}, {sql.VALID_SCORES},
    ranks AS (
        FROM usable JOIN (SELECT src, count(*) AS degree
        FROM arcs GROUP BY ALL) ON src = candidate_id
        WHERE {condition}),
    sent AS (
        SELECT model, user_id, src, dst AS node, sum(score / degree) AS share
        FROM ranks JOIN arcs USING (src) GROUP BY ALL)"""


def seed_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense initial rank vector for a random walk from each target user."""
    targets = inputs.read_chosen_users(spark, data_dir)
    return steps.seed_ranks(inputs.edges(spark, data_dir), targets, dense=True)


SEED_RANKS_SQL = sql.build_query(
    sql.ARCS,
    sql.users_cte("target_users"),
    """SELECT DISTINCT user_id, src AS node, (src = user_id)::DOUBLE score
    FROM users CROSS JOIN arcs""",
)


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored candidate's rank contribution to each of its out-neighbours."""
    ranks = inputs.read_scores_as_ranks(spark, data_dir)
    return steps.rank_contributions(inputs.edges(spark, data_dir), ranks)


CONTRIBUTIONS_SQL = sql.build_query(
    _contributions_ctes(), "SELECT model, user_id, node, share FROM sent"
)


def sum_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the rank contributions of scored candidates by destination vertex."""
    return steps.sum_contributions(rank_contributions(spark, data_dir))


RECEIVED_SCORES_SQL = sql.build_query(
    _contributions_ctes(),
    "SELECT model, user_id, node, sum(share) AS score FROM sent GROUP BY ALL",
)


def damp_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply damping to each vertex's summed contributions from scored candidates."""
    return steps.damp_scores(sum_contributions(spark, data_dir))


DAMPED_SCORES_SQL = f"""
    SELECT model, user_id, node, 0.2 * score + if(user_id = 0, 0, 0.8) AS score
    FROM ({RECEIVED_SCORES_SQL})"""


def lazy_walk_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first step of a lazy random walk from each held-out user."""
    edges = inputs.edges(spark, data_dir)
    return steps.lazy_walk_step(
        edges, steps.seed_ranks(edges, inputs.read_heldout(spark, data_dir))
    )


FIRST_LAZY_STEP_SQL = sql.build_query(
    sql.ARCS,
    _HELDOUT_USERS,
    sql.LAZY_WALK,
    "SELECT user_id, node, mass score FROM walk WHERE step = 1",
)


def spread_scores_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate positive input scores by one lazy walk step to expand each user's candidates."""
    ranks = inputs.read_scores_as_ranks(spark, data_dir).where("score > 0")
    return steps.lazy_walk_step(inputs.edges(spark, data_dir), ranks)


PROPAGATED_SCORES_SQL = sql.build_query(
    _contributions_ctes("score > 0"),
    """SELECT model, user_id, node, sum(part) AS score FROM (
        SELECT model, user_id, node, 0.8 * share AS part FROM sent
        UNION ALL SELECT model, user_id, src, 0.2 * score FROM ranks) GROUP BY ALL""",
)


def recommend_lazy_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out user's top five vertices by lazy random walk probability."""
    targets = inputs.read_heldout(spark, data_dir)
    return recommenders.recommend_lazy_walk(inputs.edges(spark, data_dir), targets)


LAZY_WALK_SQL = sql.build_query(
    sql.ARCS,
    _HELDOUT_USERS,
    sql.LAZY_WALK,
    sql.top_k_cte(sql.ROUNDED_SCORE_ORDER),
    sql.RECOMMENDATIONS,
)


def pruned_lazy_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lazy walk recommendations, pruned to bound per-user cost, with the dropped mass."""
    edges = inputs.edges(spark, data_dir)
    targets = inputs.read_heldout(spark, data_dir)
    return recommenders.recommend_lazy_walk(edges, targets, threshold=1e-5)


_TRANSITION_PROBS = """shares AS (
    SELECT src, dst, count(*) / sum(count(*)) OVER (PARTITION BY src) AS share
    FROM arcs GROUP BY src, dst)"""
PRUNED_LAZY_WALK_SQL = sql.build_query(
    sql.ARCS,
    sql.NODES,
    _HELDOUT_USERS,
    _TRANSITION_PROBS,
    """moves AS (
        SELECT src, dst, 0.8 * share AS share FROM shares
        UNION ALL SELECT DISTINCT src, src, 0.2 FROM shares)""",
    """walk(step, user_id, node, mass) AS (
        SELECT 0, user_id, user_id, 1::DOUBLE FROM users
        UNION ALL
        SELECT step + 1, user_id, if(mass * share >= 1e-5 * (1 - 1e-9), dst, NULL),
            sum(mass * share)
        FROM walk JOIN moves ON node = src WHERE step < 15 GROUP BY ALL)""",
    """dropped AS (
        SELECT user_id, coalesce(sum(mass) FILTER (node IS NULL), 0) AS dropped_mass
        FROM walk GROUP BY ALL)""",
    """scored AS (
        SELECT user_id, node AS candidate_id, coalesce(mass, 0) AS score
        FROM users CROSS JOIN nodes LEFT JOIN (FROM walk WHERE step = 15) USING (user_id, node))""",
    sql.top_k_cte(sql.ROUNDED_SCORE_ORDER, k=6),
    """SELECT user_id, rank, candidate_id, score, dropped_mass,
        score - coalesce(runner_up, 0) > dropped_mass + 1e-10 AS is_certain
    FROM recs JOIN dropped USING (user_id)
    LEFT JOIN (SELECT user_id, score AS runner_up FROM recs WHERE rank = 6) USING (user_id)
    WHERE rank <= 5""",
)


def recommend_ppr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out user's top five candidates by personalised PageRank."""
    return recommenders.recommend_ppr(
        inputs.edges(spark, data_dir), inputs.read_heldout(spark, data_dir)
    )


PERSONALIZED_PAGERANK_SQL = sql.build_query(
    sql.ARCS,
    _HELDOUT_USERS,
    sql.personalized_pagerank_ctes(),
    sql.top_k_cte(sql.ROUNDED_SCORE_ORDER),
    sql.RECOMMENDATIONS,
)


def weighted_personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target user's top five candidates by edge-weighted personalised PageRank."""
    return recommenders.recommend_ppr(
        inputs.edges(spark, data_dir),
        inputs.read_chosen_users(spark, data_dir),
        weight=F.expr("coalesce(weight, 1)"),
    )


_WEIGHTED_ARCS = """(
    SELECT src, dst, coalesce(weight, 1) AS w FROM edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND w > 0 AND isfinite(w))"""
WEIGHTED_PAGERANK_SQL = sql.build_query(
    sql.ARCS,
    sql.users_cte("target_users"),
    sql.personalized_pagerank_ctes(weighted=_WEIGHTED_ARCS),
    sql.top_k_cte(sql.ROUNDED_SCORE_ORDER),
    sql.RECOMMENDATIONS,
)


def rank_damped_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target user's full ranking by damped score propagation."""
    targets = inputs.read_chosen_users(spark, data_dir)
    return damped.rank_damped_walk(inputs.edges(spark, data_dir), targets)


DAMPED_RANKINGS_SQL = sql.build_query(
    sql.ARCS, sql.users_cte("target_users"), sql.DAMPED_WALK, "FROM ranked"
)


def recommend_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out user's top five candidates by fusing path count and PageRank ranks."""
    targets = inputs.read_heldout(spark, data_dir)
    return recommenders.recommend_hybrid(inputs.edges(spark, data_dir), targets)


_FULL_RANKING = f"""
    SELECT user_id, candidate_id,
        row_number() OVER (PARTITION BY user_id ORDER BY {sql.ROUNDED_SCORE_ORDER}, candidate_id) AS place
    FROM scored SEMI JOIN users USING (user_id) WHERE user_id <> candidate_id"""
FUSED_RANKS_SQL = sql.build_query(
    sql.ARCS,
    _HELDOUT_USERS,
    f"by_paths AS ({sql.build_query(sql.TWO_HOP_PATHS, _FULL_RANKING)})",
    f"by_walk AS ({sql.build_query(sql.personalized_pagerank_ctes(), _FULL_RANKING)})",
    """scored AS (
        SELECT user_id, candidate_id, p.place AS path_rank, w.place AS walk_rank,
            coalesce(1 / (60 + p.place), 0) + coalesce(1 / (60 + w.place), 0) AS score
        FROM by_paths p FULL JOIN by_walk w USING (user_id, candidate_id))""",
    sql.top_k_cte("round(score, 12) DESC"),
    "SELECT user_id, rank, candidate_id, score, path_rank, walk_rank FROM recs",
)


def pagerank_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out PageRank hits for three restart probabilities and three iteration counts."""
    return tuning.tune_ppr(
        inputs.edges(spark, data_dir), inputs.read_heldout(spark, data_dir)
    )


PARAMETER_SWEEP_SQL = sql.build_query(
    sql.ARCS,
    _HELDOUT_USERS,
    sql.personalized_pagerank_ctes(restart_pcts="[10, 20, 50]", steps="[2, 5, 15]"),
    sql.top_k_cte(sql.ROUNDED_SCORE_ORDER, by="restart_pct, step, user_id"),
    sql.GROUND_TRUTH,
    sql.TARGETS,
    sql.LABELED_RECS,
    """SELECT split_name, restart_pct, step AS rounds, count(rank) AS pred_total,
        count(*) FILTER (is_hit) AS hits,
        1 = row_number() OVER (PARTITION BY split_name ORDER BY hits DESC, step,
            restart_pct) is_best
    FROM (SELECT DISTINCT split_name FROM truth)
    CROSS JOIN (SELECT unnest([10, 20, 50]) restart_pct) CROSS JOIN (SELECT unnest([2, 5, 15]) step)
    LEFT JOIN marked USING (split_name, restart_pct, step)
    GROUP BY split_name, restart_pct, step""",
)


def pagerank_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report personalised PageRank's dropped mass and held-out hits at three pruning thresholds."""
    return tuning.compare_thresholds(
        inputs.edges(spark, data_dir), inputs.read_heldout(spark, data_dir)
    )


THRESHOLD_REPORT_SQL = sql.build_query(
    sql.ARCS,
    _HELDOUT_USERS,
    _TRANSITION_PROBS,
    """walk(step, threshold, user_id, node, mass) AS (
        SELECT 0, unnest([1e-3, 1e-4, 1e-5]), user_id, user_id, 1::DOUBLE FROM users
        UNION ALL
        SELECT step + 1, threshold, user_id, node, sum(part) FROM (
            SELECT step, threshold, user_id, coalesce(dst, user_id) AS node,
                0.8 * mass * coalesce(share, 1) AS part
            FROM walk LEFT JOIN shares ON walk.node = src WHERE part >= threshold * (1 - 1e-9)
            UNION ALL
            SELECT DISTINCT step, threshold, user_id, user_id, 0.2 FROM walk)
        WHERE step < 15 GROUP BY ALL)""",
    "final AS MATERIALIZED (FROM walk WHERE step = 15)",
    """scored AS (
        SELECT threshold, user_id, node AS candidate_id, mass AS score
        FROM final ANTI JOIN arcs ON src = user_id AND dst = node WHERE node <> user_id)""",
    sql.top_k_cte(sql.ROUNDED_SCORE_ORDER, by="threshold, user_id", k=6),
    sql.GROUND_TRUTH,
    sql.TARGETS,
    sql.LABELED_RECS,
    """judged AS (
        SELECT *, coalesce(rank, 1) = 1 AS is_first, score - coalesce(max(score) FILTER (rank = 6)
            OVER (PARTITION BY threshold, user_id), 0) > dropped + 1e-10 AS is_certain
        FROM targets
        JOIN (SELECT threshold, user_id, greatest(1 - sum(mass), 0) AS dropped
            FROM final GROUP BY ALL) USING (user_id)
        LEFT JOIN marked USING (split_name, threshold, user_id))""",
    """SELECT split_name, threshold, count(*) FILTER (is_first) AS n_users,
        avg(dropped) FILTER (is_first) AS mean_dropped, max(dropped) AS most_dropped,
        count(rank) AS pred_total, count(*) FILTER (is_certain) AS certain,
        count(*) FILTER (is_hit) AS hits
    FROM judged WHERE rank IS DISTINCT FROM 6 GROUP BY ALL""",
)


def global_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every user's global (non-personalised) PageRank."""
    return stationary.global_pagerank(inputs.edges(spark, data_dir))


GLOBAL_PAGERANK_SQL = sql.build_query(
    sql.ARCS,
    sql.NODES,
    "sized AS (SELECT node, count(*) OVER () AS n FROM nodes)",
    "moves AS (SELECT *, count(*) OVER (PARTITION BY src) AS degree FROM arcs)",
    """walk(step, node, score) AS (
        SELECT 0, node, 1 / n FROM sized
        UNION ALL
        SELECT step + 1, node, sum(part) FROM (
            SELECT step, dst AS node, 0.8 * score / degree AS part
            FROM walk JOIN moves ON node = src
            UNION ALL
            SELECT step, node, shared / n FROM sized CROSS JOIN (
                SELECT step, sum(if(node IN (SELECT src FROM arcs), 0.2, 1) * score) AS shared
                FROM walk GROUP BY step))
        WHERE step < 15 GROUP BY ALL)""",
    "SELECT node AS user_id, score FROM walk WHERE step = 15",
)


def converged_personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target user's full personalised PageRank to within a total error of 0.0001."""
    return maintenance.converge_pagerank(
        inputs.edges(spark, data_dir),
        inputs.read_chosen_users(spark, data_dir),
        new_work_dir(spark, "converged"),
    )


def approx_pagerank_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user's top five by personalised PageRank, with scores accurate to about 0.01."""
    return everyone.approximate_ppr(inputs.edges(spark, data_dir))
