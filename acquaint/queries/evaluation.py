"""Queries for evaluating recommendation quality and auditing the held-out data."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acquaint.operators import (
    audits,
    evaluation,
    model_quality,
    ranking,
    recommenders,
    studies,
)
from acquaint.plans.concurrency import run_concurrently
from acquaint.plans.joins import union_all
from acquaint.plans.lineage import checkpoint
from acquaint.queries import inputs, sql

BACKTEST_CUTOFFS = (date(2024, 4, 1), date(2024, 7, 1), date(2024, 10, 1))

PATH_RECOMMENDERS = {
    "connectors": recommenders.recommend_connectors,
    "friends_of_friends": recommenders.recommend_friends_of_friends,
    "common_friends": recommenders.recommend_common_friends,
}

_MARKED_LISTS_CTES = (sql.MODEL_LISTS, sql.GROUND_TRUTH, sql.TARGETS, sql.LABELED_RECS)


def truth_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each target user's held-out friends into a ground-truth set."""
    return evaluation.truth_sets(inputs.read_heldout(spark, data_dir))


TRUTH_SETS_SQL = sql.build_query(
    sql.GROUND_TRUTH,
    """SELECT split_name, user_id, list_sort(list_distinct(list(friend_id))) AS friends,
        count(friend_id) AS n_tokens
    FROM truth GROUP BY ALL""",
)


def mark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top-k recommendations for the target users, flagging held-out friends."""
    recs = ranking.top_k_per_model(inputs.scores(spark, data_dir))
    return evaluation.mark_hits(recs, inputs.read_heldout(spark, data_dir))


MARKED_LISTS_SQL = sql.build_query(*_MARKED_LISTS_CTES, "FROM marked")


def eval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out links, friends-of-friends recommendations and hits per split."""
    heldout = inputs.read_heldout(spark, data_dir)
    recs = recommenders.recommend_friends_of_friends(
        inputs.edges(spark, data_dir), heldout
    )
    return evaluation.eval_counts(recs, heldout)


SPLIT_COUNTS_SQL = sql.build_query(
    sql.ARCS, sql.TWO_HOP_PATHS, sql.top_k_cte(), sql.SPLIT_TOTALS, "FROM totals"
)


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, the precision and recall of friends of friends."""
    return evaluation.precision_recall(eval_counts(spark, data_dir))


PRECISION_RECALL_SQL = f"SELECT *, {sql.METRIC_PERCENTAGES} FROM ({SPLIT_COUNTS_SQL})"


def evaluate_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, the precision and recall of common friends."""
    return evaluation.evaluate_recommender(
        recommenders.recommend_common_friends,
        inputs.edges(spark, data_dir),
        inputs.read_heldout(spark, data_dir),
    )


COMMON_FRIEND_METRICS_SQL = sql.build_query(
    sql.FRIENDS,
    sql.MUTUAL_FRIENDS,
    sql.top_k_cte(),
    sql.SPLIT_TOTALS,
    f"SELECT *, {sql.METRIC_PERCENTAGES} FROM totals",
)


def evaluate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three path-counting recommenders on every split at k = 1, 2 and 5."""
    edges = inputs.edges(spark, data_dir)
    heldout = inputs.read_heldout(spark, data_dir)

    def build_recs(algo: str) -> DataFrame:
        return PATH_RECOMMENDERS[algo](edges, heldout).withColumn("algo", F.lit(algo))

    recs = union_all(
        run_concurrently(
            spark, [partial(build_recs, algo) for algo in PATH_RECOMMENDERS]
        )
    )
    algos = spark.tvf.explode(F.lit(list(PATH_RECOMMENDERS))).toDF("algo")
    return evaluation.evaluate_grid(recs, heldout, algos)


_RANKS_SQL = "SELECT user_id, candidate_id, rank FROM recs"
RECOMMENDER_GRID_SQL = sql.build_query(
    sql.ARCS,
    sql.FRIENDS,
    f"listers AS ({sql.build_query(sql.CONNECTORS, sql.top_k_cte(), _RANKS_SQL)})",
    f"paths AS ({sql.build_query(sql.TWO_HOP_PATHS, sql.top_k_cte(), _RANKS_SQL)})",
    f"mutual AS ({sql.build_query(sql.MUTUAL_FRIENDS, sql.top_k_cte(), _RANKS_SQL)})",
    """recs AS (
        SELECT 'connectors' AS algo, * FROM listers
        UNION ALL SELECT 'friends_of_friends', * FROM paths
        UNION ALL SELECT 'common_friends', * FROM mutual)""",
    *sql.evaluation_grid_parts("algo", f"SELECT unnest({list(PATH_RECOMMENDERS)})"),
)


def evaluate_scored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's precision and recall on every split at k of 1, 2 and 5."""
    recs = checkpoint(ranking.top_k_per_model(inputs.scores(spark, data_dir)))
    models = recs.select("model").distinct()
    return evaluation.evaluate_grid(recs, inputs.read_heldout(spark, data_dir), models)


MODEL_GRID_SQL = sql.build_query(
    sql.MODEL_LISTS,
    *sql.evaluation_grid_parts("model", "SELECT DISTINCT model FROM usable"),
)


def ranking_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate, MRR, MAP and NDCG per split and model."""
    heldout = inputs.read_heldout(spark, data_dir)
    return model_quality.ranking_quality(inputs.scores(spark, data_dir), heldout)


RANKING_QUALITY_SQL = sql.build_query(
    *_MARKED_LISTS_CTES,
    """wanted AS (
        SELECT split_name, user_id, least(count(DISTINCT friend_id), 5) AS n
        FROM truth GROUP BY ALL HAVING n > 0)""",
    """hits AS (
        SELECT *, count(*) OVER (PARTITION BY split_name, model, user_id ORDER BY rank) AS so_far
        FROM marked WHERE is_hit)""",
    """per_user AS (
        SELECT split_name, model, least(count(rank), 1) AS hit, coalesce(1 / min(rank), 0) AS rr,
            coalesce(sum(so_far / rank), 0) / n AS ap,
            coalesce(sum(1 / log2(rank + 1)), 0)
                / list_sum([1 / log2(r + 2) FOR r IN range(n)]) AS gain
        FROM wanted CROSS JOIN (SELECT DISTINCT model FROM usable)
        LEFT JOIN hits USING (split_name, model, user_id)
        GROUP BY split_name, model, user_id, n)""",
    """SELECT split_name, model, count(*) AS n_users, avg(hit) AS hit_rate, avg(rr) AS mrr,
        avg(ap) AS mean_ap, avg(gain) AS ndcg
    FROM per_user GROUP BY ALL""",
)


def compare_models_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per-user wins, draws and overlapping recommendations for each pair of models."""
    heldout = inputs.read_heldout(spark, data_dir)
    return model_quality.head_to_head(inputs.scores(spark, data_dir), heldout)


HEAD_TO_HEAD_SQL = sql.build_query(
    *_MARKED_LISTS_CTES,
    """lists AS (
        SELECT split_name, user_id, model, list_distinct(list(candidate_id)) AS picks,
            list_distinct(list(if(is_hit, candidate_id, NULL))) AS hits
        FROM targets CROSS JOIN (SELECT DISTINCT model FROM usable)
        LEFT JOIN marked USING (split_name, user_id, model) GROUP BY ALL)""",
    """SELECT split_name, a.model AS model_a, b.model AS model_b,
        count(*) FILTER (len(a.hits) > len(b.hits)) AS wins_a,
        count(*) FILTER (len(a.hits) < len(b.hits)) AS wins_b,
        count(*) FILTER (len(a.hits) = len(b.hits)) AS draws,
        sum(len(list_intersect(a.picks, b.picks)))::BIGINT AS shared_picks,
        sum(len(list_intersect(a.hits, b.hits)))::BIGINT AS shared_hits
    FROM lists a JOIN lists b USING (split_name, user_id) WHERE a.model < b.model GROUP BY ALL""",
)


def recall_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's recall with a 95% bootstrap confidence interval."""
    heldout = inputs.read_heldout(spark, data_dir)
    return model_quality.recall_intervals(inputs.scores(spark, data_dir), heldout)


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's candidate coverage, list diversity and exposure concentration."""
    return model_quality.exposure_metrics(inputs.scores(spark, data_dir))


EXPOSURE_SQL = sql.build_query(
    sql.MODEL_LISTS,
    """shown AS (
        SELECT model, candidate_id, count(rank) AS n
        FROM usable LEFT JOIN recs USING (model, user_id, candidate_id) GROUP BY ALL)""",
    """variety AS (
        SELECT model, count(*) AS n_users, count(DISTINCT picks) AS n_distinct_lists
        FROM (SELECT model, user_id, list(candidate_id ORDER BY rank) picks FROM recs GROUP BY ALL)
        GROUP BY ALL)""",
    """gaps AS (
        SELECT model, sum(abs(x.n - y.n)) AS gap
        FROM shown x JOIN shown y USING (model) GROUP BY 1)""",
    """SELECT model, n_users, n_distinct_lists, count(*) AS n_candidates,
        count(*) FILTER (n > 0) AS n_shown,
        first(candidate_id ORDER BY n DESC, candidate_id) AS top_candidate_id,
        max(n) AS top_exposure, max(gap) / (2 * count(*) * sum(n)) AS gini
    FROM shown JOIN variety USING (model) JOIN gaps USING (model) GROUP BY ALL""",
)


def accuracy_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute common-friends precision and recall, bucketed by the target user's degree."""
    return studies.accuracy_by_degree(
        inputs.edges(spark, data_dir), inputs.read_heldout(spark, data_dir)
    )


ACCURACY_BY_DEGREE_SQL = sql.build_query(
    sql.CONFIRMED_FRIENDS,
    sql.DEGREES,
    sql.MUTUAL_FRIENDS,
    sql.top_k_cte(),
    sql.GROUND_TRUTH,
    sql.TARGETS,
    sql.LABELED_RECS,
    """per_user AS (
        SELECT split_name, user_id, n_test, count(rank) AS picks, count(*) FILTER (is_hit) AS found
        FROM targets LEFT JOIN marked USING (split_name, user_id) GROUP BY ALL)""",
    f"""SELECT split_name, coalesce(2 ** floor(log2(degree)), 0)::BIGINT AS degree_band,
        count(*) AS n_users, sum(n_test)::BIGINT AS test_total, sum(picks)::BIGINT AS pred_total,
        sum(found)::BIGINT AS hits, {sql.METRIC_PERCENTAGES}
    FROM per_user LEFT JOIN degrees ON node = user_id GROUP BY 1, 2""",
)


def temporal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest common friends at three cutoffs against the next three months' new friendships."""
    return studies.temporal_backtest(inputs.edges(spark, data_dir), BACKTEST_CUTOFFS)


BACKTEST_SQL = sql.build_query(
    f"cutoffs AS (SELECT unnest({[str(day) for day in BACKTEST_CUTOFFS]})::DATE AS cutoff)",
    """listed AS (
        SELECT src, dst, make_timestamp(epoch_us(min(added_at))) AS since
        FROM edges WHERE src <> dst AND added_at IS NOT NULL GROUP BY ALL)""",
    """dated AS (
        SELECT cutoff, x.src, x.dst, greatest(x.since, y.since) AS since
        FROM listed x JOIN listed y ON x.src = y.dst AND x.dst = y.src CROSS JOIN cutoffs)""",
    "known AS (FROM dated WHERE since < cutoff)",
    "made AS (FROM dated WHERE since >= cutoff AND since < cutoff + INTERVAL 3 MONTH)",
    """scored AS (
        SELECT x.cutoff, x.src AS user_id, y.dst AS candidate_id, count(*) AS score
        FROM (FROM known SEMI JOIN made USING (cutoff, src)) x
        JOIN known y ON x.cutoff = y.cutoff AND x.dst = y.src AND x.src <> y.dst
        ANTI JOIN known z ON z.cutoff = x.cutoff AND z.src = x.src AND z.dst = y.dst
        GROUP BY ALL)""",
    sql.top_k_cte(by="cutoff, user_id"),
    """totals AS (
        SELECT cutoff, (SELECT count(DISTINCT src) FROM made WHERE cutoff = c.cutoff) AS n_users,
            (SELECT count(*) FROM made WHERE cutoff = c.cutoff) AS test_total,
            (SELECT count(*) FROM recs WHERE cutoff = c.cutoff) AS pred_total,
            (SELECT count(*) FROM recs JOIN made USING (cutoff)
                WHERE cutoff = c.cutoff AND src = user_id AND dst = candidate_id) AS hits
        FROM cutoffs c)""",
    f"SELECT *, {sql.METRIC_PERCENTAGES} FROM totals",
)


def closure_rate_by_mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate at which unlinked pairs later link, by mutual friend count."""
    return studies.closure_rates(
        inputs.edges(spark, data_dir), inputs.link_events(spark, data_dir)
    )


CLOSURE_RATES_SQL = sql.build_query(
    sql.CONFIRMED_FRIENDS,
    sql.MUTUAL_FRIENDS,
    """added AS (
        SELECT DISTINCT least(src, dst) AS user_id, greatest(src, dst) AS candidate_id, 1 AS linked
        FROM link_events WHERE kind = 'add' AND event_time IS NOT NULL)""",
    """SELECT score AS n_mutual, count(*) AS n_pairs, count(linked) AS n_linked,
        n_linked / n_pairs AS link_rate
    FROM scored LEFT JOIN added USING (user_id, candidate_id)
    ANTI JOIN edges ON least(src, dst) = user_id AND greatest(src, dst) = candidate_id
    WHERE user_id < candidate_id GROUP BY score""",
)


def audit_holdout_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag held-out links that leak into the training graph or reference users missing from it."""
    return audits.audit_holdout(
        inputs.read_heldout(spark, data_dir), inputs.edges(spark, data_dir)
    )


HOLDOUT_LEAKS_SQL = sql.build_query(
    sql.ARCS,
    sql.NODES,
    """held AS (
        SELECT split_name, user_id, friend_id, count(*) AS copies FROM heldout_links
        WHERE user_id IS NOT NULL AND friend_id IS NOT NULL GROUP BY ALL)""",
    """SELECT *, EXISTS (FROM arcs WHERE src = user_id AND dst = friend_id) AS forward_leak,
        EXISTS (FROM arcs WHERE dst = user_id AND src = friend_id) AS reverse_leak,
        user_id NOT IN (FROM nodes) OR friend_id NOT IN (FROM nodes) AS unknown_end,
        EXISTS (
            FROM held o WHERE o.split_name <> h.split_name
                AND list_sort([o.user_id, o.friend_id]) = list_sort([h.user_id, h.friend_id])
        ) AS in_other_split
    FROM held h""",
)
