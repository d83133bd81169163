"""Tests that evaluate the trained models on held-out data."""

from datetime import timedelta

import numpy as np
import pytest

from acquaint.learning import acceptance, blend, embeddings, factors
from acquaint.queries import learning, sql
from acquaint.sources.tables import SCHEMAS, read_table
from tests.cases import Outcome, parametrize_datasets
from tests.frames import (
    SOCIAL_ARCS,
    make_edges_df,
    frame,
    lists,
    parse_arcs,
    rows,
    make_users_df,
)
from tests.odd_tables import BASE_TIME

TWO_CLIQUES = parse_arcs("1-2 1-3 2-3 2-4 3-4 4-5 5-6 5-7 6-7 6-8 7-8 20-21")


def build_hit_count_sql(table: str, where: str = "true") -> str:
    return f"""SELECT count(*) FROM {table} r SEMI JOIN (FROM heldout_links WHERE {where}) h
        ON h.user_id = r.user_id AND h.friend_id = r.candidate_id"""


def assert_ranked_from(outcome: Outcome, *candidate_ctes: str) -> None:
    """Assert that the result holds each user's top five candidates from the ``scored`` CTE.

    Ranks are checked against the result's own scores, which must be finite.
    """
    assert not outcome.rows(
        *candidate_ctes, "FROM result ANTI JOIN scored USING (user_id, candidate_id)"
    )
    lengths_sql = "SELECT user_id, least(count(DISTINCT candidate_id), 5) FROM {} GROUP BY 1 ORDER BY 1"
    assert outcome.rows(lengths_sql.format("result")) == outcome.rows(
        *candidate_ctes, lengths_sql.format("scored")
    )
    assert not outcome.rows(
        """FROM result QUALIFY NOT isfinite(score) OR rank > 5
        OR rank <> row_number() OVER (PARTITION BY user_id ORDER BY score DESC, candidate_id)"""
    )


@parametrize_datasets(learning.learned_acceptance_model, "sf0.01", "odd", "empty")
def test_acceptance_model_scores_every_suggestion_after_cutoff(outcome):
    expected_sql = """SELECT suggestion_id, user_id, candidate_id FROM suggestions
        WHERE user_id IS NOT NULL AND candidate_id IS NOT NULL
            AND shown_at >= '2025-01-22 00:00:00Z' ORDER BY 1"""
    scored_sql = "SELECT * EXCLUDE probability FROM result WHERE probability BETWEEN 0 AND 1 ORDER BY 1"
    assert outcome.rows(scored_sql) == outcome.rows(expected_sql)
    assert outcome.table.num_rows == len(outcome.rows(expected_sql))


@parametrize_datasets(learning.learned_acceptance_model, "sf0.01")
def test_acceptance_model_meets_auc_and_brier_score_thresholds(outcome):
    labeled_sql = """SELECT probability, accepted::INT
    FROM result JOIN suggestions USING (suggestion_id)
        WHERE accepted IS NOT NULL"""
    probability, accepted = np.array(outcome.rows(labeled_sql)).T
    margins = probability[accepted == 1, None] - probability[accepted == 0]
    assert (np.sign(margins).mean() + 1) / 2 >= 0.7
    base_rate = outcome.value(
        "SELECT avg(accepted::INT) FROM suggestions WHERE shown_at < '2025-01-22 00:00:00Z'"
    )
    assert np.mean((probability - accepted) ** 2) < np.mean((base_rate - accepted) ** 2)


def test_saved_acceptance_model_reproduces_scores_without_test_labels(spark, tmp_path):
    train_time = BASE_TIME - timedelta(days=1)
    impressions = [
        (1, 4, train_time, True),
        (1, 6, train_time, False),
        (2, 5, train_time, True),
    ]
    impressions += [
        (4, 1, BASE_TIME, True),
        (6, 1, BASE_TIME, False),
        (9, 9, BASE_TIME, None),
    ]
    suggestions = frame(
        spark, SCHEMAS["suggestions"], [(i, *row) for i, row in enumerate(impressions)]
    )
    edges = make_edges_df(spark, SOCIAL_ARCS)
    predictions = rows(
        acceptance.learn_acceptance(suggestions, edges, str(tmp_path), BASE_TIME)
    )
    unlabeled = suggestions.where("suggestion_id > 2").drop("accepted")
    assert (
        rows(acceptance.score_suggestions(unlabeled, edges, str(tmp_path)))
        == predictions
    )
    assert rows(spark.read.parquet(f"{tmp_path}/quality"), "n_labelled", "auc") == [
        (2, 1.0)
    ]


def test_auc_gives_half_credit_for_ties(spark):
    scored = [
        (1, 0.5, True),
        (2, 0.5, False),
        (3, 0.0, False),
        (4, 1.0, True),
        (5, 0.3, None),
    ]
    predictions_df = frame(
        spark, "suggestion_id bigint, probability double, accepted boolean", scored
    )
    assert rows(acceptance.evaluate_predictions(predictions_df)) == [(4, 0.875, 0.125)]


@parametrize_datasets(learning.learned_score_blend, "sf0.01", "odd", "empty")
def test_blend_ranks_candidates_scored_by_any_model(outcome):
    test_split_sql = "(FROM heldout_links WHERE split_name = 'split2')"
    candidates_cte = (
        f"scored AS (FROM usable SEMI JOIN {test_split_sql} USING (user_id))"
    )
    assert_ranked_from(outcome, sql.VALID_SCORES, candidates_cte)


@parametrize_datasets(learning.learned_score_blend, "sf0.01")
def test_blend_matches_or_beats_best_single_model(outcome):
    split_filter = "split_name = 'split2'"
    hits_per_model = outcome.rows(
        sql.MODEL_LISTS, build_hit_count_sql("recs", split_filter) + " GROUP BY model"
    )
    assert (
        outcome.value(build_hit_count_sql("result", split_filter))
        >= max(hits_per_model)[0]
    )


def test_saved_blend_prefers_the_informative_model(spark, tmp_path):
    score_rows = [
        (user, candidate, model, float(scale * candidate))
        for user in (1, 2, 3)
        for candidate in (10, 11, 12)
        for model, scale in (("right", 1), ("wrong", -100))
    ]
    scores = frame(spark, SCHEMAS["candidate_scores"], score_rows)
    ground_truth = frame(spark, "user_id bigint, friend_id bigint", [(1, 12), (2, 12)])
    blend.Blend.learn(scores, ground_truth).save(str(tmp_path))
    recs = blend.Blend.load(spark, str(tmp_path)).recommend(
        scores, make_users_df(spark, [3])
    )
    assert [candidate for candidate, _ in lists(recs)[3]] == [12, 11, 10]


POPULARITY_BASELINE_SQL = (
    sql.CONFIRMED_FRIENDS,
    sql.DEGREES,
    sql.users_cte("heldout_links"),
    """scored AS (
        SELECT user_id, node AS candidate_id, degree AS score
        FROM (FROM users SEMI JOIN friends ON src = user_id) CROSS JOIN degrees
        ANTI JOIN friends ON src = user_id AND dst = node WHERE node <> user_id)""",
)


@parametrize_datasets(learning.factor_model_recommendations, "sf0.01", "odd")
def test_factor_model_fills_every_list_with_non_friends(outcome):
    assert_ranked_from(outcome, *POPULARITY_BASELINE_SQL)


@parametrize_datasets(learning.factor_model_recommendations, "sf0.01")
def test_factor_model_more_than_doubles_popularity_baseline_hits(outcome):
    baseline_hits = outcome.value(
        *POPULARITY_BASELINE_SQL, sql.top_k_cte(), build_hit_count_sql("recs")
    )
    assert outcome.value(build_hit_count_sql("result")) > 2 * baseline_hits


def test_factor_scores_are_inner_products(spark):
    loadings = [
        (1, 0, 2.0),
        (1, 9, 1.0),
        (2, 0, 9.0),
        (4, 0, 0.5),
        (8, 0, 0.25),
        (8, 9, 3.0),
    ]
    loadings_df = frame(
        spark, "user_id bigint, factor bigint, loading double", loadings
    )
    friends = make_edges_df(spark, TWO_CLIQUES)
    targets = make_users_df(spark, [1, 20, 99])
    assert lists(factors.recommend_by_factors(loadings_df, friends, targets, k=3)) == {
        1: [(8, 3.5), (4, 1.0), (5, 0.0)],
        20: [(1, 0.0), (2, 0.0), (3, 0.0)],
    }


def test_factor_top_k_is_exact_for_large_communities(either_strategy):
    spark = either_strategy
    rng = np.random.default_rng(0)
    loadings = rng.integers(1, 40, (1_000, 3)) * (
        rng.random((1_000, 3)) < [1, 0.7, 0.1]
    )
    entries = [
        (int(u), int(f), float(loadings[u, f])) for u, f in zip(*loadings.nonzero())
    ]
    loadings_df = frame(spark, "user_id bigint, factor bigint, loading double", entries)
    friends = make_edges_df(spark, [(user, user ^ 1) for user in range(1_000)])
    actual = lists(
        factors.recommend_by_factors(
            loadings_df, friends, make_users_df(spark, list(range(60)))
        )
    )
    for user, scores in enumerate(loadings[:60] @ loadings.T):
        non_friends = [
            c for c in np.argsort(-scores, kind="stable") if c not in (user, user ^ 1)
        ]
        assert actual[user] == [
            (candidate, scores[candidate]) for candidate in non_friends[:5]
        ]


@parametrize_datasets(learning.user_embeddings, "sf0.01", "odd")
def test_every_user_with_a_friend_gets_a_unit_vector(outcome):
    degrees = outcome.rows(
        sql.CONFIRMED_FRIENDS, sql.DEGREES, "FROM degrees ORDER BY 1"
    )
    assert outcome.rows("SELECT user_id, degree FROM result ORDER BY 1") == degrees
    vectors = np.array(outcome.table["embedding"].to_pylist())
    assert vectors.shape[1] == 32 and np.allclose(np.linalg.norm(vectors, axis=1), 1)


@parametrize_datasets(learning.user_embeddings, "sf0.01")
def test_heldout_friends_have_above_average_cosine_similarity(outcome):
    heldout_similarity = outcome.value(
        sql.CONFIRMED_FRIENDS,
        """SELECT avg(list_dot_product(x.embedding, y.embedding))
        FROM (SELECT user_id AS src, friend_id AS dst FROM heldout_links EXCEPT FROM friends)
        JOIN result x ON x.user_id = src JOIN result y ON y.user_id = dst WHERE src <> dst""",
    )
    vectors = np.array(outcome.table["embedding"].to_pylist())
    assert (
        heldout_similarity
        - (vectors @ vectors.T)[np.triu_indices(len(vectors), 1)].mean()
        >= 0.3
    )


def test_embedding_evaluation_reports_overall_and_heldout_mean_similarity(spark):
    vectors = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (4, [0.6, 0.8])]
    embeddings_df = frame(spark, "user_id bigint, embedding array<double>", vectors)
    ground_truth = frame(
        spark,
        "user_id bigint, friend_id bigint",
        [(1, 4), (1, 4), (1, 2), (1, 1), (1, 9)],
    )
    assert rows(
        embeddings.evaluate_embeddings(
            embeddings_df, make_edges_df(spark, SOCIAL_ARCS), ground_truth
        )
    ) == [
        ("all", 3, pytest.approx(1.4 / 3)),
        ("heldout", 1, pytest.approx(0.6)),
    ]


@parametrize_datasets(learning.supervised_walk_recommendations, "sf0.01", "odd")
def test_supervised_walk_ranks_candidates_reachable_by_pagerank(outcome):
    users_cte = sql.users_cte("(FROM heldout_links WHERE split_name = 'split2')")
    reachable_ctes = sql.ARCS, users_cte, sql.personalized_pagerank_ctes()
    assert outcome.table.num_rows == outcome.value(
        *reachable_ctes, sql.top_k_cte(), "SELECT count(*) FROM recs"
    )
    assert not outcome.rows(
        *reachable_ctes, "FROM result ANTI JOIN scored USING (user_id, candidate_id)"
    )


@parametrize_datasets(learning.supervised_walk_recommendations, "sf0.1")
def test_supervised_walk_beats_pagerank_baseline(outcome):
    """Use sf0.1: smaller datasets have under 100 test users, so any difference is just noise."""
    split_filter = "split_name = 'split2'"
    baseline_ctes = (
        sql.ARCS,
        sql.users_cte("heldout_links"),
        sql.personalized_pagerank_ctes(),
        sql.top_k_cte(sql.ROUNDED_SCORE_ORDER),
    )
    assert outcome.value(build_hit_count_sql("result", split_filter)) > outcome.value(
        *baseline_ctes, build_hit_count_sql("recs", split_filter)
    )
