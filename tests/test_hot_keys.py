"""Test that hot keys are spread across tasks without relying on adaptive query execution."""

import pytest
from pyspark.sql import functions as F

from acquaint import settings
from acquaint.operators import graph, propagation, ranking, recommenders
from acquaint.plans.joins import fan_out
from acquaint.plans.lineage import checkpoint
from acquaint.walks.steps import transitions
from tests.frames import max_partition_fraction, rows, make_star_graph, make_users_df

NUM_LEAVES = 800


@pytest.fixture(scope="module")
def unaided(spark):
    """A session with broadcast joins and adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(settings.BROADCAST_BYTES.key, 0)
    session.conf.set(settings.TILE_ROWS.key, 50)
    return session


@pytest.fixture
def arguments_of(unaided, monkeypatch):
    """Return a helper that runs a recommender up to a named step and captures its arguments."""

    class CallIntercepted(Exception):
        """Aborts the recommender and holds the intercepted positional arguments."""

    def intercept(step_name: str, run) -> tuple:
        original = getattr(recommenders, step_name)

        class StepInterceptor:
            """Proxy for the step that passes calls from other sessions through unchanged."""

            def __getattr__(self, name):
                return getattr(original, name)

            def __call__(self, first_arg, *args, **kwargs):
                if getattr(first_arg, "sparkSession", None) is unaided:
                    raise CallIntercepted(first_arg, *args)
                return original(first_arg, *args, **kwargs)

        monkeypatch.setattr(recommenders, step_name, StepInterceptor())
        with pytest.raises(CallIntercepted) as exc_info:
            run()
        return exc_info.value.args

    return intercept


def assert_not_skewed(df, expected_rows: int) -> None:
    checkpointed_df = checkpoint(df)
    assert checkpointed_df.count() == expected_rows
    assert max_partition_fraction(checkpointed_df) < 0.5


@pytest.mark.parametrize("stray", ["-1", "NULL"])
def test_unmatched_join_key_is_not_skewed(unaided, stray):
    left = unaided.range(NUM_LEAVES).selectExpr(f"if(id < 3, id, {stray}) AS key", "id")
    right = unaided.range(3).selectExpr("nullif(id, 2) AS key", "id + 10 AS partner")
    joined = checkpoint(fan_out(left, right, ["key"], how="left"))
    assert rows(joined.where("partner IS NOT NULL")) == [(0, 0, 10), (1, 1, 11)]
    assert_not_skewed(joined, NUM_LEAVES)


def test_transitions_of_high_out_degree_user_are_not_skewed(unaided):
    transitions_df = checkpoint(
        transitions(make_star_graph(unaided, NUM_LEAVES).toDF("dst", "src"))
    )
    assert rows(transitions_df) == [
        (0, leaf, 1 / NUM_LEAVES) for leaf in range(1, NUM_LEAVES + 1)
    ]
    assert_not_skewed(transitions_df, NUM_LEAVES)


def test_single_community_labels_are_not_skewed(unaided):
    labels = propagation.label_propagation(
        graph.friendships(make_star_graph(unaided, NUM_LEAVES)), iterations=1
    )
    assert rows(labels.drop("user_id").distinct()) == [(0, NUM_LEAVES + 1)]
    assert_not_skewed(labels, NUM_LEAVES + 1)


def test_percentiles_of_tied_scores_are_not_skewed(unaided):
    scores = unaided.range(NUM_LEAVES).selectExpr(
        "id", "string(id < 0) model", "double(id = 0) score"
    )
    ranked = checkpoint(ranking.score_percentiles(scores, ["model"]))
    percentiles = ranked.groupBy("score", "share_at_or_below").agg(F.max("rank"))
    assert rows(percentiles) == [
        (0, (NUM_LEAVES - 1) / NUM_LEAVES, NUM_LEAVES),
        (1, 1, 1),
    ]
    assert_not_skewed(ranked, NUM_LEAVES)


def test_scores_for_single_connector_are_not_skewed(unaided, arguments_of):
    edges = make_star_graph(unaided, NUM_LEAVES).toDF("dst", "src")
    scored, _ = arguments_of(
        "top_k_per_user", lambda: recommenders.recommend_connectors(edges)
    )
    assert_not_skewed(scored, NUM_LEAVES)


def test_adamic_adar_with_single_mutual_friend_is_not_skewed(unaided, arguments_of):
    friends = graph.friendships(make_star_graph(unaided, NUM_LEAVES))
    first_hop_df, _, _ = arguments_of(
        "Introductions", lambda: recommenders.recommend_adamic_adar(friends)
    )
    assert_not_skewed(first_hop_df, NUM_LEAVES)


def test_fallback_with_popular_candidate_is_not_skewed(unaided, arguments_of):
    inputs = graph.friendships(make_star_graph(unaided, NUM_LEAVES)), make_users_df(
        unaided, [1]
    )
    captured_args = arguments_of(
        "Introductions", lambda: recommenders.recommend_with_fallback(*inputs)
    )
    assert_not_skewed(
        checkpoint(captured_args[1]).where("candidate_id = 0"), NUM_LEAVES
    )
