"""Tests that every materialized table is released by its owner."""

from functools import partial

import pytest

from acquaint.plans import concurrency
from acquaint.plans.lineage import (
    Workspace,
    checkpoint,
    release,
    rolling_store,
    spool,
    tidy,
)
from acquaint.settings import USER_BATCH_ROWS
from acquaint.streaming.activity import LinkAddBursts
from acquaint.walks import stationary
from tests.frames import make_edges_df, lists, rows, make_users_df
from tests.stops import link_events
from tests.storage import StorageWatch

RING_EDGES = [(user, (user + 1) % 120) for user in range(120)]


@pytest.fixture
def watch(monkeypatch):
    return StorageWatch(monkeypatch)


@pytest.fixture
def one_pack_per_wave(spark):
    session = spark.newSession()
    session.conf.set(USER_BATCH_ROWS.key, 1)
    return session


def test_nested_workspace_transfers_retained_tables_to_parent(spark, watch):
    with watch, Workspace():
        with Workspace() as inner:
            actions = [
                partial(materialize, spark.range(3))
                for materialize in (checkpoint, spool)
            ]
            first, second = concurrency.run_concurrently(spark, actions)
            retained_df = inner.keep(first.union(second))
            assert len(watch.left) == 3
        assert len(watch.left) == 1 and retained_df.count() == 6
    assert not watch.left


def test_failing_operator_releases_intermediate_tables(spark, watch):
    @tidy
    def failing_operator(df):
        spool(checkpoint(df))
        raise RuntimeError("stopped on purpose")

    with watch, pytest.raises(RuntimeError, match="on purpose"):
        failing_operator(spark.range(3))
    assert len(watch.named) == 2 and not watch.left


def test_rolling_store_retains_at_most_two_checkpoints(spark, watch):
    state = spark.range(1)
    checkpoint_state = rolling_store()
    with watch:
        for _ in range(5):
            state = checkpoint_state(state.selectExpr("id + 1 AS id"))
    assert rows(state) == [(5,)] and (watch.peak, len(watch.left)) == (2, 1)


def test_caller_owned_tables_are_never_released(spark, tmp_path):
    with Workspace():
        spark.range(3).write.parquet(f"{tmp_path}/own")
        caller_df = spark.read.parquet(f"{tmp_path}/own")
        release(caller_df)
    assert caller_df.count() == 3


def test_global_pagerank_retains_only_final_scores(spark, watch):
    with watch:
        scores = stationary.global_pagerank(
            make_edges_df(spark, RING_EDGES), iterations=3
        )
    assert len(watch.left) == 1 and scores.count() == len(RING_EDGES)


def test_micro_batch_retains_only_its_output_version(spark, watch, tmp_path):
    job = LinkAddBursts(spark, str(tmp_path))
    with watch:
        job._on_batch(
            job.prepare(link_events(spark, ["add 1>2 at 0", "add 1>3 at 5"])), 0
        )
    assert watch.named and not watch.left
    assert rows(job.result(), "user_id", "n_adds") == [(1, 2)]
