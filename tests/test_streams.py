"""Tests for versioned tables and for stream recovery after a mid-batch failure."""

import os
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from acquaint.settings import BUCKET_BYTES
from acquaint.sources import versioned
from acquaint.sources.tables import SCHEMAS
from acquaint.sources.text import stream_lines
from acquaint.streaming import activity, graph, serving
from acquaint.streaming.base import replay_as_stream
from tests.frames import (
    SOCIAL_ARCS,
    make_edges_df,
    frame,
    parse_arcs,
    rows,
    make_users_df,
    write_text,
)
from tests.odd_tables import BASE_TIME
from tests.stops import link_events, stop_before_writing, make_full_edges_df


def test_upserts_and_deletes_survive_snapshots_and_replays(spark, tmp_path):
    schema = "key bigint, value string"
    snapshot_interval = versioned.VERSIONS_PER_SNAPSHOT
    table = versioned.UpsertTable(spark, str(tmp_path), schema, keys=["key"])
    table.write(0, frame(spark, schema, [(1, "a"), (2, "b"), (3, "c")]))
    table.write(snapshot_interval, frame(spark, schema, [(1, None), (2, "B")]))
    table.write(snapshot_interval + 1, frame(spark, schema, [(3, "C")]))
    table.write(snapshot_interval + 1, frame(spark, schema, [(3, "replayed")]))
    assert rows(table.read()) == [(2, "B"), (3, "C")]
    assert not any("version=0" in file for file in table.read().inputFiles())
    assert rows(table.read(up_to=0)) == [(1, "a"), (2, "b"), (3, "c")]


def corrupt_parquet_files(files) -> None:
    """Overwrite Parquet files with invalid bytes so that any attempt to read them fails."""
    for file in files:
        file.write_bytes(b"spoiled")


def test_event_log_reads_only_recent_partitions_and_compacted_segments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "VERSIONS_PER_SNAPSHOT", 2)
    schema = "n bigint, at timestamp"
    log = versioned.EventLog(spark, str(tmp_path), schema, time="at")
    for n in range(1, 8):
        log.write(
            n, frame(spark, schema, [(n, BASE_TIME + timedelta(days=n))] * (n != 5))
        )
    start_micros = int((BASE_TIME + timedelta(days=3)).timestamp()) * 10**6
    corrupt_parquet_files(tmp_path.glob("version=[1-6]/*/*.parquet"))
    corrupt_parquet_files(
        tmp_path.glob(f"**/part={start_micros // versioned.DAY_MICROS - 1}/*.parquet")
    )
    assert rows(log.since(start_micros, up_to=7), "n") == [(3,), (4,), (6,), (7,)]


def test_bucket_count_scales_with_table_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES.key, 400)
    schema = "key bigint, value bigint"
    table = versioned.UpsertTable(
        session, str(tmp_path), schema, ["key"], bucketed=True
    )
    table.write(0, session.range(3_000).selectExpr("id AS key", "id AS value"))
    files = list(tmp_path.glob("version=0/*/*.parquet"))
    unmatched_files = [
        file for file in files if min(pq.read_table(file)["key"].to_pylist()) >= 40
    ]
    assert len(files) == 128 and len(unmatched_files) >= 88
    corrupt_parquet_files(unmatched_files)
    reader = versioned.UpsertTable(spark, str(tmp_path), schema, ["key"], bucketed=True)
    assert rows(reader.read(matching=spark.range(40).toDF("key"))) == [
        (n, n) for n in range(40)
    ]


def test_bucketed_table_prunes_buckets_by_key(spark, tmp_path):
    schema = "key bigint, value bigint"
    table = versioned.UpsertTable(spark, str(tmp_path), schema, ["key"], bucketed=True)
    table.write(0, frame(spark, schema, [(n, n) for n in range(200)]))
    table.write(1, frame(spark, schema, [(7, -7)]))
    assert table.read().count() == 200
    files = list(tmp_path.glob("version=0/*/*.parquet"))
    corrupt_parquet_files(
        file
        for file in files
        if not {7, 8} & set(pq.read_table(file)["key"].to_pylist())
    )
    assert len(files) > 20
    assert rows(table.read(matching=frame(spark, "key int", [(7,), (8,)]))) == [
        (7, -7),
        (8, 8),
    ]


def test_counters_accumulate_across_snapshots(spark, tmp_path):
    schema = "key bigint, n bigint"
    snapshot_interval = versioned.VERSIONS_PER_SNAPSHOT
    table = versioned.CounterTable(spark, str(tmp_path), schema, keys=["key"])
    for version, deltas in {
        0: [(1, 2), (2, 1)],
        snapshot_interval: [(1, 3)],
        snapshot_interval + 1: [(2, -1)],
    }.items():
        table.write(version, frame(spark, schema, deltas))
    assert rows(table.read()) == [(1, 5)]


def test_edge_files_of_any_age_are_ingested_exactly_once_across_restart(
    spark, tmp_path
):
    def ingest():
        job = graph.EdgeFileIngest(spark, f"{tmp_path}/out")
        return job, job.catch_up(
            stream_lines(spark, f"{tmp_path}/in", files_per_batch=1)
        )

    write_text(tmp_path / "in" / "a.txt", "1 2", "1 2", "oops")
    with stop_before_writing(tmp_path / "out" / "degrees", version=1):
        ingest()
    os.utime(write_text(tmp_path / "in" / "b.txt", "2 2"), times=(1, 1))
    job, degrees = ingest()
    assert rows(degrees) == [(1, 2, 0), (2, 1, 3)]
    assert rows(job.edges.read()) == [(1, 2), (1, 2), (2, 2)]
    assert rows(job.rejected.read()) == [("a.txt", "oops", "one token")]


def test_mutual_friends_are_not_double_counted_after_restart(spark, tmp_path):
    edges = make_full_edges_df(spark, parse_arcs("1-2 2-3 4>2 5>2"))
    events = link_events(
        spark, ["remove 3>2 at 5", "mute 1>2 at 1", "add 2>4 at 6", "add 2>5 at 7"]
    )
    stream = replay_as_stream(events, "arrived_at", f"{tmp_path}/feed", batches=2)
    with stop_before_writing(tmp_path / "friendships", version=2):
        graph.MutualFriendCounts(edges, str(tmp_path)).catch_up(stream)
    job = graph.MutualFriendCounts(edges, str(tmp_path))
    assert rows(job.catch_up(stream)) == [
        (1, 4, 1, False),
        (1, 5, 1, False),
        (4, 5, 1, False),
    ]
    assert rows(job.links.rejected.read(), "kind", "reason") == [
        ("mute", "unknown kind")
    ]


def test_late_event_merges_two_stored_sessions(spark, tmp_path):
    add_events = ["add 1>2 at 0", "add 1>3 at 50", "add 1>3 at 25", "add 1>4 at 80"]
    stream = replay_as_stream(
        link_events(spark, add_events), "arrived_at", f"{tmp_path}/feed", batches=2
    )
    job = activity.LinkAddBursts(spark, str(tmp_path), burst_size=2)
    with stop_before_writing(tmp_path / "sessions", version=2):
        job.catch_up(stream)
    assert rows(job.result(), "n_adds") == [(1,), (1,)]
    assert rows(job.catch_up(stream), "n_adds", "n_listed", "is_burst") == [
        (1, 1, False),
        (3, 2, True),
    ]


def test_late_event_updates_stored_hourly_aggregate(spark, tmp_path):
    events = link_events(spark, ["add 1>2 at 0", "remove 1>2 at 59"])
    stream = replay_as_stream(events, "arrived_at", f"{tmp_path}/feed", batches=2)
    with stop_before_writing(tmp_path / "hours", version=2):
        activity.LinkActivity(spark, str(tmp_path)).catch_up(stream)
    events.coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
    hourly_counts = activity.LinkActivity(spark, str(tmp_path)).catch_up(stream)
    assert rows(hourly_counts, "n_adds", "n_removes", "n_users", "n_late") == [
        (1, 1, 1, 2)
    ]


def test_redelivered_request_is_deduplicated_after_restart(spark, tmp_path):
    request_rows = [
        (1, 1, 1, BASE_TIME, BASE_TIME),
        (2, 6, None, BASE_TIME, BASE_TIME + timedelta(days=1)),
    ]
    requests = frame(spark, SCHEMAS["rec_requests"], request_rows)
    stream = replay_as_stream(
        requests.where("request_id = 1"), "arrived_at", f"{tmp_path}/feed", batches=1
    )
    serving.RecommendationResponses(
        make_edges_df(spark, SOCIAL_ARCS), str(tmp_path)
    ).catch_up(stream)
    requests.coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
    responses = serving.RecommendationResponses(
        make_edges_df(spark, SOCIAL_ARCS), str(tmp_path)
    ).catch_up(stream)
    assert rows(responses) == [(1, 1, 1, "served", [4]), (2, 6, 5, "served", [3, 2])]


def test_top_trending_user_is_updated_after_restart(spark, tmp_path):
    add_events = ["add 1>7 at 0", "add 1>8 at 1", "add 1>7 at 2", "add 2>8 at 3"]
    stream = replay_as_stream(
        link_events(spark, add_events), "arrived_at", f"{tmp_path}/feed", batches=2
    )
    job = activity.TrendingUsers(spark, str(tmp_path), k=1)
    with stop_before_writing(tmp_path / "leaders", version=2):
        job.catch_up(stream)
    assert rows(job.result(), "user_id", "n_listers") == [(7, 1)] * 4
    assert rows(job.catch_up(stream), "user_id", "n_listers") == [(8, 2)] * 4


def test_conversion_is_matched_regardless_of_arrival_order(spark, tmp_path):
    suggestions_df = frame(
        spark, SCHEMAS["suggestions"], [(n, 1, n, BASE_TIME, None) for n in (2, 3)]
    )
    add_events_df = link_events(spark, ["add 1>3 at 1440", "add 1>2 at 0"])

    def run_job():
        suggestion_stream = replay_as_stream(
            suggestions_df, "suggestion_id", f"{tmp_path}/shown", batches=2
        )
        event_stream = replay_as_stream(
            add_events_df, "arrived_at", f"{tmp_path}/adds", batches=2
        )
        return serving.SuggestionConversions(spark, str(tmp_path)).catch_up(
            suggestion_stream, event_stream
        )

    with stop_before_writing(tmp_path / "outcomes", version=2):
        run_job()
    assert rows(run_job(), "suggestion_id", "n_adds") == [(2, 1), (3, 1)]


def test_pagerank_drops_nodes_that_become_unreachable(either_strategy, tmp_path):
    spark = either_strategy
    events = link_events(spark, ["add 1>3 at 0", "remove 1>2 at 1"])
    stream = replay_as_stream(events, "arrived_at", f"{tmp_path}/feed", batches=2)
    edges = make_full_edges_df(spark, [(1, 2), (2, 2)])
    targets = make_users_df(spark, [1])
    job = graph.PageRankScores(
        edges, targets, str(tmp_path), tolerance=0.01, restart=0.5
    )
    with stop_before_writing(tmp_path / "scores", version=2):
        job.catch_up(stream)
    assert rows(job.result(), "node") == [(1,), (2,), (3,)]
    scores = dict(rows(job.catch_up(stream), "node", "score"))
    assert scores == pytest.approx({1: 2 / 3, 3: 1 / 3}, abs=0.01)


def test_pagerank_defers_full_scan_until_distant_changes_accumulate(
    spark, tmp_path, monkeypatch
):
    arcs = [(n, n + 1) for n in range(12)] + [(20, 21)]
    job = graph.PageRankScores(
        make_full_edges_df(spark, arcs),
        make_users_df(spark, [0]),
        str(tmp_path),
        tolerance=0.01,
        restart=0.5,
    )
    job.result()
    full_scan_versions = []
    original_current = job.links.current
    monkeypatch.setattr(
        job.links,
        "current",
        lambda n: full_scan_versions.append(n) or original_current(n),
    )
    for version, (src, dst) in enumerate(
        [(20, 0), (7, 15), (8, 16), (11, 0), (0, 17)], 1
    ):
        job.apply(version, link_events(spark, [f"add {src}>{dst} at {version}"]))
        arcs.append((src, dst))
        transition_matrix = np.zeros((22, 22))
        transition_matrix[tuple(np.transpose(arcs))] = 1
        transition_matrix /= np.maximum(transition_matrix.sum(axis=1, keepdims=True), 1)
        visits = np.linalg.inv(np.eye(22) - transition_matrix / 2)[0]
        expected, actual = visits / visits.sum(), dict(
            rows(job.result(), "node", "score")
        )
        assert set(np.flatnonzero(expected > 0.02)) <= set(actual)
        assert actual == pytest.approx(
            {node: expected[node] for node in actual}, abs=0.01
        )
    assert full_scan_versions == [3, 5]
