"""Tests for batch job outputs, reruns and failure recovery."""

from itertools import pairwise

import pytest

from acquaint import cli
from acquaint.jobs import launcher, loading, maintenance, table_jobs, text_jobs
from acquaint.operators.events import graph_as_of
from acquaint.plans.routes import MessageRouter
from acquaint.sources.scans import MalformedLineError
from acquaint.sources.tables import SCHEMAS
from tests.frames import (
    DIRECTED_ARCS,
    MULTIGRAPH_ARCS,
    SOCIAL_ARCS,
    make_edges_df,
    frame,
    read_text,
    rows,
    make_users_df,
    write_text,
)
from tests.stops import (
    write_partial_output,
    link_events,
    stop_before_writing,
    make_full_edges_df,
)


def write_edge_file(tmp_path, arcs, *extra_lines: str) -> str:
    return write_text(
        tmp_path / "train.txt", *(f"{src} {dst}" for src, dst in arcs), *extra_lines
    )


def test_connector_job_overwrites_partial_output_and_can_be_rescored(spark, tmp_path):
    write_text(tmp_path / "heldout" / "split1" / "test.txt", "3 2 9", "4 2", "4 2", "0")
    write_partial_output(spark, tmp_path / "out" / "split1" / "cf_result_2")
    unrelated_file = write_text(
        tmp_path / "out" / "split1" / "notes.txt", "not the job's"
    )
    heldout = f"{tmp_path}/heldout"
    output = f"{tmp_path}/out"
    text_jobs.run_connectors(
        spark, write_edge_file(tmp_path, DIRECTED_ARCS, "9"), heldout, output, k=2
    )

    assert read_text(tmp_path / "out" / "split1" / "cf_result_2") == [
        "0",
        "3 2 0",
        "4 1 2",
    ]
    assert read_text(tmp_path / "out" / "split1" / "cf_summary_2") == [
        "## Evaluation: testTotal: 4, predTotal: 4, correctPredict: 2, "
        "precisions: 50.0%, recalls: 50.0%"
    ]
    assert rows(spark.read.parquet(f"{output}/rejected_lines"), "line") == [("9",)]
    metrics = text_jobs.score_saved_lists(
        spark, f"{output}/s*", heldout, f"{tmp_path}/recount", ""
    )
    assert rows(metrics) == [
        ("split1/cf_result_2", "split1", "cf", 2, 4, 4, 2, 50.0, 50.0)
    ]
    unrecognized = rows(
        spark.read.parquet(f"{tmp_path}/recount/unrecognized_files"), "file_name"
    )
    assert (unrelated_file.removeprefix(f"{output}/"),) in unrecognized


def test_strict_job_writes_no_scores_on_malformed_line(spark, tmp_path):
    with pytest.raises(MalformedLineError):
        training = write_edge_file(tmp_path, MULTIGRAPH_ARCS, "one two")
        text_jobs.run_damped_walk(
            spark, training, f"{tmp_path}/out", target=1, strict=True
        )
    assert not (tmp_path / "out" / "scores").exists()


def test_cli_runs_two_hop_job(spark, tmp_path, capsys):
    training = write_edge_file(tmp_path, DIRECTED_ARCS)
    cli.main(
        [
            "two-hop",
            "--training",
            training,
            "--output",
            f"{tmp_path}/out",
            "--target",
            "1",
        ]
    )
    assert sorted(read_text(tmp_path / "out" / "candidate_ids")) == ["1", "5", "5", "5"]
    assert read_text(tmp_path / "out" / "candidate_counts") == ["(3, 5)", "(1, 1)"]
    assert "(3, 5)" in capsys.readouterr().out


def test_cli_reads_and_writes_parquet_tables(spark, tmp_path):
    make_edges_df(spark, [(1, 2)]).write.parquet(f"{tmp_path}/edges")
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("edges", "output", "result")
    ]
    cli.main(["make-split", *path_args])
    assert rows(spark.read.parquet(f"{tmp_path}/result")) == [
        (1, 2, "train"),
        (2, 1, "train"),
    ]


def test_table_job_quarantines_edges_with_null_ids(spark, tmp_path):
    heldout = frame(
        spark, SCHEMAS["heldout_links"], [(1, 4, "s"), (9, None, "s"), (None, 1, "s")]
    )
    table_jobs.run_common_friends(
        make_edges_df(spark, [*SOCIAL_ARCS, (1, None)]), heldout, str(tmp_path)
    )
    assert read_text(tmp_path / "s" / "common_result_5") == ["1 4 5", "9"]
    assert rows(spark.read.parquet(f"{tmp_path}/rejected_edges")) == [(1, None)]


@pytest.mark.parametrize("tolerance", [0, 0.01])
def test_pagerank_job_writes_exact_or_approximate_recommendations(
    spark, tmp_path, tolerance
):
    heldout = frame(spark, SCHEMAS["heldout_links"], [(1, 5, "s")])
    labeled_recs = table_jobs.run_personalized_pagerank(
        make_edges_df(spark, SOCIAL_ARCS),
        heldout,
        str(tmp_path),
        iterations=2,
        tolerance=tolerance,
    )
    assert rows(labeled_recs) == [
        ("s", 1, 1, 4, pytest.approx(14 / 75), False),
        ("s", 1, 2, 5, pytest.approx(2 / 25), True),
    ]
    assert read_text(tmp_path / "s" / "pagerank_result_5") == ["1 4 5"]


def test_table_job_validates_input_schemas(spark, tmp_path):
    heldout = frame(spark, SCHEMAS["heldout_links"], [(1, 4, "s")])
    for edges, expected_error in [
        (make_edges_df(spark, SOCIAL_ARCS).drop("dst"), "lacks the columns dst"),
        (make_edges_df(spark, SOCIAL_ARCS, "double"), "integer or string type"),
        (make_edges_df(spark, SOCIAL_ARCS, "string"), "the same id type"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            table_jobs.run_personalized_pagerank(edges, heldout, str(tmp_path))


def test_launcher_skips_completed_runs_and_retries_incomplete_runs(spark, tmp_path):
    run_configs = [(1, None, "s", None, None, 1), (2, "CF", "s", None, None, 2)]
    run_configs.append((3, "PPR", "s", 1.5, 3, 2))
    edges = make_edges_df(spark, DIRECTED_ARCS)
    heldout = frame(spark, SCHEMAS["heldout_links"], [(3, 0, "s")])

    def launch(runs):
        settings = frame(spark, SCHEMAS["run_settings"], runs)
        return launcher.run_configured(settings, edges, heldout, str(tmp_path))

    launch(run_configs[:1])
    first_run_files = sorted((tmp_path / "run_1").rglob("part-*"))
    write_partial_output(spark, tmp_path / "run_2" / "cf_result_2")
    assert rows(launch(run_configs)) == [
        (1, "cf", "done", None, 1, 1, 0),
        (2, "cf", "done", None, 1, 2, 1),
        (3, "ppr", "rejected", "alpha must lie from 0 to 1, not 1.5", None, None, None),
    ]
    assert sorted((tmp_path / "run_1").rglob("part-*")) == first_run_files
    assert read_text(tmp_path / "run_2" / "cf_result_2") == ["3 2 0"]


def test_edge_files_are_loaded_exactly_once_after_failure(spark, tmp_path):
    write_text(tmp_path / "in" / "a.txt", "1 2", "1 2", "x")
    with stop_before_writing(tmp_path / "out" / "edges", version=0):
        loading.load_integer_edges(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    write_text(tmp_path / "in" / "b.txt", "1 2", "-3 4")
    for _ in range(2):
        loaded = loading.load_integer_edges(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        assert rows(loaded) == [(-3, 4, 1), (1, 2, 3)]
    rejected = spark.read.parquet(f"{tmp_path}/out/rejected_lines")
    assert rows(rejected, "file_name", "line") == [("a.txt", "x")]


def test_loads_files_with_same_name_from_different_directories(spark, tmp_path):
    for day in ("monday", "tuesday"):
        training = write_text(tmp_path / day / "train.txt", "1 2")
        loaded = loading.load_integer_edges(spark, training, f"{tmp_path}/out")
    assert rows(loaded) == [(1, 2, 2)]


def test_reload_overwrites_only_the_reloaded_split(spark, tmp_path):
    write_text(tmp_path / "in" / "a" / "test.txt", "1 2")
    write_text(tmp_path / "in" / "b" / "test.txt", "3 4")
    loading.load_heldout_sets(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    write_text(tmp_path / "in" / "b" / "test.txt", "5 6 6", "5")
    reloaded = loading.load_heldout_sets(spark, f"{tmp_path}/in/b", f"{tmp_path}/out")
    assert rows(reloaded) == [("a", "1", ["2"], 1, 1), ("b", "5", ["6"], 2, 2)]


def test_holdout_split_is_written_in_input_formats(spark, tmp_path):
    edges = make_edges_df(spark, [(0, friend) for friend in range(1, 13)])
    split = rows(loading.make_holdout_split(edges, str(tmp_path), n_hidden=3))
    heldout_ids = [str(dst) for _, dst, usage in split if usage == "test"]
    assert (
        read_text(tmp_path / "heldout") == [" ".join(["0", *heldout_ids])]
        and len(heldout_ids) == 3
    )
    training = [f"{src} {dst}" for src, dst, usage in split if usage == "train"]
    assert (
        sorted(read_text(tmp_path / "training")) == sorted(training)
        and len(training) == 18
    )


def test_out_of_order_add_does_not_restore_removed_arc_after_restart(spark, tmp_path):
    edges = make_full_edges_df(spark, [(1, 2), (2, 3)])
    events = link_events(spark, ["remove 1>2 at 9", "add 4>5 at 1", "add 1>2 at 3"])
    with stop_before_writing(tmp_path / "arcs", version=2):
        maintenance.merge_link_events(edges, events, str(tmp_path))
    merged = maintenance.merge_link_events(edges, events, str(tmp_path), batches=1)
    assert rows(merged, "src", "dst", "is_new") == [(2, 3, False), (4, 5, True)]


def test_link_history_supports_point_in_time_queries(spark, tmp_path):
    events = link_events(spark, ["remove 1>2 at 10", "add 3>4 at 10", "add 1>2 at 30"])
    periods = maintenance.build_link_history(
        make_full_edges_df(spark, [(1, 2)]), events, str(tmp_path)
    )
    assert rows(graph_as_of(periods, "2025-01-01T00:09:59Z")) == [(1, 2)]
    assert rows(graph_as_of(periods, "2025-01-01T00:10:00Z")) == [(3, 4)]


def test_refresh_is_idempotent(spark, tmp_path):
    edges = make_edges_df(spark, [(1, 2), (2, 1), (2, 3), (3, 2), (4, 2)])
    events = link_events(spark, ["remove 3>2 at 1", "add 2>4 at 2"])
    expected_changes = [
        (1, 1, 3, 1, 4, 1),
        (3, 1, 1, 1, None, None),
        (4, 1, None, None, 1, 1),
    ]
    for _ in range(2):
        assert (
            rows(maintenance.refresh_recommendations(edges, events, str(tmp_path)))
            == expected_changes
        )
    stored = maintenance.get_recommendation_table(spark, str(tmp_path))
    assert rows(stored.read()) == [(1, 1, 4, 1), (4, 1, 1, 1)]


def test_incremental_refresh_matches_fresh_run_after_failure(spark, tmp_path):
    edges = make_edges_df(spark, SOCIAL_ARCS)
    events = [
        "remove 2>4 at 1",
        "add 1>6 at 2",
        "add 6>1 at 3",
        "add 2>4 at 4",
        "remove 3>5 at 5",
    ]
    maintenance.refresh_recommendations(
        edges, link_events(spark, events[:1]), f"{tmp_path}/kept"
    )
    with stop_before_writing(tmp_path / "kept" / "recommendations", version=2):
        maintenance.refresh_recommendations(
            edges, link_events(spark, events[:3]), f"{tmp_path}/kept"
        )
    results = []
    for output in (f"{tmp_path}/kept", f"{tmp_path}/fresh"):
        changes = maintenance.refresh_recommendations(
            edges, link_events(spark, events), output
        )
        stored = maintenance.get_recommendation_table(spark, output).read()
        results.append((rows(changes), rows(stored)))
    assert results[0] == results[1] and all(results[0])


def test_resumed_pagerank_takes_fewer_iterations_than_cold_start(
    spark, tmp_path, monkeypatch
):
    edges = make_edges_df(spark, [(7, 8), (8, 9), (9, 7)])
    targets = make_users_df(spark, [7])
    iteration_counts = []
    original_send = MessageRouter.send

    def send_spy(router, state):
        iteration_counts[-1] += 1
        return original_send(router, state)

    monkeypatch.setattr(MessageRouter, "send", send_spy)
    for _ in range(2):
        iteration_counts.append(0)
        maintenance.converge_pagerank(edges, targets, str(tmp_path), tolerance=0.02)
    assert iteration_counts == [20, 3]


def test_pagerank_resumes_from_checkpoint(either_strategy, tmp_path):
    spark = either_strategy
    edges = make_edges_df(spark, [(7, 8), (8, 9), (9, 7)])
    targets = make_users_df(spark, [7])
    maintenance.converge_pagerank(edges, targets, str(tmp_path), tolerance=0.5)
    resumed = maintenance.converge_pagerank(
        edges, targets, str(tmp_path), tolerance=1e-3
    )
    mass_by_version = (
        spark.read.parquet(f"{tmp_path}/progress").groupBy("version").sum("score")
    )
    masses = [mass for _, mass in rows(mass_by_version)]
    assert len(masses) > 1 and all(
        earlier < later for earlier, later in pairwise(masses)
    )
    assert rows(resumed, "score") == [
        (pytest.approx(x / 61, abs=1e-3),) for x in (16, 20, 25)
    ]
