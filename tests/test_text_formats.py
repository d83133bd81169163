"""Tests for malformed line handling in text readers and the exact output format of sinks."""

import pytest

from acquaint.operators.evaluation import precision_recall
from acquaint.sources import scans, sinks
from acquaint.sources.files import folder_name
from acquaint.sources.text import read_lines
from tests.frames import frame, read_text, rows, make_users_df, write_text

# Synthetic test data with deliberately malformed lines.
EDGE_LINES = ["1 3 9", "1 7 ", "1  4", " 1 6", "1\t5", "007 8", "a b", "9", ""]


def test_string_reader_splits_on_each_space(spark, tmp_path):
    path = write_text(tmp_path / "train.txt", *EDGE_LINES)
    quarantine = str(tmp_path / "rejected")
    assert rows(scans.scan_edges_str(spark, path, quarantine=quarantine)) == sorted(
        [("1", "3"), ("1", "7"), ("1", ""), ("", "1"), ("007", "8"), ("a", "b")]
    )
    assert rows(spark.read.parquet(quarantine)) == [
        ("train.txt", "", "blank line"),
        ("train.txt", "1\t5", "one token"),
        ("train.txt", "9", "one token"),
    ]


def test_integer_reader_splits_on_any_whitespace(spark, tmp_path):
    path = write_text(tmp_path / "train.txt", *EDGE_LINES)
    quarantine = str(tmp_path / "rejected")
    arcs = scans.scan_edges_int(spark, path, quarantine=quarantine)
    assert rows(arcs) == [(1, 3), (1, 4), (1, 5), (1, 6), (1, 7), (7, 8)]
    assert rows(spark.read.parquet(quarantine), "line", "reason") == [
        ("", "blank line"),
        ("9", "one token"),
        ("a b", "not two 64-bit integers"),
    ]


@pytest.mark.parametrize("scan", [scans.scan_edges_str, scans.scan_edges_int])
def test_strict_scan_reports_malformed_line(spark, tmp_path, scan):
    with pytest.raises(scans.MalformedLineError, match="train.txt: one token: '1,2'"):
        scan(spark, write_text(tmp_path / "train.txt", "1 2", "1,2"), strict=True)


@pytest.mark.parametrize(
    "scan", [scans.scan_edges_str, scans.scan_edges_int, scans.scan_id_list]
)
def test_dropping_malformed_lines_is_opt_in(spark, tmp_path, scan):
    path = write_text(tmp_path / "train.txt", "1 2", "x")
    quarantine = f"{tmp_path}/rejected"
    with pytest.raises(scans.MalformedLineError, match="train.txt: .*: 'x'"):
        scan(spark, path)
    assert scan(spark, path, strict=False).count() == 1
    assert scan(spark, path, quarantine=quarantine).count() == 1
    assert rows(spark.read.parquet(quarantine), "line") == [("x",)]


def test_file_names_are_relative_to_input_root(spark, tmp_path):
    write_text(tmp_path / "in put" / "a+b" / "c 1%.txt", "x")
    write_text(tmp_path / "in put" / "a+b" / "written" / "part-00000-1.txt", "y")
    expected = [("a+b/c 1%.txt", "x"), ("a+b/written", "y")]
    assert (
        rows(read_lines(spark, f"{tmp_path}/in put/"), "file_name", "line") == expected
    )
    assert (
        rows(read_lines(spark, f"file://{tmp_path}/in put/a*"), "file_name", "line")
        == expected
    )


def test_single_ground_truth_file_takes_split_from_parent_directory(spark, tmp_path):
    path = write_text(tmp_path / "split1" / "test.txt", "6 3 3", "9", "")
    assert rows(scans.scan_ground_truth(spark, path)) == [
        ("split1", "6", "3"),
        ("split1", "6", "3"),
        ("split1", "9", None),
    ]


def test_writes_one_line_per_target_sorted_by_id(spark, tmp_path):
    ranked = [(10, 2, 5), (10, 1, 40), (10, 3, 7), (6, 1, 3)]
    recs = frame(spark, "user_id bigint, rank bigint, candidate_id bigint", ranked)
    sinks.write_recommendations(
        recs, make_users_df(spark, [10, 9, 6]), str(tmp_path), "cf", k=2
    )
    assert read_text(tmp_path / "cf_result_2") == ["6 3", "9", "10 40 5"]


def test_counts_and_scores_are_written_in_descending_order(spark, tmp_path):
    counts = frame(
        spark, "candidate_id bigint, score bigint", [(7, 1), (22, 3), (-1, 1)]
    )
    sinks.write_candidate_counts(counts, f"{tmp_path}/counts")
    assert read_text(tmp_path / "counts") == ["(3, 22)", "(1, -1)", "(1, 7)"]
    sinks.write_scores(
        counts.selectExpr("candidate_id AS node", "score / 4 AS score"),
        f"{tmp_path}/scores",
    )
    assert read_text(tmp_path / "scores") == ["(22, 0.75)", "(-1, 0.25)", "(7, 0.25)"]


def test_summary_percentages_divide_before_multiplying(spark, tmp_path):
    totals = frame(
        spark, "test_total bigint, pred_total bigint, hits bigint", [(500, 0, 33)]
    )
    sinks.sink_eval_summary(precision_recall(totals), f"{tmp_path}/summary")
    assert read_text(tmp_path / "summary") == [
        "## Evaluation: testTotal: 500, predTotal: 0, correctPredict: 33, "
        "precisions: 0.0%, recalls: 6.6000000000000005%"
    ]


def test_sink_never_overwrites_files_it_did_not_write(spark, tmp_path):
    write_text(tmp_path / "theirs" / "part-00000", "precious")
    with pytest.raises(FileExistsError):
        sinks.write_candidate_ids(
            spark.range(3).toDF("candidate_id"), f"{tmp_path}/theirs"
        )
    assert read_text(tmp_path / "theirs") == ["precious"]


def test_folder_name_prevents_path_traversal_and_hidden_directories():
    labels = ["split1", "..", "a/b", "_x", "", "%", "a*"]
    assert list(map(folder_name, labels)) == [
        "split1",
        "%2E.",
        "a%2Fb",
        "%5Fx",
        "%",
        "%25",
        "a%2A",
    ]
