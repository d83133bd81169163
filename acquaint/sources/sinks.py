"""Sinks that write results as folders of text files.

Each sink returns its output path and only overwrites output previously written by a sink.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acquaint.functions.lines import (
    format_list_line,
    format_pair_line,
    format_summary_line,
)
from acquaint.functions.scores import desc_rounded
from acquaint.operators.ranking import ranked_lists
from acquaint.sources.files import reserve_output_dir, folder_name, overwrite_writer
from acquaint.sources.text import unpack_lines


def result_path(folder: str, algo: str, k: int) -> str:
    """Return the output path for the top-``k`` recommendations from ``algo``."""
    return f"{folder}/{folder_name(algo)}_result_{k}"


def summary_path(folder: str, algo: str, k: int) -> str:
    """Return the output path for the top-``k`` evaluation summary of ``algo``."""
    return f"{folder}/{folder_name(algo)}_summary_{k}"


def write_lines(df: DataFrame, line: Column, path: str) -> str:
    """Write one ``line`` per row. Part files, sorted by name, preserve the row order of ``df``."""
    overwrite_writer(df.select(line)).text(reserve_output_dir(df.sparkSession, path))
    return path


def sink_lists(lists: DataFrame, path: str) -> str:
    """Write ``user r1 ... rk`` for each ``(user_id, recommended)``."""
    return write_lines(lists, format_list_line("user_id", "recommended"), path)


def write_recommendations(
    recs: DataFrame, targets: DataFrame, folder: str, algo: str, k: int
) -> str:
    """Write one line per target user, sorted by id. Users without results get an id-only line."""
    lists = ranked_lists(recs.where(f"rank <= {k}"), targets.select("user_id"))
    return sink_lists(lists.orderBy("user_id"), result_path(folder, algo, k))


def sink_eval_summary(metrics: DataFrame, path: str, by: str | None = None) -> str:
    """Write one evaluation summary line per row of ``metrics``.

    If ``by`` is given, the output is partitioned by that column and ``path`` must not exist.
    """
    if by is None:
        return write_lines(metrics, format_summary_line(), path)
    return unpack_lines(
        metrics.select(by, format_summary_line().alias("line")), by, path
    )


def write_candidate_ids(candidates: DataFrame, path: str) -> str:
    """Write one ``candidate_id`` per line, including duplicates."""
    return write_lines(candidates, F.expr("string(candidate_id)"), path)


def write_candidate_counts(counts: DataFrame, path: str) -> str:
    """Write every candidate as ``(count, id)``, sorted by descending count."""
    sorted_df = counts.orderBy(F.desc("score"), "candidate_id")
    return write_lines(sorted_df, format_pair_line("score", "candidate_id"), path)


def write_scores(ranks: DataFrame, path: str) -> str:
    """Write every vertex as ``(id, score)``, sorted by descending score."""
    return write_lines(
        ranks.orderBy(desc_rounded(), "node"), format_pair_line("node", "score"), path
    )


def write_edges(edges: DataFrame, path: str) -> str:
    """Write ``src dst`` for every directed edge."""
    return write_lines(edges, F.expr("concat_ws(' ', string(src), string(dst))"), path)
