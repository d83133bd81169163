"""Jobs that load raw text files into typed tables and export tables back to text."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acquaint.functions.lines import format_list_line
from acquaint.functions.tokens import split_on_spaces
from acquaint.operators.graph import (
    diff_arcs,
    count_arc_copies,
    distinct_users,
    friendships,
    vertices,
)
from acquaint.operators.pairs import exclude_friends
from acquaint.operators.ranking import (
    DEFAULT_K,
    ranked_lists,
    top_k_per_user,
    clean_scores,
)
from acquaint.operators.sampling import DEFAULT_SEED, holdout_split
from acquaint.plans.concurrency import run_concurrently
from acquaint.plans.joins import fan_out, lookup_join, union_all, cross_join_labels
from acquaint.plans.lineage import checkpoint, spool
from acquaint.plans.ordering import positions
from acquaint.plans.sizes import collect_bounded, measure
from acquaint.sources.files import reserve_output_dir, overwrite_writer
from acquaint.sources.scans import (
    REJECTED_LINES_SCHEMA,
    explode_list_entries,
    parse_integer_edges,
    rejected_lines,
    scan_edges_int,
    scan_edges_str,
)
from acquaint.sources.sinks import result_path, write_edges, sink_lists, write_lines
from acquaint.sources.tables import create_literal_table, write_table
from acquaint.sources.text import read_lines, read_split_lines
from acquaint.sources.versioned import AppendTable, CounterTable


def load_integer_edges(spark: SparkSession, training: str, output: str) -> DataFrame:
    """Incrementally load new edge files into ``output/edges`` and return that table.

    Malformed lines are written to ``output/rejected_lines``. Each load first records the full
    paths of its input files, so an interrupted load resumes with the same files and no file is
    counted twice.
    """
    file_log = AppendTable(spark, f"{output}/files", "file_path string")
    rejected_table = AppendTable(
        spark, f"{output}/rejected_lines", REJECTED_LINES_SCHEMA
    )
    edge_table = CounterTable(
        spark,
        f"{output}/edges",
        "src bigint, dst bigint, copies bigint",
        keys=["src", "dst"],
    )
    loaded_files = file_log.read(up_to=len(edge_table.versions()) - 1)
    pending_lines = lookup_join(
        read_lines(spark, training), measure(loaded_files), ["file_path"], "left_anti"
    )
    parsed_lines = spool(parse_integer_edges(pending_lines))
    pending_files = parsed_lines.select("file_path").distinct()
    new_files = measure(pending_files.join(file_log.read(), "file_path", "left_anti"))
    if new_files.rows:
        file_log.write(len(file_log.versions()), new_files.frame)
    for version in file_log.versions():
        if not edge_table.has(version):
            batch_lines = lookup_join(
                parsed_lines,
                measure(file_log.changes(version)),
                ["file_path"],
                "left_semi",
            )
            rejected_table.write(version, rejected_lines(batch_lines))
            edge_table.write(version, count_arc_copies(batch_lines))
    return edge_table.read()


def reconcile_edge_export(
    edges: DataFrame, export: str, output: str, strict: bool = False
) -> DataFrame:
    """Compute the arcs to add and remove so that ``edges`` matches the full snapshot ``export``.

    Writes and returns ``output/changes``. Malformed lines are written to ``output/rejected_lines``.
    With ``strict``, they also fail the job, so a corrupt line cannot be mistaken for a removal.
    """
    quarantine_path = f"{output}/rejected_lines"
    exported_edges = scan_edges_int(
        edges.sparkSession, export, quarantine=quarantine_path, strict=strict
    )
    return write_table(diff_arcs(edges, exported_edges), f"{output}/changes")


def index_string_edges(spark: SparkSession, training: str, output: str) -> DataFrame:
    """Assign zero-based indices to string ids in ascending order and return the indexed arcs.

    Writes ``output/dictionary``, ``output/edges`` and ``output/rejected_lines``.
    """
    arcs = scan_edges_str(spark, training, quarantine=f"{output}/rejected_lines")
    indexed_arcs = checkpoint(count_arc_copies(arcs))
    ranked_nodes = positions(vertices(indexed_arcs), [], ["node"])
    dictionary = ranked_nodes.selectExpr("node AS id", "rank - 1 AS index")
    dictionary = measure(dictionary, partial(write_table, path=f"{output}/dictionary"))
    for endpoint in ("src", "dst"):
        index_lookup = dictionary.view(
            f"id AS {endpoint}", f"index AS {endpoint}_index"
        )
        indexed_arcs = fan_out(indexed_arcs, index_lookup, [endpoint])
    columns = ["src", "dst", "src_index", "dst_index", "copies"]
    return write_table(indexed_arcs.select(*columns), f"{output}/edges")


def load_heldout_sets(spark: SparkSession, heldout: str, output: str) -> DataFrame:
    """Aggregate held-out lines into one friend set per split and user, and return the stored table.

    ``output/heldout_sets`` is partitioned by split. Only the splits in the input are overwritten.
    """
    group_keys = ["split_name", "user_id"]
    friend_sets = (
        explode_list_entries(read_split_lines(spark, heldout))
        .groupBy(*group_keys)
        .agg(
            F.expr("sort_array(collect_set(friend_id)) AS friends"),
            F.expr("count(friend_id) AS n_tokens"),
            F.expr("count_if(opens_line) AS n_lines"),
        )
    )
    path = reserve_output_dir(spark, f"{output}/heldout_sets")
    output_df = friend_sets.selectExpr("*", "url_encode(split_name) AS split")
    writer = (
        overwrite_writer(output_df)
        .partitionBy("split")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.parquet(path)
    return spark.read.schema(output_df.schema).parquet(path).drop("split")


def make_holdout_split(
    edges: DataFrame,
    output: str,
    n_users: int = 100,
    n_hidden: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a leakage-free train/test split into ``output/training`` and ``output/heldout``.

    Returns every friendship in both directions with its ``usage`` label.
    """
    split = checkpoint(holdout_split(friendships(edges), n_users, n_hidden, seed=seed))
    write_edges(split.where("usage = 'train'"), f"{output}/training")
    heldout_lists = (
        split.where("usage = 'test'")
        .groupBy("src")
        .agg(F.expr("sort_array(collect_list(dst)) AS hidden"))
    )
    write_lines(heldout_lists, format_list_line("src", "hidden"), f"{output}/heldout")
    return split


def export_recommendation_lines(
    scores: DataFrame,
    requests: DataFrame,
    edges: DataFrame,
    output: str,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Write ``output/MODEL_result_K`` for the users in ``requests`` and read the lines back.

    Recommendations exclude the user and anyone the user already lists as a friend.
    """
    spark = scores.sparkSession
    users = measure(distinct_users(requests))
    models = measure(scores.select("model").distinct())
    requested_scores = lookup_join(
        scores.where("user_id != candidate_id"), users, ["user_id"], "left_semi"
    )
    top_candidates = top_k_per_user(
        exclude_friends(clean_scores(requested_scores), edges), k, by=["model"]
    )
    rec_lists = ranked_lists(
        top_candidates, cross_join_labels(users.frame, models), by=["model"]
    )
    rec_lists = checkpoint(rec_lists.orderBy("model", "user_id"))

    def export_model_lines(model: str) -> DataFrame:
        path = sink_lists(
            rec_lists.where(F.col("model") == model), result_path(output, model, k)
        )
        return spark.read.text(path).select(
            F.lit(model).alias("model"), F.expr("value AS line")
        )

    actions = [
        partial(export_model_lines, row.model)
        for row in collect_bounded(models.frame, "models")
    ]
    empty_df = create_literal_table(spark, "model string, line string")
    exported_lines = union_all([empty_df, *run_concurrently(spark, actions)])
    return exported_lines.withColumn("tokens", split_on_spaces("line")).select(
        "model",
        F.expr("tokens[0]")
        .cast(users.frame.schema["user_id"].dataType)
        .alias("user_id"),
        "line",
        F.expr("size(tokens) - 1L AS n_recommended"),
    )
