"""Data quality checks for edge files, holdout splits and saved recommendation lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.functions.tokens import is_blank
from acquaint.operators.graph import symmetrize_edges
from acquaint.plans.joins import fan_out, lookup_join
from acquaint.plans.lineage import checkpoint
from acquaint.plans.sizes import measure
from acquaint.sources.scans import parse_integer_edges, parse_string_edges


def audit_edge_lines(lines: DataFrame) -> DataFrame:
    """Count, per file, the lines that the string and integer parsers reject or parse differently."""
    string_edges = parse_string_edges(lines).selectExpr(
        "file_name", "line", "src AS first", "dst AS second"
    )
    parsed = parse_integer_edges(string_edges).withColumn("is_blank", is_blank("line"))
    both_accepted = "second IS NOT NULL AND src IS NOT NULL AND dst IS NOT NULL"
    values_differ = "first != string(src) OR second != string(dst)"
    return parsed.groupBy("file_name").agg(
        F.expr("count(*) AS n_lines"),
        F.expr("count_if(is_blank) AS n_blank"),
        F.expr("count_if(second IS NULL) AS string_rejected"),
        F.expr("count_if(src IS NULL OR dst IS NULL) AS integer_rejected"),
        F.expr(f"count_if({both_accepted} AND ({values_differ})) AS n_differing"),
    )


def audit_holdout(truth: DataFrame, edges: DataFrame) -> DataFrame:
    """Flag held-out pairs that leak into ``edges``, have an unknown user or are in multiple splits."""
    pair_cols = ["user_id", "friend_id"]
    held_out = checkpoint(
        truth.dropna(subset=pair_cols)
        .groupBy("split_name", *pair_cols)
        .agg(F.expr("count(*) AS copies"))
        .selectExpr(
            "*", "least(user_id, friend_id) AS a", "greatest(user_id, friend_id) AS b"
        )
    )
    split_overlap = held_out.groupBy("a", "b").agg(
        F.expr("min(split_name) != max(split_name) AS in_other_split")
    )
    symmetric_edges = measure(
        symmetrize_edges(edges).toDF(*pair_cols, "listed", "listed_back")
    )
    known_users = measure(symmetric_edges.frame.select("user_id").distinct())

    joined = lookup_join(
        held_out.join(split_overlap, ["a", "b"]), symmetric_edges, pair_cols, "left"
    )
    for id_col in pair_cols:
        joined = lookup_join(
            joined,
            known_users.view(f"user_id AS {id_col}", f"true AS has_{id_col}"),
            [id_col],
            "left",
        )
    return joined.selectExpr(
        "split_name",
        *pair_cols,
        "copies",
        "listed IS TRUE AS forward_leak",
        "listed_back IS TRUE AS reverse_leak",
        "(has_user_id AND has_friend_id) IS NOT TRUE AS unknown_end",
        "in_other_split",
    )


def audit_saved_lists(saved: DataFrame) -> DataFrame:
    """Count, per file, lists that are too short, include their user, have duplicates or conflict.

    ``saved`` is the output of ``parse_saved_lists``. Files with an invalid name are skipped. Each
    list is compared with the file that has the largest k for the same split and algorithm. It
    conflicts if its user appears in that file but it is not a prefix of any of their lists there.
    """
    series_keys = ["split_name", "algo"]
    user_keys = ["split_name", "algo", "user_id"]
    lists = checkpoint(
        saved.where("k IS NOT NULL")
        .groupBy(*saved.columns)
        .agg(F.expr("count(user_id) AS copies"))
    )
    max_k = lists.groupBy(*series_keys).agg(F.expr("max(k) AS k"))
    reference_lists = lookup_join(
        lists.where("copies > 0"), max_k, [*series_keys, "k"], "left_semi"
    )
    # Truncate the reference lists to each observed length so the prefix check is an equi-join.
    lengths = checkpoint(
        lists.selectExpr(*user_keys, "array_size(listed) AS length").dropna().distinct()
    )
    prefixes = fan_out(
        lengths, reference_lists.select(*user_keys, "listed"), user_keys, user_keys
    ).selectExpr(
        *user_keys, "slice(listed, 1, length) AS listed", "true AS is_beginning"
    )
    reference_users = (
        reference_lists.select(*user_keys)
        .distinct()
        .selectExpr("*", "true AS is_present")
    )

    flagged = lookup_join(lists, reference_users, user_keys, "left")
    flagged = flagged.join(prefixes.distinct(), [*user_keys, "listed"], "left")
    checks = {
        "n_short": "size(listed) < k",
        "n_self": "array_contains(listed, user_id)",
        "n_repeating": "size(array_distinct(listed)) < size(listed)",
        "n_contradicting": "is_present AND is_beginning IS NULL",
    }
    return flagged.groupBy("file_name").agg(
        F.expr("sum(copies) AS n_lines"),
        F.expr("count(DISTINCT user_id) AS n_users"),
        *(
            F.expr(f"sum(if({condition}, copies, 0)) AS {name}")
            for name, condition in checks.items()
        ),
    )
