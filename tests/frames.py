"""Small sample graphs and DataFrame helpers for tests with exact expected results."""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def parse_arcs(text: str) -> list[tuple[int, int]]:
    """Parse arcs from tokens such as ``1>2``; ``1-2`` adds both directions."""
    arcs = []
    for token in text.split():
        src, dst = map(int, token.replace("-", ">").split(">"))
        arcs += [(src, dst), (dst, src)] if "-" in token else [(src, dst)]
    return arcs


# 0 has no in-arc, 5 has no out-arc, and 7 and 8 form a separate connected component.
DIRECTED_ARCS = parse_arcs("0>1 0>3 1>2 1-3 1>4 2>3 2>4 2>5 3>5 4>5 7-8")
SOCIAL_ARCS = parse_arcs("1-2 1-3 2-3 2-4 3-4 3-5 4-6 5-6")
# Contains one duplicate arc and one self-loop.
MULTIGRAPH_ARCS = parse_arcs("1>2 1>2 1>3 2>4 3>3 3>4")


def frame(spark: SparkSession, schema: str, data: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and a list of rows."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.fieldNames(), row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_edges_df(
    spark: SparkSession, arcs: list[tuple], id_type: str = "bigint"
) -> DataFrame:
    """Create an edge DataFrame with ids of the given type."""
    edges = frame(spark, "src bigint, dst bigint", arcs)
    return edges.selectExpr(f"{id_type}(src) AS src", f"{id_type}(dst) AS dst")


def make_users_df(
    spark: SparkSession, users: list[int], id_type: str = "bigint"
) -> DataFrame:
    """Create a DataFrame of target users with ids of the given type."""
    targets = frame(spark, "user_id bigint", [(user,) for user in users])
    return targets.selectExpr(f"{id_type}(user_id) AS user_id")


def make_star_graph(spark: SparkSession, num_leaves: int) -> DataFrame:
    """Create a star graph with an arc to user 0 from each of the users 1 to ``num_leaves``."""
    return spark.range(1, num_leaves + 1).selectExpr(
        "id AS src", f"id DIV {num_leaves + 1} AS dst"
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sorted(tuple(row) for row in df.select(*columns or "*").collect())


def lists(recs: DataFrame, item: str = "candidate_id") -> dict[int, list[tuple]]:
    """Collect each user's ``(id, score)`` pairs in rank order, with ids as integers."""
    recs_by_user = {}
    for user, _, candidate, score in rows(recs, "user_id", "rank", item, "score"):
        recs_by_user.setdefault(int(user), []).append((int(candidate), score))
    return recs_by_user


def write_text(path: Path, *lines: str) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_text(output_dir: Path) -> list[str]:
    """Read the lines of a Spark output directory in part-file order."""
    part_files = sorted(output_dir.glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").splitlines()
    ]
