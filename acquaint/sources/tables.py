"""Schemas and I/O for the standard tables, each stored as ``NAME.parquet`` in the data folder."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, IntegralType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from acquaint.sources.files import reserve_output_dir, overwrite_writer

SCHEMAS = {
    "edges": "src bigint, dst bigint, weight double, added_at timestamp",
    "heldout_links": "user_id bigint, friend_id bigint, split_name string",
    "candidate_scores": "user_id bigint, candidate_id bigint, model string, score double",
    "target_users": "user_id bigint",
    "run_settings": (
        "run_id bigint, program string, split_name string, alpha double, iterations int, k int"
    ),
    "link_events": (
        "event_id bigint, src bigint, dst bigint, kind string, "
        "event_time timestamp, arrived_at timestamp"
    ),
    "rec_requests": (
        "request_id bigint, user_id bigint, k int, requested_at timestamp, arrived_at timestamp"
    ),
    "suggestions": (
        "suggestion_id bigint, user_id bigint, candidate_id bigint, "
        "shown_at timestamp, accepted boolean"
    ),
    "edge_lines": "file_name string, line string",
    "heldout_lines": "split_name string, line string",
    "saved_list_lines": "file_name string, line string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` as a Parquet table and return a DataFrame that reads it back."""
    overwrite_writer(frame).parquet(reserve_output_dir(frame.sparkSession, path))
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def create_literal_table(
    spark: SparkSession,
    schema: StructType | str,
    rows: Sequence[Mapping[str, object]] = (),
) -> DataFrame:
    """Create a small DataFrame from ``rows``, empty by default. Missing values are null."""
    struct = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def require_columns(frame: DataFrame, table_name: str, *columns: str) -> None:
    """Raise ``ValueError`` if ``frame`` is missing any of ``columns``."""
    missing = [name for name in columns if name not in frame.columns]
    if missing:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing)}")


def resolve_id_type(frame: DataFrame, table_name: str, *id_cols: str) -> DataType:
    """The one integer or string type of the id columns; raise ``ValueError`` if there is none."""
    require_columns(frame, table_name, *id_cols)
    id_type, *other_types = {frame.schema[name].dataType for name in id_cols}
    if other_types or not isinstance(id_type, (IntegralType, StringType)):
        raise ValueError(
            f"{' and '.join(id_cols)} of {table_name} must share an integer or string type"
        )
    return id_type
