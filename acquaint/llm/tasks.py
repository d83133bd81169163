"""Run NumPy code over texts in Spark tasks, in chunks of bounded size."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from acquaint.llm.expressions import sanitize_text, with_struct_fields

CHUNK_BYTES = 1 << 20

# Arrow batches default to at most 64 MiB, and the JVM and Python each hold several copies.
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * CHUNK_BYTES

Item = TypeVar("Item")


def prepare_workers(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures it.

    Also adds this package to the PYTHONPATH of local workers; on a cluster, use ``--py-files``.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield ``(row slice, whole texts)`` chunks of about ``chunk_bytes``; see ``sanitize_text``."""
    lengths = pc.binary_length(texts).to_numpy()
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    boundaries = [
        *np.flatnonzero(np.diff(starts // chunk_bytes, prepend=-1)).tolist(),
        len(texts),
    ]
    for row_slice in map(slice, boundaries, boundaries[1:]):
        yield row_slice, texts[row_slice].to_pylist()


def batch_by_size(
    sized_items: Iterable[tuple[Item, int]], limit: int = BATCH_BYTES
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its total size reaches ``limit``."""
    batch, total_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        total_size += size
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def with_text_results(
    docs: DataFrame,
    schema: str,
    compute: Callable[[list[str]], Sequence[tuple]],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Append the columns in ``schema``; ``compute`` maps a list of texts to one row per text.

    Only the ``text`` column is serialized to Python, and no shuffle is needed.
    """
    prepare_workers(docs.sparkSession)
    spark_type = StructType.fromDDL(schema)
    arrow_type = pa.struct(to_arrow_schema(spark_type))

    @F.arrow_udf(spark_type)
    def text_results(texts: pa.Array) -> pa.Array:
        arrays = [
            pa.array(compute(chunk), arrow_type)
            for _, chunk in iter_text_chunks(texts, chunk_bytes)
        ]
        return pa.chunked_array(arrays, arrow_type).combine_chunks()

    return with_struct_fields(docs, text_results(sanitize_text()))
