"""Exact top-k search by inner product in a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

Each block of rows stores one bitmap per bit of each quantised attribute. Query scores are computed
as a sum of shifted bitmaps, 64 rows per machine word, and the top rows are selected by scanning the
result from the most significant bit. If the measured query table is small, it is broadcast to avoid
shuffling the index. Otherwise, large query batches are matched to blocks with an equi-join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.arguments import require_positive
from acquaint.llm.tasks import BATCH_BYTES, prepare_workers
from acquaint.plans.lineage import observed, spool
from acquaint.plans.ordering import top_per_group
from acquaint.plans.sizes import measure
from acquaint.settings import get_partition_count

WORD_BITS = 64

# Keeping codes below this limit ensures that their differences fit in a 64-bit integer.
CODE_LIMIT = 2.0**62
MAX_SCORE = 2**63 - 1

BLOCK_SCHEMA = "block long, ids binary, minima array<long>, n_slices int, slices binary"


def quantize(vectors: DataFrame, scale: float = 1024) -> DataFrame:
    """Return ``(vec_id, codes)`` with each ``embedding`` component mapped to ``floor(scale * x)``.

    Rows are dropped if their id or vector is null, or if any component is null, non-finite or too
    large for an integer code. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * float(scale))
    is_in_range = F.forall(scaled, lambda x: F.abs(x) < CODE_LIMIT)
    valid_df = vectors.where(F.col("vec_id").isNotNull() & is_in_range)
    codes = F.transform(scaled, lambda x: F.floor(x)).alias("codes")
    return valid_df.select(F.col("vec_id").cast("long"), codes)


def build_index(vectors: DataFrame, block_cells: int = 1 << 20) -> DataFrame:
    """Index quantised ``(vec_id, codes)`` rows in blocks of about ``block_cells`` components.

    The result has one row per block and can be stored like any other table. Input rows are
    deduplicated and shorter vectors are zero-padded. Empty input produces no blocks.
    """
    require_positive(block_cells=block_cells)
    prepare_workers(vectors.sparkSession)
    distinct_df = vectors.select("vec_id", "codes").distinct()
    spooled_df, metrics = observed(
        distinct_df, spool, n_rows="count(*)", width="max(size(codes))"
    )
    n_blocks = metrics["n_rows"] * (metrics["width"] or 1) // block_cells + 1
    blocked_df = spooled_df.withColumn(
        "block", F.expr(f"pmod(xxhash64(vec_id, codes), {n_blocks})")
    )
    blocked_df = blocked_df.repartition(
        get_partition_count(vectors.sparkSession), "block"
    )
    return spool(
        blocked_df.groupBy("block").applyInArrow(_bit_slice_block, BLOCK_SCHEMA)
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 10, batch_queries: int = 8_192
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` highest inner products.

    ``queries`` holds quantised ``(vec_id, codes)`` rows. Vectors with the query's own id are
    excluded, and ties are broken by the smaller id. A query with fewer than ``k`` candidates returns
    all of them. Queries are deduplicated, and distinct queries with the same id share one ranking.
    Scores are clamped to the 64-bit range. An empty index or query table returns no rows.
    """
    require_positive(k=k, batch_queries=batch_queries)
    prepare_workers(index.sparkSession)
    distinct_queries = measure(queries.select("vec_id", "codes").distinct(), spool)
    n_batches = (
        max(
            distinct_queries.rows // batch_queries, distinct_queries.size // BATCH_BYTES
        )
        + 1
    )
    batch_id = F.expr(f"pmod(xxhash64(vec_id, codes), {n_batches}) AS batch")
    query_list = F.expr("collect_list(struct(vec_id, codes)) AS queries")
    batches_df = distinct_queries.frame.groupBy(batch_id).agg(query_list)
    blocks_df = index.withColumn(
        "batch", F.expr(f"explode(sequence(0L, {n_batches - 1}))")
    )
    if distinct_queries.is_small:
        tiles_df = blocks_df.join(F.broadcast(batches_df), "batch")
    else:
        max_block_id = index.agg(F.max("block")).first()[0] or 0
        join_keys = ["block", "batch"]
        n_partitions = get_partition_count(index.sparkSession)
        batches_df = batches_df.withColumn(
            "block", F.expr(f"explode(sequence(0L, {max_block_id}))")
        )
        tiles_df = blocks_df.repartition(n_partitions, *join_keys).join(
            batches_df.repartition(n_partitions, *join_keys), join_keys
        )

    def search_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for row_idx in range(batch.num_rows):
                yield _search_tile(batch.slice(row_idx, 1).to_pylist()[0], k)

    candidates_df = tiles_df.mapInArrow(
        search_partition, "query_id long, vec_id long, score long"
    )
    top_k_df = top_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return top_k_df.selectExpr("query_id", "int(rank) AS rank", "vec_id", "score")


def weighted_sum(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted sum of ``slices[attribute, bit]`` as bitmaps, least significant first.

    Attributes with a negative weight are complemented, which adds the same constant offset to
    every row. Each set bit of a weight contributes a shifted copy of the attribute's slices.
    """
    n_words = slices.shape[2]
    signed_slices = np.where((weights < 0)[:, None, None], ~slices, slices)
    magnitudes = np.abs(weights)
    shifts = range(int(magnitudes.max(initial=0)).bit_length())
    attributes_by_shift = [np.flatnonzero(magnitudes >> shift & 1) for shift in shifts]

    sum_slices, carries = [], []
    while carries or len(sum_slices) < len(shifts) + slices.shape[1] - 1:
        terms = [
            signed_slices[attributes, len(sum_slices) - shift]
            for shift, attributes in enumerate(attributes_by_shift)
            if 0 <= len(sum_slices) - shift < slices.shape[1]
        ]
        bitmap, carries = _carry_save_add(
            [np.zeros((1, n_words), np.uint64), *terms, *carries]
        )
        sum_slices.append(bitmap)
    return np.array(sum_slices, np.uint64).reshape(-1, n_words)


def select_top_k_rows(
    sum_slices: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` rows with the highest sums in the ``candidates`` bitmap.

    Slices are scanned from the most significant bit, tracking rows known to be in the top ``k`` and
    rows still tied at the cutoff. Rows tied after the last slice have exactly equal sums, so the
    remaining positions are filled in row order.
    """
    selected = np.zeros_like(candidates)
    tied = candidates
    for bitmap in sum_slices[::-1]:
        tentative = selected | (tied & bitmap)
        if np.bitwise_count(tentative).sum() > k:
            tied = tied & bitmap
        else:
            selected, tied = tentative, tied & ~bitmap
    return np.concatenate([_bitmap_to_indices(selected), _bitmap_to_indices(tied)])[:k]


def _carry_save_add(addends: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal significance with carry-save adders; return the sum bit and carries."""
    stack, carries = np.concatenate(addends), []
    while len(stack) > 2:
        n_adders = len(stack) // 3
        a = stack[:n_adders]
        b = stack[n_adders : 2 * n_adders]
        c = stack[2 * n_adders : 3 * n_adders]
        a_xor_b = a ^ b
        carries.append((a & b) | (a_xor_b & c))
        c ^= a_xor_b
        stack = stack[2 * n_adders :]
    if len(stack) == 2 and (carry := stack[:1] & stack[1:]).any():
        carries.append(carry)
    return np.bitwise_xor.reduce(stack), carries


def _bit_slice_block(block: pa.Table) -> pa.Table:
    """Sort a block by id and bit-slice each attribute as an offset from its block minimum."""
    block = block.sort_by("vec_id")
    lengths = pc.list_value_length(block["codes"]).to_numpy()
    values = np.zeros((len(lengths), lengths.max()), np.int64)
    values[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        block["codes"]
    ).to_numpy()
    minima = values.min(axis=0)
    values = (values - minima).T
    n_slices = max(int(values.max(initial=0)).bit_length(), 1)
    slices = np.stack(
        [_pack_bitmaps(values >> bit & 1) for bit in range(n_slices)], axis=1
    )
    return pa.table(
        {
            "block": block["block"][:1],
            "ids": [block["vec_id"].to_numpy().astype("<i8").tobytes()],
            "minima": pa.array([minima], pa.list_(pa.int64())),
            "n_slices": pa.array([n_slices], pa.int32()),
            "slices": [slices.tobytes()],
        }
    )


def _search_tile(tile: dict, k: int) -> pa.RecordBatch:
    ids = np.frombuffer(tile["ids"], "<i8")
    minima = np.array(tile["minima"], np.int64)
    shape = (len(minima), tile["n_slices"], -(-len(ids) // WORD_BITS))
    slices = np.frombuffer(tile["slices"], np.uint64).reshape(shape)
    maxima = minima.astype(object) + (1 << tile["n_slices"]) - 1

    results = []
    for query in tile["queries"]:
        weights = np.zeros(len(minima), np.int64)
        weights[: len(query["codes"])] = query["codes"][: len(minima)]
        sum_slices = weighted_sum(slices, weights)
        top_rows = select_top_k_rows(
            sum_slices, _pack_bitmaps(ids != query["vec_id"]), k
        )
        bits = sum_slices.view(np.uint8)[:, top_rows // 8] >> top_rows % 8 & 1
        sums = (bits.astype(object) << np.arange(len(bits), dtype=object)[:, None]).sum(
            axis=0
        )
        offset = weights.astype(object) @ np.where(weights < 0, maxima, minima)
        scores = (sums + offset).clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)
        results.append([np.full(len(top_rows), query["vec_id"]), ids[top_rows], scores])
    return pa.record_batch(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _pack_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padded = np.zeros(
        (*bits.shape[:-1], -(-bits.shape[-1] // WORD_BITS) * WORD_BITS), np.uint8
    )
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
