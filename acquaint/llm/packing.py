"""Pack documents into training sequences, splitting only those that exceed the sequence length.

``tokenize_into_pieces`` tokenises the documents, ``pack_pieces`` assigns each piece to a sequence
using best-two-fit bin packing (Friesen and Langston, 1991), and ``assemble_sequences``
concatenates the token ids of each sequence.
"""

from bisect import bisect_right, insort
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.arguments import require_positive
from acquaint.llm.expressions import unique_column_name, sanitize_text
from acquaint.llm.tasks import prepare_workers, iter_text_chunks
from acquaint.llm.tokenization import encoder_for
from acquaint.plans.lineage import observed, spool

SEQUENCE_TOKENS = 1024
TOKEN_ID_DTYPE = np.dtype("<u4")

# Unused space tolerated per sequence, as a fraction of capacity. Each value is tried on each shard.
GAP_TOLERANCES = (0, 1 / 128, 1 / 16)

PIECE_SCHEMA = pa.schema(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id`` and return ``(doc_id, piece, start, length, ids)``.

    Documents are never truncated. Those longer than ``capacity`` tokens are split so that every
    piece except the first is full. ``ids`` holds little-endian unsigned 32-bit integers. Null or
    empty text produces only ``eos_id``. Rows are processed independently, including duplicates and
    null ids; other columns are ignored. The tokenizer file is read on the driver and broadcast to
    the executors. Empty input returns an empty DataFrame.
    """
    require_positive(capacity=capacity)
    prepare_workers(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    eos_suffix = np.array([eos_id], TOKEN_ID_DTYPE)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_broadcast.value)
        for batch in batches:
            for row_range, texts in iter_text_chunks(batch["text"]):
                row_indices, pieces = [], []
                for row_idx, text in enumerate(texts, row_range.start):
                    ids = np.concatenate(
                        [encoder.encode(text), eos_suffix], dtype=TOKEN_ID_DTYPE
                    )
                    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                    for piece_idx, (start, end) in enumerate(zip([0, *ends], ends)):
                        row_indices.append(row_idx)
                        pieces.append(
                            (piece_idx, start, end - start, ids[start:end].tobytes())
                        )
                result = pa.record_batch(list(zip(*pieces)), schema=PIECE_SCHEMA)
                yield result.add_column(0, "doc_id", batch["doc_id"].take(row_indices))

    text_df = docs.select("doc_id", sanitize_text())
    id_type = text_df.schema["doc_id"].dataType.simpleString()
    return text_df.mapInArrow(
        tokenize_batches,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = 32_768
) -> DataFrame:
    """Append each piece's ``sequence_id`` and ``offset``, with no gaps between pieces.

    A piece whose ``length`` equals ``capacity`` forms its own sequence. Shorter pieces are
    hash-partitioned into shards of about ``shard_pieces`` rows, which are packed in parallel using
    only their lengths; this costs about one partially filled sequence per shard. Each row gets its
    own position, including duplicates, and ties in length are broken by row order. Both columns are
    null if ``length`` is null or not between 1 and ``capacity``. Other columns pass through unless
    overwritten by an output column. Empty input returns an empty DataFrame.
    """
    require_positive(capacity=capacity, shard_pieces=shard_pieces)
    prepare_workers(pieces.sparkSession)
    row_id_col = unique_column_name(pieces, "row_id")
    is_short = f"length BETWEEN 1 AND {capacity - 1}"
    indexed_df = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    materialized_df, metrics = observed(
        indexed_df, spool, short=f"count_if({is_short})"
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity)

    shard_expr = (
        f"pmod(xxhash64({row_id_col}), {metrics['short'] // shard_pieces + 1}) AS shard"
    )
    assignments = (
        materialized_df.where(is_short)
        .selectExpr(f"{row_id_col} AS row", "bigint(length) AS length", shard_expr)
        .groupBy("shard")
        .applyInArrow(pack_shard, "row long, sequence_id long, offset long")
        .withColumnRenamed("row", row_id_col)
    )
    is_full = F.col("length") == capacity
    full_or_invalid_df = materialized_df.where(f"({is_short}) IS NOT TRUE").withColumns(
        {
            "sequence_id": F.when(is_full, F.col(row_id_col)),
            "offset": F.when(is_full, F.expr("0L")),
        }
    )
    return full_or_invalid_df.unionByName(
        materialized_df.where(is_short).join(assignments, row_id_col)
    ).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate pieces in offset order into ``(sequence_id, n_tokens, ids, doc_ids, offsets)``."""
    sorted_parts_expr = "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"
    sequences = packed_df.where("sequence_id IS NOT NULL").groupBy("sequence_id")
    return sequences.agg(
        F.expr("sum(length) AS n_tokens"), F.expr(sorted_parts_expr)
    ).selectExpr(
        "sequence_id",
        "n_tokens",
        "aggregate(parts.ids, binary(''), (joined, part) -> concat(joined, part)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def best_two_fit(
    lengths: np.ndarray, capacity: int, gap_tolerance: int = 0
) -> Iterator[list[int]]:
    """Yield the piece lengths in each bin using best-two-fit bin packing.

    Each bin is filled greedily with the longest piece that fits. If it holds multiple pieces, the
    smallest is then swapped for the best-fitting pair of unpacked pieces, provided this reduces the
    gap. The swap is skipped when the gap is at most ``gap_tolerance``.
    """
    unpacked = _UnpackedPieces(lengths, capacity)
    while unpacked.lengths:
        bin_lengths, gap = [], capacity
        while length := unpacked.longest_within(gap):
            bin_lengths.append(unpacked.take(length))
            gap -= length
        if gap > gap_tolerance and len(bin_lengths) > 1:
            pair = unpacked.best_pair_within(gap + bin_lengths[-1])
            if sum(pair) > bin_lengths[-1]:
                unpacked.put_back(bin_lengths.pop())
                bin_lengths += map(unpacked.take, pair)
        yield bin_lengths


def pack_fewest_bins(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Run ``best_two_fit`` with each gap tolerance and return the packing with the fewest bins.

    Filling every small gap can exhaust the short pieces needed for the last bins.
    """
    tolerances = sorted({int(fraction * capacity) for fraction in GAP_TOLERANCES})
    return min(
        (list(best_two_fit(lengths, capacity, gap)) for gap in tolerances), key=len
    )


class _UnpackedPieces:
    """Multiset of the lengths of pieces that have not been packed yet."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self._counts = np.bincount(lengths, minlength=capacity + 1)
        self.lengths = np.flatnonzero(self._counts).tolist()

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            self.lengths.remove(length)
        return length

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self.lengths, length)
        self._counts[length] += 1

    def longest_within(self, max_length: int) -> int:
        """Return the largest available length up to ``max_length``, or 0 if there is none."""
        idx = bisect_right(self.lengths, max_length)
        return self.lengths[idx - 1] if idx else 0

    def best_pair_within(self, max_length: int) -> tuple[int, ...]:
        """Return the two lengths with the largest sum up to ``max_length``, or an empty tuple.

        Ties go to the most balanced pair, which saves the shortest pieces for other gaps.
        """
        lengths = np.flatnonzero(self._counts[:max_length])
        shorter = lengths[2 * lengths <= max_length]
        longer = lengths[np.searchsorted(lengths, max_length - shorter, "right") - 1]
        sums = (shorter + longer) * ((longer > shorter) | (self._counts[shorter] > 1))
        if not sums.any():
            return ()
        best_idx = np.flatnonzero(sums == sums.max())[-1]
        return int(longer[best_idx]), int(shorter[best_idx])


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Pack one shard, using the row id of each sequence's first piece as its ``sequence_id``."""
    row_ids_by_length = [[] for _ in range(capacity)]
    for row_id, length in sorted(
        zip(shard["row"].to_pylist(), shard["length"].to_pylist())
    )[::-1]:
        row_ids_by_length[length].append(row_id)
    assignments = {"row": [], "sequence_id": [], "offset": []}
    for bin_lengths in pack_fewest_bins(shard["length"].to_numpy(), capacity):
        row_ids = [row_ids_by_length[length].pop() for length in bin_lengths]
        assignments["row"] += row_ids
        assignments["sequence_id"] += row_ids[:1] * len(row_ids)
        assignments["offset"] += accumulate(bin_lengths[:-1], initial=0)
    return pa.table(assignments)
