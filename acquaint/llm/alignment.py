"""Align the tokens of two tokenizers, as needed for cross-tokenizer distillation.

A text is split into groups at the byte offsets where a token of A and a token of B both end. A
token of A is linked to a token of B if their byte spans overlap. Counting links over the corpus
shows which ids of A most often correspond to each id of B.

``align_tokens`` is the expensive step, so persist its result; the other functions read its
``alignment`` column. All of them return an empty table for empty input, and pass other columns
through unless a result column replaces them.
"""

from collections.abc import Callable, Iterator
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acquaint.llm.expressions import (
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from acquaint.llm.skew import join_results
from acquaint.llm.tasks import BATCH_BYTES, prepare_workers, iter_text_chunks
from acquaint.llm.token_spans import (
    ID_SHIFT,
    IS_B,
    OPENS_GROUP,
    RECORD_DTYPE,
    SIZE_LIMIT,
    SIZE_SHIFT,
    TokenizerPair,
    aligner_for,
    flatten_binary,
    to_binary_array,
)
from acquaint.llm.words import lengths_to_offsets
from acquaint.plans.lineage import spool
from acquaint.plans.sizes import MeasuredTable, measure
from acquaint.settings import BROADCAST_BYTES

TOKENS_SCHEMA = (
    "a_ids array<int>, a_ends array<int>, b_ids array<int>, b_ends array<int>"
)
SCORES_SCHEMA = "groups string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"

# A pair of ids is packed into one 64-bit integer, with the id of A in the high bits.
ID_BITS = 32
COUNTED_PAIR_BYTES = 24

# Number of distinct pairs a task buffers before flushing their counts.
MAX_BUFFERED_PAIRS = 1 << 20

# Separator before an id in ``groups``, indexed by its record's two flags. The last starts a text.
SEPARATORS = (",", ";", ",", "|", "")


def align_tokens(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Append the ``alignment`` of each full ``text``, in the format described in ``token_spans``.

    Both tokenizers encode the text with a leading space, treating special token strings as plain
    text. A text has no tokens if it is null or empty, or if either tokenizer's tokens do not
    reproduce it. Rows are aligned independently, without deduplication or a shuffle.
    """
    prepare_workers(docs.sparkSession)
    broadcast_pair = docs.sparkSession.sparkContext.broadcast(pair)

    @F.arrow_udf("binary")
    def align_texts(texts: pa.Array) -> pa.Array:
        alignments = [
            aligner_for(broadcast_pair.value).align(chunk)
            for _, chunk in iter_text_chunks(texts, BATCH_BYTES)
        ]
        return pa.chunked_array(alignments, pa.binary()).combine_chunks()

    return with_struct_fields(
        docs, F.struct(align_texts(sanitize_text()).alias("alignment"))
    )


def unpack_tokens(aligned: DataFrame) -> DataFrame:
    """Append ``a_ids`` and ``b_ids``, with their UTF-8 end offsets ``a_ends`` and ``b_ends``."""
    return _with_computed_columns(aligned, TOKENS_SCHEMA, _TokenBatch.sides)


def count_links(aligned: DataFrame) -> DataFrame:
    """Return ``(a_id, b_id, count, is_best)`` for every pair of ids linked in any row.

    ``is_best`` marks the highest count for each ``b_id``, including ties. Duplicate rows are
    counted every time they occur.
    """
    prepare_workers(aligned.sparkSession)
    counts = (
        aligned.select("alignment")
        .mapInArrow(_count_links_in_batches, "link long, n long")
        .groupBy("link")
        .agg(F.expr("sum(n) AS count"))
        .selectExpr(
            f"int(link >> {ID_BITS}) a_id", f"int(link % {1 << ID_BITS}) b_id", "count"
        )
    )
    # Each window partition holds at most one row per id of A.
    return counts.selectExpr(
        "*", "count = max(count) OVER (PARTITION BY b_id) AS is_best"
    )


def score_alignments(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Append each row's ``groups``, its sizes, and link frequency scores based on ``count_links``.

    ``groups`` lists the ids in the format ``a1,a2|b1;a3|b2,b3``. The sizes are ``n_a``, ``n_b``,
    ``n_groups`` and ``n_links``. ``n_best`` counts the links whose pair is marked ``is_best``, and
    ``count_sum`` sums the counts of all links. Pairs missing from ``counts`` contribute nothing,
    and a text without tokens gets zeros.

    The most frequent pairs are broadcast, up to the session's broadcast limit. Any remaining pairs
    are looked up with a join; they are rare, so they do not create hot keys.
    """
    spark = aligned.sparkSession
    score_exprs = ["bigint(is_best) AS n_best", "count AS count_sum"]
    link_sql = f"(bigint(a_id) << {ID_BITS}) + b_id AS link"
    pairs = measure(counts.selectExpr(link_sql, *score_exprs), spool)
    max_broadcast_rows = BROADCAST_BYTES.of(spark) // COUNTED_PAIR_BYTES
    frequent_pairs = pairs.frame.orderBy(F.desc("count_sum"), "link").limit(
        max_broadcast_rows
    )
    lookup = _PairCountLookup(
        (pairs.frame if pairs.rows <= max_broadcast_rows else frequent_pairs).toArrow()
    )
    broadcast_lookup = spark.sparkContext.broadcast(lookup)

    def compute_scores(tokens: _TokenBatch) -> list[pa.Array | np.ndarray]:
        return [tokens.groups(), *tokens.sizes(), *broadcast_lookup.value.sums(tokens)]

    if pairs.rows <= max_broadcast_rows:
        return _with_computed_columns(aligned, SCORES_SCHEMA, compute_scores)
    join_key = F.unhex(F.sha1("alignment"))
    rare_sums_column = unique_column_name(aligned, "rest")
    keyed = aligned.select(join_key.alias("key"), "alignment")
    rare_links = _with_computed_columns(
        keyed,
        "links array<long>",
        lambda tokens: [broadcast_lookup.value.unknown(tokens)],
    )
    joined = join_results(
        aligned, join_key, _sum_rare_link_counts(rare_links, pairs), rare_sums_column
    )
    totals = {
        name: F.expr(f"{name} + coalesce({rare_sums_column}.{name}, 0)")
        for name in ("n_best", "count_sum")
    }
    return (
        _with_computed_columns(joined, SCORES_SCHEMA, compute_scores)
        .withColumns(totals)
        .drop(rare_sums_column)
    )


def _sum_rare_link_counts(rare_links: DataFrame, pairs: MeasuredTable) -> MeasuredTable:
    """Sum ``n_best`` and ``count_sum`` over the rare ``links`` of each distinct alignment."""
    deduplicated = rare_links.where("size(links) > 0").select("key", "links").distinct()
    sums = F.expr("struct(sum(n_best) AS n_best, sum(count_sum) AS count_sum) AS value")
    links_with_counts = deduplicated.selectExpr("key", "explode(links) AS link").join(
        pairs.frame, "link"
    )
    return measure(links_with_counts.groupBy("key").agg(sums), spool)


class _TokenBatch:
    """The concatenated token records of a batch of alignments."""

    def __init__(self, alignments: pa.Array):
        offsets, data = flatten_binary(alignments)
        self._records = np.frombuffer(data, RECORD_DTYPE)
        self._bounds = offsets // RECORD_DTYPE.itemsize
        self._ids = (self._records >> ID_SHIFT).view(np.int32)
        self._flags = self._records.astype(np.uint8) & (IS_B | OPENS_GROUP)
        self._is_b, self._leads = self._flags >= IS_B, self._flags == OPENS_GROUP

    @cached_property
    def links(self) -> np.ndarray:
        """The packed id pair of each link.

        Every token except the first in its group links to the other tokenizer's most recent token.
        """
        b_counts = np.cumsum(self._is_b, dtype=np.int32)
        a_counts = np.arange(1, len(b_counts) + 1, dtype=np.int32) - b_counts
        a_ids, b_ids = (
            self._ids.compress(mask).take(running_counts.compress(~self._leads) - 1)
            for mask, running_counts in (
                (~self._is_b, a_counts),
                (self._is_b, b_counts),
            )
        )
        return (a_ids.astype(np.int64) << ID_BITS) + b_ids

    @cached_property
    def link_bounds(self) -> np.ndarray:
        """The offsets of each text in ``links``."""
        return self._bounds - self._among(self._leads)

    def sizes(self) -> list[np.ndarray]:
        """Return the number of A tokens, B tokens, groups and links in each text."""
        n_b = np.diff(self._among(self._is_b))
        n_links = np.diff(self.link_bounds)
        return [
            np.diff(self._bounds) - n_b,
            n_b,
            np.diff(self._bounds) - n_links,
            n_links,
        ]

    def sides(self) -> list[pa.Array]:
        """Return the columns of ``TOKENS_SCHEMA``: each tokenizer's ids and end offsets."""
        columns = []
        for mask in (~self._is_b, self._is_b):
            byte_offsets = lengths_to_offsets(
                (self._records[mask] >> SIZE_SHIFT) % SIZE_LIMIT
            )
            text_offsets = self._among(mask)
            end_offsets = byte_offsets[1:] - np.repeat(
                byte_offsets[text_offsets[:-1]], np.diff(text_offsets)
            )
            columns += [
                _lists(self._ids[mask], text_offsets),
                _lists(end_offsets.astype(np.int32), text_offsets),
            ]
        return columns

    def groups(self) -> pa.Array:
        """Format each text's token ids as a string, group by group."""
        separator_indices = self._flags.copy()
        separator_indices[self._bounds[self._bounds < len(separator_indices)]] = (
            SEPARATORS.index("")
        )
        order = np.argsort(
            2 * np.cumsum(self._leads, dtype=np.int32) + self._is_b, kind="stable"
        )
        id_strings = _build_id_strings(int(self._ids.max(initial=0)).bit_length())
        offsets, data = flatten_binary(
            id_strings.take(
                (self._ids * len(SEPARATORS) + separator_indices).take(order)
            )
        )
        return to_binary_array(data, offsets[self._bounds]).view(pa.string())

    def _among(self, mask: np.ndarray) -> np.ndarray:
        return np.searchsorted(np.flatnonzero(mask), self._bounds)


class _PairCountLookup:
    """A lookup table from packed id pair to its ``n_best`` and ``count_sum`` contributions."""

    def __init__(self, pairs: pa.Table):
        self._index = pd.Index(pairs["link"].to_numpy())
        self._terms = [
            np.append(pairs[name].to_numpy(), 0) for name in ("n_best", "count_sum")
        ]

    def sums(self, tokens: _TokenBatch) -> list[np.ndarray]:
        """Return ``n_best`` and ``count_sum`` for each text."""
        row_indices = self._index.get_indexer(tokens.links)
        return [
            np.diff(lengths_to_offsets(terms.take(row_indices))[tokens.link_bounds])
            for terms in self._terms
        ]

    def unknown(self, tokens: _TokenBatch) -> pa.Array:
        """Return each text's links that are missing from the lookup table."""
        missing_indices = np.flatnonzero(self._index.get_indexer(tokens.links) < 0)
        return _lists(
            tokens.links[missing_indices],
            np.searchsorted(missing_indices, tokens.link_bounds),
        )


def _with_computed_columns(
    aligned: DataFrame, schema: str, compute: Callable[[_TokenBatch], list]
) -> DataFrame:
    """Append the columns of ``schema`` by applying ``compute`` to each batch of alignments."""
    prepare_workers(aligned.sparkSession)
    struct_type = StructType.fromDDL(schema)

    @F.arrow_udf(struct_type)
    def compute_columns(alignments: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            compute(_TokenBatch(alignments)), struct_type.names
        )

    return with_struct_fields(aligned, compute_columns("alignment"))


def _count_links_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered_counts = empty_table = pa.schema(
        {"link": pa.int64(), "n": pa.int64()}
    ).empty_table()
    for batch in batches:
        batch_counts = pc.value_counts(_TokenBatch(batch["alignment"]).links).flatten()
        combined = pa.concat_tables(
            [buffered_counts, pa.table(batch_counts, schema=empty_table.schema)]
        )
        buffered_counts = combined.group_by("link", use_threads=False).aggregate(
            [("n", "sum")]
        )
        buffered_counts = buffered_counts.select(["link", "n_sum"]).rename_columns(
            empty_table.column_names
        )
        if len(buffered_counts) > MAX_BUFFERED_PAIRS:
            yield from buffered_counts.to_batches()
            buffered_counts = empty_table
    yield from buffered_counts.to_batches()


@cache
def _build_id_strings(bits: int) -> pa.Array:
    return pa.array(
        [
            f"{separator}{token_id}"
            for token_id in range(1 << bits)
            for separator in SEPARATORS
        ],
        pa.binary(),
    )


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
