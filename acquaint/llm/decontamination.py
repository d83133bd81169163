"""Detect benchmark contamination in training documents in one pass, for any benchmark size.

Each text is prefiltered for segments that are dense in benchmark shingles, and only those are
matched against items; see ``item_windows``. A single-shard benchmark is broadcast and matched
map-side. A larger one stays distributed, and each segment is routed to the shards that share a
shingle with it.
"""

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from acquaint.arguments import require_positive
from acquaint.llm.expressions import unique_column_name, text_digest, with_struct_fields
from acquaint.llm.item_windows import (
    Item,
    MatchConfig,
    Prefilter,
    BenchmarkShard,
    Segment,
    hash_words,
)
from acquaint.llm.sieves import BloomFilter
from acquaint.llm.skew import join_results
from acquaint.llm.tasks import with_text_results
from acquaint.llm.words import shingle_hashes
from acquaint.plans.joins import fan_out
from acquaint.plans.lineage import Workspace, spool
from acquaint.plans.sizes import MeasuredTable, measure

MATCH_SCHEMA = "similarity double, item_id long, start_word long, end_word long"
MATCHES_TYPE = f"array<struct<{MATCH_SCHEMA}>>"
SEGMENTS_TYPE = (
    "array<struct<first long, width int, is_whole boolean, shingles array<long>>>"
)

# Shingle IDF weights are quantised to integers, with this many steps per bit of information.
WEIGHT_STEPS = 4

# Number of 64-bit Bloom filter slots per benchmark shingle, and the cap on the total (32 MiB).
SLOTS_PER_SHINGLE, MOST_SLOTS = 4, 1 << 22


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    shard_shingles: int = 1_000_000,
) -> DataFrame:
    """Append ``contaminated``, the highest ``similarity`` and the ``matches`` for each full ``text``.

    ``benchmark`` has columns ``(item_id, text)`` and is split into shards of about
    ``shard_shingles`` shingles. ``matches`` holds the best window for each matched item (the
    earliest on ties), sorted by descending similarity. Windows are zero-based, end-exclusive word
    ranges. A text shorter than an item is treated as a single window.

    Every item with at least one word is searched for, so exclude short answers such as "yes".
    Duplicate items are each reported but count once for shingle weighting. Null or empty text is
    never contaminated, and an empty benchmark matches nothing. Rows are evaluated independently,
    including duplicates, and empty input returns an empty result. Other columns pass through unless
    a result column has the same name.
    """
    matches_col = unique_column_name(docs, "found")
    summary = F.struct(
        F.expr(f"size({matches_col}) > 0 AS contaminated"),
        F.expr(f"coalesce(array_max({matches_col}.similarity), 0) AS similarity"),
        F.expr(f"sort_array({matches_col}, false) AS matches"),
    )
    scanned_df = _with_matches(docs, matches_col, benchmark, matching, shard_shingles)
    return with_struct_fields(scanned_df, summary).drop(matches_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    shard_shingles: int = 1_000_000,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all input columns."""
    matches_col = unique_column_name(docs, "found")
    scanned_df = _with_matches(docs, matches_col, benchmark, matching, shard_shingles)
    return scanned_df.where(F.size(matches_col) == 0).drop(matches_col)


def _with_matches(
    docs: DataFrame,
    matches_col: str,
    benchmark: DataFrame,
    matching: MatchConfig,
    shard_shingles: int,
) -> DataFrame:
    """Append each document's benchmark matches as the column ``matches_col``."""
    require_positive(shard_shingles=shard_shingles)
    sc = docs.sparkSession.sparkContext
    empty_matches = F.array().cast(MATCHES_TYPE)
    with Workspace() as workspace:
        items = _BenchmarkItems(benchmark, matching)
        if not items.n_shingles:
            return docs.withColumn(matches_col, empty_matches)
        prefilter = sc.broadcast(items.screen())
        if items.n_shingles <= shard_shingles:
            match_fn = partial(
                _match_texts_locally, prefilter, sc.broadcast(items.as_one_shard())
            )
            return with_text_results(docs, f"{matches_col} {MATCHES_TYPE}", match_fn)
        matches_df = _match_segments_by_join(
            _extract_segments(docs, prefilter), items, shard_shingles
        )
        matches_by_text = measure(matches_df, workspace.keep)
    return join_results(docs, text_digest(), matches_by_text, matches_col).withColumn(
        matches_col, F.coalesce(matches_col, empty_matches)
    )


class _ShingleWeights:
    """In-memory shingle weight lookup, built from the full vocabulary of a small benchmark."""

    def __init__(self, vocabulary: pa.Table, oov_weight: int):
        vocabulary, self._foreign = vocabulary.sort_by("hash"), np.int16(oov_weight)
        self._known, self._weights = (
            vocabulary[name].to_numpy() for name in ("hash", "weight")
        )

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the weight of each shingle, defaulting to the out-of-vocabulary weight."""
        indices = self._known.searchsorted(shingles) % len(self._known)
        return np.where(
            self._known[indices] == shingles, self._weights[indices], self._foreign
        )


class _BenchmarkItems:
    """A shingled benchmark: ``rows`` of ``(item_id, width, shingles)`` and a weighted vocabulary."""

    def __init__(self, benchmark: DataFrame, matching: MatchConfig):
        self.matching = matching
        texts_df = benchmark.selectExpr("bigint(item_id) AS item_id", "text")
        shingle_fn = partial(_shingle_items, matching.shingle_words)
        items_df = with_text_results(
            texts_df, "width int, shingles array<long>", shingle_fn
        )
        self.rows = spool(items_df.where("width > 0").drop("text"))
        distinct_df = self.rows.groupBy("width", "shingles").count()
        size_exprs = [
            "min(size(shingles))",
            "max(size(shingles))",
            "sum(count * size(shingles))",
        ]
        width_stats = (
            distinct_df.groupBy("width")
            .agg(*map(F.expr, [*size_exprs, "count(*)"]))
            .collect()
        )
        self._lengths = {
            width: (min_len, max_len) for width, min_len, max_len, *_ in width_stats
        }
        self.n_shingles, n_items = (
            sum(row[idx] for row in width_stats) for idx in (-2, -1)
        )

        self.foreign_weight = int(np.rint(WEIGHT_STEPS * np.log2(1 + n_items)))
        idf_weight = F.expr(
            f"smallint(rint({WEIGHT_STEPS} * log2(1 + {n_items} / count(*)))) weight"
        )
        hashes_df = distinct_df.selectExpr("explode(array_distinct(shingles)) AS hash")
        self.vocabulary = hashes_df.groupBy("hash").agg(idf_weight)

    def screen(self) -> Prefilter:
        """Build the prefilter used to scan the corpus."""
        n_slots = min(SLOTS_PER_SHINGLE * self.n_shingles, MOST_SLOTS)
        bloom_filter = BloomFilter(
            self.rows.selectExpr("explode(shingles) AS hash"), n_slots
        )
        return Prefilter(bloom_filter.masks(), self._lengths, self.matching.least_share)

    def as_one_shard(self) -> tuple[BenchmarkShard, _ShingleWeights]:
        """Collect the benchmark to the driver as one shard. Only safe for small benchmarks."""
        weights = _ShingleWeights(self.vocabulary.toArrow(), self.foreign_weight)
        rows = _iter_rows(self.rows.toArrow(), "item_id", "width", "shingles")
        return (
            BenchmarkShard(
                [Item(*row, weights.of(row[-1])) for row in rows], self.matching
            ),
            weights,
        )


def _shingle_items(shingle_words: int, texts: list[str]) -> list[tuple]:
    hashes, word_offsets = hash_words(texts)
    widths = np.minimum(np.diff(word_offsets), shingle_words).tolist()
    shingles_by_width = {}
    for width in set(widths):
        shingles, shingle_offsets = shingle_hashes(hashes, word_offsets, max(width, 1))
        shingles_by_width[width] = np.split(
            shingles.view(np.int64), shingle_offsets[1:-1]
        )
    return [
        (width, shingles_by_width[width][row_idx])
        for row_idx, width in enumerate(widths)
    ]


def _match_texts_locally(
    screen: Broadcast, benchmark: Broadcast, texts: list[str]
) -> list[tuple]:
    (shard, weights), match_cache, results = benchmark.value, {}, []
    for segments in screen.value.stretches(texts):
        best_by_item = {}
        for segment in segments:
            cache_key = segment.is_whole, segment.shingles.tobytes()
            if cache_key not in match_cache:
                match_cache[cache_key] = shard.matches(
                    segment, weights.of(segment.shingles)
                )
            for similarity, item_id, start, end in match_cache[cache_key]:
                window = -similarity, segment.first + start, segment.first + end
                best_by_item[item_id] = min(window, best_by_item.get(item_id, window))
        results.append(
            [
                (-neg_similarity, item_id, *span)
                for item_id, (neg_similarity, *span) in best_by_item.items()
            ]
        )
    return list(zip(results))


def _extract_segments(docs: DataFrame, screen: Broadcast) -> DataFrame:
    """Return the candidate segments of each distinct text, with the text's digest as ``key``."""

    def find_segments(texts: list[str]) -> list[tuple]:
        return [
            (list(map(tuple, segments)),) for segments in screen.value.stretches(texts)
        ]

    keyed_df = docs.select(text_digest().alias("key"), "text")
    segments_df = with_text_results(
        keyed_df, f"stretches {SEGMENTS_TYPE}", find_segments
    )
    return segments_df.selectExpr("key", "inline(stretches)").distinct()


def _match_segments_by_join(
    segments_df: DataFrame, items: _BenchmarkItems, shard_shingles: int
) -> DataFrame:
    """Return a ``(key, value)`` row for each matched text, where ``value`` lists its matches."""
    n_shards = -(-items.n_shingles // shard_shingles)
    sharded_df = items.rows.selectExpr(
        "*", f"pmod(xxhash64(item_id, shingles), {n_shards}) AS shard"
    )
    shards_by_hash = sharded_df.selectExpr(
        "explode(shingles) AS hash", "shard"
    ).groupBy("hash")
    shards_by_hash = shards_by_hash.agg(F.expr("collect_set(shard) AS shards"))
    vocabulary = measure(items.vocabulary.join(shards_by_hash, "hash"), spool)
    sharded_df, segments_df = (
        _with_shingle_weights(df, vocabulary, items.foreign_weight)
        for df in (sharded_df.distinct(), segments_df)
    )

    # Salt each shard's segments into roughly shard-sized groups, and replicate the shard to each.
    routed_df = spool(
        segments_df.withColumn("shard", F.explode("shards")).drop("shards")
    )
    n_salts = F.expr(f"ceil(sum(size(shingles)) / {shard_shingles}) AS parts")
    salt_counts = measure(routed_df.groupBy("shard").agg(n_salts))
    segment_salt = "pmod(xxhash64(key, first), parts)"
    all_salts = "explode(sequence(0L, parts - 1))"
    grouped_segments, grouped_items = (
        fan_out(df, salt_counts, ["shard"])
        .withColumn("part", F.expr(salt))
        .groupBy("shard", "part")
        for df, salt in (
            (routed_df, segment_salt),
            (sharded_df.drop("shards"), all_salts),
        )
    )
    schema = StructType.fromDDL(f"key binary, {MATCH_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)
    matching = items.matching

    def match_group(segment_table: pa.Table, item_table: pa.Table) -> pa.Table:
        shard = BenchmarkShard(
            [Item(*row) for row in _iter_rows(item_table, *Item._fields)], matching
        )
        matches = [
            (key, similarity, item_id, segment[0] + start, segment[0] + end)
            for key, weights, *segment in _iter_rows(
                segment_table, "key", "weights", *Segment._fields
            )
            for similarity, item_id, start, end in shard.matches(
                Segment(*segment), weights
            )
        ]
        return pa.Table.from_struct_array(pa.array(matches, pa.struct(arrow_schema)))

    best_window = F.expr(
        "min(struct(-similarity AS lack, start_word, end_word)) AS best"
    )
    match_struct = (
        "struct(-best.lack AS similarity, item_id, best.start_word, best.end_word)"
    )
    windows_df = (
        grouped_segments.cogroup(grouped_items)
        .applyInArrow(match_group, schema)
        .groupBy("key", "item_id")
        .agg(best_window)
    )
    return windows_df.groupBy("key").agg(
        F.expr(f"collect_list({match_struct})").cast(MATCHES_TYPE).alias("value")
    )


def _with_shingle_weights(
    rows: DataFrame, vocabulary: MeasuredTable, oov_weight: int
) -> DataFrame:
    """Append the ``weights`` of each row's ``shingles`` and the ``shards`` containing any of them."""
    rows = spool(rows.withColumn("row", F.monotonically_increasing_id()))
    shingles_df = rows.selectExpr("row", "posexplode(shingles) AS (place, hash)")
    weight_expr = f"smallint(nvl(weight, {oov_weight})) AS weight"
    weights_df = (
        fan_out(shingles_df, vocabulary, ["hash"], how="left")
        .groupBy("row")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(place, {weight_expr}))).weight AS weights"
            ),
            F.expr("array_distinct(flatten(collect_set(shards))) AS shards"),
        )
    )
    return rows.join(weights_df, "row").drop("row")


def _iter_rows(table: pa.Table, *column_names: str) -> Iterable[tuple]:
    """Iterate over the selected columns as row tuples, converting lists to NumPy arrays."""
    columns = (
        (
            [list_scalar.values.to_numpy() for list_scalar in column]
            if pa.types.is_list(column.type)
            else column.to_pylist()
        )
        for column in table.select(column_names).columns
    )
    return zip(*columns)
