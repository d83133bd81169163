"""Near-duplicate detection with bottom-k MinHash sketches.

1. Remove exact duplicates and sketch each distinct text as its k smallest shingle hashes.
2. Build posting lists from the sketch values and apply prefix filtering. Similar texts share many
   values, including at least one of each text's rarest, so only those postings are kept. This
   stops boilerplate from generating candidate pairs.
3. Select the most typical text in each list as its leader and merge lists with the same leader into
   a neighbourhood, so a cluster of near duplicates is shuffled once rather than once per value.
4. Partition neighbourhoods into tiles of bounded size. Within a tile, filter candidates using the
   union sketch and verify them with exact Jaccard similarity. Each tile emits a spanning forest
   rather than all matching pairs.
5. For a crowded neighbourhood (one with multiple blocks), first compare each block only internally
   and with the leader. Texts still not connected to the leader are then compared across blocks,
   but only if they share enough shingles with texts outside their known component.
"""

from collections.abc import Iterator
from dataclasses import replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from acquaint.arguments import require_positive
from acquaint.llm.expressions import quoted, unique_column_name
from acquaint.llm.sketches import SimilarityConfig, find_connected_components
from acquaint.llm.skew import skew_join_groups, with_group_totals
from acquaint.llm.tasks import batch_by_size, with_text_results
from acquaint.operators.components import component_roots
from acquaint.plans.joins import fan_out
from acquaint.plans.lineage import Store, observed, scratch, spool
from acquaint.plans.sizes import MeasuredTable, measure

# A text uses one extra block slot per this many shingles, which bounds memory usage per tile.
SHINGLES_PER_SLOT = 2_000

# Resolving known components is worth the cost once a neighbourhood has more than this many blocks
# of texts that are not connected to its leader.
MAX_OUTSIDER_BLOCKS = 2

# Columns describing a distinct text and its tile membership.
TEXT_COLUMNS = ("node", "first_id", "digest", "n_shingles")
TILE_MEMBER_COLUMNS = (
    "leader",
    "tile",
    *TEXT_COLUMNS,
    "smallest",
    "is_crowded",
    "is_inside",
    "shingles",
)
TILE_MEMBER_BYTES = 500


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = 512,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each ``(doc_id, text)`` row.

    ``component_id`` is the smallest id in the connected component of similar texts, and ``kept``
    is true for that id. Texts are compared in full, regardless of length. Null texts and texts
    without words have no shingles and match nothing. Rows with a null id are dropped. Duplicate
    rows produce duplicate results, and an id with multiple texts can be linked through any of
    them. Other columns are ignored. ``block_texts`` controls tile size and does not affect the
    result. Empty input returns an empty DataFrame.
    """
    return _assign_components(docs, similarity, block_texts).drop("digest")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = 512,
) -> DataFrame:
    """Return the rows marked ``kept`` by ``group_near_duplicates``, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    key_col = unique_column_name(docs, "identity")
    is_kept_col = unique_column_name(docs, "is_kept")
    duplicate_keys = (
        _assign_components(docs, similarity, block_texts)
        .groupBy(
            F.struct("doc_id", "digest").alias(key_col),
            F.col("kept").alias(is_kept_col),
        )
        .count()
        .where(f"NOT {is_kept_col} OR count > 1")
        .drop("count")
    )
    flagged_df = (
        docs.where("doc_id IS NOT NULL")
        .withColumn(
            key_col, F.struct(F.expr("bigint(doc_id) AS doc_id"), _text_digest())
        )
        .join(measure(duplicate_keys, spool).join_side, key_col, "left")
    )
    deduplicated_df = flagged_df.where(is_kept_col).dropDuplicates([key_col])
    return (
        flagged_df.where(F.isnull(is_kept_col))
        .unionByName(deduplicated_df)
        .select(*map(quoted, docs.columns))
    )


def _text_digest() -> Column:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return F.unhex(F.sha2(text, 256)).substr(1, 16).alias("digest")


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    require_positive(block_texts=block_texts)
    rows = docs.where("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) doc_id", "string(text) text"
    )
    with scratch(docs.sparkSession) as store:
        nodes, metrics = observed(
            _sketch_distinct_texts(rows, similarity), store, rows="sum(members)"
        )
        n_rows = metrics["rows"] or 0
        postings = _select_rarest_postings(
            nodes, n_rows * similarity.sketch_size, similarity
        )
        members = measure(_build_neighbourhoods(measure(postings, store)), store)
        links = _links(rows, members, similarity, block_texts, store).selectExpr(
            "0 AS scope", "*"
        )
        roots = measure(
            component_roots(links).selectExpr("node AS first_id", "root"), store
        )
        component_ids = with_group_totals(
            roots, "root", "min(first_id) AS smallest_id"
        ).drop("members")
        class_id_expr = "coalesce(smallest_id, first_id) AS class_id"
        components = nodes.join(component_ids, "first_id", "left")
        components = spool(
            components.selectExpr("digest", "members", "n_shingles", class_id_expr)
        )
    return (
        skew_join_groups(
            rows.select("doc_id", _text_digest()), components, "digest", n_rows
        )
        .withColumn("component_id", F.expr("if(n_shingles = 0, doc_id, class_id)"))
        .withColumn("kept", F.expr("doc_id = component_id"))
        .select("doc_id", "n_shingles", "component_id", "kept", "digest")
    )


def _sketch_distinct_texts(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text with a ``node`` id, its sketch and its smallest ``doc_id``."""

    def compute_sketches(texts: list[str]) -> list[tuple]:
        return [
            (len(hashes), hashes[: similarity.sketch_size])
            for hashes in similarity.shingle_sets(texts)
        ]

    sketched_df = with_text_results(
        rows, "n_shingles long, sketch array<long>", compute_sketches
    )
    distinct_df = sketched_df.groupBy(_text_digest()).agg(
        F.expr("min(doc_id) AS first_id"),
        F.expr("count(*) AS members"),
        F.expr("first(n_shingles) AS n_shingles"),
        F.expr("first(sketch) AS sketch"),
    )
    return distinct_df.withColumn("node", F.monotonically_increasing_id())


def _select_rarest_postings(
    nodes: DataFrame, max_postings: int, similarity: SimilarityConfig
) -> DataFrame:
    """Apply prefix filtering to keep each text's rarest shared sketch values.

    The most frequent values are safe to drop: they are too few to meet the minimum overlap alone.
    """
    postings = nodes.selectExpr("node", "explode(sketch) AS value")
    value_counts = (
        postings.groupBy("value")
        .agg(F.expr("count(*) AS members"))
        .where("members > 1")
    )
    shared_values = (
        skew_join_groups(postings, value_counts, "value", max_postings)
        .where("members IS NOT NULL")
        .groupBy("node")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(members, value))).value AS rarest_first"
            ),
            F.expr("sum(ln(members)) AS commonness"),
        )
        .join(nodes.select(*TEXT_COLUMNS), "node")
    )
    sketch_length = F.least("n_shingles", F.lit(similarity.sketch_size)).cast("int")
    prefix_length = (
        F.size("rarest_first")
        - F.get(F.lit(similarity.least_overlaps()), sketch_length)
        + 1
    )
    return shared_values.where(prefix_length > 0).select(
        *TEXT_COLUMNS,
        (F.col("commonness") / sketch_length).alias("typicality"),
        F.explode(F.slice("rarest_first", 1, prefix_length)).alias("value"),
    )


def _build_neighbourhoods(postings: MeasuredTable) -> DataFrame:
    """Return one row per text and ``leader``. Texts in the same posting list share a leader."""
    with_leaders = with_group_totals(
        postings, "value", "max(struct(typicality, node)).node AS leader"
    )
    return with_leaders.where("members > 1").select("leader", *TEXT_COLUMNS).distinct()


def _links(
    rows: DataFrame,
    members: MeasuredTable,
    similarity: SimilarityConfig,
    block_texts: int,
    store: Store,
) -> DataFrame:
    """Return distinct id pairs ``(a, b)`` connecting the similar texts in each neighbourhood."""

    def compute_shingles(texts: list[str]) -> list[tuple]:
        return list(zip(similarity.shingle_sets(texts)))

    # Tiling adds at most one row per block, so reuse the size statistics of ``members``.
    tile_members = replace(members, frame=_assign_leader_tiles(members, block_texts))
    with_texts = rows.join(tile_members.join_side, F.col("doc_id") == F.col("first_id"))
    with_texts = with_texts.where(F.col("digest") == _text_digest())
    with_shingles = with_text_results(
        with_texts, "shingles array<long>", compute_shingles
    )
    unconnected_expr = "count_if(is_crowded AND NOT is_inside)"
    with_roots, metrics = observed(
        _assign_tile_roots(with_shingles, similarity), store, outsiders=unconnected_expr
    )
    if metrics["outsiders"]:
        candidates = with_roots.where("is_crowded AND node != leader").withColumn(
            "kin", F.col("first_id")
        )
        candidates = measure(
            _filter_by_min_overlap(
                candidates,
                _count_shared_shingles_per_text(candidates),
                similarity.percent,
            ),
            store,
        )
        if _has_many_outsiders(candidates, block_texts):
            roots = component_roots(
                _extract_links(with_roots).selectExpr("0 AS scope", "*")
            )
            with_groups = candidates.frame.join(
                roots.selectExpr("node first_id", "root"), "first_id", "left"
            )
            with_groups = store(
                with_groups.withColumn("kin", F.coalesce("root", "kin")).drop("root")
            )
            candidates = measure(
                _filter_by_min_overlap(
                    with_groups,
                    _count_shared_shingles_per_group(with_groups),
                    similarity.percent,
                ),
                store,
            )
        with_roots = with_roots.union(
            _assign_tile_roots(
                _seats_across_blocks(candidates, block_texts), similarity
            )
        )
    return _extract_links(with_roots)


def _extract_links(tile_members: DataFrame) -> DataFrame:
    return (
        tile_members.where("first_id != root_id")
        .selectExpr("first_id AS a", "root_id AS b")
        .distinct()
    )


def _has_many_outsiders(crowds: MeasuredTable, block_texts: int) -> bool:
    if crowds.rows <= MAX_OUTSIDER_BLOCKS * block_texts:
        return False
    unconnected_counts = crowds.frame.where("NOT is_inside").groupBy("leader").count()
    return not unconnected_counts.where(
        f"count > {MAX_OUTSIDER_BLOCKS * block_texts}"
    ).isEmpty()


def _block_count_sql(block_texts: int, condition: str = "true") -> str:
    return f"ceil(sum(if({condition}, 1 + n_shingles DIV {SHINGLES_PER_SLOT}, 0)) / {block_texts})"


def _assign_leader_tiles(members: MeasuredTable, block_texts: int) -> DataFrame:
    """Hash-partition each neighbourhood into one tile per block, replicating the leader to each."""
    agg_exprs = (
        f"{_block_count_sql(block_texts)} AS blocks",
        "min(n_shingles) AS smallest",
    )
    tiles_expr = "if(node = leader, sequence(0L, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    return with_group_totals(members, "leader", *agg_exprs).selectExpr(
        *members.frame.columns,
        "smallest",
        "blocks > 1 AS is_crowded",
        "node = leader AS is_inside",
        f"explode({tiles_expr}) AS tile",
    )


def _count_shared_shingles_per_text(crowds: DataFrame) -> DataFrame:
    """Count the shingles each text shares with its neighbourhood, assuming one text per ``kin``."""
    return _subtract_exclusive_shingles(
        crowds.selectExpr("leader", "kin", "explode(shingles) AS shingle"), crowds
    )


def _count_shared_shingles_per_group(crowds: DataFrame) -> DataFrame:
    """Count the shingles each group of linked texts (``kin``) shares with its neighbourhood.

    Shingles shared only within a group, such as by a page and its near duplicate, are excluded
    because they cannot produce new matches.
    """
    group_shingles = crowds.selectExpr(
        "leader", "kin", "explode(shingles) AS shingle"
    ).distinct()
    return _subtract_exclusive_shingles(
        group_shingles, group_shingles.selectExpr("leader", "kin", "1L AS n_shingles")
    )


def _subtract_exclusive_shingles(
    group_shingles: DataFrame, shingle_counts: DataFrame
) -> DataFrame:
    """Compute ``shared`` for each ``kin`` group as ``n_shingles`` minus the shingles unique to it."""
    exclusive_shingles = (
        group_shingles.groupBy("leader", "shingle")
        .agg(F.expr("min(kin) AS kin"), F.expr("count(*) AS holders"))
        .where("holders = 1")
    )
    signed_counts = shingle_counts.select("leader", "kin", "n_shingles")
    signed_counts = signed_counts.union(
        exclusive_shingles.selectExpr("leader", "kin", "-1L")
    )
    return signed_counts.groupBy("leader", "kin").agg(
        F.expr("sum(n_shingles) AS shared")
    )


def _filter_by_min_overlap(
    crowds: DataFrame, shared_counts: DataFrame, percent: int
) -> DataFrame:
    """Drop texts whose group shares too few shingles to match another group in the neighbourhood.

    At a threshold t, similar sets of sizes a and b share at least t * a and t / (1 + t) * (a + b).
    """
    return (
        fan_out(crowds, shared_counts, ["leader", "kin"])
        .where(f"100 * shared >= {percent} * n_shingles")
        .where(f"{100 + percent} * shared >= {percent} * (n_shingles + smallest)")
        .drop("shared")
    )


def _seats_across_blocks(crowds: MeasuredTable, block_texts: int) -> DataFrame:
    """Assign a tile to each block pair, skipping pairs already fully connected to the leader."""
    outside_blocks, inside_blocks = (
        _block_count_sql(block_texts, condition)
        for condition in ("NOT is_inside", "is_inside")
    )
    block_expr = "if(is_inside, outside + pmod(xxhash64(node), inside), pmod(xxhash64(node), outside))"
    paired_blocks_expr = "sequence(0L, if(is_inside, outside, outside + inside) - 1)"
    return (
        with_group_totals(
            crowds,
            "leader",
            f"{outside_blocks} AS outside",
            f"{inside_blocks} AS inside",
        )
        .where("outside > 0")
        .selectExpr(
            "*", f"{block_expr} AS own", f"explode({paired_blocks_expr}) AS other"
        )
        .withColumn(
            "tile", F.expr("greatest(own, other) * outside + least(own, other)")
        )
        .withColumn("is_crowded", F.lit(False))
    )


def _assign_tile_roots(
    tile_members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add the ``root_id`` of each member's component within its tile and update ``is_inside``.

    ``is_inside`` marks members connected to the leader. Only ``is_crowded`` members are compared
    again, so ``shingles`` is emptied for the rest.
    """
    tiles = (
        tile_members.select(*TILE_MEMBER_COLUMNS)
        .repartition("leader", "tile")
        .sortWithinPartitions("leader", "tile")
    )
    schema = tiles.withColumn("root_id", F.col("first_id")).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def connect_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sized_members = (
            (member, TILE_MEMBER_BYTES + member["shingles"].nbytes)
            for _, tile in groupby(
                _iter_tile_members(batches), itemgetter("leader", "tile")
            )
            for member in _connect_tile(tile, similarity)
        )
        for records in batch_by_size(sized_members):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return tiles.mapInArrow(connect_tiles, schema)


def _iter_tile_members(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for member, shingles in zip(
            batch.drop_columns("shingles").to_pylist(), batch["shingles"]
        ):
            yield member | {"shingles": shingles.values.to_numpy()}


def _connect_tile(tile: Iterator[dict], similarity: SimilarityConfig) -> Iterator[dict]:
    members = list({member["node"]: member for member in tile}.values())
    is_inside = np.array([member["is_inside"] for member in members])
    for member, root in zip(
        members,
        find_connected_components(
            [m["shingles"] for m in members], is_inside, similarity
        ),
    ):
        yield member | {
            "root_id": members[root]["first_id"],
            "is_inside": members[root]["is_inside"],
            "shingles": (
                member["shingles"] if member["is_crowded"] else np.zeros(0, np.int64)
            ),
        }
