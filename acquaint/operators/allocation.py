"""Allocate recommendations with an exposure cap, so popular accounts do not dominate every list."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.arguments import require_positive
from acquaint.operators.components import component_roots
from acquaint.operators.pairs import exclude_friends
from acquaint.operators.ranking import (
    DEFAULT_K,
    PAIR_COLUMNS,
    top_k_per_user,
    clean_scores,
)
from acquaint.plans.joins import fan_out, union_all
from acquaint.plans.lineage import rolling_store, spool, tidy
from acquaint.plans.ordering import top_per_group
from acquaint.plans.sizes import MeasuredTable, measure
from acquaint.settings import PAIRS_PER_PASS

SCORED_PAIR_COLUMNS = ("model", *PAIR_COLUMNS, "score")

# Pairs are processed in ascending order of this key.
PRIORITY_KEY = "struct(-score AS lack, user_id, candidate_id)"

# A pass has stalled if more than this fraction of its pairs is still pending afterwards.
STALL_RATIO = 0.5


@tidy
def allocate_recommendations(
    scores: DataFrame, edges: DataFrame, k: int = DEFAULT_K, exposure: int = DEFAULT_K
) -> DataFrame:
    """Build lists of up to ``k`` candidates, each appearing at most ``exposure`` times per model.

    Returns ``(model, user_id, rank, candidate_id, score)``. The result equals a greedy scan of each
    model's valid pairs by descending score that grants a pair if both endpoints have capacity left.
    Ties are broken by ascending user id, then candidate id. Self-pairs and users already in the
    user's friend list are excluded.

    In each pass, every user and candidate bids on its best pending pairs, up to its remaining
    capacity. A pair is granted if both endpoints bid on it. An endpoint that receives enough bids
    to reach capacity drops all of its lower-priority pairs. Only pending pairs carry over, so each
    pass processes less data.

    Bidding stalls on long dependency chains between pairs, such as a block of tied scores. The next
    pass then processes the top pairs of each connected component sequentially, after which bidding
    resumes unless only a few pairs remain.
    """
    require_positive(k=k, exposure=exposure)
    limits = dict(zip(PAIR_COLUMNS, (k, exposure)))
    eligible = exclude_friends(
        clean_scores(scores).where("user_id != candidate_id"), edges
    )
    capacity_exprs = [f"{limit}L AS {id_col}_room" for id_col, limit in limits.items()]
    store = rolling_store(spool)
    use_greedy = False
    max_pairs = PAIRS_PER_PASS.of(scores.sparkSession)
    pairs = measure(eligible.selectExpr(*SCORED_PAIR_COLUMNS, *capacity_exprs), store)
    granted = [eligible.select(*SCORED_PAIR_COLUMNS).limit(0)]
    while previous_count := pairs.rows:
        bids = (
            _allocate_greedily(pairs)
            if use_greedy
            else spool(_compute_bids(pairs.frame, limits))
        )
        granted.append(bids.where("is_granted").select(*SCORED_PAIR_COLUMNS))
        pairs = measure(_still_open(pairs.frame, bids, limits), store)
        use_greedy = (
            pairs.rows <= max_pairs
            if use_greedy
            else pairs.rows > STALL_RATIO * previous_count
        )
    recommendations = top_k_per_user(union_all(granted), k, by=["model"])
    return recommendations.select("model", "user_id", "rank", "candidate_id", "score")


@tidy
def _allocate_greedily(pairs: MeasuredTable) -> DataFrame:
    """Scan the top ``PAIRS_PER_PASS`` pairs of each component and return the granted ones as bids.

    The result is exact because a pair's outcome depends only on higher-priority pairs in the same
    connected component.
    """

    def grant_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names = (
            "model",
            "root",
            "user_id",
            "candidate_id",
            "user_id_room",
            "candidate_id_room",
        )
        current_group = None
        user_counts = Counter()
        candidate_counts = Counter()
        for batch in batches:
            mask = []
            columns = batch.select(column_names).to_pydict().values()
            for *group, user, candidate, user_capacity, candidate_capacity in zip(
                *columns
            ):
                if group != current_group:
                    current_group = group
                    user_counts = Counter()
                    candidate_counts = Counter()
                mask.append(
                    user_counts[user] < user_capacity
                    and candidate_counts[candidate] < candidate_capacity
                )
                user_counts[user] += mask[-1]
                candidate_counts[candidate] += mask[-1]
            yield batch.filter(pa.array(mask, pa.bool_()))

    top_pairs = _top_pairs_per_component(pairs).repartition("model", "root")
    sorted_pairs = top_pairs.sortWithinPartitions(
        "model", "root", F.desc("score"), *PAIR_COLUMNS
    )
    granted = sorted_pairs.mapInArrow(grant_pairs, sorted_pairs.schema)
    return granted.selectExpr(
        *pairs.frame.columns, "'' AS bidder", "true AS is_granted"
    )


def _top_pairs_per_component(pairs: MeasuredTable) -> DataFrame:
    """Return the top pairs of each connected component, labelled with the component's ``root``.

    If all pairs fit in one pass, they share a single root and components are not computed.
    """
    max_pairs = PAIRS_PER_PASS.of(pairs.frame.sparkSession)
    if pairs.rows <= max_pairs:
        return pairs.frame.selectExpr("*", "0L AS root")
    user_node, candidate_node = (
        f"xxhash64(model, '{id_col}', {id_col})" for id_col in PAIR_COLUMNS
    )
    roots = component_roots(
        pairs.frame.selectExpr("0 AS scope", f"{user_node} a", f"{candidate_node} b")
    )
    with_roots = fan_out(
        pairs.frame.selectExpr("*", f"{user_node} AS node"), roots, ["node"]
    )
    return top_per_group(
        with_roots, ["model", "root"], [F.desc("score"), *PAIR_COLUMNS], max_pairs
    )


def _top_pairs_within_capacity(pairs: DataFrame, id_col: str, limit: int) -> DataFrame:
    """Return the highest-scoring pairs for each id in ``id_col``, up to its remaining capacity."""
    ranked = top_per_group(
        pairs, ["model", id_col], [F.desc("score"), *PAIR_COLUMNS], limit
    )
    return ranked.where(f"rank <= {id_col}_room")


def _compute_bids(pairs: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Return the pairs that have a ``bidder``, with ``is_granted`` set if both endpoints bid."""
    bids = union_all(
        _top_pairs_within_capacity(pairs, id_col, limit).withColumn(
            "bidder", F.lit(id_col)
        )
        for id_col, limit in limits.items()
    )
    return bids.groupBy(*pairs.columns).agg(
        F.expr("min(bidder) AS bidder"), F.expr("count(*) = 2 AS is_granted")
    )


def _still_open(pairs: DataFrame, bids: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Return the pairs still pending after ``bids``, with updated endpoint capacities.

    A bid is rejected only if higher-priority pairs use up the receiver's capacity. A receiver with
    enough bids to reach capacity is therefore full by the last of those bids whether or not they
    are granted, so its lower-priority pairs can be dropped.
    """
    columns = pairs.columns
    for id_col, other_col in (PAIR_COLUMNS, PAIR_COLUMNS[::-1]):
        received = _top_pairs_within_capacity(
            bids.where(f"is_granted OR bidder = '{other_col}'"), id_col, limits[id_col]
        )
        outcomes = received.groupBy("model", id_col).agg(
            F.expr(f"collect_list({other_col}) FILTER (WHERE is_granted) AS partners"),
            F.expr(
                f"max({PRIORITY_KEY}) FILTER (WHERE rank = {id_col}_room) AS last_turn"
            ),
        )
        pairs = (
            fan_out(pairs, outcomes, ["model", id_col], how="left")
            .where(f"last_turn IS NULL OR {PRIORITY_KEY} <= last_turn")
            .where(f"partners IS NULL OR NOT array_contains(partners, {other_col})")
            .withColumn(
                f"{id_col}_room",
                F.expr(f"{id_col}_room - coalesce(array_size(partners), 0)"),
            )
            .select(*columns)
        )
    return pairs
