"""Neighbourhood sizes and degree distributions, estimated with mergeable sketches."""

from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.arguments import require_positive
from acquaint.functions.scores import double_literal
from acquaint.operators.graph import arcs, with_self_loops
from acquaint.plans.joins import fan_out, lookup_join
from acquaint.plans.lineage import Workspace, checkpoint, observed, rolling_store, spool
from acquaint.plans.routes import MessageRouter
from acquaint.plans.sizes import measure

# HyperLogLog with 2 ** 11 registers has a standard error of 2.3%. All neighbours of a hub inherit
# the same error from it, so the margin has to hold for a single sketch, not just on average.
DEFAULT_PRECISION = 11

# A sketch is common if more than this fraction of users share it. Each gets one bit in a long.
COMMON_SKETCH_FRACTION = 1 / 63

REACH_EXPR = "greatest(hll_sketch_estimate(ball) - 1, degree) AS reach"

DEFAULT_PERMILLES = (500, 900, 990, 999)
QUANTILE_ACCURACY = 20_000


def two_hop_reach(friends: DataFrame, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Estimate the number of other users within two hops, as ``(user_id, degree, reach)``."""
    edges = measure(with_self_loops(friends))
    with MessageRouter(edges) as router:
        sketches = _expand_sketches(router, _init_sketches(edges.frame, precision))
        return checkpoint(sketches.selectExpr("node AS user_id", "degree", "reach"))


def hop_plot(
    friends: DataFrame, max_hops: int = 6, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Estimate the number of ordered pairs within each distance, as ``(hops, n_users, n_pairs)``.

    Each iteration expands every user's neighbourhood sketch by one hop, as in HyperANF (Boldi,
    Rosa and Vigna, 2011).
    """
    require_positive(max_hops=max_hops)
    with Workspace():
        edges = measure(with_self_loops(friends))
        store = rolling_store(partial(spool, compression="zstd"))
        sketches, metrics = observed(
            _init_sketches(edges.frame, precision), store, n_users="count(*)"
        )
        n_users = metrics["n_users"]
        pair_counts = [edges.rows - n_users]
        with MessageRouter(edges) as router:
            for _ in range(1, max_hops):
                common = _find_common_sketches(sketches, n_users)
                expanded = (
                    _expand_with_common_sketches(router, sketches, common)
                    if common
                    else _expand_sketches(router, sketches)
                )
                sketches, metrics = observed(
                    expanded, store, n_pairs="coalesce(sum(reach), 0)"
                )
                pair_counts.append(min(metrics["n_pairs"], n_users * (n_users - 1)))
    monotonic_counts = F.lit(list(accumulate(pair_counts, max))).cast("array<bigint>")
    return friends.sparkSession.tvf.posexplode(monotonic_counts).selectExpr(
        "pos + 1 AS hops", f"{n_users}L AS n_users", "col AS n_pairs"
    )


def degree_quantiles(
    edges: DataFrame, permilles: Sequence[int] = DEFAULT_PERMILLES
) -> DataFrame:
    """Return approximate ``in`` and ``out`` degree quantiles, with exact counts and maxima."""
    endpoints = arcs(edges).selectExpr(
        "stack(2, 'out', src, 'in', dst) AS (direction, node)"
    )
    probabilities = ", ".join(double_literal(permille / 1000) for permille in permilles)
    summary = (
        endpoints.groupBy("direction", "node")
        .count()
        .groupBy("direction")
        .agg(
            F.expr(
                f"percentile_approx(count, array({probabilities}), {QUANTILE_ACCURACY}) AS degree"
            ),
            F.expr("count(*) AS n_users"),
            F.expr("max(count) AS max_degree"),
        )
    )
    return summary.withColumn("permille", F.lit(list(permilles))).selectExpr(
        "direction", "inline(arrays_zip(permille, degree))", "n_users", "max_degree"
    )


def _init_sketches(edges: DataFrame, precision: int) -> DataFrame:
    sketch_agg = F.expr(f"hll_sketch_agg(xxhash64(dst), {precision}) AS ball")
    return edges.groupBy(F.expr("src AS node")).agg(sketch_agg)


def _expand_sketches(router: MessageRouter, sketches: DataFrame) -> DataFrame:
    return (
        router.send(sketches.select("node", "ball"))
        .groupBy("node")
        .agg(
            F.expr("hll_union_agg(ball) AS ball"),
            F.expr("count_if(NOT is_self) AS degree"),
        )
        .selectExpr("*", REACH_EXPR)
    )


def _find_common_sketches(sketches: DataFrame, n_users: int) -> list[bytes]:
    """Return sketches shared by over ``COMMON_SKETCH_FRACTION`` of users, most frequent first."""
    counts = sketches.groupBy(F.xxhash64("ball")).agg(
        F.expr("min(node) node"), F.expr("count(*) n")
    )
    representatives = measure(
        counts.where(f"n > {max(COMMON_SKETCH_FRACTION * n_users, 1)}").select(
            "node", "n"
        )
    )
    if not representatives.rows:
        return []
    common_rows = (
        lookup_join(sketches, representatives, ["node"])
        .selectExpr("-n", "node", "ball")
        .collect()
    )
    return [bytes(row["ball"]) for row in sorted(common_rows)]


def _expand_with_common_sketches(
    router: MessageRouter, sketches: DataFrame, common: list[bytes]
) -> DataFrame:
    """Optimized ``_expand_sketches`` for a symmetric graph where many share a ``common`` sketch.

    Each common sketch is sent as a single bit. A sketch that adds nothing to the most frequent one
    is ``covered``, and is only sent to neighbours that did not receive that sketch's bit. The
    resulting registers are identical.
    """
    common_array = F.array(*map(F.lit, common))
    most_common = F.lit(common[0])
    encoded = sketches.select(
        "node", "ball", F.array_position(common_array, F.col("ball")).alias("code")
    )
    bitmasks = encoded.selectExpr(
        "node", "if(code = 0, 0L, shiftleft(1L, int(code) - 1)) AS bit"
    )
    received_bits = checkpoint(
        router.send(bitmasks)
        .groupBy("node")
        .agg(F.expr("bit_or(bit) AS bits"), F.expr("count_if(NOT is_self) AS degree"))
    )
    is_covered = F.hll_union(most_common, F.col("ball")).isin(
        most_common, F.hll_union(most_common, most_common)
    )
    rare = encoded.where("code = 0").select("node", "ball", is_covered.alias("covered"))
    requests = router.send(
        received_bits.where("getbit(bits, 0) = 0").selectExpr("node", "node AS asker")
    )
    responses = fan_out(requests, rare.where("covered"), ["node"]).select(
        "asker", "ball"
    )
    received_rare = (
        router.send(rare.where("NOT covered")).select("node", "ball").union(responses)
    )
    merged_sketch = F.aggregate(
        F.filter(common_array, lambda _, index: F.getbit("bits", index) == 1),
        "ball",
        lambda acc, sketch: F.coalesce(F.hll_union(acc, sketch), sketch),
    )
    rare_unions = received_rare.groupBy("node").agg(
        F.expr("hll_union_agg(ball) AS ball")
    )
    joined = received_bits.join(rare_unions.hint("merge"), "node", "left")
    return joined.select("node", merged_sketch.alias("ball"), "degree").selectExpr(
        "*", REACH_EXPR
    )
