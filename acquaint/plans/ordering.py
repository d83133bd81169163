"""Per-group ranks and running totals that never shuffle an entire group into one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acquaint.plans.joins import fan_out, lookup_join
from acquaint.plans.lineage import checkpoint
from acquaint.plans.sizes import measure
from acquaint.settings import get_partition_count

SortOrder = Sequence[Column | str]


def positions(
    frame: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    name: str = "rank",
    slices: int | None = None,
) -> DataFrame:
    """Assign 1-based row numbers within each group, regardless of group size.

    Rows are range-partitioned into ``slices`` partitions and numbered within each. The only window
    function runs over one row per partition and group, to compute each partition's offset.
    """
    partitioned = checkpoint(
        frame.repartitionByRange(*([slices] if slices else []), *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .selectExpr(
            "*",
            "0 AS _all",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
    )
    group_keys = [*keys] or ["_all"]
    cumulative_rows = (
        f"sum(_rows) OVER (PARTITION BY {', '.join(group_keys)} ORDER BY _slice)"
    )
    offsets = (
        partitioned.groupBy(*group_keys, "_slice")
        .agg(F.expr("count(*) AS _rows"), F.expr("max(_row) AS _last"))
        .selectExpr(*keys, "_slice", f"{cumulative_rows} - _last AS _shift")
    )
    return lookup_join(partitioned, measure(offsets), [*keys, "_slice"]).selectExpr(
        *frame.columns, f"_row + _shift AS {name}"
    )


def running_totals(
    frame: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    **aggregates: Callable[[str], Column],
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running ``F.sum``, ``F.min`` or ``F.max``.

    Rows are range-partitioned, which reads ``frame`` twice. When a group spans partitions, one
    extra row per partition carries over the totals of the preceding partitions.
    """
    partitioned = frame.repartitionByRange(*keys, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    partitioned = checkpoint(partitioned)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregates.items()))
        .withColumns(
            {
                name: agg_fn(name).over(preceding_window)
                for name, agg_fn in aggregates.items()
            }
        )
        .withColumn("_is_carried", F.count("*").over(preceding_window) > 0)
        .where("_is_carried")
    )
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(
        F.desc("_is_carried"), *order
    )
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        partitioned.unionByName(carryover, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, agg_fn in aggregates.items()
            }
        )
        .where("_is_carried IS NULL")
        .select(*frame.columns)
    )


def top_per_group(
    frame: DataFrame, keys: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``rank``.

    Spark limits every input partition to ``k`` rows per group before the shuffle, so a skewed
    group costs no more than any other. That optimization applies only up to a threshold; a larger
    ``k`` falls back to range-partitioned ranking.
    """
    if k > int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return positions(frame, keys, order).where(f"rank <= {k}")
    window = Window.partitionBy(*keys).orderBy(*order)
    return (
        frame.withColumn("rank", F.row_number().over(window))
        .where(f"rank <= {k}")
        .selectExpr(*frame.columns, "bigint(rank) AS rank")
    )


def join_top_rows(
    requests: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    deepest: int | None = None,
) -> DataFrame:
    """Join each row of ``requests`` to the top ``depth`` rows of ``candidates`` matching ``keys``.

    ``depth`` is a column of ``requests`` and may be very large for some rows. If its maximum is
    passed as ``deepest``, each group of candidates is limited to that many rows before sorting.
    """
    if deepest is None:
        ranked = positions(candidates, keys, order, "place")
    else:
        ranked = top_per_group(candidates, keys, order, deepest).withColumnRenamed(
            "rank", "place"
        )
    return join_top_ranked_rows(requests, ranked, keys)


def join_top_ranked_rows(
    requests: DataFrame, ranked: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``join_top_rows``, for candidates that already have their rank in a ``place`` column.

    Ranks are bucketed into tiers of doubling size, so a request joins at most twice as many rows
    as it keeps.
    """
    tiered_requests = requests.selectExpr(
        "*", "explode(sequence(1, length(bin(depth)))) AS tier"
    )
    repartitioned = tiered_requests.repartition(
        get_partition_count(requests.sparkSession), *tiered_requests.columns
    )
    return (
        fan_out(
            repartitioned,
            ranked.selectExpr("*", "length(bin(place)) AS tier"),
            [*keys, "tier"],
        )
        .where("place <= depth")
        .drop("tier", "place", "depth")
    )
