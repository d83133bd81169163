"""Joins that stay balanced when one key holds much of a table."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.plans.lineage import spool
from acquaint.plans.sizes import MeasuredTable, Table, measure
from acquaint.settings import TILE_ROWS, get_partition_count

SIDES = ("left", "right")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """The rows of all ``frames``, matched by column name."""
    return reduce(lambda first, second: first.unionByName(second), frames)


def lookup_join(
    frame: DataFrame, table: Table, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``frame`` to a table with few rows per key. Building the join starts no job.

    A measured table is broadcast if it is small. Any other is left to adaptive execution, and is
    rebalanced first, since that cannot split a hot key of a join fed straight by an aggregation.
    """
    side = (
        table.join_side if isinstance(table, MeasuredTable) else table.hint("rebalance")
    )
    return frame.join(side, list(on), how)


def fan_out(
    left: DataFrame,
    right: Table,
    on: Sequence[str],
    spread_by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """An inner or left join that splits hot keys itself, whatever the session's settings.

    Adaptive execution sees only a join's input, so it misses a key whose few thousand rows on
    each side yield millions. A small ``right`` is broadcast, and ``left`` is partitioned by any
    ``spread_by`` so that a later aggregation on those columns needs no shuffle. A large one is
    first narrowed to the keys of ``left``, if those are few, and every crowded key is cut into
    tiles that go to different tasks, even one that is null or has no partner. ``left`` may be
    read twice.
    """
    right = measure(right)
    if right.is_small:
        return lookup_join(
            _repartition_with_salt(left, spread_by) if spread_by else left,
            right,
            on,
            how,
        )
    demand = measure(left.groupBy(*on).agg(F.expr("count(*) AS left_rows")), spool)
    needed = (
        lookup_join(right.frame, demand, on, "left_semi")
        if demand.is_small
        else right.frame
    )
    return _salted_join(
        left, needed, on, _find_skewed_keys(demand.frame, needed, on), how
    )


def join_endpoint_labels(graph: DataFrame, labels: MeasuredTable) -> DataFrame:
    """The arcs of a symmetric graph with ``src_label`` and ``dst_label``, from ``(node, label)``.

    The same vertices are crowded at either end, so they are looked for once.
    """
    crowded = None
    if not labels.is_small:
        demand = graph.groupBy(F.expr("src AS node")).agg(
            F.expr("count(*) AS left_rows")
        )
        demand = demand.where(f"left_rows > {TILE_ROWS.of(graph.sparkSession)}")
        crowded = _find_skewed_keys(demand, labels.frame, ["node"])
    for end in ("src", "dst"):
        own = labels.view(f"node AS {end}", f"label AS {end}_label")
        if crowded is None:
            graph = lookup_join(graph, own, [end])
        else:
            strips = crowded.view(f"node AS {end}", "left_tiles", "right_tiles")
            graph = _salted_join(graph, own.frame, [end], strips, "inner")
    return graph


def cross_join_labels(frame: DataFrame, labels: Table) -> DataFrame:
    """Repeat every row of ``frame`` for each row of ``labels``.

    Only for results that are a full grid by definition, such as one line per user and model.
    The labels are dealt into bounded batches, so that neither side has to be small.
    """
    labels = measure(labels)
    batches = labels.rows // TILE_ROWS.of(frame.sparkSession) + 1
    dealt = labels.view("*", f"pmod(hash(*), {batches}) AS label_batch")
    asking = frame.selectExpr(
        "*", f"explode(sequence(0, {batches - 1})) AS label_batch"
    )
    spread = asking.repartition(
        get_partition_count(frame.sparkSession), *asking.columns
    )
    return fan_out(spread, dealt, ["label_batch"]).drop("label_batch")


def _repartition_with_salt(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partition by ``keys``, salting those that hold more than a task's share of the rows.

    There are fewer such keys than tasks, so they can be broadcast.
    """
    tile = TILE_ROWS.of(rows.sparkSession)
    tasks = get_partition_count(rows.sparkSession)
    counts = rows.groupBy(*keys).agg(F.expr("count(*) AS key_rows"))
    largest, total = counts.selectExpr("max(key_rows)", "sum(key_rows)").first()
    fair = max((total or 0) // tasks, tile)
    if (largest or 0) <= fair:
        return rows.repartition(tasks, *keys)
    marked = rows.join(
        F.broadcast(counts.where(f"key_rows > {fair}")), list(keys), "left"
    )
    salt = F.when(F.col("key_rows").isNotNull(), F.xxhash64(*rows.columns))
    return marked.repartition(tasks, *keys, salt).select(*rows.columns)


def _find_skewed_keys(
    demand: DataFrame, right: DataFrame, on: Sequence[str]
) -> MeasuredTable:
    """The keys that fill more than a tile, with the number of strips to cut each side into."""
    tile = TILE_ROWS.of(right.sparkSession)
    tasks = get_partition_count(right.sparkSession)
    supply = right.groupBy(*on).agg(F.expr("count(*) AS right_rows"))
    sized = demand.join(supply, list(on), "left").fillna(1, ["right_rows"])
    crowded = sized.where(f"greatest(left_rows, right_rows) > {tile}")
    strips = [
        f"int(least(ceil({side}_rows / {tile}), {tasks})) AS {side}_tiles"
        for side in SIDES
    ]
    return measure(crowded.selectExpr(*on, *strips))


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    crowded: MeasuredTable,
    how: str,
) -> DataFrame:
    tiles = []
    if crowded.rows:
        tiles = [f"{side}_tile" for side in SIDES]
        left = _salt_and_replicate(left, crowded, on, own="left", other="right")
        right = _salt_and_replicate(right, crowded, on, own="right", other="left")
    keys = [*on, *tiles]
    tasks = get_partition_count(left.sparkSession)
    left, right = (side.repartition(tasks, *keys) for side in (left, right))
    return left.join(right.hint("merge"), keys, how).drop(*tiles)


def _salt_and_replicate(
    side: DataFrame, crowded: MeasuredTable, on: Sequence[str], own: str, other: str
) -> DataFrame:
    """Put each row in one of its own side's strips and copy it to all of the other side's.

    A row with a null in its key meets nobody, so it may go to any task.
    """
    columns = [f"`{name}`" for name in side.columns]
    has_null = " OR ".join(f"`{name}` IS NULL" for name in on)
    strips = f"coalesce({own}_tiles, if({has_null}, {get_partition_count(side.sparkSession)}, 1))"
    return lookup_join(side, crowded, on, "left").selectExpr(
        *columns,
        f"int(pmod(xxhash64({', '.join(columns)}), {strips})) AS {own}_tile",
        f"explode(sequence(0, coalesce({other}_tiles, 1) - 1)) AS {other}_tile",
    )
