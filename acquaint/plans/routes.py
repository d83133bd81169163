"""Graph arcs that are partitioned and cached once for iterative message passing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.plans.joins import lookup_join
from acquaint.plans.sizes import Table, measure
from acquaint.settings import HOT_VERTEX_ARCS, get_partition_count

# Iterations per query plan. More would save checkpoints, but planning time outgrows the saving.
STEPS_PER_CHECKPOINT = 3


class MessageRouter:
    """Caches arcs ``(src, dst, ...)`` sorted by join key, so each step shuffles only the messages.

    The arcs of a hot source vertex are salted across several partitions and its value is
    replicated to each. The cache is rebuilt from a checkpoint if an executor is lost. Use as a
    context manager, and checkpoint results before exiting it.

    ``extra_keys`` are arc columns to add to the join key. A value is then sent only along the arcs
    that match it on those columns, and the other arcs are never joined.
    """

    def __init__(self, arcs: Table, extra_keys: Sequence[str] = ()):
        arcs = measure(arcs).frame.withColumnRenamed("src", "node")
        self._tasks = get_partition_count(arcs.sparkSession)
        self._source = ["node", *extra_keys]
        arcs_per_salt = HOT_VERTEX_ARCS.of(arcs.sparkSession)
        self._hot = measure(
            arcs.groupBy(*self._source)
            .agg(
                F.expr(
                    f"int(least(ceil(count(*) / {arcs_per_salt}), {self._tasks})) AS salts"
                )
            )
            .where("salts > 1")
        )
        self._keys = [*self._source]
        if self._hot.rows:
            self._keys.append("salt")
            arcs = self._salted(arcs, "int(pmod(xxhash64(dst), coalesce(salts, 1)))")
        self._arcs = (
            arcs.repartition(self._tasks, *self._keys)
            .sortWithinPartitions(*self._keys)
            .persist()
        )

    def __enter__(self) -> MessageRouter:
        self._arcs.write.format("noop").mode("append").save()
        return self

    def __exit__(self, *error: object) -> None:
        self._arcs.unpersist()

    def send(self, state: DataFrame) -> DataFrame:
        """Send each row of ``state`` along the outgoing arcs of its ``node``.

        In the result, ``node`` is the receiver; the other columns come from the arc and the sender.
        """
        if self._hot.rows:
            state = self._salted(state, "explode(sequence(0, coalesce(salts, 1) - 1))")
        copartitioned = state.repartition(self._tasks, *self._keys)
        messages = self._arcs.join(copartitioned.hint("merge"), self._keys)
        return messages.drop(*self._keys).withColumnRenamed("dst", "node")

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Prepare the messages of a symmetric graph for multiple aggregations per receiver.

        Without hot vertices, a single shuffle by receiver serves every aggregation. Otherwise the
        messages are not repartitioned, so each aggregation combines them map-side before shuffling.
        """
        return messages if self._hot.rows else messages.repartition(self._tasks, "node")

    def _salted(self, frame: DataFrame, salt_expr: str) -> DataFrame:
        return lookup_join(frame, self._hot, self._source, "left").selectExpr(
            *frame.columns, f"{salt_expr} AS salt"
        )
