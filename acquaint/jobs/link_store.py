"""Versioned edge table that both batch and streaming jobs update from link events."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acquaint.operators.events import (
    ARC_COLUMNS,
    get_latest_events,
    deduplicate_arcs,
    filter_invalid_events,
)
from acquaint.plans.concurrency import run_concurrently
from acquaint.plans.lineage import checkpoint, spool
from acquaint.sources.tables import SCHEMAS
from acquaint.sources.versioned import AppendTable, UpsertTable

ARC_SCHEMA = (
    "src bigint, dst bigint, present boolean, changed_at timestamp, last_event_id bigint, "
    "is_new boolean, flipped_in bigint"
)


class LinkStore:
    """Stores every arc ever seen, along with the latest event that set its ``present`` flag.

    Removed arcs are kept as tombstones, so a late-arriving older add event cannot restore them.
    ``is_new`` marks arcs that were not in the initial graph. ``flipped_in`` is the version that
    wrote the row, if that version changed ``present``. Version 0 is the initial graph.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.arcs = UpsertTable(
            spark, f"{output}/arcs", ARC_SCHEMA, keys=ARC_COLUMNS, bucketed=True
        )
        self.rejected = AppendTable(
            spark,
            f"{output}/rejected_events",
            f"{SCHEMAS['link_events']}, reason string",
        )

    def start_from(self, edges: DataFrame) -> None:
        """Write the initial graph as version 0, unless that version already exists."""
        initial_arcs = deduplicate_arcs(edges).selectExpr(
            *ARC_COLUMNS, "true AS present", "added_at AS changed_at", "false AS is_new"
        )
        self.arcs.write(0, initial_arcs)

    def merge(self, version: int, events: DataFrame) -> None:
        """Upsert a batch of events as ``version`` and quarantine the invalid ones."""
        self._write(version, events, lambda: self._decided(version, events))

    def merge_pairs(self, version: int, events: DataFrame) -> DataFrame:
        """Merge like ``merge`` and return the arcs in both directions for each pair in the events.

        The merge and the result share one read of the table. ``was_present`` is the arc's state
        before ``version``, and ``is_written`` is true if ``version`` changed its row.
        """
        latest_events = checkpoint(get_latest_events(events))
        bidirectional_keys = latest_events.selectExpr(
            "stack(2, src, dst, dst, src) AS (src, dst)"
        ).distinct()
        existing_arcs = spool(self.arcs.read(version - 1, matching=bidirectional_keys))
        self._write(
            version,
            events,
            lambda: _get_updated_arcs(version, latest_events, existing_arcs),
        )
        updated_arcs = self.arcs.changes(version).withColumn("is_written", F.lit(True))
        unchanged_arcs = existing_arcs.join(
            updated_arcs, list(ARC_COLUMNS), "left_anti"
        ).withColumn("is_written", F.lit(False))
        return _with_previous_presence(
            updated_arcs.unionByName(unchanged_arcs), version
        )

    def current(self, up_to: int | None = None) -> DataFrame:
        """Return the present arcs as ``(src, dst, changed_at, last_event_id, is_new)``."""
        return self.arcs.read(up_to).where("present").drop("present", "flipped_in")

    def changed_listers(self, version: int) -> DataFrame:
        """Return the distinct ``src`` ids that gained or lost an arc in ``version``."""
        return (
            self.arcs.changes(version)
            .where("flipped_in IS NOT NULL")
            .select("src")
            .distinct()
        )

    def before_and_after(self, version: int, matching: DataFrame) -> DataFrame:
        """Look up arcs by the keys in ``matching``, adding ``was_present`` before ``version``."""
        return _with_previous_presence(
            self.arcs.read(version, matching=matching), version
        )

    def _write(
        self, version: int, events: DataFrame, compute_changes: Callable[[], DataFrame]
    ) -> None:
        run_concurrently(
            self.arcs.spark,
            [
                lambda: self.rejected.write(version, filter_invalid_events(events)),
                lambda: self.arcs.write(version, compute_changes()),
            ],
        )

    def _decided(self, version: int, events: DataFrame) -> DataFrame:
        latest_events = checkpoint(get_latest_events(events))
        existing_arcs = self.arcs.read(
            version - 1, matching=latest_events.select(*ARC_COLUMNS)
        )
        return _get_updated_arcs(version, latest_events, existing_arcs)


def _with_previous_presence(arcs: DataFrame, version: int) -> DataFrame:
    return arcs.selectExpr("*", f"present != (flipped_in <=> {version}) AS was_present")


def _get_updated_arcs(
    version: int, latest_events: DataFrame, existing_arcs: DataFrame
) -> DataFrame:
    """Return the rows to upsert for arcs whose latest event is newer than any stored event."""
    return (
        latest_events.join(
            existing_arcs.withColumnRenamed("present", "was_present"),
            list(ARC_COLUMNS),
            "left",
        )
        .where(
            "last_event_id IS NULL OR (event_time, event_id) > (changed_at, last_event_id)"
        )
        .selectExpr(
            *ARC_COLUMNS,
            "present",
            "event_time AS changed_at",
            "event_id AS last_event_id",
            "is_new IS NOT FALSE AS is_new",
            f"if(present != (was_present IS TRUE), {version}, NULL) AS flipped_in",
        )
    )
