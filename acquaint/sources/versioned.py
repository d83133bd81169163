"""Versioned Parquet tables updated in numbered batches, each applied exactly once.

Batch N writes only its own changes, to the folder ``version=N``, and computes them from the
versions before N. A version is committed once it has a ``_SUCCESS`` marker. Writes are therefore
idempotent: a batch replayed after a restart skips them or recomputes them from the same inputs.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acquaint.plans.joins import lookup_join
from acquaint.plans.lineage import Workspace
from acquaint.plans.sizes import MeasuredTable, Table, measure
from acquaint.settings import BUCKET_BYTES, get_partition_count_for_rows
from acquaint.sources.files import (
    reserve_output_dir,
    iter_entry_names,
    is_complete,
    glob_paths,
    overwrite_writer,
)
from acquaint.sources.tables import create_literal_table

# Compaction interval for keyed tables and logs, which limits the folders a read has to scan.
VERSIONS_PER_SNAPSHOT = 32

# The bucket count is a power of two in this range. Bucket ids for each count continue from those
# of the next smaller count, so the count can be inferred from any one partition name.
FEWEST_BUCKETS, MOST_BUCKETS = 32, 1 << 16

DAY_MICROS = 24 * 3600 * 10**6


class AppendTable:
    """An append-only table in which each version adds rows."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self._schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return self._complete(self.path)

    def has(self, version: int) -> bool:
        """Return whether ``version`` is committed."""
        return is_complete(self.spark, f"{self.path}/version={version}")

    def write(self, version: int, changes: DataFrame) -> None:
        """Write ``changes`` as ``version``, unless that version is already committed."""
        self._write_version(version, changes, f"{self.path}/version={version}")

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by ``version``."""
        return self._scan(self.path, [version]).drop("version")

    def read(
        self, up_to: int | None = None, matching: Table | None = None
    ) -> DataFrame:
        """Read the table as of version ``up_to``, by default the latest.

        ``matching`` holds distinct values of some key columns; only matching rows are returned.
        """
        rows = self._scan(self.path, self._complete(self.path, up_to))
        return _filter_by_keys(rows, matching).select(*self.columns)

    def _write_version(self, version: int, changes: DataFrame, folder: str) -> None:
        self._write_once(changes, folder, self._partition(version))

    def _partition(self, version: int) -> str | None:
        """Return the SQL partition expression for ``version``, or ``None`` if unpartitioned."""
        return None

    def _complete(self, folder: str, up_to: int | None = None) -> list[int]:
        markers = glob_paths(self.spark, f"{folder}/version=*/_SUCCESS")
        versions = (
            int(re.search(r"=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return sorted(
            version for version in versions if up_to is None or version <= up_to
        )

    def _scan(
        self, folder: str, versions: Sequence[int], partition_filter: str = "true"
    ) -> DataFrame:
        """Read ``versions``, pruning partitioned ones with ``partition_filter``."""
        schema = f"{self._schema}, version bigint"
        if not versions:
            return create_literal_table(self.spark, schema)
        reader = self.spark.read.schema(f"{schema}, part bigint").option(
            "basePath", folder
        )
        rows = reader.parquet(*(f"{folder}/version={version}" for version in versions))
        return rows.where(f"part IS NULL OR {partition_filter}").drop("part")

    def _write_once(
        self, rows: DataFrame, folder: str, partition_expr: str | None = None
    ) -> None:
        if is_complete(self.spark, folder):
            return
        reserve_output_dir(self.spark, self.path)
        typed_df = rows.to(StructType.fromDDL(self._schema))
        if partition_expr is None:
            overwrite_writer(typed_df).parquet(folder)
        else:
            partitioned_df = typed_df.withColumn("part", F.expr(partition_expr)).hint(
                "rebalance", "part"
            )
            writer = overwrite_writer(partitioned_df).option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy("part").parquet(folder)


class EventLog(AppendTable):
    """An append-only table partitioned by the day of the ``time`` column and read by time range.

    Versions are sequential, starting at 1. Recent versions are periodically compacted into a
    segment, whose version count is the largest power of two that divides its last version. Each
    row is thus rewritten O(log n) times, and a read scans O(log n) segments.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, time: str):
        super().__init__(spark, path, schema)
        self._micros = f"unix_micros({time})"
        self._segments = f"{path}/segments"

    def write(self, version: int, changes: DataFrame) -> None:
        """Write ``changes`` as ``version``, and periodically write a compacted segment."""
        super().write(version, changes)
        if version % VERSIONS_PER_SNAPSHOT == 0:
            rows = self._between(version & (version - 1), version)
            self._write_once(
                rows, f"{self._segments}/version={version}", self._partition(version)
            )

    def since(self, start_micros: int, up_to: int) -> DataFrame:
        """Read rows at or after ``start_micros`` as of version ``up_to``, pruning earlier days."""
        rows = self._between(0, up_to, f"part >= {start_micros}L DIV {DAY_MICROS}")
        return rows.where(f"{self._micros} >= {start_micros}")

    def _partition(self, version: int) -> str:
        return f"{self._micros} DIV {DAY_MICROS}"

    def _between(
        self, after: int, up_to: int, partition_filter: str = "true"
    ) -> DataFrame:
        compacted = set(self._complete(self._segments, up_to))
        segments = []
        uncompacted = []
        while up_to > after:
            (segments if up_to in compacted else uncompacted).append(up_to)
            up_to = up_to & (up_to - 1) if up_to in compacted else up_to - 1
        recent_df = self._scan(
            self.path, list(filter(self.has, uncompacted)), partition_filter
        )
        return recent_df.union(
            self._scan(self._segments, segments, partition_filter)
        ).drop("version")


class _KeyedTable(AppendTable):
    """A table with one row per key. A key exists as long as any of its merged values is set.

    If ``bucketed``, version 0 and the snapshots are hash-partitioned on the first key column, and
    a key lookup scans only the matching buckets. The bucket count grows with the table, so looking
    up one key reads about ``BUCKET_BYTES``.
    """

    _merge: str
    _is_set: str

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        bucketed: bool = False,
    ):
        super().__init__(spark, path, schema)
        self._is_bucketed = bucketed
        self.keys = list(keys)
        self.values = [name for name in self.columns if name not in keys]
        self._snapshots = f"{path}/snapshots"

    def write(self, version: int, changes: DataFrame) -> None:
        """Write ``changes`` as ``version``, and periodically write a snapshot."""
        super().write(version, changes)
        if version and version % VERSIONS_PER_SNAPSHOT == 0:
            self._write_base(self.read(version), f"{self._snapshots}/version={version}")

    def read(
        self, up_to: int | None = None, matching: Table | None = None
    ) -> DataFrame:
        """Read as in ``AppendTable``. If few keys are requested or changed, merge only those."""
        versions = self._complete(self.path, up_to)
        snapshot = self._complete(self._snapshots, up_to)[-1:]
        base_versions = snapshot or versions[:1]
        keys = None if matching is None else measure(matching)
        base_path = self._snapshots if snapshot else self.path
        partition_filter = (
            self._buckets_of(keys, f"{base_path}/version={base_versions[0]}")
            if base_versions
            else "true"
        )
        base_df = self._scan(base_path, base_versions, partition_filter)
        delta_df = self._scan(
            self.path, [version for version in versions if version > base_versions[0]]
        )
        if keys is not None:
            rows = self._merged(_filter_by_keys(base_df.union(delta_df), keys))
        elif base_versions == versions[-1:]:
            rows = base_df
        else:
            rows = self._updated(base_df, delta_df)
        key_exists = " OR ".join(self._is_set.format(name) for name in self.values)
        return rows.where(key_exists).select(*self.columns)

    def _write_version(self, version: int, changes: DataFrame, folder: str) -> None:
        write = self._write_once if version else self._write_base
        write(changes, folder)

    def _write_base(self, rows: DataFrame, folder: str) -> None:
        """Write the full table. If it is bucketed, derive the bucket count from its size."""
        if not self._is_bucketed:
            self._write_once(rows, folder)
        elif not is_complete(self.spark, folder):
            with Workspace():
                table = measure(rows)
                target_buckets = (
                    1 << (table.size // BUCKET_BYTES.of(self.spark)).bit_length()
                )
                buckets = min(max(target_buckets, FEWEST_BUCKETS), MOST_BUCKETS)
                self._write_once(table.frame, folder, self._bucket(buckets))

    def _bucket(self, buckets: int) -> str:
        return f"{buckets - FEWEST_BUCKETS} + pmod(xxhash64(string({self.keys[0]})), {buckets})"

    def _buckets_of(self, keys: MeasuredTable | None, folder: str) -> str:
        if (
            keys is None
            or not self._is_bucketed
            or self.keys[0] not in keys.frame.columns
        ):
            return "true"
        partition_dirs = (
            name
            for name in iter_entry_names(self.spark, folder)
            if name.startswith("part=")
        )
        bucket_id = int(next(partition_dirs, "part=0").removeprefix("part="))
        bucket_expr = self._bucket(1 << ((bucket_id + FEWEST_BUCKETS).bit_length() - 1))
        bucket_ids = keys.frame.selectExpr(f"collect_set({bucket_expr})").first()[0]
        return f"part IN ({', '.join(map(str, [-1, *bucket_ids]))})"

    def _updated(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Merge ``delta_df`` into ``base_df``.

        If few keys changed, only those are merged; otherwise one full shuffle is cheaper.
        """
        changed_keys = measure(delta_df.select(*self.keys).distinct())
        if not changed_keys.is_small:
            rows = base_df.unionByName(delta_df)
            return self._merged(
                rows.repartition(
                    get_partition_count_for_rows(self.spark, rows.count()), *self.keys
                )
            )
        unchanged_df = lookup_join(base_df, changed_keys, self.keys, "left_anti").drop(
            "version"
        )
        return self._merged(
            _filter_by_keys(base_df, changed_keys).unionByName(delta_df)
        ).unionByName(unchanged_df)

    def _merged(self, rows: DataFrame) -> DataFrame:
        agg_exprs = [
            F.expr(f"{self._merge.format(name)} AS {name}") for name in self.values
        ]
        return rows.groupBy(*self.keys).agg(*agg_exprs)


class UpsertTable(_KeyedTable):
    """A table that keeps the latest row per key. A row with all-null values deletes the key."""

    _merge = "max_by({}, version)"
    _is_set = "{} IS NOT NULL"

    def differences(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Return the upserts and deletes that transform ``old`` into ``new``."""
        before_df = old.selectExpr(
            *self.keys, f"struct({', '.join(self.values)}) AS before"
        )
        is_changed = " OR ".join(
            f"NOT before.{name} <=> {name}" for name in self.values
        )
        return (
            new.join(before_df, self.keys, "full")
            .where(is_changed)
            .select(*self.columns)
        )


class CounterTable(_KeyedTable):
    """A table that sums signed deltas per key. Keys whose counts are all 0 are dropped."""

    _merge = "sum({})"
    _is_set = "{} != 0"


def _filter_by_keys(rows: DataFrame, matching: Table | None) -> DataFrame:
    if matching is None:
        return rows
    keys = measure(matching)
    return lookup_join(rows, keys, keys.frame.columns, "left_semi")
