"""Size thresholds that control partitioning, batching and join strategy.

They are read from the Spark session and can be tuned with ``--conf``. None of them affects results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

MEBIBYTE = 1 << 20


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Measured size below which a table is broadcast for a join; 0 disables broadcasts.
BROADCAST_BYTES = IntSetting("spark.acquaint.broadcastBytes", 48 * MEBIBYTE)

# Maximum rows per task shuffled by one walk step; beyond this, users are processed in batches.
USER_BATCH_ROWS = IntSetting("spark.acquaint.waveRows", 4_000_000)

# Rows per task for stages that hold their rows in memory; larger inputs get more tasks.
TASK_ROWS = IntSetting("spark.acquaint.taskRows", 1_000_000)

# Rows per join key, from each side of a many-to-many join, that are joined in one tile.
TILE_ROWS = IntSetting("spark.acquaint.tileRows", 2_000)

# Maximum edges of a single vertex that an iterative job keeps in one task.
HOT_VERTEX_ARCS = IntSetting("spark.acquaint.hotVertexArcs", 32_000)

# Degree above which a mutual friend is a hub, whose neighbour pairs are not enumerated.
HUB_DEGREE = IntSetting("spark.acquaint.hubDegree", 256)

# Average edges per subgraph. Each subgraph is one row in a walk over the whole graph.
SUBGRAPH_EDGES = IntSetting("spark.acquaint.districtLinks", 16_000)

# Edge count below which the residual graph left by contraction is resolved in one pass.
RESIDUAL_EDGES = IntSetting("spark.acquaint.remnantLinks", 10_000)

# Pending pairs per connected component that one allocation pass accepts or rejects sequentially.
PAIRS_PER_PASS = IntSetting("spark.acquaint.turnPairs", 2_000_000)

# Target measured size of one bucket in a stored table used for per-batch key lookups.
BUCKET_BYTES = IntSetting("spark.acquaint.bucketBytes", 32 * MEBIBYTE)

# Maximum runs, splits or models that a job collects to the driver; each gets its own output.
DRIVER_ROWS = IntSetting("spark.acquaint.steeringRows", 10_000)


def get_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a stage whose output is far larger than its input.

    Adaptive execution sizes a stage by its input and would coalesce such work into a few tasks.
    Use the session's shuffle partition count instead, with at least one partition per core.
    Spark's default is meant for clusters, so local mode only honours an explicitly set value.
    """
    sc = spark.sparkContext
    conf_key = "spark.sql.shuffle.partitions"
    is_local = sc.master.startswith("local")
    partitions = spark.conf.get(conf_key, "1") if is_local else spark.conf.get(conf_key)
    return max(int(partitions), sc.defaultParallelism)


def get_partition_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return ``get_partition_count``, increased as needed to keep partitions to ``TASK_ROWS``."""
    return max(get_partition_count(spark), -(-row_count // TASK_ROWS.of(spark)))
