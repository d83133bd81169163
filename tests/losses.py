"""Simulate executor loss in a local Spark session."""

import pytest
from pyspark.sql import SparkSession

from acquaint.plans import lineage

# ID of the only executor in local mode.
LOCAL_EXECUTOR = "driver"


class ExecutorLossSimulator:
    """Drops all cached blocks and shuffle output whenever the library checkpoints a table."""

    def __init__(self, spark: SparkSession, monkeypatch: pytest.MonkeyPatch):
        self.count = 0
        self._context = spark.sparkContext._jsc
        self._owned = lineage._owned
        monkeypatch.setattr(lineage, "_owned", self._strike_and_own)

    def strike(self) -> None:
        """Simulate losing the executor by dropping its shuffle output and cached blocks."""
        spark_env = self._context.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(LOCAL_EXECUTOR)
        for rdd_id in self._context.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        self.count += 1

    def _strike_and_own(self, spark: SparkSession, directory: str) -> str:
        self.strike()
        return self._owned(spark, directory)
