"""Concurrent submission of independent Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 6

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run ``actions`` concurrently and return their results in order.

    The actions inherit the caller's job group and workspace. Submitting small writes sequentially
    would leave the cluster underutilized.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        wrapped_actions = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
        return [future.result() for future in futures]
