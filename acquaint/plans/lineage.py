"""Lineage truncation backed by shared storage, so that losing an executor loses no data.

A materialized table belongs to the innermost open ``Workspace``, which deletes it on exit. This
module only ever deletes directories that it allocated for the current process.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, ParamSpec
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from acquaint.sources.files import resolve_hadoop_path, writer_with_success_marker

Store = Callable[[DataFrame], DataFrame]
Arguments = ParamSpec("Arguments")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()
_current_workspace: ContextVar[Workspace | None] = ContextVar("owner", default=None)
_locations: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


class Workspace:
    """Context manager that tracks the tables materialized inside it and deletes them on exit.

    A DataFrame built inside the block is unusable afterwards, so write it out or ``keep`` it.
    """

    def __init__(self) -> None:
        self._folders: list[tuple[SparkSession, str]] = []

    def __enter__(self) -> Workspace:
        self._outer = _current_workspace.get()
        _current_workspace.set(self)
        return self

    def __exit__(self, *error: object) -> None:
        _current_workspace.set(self._outer)
        while self._folders:
            _delete_dir(*self._folders.pop())

    def keep(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` so it outlives this workspace; any enclosing one then owns it."""
        token = _current_workspace.set(self._outer)
        try:
            return spool(frame)
        finally:
            _current_workspace.reset(token)


def tidy(operator: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Wrap an operator to materialize its result and delete its intermediates, even on failure."""

    @wraps(operator)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with Workspace() as workspace:
            return workspace.keep(operator(*args, **kwargs))

    return wrapper


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    If none is configured, only a local session falls back to a temporary directory.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _checkpoint_dir_lock:
        if context.getCheckpointDir() is None:
            if not configured_dir and not context.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that executors share"
                )
            context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="acquaint-")
            )
    return configured_dir or context.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return _owned(spark, _unique_path(get_checkpoint_dir(spark), label))


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a reliable checkpoint."""
    get_checkpoint_dir(frame.sparkSession)
    checkpointed = frame.checkpoint()
    folder = checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    _locations[checkpointed] = _owned(frame.sparkSession, folder)
    return checkpointed


def checkpoint_step(frame: DataFrame) -> DataFrame:
    """Checkpoint a frame that reads only materialized tables, then delete its shuffle files.

    Spark would keep them until garbage collection, so an iterative job could fill the disks.
    """
    frame_copy = frame.select("*")
    checkpointed = checkpoint(frame_copy)
    frame_copy._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed


def spool(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``frame`` as a Parquet table under the checkpoint directory.

    A checkpoint inherits the size estimate of its plan, and in a loop that self-joins its state
    that estimate grows until query planning stalls. A Parquet table reports its actual size.
    """
    return _write_and_reload(
        frame, new_work_dir(frame.sparkSession, "spool"), compression
    )


def save(frame: DataFrame, parent: str, label: str) -> DataFrame:
    """Write ``frame`` to a new directory ``parent/label-...`` that no workspace owns.

    The output survives a failure and remains available to later runs unless it is released.
    """
    return _write_and_reload(frame, _unique_path(parent, label))


def release(frame: DataFrame) -> None:
    """Delete a table returned directly by ``checkpoint``, ``spool`` or ``save``; ignore others."""
    if folder := _locations.pop(frame, None):
        _delete_dir(frame.sparkSession, folder)


def rolling_store(store: Store = checkpoint_step) -> Store:
    """Return a store for loop state that releases each table once the next one is materialized."""
    retained: list[DataFrame] = []

    def store_next(frame: DataFrame) -> DataFrame:
        retained.append(store(frame))
        if len(retained) > 1:
            release(retained.pop(0))
        return retained[0]

    return store_next


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a store that writes Parquet tables to a temporary directory, deleted on exit.

    Anything needed after the block must be materialized elsewhere first.
    """
    folder = new_work_dir(spark, "scratch")
    try:
        yield lambda frame: save(frame, folder, "table")
    finally:
        _delete_dir(spark, folder)


def observed(
    frame: DataFrame, store: Store = checkpoint, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and compute the named SQL aggregates over it in the same pass."""
    observation = Observation()
    columns = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    materialized = store(frame.observe(observation, *columns))
    return materialized, observation.get


def _unique_path(parent: str, label: str) -> str:
    return f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def _owned(spark: SparkSession, folder: str) -> str:
    if workspace := _current_workspace.get():
        workspace._folders.append((spark, folder))
    return folder


def _write_and_reload(
    frame: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    writer_with_success_marker(frame).parquet(path, compression=compression)
    reloaded = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _locations[reloaded] = path
    return reloaded


def _delete_dir(spark: SparkSession, folder: str) -> None:
    fs, path = resolve_hadoop_path(spark, folder)
    fs.delete(path, True)
