"""Track the calling test's use of the shared storage directory, ignoring concurrent tests."""

from contextvars import ContextVar
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import SparkSession

from acquaint.plans import lineage

_is_tracked = ContextVar("is_watched", default=False)


class StorageWatch:
    """Records every directory the library allocates and the peak number that exist at once."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch):
        self.named: list[Path] = []
        self.peak = 0
        self._owned = lineage._owned
        monkeypatch.setattr(lineage, "_owned", self._record)
        # Keep strong references to checkpointed tables so Spark's cleaner cannot remove them.
        monkeypatch.setattr(lineage, "_locations", dict(lineage._locations))

    def __enter__(self) -> "StorageWatch":
        self.named, self.peak, self._token = [], 0, _is_tracked.set(True)
        return self

    def __exit__(self, *error: object) -> None:
        _is_tracked.reset(self._token)

    @property
    def left(self) -> list[Path]:
        """The recorded directories that currently exist."""
        return [directory for directory in self.named if directory.exists()]

    def _record(self, spark: SparkSession, directory: str) -> str:
        if _is_tracked.get():
            self.named.append(Path(urlparse(directory).path))
            self.peak = max(self.peak, len(self.left))
        return self._owned(spark, directory)
