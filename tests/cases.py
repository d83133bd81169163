"""Helpers for parametrising tests with the result of a query on a dataset."""

from collections.abc import Callable
from dataclasses import dataclass

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from acquaint.queries.sql import build_query


@dataclass(frozen=True)
class Case:
    """A query, a dataset name, and whether to force the code paths for large tables."""

    query: Callable[[SparkSession, str], DataFrame]
    data: str
    as_cluster: bool = False

    def __str__(self) -> str:
        return f"{self.query.__name__}-{self.data}{'-cluster' * self.as_cluster}"


@dataclass(frozen=True)
class Outcome:
    """A case's result and a DuckDB connection to its input tables."""

    case: Case
    table: pa.Table
    database: duckdb.DuckDBPyConnection

    def rows(self, *sql_parts: str) -> list[tuple]:
        """Run SQL over the input tables and the ``result`` view."""
        self.database.register("result", self.table)
        return self.database.sql(
            build_query(*sql_parts) if len(sql_parts) > 1 else sql_parts[0]
        ).fetchall()

    def value(self, *sql_parts: str) -> object:
        """Like ``rows``, for a query that returns a single scalar."""
        [(value,)] = self.rows(*sql_parts)
        return value


def parametrize_cases(cases: list[Case]) -> pytest.MarkDecorator:
    """Run a test once per case, passing the result through the ``outcome`` fixture."""
    return pytest.mark.parametrize("outcome", cases, indirect=True, ids=str)


def parametrize_datasets(query: Callable, *datasets: str) -> pytest.MarkDecorator:
    """Run a test on each named dataset; ``cluster`` runs ``odd`` on the large-table code paths."""
    return parametrize_cases(
        [
            Case(query, "odd", True) if name == "cluster" else Case(query, name)
            for name in datasets
        ]
    )
