"""Table size statistics. The library broadcasts a table only when it is known to be small."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from acquaint.plans.lineage import Store, checkpoint, observed
from acquaint.settings import BROADCAST_BYTES, DRIVER_ROWS


@dataclass(frozen=True)
class MeasuredTable:
    """A materialized table with its row count and estimated size in bytes."""

    frame: DataFrame
    rows: int
    size: int

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size < BROADCAST_BYTES.of(self.frame.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small."""
        return F.broadcast(self.frame) if self.is_small else self.frame

    def view(self, *columns: str) -> MeasuredTable:
        """Select or rename columns with SQL expressions, keeping the size statistics."""
        return replace(self, frame=self.frame.selectExpr(*columns))


Table = DataFrame | MeasuredTable


def measure(table: Table, store: Store = checkpoint) -> MeasuredTable:
    """Materialize and measure a DataFrame in one pass. A measured table is returned unchanged."""
    if isinstance(table, MeasuredTable):
        return table
    row_size_expr = " + ".join(
        _byte_size_expr(f"`{field.name}`", field.dataType) for field in table.schema
    )
    materialized, metrics = observed(
        table, store, n_rows="count(*)", n_bytes=f"sum({row_size_expr})"
    )
    return MeasuredTable(materialized, metrics["n_rows"], metrics["n_bytes"] or 0)


def collect_bounded(frame: DataFrame, description: str) -> list[Row]:
    """Collect job metadata, such as output folder names, to the driver; fail on too many rows."""
    max_rows = DRIVER_ROWS.of(frame.sparkSession)
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"one job handles at most {max_rows} {description}; raise {DRIVER_ROWS.key}"
        )
    return rows


def _byte_size_expr(value_expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({value_expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _byte_size_expr(f"{value_expr}.`{f.name}`", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"16 + 8L * coalesce(array_size({value_expr}), 0)"
    if isinstance(data_type, ArrayType):
        item_size_expr = _byte_size_expr("item", data_type.elementType)
        return f"16 + coalesce(aggregate({value_expr}, 0L, (total, item) -> total + {item_size_expr}), 0)"
    return "8"
