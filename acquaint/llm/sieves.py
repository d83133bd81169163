"""A fixed-size Bloom filter of 64-bit hashes that can be broadcast however large the set is.

There are no false negatives. The false positive rate grows with the number of members, so the
filter must be followed by an exact check.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.plans.lineage import spool

MASK_BITS = 64


class BloomFilter:
    """A Bloom filter over the ``hash`` column, stored in at most ``slots`` rows of 64-bit masks."""

    def __init__(self, hashes_df: DataFrame, slots: int):
        self._slots = slots
        by_slot = hashes_df.groupBy(F.expr(f"{self._slot('hash')} AS slot"))
        self._masks = spool(
            by_slot.agg(F.expr(f"bit_or({_bit_mask_sql('hash')}) AS mask"))
        )

    def mark(self, df: DataFrame, hash_expr: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col``: whether the SQL ``hash_expr`` might be in the filter."""
        masks_df = F.broadcast(self._masks.toDF("_slot", "_mask"))
        joined_df = df.selectExpr("*", f"{hash_expr} AS _hash").join(
            masks_df, F.expr(f"_slot = {self._slot('_hash')}"), "left"
        )
        return joined_df.selectExpr(
            *df.columns, f"(nvl(_mask, 0) & {_bit_mask_sql('_hash')}) != 0 {output_col}"
        )

    def masks(self) -> np.ndarray:
        """Collect the bit masks into a dense array for use with ``might_contain``."""
        mask_table = self._masks.toArrow()
        masks = np.zeros(self._slots, np.int64)
        masks[mask_table["slot"].to_numpy()] = mask_table["mask"].to_numpy()
        return masks

    def _slot(self, hash_expr: str) -> str:
        return f"pmod({hash_expr} >> {MASK_BITS.bit_length() - 1}, {self._slots})"


def might_contain(masks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return 1 for each signed hash that might be in the filter given by ``masks``, else 0."""
    return (
        masks.take(hashes // MASK_BITS % len(masks)) >> (hashes & (MASK_BITS - 1)) & 1
    )


def _bit_mask_sql(hash_expr: str) -> str:
    return f"(1L << int({hash_expr} & {MASK_BITS - 1}))"
