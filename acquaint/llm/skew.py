"""Skew-resistant joins for tables dominated by one key, such as a large group of duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from acquaint.llm.expressions import quoted, unique_column_name
from acquaint.plans.lineage import spool
from acquaint.plans.sizes import MeasuredTable
from acquaint.settings import TILE_ROWS, get_partition_count

# A key is hot if it has more than 1 / MAX_HOT_KEYS of the rows, which caps the number of hot keys.
MAX_HOT_KEYS = 50_000
MIN_HOT_KEY_ROWS = 100


def skew_join_groups(
    df: DataFrame, groups_df: DataFrame, key: str, max_rows: int
) -> DataFrame:
    """Left join ``df`` to a narrow table with one row per key and its row count in ``members``.

    ``max_rows`` is an upper bound on the sum of ``members``. Hot keys are matched by a broadcast
    join, and their rows get a hashed join key to spread them evenly across the shuffle.
    """
    hot_threshold = max(max_rows // MAX_HOT_KEYS, MIN_HOT_KEY_ROWS)
    values = F.struct(*(name for name in groups_df.columns if name != key))
    hot_df = groups_df.where(f"members > {hot_threshold}").select(
        key, values.alias("hot")
    )
    cold_df = groups_df.select(F.col(key).alias("dealt"), values.alias("cold"))
    hashed_key = F.xxhash64(*df.columns).cast("string").cast(df.schema[key].dataType)
    return (
        df.join(F.broadcast(hot_df), key, "left")
        .withColumn("dealt", F.when(F.isnull("hot"), F.col(key)).otherwise(hashed_key))
        .join(cold_df, "dealt", "left")
        .withColumn("own", F.coalesce("hot", "cold"))
        .select(*df.columns, "own.*")
    )


def with_group_totals(table: MeasuredTable, key: str, *aggregates: str) -> DataFrame:
    """Append the per-key row count ``members`` and SQL ``aggregates``, like a window function."""
    groups_df = table.frame.groupBy(key).agg(
        *map(F.expr, ["count(*) AS members", *aggregates])
    )
    return skew_join_groups(table.frame, groups_df, key, table.rows)


def join_results(
    df: DataFrame, key: Column, results: MeasuredTable, output_col: str
) -> DataFrame:
    """Look up ``key`` in ``results`` and append its ``value`` as ``output_col``, null if unmatched.

    A small ``results`` table is broadcast. Otherwise the hottest keys are salted, and their
    values are replicated for each salt.
    """
    key_col, num_salts_col, salt_col = (
        unique_column_name(df, f"{output_col}_{x}") for x in ("key", "salts", "salt")
    )
    keyed_df = df.withColumn(key_col, key)
    lookup = results.view(f"key {key_col}", f"value {output_col}")
    columns = [*map(quoted, df.columns), output_col]
    if results.is_small:
        return keyed_df.join(lookup.join_side, key_col, "left").select(*columns)

    tile_rows = TILE_ROWS.of(df.sparkSession)
    num_partitions = get_partition_count(df.sparkSession)
    skewed_keys_df = keyed_df.groupBy(key_col).count().where(f"count > {tile_rows}")
    hot_keys_df = skewed_keys_df.orderBy(F.desc("count"), key_col).limit(MAX_HOT_KEYS)
    salt_counts_df = spool(
        hot_keys_df.selectExpr(
            key_col,
            f"least(ceil(count / {tile_rows}), {num_partitions}) AS {num_salts_col}",
        )
    )
    left_df, right_df = (
        side.join(F.broadcast(salt_counts_df), key_col, "left").withColumn(
            num_salts_col, F.expr(f"nvl({num_salts_col}, 1)")
        )
        for side in (keyed_df, lookup.frame)
    )
    hashable_types = (NumericType, StringType)
    hashable_cols = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, hashable_types)
    ]
    left_df = left_df.withColumn(
        salt_col, F.pmod(F.xxhash64(key_col, *hashable_cols), F.col(num_salts_col))
    )
    right_df = right_df.selectExpr(
        key_col, output_col, f"explode(sequence(0L, {num_salts_col} - 1)) AS {salt_col}"
    )
    return left_df.join(right_df, [key_col, salt_col], "left").select(*columns)
