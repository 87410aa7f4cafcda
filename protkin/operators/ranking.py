"""Top-N and related operators that avoid moving a whole group or table into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, row_number, shiftright, struct

Order = Sequence[Column | str]

# A window partition over a block of distinct keys holds at most 2 ** _BLOCK_BITS rows.
_BLOCK_BITS = 22


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit on the map side too, so a skewed group shuffles at most ``n`` rows
    from each task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(col("place") <= n)


def top_n_overall(rows: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows, prepending a 1-based ``place`` computed after the limit."""
    rank = row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(n).select(rank.alias("place"), *rows.columns)


def compute_running_max(rows: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the inclusive running maximum of ``value_col`` for each distinct bigint ``key``."""
    max_per_key = rows.groupBy(col(key).alias("key")).agg(
        F.max(value_col).alias("value")
    )
    return (
        _with_preceding_max(max_per_key, 64)
        .selectExpr("key", "greatest(value, earlier)")
        .toDF(key, value_col)
    )


def _with_preceding_max(rows: DataFrame, key_bits: int) -> DataFrame:
    """Add the maximum over all smaller keys as ``earlier``: per key block, then across blocks."""
    is_last_level = key_bits <= _BLOCK_BITS
    with_block = rows.withColumn(
        "block", lit(0) if is_last_level else shiftright("key", _BLOCK_BITS)
    )
    preceding_window = (
        Window.partitionBy("block")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_local_max = with_block.withColumn(
        "earlier", F.max("value").over(preceding_window)
    )
    if is_last_level:
        return with_local_max.drop("block")
    max_per_block = with_block.groupBy("block").agg(F.max("value")).toDF("key", "value")
    preceding_block_max = _with_preceding_max(
        max_per_block, key_bits - _BLOCK_BITS
    ).selectExpr("key block", "earlier carry")
    joined = with_local_max.join(preceding_block_max, "block")
    return joined.selectExpr("key", "value", "greatest(earlier, carry) AS earlier")


def latest_per_key(
    rows: DataFrame, key: str, version_cols: Order, **totals: Column
) -> DataFrame:
    """Return the latest full row for each key, as ordered by ``version_cols``.

    ``totals`` are aggregates over all rows of the key; they replace columns of the same name.
    """
    payload_cols = [name for name in rows.columns if name != key and name not in totals]
    return (
        rows.groupBy(key)
        .agg(
            max_by(struct(*payload_cols), struct(*version_cols)).alias("latest"),
            *(aggregate.alias(name) for name, aggregate in totals.items()),
        )
        .select(key, "latest.*", *totals)
    )
