"""Salted joins for skewed keys.

Adaptive query execution (AQE) splits a skewed join partition by input size, and only when both
sides come directly from a shuffle. That misses keys whose few megabytes expand into billions of
pairs, and any join against a freshly computed aggregate. These joins detect hot keys first and
salt them, splitting each into a grid of cells processed by different tasks. Every pair of matching
rows lands in exactly one cell, so the result equals that of a plain join, which is the fallback
when there are no hot keys. Key counts are estimated from a sample and affect only partitioning.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from protkin import filesystem
from protkin.operators.listing import KeyTierLookup

# A key that yields more joined rows than this is split across tasks.
ROWS_PER_CELL = 1_000_000
# Sampling fraction used to estimate row counts per key.
ESTIMATE_SHARE = 0.02
# Lookup joins on inputs up to this size are fast even in a single task.
SMALL_TABLE_BYTES = 8 << 20

_CELLS_PER_PARTITION = 8


class SaltGrid(NamedTuple):
    """The number of salt buckets for one key on each side of a join."""

    left: int
    right: int = 1


@dataclass(frozen=True)
class SaltPlan:
    """Hot keys, identified by the ``xxhash64`` of the key columns, and the salt grid per tier."""

    keys: KeyTierLookup = field(default_factory=KeyTierLookup)
    by_grade: Mapping[int, SaltGrid] = field(default_factory=dict)


def salted_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Run an inner equi-join that handles key skew on either or both sides.

    Planning makes an extra pass over the keys of both sides, so pass scans or materialized tables.
    """
    salt_plan = plan_salting(_sample(left), _sample(right), keys, ESTIMATE_SHARE)
    return join_in_cells(left, right, keys, salt_plan)


class SkewedRows:
    """A scan or materialized table whose hot keys are detected once and reused across lookups."""

    def __init__(self, rows: DataFrame, *keys: str) -> None:
        self.rows = rows
        self._keys = keys
        self._grids = SaltPlan()
        if not filesystem.is_small_input(rows, SMALL_TABLE_BYTES):
            self._grids = plan_salting(
                _sample(rows), rows.limit(0), keys, ESTIMATE_SHARE
            )

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner, left, semi or anti join with any DataFrame that has few rows per key."""
        return join_in_cells(self.rows, lookup, self._keys, self._grids, how)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Run a one-off :meth:`SkewedRows.join`."""
    return SkewedRows(rows, *keys).join(lookup, how)


def repartition_small_scan(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with fewer files than cores to parallelize expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, key)
        if filesystem.count_input_files(rows) < parallelism
        else rows
    )


def plan_salting(
    left: DataFrame, right: DataFrame, keys: Sequence[str], share: float
) -> SaltPlan:
    """Build a salt plan from samples of both join sides, where ``share`` is the sample fraction."""
    key_hash = f"{_key_hash_expr(keys)} AS key"
    sampled_keys = left.selectExpr(key_hash, "true AS on_left").union(
        right.selectExpr(key_hash, "false")
    )
    hot_keys = KeyTierLookup.of(
        sampled_keys.groupBy("key")
        .agg(
            expr(f"greatest(count_if(on_left) / {share}D, 1) AS left_rows"),
            expr(f"greatest(count_if(NOT on_left) / {share}D, 1) AS right_rows"),
        )
        .filter(f"left_rows * right_rows > {ROWS_PER_CELL}")
        .selectExpr(
            "key", "64 * ceil(log2(left_rows)) + ceil(log2(right_rows)) AS grade"
        )
    )
    max_cells = get_shuffle_partitions(left) * _CELLS_PER_PARTITION
    grids = {
        tier: _choose_salt_grid(2 ** (tier // 64), 2 ** (tier % 64), max_cells)
        for tier in hot_keys.grades
    }
    return SaltPlan(hot_keys, grids)


def plan_left_salting(
    left: DataFrame, keys: KeyTierLookup, rows_by_tier: Mapping[int, float]
) -> SaltPlan:
    """Build a plan that salts only the ``left`` side, given each tier's joined rows per key."""
    max_cells = get_shuffle_partitions(left) * _CELLS_PER_PARTITION
    return SaltPlan(
        keys,
        {
            tier: _choose_salt_grid(row_count, 1, max_cells)
            for tier, row_count in rows_by_tier.items()
        },
    )


def join_in_cells(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    grids: SaltPlan,
    how: str = "inner",
    strategy: str | None = None,
    subkeys: Sequence[str] = (),
) -> DataFrame:
    """Join with hot keys salted; ``strategy`` is a join hint for the left side.

    Grids may split the right side only in an inner join. ``subkeys`` are additional join columns
    that split a key into cells, as a salt does.
    """
    sides = {"left": left, "right": right}
    salt_cols = []
    for salted_side, replicated_side in (("left", "right"), ("right", "left")):
        bucket_counts = {
            tier: getattr(grid, salted_side) for tier, grid in grids.by_grade.items()
        }
        if max(bucket_counts.values(), default=1) == 1:
            continue
        # Each row on the salted side goes to one bucket; the other side is replicated to all.
        salt_col = f"_{salted_side}_slice"
        salt_exprs = {
            salted_side: "nvl(pmod(xxhash64(*), _n), 0)",
            replicated_side: "explode(sequence(0L, _n - 1))",
        }
        for side, salt_expr in salt_exprs.items():
            with_bucket_count = grids.keys.look_up(
                sides[side], _key_hash_expr(keys), bucket_counts, 1, "_n"
            )
            sides[side] = with_bucket_count.selectExpr(
                "* EXCEPT (_n)", f"{salt_expr} AS {salt_col}"
            )
        salt_cols.append(salt_col)
    join_cols = [*subkeys, *keys, *salt_cols]
    if subkeys or salt_cols:
        # An explicit partition count stops AQE from coalescing cells whose input is small.
        left, right = (
            df.repartition(get_shuffle_partitions(df), *join_cols)
            for df in sides.values()
        )
    return (
        (left.hint(strategy) if strategy else left)
        .join(right, join_cols, how)
        .drop(*salt_cols)
    )


def _choose_salt_grid(left_rows: float, right_rows: float, max_cells: int) -> SaltGrid:
    """Choose square cells to minimize replication. A side with one row per key is never split."""
    num_cells = min(left_rows * right_rows / ROWS_PER_CELL, max_cells)
    right_buckets = _next_power_of_two(
        min(math.sqrt(num_cells * right_rows / left_rows), num_cells)
    )
    return SaltGrid(_next_power_of_two(num_cells / right_buckets), right_buckets)


def _next_power_of_two(value: float) -> int:
    return 1 << max(0, math.ceil(math.log2(value)))


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _sample(rows: DataFrame) -> DataFrame:
    return rows.sample(ESTIMATE_SHARE, seed=0)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
