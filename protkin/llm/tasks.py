"""Utilities for running Python batch functions in Spark tasks on size-bounded slices."""

import io
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import Any
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, pmod
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import protkin
from protkin import filesystem
from protkin.operators.skew import get_shuffle_partitions
from protkin.scratch import new_scratch_path

# Approximate input size per batch function call. A single larger value is never split.
SLICE_BYTES = 2 << 20

# Takes a slice of values and any models; returns a struct array or one tuple per value.
BatchFunction = Callable[..., pa.StructArray | Sequence[tuple]]

_ship_lock = Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it, once per application."""
    package_dir = Path(protkin.__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        with ZipFile(buffer := io.BytesIO(), "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{new_scratch_path(spark, 'library')}.zip"
        filesystem.create_file_atomically(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    batch_fn: BatchFunction,
    schema: str,
    *models: Any,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to the non-null ``input_col``.

    Only ``input_col`` is sent to Python workers. The ``models`` are broadcast, so each must be
    bounded in size.
    """
    spark = df.sparkSession
    ship_library(spark)
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)
    broadcast_models = spark.sparkContext.broadcast(models)

    @arrow_udf(return_type)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in slices(batch, slice_bytes):
                yield pa.array(batch_fn(values, *broadcast_models.value), arrow_type)

    return with_struct_fields(df, compute(input_col), return_type.names)


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate ``struct`` once per row and add the given fields as columns."""
    temp_col = f"_{uuid4().hex}"
    fields = {name: col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def flatten_struct(df: DataFrame, struct_name: str, **overrides: Column) -> DataFrame:
    """Select only the fields of a struct column, adding or replacing those in ``overrides``."""
    struct_col = col(struct_name)
    for name, value in overrides.items():
        struct_col = struct_col.withField(name, value)
    return df.select(struct_col.alias(struct_name)).select(f"{struct_name}.*")


def assign_shards(df: DataFrame, num_shards: int) -> DataFrame:
    """Bucket the hash in the ``shard`` column into ``num_shards`` shards and repartition evenly."""
    num_shards = max(num_shards, 1)
    sharded = df.withColumn("shard", pmod("shard", lit(num_shards)).cast("int"))
    return sharded.repartitionById(min(num_shards, get_shuffle_partitions(df)), "shard")


def slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a string, binary or list array into slices of about ``size`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    slice_ids = np.cumsum(length_fn(values).to_numpy(), dtype=np.int64) // size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield values[start:end]


def columns(**arrays: Any) -> pa.StructArray:
    """Build a batch function's struct array result from one array per column."""
    return pa.record_batch(arrays).to_struct_array()
