"""Locate and read input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from protkin import filesystem
from protkin.schemas import TABLE_SCHEMAS
from protkin.sources.store import TableStore

DataDir = str | Sequence[str]


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files with the named table's schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_table(
    spark: SparkSession, data_dir: DataDir, name: str, *extra_cols: str
) -> DataFrame:
    """Read a table from the first data directory that contains it.

    The table can be either ``<name>.parquet`` or a table that a job has published there, so one
    job's output can be the next job's input. For published tables, any ``extra_cols`` that
    exist are also selected.
    """
    search_dirs = [data_dir] if isinstance(data_dir, str) else data_dir
    for directory in search_dirs:
        if filesystem.exists(spark, path := f"{directory}/{name}.parquet"):
            return read_parquet(spark, path, name)
        if (snapshot := TableStore(spark, directory).snapshot()).has(name):
            df = snapshot.read(name)
            return df.select(
                *TABLE_SCHEMAS[name].names, *(c for c in extra_cols if c in df.columns)
            )
    raise FileNotFoundError(f"no table {name} in the data folders {list(search_dirs)}")
