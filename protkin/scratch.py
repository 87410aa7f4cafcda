"""Intermediate tables in the cluster's shared scratch directory.

Results that are reused, or that end an iteration of an iterative job, are written as Parquet
under ``spark.checkpoint.dir`` and read back. Unlike cached blocks, these tables survive
executor loss. Spark also gets accurate size statistics, so it broadcasts a table only while
it is small.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from protkin import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Disabling dictionary encoding keeps file size close to in-memory size, which is what the
# broadcast threshold is meant to bound. Small row groups let a large file split across tasks.
_WRITE_OPTIONS = {
    "compression": "snappy",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp dir."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file://{Path(tempfile.gettempdir()).resolve()}"


_app_scratch_dirs: dict[tuple[str, str], str] = {}


def _get_app_scratch_dir(spark: SparkSession) -> str:
    """Get or create this application's scratch subdirectory, which is deleted on exit."""
    root = get_scratch_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _app_scratch_dirs:
        app_dir = f"{root}/protkin-{uuid4().hex}"
        fs, hadoop_path = filesystem.resolve(spark, app_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _app_scratch_dirs[cache_key] = app_dir
    return _app_scratch_dirs[cache_key]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_get_app_scratch_dir(spark)}/{purpose}-{uuid4().hex}"


def observe_metrics(rows: DataFrame, **totals: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the row count and ``totals`` on the next action."""
    observation = Observation()
    aggregates = (expr.alias(name) for name, expr in totals.items())
    return (
        rows.observe(observation, F.expr("count(1) AS rows"), *aggregates),
        observation,
    )


@dataclass(frozen=True)
class ScratchTable:
    """An intermediate table created by :func:`save`, with the metrics observed on write."""

    frame: DataFrame = field(compare=False)
    totals: dict[str, Any] = field(compare=False)
    _folder: str

    @property
    def rows(self) -> int:
        """The number of rows in the table."""
        return self.totals["rows"]

    def discard(self) -> None:
        """Delete the table's files. Call only when nothing needs to read it any more."""
        fs, hadoop_path = filesystem.resolve(self.frame.sparkSession, self._folder)
        fs.delete(hadoop_path, True)


_temporary_tables: ContextVar[list[ScratchTable] | None] = ContextVar(
    "temporary_tables", default=None
)


@contextmanager
def temporary_tables() -> Iterator[list[ScratchTable]]:
    """Track the scratch tables created inside the block and delete them on exit.

    This keeps intermediate tables from accumulating in long-running applications.
    Yields the list of tracked tables; remove a table from the list to retain it.
    """
    tables: list[ScratchTable] = []
    token = _temporary_tables.set(tables)
    try:
        yield tables
    finally:
        _temporary_tables.reset(token)
        for table in tables:
            table.discard()


def save(rows: DataFrame, **totals: Column) -> ScratchTable:
    """Materialize ``rows``, collecting the row count and ``totals`` aggregates in the same pass."""
    observed_df, observation = observe_metrics(rows, **totals)
    return replace(_write(observed_df), totals=observation.get)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back to truncate the lineage."""
    return _write(rows).frame


def _write(rows: DataFrame) -> ScratchTable:
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.options(**_WRITE_OPTIONS).parquet(path)
    table = ScratchTable(spark.read.schema(rows.schema).parquet(path), {}, path)
    if (tables := _temporary_tables.get()) is not None:
        tables.append(table)
    return table


def read_scratch_tables(tables: Sequence[ScratchTable]) -> DataFrame:
    """Read several scratch tables with the same schema in a single scan."""
    first_df = tables[0].frame
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(t._folder for t in tables)
    )
