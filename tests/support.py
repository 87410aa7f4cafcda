"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from protkin.operators.graph.model import Graph
from protkin.schemas import EDGE_COLUMNS, EDGES, NODES, TABLE_SCHEMAS

Record = dict[str, Any]


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def write_rows(path: Path, table: str, rows: Iterable[Mapping[str, Any]]) -> None:
    """Write a Parquet file with the named table's schema; omitted columns are null."""
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def write_tables(folder: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Create a data directory with the given rows; all other tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def create_table_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame with the named table's schema; omitted columns are null."""
    schema = TABLE_SCHEMAS[table]
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def graph_of(
    spark: SparkSession, edge_tuples: Iterable[tuple], *extra_nodes: str
) -> Graph:
    """Build a graph from ``(src, dst)`` or ``(src, dst, similarity)`` edge tuples."""
    edges = [
        dict(zip(EDGE_COLUMNS, (edge_id, *edge_tuple, 1.0), strict=False))
        for edge_id, edge_tuple in enumerate(edge_tuples)
    ]
    ids = {
        *extra_nodes,
        *(edge[endpoint] for edge in edges for endpoint in ("src", "dst")),
    }
    nodes = create_table_df(
        spark, NODES, ({"protein_id": node_id} for node_id in sorted(ids))
    )
    return Graph(nodes, create_table_df(spark, EDGES, edges))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark session config value and restore it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def read_table_rows(data_dir: str, name: str) -> list[Record]:
    """Read all rows of an input table."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def fetch_sql_rows(connection: duckdb.DuckDBPyConnection, sql: str) -> list[Record]:
    """Run a DuckDB query and return its rows as dicts."""
    return connection.sql(sql).arrow().read_all().to_pylist()


def collect_rows(frame: DataFrame) -> list[Record]:
    """Collect the rows of a DataFrame as dicts."""
    return frame.toArrow().to_pylist()


def tuples(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_rows(frame.select(*columns) if columns else frame)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (1, round(value, 7) if isinstance(value, float) else value)


def _values_equal(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted


def assert_same_rows(got: list[Record], wanted: list[Record]) -> None:
    """Assert that rows match in any order, tolerating only float error from summation order."""
    for actual, expected in zip(
        sorted(got, key=_sort_key), sorted(wanted, key=_sort_key), strict=False
    ):
        assert list(actual) == list(
            expected
        ), f"columns {list(actual)} != {list(expected)}"
        assert all(
            map(_values_equal, actual.values(), expected.values())
        ), f"{actual} != {expected}"
    assert len(got) == len(wanted), f"{len(got)} rows != {len(wanted)} rows"
