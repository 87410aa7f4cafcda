"""A table store with atomic multi-table commits.

Every write goes to a new directory under the store's root. A numbered JSON manifest, written last,
lists each table's directories. Readers therefore see all of a commit or none of it, a failed job
leaves the previous version readable, and files are never overwritten or deleted. A store supports
one writer at a time; if two overlap, the later commit fails.

Upserts and deletes write only the changed rows, so that a micro-batch does not rewrite a large
table. These changes are merged on read and compacted once enough have accumulated.
"""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from protkin import filesystem
from protkin.concurrency import run_concurrently
from protkin.operators.ranking import latest_per_key
from protkin.scratch import observe_metrics

# A table read scans at most this many data directories, and as many change directories.
MAX_FOLDERS = 16
# A table is fully rewritten only once its pending changes reach this fraction of its row count.
REWRITE_SHARE = 0.25
# Used unless the session sets a codec. Snappy only compresses repeats, and sequences have few.
DEFAULT_CODEC = "zstd"


@dataclass
class _Table:
    """Table metadata, including the row count of each data and change directory."""

    layout: str
    folders: dict[str, int]
    key: str | None = None
    change_folders: dict[str, int] = field(default_factory=dict)
    partitioned_by: str | None = None


@dataclass
class _Version:
    number: int = 0
    tables: dict[str, _Table] = field(default_factory=dict)
    files: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class Snapshot:
    """A view of a store's tables as of one commit."""

    def __init__(self, spark: SparkSession, root: str, version: _Version) -> None:
        self.spark = spark
        self._root = root
        self._version = version

    @property
    def notes(self) -> dict[str, Any]:
        """Small JSON metadata stored with the tables, such as a job report or stream progress."""
        return self._version.notes

    @property
    def tables(self) -> list[str]:
        """The sorted table names."""
        return sorted(self._version.tables)

    def has(self, name: str) -> bool:
        """Return whether a table or file directory is published under this name."""
        return name in self._version.tables or name in self._version.files

    def read(self, name: str) -> DataFrame:
        """Read the table with all upserts and deletes applied."""
        if name not in self._version.tables:
            raise FileNotFoundError(f"no table {name} in {self._root}")
        table = self._version.tables[name]
        base_df = self._scan(table, table.folders)
        if not table.change_folders:
            return base_df
        unchanged_df = base_df.join(
            self._changes(table).select(table.key), table.key, "anti"
        )
        upserted_df = self._latest_changes(table).filter("NOT _deleted")
        return unchanged_df.select(*base_df.columns).union(
            upserted_df.select(*base_df.columns)
        )

    def location(self, name: str) -> str:
        """Return the directory of the files published under this name."""
        return f"{self._root}/{self._version.files[name]}"

    def _scan(
        self, table: _Table, folders: Iterable[str], **extra_columns: str
    ) -> DataFrame:
        schema = StructType.fromJson(json.loads(table.layout))
        for name, data_type in extra_columns.items():
            schema.add(name, data_type)
        paths = [f"{self._root}/{f}" for f in folders]
        read = self.spark.read.schema(schema).parquet
        if table.partitioned_by:
            return reduce(
                DataFrame.union, (read(path).select(*schema.names) for path in paths)
            )
        return read(*paths)

    def _changes(self, table: _Table) -> DataFrame:
        return self._scan(
            table, table.change_folders, _deleted="boolean", _order="long"
        )

    def _latest_changes(self, table: _Table) -> DataFrame:
        return latest_per_key(self._changes(table), table.key, ["_order"])


class Commit(Snapshot):
    """An open transaction. Staged changes are visible only through it until committed."""

    def replace(self, name: str, rows: DataFrame, **totals: Column) -> dict[str, Any]:
        """Replace the table with ``rows``. Return the row count and the ``totals`` aggregates."""
        folder, metrics = self._write(name, rows, **totals)
        self._version.tables[name] = _Table(
            rows.schema.json(), {folder: metrics["rows"]}
        )
        return metrics

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Replace several tables concurrently. Return the row count of each."""
        writes = (partial(self.replace, name, df) for name, df in tables.items())
        results = run_concurrently(self.spark, *writes)
        return {
            name: metrics["rows"] for name, metrics in zip(tables, results, strict=True)
        }

    def append(
        self, name: str, rows: DataFrame, partitioned_by: str | None = None
    ) -> None:
        """Append rows to the table. ``partitioned_by`` applies only when the table is created."""
        if not self.has(name):
            folder, metrics = self._write(name, rows, partitioned_by)
            table = _Table(rows.schema.json(), {folder: metrics["rows"]})
            table.partitioned_by, self._version.tables[name] = partitioned_by, table
        elif (table := self._version.tables[name]).change_folders:
            self.upsert(name, rows, table.key)
        else:
            if len(table.folders) >= MAX_FOLDERS:
                to_compact = sorted(table.folders, key=table.folders.get)[
                    : MAX_FOLDERS // 2
                ]
                rows = rows.unionByName(self._scan(table, to_compact)).hint("rebalance")
                table.folders = {
                    f: n for f, n in table.folders.items() if f not in to_compact
                }
            self._add(name, rows, table.folders)

    def upsert(
        self, name: str, rows: DataFrame, key: str, deleted: str = "false"
    ) -> None:
        """Upsert ``rows``, which must be unique by ``key``, into the table.

        Rows matching the SQL predicate ``deleted`` delete their key from the table instead.
        """
        if not self.has(name):
            self.replace(name, rows.filter(~expr(deleted)))
            return
        table = self._version.tables[name]
        if table.key not in (None, key):
            raise ValueError(f"{name} has pending changes by {table.key}, not by {key}")
        table.key = key
        self._add_changes(name, rows.withColumn("_deleted", expr(deleted)))
        if len(table.change_folders) <= MAX_FOLDERS:
            return
        if sum(table.change_folders.values()) >= REWRITE_SHARE * sum(
            table.folders.values()
        ):
            self.replace(name, self.read(name).hint("rebalance"))
        else:
            latest_changes = self._latest_changes(table)
            table.change_folders = {}
            self._add_changes(name, latest_changes)

    def delete(self, name: str, keys: DataFrame) -> None:
        """Delete the rows whose key is in ``keys``, a DataFrame with only the key column."""
        (key,) = keys.columns
        self.upsert(name, keys, key, deleted="true")

    def new_location(self, name: str) -> str:
        """Allocate a directory for files of any format, superseding the last one for ``name``."""
        self._version.files[name] = self._new_folder(name)
        return self.location(name)

    def _add_changes(self, name: str, changes: DataFrame) -> None:
        folders = self._version.tables[name].change_folders
        self._add(
            name, changes.withColumn("_order", lit(len(folders)).cast("long")), folders
        )

    def _add(self, name: str, rows: DataFrame, folders: dict[str, int]) -> None:
        folder, metrics = self._write(
            name, rows, self._version.tables[name].partitioned_by
        )
        if metrics["rows"]:
            folders[folder] = metrics["rows"]

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self._version.number:08d}-{uuid4().hex[:12]}"

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partitioned_by: str | None = None,
        **totals: Column,
    ) -> tuple[str, dict[str, Any]]:
        folder = self._new_folder(name)
        if partitioned_by:
            rows = rows.hint("rebalance", partitioned_by)
        observed_df, observation = observe_metrics(rows, **totals)
        codec = self.spark.conf.get(
            "spark.sql.parquet.compression.codec", DEFAULT_CODEC
        )
        writer = observed_df.write.option("compression", codec)
        writer.parquet(f"{self._root}/{folder}", partitionBy=partitioned_by)
        return folder, observation.get


class TableStore:
    """A directory of tables that are committed atomically."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Read related tables from one snapshot for consistency."""
        return Snapshot(self.spark, self.root, self._latest_version())

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Commit the changes made inside the block, unless it raises."""
        version = self._latest_version()
        version.number += 1
        yield Commit(self.spark, self.root, version)
        manifest = json.dumps(asdict(version), indent=1)
        filesystem.create_text(self.spark, self._listing_path(version.number), manifest)

    def _listing_path(self, number: int) -> str:
        return f"{self.root}/_commits/{number:08d}.json"

    def _latest_version(self) -> _Version:
        # Commit numbers are contiguous, so an exponential search avoids a directory listing.
        number, step = 0, 1
        while step:
            if filesystem.exists(self.spark, self._listing_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if not number:
            return _Version()
        manifest = json.loads(
            filesystem.read_text(self.spark, self._listing_path(number))
        )
        tables = {
            name: _Table(**table) for name, table in manifest.pop("tables").items()
        }
        return _Version(tables=tables, **manifest)
