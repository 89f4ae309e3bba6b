"""A directory of Parquet tables with atomic multi-table commits.

A table can only be appended to or replaced, in full or by partition. Every write goes to a new subdirectory, and a
commit is a small JSON manifest that lists each table's directories and the loads applied so far. Data files are
immutable, so a job that fails midway leaves the last commit intact, and readers get snapshot isolation.
Only one writer at a time is supported.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trisketch.sources.location import Location

Partition = tuple[int | None, ...]
_WRITE_ID_COLUMN = "write_id"


class SettingsMismatchError(ValueError):
    """Raised when the requested settings differ from those of the persisted state."""


@dataclass(frozen=True)
class TableLayout:
    """A table's partition columns, each mapped to an integer SQL expression, and the sort order within its files.

    A partition column that is not in the input schema exists only in directory names and in read predicates.
    """

    partition_by: Mapping[str, str] = field(default_factory=dict)
    sort_by: Sequence[str] = ()

    def with_partition(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {name: F.expr(sql_expr) for name, sql_expr in self.partition_by.items()}
        )

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        return set(
            map(
                tuple,
                self.with_partition(rows)
                .select(*self.partition_by)
                .distinct()
                .collect(),
            )
        )


UNPARTITIONED = TableLayout()


class Snapshot:
    """A read-only view of the tables as of one commit."""

    def __init__(self, root: Location, manifest: dict[str, Any]):
        self._root = root
        self._manifest = manifest
        self._tables = manifest["tables"]

    @property
    def settings(self) -> dict[str, Any]:
        return self._manifest["settings"]

    def has_table(self, name: str) -> bool:
        return name in self._tables

    def last_load(self, load_name: str) -> int:
        """Return the sequence number of the last committed load with this name, or -1 if there is none."""
        return self._manifest["loads"].get(load_name, -1)

    def has_load(self, load_name: str, sequence_number: int = 0) -> bool:
        """Return whether this load, or a later one with the same name, has been committed."""
        return self.last_load(load_name) >= sequence_number

    def read(
        self,
        name: str,
        predicate: Column | None = None,
        only: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Read a table. Spark prunes partitions using ``predicate``; ``only`` limits file listing to those given."""
        if not self.has_table(name):
            raise FileNotFoundError(
                f"no table {name!r} has been committed at {self._root.path}"
            )
        return self._scan(
            name,
            [
                f
                for f in self._folders(name)
                if only is None or _parse_partition_path(f) in only
            ],
            predicate,
        )

    def with_saved(self, name: str, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the named table, if it exists."""
        return rows.unionByName(self.read(name)) if self.has_table(name) else rows

    def pieces(self, name: str) -> Counter[Partition]:
        """Count the writes that make up each partition. An unpartitioned table has the single partition ``()``."""
        return Counter(map(_parse_partition_path, self._folders(name)))

    def unused_folders(self) -> list[str]:
        """List directories orphaned by earlier or incomplete commits. Delete them only while no job uses the store."""
        return [
            f"{self._root.path}/{name}/{folder}"
            for name in self._tables
            for folder in sorted(
                set(self._written(name, "*")) - set(self._folders(name))
            )
        ]

    def _folders(self, name: str) -> list[str]:
        return self._tables[name]["folders"] if self.has_table(name) else []

    def _written(self, name: str, write_id: str) -> list[str]:
        partition_globs = (
            f"{column}=*" for column in self._tables[name]["partition_by"]
        )
        return (self._root / name).matches(
            "/".join([f"{_WRITE_ID_COLUMN}={write_id}", *partition_globs])
        )

    def _scan(
        self, name: str, folders: Iterable[str], predicate: Column | None = None
    ) -> DataFrame:
        metadata = self._tables[name]
        base_path = f"{self._root.path}/{name}"
        reader = self._root.spark.read.schema(
            StructType.fromJson(metadata["schema"]).add(_WRITE_ID_COLUMN, "string")
        )
        df = reader.option("basePath", base_path).parquet(
            *(f"{base_path}/{folder}" for folder in folders)
        )
        return (df if predicate is None else df.filter(predicate)).select(
            *metadata["columns"]
        )


class Transaction(Snapshot):
    """A writable snapshot. Its writes are visible only within the transaction until it is committed."""

    def replace(
        self,
        name: str,
        rows: DataFrame,
        layout: TableLayout = UNPARTITIONED,
        only: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Overwrite a table, or just the partitions in ``only``, with ``rows`` and return a scan of the new files."""
        active_folders = (
            []
            if only is None
            else [
                folder
                for folder in self._folders(name)
                if _parse_partition_path(folder) not in only
            ]
        )
        output_df = layout.with_partition(rows)
        write_id = uuid.uuid4().hex
        if sort_columns := [*layout.partition_by, *layout.sort_by]:
            output_df = output_df.sortWithinPartitions(*sort_columns)
        output_df.write.partitionBy(*layout.partition_by).parquet(
            f"{self._root.path}/{name}/{_WRITE_ID_COLUMN}={write_id}"
        )
        metadata = {"schema": output_df.schema.jsonValue(), "columns": rows.columns}
        self._tables[name] = {
            **metadata,
            "partition_by": list(layout.partition_by),
            "folders": active_folders,
        }
        new_folders = self._written(name, write_id)
        active_folders += new_folders
        return self._scan(name, new_folders)

    def append(
        self, name: str, rows: DataFrame, layout: TableLayout = UNPARTITIONED
    ) -> DataFrame:
        """Append ``rows`` to a table and return a scan of the new files."""
        return self.replace(name, rows, layout, only=())

    def in_parallel(
        self, write_fn: Callable[[str, DataFrame], DataFrame], **tables: DataFrame
    ) -> dict[str, DataFrame]:
        """Run a write such as ``append`` on several tables concurrently, so that their Spark jobs overlap."""
        with ThreadPoolExecutor(len(tables)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(df.sparkSession)(write_fn), name, df
                )
                for name, df in tables.items()
            ]
        return {name: future.result() for name, future in zip(tables, futures)}


class TableStore:
    """The tables at ``path``. ``settings`` are persisted with them, and reopening with different ones fails."""

    def __init__(
        self, spark: SparkSession, path: str, settings: Mapping[str, Any] | None = None
    ):
        self.root = Location(spark, path)
        self._settings = json.loads(json.dumps(settings or {}))
        self._version = 0
        saved_settings = self.snapshot().settings
        if settings is not None and saved_settings != self._settings:
            raise SettingsMismatchError(
                f"the state at {path} was made with {saved_settings}, not {self._settings}"
            )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit."""
        return Snapshot(self.root, self._manifest(self._latest_version()))

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name)

    @contextmanager
    def commit(
        self, load_name: str | None = None, sequence_number: int = 0
    ) -> Iterator[Transaction]:
        """Open a transaction. If the ``with`` block exits normally, commit its changes and record the load."""
        version = self._latest_version()
        manifest = self._manifest(version)
        yield Transaction(self.root, manifest)
        if load_name is not None:
            manifest["loads"][load_name] = sequence_number
        self._commit_file(version + 1).publish_text(json.dumps(manifest))

    def _commit_file(self, version: int) -> Location:
        return self.root / f"_commits/{version:012d}.json"

    def _manifest(self, version: int) -> dict[str, Any]:
        if version == 0:
            return {"settings": self._settings, "loads": {}, "tables": {}}
        return json.loads(self._commit_file(version).read_text())

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        version, step = self._version, 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        self._version = version
        return version


def save_table(rows: DataFrame, path: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` in the store at ``path`` with ``rows`` and return a scan of the new files."""
    with TableStore(rows.sparkSession, path).commit() as txn:
        return txn.replace(name, rows)


def _parse_partition_path(folder: str) -> Partition:
    values = (segment.partition("=")[2] for segment in folder.split("/")[1:])
    return tuple(
        int(value) if value.lstrip("-").isdigit() else None for value in values
    )
