"""Versioned Parquet table store with atomic multi-table commits.

Overwriting a folder while a job is reading it destroys the data. Each run therefore writes only
new Parquet folders, then commits one small pointer file that lists the folders of every table:

    <root>/data/<table>/store_write=<unique id>/    immutable Parquet data
    <root>/published/<version>.json                 pointer file; readers use the latest version

A table is the union of its folders. A run that fails before committing leaves unreferenced
folders, which are invisible to readers. This module never deletes or overwrites a file.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitledger.sources.files import TextFolder, list_partition_folders
from pitledger.sources.schemas import check_schema
from pitledger.sources.scratch import new_work_folder, temporary_work

WRITE_COLUMN = "store_write"


@dataclass(frozen=True)
class TableMetadata:
    """Metadata for one table, as recorded in a pointer file."""

    location: str
    schema: dict
    # Maps each part to its folder, relative to `location`.
    parts: dict[str, str]
    # Change-tracking columns, which are only meaningful for rows from the latest write.
    private: list[str]
    last_write: str

    def public_schema(self) -> StructType:
        fields = StructType.fromJson(self.schema)
        return StructType([field for field in fields if field.name not in self.private])


class State:
    """The state of all tables after a run, plus lightweight job metadata in `notes`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run_id: str | None,
        tables: dict[str, TableMetadata],
        notes: dict[str, Any],
    ) -> None:
        self.spark = spark
        self.root = root
        self.run_id = run_id
        self.tables = dict(tables)
        self.notes = dict(notes)

    def has(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str) -> dict[str, str]:
        """Return the folder of each table part, or an empty dict if the table does not exist."""
        return self._folders(self.tables[name]) if self.has(name) else {}

    def write_ids(self, name: str) -> dict[str, str]:
        """Map each table part to the write that produced it."""
        return {
            part: path.partition("/")[0]
            for part, path in self.tables[name].parts.items()
        }

    def read(
        self, name: str, parts: Iterable[str] | None = None, *, private: bool = False
    ) -> DataFrame:
        """Read a table or a subset of its parts, optionally including the `private` columns."""
        if not self.has(name):
            raise LookupError(f"no table {name!r} has been published in {self.root}")
        table = self.tables[name]
        if parts is not None:
            table = replace(
                table, parts={p: table.parts[p] for p in parts if p in table.parts}
            )
        return self.scan(table, private=private)

    def scan(self, table: TableMetadata, *, private: bool = False) -> DataFrame:
        """Read a table's folders in a single Parquet scan."""
        schema = StructType.fromJson(table.schema) if private else table.public_schema()
        if not table.parts:
            return self.spark.range(1).where(F.lit(False)).select().to(schema)
        reader = self.spark.read.schema(
            StructType(list(schema)).add(WRITE_COLUMN, "string")
        )
        folders = self._folders(table).values()
        df = reader.option("basePath", f"{self.root}/{table.location}").parquet(
            *folders
        )
        if private:
            is_latest_write = F.col(WRITE_COLUMN) == table.last_write
            df = df.withColumns(
                {name: F.when(is_latest_write, F.col(name)) for name in table.private}
            )
        return df.to(schema)

    def _folders(self, table: TableMetadata) -> dict[str, str]:
        return {
            part: f"{self.root}/{table.location}/{path}"
            for part, path in table.parts.items()
        }


class Draft(State):
    """An uncommitted snapshot that stages a run's writes. Obtained from `Store.publish`.

    `writes` records the table name and the metadata of the added parts for each write.
    """

    def __init__(self, snapshot: State, run_id: str) -> None:
        super().__init__(
            snapshot.spark, snapshot.root, run_id, snapshot.tables, snapshot.notes
        )
        self.writes: list[tuple[str, TableMetadata]] = []

    def replace(
        self, name: str, df: DataFrame, *, private: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with `df` and return the data read back from storage.

        `private` columns track this run's row-level changes and are hidden from readers by default.
        """
        self.write(name, df.schema, df.write.parquet, private=private)
        return self.read(name, private=True)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        self.write(name, df.schema, df.write.parquet, keep=self.folders(name))

    def write(
        self,
        name: str,
        schema: StructType,
        write_fn: Callable[[str], None],
        *,
        keep: Collection[str] = (),
        private: Sequence[str] = (),
    ) -> None:
        """Stage a table made of the parts in `keep` plus a new folder written by `write_fn`.

        If that folder is partitioned, each value of its first partition column becomes a part.
        """
        if keep:
            check_schema(name, schema, self.tables[name].public_schema())
        write_id = uuid.uuid4().hex
        location = f"data/{name}"
        folder = f"{WRITE_COLUMN}={write_id}"
        write_fn(path := f"{self.root}/{location}/{folder}")
        new_parts = {
            part or folder: f"{folder}/{part}"
            for part in list_partition_folders(self.spark, path)
        }
        metadata = TableMetadata(
            location,
            schema.toNullable().jsonValue(),
            new_parts,
            list(private),
            write_id,
        )
        retained_parts = {part: self.tables[name].parts[part] for part in keep}
        self.tables[name] = replace(metadata, parts=retained_parts | new_parts)
        self.writes.append((name, metadata))


class Store:
    """Versioned tables under one root folder. Supports a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open the store at `root`, or create a new one in the cluster's shared folder."""
        self.spark = spark
        self.root = (root or new_work_folder(spark)).rstrip("/")
        self._pointers = TextFolder(spark, f"{self.root}/published")
        self._serial = 0
        self._published = State(spark, self.root, None, {}, {})

    def has(self, name: str) -> bool:
        """Return whether the named table has been published."""
        return self.latest().has(name)

    def read(self, name: str, *, private: bool = False) -> DataFrame:
        """Read a table from the latest snapshot. Later commits do not affect the DataFrame."""
        return self.latest().read(name, private=private)

    def folders(self) -> dict[str, list[str]]:
        """Return the active folders by table. Others belong to old snapshots or unfinished runs."""
        snapshot = self.latest()
        return {
            name: sorted(snapshot.folders(name).values()) for name in snapshot.tables
        }

    def latest(self) -> State:
        """Return the latest published snapshot."""

        def is_unpublished(version: int) -> bool:
            return not self._pointers.exists(_pointer_name(version))

        if not is_unpublished(self._serial + 1):
            # Versions are contiguous, so binary search finds the latest without listing files.
            self._serial = (
                bisect_left(range(10**10), True, self._serial + 2, key=is_unpublished)
                - 1
            )
            self._published = self._load(self._serial)
        return self._published

    def has_run(self, run_id: str) -> bool:
        """Return whether `run_id` was ever published, in which case it must not be rerun."""
        return any(snapshot.run_id == run_id for snapshot in self._newest_first())

    def as_of(self, run_id: str) -> State:
        """Return the snapshot published by the given run."""
        for snapshot in self._newest_first():
            if snapshot.run_id == run_id:
                return snapshot
        raise LookupError(f"no run {run_id!r} has been published in {self.root}")

    @contextmanager
    def publish(self, run_id: str) -> Iterator[Draft]:
        """Stage writes in a draft and commit them atomically if the block exits without an error.

        Temporary tables created within the block are cleaned up on exit. Raises `FileExistsError`
        if a concurrent writer commits first.
        """
        draft = Draft(self.latest(), run_id)
        version = self._serial + 1
        with temporary_work(self.spark):
            yield draft
        pointer = {"run_id": run_id, "tables": draft.tables, "notes": draft.notes}
        self._pointers.create(
            _pointer_name(version), json.dumps(pointer, default=asdict)
        )
        self._serial, self._published = version, State(self.spark, self.root, **pointer)

    def _newest_first(self) -> Iterator[State]:
        yield self.latest()
        yield from map(self._load, reversed(range(1, self._serial)))

    def _load(self, version: int) -> State:
        pointer = json.loads(self._pointers.read(_pointer_name(version)))
        tables = {
            name: TableMetadata(**entry) for name, entry in pointer["tables"].items()
        }
        return State(self.spark, self.root, pointer["run_id"], tables, pointer["notes"])


def _pointer_name(version: int) -> str:
    return f"{version:010d}.json"
