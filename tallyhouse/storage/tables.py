"""Versioned tables with atomic commits on plain Parquet.

Data is only ever written to new folders. A numbered commit file then lists the folders that make
up each table, and readers use the latest commit. Overwrite, append and upsert differ only in which
folders the next commit lists. A job that fails before committing has no visible effect, and a
reader that started before a commit keeps a consistent snapshot.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.frames import create_small_df
from tallyhouse.storage.folders import Folder, escape_glob

PART_COLUMN = "_part"
PARTITION_COLUMN = "_partition"
DATA_FOLDER = "data"


@dataclass(frozen=True)
class Table:
    """An immutable table snapshot: a schema and the Parquet folders (parts) that hold its data.

    ``parts`` maps each part to its size in bytes. ``widened`` is true if the schema has evolved,
    so that some parts may be missing columns.
    """

    folder: Folder
    schema: StructType
    parts: Mapping[str, int] = field(default_factory=dict)
    widened: bool = False

    def read(self) -> DataFrame:
        """Read the table. Columns added after a part was written are null for its rows."""
        spark = self.folder.spark
        if not self.parts:
            return create_small_df(spark, [], self.schema)
        paths = [escape_glob((self.folder / part).path) for part in self.parts]
        return spark.read.schema(self.schema).parquet(*paths)

    def read_with_part(self) -> DataFrame:
        """Read the table with an extra column holding each row's part name."""
        # This runs on every row, where searching the whole path would cost more than the scan.
        dir_length = (
            "octet_length(_metadata.file_path) - octet_length(_metadata.file_name) - 1"
        )
        parent_dir = f"string(substring(binary(_metadata.file_path), 1, {dir_length}))"
        relative_dir = f"substring_index({parent_dir}, '/{DATA_FOLDER}/', -1)"
        part = (
            F.expr(f"'{DATA_FOLDER}/' || {relative_dir}") if self.parts else F.lit("")
        )
        return self.read().withColumn(PART_COLUMN, part)

    @property
    def size(self) -> int:
        return sum(self.parts.values())

    @property
    def partitions(self) -> set[str]:
        return set(map(partition_of, self.parts))

    def only(self, partitions: Collection[str]) -> Table:
        """Return the table pruned to the given partitions."""
        return self.keeping(lambda part: partition_of(part) in partitions)

    def keeping(self, predicate: Callable[[str], bool]) -> Table:
        """Return a table with only the parts whose name satisfies ``predicate``."""
        return replace(
            self, parts={part: n for part, n in self.parts.items() if predicate(part)}
        )

    def __sub__(self, other: Table) -> Table:
        """Return a table without the parts in ``other``."""
        return self.keeping(lambda part: part not in other.parts)

    def __add__(self, other: Table) -> Table:
        """Combine the parts of both tables, adding new columns from ``other`` to the schema."""
        schema = merge_schemas(self.schema, other.schema)
        widened = any(
            t.widened or len(t.schema) < len(schema) for t in (self, other) if t.parts
        )
        return Table(self.folder, schema, {**self.parts, **other.parts}, widened)


class TableGroup:
    """Tables that are committed together, opened at a given version (the latest by default).

    ``progress`` holds metadata committed with the tables, such as the loads they contain, so that
    a restarted job can resume. A group supports one writer at a time: a commit fails if another
    writer has committed since the group was opened. ``on_commit`` is called with the changed tables
    after each commit.
    """

    def __init__(
        self,
        folder: Folder,
        version: int | None = None,
        on_commit: Callable[[Mapping[str, Table]], None] | None = None,
    ) -> None:
        self.folder, self._announce = folder, on_commit
        self._commits = folder / "commits"
        self.version = self._latest_version() if version is None else version
        manifest = (
            json.loads(self._commits.read_text(_commit_file_name(self.version)))
            if self.version
            else {}
        )
        self.progress: dict[str, Any] = manifest.get("progress", {})
        self.tables: dict[str, Table] = {
            name: Table(
                folder, StructType.fromJson(t["schema"]), t["parts"], t["widened"]
            )
            for name, t in manifest.get("tables", {}).items()
        }

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, to avoid listing a long commit log."""
        version, step = 0, 1
        while step:
            if self._commits.has(_commit_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    @property
    def nothing(self) -> Table:
        """An empty table with no columns, to which any other table can be added."""
        return Table(self.folder, StructType())

    def table(self, name: str) -> Table:
        """Return the named table, or an empty table if it has not been committed yet."""
        return self.tables.get(name, self.nothing)

    def start_over(self) -> None:
        """Reset tables and progress so that the next commit inherits no earlier state."""
        self.tables, self.progress = {}, {}

    def write(self, df: DataFrame, partition: Column | None = None) -> Table:
        """Write ``df`` to a new folder, which readers do not see until it is committed.

        Each ``partition`` value becomes its own part, and must contain only letters, digits and
        dashes.
        """
        data_dir = f"{DATA_FOLDER}/{uuid.uuid4().hex}"
        target = self.folder / data_dir
        if partition is None:
            df.write.parquet(target.path)
            return Table(self.folder, df.schema, {data_dir: target.size()})
        df.withColumn(PARTITION_COLUMN, partition).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(target.path)
        schema = StructType(
            [column for column in df.schema if column.name != PARTITION_COLUMN]
        )
        parts = [f"{data_dir}/{part}" for part in target.names()]
        return Table(self.folder, schema, self.folder.sizes(parts))

    def commit(
        self, tables: Mapping[str, Table], progress: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit ``tables`` and ``progress``, leaving other entries unchanged."""
        changed_tables, tables = tables, {**self.tables, **tables}
        progress = {**self.progress, **(progress or {})}
        metadata = {
            name: {
                "schema": t.schema.jsonValue(),
                "parts": t.parts,
                "widened": t.widened,
            }
            for name, t in tables.items()
        }
        self._commits.publish_text(
            _commit_file_name(self.version + 1),
            json.dumps({"tables": metadata, "progress": progress}),
        )
        self.version, self.tables, self.progress = self.version + 1, tables, progress
        if self._announce:
            self._announce(changed_tables)


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns from ``incoming`` to ``existing``, matching names case-insensitively."""
    existing_types = {
        column.name.lower(): column.dataType.simpleString() for column in existing
    }
    for column in incoming:
        new_type = column.dataType.simpleString()
        old_type = existing_types.get(column.name.lower(), new_type)
        if old_type != new_type:
            raise ValueError(
                f"column {column.name!r} is stored as {old_type}, not {new_type}"
            )
    return StructType(
        [*existing, *(c for c in incoming if c.name.lower() not in existing_types)]
    )


def partition_of(part: str) -> str:
    """Return a part's partition value, or an empty string if the table is unpartitioned."""
    return part.partition(f"/{PARTITION_COLUMN}=")[2]


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"
