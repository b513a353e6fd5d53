"""Versioned Parquet tables with atomic multi-table commits.

Spark writes each change to a new folder. A numbered JSON manifest then lists the folders of
every table, along with the writing job's progress. Creating the manifest is the only step visible
to readers, so commits are atomic and a job that fails earlier has no effect. Files are never
overwritten or deleted. Concurrency control is optimistic: if two jobs modify the same version,
the second fails to publish.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from punctual.sources.filesystem import Folder

# Partition name for rows written without partitioning.
UNPARTITIONED = ""
# Number of same-generation folders that triggers compaction into one next-generation folder.
FOLD_WIDTH = 8


def _version_file(version: int) -> str:
    return f"_versions/{version:012d}.json"


def _compaction_generation(folder: str) -> int:
    """Return how many times the folder's rows have been compacted."""
    match = re.search(r"-fold(\d+)(/|$)", folder)
    return int(match[1]) if match else 0


class Store:
    """The latest published version of the tables under `root`, plus this instance's changes.

    A table can be split into partitions (`parts`), such as days, which are read and replaced
    independently. Partition names consist of letters, digits and dashes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)
        self.version = self._newest_version()
        manifest = {"tables": {}, "progress": {}}
        if self.version:
            manifest = json.loads(self._root.read_text(_version_file(self.version)))
        self._tables: dict[str, dict] = manifest["tables"]
        self.progress: dict = manifest["progress"]
        self._published = self._entries()

    def _newest_version(self) -> int:
        """Find the latest version by binary search, since streams publish too many to list."""

        def is_missing(version: int) -> bool:
            return not self._root.exists(_version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def parts(self, name: str) -> list[str]:
        return sorted(self._tables[name]["parts"]) if name in self else []

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        if name not in self:
            raise LookupError(
                f"no table {name} has been published under {self._root.path}"
            )
        partition_folders = self._tables[name]["parts"]
        selected = (
            partition_folders
            if parts is None
            else sorted(set(parts) & set(partition_folders))
        )
        folders = [
            folder for partition in selected for folder in partition_folders[partition]
        ]
        return self._read_folders(self._schema(name), folders)

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition: Column | str = UNPARTITIONED,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Append rows to a named partition, or partition them dynamically by a column.

        With dynamic partitioning, files are sorted by `order`. Returns the new rows as stored.
        """
        folder = f"{name}/{uuid.uuid4().hex}"
        if isinstance(partition, str):
            rows.write.parquet(f"{self._root.path}/{folder}")
            new_folders = {partition: folder}
        else:
            partitioned = rows.withColumn("part", partition.cast("string")).hint(
                "rebalance", "part"
            )
            writer = partitioned.sortWithinPartitions("part", *order).write.partitionBy(
                "part"
            )
            writer.parquet(f"{self._root.path}/{folder}")
            new_folders = {
                entry.removeprefix("part="): f"{folder}/{entry}"
                for entry in self._root.names(folder)
                if entry.startswith("part=")
            }
        self._list(name, rows.schema, new_folders)
        return self._read_folders(rows.schema, new_folders.values())

    def fold(
        self,
        name: str,
        order: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Compact partitions that have at least `FOLD_WIDTH` folders of the same generation.

        Their rows are passed through `combine` and written to one folder. After n appends, a
        partition has O(log n) folders and each row has been rewritten O(log n) times.
        """
        for partition, folders in self._tables[name]["parts"].items():
            for generation in range(max(map(_compaction_generation, folders)) + 1):
                candidates = [
                    folder
                    for folder in folders
                    if _compaction_generation(folder) == generation
                ]
                if partition != UNPARTITIONED and len(candidates) >= FOLD_WIDTH:
                    compacted_folder = f"{name}/{uuid.uuid4().hex}-fold{generation + 1}"
                    rows = combine(
                        self._read_folders(self._schema(name), candidates)
                    ).hint("rebalance")
                    rows = rows.sortWithinPartitions(*order) if order else rows
                    rows.write.parquet(f"{self._root.path}/{compacted_folder}")
                    folders[:] = [
                        *(folder for folder in folders if folder not in candidates),
                        compacted_folder,
                    ]

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition: Column | str = UNPARTITIONED,
        replaced: Iterable[str] | None = None,
    ) -> DataFrame:
        """Drop the `replaced` partitions (all partitions by default), then append `rows`."""
        self.forget(name, self.parts(name) if replaced is None else replaced)
        return self.append(name, rows, partition)

    def forget(self, name: str, parts: Iterable[str]) -> None:
        """Drop partitions from a table, retaining their files for readers of earlier versions."""
        for partition in set(parts).intersection(self.parts(name)):
            del self._tables[name]["parts"][partition]

    def adopt(self, name: str, path: str, schema: StructType) -> None:
        """Register external Parquet data in a table without copying it."""
        self._list(name, schema, {UNPARTITIONED: Folder(self.spark, path).uri()})

    def publish(self) -> None:
        """Atomically commit all changes and `progress`. Fails if another job committed first."""
        manifest = json.dumps({"tables": self._tables, "progress": self.progress})
        self._root.create_text(_version_file(self.version + 1), manifest)
        self.version += 1
        self._published = self._entries()

    def publish_beside_appends(self) -> None:
        """Rebase table changes onto concurrent appends and commit, keeping the latest `progress`.

        Otherwise, slow maintenance would always conflict with a stream committing twice a minute.
        """
        added = self._entries() - self._published
        removed = self._published - self._entries()
        schemas = {name: self._schema(name) for name in self._tables}
        while True:
            latest = Store(self.spark, self._root.path)
            if not removed <= latest._published:
                raise FileExistsError(
                    f"another job replaced the same data in {self._root.path}"
                )
            for name, schema in schemas.items():
                latest._list(name, schema, {})
            for name, partition, folder in removed:
                latest._unlist(name, partition, folder)
            for name, partition, folder in added:
                latest._list(name, schemas[name], {partition: folder})
            with suppress(FileExistsError):
                latest.publish()
                vars(self).update(vars(latest))
                return

    def folder_count(self, name: str, partition: str) -> int:
        return len(self._tables[name]["parts"][partition])

    def unused_folders(self) -> list[str]:
        """List folders unreferenced by this version: replaced, or orphaned by a failed job.

        They are safe to delete once no writers, and no readers of earlier versions, are running.
        """
        referenced = {folder for _, _, folder in self._entries()}
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}

        def find_unreferenced(parent: str) -> Iterator[str]:
            for folder in (f"{parent}/{entry}" for entry in self._root.names(parent)):
                if folder in referenced_parents:
                    yield from find_unreferenced(folder)
                elif folder not in referenced and not folder.endswith("/_SUCCESS"):
                    yield f"{self._root.path}/{folder}"

        table_folders = filter(self._root.exists, self._tables)
        return [path for name in table_folders for path in find_unreferenced(name)]

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def _entries(self) -> set[tuple[str, str, str]]:
        return {
            (name, partition, folder)
            for name, table in self._tables.items()
            for partition, folders in table["parts"].items()
            for folder in folders
        }

    def _list(self, name: str, schema: StructType, folders: dict[str, str]) -> None:
        """Add folders to the manifest and merge schemas. Columns a write lacks are read as null."""
        table = self._tables.setdefault(
            name, {"schema": schema.jsonValue(), "parts": {}}
        )
        current_schema = self._schema(name)
        new_fields = [
            field for field in schema if field.name not in current_schema.names
        ]
        table["schema"] = StructType([*current_schema, *new_fields]).jsonValue()
        for partition, folder in folders.items():
            table["parts"].setdefault(partition, []).append(folder)

    def _unlist(self, name: str, partition: str, folder: str) -> None:
        self._tables[name]["parts"][partition].remove(folder)
        if not self.folder_count(name, partition):
            self.forget(name, [partition])

    def _read_folders(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = [
            folder if ":/" in folder else f"{self._root.path}/{folder}"
            for folder in folders
        ]
        return self.spark.read.schema(schema).parquet(*paths)
