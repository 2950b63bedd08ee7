"""An output directory of Parquet tables with atomic multi-table commits.

Spark writes each change to a new directory. A small commit manifest, written last, lists
the directories that make up each table. Readers use the latest manifest, so they never
see partial output from a failed job, and a restarted job can tell what was committed.
Files are never overwritten or deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gasboard.workspace import Folder, new_folder, run_concurrently

_COMMITS_FOLDER = "_commits"
_WRITE_ID = "write_id"

# Fan-in for tiered compaction: the number of writes merged into one at each tier.
WRITES_PER_MERGE = 8


@dataclass(frozen=True)
class Append:
    """Append rows to a table, creating it if it does not exist.

    ``partition_by`` names a non-null date or integer column that gets one directory per
    value. ``sort_by`` sorts each file, so that filters on those columns can skip row groups.
    Set ``arranged`` if the rows are already partitioned and sorted, to write them as is.
    """

    table: str
    rows: DataFrame
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    arranged: bool = field(default=False, kw_only=True)

    def keeps(self, folder: str) -> bool:
        """Return whether an existing directory remains part of the table after this change."""
        return True


@dataclass(frozen=True)
class Replace(Append):
    """Overwrite the given ``partitions`` of a table, or the whole table by default."""

    partitions: Collection | None = None

    def keeps(self, folder: str) -> bool:
        return not _matches_partitions(folder, self.partitions)


@dataclass(frozen=True)
class _Rewrite(Append):
    """Replace the given directories of a table with logically equivalent rows."""

    folders: Collection[str] = ()

    def keeps(self, folder: str) -> bool:
        return folder not in self.folders


def _folder_version(folder: str) -> int:
    """Parse the commit version from the suffix after the dash in a write directory's name."""
    return int(folder.partition("/")[0].partition("-")[2] or 0)


def _partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _matches_partitions(folder: str, partitions: Collection | None) -> bool:
    return partitions is None or _partition_value(folder) in map(str, partitions)


def get_partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column (one per partition, not per row)."""
    return [row[0] for row in df.select(column).distinct().collect()]


class Store:
    """The latest snapshot of the tables under ``root``, by default a new shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, root or new_folder(spark, "output"))
        self.root = self._folder.uri
        manifests = [
            name
            for name in self._folder.names(_COMMITS_FOLDER)
            if name.endswith(".json")
        ]
        self._record = {"version": 0, "batch_id": None, "tables": {}}
        if manifests:
            self._record = json.loads(
                self._folder.read_text(f"{_COMMITS_FOLDER}/{manifests[-1]}")
            )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._record["version"]

    @property
    def batch_id(self) -> int | None:
        """The ID of the last streaming micro-batch committed to this store."""
        return self._record["batch_id"]

    def has(self, table: str) -> bool:
        return table in self._record["tables"]

    def changed_in(self, table: str) -> int:
        """Return the version that last modified a table, or 0 if the table does not exist."""
        return self._record["tables"].get(table, {}).get("changed_in", 0)

    def read(self, table: str, partitions: Collection | None = None) -> DataFrame:
        """Read a committed table, optionally pruned to the given partitions."""
        folders = self._entry(table)["folders"]
        return self._scan(
            table, [name for name in folders if _matches_partitions(name, partitions)]
        )

    def partitions(self, table: str) -> set[str]:
        """Return the partition values of a partitioned table as strings."""
        return {_partition_value(folder) for folder in self._entry(table)["folders"]}

    def read_added(self, table: str) -> DataFrame:
        """Read only the rows written by the latest change to a table."""
        return self._scan(table, self._entry(table)["added"])

    def with_stored(
        self, df: DataFrame, table: str, partitions: Collection | None = None
    ) -> DataFrame:
        """Union ``df`` with the matching columns of a stored table, if the table exists."""
        if not self.has(table):
            return df
        return df.unionByName(self.read(table, partitions).select(*df.columns))

    def unused_folders(self, table: str) -> list[str]:
        """List a table's orphaned write directories: superseded or never committed.

        They can be deleted manually once no job is writing and no reader uses an older version.
        """
        referenced = {
            folder.partition("/")[0] for folder in self._entry(table)["folders"]
        }
        orphaned = (
            name for name in self._folder.names(table) if name not in referenced
        )
        return [f"{self.root}/{table}/{name}" for name in orphaned]

    def new_path(self, subfolder: str) -> str:
        """Return a unique path under the store's root, for non-table output."""
        return f"{self.root}/{subfolder}/{uuid.uuid4().hex}"

    def stage(self, *changes: Append, concurrently: bool = False) -> Store:
        """Write changes, at most one per table, and return a staged snapshot that includes them.

        The snapshot can be read and modified further. Other readers see it only once published.
        Use ``concurrently`` only for file-backed DataFrames; see ``run_concurrently`` for why.
        """
        if concurrently:
            entries = run_concurrently(self.spark, self._write, changes)
        else:
            entries = [self._write(change) for change in changes]
        updates = {
            change.table: entry for change, entry in zip(changes, entries, strict=True)
        }
        staged = copy.copy(self)
        staged._record = self._record | {"tables": self._record["tables"] | updates}
        return staged

    def compacted(
        self, reducers: Mapping[str, Callable[[DataFrame], DataFrame]]
    ) -> Store:
        """Return this staged snapshot with recent writes compacted, if due at this version.

        When called before every commit, this keeps both the number of write directories per table
        and the write amplification logarithmic. A table's reducer may drop superseded rows.
        """
        version, span, changes = self.version + 1, 1, []
        while version % (span * WRITES_PER_MERGE) == 0:
            span *= WRITES_PER_MERGE
        for table, entry in self._record["tables"].items():
            recent = [
                name
                for name in entry["folders"]
                if _folder_version(name) > version - span
            ]
            if len(set(map(_folder_version, recent))) > 1:
                compacted_df = reducers.get(table, lambda df: df)(
                    self._scan(table, recent)
                )
                changes.append(
                    _Rewrite(table, compacted_df, *entry["layout"], set(recent))
                )
        return self.stage(*changes, concurrently=True)

    def publish(self, staged: Store, batch_id: int | None = None) -> None:
        """Commit a staged snapshot. Fails if another commit was made since its base version."""
        manifest = staged._record | {"version": staged.version + 1}
        if batch_id is not None:
            manifest["batch_id"] = batch_id
        self._folder.create_text(
            f"{_COMMITS_FOLDER}/{manifest['version']:010d}.json", json.dumps(manifest)
        )
        self._record = manifest

    def commit(self, *changes: Append, concurrently: bool = False) -> None:
        """Write changes and commit them atomically."""
        self.publish(self.stage(*changes, concurrently=concurrently))

    def _entry(self, table: str) -> dict:
        if not self.has(table):
            raise LookupError(f"no table {table!r} is committed in {self.root}")
        return self._record["tables"][table]

    def _scan(self, table: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._entry(table)["schema"])
        base_path = f"{self.root}/{table}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{name}" for name in folders)).select(
            *schema.names
        )

    def _write(self, change: Append) -> dict:
        schema = change.rows.schema.toNullable()
        existing = self._record["tables"].get(change.table, {"folders": []})
        retained = [folder for folder in existing["folders"] if change.keeps(folder)]
        if retained and _types(StructType.fromJson(existing["schema"])) != _types(
            schema
        ):
            raise ValueError(
                f"{schema.simpleString()} does not fit table {change.table!r}"
            )

        folder = f"{_WRITE_ID}=w{uuid.uuid4().hex}-{self.version + 1}"
        path = f"{change.table}/{folder}"
        df = change.rows
        partition_cols = [change.partition_by] if change.partition_by else []
        if partition_cols and not change.arranged:
            # Rebalancing gives small partitions one file each and splits large ones.
            df = df.hint("rebalance", *partition_cols)
        if change.sort_by and not change.arranged:
            df = df.sortWithinPartitions(*partition_cols, *change.sort_by)
        df.write.parquet(f"{self.root}/{path}", partitionBy=partition_cols or None)

        added = [folder]
        if partition_cols:
            added = [
                f"{folder}/{name}" for name in self._folder.names(path) if "=" in name
            ]
        return {
            "schema": schema.jsonValue(),
            "layout": [change.partition_by, change.sort_by],
            "folders": retained + added,
            "added": added,
            "changed_in": self.version + 1,
        }


def _types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
