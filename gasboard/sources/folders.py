"""Recursively read whole files from a directory, including empty and hidden files.

Spark's file sources silently skip empty files and names that start with ``_`` or
``.``. An empty download is an error that must be reported, so tasks list the
subdirectories and read the files directly, using Arrow's filesystem API.
"""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from gasboard.functions.file_names import extract_name_from_path
from gasboard.workspace import Folder, get_target_parallelism, materialize

Batches = Iterator[pa.RecordBatch]

# Target input size per task, and the estimated cost of opening a file, both in bytes.
BYTES_PER_TASK = 64 << 20
_BYTES_PER_OPEN = 64 << 10

# Directories are listed with a null size.
_ENTRY_SCHEMA = "relative_path string, n_bytes bigint"
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 32 << 20


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style directory URI to an Arrow filesystem and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{quote(path, safe='/:@')}"
    )


def _sizes(filesystem: fs.FileSystem, path: str) -> Iterator[tuple[str, int | None]]:
    """Yield the name and size of each directory entry. Local directories are scanned lazily."""
    if isinstance(filesystem, fs.LocalFileSystem):
        for entry in os.scandir(path):
            if entry.is_file() or entry.is_dir():
                yield entry.name, entry.stat().st_size if entry.is_file() else None
    else:
        for entry in filesystem.get_file_info(fs.FileSelector(path)):
            yield entry.base_name, entry.size if entry.is_file else None


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(relative_path, file_name, n_bytes)`` for every file under ``folder``.

    The tree is traversed breadth-first, listing the directories of each level in parallel.
    """
    uri = Folder(spark, folder).uri

    def list_entries(prefixes: Iterable[str]) -> Batches:
        filesystem, root = open_folder(uri)
        entries = (
            (prefix + name, size)
            for prefix in prefixes
            for name, size in _sizes(filesystem, f"{root}/{prefix}")
        )
        for batch in itertools.batched(entries, _ENTRIES_PER_BATCH):
            paths, sizes = zip(*batch)
            yield pa.record_batch(
                {"relative_path": paths, "n_bytes": pa.array(sizes, pa.int64())}
            )

    def list_subfolders(batches: Batches) -> Batches:
        return list_entries(
            f"{path}/"
            for batch in batches
            for path in batch["relative_path"].to_pylist()
        )

    seed_df = spark.range(1, numPartitions=1)
    entries_df = level_df = materialize(
        seed_df.mapInArrow(
            lambda batches: list_entries("" for _ in batches), _ENTRY_SCHEMA
        )
    )
    while n_folders := (subfolders_df := level_df.filter("n_bytes IS NULL")).count():
        partitioned_df = subfolders_df.repartition(
            min(n_folders, get_target_parallelism(spark))
        )
        level_df = materialize(
            partitioned_df.mapInArrow(list_subfolders, _ENTRY_SCHEMA)
        )
        entries_df = entries_df.union(level_df)
    file_name = extract_name_from_path(F.col("relative_path")).alias("file_name")
    return entries_df.filter("n_bytes IS NOT NULL").select(
        "relative_path", file_name, "n_bytes"
    )


def with_content(
    files_df: DataFrame, folder: str, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Add a ``content`` column with the bytes of each ``relative_path`` under ``folder``.

    The partition count is derived from ``n_bytes``, with at least one partition per core.
    """
    spark = files_df.sparkSession
    uri = Folder(spark, folder).uri
    cost_bytes = files_df.agg(F.sum(F.col("n_bytes") + _BYTES_PER_OPEN)).first()[0] or 0
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(cost_bytes / bytes_per_task)
    )

    def read_contents(batches: Batches) -> Batches:
        filesystem, root = open_folder(uri)
        for batch in batches:
            contents, n_bytes = [], 0
            for n_read, path in enumerate(batch["relative_path"].to_pylist(), start=1):
                with filesystem.open_input_file(f"{root}/{path}") as file:
                    contents.append(file.read())
                n_bytes += len(contents[-1])
                if n_bytes >= _BYTES_PER_BATCH or n_read == len(batch):
                    chunk = batch.slice(n_read - len(contents), len(contents))
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, n_bytes = [], 0

    schema = StructType([*files_df.schema, StructField("content", BinaryType())])
    return files_df.repartition(n_tasks, "relative_path").mapInArrow(
        read_contents, schema
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(relative_path, file_name, n_bytes, content)`` for every file under ``folder``."""
    return with_content(list_files(spark, folder), folder)
