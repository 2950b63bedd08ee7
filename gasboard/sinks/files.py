"""Write files with custom names, which Spark's built-in writers do not support."""

from __future__ import annotations

import itertools
import posixpath
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gasboard.sources.folders import open_folder
from gasboard.workspace import Folder

_RECEIPTS_PER_BATCH = 10_000


def write_files(
    chunks: DataFrame, folder: str, file_key: Sequence[str] = ("relative_path",)
) -> DataFrame:
    """Write ``(relative_path, piece_no, content)`` chunks as files under ``folder``.

    Chunks are streamed in order without buffering the whole file. Writes are lazy: they run
    when the returned ``(relative_path, path, n_bytes)`` is evaluated, so callers must save it.
    Each file is staged in a sibling folder and moved into place once complete, so a failed task
    leaves no partial output and retries are idempotent. If the chunks are already partitioned
    by other columns that identify their file, pass those as ``file_key`` to avoid a shuffle.
    Those columns are also returned.
    """
    target_folder = Folder(chunks.sparkSession, folder)
    target_folder.create()
    uri = target_folder.uri
    key_cols = list(dict.fromkeys([*file_key, "relative_path"]))
    sorted_chunks = chunks.repartition(*file_key).sortWithinPartitions(
        "relative_path", "piece_no"
    )
    contents = sorted_chunks.select(*key_cols, "content")
    schema = (
        StructType(contents.schema.fields[:-1])
        .add("path", "string")
        .add("n_bytes", "long")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        fs, root = open_folder(uri)
        staging_dir = f"{root}.drafts"
        fs.create_dir(staging_dir)
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, group in itertools.groupby(
            rows, lambda row: {col: row[col] for col in key_cols}
        ):
            name = key["relative_path"]
            if ".." in name.split("/"):
                raise ValueError(f"{name!r} leaves the folder")
            staging_path = f"{staging_dir}/{uuid.uuid4().hex}"
            target_path = f"{root}/{name}"
            with fs.open_output_stream(staging_path, compression=None) as file:
                n_bytes = sum(file.write(row["content"] or b"") for row in group)
            fs.create_dir(posixpath.dirname(target_path))
            fs.move(staging_path, target_path)
            yield key | {"path": f"{uri}/{name}", "n_bytes": n_bytes}

    def write_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in itertools.batched(write_partition(batches), _RECEIPTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(results), to_arrow_schema(schema))

    return contents.mapInArrow(write_in_batches, schema)
