"""Job utilities for shared storage, materialized staging tables and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_stage_cleanup: ContextVar[ExitStack | None] = ContextVar("stage_cleanup", default=None)


class Folder:
    """A directory on any Hadoop-compatible file system, for listings and small text files."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        root = self._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(root)
        self.uri = self._root.toString()

    def _child(self, name: str):
        return self._root.suffix(f"/{name}")

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in ``subdir``, or an empty list if it does not exist."""
        path = self._child(subdir)
        if not self._fs.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(path)
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        target_path = self._child(name)
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.uri}/{name}")


def shared_root(spark: SparkSession) -> str:
    """Return the shared directory that every executor can read and write.

    On a cluster, set it with ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gasboard-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared root."""
    app_dir = f"gasboard-{spark.sparkContext.applicationId}"
    return f"{shared_root(spark).rstrip('/')}/{app_dir}/{prefix}-{uuid.uuid4().hex}"


class _StagingFolder(Folder):
    """A uniquely named staging directory. This package never deletes any other directory."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_folder(spark, "stage"))

    def remove_when_done(self) -> None:
        if cleanup := _stage_cleanup.get():
            cleanup.callback(self._fs.delete, self._root, True)
        else:
            self._fs.deleteOnExit(self._root)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete the staging tables materialized in a block or function when it exits.

    Use this for jobs that commit all results before exiting. Other staging tables persist
    until the application ends, because a returned DataFrame may still read them.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_stage_cleanup.reset, _stage_cleanup.set(cleanup))
        yield


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a Parquet staging table in the shared directory and read it back.

    Unlike a cache, the table survives executor loss. Unlike an RDD checkpoint, it supports
    column pruning and lets Spark choose a join strategy based on its actual size.
    """
    staging_dir = _StagingFolder(df.sparkSession)
    df.write.parquet(staging_dir.uri, partitionBy=partition_by)
    staging_dir.remove_when_done()
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir.uri)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the target task count for small but compute-intensive data.

    Default parallelism can be very low under dynamic allocation, so the shuffle partition
    count is used as a lower bound.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, n_partitions)


def run_concurrently(spark: SparkSession, action: Callable, items: Sequence) -> list:
    """Run ``action`` on a small number of items as concurrent Spark jobs and return the results.

    The actions must not share a plan built on ``createDataFrame`` data. Spark evaluates local
    relations during planning, and threads evaluating the same lambda corrupt each other's values.
    """
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
