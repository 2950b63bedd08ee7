"""Spark session builders tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Documents compress well and are expensive to parse, so even small partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A load generates more classes than the default cache holds, and every batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark sends listeners a plan description after every stage, and the readers' plans are large.
    "spark.sql.ui.explainMode": "simple",
    # Recording the call site of every Column operation dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def cluster_session(app_name: str = "gasboard") -> SparkSession:
    """Return a session whose master and resources come from ``spark-submit``."""
    # Streaming state grows with the number of keys, so use RocksDB to keep it on disk.
    state_store = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    settings = SETTINGS | {"spark.sql.streaming.stateStore.providerClass": state_store}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def local_session(cores: int, memory: str = "8g", **settings: str) -> SparkSession:
    """Return a local-mode session; ``settings`` override the defaults."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        # An isolated class loader slows codegen compilation and is unnecessary with one session.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("gasboard")
    return builder.config(map=SETTINGS | local_settings | settings).getOrCreate()
