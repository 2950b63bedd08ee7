"""Read a directory as a stream and apply each micro-batch to a destination exactly once."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gasboard.functions.dates import utc_date
from gasboard.operators.grouping import latest_per_key
from gasboard.sinks.store import Append, Store, get_partition_values
from gasboard.sources.tables import schema_ddl
from gasboard.workspace import temporary_stages

BatchJob = Callable[[DataFrame, Store], Store]

FETCH_DATE = "fetch_date"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table. Upserts append rows, so write cost scales with the change size.

    The latest write for each key wins, unless the ``preferred`` columns rank another row higher.
    A single upsert may contain duplicate keys only when ``preferred`` is set.
    """

    name: str
    keys: list[str]
    preferred: Sequence[str] = ()
    partition_by: str | None = None

    def upsert(self, df: DataFrame, store: Store) -> Append:
        versioned_df = df.withColumn("changed_in", F.lit(store.version + 1))
        if self.preferred:
            versioned_df = self.current(versioned_df)
        return Append(self.name, versioned_df, self.partition_by, self.keys)

    def current(self, df: DataFrame) -> DataFrame:
        order_cols = [*self.preferred, "changed_in"]
        value_cols = df.drop(*self.keys, *order_cols).columns
        return latest_per_key(df, self.keys, order_cols, value_cols).select(*df.columns)

    def read(self, store: Store, partitions: Collection | None = None) -> DataFrame:
        return self.current(store.read(self.name, partitions))


def read_stream(
    spark: SparkSession, path: str, table: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream Parquet files from ``path`` using the schema of ``table``."""
    reader = spark.readStream.schema(schema_ddl(table)).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(path)


def start(
    stream_df: DataFrame,
    destination: str,
    job: BatchJob,
    interval: str | None = None,
    keyed_tables: Sequence[KeyedTable] = (),
) -> StreamingQuery:
    """Start a query that runs ``job`` on each micro-batch and commits its staged writes.

    Each commit records the batch ID, so a batch that Spark replays after a restart is
    skipped. With a trigger ``interval`` such as ``"1 minute"`` the query keeps running;
    without one it processes the available data and stops. Compaction drops superseded rows
    from ``keyed_tables``.
    """
    store = Store(stream_df.sparkSession, destination)
    reducers = {table.name: table.current for table in keyed_tables}

    @temporary_stages()
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if store.batch_id is not None and batch_id < store.batch_id:
            raise RuntimeError(
                f"the saved progress of {store.root} is behind its tables"
            )
        if batch_id == store.batch_id:
            # Force evaluation: Spark commits a batch's state only if its rows are computed.
            batch.write.save(format="noop", mode="append")
        else:
            store.publish(job(batch, store).compacted(reducers), batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{store.root}/_progress").start()


def start_upserts(
    aggregate_df: DataFrame,
    destination: str,
    table: KeyedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Sync a table with a streaming aggregate by upserting the groups updated in each batch."""

    def upsert_batch(updates_df: DataFrame, store: Store) -> Store:
        return store.stage(table.upsert(updates_df, store))

    return start(aggregate_df, destination, upsert_batch, interval, [table])


def filter_new_replies(
    batch: DataFrame, store: Store, processed_table: str
) -> DataFrame:
    """Deduplicate replies, add their fetch date and drop those already in ``processed_table``.

    Duplicates share a fetch time, so only the partitions for the batch's fetch dates are read.
    """
    replies = batch.distinct().withColumn(FETCH_DATE, utc_date("fetched_at"))
    if not store.has(processed_table):
        return replies
    dates = get_partition_values(
        batch.withColumn(FETCH_DATE, utc_date("fetched_at")), FETCH_DATE
    )
    return replies.join(store.read(processed_table, dates), "reply_id", "anti")
