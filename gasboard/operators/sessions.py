"""Execute each request's calls sequentially in one task, within its own cookie session.

Spark plans the calls, and the transport distributes the sessions across tasks. All replies are
committed to the archive before any report is parsed, so reading the result makes no HTTP calls.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gasboard.functions.binding import expand
from gasboard.functions.charsets import decode_page
from gasboard.functions.pages import step_url
from gasboard.functions.replies import reply_error
from gasboard.operators.planning import REQUEST_KEY, read_requests
from gasboard.sinks.store import Append, Store
from gasboard.sources.protocols import ALL_PROTOCOLS, ProtocolRegistry, page_result
from gasboard.sources.tables import SCHEMAS, schema_ddl, read_table
from gasboard.sources.transports import Caller, ReplayTransport, Transport, succeeded

CALLS = "calls"
REQUESTS = "requests"

_BYTES_PER_BATCH = 16 << 20


def _session_attempts(
    session: dict, caller: Caller, completers: Mapping
) -> Iterator[dict]:
    cookies, first_reply = {}, None
    for call in session.pop("calls"):
        if complete_call := completers.get((session["protocol"], call["step"])):
            call = complete_call(
                call, decode_page(first_reply["body"], first_reply["content_type"])
            )
            if call is None:
                return
        call = session | call | {"cookies": dict(cookies)}
        attempts = caller(call)
        yield from (
            call | attempt | {"archived_at": datetime.now(UTC)} for attempt in attempts
        )
        if not succeeded(attempts[-1]):
            return
        first_reply = first_reply or attempts[-1]
        new_cookies = (
            tuple(cookie.values())
            for cookie in attempts[-1]["set_cookies"] or ()
            if cookie
        )
        cookies.update(pair for pair in new_cookies if None not in pair)


def run_sessions(
    requests: DataFrame,
    transport: Transport,
    archive: Store,
    protocols: ProtocolRegistry = ALL_PROTOCOLS,
) -> DataFrame:
    """Execute valid requests, archive them along with every attempt, and return the attempts.

    A request stops at its first failed call or unusable page; other requests are unaffected.
    """
    schema = StructType.fromDDL(f"{schema_ddl('replies')}, cookies map<string, string>")
    arrow_schema = to_arrow_schema(schema)
    caller = transport.caller()
    completers = protocols.completers()

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, n_bytes = [], 0
            for row in batch.to_struct_array():
                session = row.as_py(maps_as_pydicts="strict")
                for attempt in _session_attempts(session, caller, completers):
                    buffer.append(attempt)
                    n_bytes += len(attempt.get("body") or b"")
                if n_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    link_template = protocols.choose(lambda protocol: step_url(len(protocol.steps) - 1))
    sessions = expand(requests, page_result(link=link_template)).select(
        *REQUEST_KEY, "host", "protocol", protocols.calls().alias("calls")
    )
    attempts = transport.deal(sessions).mapInArrow(fetch_partition, schema)
    archive.commit(
        Append(REQUESTS, requests.select(*SCHEMAS["scrape_runs"], "endpoint_id")),
        Append(CALLS, attempts),
    )
    return archive.read_added(CALLS)


def as_replies(attempts: DataFrame) -> DataFrame:
    """Return archived attempts in the schema of the ``replies`` table."""
    return attempts.where("reply_id IS NOT NULL").drop("cookies")


def fetched_runs(archive: Store) -> tuple[DataFrame, DataFrame]:
    """Return the archived runs and replies, so they can be reloaded without refetching."""
    return archive.read(REQUESTS).distinct(), as_replies(archive.read(CALLS))


def call_log(attempts: DataFrame) -> DataFrame:
    """List each archived attempt with its URL, cookies sent, status, body size and error code."""
    cookies = F.transform(
        F.sort_array(F.map_entries("cookies")),
        lambda entry: F.concat_ws("=", entry["key"], entry["value"]),
    )
    error = F.when(F.col("reply_id").isNull(), "no_response").otherwise(reply_error())
    return attempts.select(
        *REQUEST_KEY,
        "step",
        "url",
        F.array_join(cookies, "; ").alias("cookies_sent"),
        "status",
        F.length("body").cast("long").alias("body_bytes"),
        error.alias("error_code"),
    )


def fetch_sessions(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Replay every request's session against the archived replies, and list the calls made."""
    transport = ReplayTransport(read_table(spark, data_dir, "replies"))
    requests = read_requests(spark, data_dir)
    return call_log(run_sessions(requests, transport, Store(spark, destination)))
