"""Transports bring sessions to tasks, and answer their calls there.

A call has ``run_id, endpoint_id, step, body_kind, host, http_method, url`` and the maps
``headers, form, cookies``. Its answer is one or more attempts, each a dict with columns of the
``replies`` table. The last attempt counts, and an empty one means that nobody answered.
"""

from __future__ import annotations

import secrets
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasboard.functions.replies import ATTEMPT_ORDER
from gasboard.operators.grouping import latest_per_key
from gasboard.sources.tables import validate_schema
from gasboard.workspace import get_target_parallelism

Caller = Callable[[Mapping], list[dict]]

_REQUEST_KEY = ["run_id", "endpoint_id"]
_RESPONSE_COLUMNS = [
    "status",
    "content_type",
    "body",
    "set_cookies",
    "transport_error",
    "elapsed_ms",
]

_TOO_MANY_REQUESTS = 429


def succeeded(attempt: Mapping) -> bool:
    """Tell whether an attempt got an answer, with a status outside 400 to 599."""
    status = attempt.get("status")
    return (
        attempt.get("transport_error") is None
        and status is not None
        and not 400 <= status < 600
    )


class Transport(ABC):
    """Where the answers to calls come from."""

    @abstractmethod
    def deal(self, sessions: DataFrame) -> DataFrame:
        """Spread sessions over tasks. Columns that this adds become part of each of their calls."""

    @abstractmethod
    def caller(self) -> Caller:
        """Return the function that answers calls. Every task gets a copy of its own."""


class ReplayTransport(Transport):
    """Answer each call with the last archived reply to the same call. No network is used."""

    def __init__(self, replies: DataFrame):
        call = ["step", "url"]
        last = latest_per_key(
            validate_schema(replies, "replies"),
            [*_REQUEST_KEY, *call],
            ATTEMPT_ORDER,
            _RESPONSE_COLUMNS,
        )
        answers = F.collect_list(F.struct(*call, *ATTEMPT_ORDER, *_RESPONSE_COLUMNS))
        self._answers = last.groupBy(*_REQUEST_KEY).agg(answers.alias("answers"))

    def deal(self, sessions: DataFrame) -> DataFrame:
        return sessions.join(self._answers.hint("merge"), _REQUEST_KEY, "left")

    def caller(self) -> Caller:
        def replay(call: Mapping) -> list[dict]:
            answers = {
                (answer["step"], answer["url"]): answer
                for answer in call["answers"] or ()
            }
            return [answers.get((call["step"], call["url"]), {})]

        return replay


@dataclass(frozen=True)
class Reply:
    """What a site sent back; ``cookies`` are the name and value pairs that it set."""

    status: int
    content_type: str | None = None
    body: bytes | None = None
    cookies: Sequence[tuple[str, str]] = ()


@dataclass
class HttpSender:
    """Send one call with the ``requests`` package, through one connection pool per task.

    ``headers`` go with every call, for instance a ``User-Agent`` that says who is asking.
    """

    timeout_seconds: float = 60.0
    headers: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def session(self):
        import requests

        return requests.Session()

    def __call__(self, call: Mapping) -> Reply:
        # The pool is shared by many requests; their cookies must not be.
        self.session.cookies.clear()
        response = self.session.request(
            call["http_method"],
            call["url"],
            headers={**self.headers, **call["headers"]},
            data=call["form"],
            cookies=call["cookies"],
            timeout=self.timeout_seconds,
        )
        cookies = [(cookie.name, cookie.value) for cookie in self.session.cookies]
        content_type = response.headers.get("Content-Type")
        return Reply(response.status_code, content_type, response.content, cookies)


@dataclass(frozen=True)
class LiveTransport(Transport):
    """Call the sites from the executors, within limits per host.

    A host's sessions are dealt to at most ``connections_per_host`` tasks. Each of them waits
    ``pause_seconds`` between two calls to that host, and twice as long after each failure.
    Whatever ``send`` raises fails only that call. A network fault, a 429 or a server error is
    tried up to ``attempts`` times. A task that is lost makes its calls again, which is safe
    because they only read.

    Requests that open with the same shared page, such as an index, go to one task. That fetches
    the page once, and gives the later ones its text without its cookies.
    """

    send: Callable[[Mapping], Reply] = field(default_factory=HttpSender)
    connections_per_host: int = 2
    pause_seconds: float = 1.0
    attempts: int = 3

    def deal(self, sessions: DataFrame) -> DataFrame:
        first = F.get("calls", 0)
        turn = F.when(first["shared"], F.xxhash64(first["url"])).otherwise(
            F.xxhash64(*_REQUEST_KEY)
        )
        lane = F.pmod(turn, self.connections_per_host)
        dealt = sessions.repartition(
            get_target_parallelism(sessions.sparkSession), "host", lane
        )
        # Mixing the hosts of a task lets it call one while it waits for another.
        return dealt.sortWithinPartitions(turn)

    def caller(self) -> Caller:
        free_at: dict[str, float] = {}
        pages: dict[str, dict] = {}

        def make(call: Mapping) -> list[dict]:
            if call["shared"] and call["url"] in pages:
                attempts = [
                    pages[call["url"]] | {"set_cookies": [], "elapsed_ms": None}
                ]
            else:
                attempts = list(self._attempts(call, free_at))
                if call["shared"] and succeeded(attempts[-1]):
                    # The sessions of one page follow each other, so earlier pages are done with.
                    pages.clear()
                    pages[call["url"]] = attempts[-1]
            return [
                attempt | {"reply_id": secrets.randbits(63)} for attempt in attempts
            ]

        return make

    def _attempts(self, call: Mapping, free_at: dict[str, float]) -> Iterator[dict]:
        for attempt_no in range(1, self.attempts + 1):
            time.sleep(max(0.0, free_at.get(call["host"], 0.0) - time.monotonic()))
            started = time.monotonic()
            fetched_at = datetime.now(UTC)
            attempt, may_pass = self._attempt(call)
            ended = time.monotonic()
            free_at[call["host"]] = ended + self.pause_seconds * (
                2**attempt_no if may_pass else 1
            )
            yield attempt | {
                "fetched_at": fetched_at,
                "elapsed_ms": int((ended - started) * 1000),
            }
            if not may_pass:
                return

    def _attempt(self, call: Mapping) -> tuple[dict, bool]:
        """Return what one attempt gave, and whether that is a fault that may pass."""
        try:
            reply = self.send(call)
        except Exception as error:
            # An address that cannot be right is reported as both kinds of error.
            may_pass = isinstance(error, OSError) and not isinstance(error, ValueError)
            return {"transport_error": f"{type(error).__name__}: {error}"}, may_pass
        attempt = {
            "status": reply.status,
            "content_type": reply.content_type,
            "body": reply.body,
            "set_cookies": [
                {"cookie_name": it[0], "cookie_value": it[1]} for it in reply.cookies
            ],
        }
        return attempt, reply.status == _TOO_MANY_REQUESTS or 500 <= reply.status <= 599
