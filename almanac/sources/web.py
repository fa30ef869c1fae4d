"""Downloads that run on the executors, with retries and timeouts."""

from __future__ import annotations

import re
import sys
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, as_completed, wait
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial
from http import HTTPStatus
from http.client import HTTPResponse, IncompleteRead
from itertools import chain
from operator import call
from threading import Lock
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from almanac.functions.names import url_host
from almanac.session import spread
from almanac.sources.folders import Record, to_arrow_batches

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Opener = Callable[[Mapping[str, Any], int, float], bytes]
"""Makes one download attempt, given the request row, attempt number and timeout. Raises if the attempt fails."""

# A row is backed by one Java array, limited to just under 2 GiB. Leave headroom for the URL and other metadata.
MAX_CELL_BYTES = 2**31 - 2**20

_READ_CHUNK_BYTES = 1024 * 1024
_NUM_SLOT_LOCKS = 1024
_ATTEMPT_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "attempt": pa.int32(),
        "fetched_at": pa.int64(),
        "elapsed_ms": pa.int32(),
        "http_status": pa.int32(),
        "error": pa.string(),
        "content": pa.binary(),
    }
)


class NonRetryableError(Exception):
    """A permanent request failure that should not be retried."""


class CellSizeExceededError(NonRetryableError):
    """The source is too large to fit in a single Spark cell."""


class RangeResponse(NamedTuple):
    """A source's response to a byte-range request."""

    read: Callable[[int], bytes]
    """Reads the given number of bytes, or all remaining bytes if fewer are left."""
    size: int | None = None
    """The total file size for a partial response, or ``None`` if the body is the whole file."""
    version: str | None = None
    """An identifier that changes whenever the file changes."""


RangeOpener = Callable[
    [Mapping[str, Any], int, float], AbstractContextManager[RangeResponse]
]
"""Like an ``Opener``, for a request with a ``first_byte`` and a ``last_byte``."""

RecordProcessor = Callable[[Iterator[Record]], Iterator[Record]]
"""Maps a task's requests to response records."""


@dataclass(frozen=True)
class FetchPolicy:
    """Retry, timeout and concurrency settings for downloads."""

    attempts: int = 5
    pause_seconds: float = 0.2
    """The linear backoff increment between retries. The first retry is immediate."""
    timeout_seconds: float = 60.0
    connections: int = 8
    """Maximum concurrent requests per task."""
    host_connections: int = 8
    """Maximum concurrent requests per host, across all tasks."""


@dataclass(frozen=True)
class UrlOpener:
    """Opens a request's ``url``, sending its ``headers`` if it has any.

    Only the given schemes are allowed, since a ``file:`` URL in the source list would publish a file from
    an executor's disk.
    """

    schemes: tuple[str, ...] = ("http", "https")

    def __call__(
        self, request: Mapping[str, Any], attempt: int, timeout: float
    ) -> bytes:
        deadline = time.monotonic() + timeout
        body = bytearray()
        with urlopen(
            _build_request(request, self.schemes), timeout=timeout
        ) as response:
            content_length = int(response.headers.get("Content-Length", 0))
            while chunk := response.read1(_READ_CHUNK_BYTES):
                body += chunk
                if time.monotonic() > deadline:
                    raise TimeoutError(f"not complete after {timeout} seconds")
                if max(content_length, len(body)) > MAX_CELL_BYTES:
                    raise CellSizeExceededError(
                        f"exceeds the {MAX_CELL_BYTES} bytes that one Spark cell can hold"
                    )
        if len(body) < content_length:
            raise IncompleteRead(body, content_length - len(body))
        return bytes(body)


@dataclass(frozen=True)
class UrlRangeOpener:
    """Like ``UrlOpener``, but for a byte range of a file of any size. The timeout applies to each read.

    A partial response is used only if it reports the file's size and version. Otherwise the whole file is requested.
    """

    schemes: tuple[str, ...] = ("http", "https")

    @contextmanager
    def __call__(
        self, request: Mapping[str, Any], attempt: int, timeout: float
    ) -> Iterator[RangeResponse]:
        first_byte = request["first_byte"]
        range_request = _build_request(
            request, self.schemes, Range=f"bytes={first_byte}-{request['last_byte']}"
        )
        try:
            response = urlopen(range_request, timeout=timeout)
        except HTTPError as error:
            # An empty file has no satisfiable range, so fall back to a full request on HTTP 416.
            if error.code != HTTPStatus.REQUESTED_RANGE_NOT_SATISFIABLE:
                raise
        else:
            with response:
                if response.status != HTTPStatus.PARTIAL_CONTENT:
                    yield RangeResponse(_make_body_reader(response, timeout))
                    return
                range_match = re.fullmatch(
                    rf"bytes {first_byte}-\d+/(\d+)",
                    response.headers.get("Content-Range", ""),
                )
                etag = response.headers.get("ETag", "")
                if range_match and (
                    version := (
                        etag
                        if etag.startswith('"')
                        else response.headers.get("Last-Modified")
                    )
                ):
                    yield RangeResponse(
                        _make_body_reader(response, timeout),
                        int(range_match[1]),
                        version,
                    )
                    return
        with urlopen(
            _build_request(request, self.schemes), timeout=timeout
        ) as response:
            yield RangeResponse(_make_body_reader(response, timeout))


def _build_request(
    request: Mapping[str, Any], schemes: tuple[str, ...], **headers: str
) -> Request:
    prepared = Request(
        request["url"] or "", headers={**dict(request.get("headers") or ()), **headers}
    )
    if prepared.type not in schemes:
        raise ValueError(f"unsupported URL scheme: {prepared.type}")
    return prepared


def _make_body_reader(response: HTTPResponse, timeout: float) -> Callable[[int], bytes]:
    remaining_bytes = int(response.headers.get("Content-Length", 0))

    def read(n_bytes: int) -> bytes:
        nonlocal remaining_bytes
        deadline, body = time.monotonic() + timeout, bytearray()
        while len(body) < n_bytes and (
            chunk := response.read1(min(_READ_CHUNK_BYTES, n_bytes - len(body)))
        ):
            body += chunk
            if time.monotonic() > deadline:
                raise TimeoutError(f"not complete after {timeout} seconds")
        remaining_bytes -= len(body)
        if len(body) < n_bytes and remaining_bytes > 0:
            raise IncompleteRead(body, remaining_bytes)
        return bytes(body)

    return read


def download(
    requests: DataFrame,
    opener: Opener = UrlOpener(),
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Download each row's ``url``, retrying until it succeeds or attempts are exhausted. Returns one row per attempt.

    Requests are sent every time the result is evaluated, so persist it before reusing it.
    """
    attempts = map_with_host_limits(
        requests, partial(try_request, opener, policy), _ATTEMPT_SCHEMA, policy
    )
    return attempts.withColumn("fetched_at", F.timestamp_micros("fetched_at"))


def map_with_host_limits(
    requests: DataFrame,
    action: Callable[[Record], list[Record]],
    schema: pa.Schema,
    policy: FetchPolicy,
    *keys: str,
    around: Callable[[RecordProcessor, Iterator[Record]], Iterator[Record]] = call,
) -> DataFrame:
    """Apply ``action`` to each request within the policy's concurrency limits, and return the resulting records.

    ``keys`` distinguish requests for the same ``url`` so that they can run in parallel. ``around`` wraps each task's
    processing: it receives the record processor and the task's requests, and returns the output records.
    """
    # Hash each host's requests into connection slots. Each slot goes to one task, which runs its requests serially.
    connection_slot = F.xxhash64(
        url_host(), F.pmod(F.xxhash64("url", *keys), policy.host_connections)
    )
    partitioned = spread(
        requests.withColumn("_lane", connection_slot), "_lane"
    ).sortWithinPartitions(F.xxhash64("url", *keys))
    return partitioned.mapInArrow(
        partial(_process_request_partition, action, schema, policy, around=around),
        from_arrow_schema(schema),
    )


def try_request(
    opener: Opener,
    policy: FetchPolicy,
    request: Mapping[str, Any],
    sleep: Callable[[float], None] = time.sleep,
) -> list[dict[str, Any]]:
    """Run a request with retries and return one record per attempt.

    A ``NonRetryableError`` is not retried, and an empty body counts as a success.
    """
    attempts = []
    for attempt in range(1, policy.attempts + 1):
        if attempt > 1:
            sleep(policy.pause_seconds * (attempt - 2))
        record = {
            "url": request["url"],
            "attempt": attempt,
            "fetched_at": time.time_ns() // 1000,
        }
        start_time, should_stop = time.monotonic(), True
        try:
            record.update(
                content=opener(request, attempt, policy.timeout_seconds),
                http_status=200,
            )
        except Exception as error:
            record.update(
                error=str(error),
                http_status=error.code if isinstance(error, HTTPError) else None,
            )
            should_stop = isinstance(error, NonRetryableError)
        attempts.append(
            {**record, "elapsed_ms": int((time.monotonic() - start_time) * 1000)}
        )
        if should_stop:
            break
    return attempts


def _process_request_partition(
    action: Callable[[Record], list[Record]],
    schema: pa.Schema,
    policy: FetchPolicy,
    batches: Iterator[pa.RecordBatch],
    around: Callable[[RecordProcessor, Iterator[Record]], Iterator[Record]] = call,
) -> Iterator[pa.RecordBatch]:
    locks = [Lock() for _ in range(_NUM_SLOT_LOCKS)]

    def run_with_slot_lock(request: Record) -> list[Record]:
        with locks[request["_lane"] % _NUM_SLOT_LOCKS]:
            return action(request)

    def process_requests(requests: Iterator[Record]) -> Iterator[Record]:
        return chain.from_iterable(
            _map_concurrently(run_with_slot_lock, requests, policy.connections)
        )

    return to_arrow_batches(
        around(
            process_requests,
            (request for batch in batches for request in batch.to_pylist()),
        ),
        schema,
    )


def _map_concurrently(
    action: Callable[[Any], Any], items: Iterable[Any], limit: int
) -> Iterator[Any]:
    """Yield results in completion order, with at most ``limit`` in flight, so a slow source doesn't block others."""
    if limit == 1:
        yield from map(action, items)
        return
    with ThreadPoolExecutor(limit) as pool:
        running = set()
        for item in items:
            running.add(pool.submit(action, item))
            if len(running) == limit:
                done, running = wait(running, return_when=FIRST_COMPLETED)
                yield from (future.result() for future in done)
        yield from (future.result() for future in as_completed(running))
