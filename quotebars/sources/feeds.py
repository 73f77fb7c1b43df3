"""Quote feed clients. A failed request is recorded as a regular row and never affects other requests."""

import math
import threading
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial
from http.client import HTTPException, IncompleteRead
from typing import Protocol, Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotebars.operators.skew import join_lookup
from quotebars.schemas import INT, LONG, STRING, build_schema
from quotebars.session import register_pickle_by_value
from quotebars.settings import FEED_TIMEOUT_SECONDS

register_pickle_by_value(__name__)

# Takes a URL and a timeout in seconds; returns the status and body, or raises if no response is received.
HttpGetter = Callable[[str, float], tuple[int, bytes]]

RESPONSE_COLUMNS = ("response_id", "fetched_at", "status", "body")

_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_CHUNK_BYTES = 65_536


class Feed(Protocol):
    """Interface for fetching quotes."""

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add `RESPONSE_COLUMNS` to `requests`, which must have `symbol` and `url` columns."""

    def sized_for(self, max_requests: int) -> Self:
        """Return this feed configured for at most `max_requests` requests per batch."""
        return self


def http_get(url: str, timeout_seconds: float) -> tuple[int, bytes]:
    """Return the status and body of an HTTP GET, or raise `TimeoutError` if the total time exceeds the timeout.

    A socket timeout resets with every byte received and does not cover DNS lookups. The request therefore runs in a
    daemon thread, which is abandoned at the deadline regardless of its progress.
    """
    if urllib.parse.urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"not an HTTP address: {url}")
    future: Future[tuple[int, bytes]] = Future()

    def send_request() -> None:
        try:
            future.set_result(_http_get(url, timeout_seconds))
        except Exception as exc:
            future.set_exception(exc)

    threading.Thread(target=send_request, daemon=True).start()
    return future.result(timeout_seconds)


def _http_get(url: str, timeout_seconds: float) -> tuple[int, bytes]:
    deadline = time.monotonic() + timeout_seconds
    try:
        response = urllib.request.urlopen(
            urllib.parse.quote(url, _URL_SAFE_CHARS), timeout=timeout_seconds
        )
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        body = bytearray()
        while chunk := response.read1(_CHUNK_BYTES):
            if time.monotonic() > deadline:
                raise TimeoutError(url)
            body += chunk
        # Reject incomplete bodies: a CSV row truncated within its last number would still look valid.
        if missing_bytes := getattr(response, "length", None):
            raise IncompleteRead(bytes(body), missing_bytes)
        return response.status, bytes(body)


@dataclass(frozen=True)
class HttpFeed(Feed):
    """Live HTTP feed, limited to `tasks * connections` concurrent requests across the cluster.

    Every Spark action on the responses reissues the requests, so write them to a table before using them.
    """

    timeout_seconds: float = FEED_TIMEOUT_SECONDS
    tasks: int | None = None
    connections: int = 8
    get: HttpGetter = http_get
    most_requests: int | None = None

    def sized_for(self, max_requests: int) -> Self:
        return replace(self, most_requests=max_requests)

    def answer(self, requests: DataFrame) -> DataFrame:
        num_tasks = self.tasks or requests.sparkSession.sparkContext.defaultParallelism
        if self.most_requests:
            num_tasks = min(num_tasks, math.ceil(self.most_requests / self.connections))
        partitioned_requests = (
            requests.coalesce(1) if num_tasks == 1 else requests.repartition(num_tasks)
        )
        schema = build_schema(
            requests.schema, number=LONG, fetched_us=LONG, status=INT, body=STRING
        )
        fetch = partial(
            _fetch_all,
            get=self.get,
            timeout_seconds=self.timeout_seconds,
            connections=self.connections,
        )
        # IDs start from the current time in nanoseconds, so later calls produce larger IDs.
        response_id = (
            time.time_ns() + F.col("number") * num_tasks + F.spark_partition_id()
        )
        return (
            partitioned_requests.mapInArrow(fetch, schema)
            .withColumns(
                {
                    "response_id": response_id,
                    "fetched_at": F.timestamp_micros("fetched_us"),
                }
            )
            .select(*requests.columns, *RESPONSE_COLUMNS)
        )


@dataclass(frozen=True)
class RecordedFeed(Feed):
    """Offline feed for dry runs that replays the latest stored response for each symbol, matched exactly."""

    responses: DataFrame

    def answer(self, requests: DataFrame) -> DataFrame:
        latest_expr = F.max_by(F.struct(*RESPONSE_COLUMNS), "response_id").alias(
            "answer"
        )
        latest_responses = (
            self.responses.groupBy("symbol")
            .agg(latest_expr)
            .select("symbol", "answer.*")
        )
        return join_lookup(requests, latest_responses, ["symbol"], "left").select(
            *requests.columns, *RESPONSE_COLUMNS
        )


def _fetch_all(
    batches: Iterator[pa.RecordBatch],
    get: HttpGetter,
    timeout_seconds: float,
    connections: int,
) -> Iterator[pa.RecordBatch]:
    def fetch(url: str) -> tuple[int, int | None, str | None]:
        try:
            status, content = get(url, timeout_seconds)
            body = content.decode(errors="replace")
        except (OSError, HTTPException, ValueError):
            status, body = None, None
        return time.time_ns() // 1_000, status, body

    row_offset = 0
    with ThreadPoolExecutor(connections) as pool:
        for batch in batches:
            fetch_times, statuses, bodies = zip(
                *pool.map(fetch, batch["url"].to_pylist()), strict=True
            )
            yield (
                batch.append_column(
                    "number",
                    pa.array(range(row_offset, row_offset + len(batch)), pa.int64()),
                )
                .append_column("fetched_us", pa.array(fetch_times, pa.int64()))
                .append_column("status", pa.array(statuses, pa.int32()))
                .append_column("body", pa.array(bodies, pa.string()))
            )
            row_offset += len(batch)
