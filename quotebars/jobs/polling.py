"""Poll a feed for every watchlist symbol, land the raw responses and publish the quotes."""

import time
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotebars.jobs.publishing import publish_responses
from quotebars.operators.feed import build_feed_requests, validate_watchlists
from quotebars.operators.quotes import split_valid
from quotebars.schemas import TIMESTAMP, INT, LONG, STRING, build_schema
from quotebars.session import ScratchDir
from quotebars.sources.feeds import Feed
from quotebars.sources.tables import append_writer
from quotebars.sources.topics import Topic

_REQUEST = build_schema(watchlist_id=LONG, position=INT, symbol=STRING, url=STRING)
LANDED_RESPONSE = build_schema(
    _REQUEST, response_id=LONG, fetched_at=TIMESTAMP, status=INT, body=STRING
)


def accept_watchlists(watchlists: DataFrame, target: str) -> DataFrame:
    """The watchlists that can be polled. The others are reported in `target/refused_watchlists`."""
    accepted, rejected = split_valid(validate_watchlists(watchlists))
    append_writer(rejected.withColumn("refused_at", F.current_timestamp())).parquet(
        f"{target}/refused_watchlists"
    )
    return accepted


def poll_once(watchlists: DataFrame, feed: Feed, target: str) -> None:
    """Send each request for the accepted watchlists once and append the responses to `target/responses` by day.

    Requests cannot be replayed, so all downstream steps read the landed rows.
    """
    append_writer(feed.answer(build_feed_requests(watchlists))).parquet(
        f"{target}/responses/day={datetime.now(UTC).date()}"
    )


def read_landed_responses(spark: SparkSession, target: str) -> DataFrame:
    """Read all responses written by `poll_once`."""
    return (
        spark.read.schema(LANDED_RESPONSE)
        .parquet(f"{target}/responses")
        .select(*LANDED_RESPONSE.names)
    )


def poll_feed(
    watchlists: DataFrame,
    feed: Feed,
    topic: Topic,
    target: str,
    ticks: Iterable[int] | None = None,
) -> None:
    """Poll each watchlist at its own interval and publish the quotes.

    `ticks` gives the elapsed times, in milliseconds, at which to check for due watchlists. The default follows
    the clock indefinitely at the shortest poll interval. A slow poll delays the next without building a backlog.
    A streaming query publishes the landed responses with at-least-once delivery, so publishing does not block
    polling and no responses are lost on restart.
    """
    interval = F.col("poll_interval_ms")
    with ScratchDir(watchlists.sparkSession, "watchlists") as scratch:
        accepted = scratch.land(accept_watchlists(watchlists, target).hint("rebalance"))
        (min_interval_ms,) = accepted.agg(F.min(interval)).first()
        if min_interval_ms is None:
            raise ValueError(
                f"no watchlist can be polled; see {target}/refused_watchlists"
            )
        feed = feed.sized_for(build_feed_requests(accepted).count())
        publisher, previous_ms = _start_publisher(accepted, topic, target), -1
        try:
            for elapsed_ms in clock_ticks(min_interval_ms) if ticks is None else ticks:
                if error := publisher.exception():
                    raise error
                poll_once(
                    accepted.filter(
                        F.floor(elapsed_ms / interval) > F.floor(previous_ms / interval)
                    ),
                    feed,
                    target,
                )
                previous_ms = elapsed_ms
            # The first call may return based on a file listing that started before the last poll was written.
            publisher.processAllAvailable()
            publisher.processAllAvailable()
        finally:
            publisher.stop()


def clock_ticks(period_ms: int) -> Iterator[int]:
    """Yield elapsed milliseconds, sleeping until the next multiple of `period_ms` between ticks."""
    start_ns = time.monotonic_ns()
    while True:
        tick = (time.monotonic_ns() - start_ns) // 1_000_000
        yield tick
        next_tick = (tick // period_ms + 1) * period_ms
        time.sleep(max(0, start_ns + next_tick * 1_000_000 - time.monotonic_ns()) / 1e9)


def _start_publisher(
    watchlists: DataFrame, topic: Topic, target: str
) -> StreamingQuery:
    responses = watchlists.sparkSession.readStream.schema(LANDED_RESPONSE).parquet(
        f"{target}/responses/day=*"
    )
    writer = responses.writeStream.foreachBatch(
        lambda batch_df, _: publish_responses(
            batch_df, topic, f"{target}/skipped", watchlists
        )
    )
    return (
        writer.trigger(processingTime="500 milliseconds")
        .option("checkpointLocation", f"{target}/published")
        .start()
    )
