"""Streaming job that aggregates raw messages into final bars and routes rejects to a dead-letter topic."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotebars.functions.times import add_seconds
from quotebars.operators.bars import (
    Clock,
    to_partial_bars,
    windowing_time,
    merge_partial_bars,
    with_ingest_ts,
)
from quotebars.operators.messages import (
    build_bar_messages,
    build_dead_letter_messages,
    build_future_quote_messages,
)
from quotebars.operators.quotes import check_messages, split_valid
from quotebars.settings import Grain
from quotebars.sources.topics import Topic
from quotebars.streaming.app import StreamApp
from quotebars.streaming.clock import (
    clock_window,
    clock_to_timestamp,
    with_watermarked_clock,
)


@dataclass(frozen=True)
class QuoteClock:
    """Settings for windowing by quote event time.

    A single future-dated quote would advance the watermark and close every earlier window. Quotes dated more than
    `max_ahead_seconds` after their send time are therefore excluded from bars and routed to `future_topic`.
    """

    future_topic: Topic
    max_ahead_seconds: int = 60


def build_final_bars(
    quotes: DataFrame, grain: Grain, clock: Clock = "record"
) -> DataFrame:
    """Aggregate a stream of valid quotes into bars, each emitted once when its grace period expires.

    The watermark advances between micro-batches, so a quote is late only if an earlier micro-batch closed its
    window. Bars that were due when the job was killed are emitted with the next micro-batch. A bar's `seq` is
    that of its last quote.
    """
    partials = with_watermarked_clock(
        to_partial_bars(quotes), windowing_time(clock), f"{grain.grace_seconds} seconds"
    )
    windowed = partials.withColumn("window", clock_window(grain.seconds))
    return merge_partial_bars(windowed, ["symbol", "window"]).withColumns(
        {
            "window_start": clock_to_timestamp("window.start"),
            "window_end": clock_to_timestamp("window.end"),
            "window_label": F.lit(grain.label),
            "seq": F.col("last_seq"),
        }
    )


def start_dead_letters(
    app: StreamApp, checked_messages: DataFrame, topic: Topic
) -> StreamingQuery:
    """Start publishing the rejects of a `check_messages` stream to `topic`, with their payload and reason."""
    _, rejects = split_valid(checked_messages)
    return app.publish(
        "dead_letters", build_dead_letter_messages(with_ingest_ts(rejects)), topic
    )


def start_aggregator(
    app: StreamApp,
    messages: DataFrame,
    bar_topics: Mapping[Grain, Topic],
    dead_letter_topic: Topic,
    quote_clock: QuoteClock | None = None,
    now: datetime | None = None,
) -> list[StreamingQuery]:
    """Start the queries that publish final bars (one topic per grain) and dead letters from a message stream.

    Windows use the send time unless `quote_clock` is given. Each grain needs its own query: with a shared watermark,
    a quote too late for its minute bar would also be dropped from its daily bar. Each query reads and validates the
    source independently, which repeats the parsing but avoids materialising the stream.
    """
    checked_messages = check_messages(messages, now)
    quotes, _ = split_valid(checked_messages)
    queries = []
    try:
        if quote_clock:
            event_time = windowing_time("quote")
            is_future_dated = event_time > add_seconds(
                "record_ts", quote_clock.max_ahead_seconds
            )
            future_dated = quotes.filter(is_future_dated).withColumn(
                "clock", event_time
            )
            queries.append(
                app.publish(
                    "future_dated",
                    build_future_quote_messages(future_dated),
                    quote_clock.future_topic,
                )
            )
            quotes = quotes.filter(~is_future_dated)
        for grain, topic in bar_topics.items():
            bars = build_final_bars(quotes, grain, "quote" if quote_clock else "record")
            queries.append(
                app.publish(
                    f"bars_{grain.label}",
                    build_bar_messages(with_ingest_ts(bars)),
                    topic,
                )
            )
        queries.append(start_dead_letters(app, checked_messages, dead_letter_topic))
    except BaseException:
        for query in queries:
            query.stop()
        raise
    return queries
