"""Producers that publish feed responses, text lines, stored bars and recovered dead letters as messages.

Messages without their own ordering get sequence numbers starting after `after_seq`. It defaults to the
current time in nanoseconds, so messages from a later run sort after those from an earlier one.
"""

import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebars.functions.numbers import LONG_MIN
from quotebars.operators.feed import check_responses, quote_messages
from quotebars.operators.messages import build_bar_messages
from quotebars.operators.partitioning import assign_balanced_partitions
from quotebars.operators.payloads import decode_quotes
from quotebars.operators.quotes import split_valid, validate_quotes
from quotebars.operators.skew import numbered
from quotebars.schemas import (
    DEAD_LETTER_SCHEMA,
    TIMESTAMP,
    INT,
    LONG,
    MESSAGE_SCHEMA,
    STRING,
    build_schema,
)
from quotebars.session import ScratchDir, cached, run_concurrently
from quotebars.sources.lines import open_lines
from quotebars.sources.tables import DayPartitionedTable
from quotebars.sources.topics import Topic

SKIPPED_RESPONSE = build_schema(
    response_id=LONG,
    watchlist_id=LONG,
    symbol=STRING,
    fetched_at=TIMESTAMP,
    status=INT,
    outcome=STRING,
)
# Schema of a folder-backed topic written by `publish_lines`.
LINE_MESSAGE = build_schema(MESSAGE_SCHEMA, file_name=STRING, line_number=LONG)
# Schema of a folder-backed topic written by `publish_balanced`.
MESSAGE_WITH_OFFSET = build_schema(MESSAGE_SCHEMA, topic_offset=LONG)


def open_skipped_response_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Open the table of responses skipped by `publish_responses`."""
    return DayPartitionedTable(spark, path, SKIPPED_RESPONSE, "fetched_at")


def open_dead_letter_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Open the table of dead letters that `recover_dead_letters` could not repair."""
    return DayPartitionedTable(spark, path, DEAD_LETTER_SCHEMA, "ingest_ts")


def publish_responses(
    responses: DataFrame,
    topic: Topic,
    skipped_path: str,
    watchlists: DataFrame | None = None,
) -> None:
    """Publish a quote for each usable feed response and write the rest, with the reason, to `skipped_path`.

    Skipped responses are not dead letters because they were never published. `watchlists` supplies the message keys.
    """
    spark = responses.sparkSession
    with cached(check_responses(responses)) as validated:
        publish = partial(topic.publish, quote_messages(validated, watchlists))
        write_skipped = partial(
            open_skipped_response_table(spark, skipped_path).append,
            validated.filter(F.col("outcome") != "ok"),
        )
        run_concurrently(spark, [publish, write_skipped])


def publish_lines(
    spark: SparkSession,
    folder: str,
    topic: Topic,
    key: str = "",
    after_seq: int | None = None,
    deliveries: DataFrame | None = None,
) -> None:
    """Publish every non-empty line of the files in `folder` with message key `key`. See `open_lines` for ordering."""
    with open_lines(spark, folder, deliveries) as lines:
        topic.publish(
            lines.withColumns(
                {
                    "seq": F.col("seq") + _resolve_after_seq(after_seq),
                    "msg_key": F.lit(key),
                }
            )
        )


def publish_balanced(messages: DataFrame, topic: Topic, n_partitions: int) -> None:
    """Publish `messages` to a new topic, balancing its partitions by byte size regardless of message key.

    A symbol's messages can span partitions, so consumers must order them by `seq`.
    """
    with ScratchDir(messages.sparkSession, "balancing") as scratch:
        topic.publish(assign_balanced_partitions(messages, n_partitions, scratch))


def republish_bars(bars: DataFrame, topic: Topic, after_seq: int | None = None) -> None:
    """Republish every stored bar, including duplicates, to backfill a topic or bootstrap a new consumer.

    Sequence numbers follow `ingest_ts`, so a correction comes after the bar it corrects.
    """
    ingest_micros = F.coalesce(F.unix_micros("ingest_ts"), F.lit(LONG_MIN))
    topic.publish(
        build_bar_messages(
            _assign_sequence_numbers(
                bars, [ingest_micros, F.xxhash64("symbol", "window_start")], after_seq
            )
        )
    )


def recover_dead_letters(
    dead_letters: DataFrame,
    topic: Topic,
    unrecovered_path: str,
    after_seq: int | None = None,
) -> None:
    """Repair dead letters, publish those that pass validation and write the rest to `unrecovered_path`.

    The repair strips everything before the first `{`, which handles log prefixes, byte-order marks and
    enclosing brackets. Identical rows are deduplicated. Recovered messages are timestamped and sequenced
    by their original rejection time.
    """
    json_start = F.instr("raw", "{")
    deduplicated = dead_letters.select(*DEAD_LETTER_SCHEMA.names).distinct()
    repaired = deduplicated.select(
        F.struct("*").alias("letter"),
        F.when(json_start > 0, F.substr("raw", json_start)).alias("raw"),
    )
    validated = validate_quotes(decode_quotes(repaired)).withColumn(
        "row", F.monotonically_increasing_id()
    )
    with ScratchDir(dead_letters.sparkSession, "repairs") as scratch:
        recovered, unrecovered = split_valid(
            scratch.land(validated.select("letter", "raw", "error", "row"))
        )
        rejected_at = F.col("letter.ingest_ts")
        sequenced = _assign_sequence_numbers(
            recovered, [F.unix_micros(rejected_at), F.col("row")], after_seq
        )
        topic.publish(
            sequenced.select(
                "seq", F.lit("").alias("msg_key"), "raw", rejected_at.alias("record_ts")
            )
        )
        open_dead_letter_table(dead_letters.sparkSession, unrecovered_path).append(
            unrecovered.select("letter.*")
        )


def _assign_sequence_numbers(
    df: DataFrame, order_by: Sequence[Column], after_seq: int | None
) -> DataFrame:
    return numbered(df, [], order_by, "seq").withColumn(
        "seq", F.col("seq") + 1 + _resolve_after_seq(after_seq)
    )


def _resolve_after_seq(after_seq: int | None) -> int:
    return time.time_ns() if after_seq is None else after_seq
