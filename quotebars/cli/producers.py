"""Commands that publish messages."""

from argparse import Namespace

from pyspark.sql import SparkSession

from quotebars.cli.options import Commands, topic_from_args
from quotebars.jobs import polling, publishing
from quotebars.schemas import (
    DEAD_LETTER_SCHEMA,
    FEED_RESPONSE_SCHEMA,
    STORED_BAR_SCHEMA,
    WATCHLIST_SCHEMA,
)
from quotebars.settings import FEED_URL_TEMPLATE
from quotebars.sources.feeds import HttpFeed
from quotebars.sources.stored import read_stored


def poll(spark: SparkSession, args: Namespace) -> None:
    """Poll the CSV feed and publish the quotes."""
    if args.watchlists:
        watchlists = read_stored(spark, args.watchlists, WATCHLIST_SCHEMA)
    else:
        watchlists = spark.createDataFrame(
            [(0, args.symbols, args.url_template, args.every_ms, args.key)],
            WATCHLIST_SCHEMA,
        )
    feed = HttpFeed(args.timeout, args.tasks, args.connections)
    polling.poll_feed(
        watchlists,
        feed,
        topic_from_args(args.topic, args),
        args.target,
        [0] if args.once else None,
    )


def publish_responses(spark: SparkSession, args: Namespace) -> None:
    """Publish the quotes from a table of raw feed responses."""
    watchlists = (
        read_stored(spark, args.watchlists, WATCHLIST_SCHEMA)
        if args.watchlists
        else None
    )
    responses = read_stored(spark, args.responses, FEED_RESPONSE_SCHEMA)
    publishing.publish_responses(
        responses, topic_from_args(args.topic, args), args.skipped, watchlists
    )


def publish_lines(spark: SparkSession, args: Namespace) -> None:
    """Publish every non-empty line from a directory of text files."""
    publishing.publish_lines(
        spark, args.folder, topic_from_args(args.topic, args), args.key, args.after_seq
    )


def republish(spark: SparkSession, args: Namespace) -> None:
    """Republish the rows of a bar table."""
    publishing.republish_bars(
        read_stored(spark, args.table, STORED_BAR_SCHEMA),
        topic_from_args(args.topic, args),
        args.after_seq,
    )


def balance(spark: SparkSession, args: Namespace) -> None:
    """Copy a message topic to a new topic, balancing the partitions by size in bytes."""
    publishing.publish_balanced(
        topic_from_args(args.topic, args).read(spark),
        topic_from_args(args.target, args),
        args.partitions,
    )


def recover(spark: SparkSession, args: Namespace) -> None:
    """Repair and publish recoverable dead letters, and store the rest separately."""
    dead_letters = read_stored(spark, args.table, DEAD_LETTER_SCHEMA)
    publishing.recover_dead_letters(
        dead_letters, topic_from_args(args.topic, args), args.remaining, args.after_seq
    )


def add_commands(registry: Commands) -> None:
    """Register the producer commands."""
    parser = registry.add(poll, "topic", "target", topics=True)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--watchlists", metavar="TABLE", help="the watchlists to poll"
    )
    source_group.add_argument(
        "--symbols", help="or one list of symbols, separated by commas"
    )
    parser.add_argument(
        "--url-template",
        default=FEED_URL_TEMPLATE,
        help="for --symbols: the address, with %%s",
    )
    parser.add_argument(
        "--every-ms",
        type=int,
        default=1_000,
        help="for --symbols: the time between polls",
    )
    parser.add_argument(
        "--key", default="", help="for --symbols: the key of every message"
    )
    parser.add_argument("--once", action="store_true", help="poll once and stop")
    parser.add_argument(
        "--timeout",
        type=float,
        default=HttpFeed.timeout_seconds,
        help="seconds per request",
    )
    parser.add_argument("--tasks", type=int, help="tasks that make requests")
    parser.add_argument(
        "--connections",
        type=int,
        default=HttpFeed.connections,
        help="open requests per task",
    )

    parser = registry.add(
        publish_responses, "responses", "topic", "skipped", topics=True
    )
    parser.add_argument(
        "--watchlists", metavar="TABLE", help="where to find the message keys"
    )

    lines_parser = registry.add(publish_lines, "folder", "topic", topics=True)
    lines_parser.add_argument("--key", default="", help="the key of every message")
    parser = registry.add(balance, "topic", "target", topics=True)
    parser.add_argument(
        "--partitions", type=int, required=True, help="the partitions of the new topic"
    )

    republish_parser = registry.add(republish, "table", "topic", topics=True)
    for parser in (
        lines_parser,
        republish_parser,
        registry.add(recover, "table", "topic", "remaining", topics=True),
    ):
        parser.add_argument(
            "--after-seq",
            type=int,
            help="number the messages on from here instead of by the clock",
        )
