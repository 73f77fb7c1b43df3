"""Commands that run streaming queries."""

from argparse import Namespace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quotebars.cli.options import (
    Commands,
    add_options_file,
    add_key_value_option,
    topic_from_args,
)
from quotebars.operators.payloads import decode_quotes
from quotebars.operators.quotes import clean_quotes
from quotebars.settings import DAY, DEAD_LETTER_TOPIC, MINUTE, TOPIC_TABLES
from quotebars.streaming import (
    aggregator,
    boards,
    lines,
    live_tables,
    loader,
    ordered,
    resends,
    sessions,
)
from quotebars.streaming.app import StreamApp, await_all

_QUOTE_STREAMS = {
    "latest-quotes": live_tables.start_latest_quotes,
    "live-bars": live_tables.start_live_bars,
    "strict-bars": ordered.start_strict_bars,
    "price-jumps": ordered.start_jump_alerts,
    "sessions": sessions.start_sessions,
}


def watch_lines(spark: SparkSession, args: Namespace) -> None:
    """Watch a directory and publish every non-empty line of each new file once."""
    app = _create_stream_app(spark, args)
    topic = topic_from_args(args.topic, args)
    await_all(
        lines.start_line_publisher(
            app, args.folder, topic, args.key, skip_hidden=args.skip_hidden
        )
    )


def filter_resends(spark: SparkSession, args: Namespace) -> None:
    """Copy a message topic, dropping duplicates caused by producer retries."""
    messages = topic_from_args(args.topic, args).stream(spark)
    output_topic = topic_from_args(args.cleaned, args)
    await_all(
        resends.start_resend_filter(
            _create_stream_app(spark, args),
            messages,
            output_topic,
            args.horizon_seconds,
        )
    )


def aggregate(spark: SparkSession, args: Namespace) -> None:
    """Aggregate a message topic into finalized minute and daily bars, and dead-letter invalid messages."""
    if (args.clock == "quote") != bool(args.future):
        raise ValueError("--clock quote and --future go together")
    messages = topic_from_args(args.topic, args).stream(spark)
    dead_letter_topic = topic_from_args(args.dead_letters, args)
    bar_topics = {
        MINUTE: topic_from_args(args.minute, args),
        DAY: topic_from_args(args.daily, args),
    }
    clock = (
        aggregator.QuoteClock(
            topic_from_args(args.future, args), args.max_ahead_seconds
        )
        if args.future
        else None
    )
    await_all(
        *aggregator.start_aggregator(
            _create_stream_app(spark, args),
            messages,
            bar_topics,
            dead_letter_topic,
            clock,
        )
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Load the aggregator's topics into the serving tables."""
    topics = [topic_from_args(address, args) for address in args.topics]
    routes = dict(args.route) or TOPIC_TABLES
    if unrouted := [topic.name for topic in topics if topic.name not in routes]:
        raise ValueError(
            f"no table for {', '.join(unrouted)}; name one with --route TOPIC=TABLE"
        )
    warehouse = loader.open_warehouse(
        spark, args.target, routes, [args.dead_letter_topic], args.jdbc_options
    )
    records = reduce(
        DataFrame.unionByName, [topic.stream_records(spark) for topic in topics]
    )
    await_all(loader.start_loader(_create_stream_app(spark, args), records, warehouse))


def keep_boards(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest day's leaderboards from the minute-bar topic."""
    topic = topic_from_args(args.topic, args)
    await_all(
        boards.start_leaderboards(
            _create_stream_app(spark, args),
            topic.stream_records(spark),
            args.target,
            topic.name,
        )
    )


def follow(spark: SparkSession, args: Namespace) -> None:
    """Maintain the derived table selected by --keep from a message topic."""
    quotes = clean_quotes(
        decode_quotes(topic_from_args(args.topic, args).stream(spark))
    )
    await_all(
        _QUOTE_STREAMS[args.keep](_create_stream_app(spark, args), quotes, args.target)
    )


def add_commands(registry: Commands) -> None:
    """Register the streaming commands."""
    watch_parser = registry.add(watch_lines, "folder", "topic", topics=True)
    watch_parser.add_argument("--key", default="", help="the key of every message")
    watch_parser.add_argument(
        "--skip-hidden",
        action="store_true",
        help="take names with a leading _ or . for uploads",
    )

    filter_parser = registry.add(filter_resends, "topic", "cleaned", topics=True)
    filter_parser.add_argument(
        "--horizon-seconds",
        type=int,
        default=DAY.seconds,
        help="how long to remember messages",
    )

    aggregate_parser = registry.add(
        aggregate, "topic", "minute", "daily", "dead_letters", topics=True
    )
    aggregate_parser.add_argument(
        "--clock",
        choices=("record", "quote"),
        default="record",
        help="what decides the window",
    )
    aggregate_parser.add_argument(
        "--future",
        metavar="TOPIC",
        help="for --clock quote: where future-dated quotes go",
    )
    aggregate_parser.add_argument(
        "--max-ahead-seconds",
        type=int,
        default=60,
        help="how far a quote may be dated ahead",
    )

    load_parser = registry.add(load, "target", topics=True)
    load_parser.add_argument("topics", nargs="+")
    add_key_value_option(
        load_parser,
        "--route",
        "TOPIC=TABLE",
        "where to load a topic, instead of the usual routes",
    )
    load_parser.add_argument(
        "--dead-letter-topic",
        default=DEAD_LETTER_TOPIC,
        help="the topic that carries no bars",
    )
    add_options_file(
        load_parser, "--jdbc-options", "a database to load instead of folders"
    )

    boards_parser = registry.add(keep_boards, "topic", "target", topics=True)

    follow_parser = registry.add(follow, "topic", "target", topics=True)
    follow_parser.add_argument(
        "--keep", choices=_QUOTE_STREAMS, required=True, help="what the table holds"
    )

    for parser in (
        watch_parser,
        filter_parser,
        aggregate_parser,
        load_parser,
        boards_parser,
        follow_parser,
    ):
        parser.add_argument(
            "--app-id",
            required=True,
            help="names the progress and state to resume from",
        )
        parser.add_argument(
            "--interval",
            help='such as "10 seconds"; without it, stop when the input is used up',
        )
        if parser is not watch_parser:
            parser.add_argument(
                "--files-per-delivery",
                type=int,
                help="cut a folder topic's backlog into deliveries",
            )


def _create_stream_app(spark: SparkSession, args: Namespace) -> StreamApp:
    return StreamApp(spark, args.app_id, args.interval)
