"""Subcommand registration and shared CLI option helpers."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

from quotebars.sources.topics import Topic, open_topic

CommandHandler = Callable[[SparkSession, Namespace], None]


class Commands:
    """Registers subcommands on an argument parser."""

    def __init__(self, parser: ArgumentParser) -> None:
        self._subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        self, handler: CommandHandler, *positionals: str, topics: bool = False
    ) -> ArgumentParser:
        """Register a subcommand, deriving its name and help text from the name and docstring of `handler`."""
        parser = self._subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        parser.set_defaults(run=handler)
        for name in positionals:
            parser.add_argument(name)
        add_key_value_option(parser, "--conf", "KEY=VALUE", "a Spark setting")
        if topics:
            add_options_file(parser, "--kafka-options", "the Kafka connector")
        return parser


def topic_from_args(address: str, args: Namespace) -> Topic:
    """Open the topic at `address`. The command must have been registered with `topics=True`."""
    return open_topic(
        address, args.kafka_options, getattr(args, "files_per_delivery", None)
    )


def add_key_value_option(
    parser: ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    """Add a repeatable option that is parsed into a list of (key, value) pairs."""
    parser.add_argument(
        flag,
        type=_pair,
        action="append",
        default=[],
        metavar=metavar,
        help=f"{help_text}; repeatable",
    )


def add_options_file(parser: ArgumentParser, flag: str, component: str) -> None:
    """Add an option that loads a dict from a file, which keeps passwords out of the process list."""
    parser.add_argument(
        flag,
        type=_read_options,
        metavar="FILE",
        help=f"KEY=VALUE lines with options for {component}",
    )


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key.strip(), value.strip()


def _read_options(path: str) -> dict[str, str]:
    if not Path(path).is_file():
        raise ArgumentTypeError(f"no such file: {path}")
    lines = map(str.strip, Path(path).read_text(encoding="utf-8").splitlines())
    return dict(_pair(line) for line in lines if line and not line.startswith("#"))
