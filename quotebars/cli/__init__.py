"""Command-line interface: `python -m quotebars <command>`.

A topic is a directory or `kafka://host:port/name`. A table is a Parquet file or a job's output directory.
"""

import argparse
import signal
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from quotebars.cli import batches, producers, reports, streams
from quotebars.cli.options import Commands
from quotebars.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(prog="quotebars", description=__doc__)
    registry = Commands(parser)
    for module in (producers, streams, batches, reports):
        module.add_commands(registry)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"quotebars {args.run.__name__}", dict(args.conf)
    )
    # Restore the default SIGINT handler: PySpark's calls into the JVM during the interrupted call, which then fails.
    signal.signal(signal.SIGINT, signal.default_int_handler)
    try:
        if "app_id" in args and not spark.conf.get("spark.checkpoint.dir", None):
            raise ValueError(
                "a stream needs --conf spark.checkpoint.dir=FOLDER to keep its progress in"
            )
        args.run(spark, args)
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")
    except KeyboardInterrupt:
        parser.exit(128 + signal.SIGINT, f"{parser.prog}: stopped\n")
