"""Query and reporting commands."""

import inspect
from argparse import Namespace, RawDescriptionHelpFormatter
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from quotebars.cli.options import Commands, add_options_file, add_key_value_option
from quotebars.operators import dashboard
from quotebars.plans.catalog import QUERIES
from quotebars.schemas import STORED_BAR_SCHEMA, build_schema
from quotebars.sources.stored import read_stored
from quotebars.sources.tables import JdbcTable
from quotebars.sources.versioned import VersionedTable

_SERIES_COLUMNS = {"close": "close", "volume": "volume_sum"}
_ARG_PARSERS = {str: str, int: int, datetime: datetime.fromisoformat}
_LEADERBOARDS = {
    "top-volumes": dashboard.top_volumes,
    "top-movers": dashboard.top_movers,
}


def panel(spark: SparkSession, args: Namespace) -> None:
    """Run a dashboard panel's query against a minute-bar table."""
    if args.name in _SERIES_COLUMNS and args.symbol is None:
        raise ValueError(f"the {args.name} panel needs --symbol")
    if args.jdbc_options:
        table = JdbcTable(
            spark, args.table, STORED_BAR_SCHEMA, "window_start", args.jdbc_options
        )
        bars = table.read_latest_day() if args.name in _LEADERBOARDS else table.read()
    else:
        bars = read_stored(
            spark, args.table, STORED_BAR_SCHEMA, latest_only=args.name in _LEADERBOARDS
        )
    if args.name in _SERIES_COLUMNS:
        _write_or_show(
            dashboard.series(bars, args.symbol, _SERIES_COLUMNS[args.name]), args
        )
    else:
        _write_or_show(_LEADERBOARDS.get(args.name, dashboard.list_symbols)(bars), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory."""
    _, _, *parameters = inspect.signature(QUERIES[args.name]).parameters.values()
    converters = {
        parameter.name: _ARG_PARSERS[parameter.annotation] for parameter in parameters
    }
    settings = dict(args.set)
    if unknown := sorted(settings.keys() - converters.keys()):
        raise ValueError(
            f"{args.name} has no setting {unknown[0]}; it has: {', '.join(converters) or 'none'}"
        )
    if "now" in converters:
        settings.setdefault("now", datetime.now(UTC).isoformat())
    query_kwargs = {name: converters[name](text) for name, text in settings.items()}
    _write_or_show(QUERIES[args.name](spark, args.data_dir, **query_kwargs), args)


def unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the directories that a versioned table no longer references, for use by a retention job."""
    for folder in VersionedTable(spark, args.table, build_schema()).unused_folders():
        print(folder)


def add_commands(registry: Commands) -> None:
    """Register the reporting commands."""
    panel_parser = registry.add(panel)
    panel_parser.add_argument(
        "name", choices=(*_SERIES_COLUMNS, *_LEADERBOARDS, "symbols")
    )
    panel_parser.add_argument("table")
    panel_parser.add_argument(
        "--symbol", help="the symbol of a series, matched exactly"
    )
    add_options_file(
        panel_parser, "--jdbc-options", "the database that holds the table"
    )

    query_parser = registry.add(query)
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name}: {query_fn.__doc__}" for name, query_fn in QUERIES.items()
    )
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of the queries below"
    )
    query_parser.add_argument("data_dir")
    add_key_value_option(
        query_parser,
        "--set",
        "NAME=VALUE",
        "a setting of the query, such as symbol, anchor_source or now",
    )

    registry.add(unused_folders, "table")

    for parser in (panel_parser, query_parser):
        parser.add_argument(
            "--output", metavar="FOLDER", help="write the whole result here as Parquet"
        )
        parser.add_argument(
            "--rows", type=int, default=20, help="rows to print if there is no --output"
        )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
