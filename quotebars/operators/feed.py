"""Build feed requests from watchlists and parse the feed's CSV responses into quotes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotebars.functions import csv_text
from quotebars.functions.numbers import finite_or_null, parse_decimal, parse_integer
from quotebars.functions.text import fill_template, split_list, upper
from quotebars.functions.times import floor_time, format_instant, utc_date
from quotebars.operators.columns import with_columns_evaluated_once
from quotebars.operators.payloads import encode
from quotebars.operators.skew import RangeSlices, join_lookup
from quotebars.schemas import PRICE_COLUMNS, QUOTE_SCHEMA
from quotebars.settings import DEFAULT_SOURCE

# The feed's CSV header name for each quote field.
HEADER_NAMES = {
    "date": "Date",
    "time": "Time",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
}


def validate_watchlists(watchlists: DataFrame) -> DataFrame:
    """Add `error`: `no_symbols`, `bad_interval`, or null for a watchlist that can be polled."""
    error = F.when(F.size(split_list(F.col("symbols"))) == 0, "no_symbols").when(
        F.col("poll_interval_ms") <= 0, "bad_interval"
    )
    return watchlists.withColumn("error", error)


def build_feed_requests(watchlists: DataFrame) -> DataFrame:
    """Build one request per watchlist entry, with its 1-based `position` and `url`. Preserves case and duplicates."""
    items = F.posexplode(split_list(F.col("symbols"))).alias("index", "symbol")
    return watchlists.select("watchlist_id", "url_template", items).select(
        "watchlist_id",
        (F.col("index") + 1).alias("position"),
        "symbol",
        fill_template(F.col("url_template"), F.col("symbol")).alias("url"),
    )


def explode_watchlist_symbols(watchlists: DataFrame) -> DataFrame:
    """Return one row per watchlist and distinct symbol, uppercased to match the bar tables."""
    symbols = F.array_distinct(split_list(upper("symbols")))
    return watchlists.select("watchlist_id", F.explode(symbols).alias("symbol"))


def is_http_success() -> Column:
    """Return whether a response has a 2xx HTTP status."""
    return F.coalesce(F.col("status").between(200, 299), F.lit(False))


def extract_feed_fields(responses: DataFrame) -> DataFrame:
    """Add `fields`, the quote's cells in the first data row; null unless the response is well-formed CSV."""
    header, row = F.col("_header"), F.col("_row")
    fields = [
        csv_text.get_cell_by_name(header, row, header_name).alias(name)
        for name, header_name in HEADER_NAMES.items()
    ]
    tokenized = (
        responses.withColumn(
            "_rows",
            csv_text.extract_header_and_first_row(
                F.when(is_http_success(), F.col("body"))
            ),
        )
        .withColumn("_header", F.reverse(csv_text.split_cells(F.get("_rows", 0))))
        .withColumn("_row", csv_text.split_cells(F.get("_rows", 1)))
        .drop("_rows")
    )
    cell_counts_match = F.array_size(header) == F.array_size(row)
    return with_columns_evaluated_once(
        tokenized, {"fields": F.when(cell_counts_match, F.struct(*fields))}
    ).drop("_header", "_row")


def parse_feed_fields(extracted: DataFrame) -> DataFrame:
    """Parse `fields` into typed quote columns and add `outcome`: `ok` or the first validation error."""
    fields = F.col("fields")
    typed_columns = {
        **{name: F.coalesce(fields[name], F.lit("")) for name in ("date", "time")},
        **{name: parse_decimal(fields[name]) for name in PRICE_COLUMNS},
        "volume": parse_integer(fields["volume"]),
    }
    outcome = (
        F.when(F.col("status").isNull(), "no_response")
        .when(~is_http_success(), "bad_status")
        .when(fields.isNull(), "bad_body")
    )
    for name in (*PRICE_COLUMNS, "volume"):
        outcome = outcome.when(F.col(name).isNull(), f"bad_{name}")
    return (
        with_columns_evaluated_once(extracted, typed_columns)
        .withColumns({name: finite_or_null(F.col(name)) for name in PRICE_COLUMNS})
        .withColumn("outcome", outcome.otherwise("ok"))
        .drop("fields")
    )


def check_responses(responses: DataFrame) -> DataFrame:
    """Parse and validate each response, replacing its body with quote columns and an `outcome`."""
    return parse_feed_fields(extract_feed_fields(responses)).drop("body")


def quote_messages(
    checked_responses: DataFrame, watchlists: DataFrame | None = None
) -> DataFrame:
    """Build one message per `ok` response, with `seq` in ingestion order and its watchlist's key or an empty key.

    The quote uses the requested symbol, never the one in the body, because feeds may return an alias.
    """
    quotes = checked_responses.filter(F.col("outcome") == "ok").withColumns(
        {
            "record_ts": F.col("fetched_at"),
            "fetched_at": format_instant(floor_time("fetched_at", 1)),
            "source": F.lit(DEFAULT_SOURCE),
        }
    )
    key = F.lit("")
    if watchlists is not None:
        quotes = join_lookup(
            quotes,
            watchlists.select("watchlist_id", "msg_key"),
            ["watchlist_id"],
            "left",
        )
        key = F.coalesce("msg_key", key)
    return quotes.select(
        F.col("response_id").alias("seq"),
        key.alias("msg_key"),
        encode(QUOTE_SCHEMA).alias("raw"),
        "record_ts",
    )


def summarize_feed_outcomes(responses: DataFrame) -> DataFrame:
    """Count responses per symbol, UTC day and outcome, with their share of the symbol's daily total."""
    counts = (
        check_responses(responses)
        .groupBy(
            upper("symbol").alias("symbol"),
            utc_date("fetched_at").alias("day"),
            "outcome",
        )
        .agg(F.count("*").alias("responses"))
    )
    day_total = F.sum("responses").over(Window.partitionBy("symbol", "day"))
    return counts.withColumn("share", F.col("responses") / day_total)


def find_outages(responses: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find runs of at least `min_failures` consecutive failed requests per watchlist and symbol.

    Failures are grouped by the next successful response, found with a reverse chronological scan.
    """
    group_keys = ("watchlist_id", "symbol")
    sort_key = F.struct("fetched_at", "response_id")
    newest_first = [
        F.bitwise_not(F.unix_micros("fetched_at")),
        F.bitwise_not("response_id"),
    ]
    return (
        RangeSlices.of(responses, group_keys, newest_first)
        .with_previous(responses, "recovery", F.when(is_http_success(), sort_key))
        .filter(~is_http_success())
        .groupBy(*group_keys, "recovery")
        .agg(
            F.min(sort_key).alias("first"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("failures"),
        )
        .filter(F.col("failures") >= min_failures)
        .select(
            *group_keys,
            F.col("first.response_id").alias("first_response_id"),
            F.col("first.fetched_at").alias("started_at"),
            "ended_at",
            "failures",
            F.col("recovery.fetched_at").alias("recovered_at"),
        )
    )
