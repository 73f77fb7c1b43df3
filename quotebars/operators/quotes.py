"""Quote validation and cleaning. All steps are stateless and work on both batch and streaming DataFrames."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotebars.functions.text import is_blank, upper
from quotebars.functions.times import instant, parse_instant, parse_utc
from quotebars.operators.payloads import decode_quotes
from quotebars.schemas import PRICE_COLUMNS
from quotebars.settings import DEFAULT_SOURCE


def validate_quotes(quotes: DataFrame) -> DataFrame:
    """Set `error` to the first validation rule that a quote fails, or null. Decoding errors are preserved.

    The rules are deliberately lenient: missing, negative, infinite and inverted prices pass, as do
    unparseable dates.
    """
    validation_error = (
        F.when(is_blank(F.col("symbol")), "missing_symbol")
        .when(is_blank(F.col("date")) | is_blank(F.col("time")), "missing_datetime")
        .when(reduce(or_, map(F.isnan, PRICE_COLUMNS)), "invalid_ohlc")
        .when(F.col("volume") < 0, "invalid_volume")
    )
    error = (
        F.coalesce("error", validation_error)
        if "error" in quotes.columns
        else validation_error
    )
    return quotes.withColumn("error", error)


def split_valid(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into (valid, invalid) DataFrames by whether `error` is null. Each row appears in exactly one."""
    is_valid = F.col("error").isNull()
    return validated_df.filter(is_valid).drop("error"), validated_df.filter(~is_valid)


def normalize_quotes(quotes: DataFrame, now: datetime | None = None) -> DataFrame:
    """Upper-case symbols without trimming, default missing prices, volume and source, and add the event time."""
    source = F.col("source")
    normalized_columns = {
        "symbol": upper("symbol"),
        "source": F.when(is_blank(source), DEFAULT_SOURCE).otherwise(source),
        **{name: F.coalesce(name, F.lit(0)) for name in (*PRICE_COLUMNS, "volume")},
    }
    return with_event_time(quotes.withColumns(normalized_columns), now)


def with_event_time(quotes: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add `event_time_ms` and `time_origin` from the quote's date and time, falling back to `fetched_at`, then `now`.

    Producers use a timestamp of exactly 0 for "unknown", so it falls back directly to `now`.
    """
    quote_ms = F.col("_own_ms")
    reported_ms = F.col("_stated_ms")
    has_timestamp = reported_ms != 0
    time_origin = (
        F.when(has_timestamp & quote_ms.isNotNull(), "quote")
        .when(has_timestamp, "fetched_at")
        .otherwise("now")
    )
    # Wrap `now` in an array so that codegen passes it as data. A plain literal would be inlined in the generated
    # code, forcing a streaming query to repeat compilation and JIT warm-up for every micro-batch.
    fallback_ms = F.get(
        F.array(F.unix_millis(instant(now))), F.when(has_timestamp, None).otherwise(0)
    )
    return (
        quotes.withColumn(
            "_own_ms", F.unix_millis(parse_utc(F.col("date"), F.col("time")))
        )
        .withColumn(
            "_stated_ms",
            F.coalesce(quote_ms, F.unix_millis(parse_instant(F.col("fetched_at")))),
        )
        .withColumns(
            {
                "event_time_ms": F.coalesce(fallback_ms, reported_ms),
                "time_origin": time_origin,
            }
        )
        .drop("_own_ms", "_stated_ms")
    )


def clean_quotes(quotes: DataFrame, now: datetime | None = None) -> DataFrame:
    """Drop invalid decoded quotes and normalize the rest."""
    valid_quotes, _ = split_valid(validate_quotes(quotes))
    return normalize_quotes(valid_quotes, now)


def check_messages(messages: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return one compact row per message: the cleaned quote, or its `error` with the message key and raw payload.

    Jobs with multiple outputs materialize this result so that each payload is parsed only once.
    """
    validated_df = normalize_quotes(validate_quotes(decode_quotes(messages)), now)
    is_rejected = F.col("error").isNotNull()
    dead_letter_columns = {
        name: F.when(is_rejected, F.col(name)) for name in ("msg_key", "raw")
    }
    return validated_df.withColumns(dead_letter_columns).drop(
        "date", "time", "fetched_at", "time_origin"
    )
