"""Operators that compare each cleaned quote with earlier data.

Feeds return snapshots, not trades: the same snapshot can be polled many times, and its volume is often
cumulative for the day. The optional `log` argument is `quotes` before rejected rows are filtered out,
which is cheaper to sample.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotebars.functions.numbers import is_valid_price, percent_change
from quotebars.functions.times import add_seconds, floor_time, utc_date
from quotebars.operators.skew import RangeSlices, join_lookup
from quotebars.schemas import PRICE_COLUMNS
from quotebars.session import land
from quotebars.settings import MINUTE

SERIES_KEY = ("symbol", "source")


def drop_repeated_snapshots(
    quotes: DataFrame, log: DataFrame | None = None
) -> DataFrame:
    """Drop consecutive duplicate snapshots within each symbol and source."""
    snapshot = F.struct("date", "time", *PRICE_COLUMNS, "volume")
    slices = RangeSlices.of(quotes if log is None else log, SERIES_KEY, [F.col("seq")])
    lagged_df = slices.with_previous(quotes, "previous", snapshot)
    return lagged_df.filter(~snapshot.eqNullSafe(F.col("previous"))).drop("previous")


def find_price_jumps(quotes: DataFrame, threshold: float) -> DataFrame:
    """Return quotes whose close moved more than `threshold` from the previous close of the same symbol and source.

    All closes must be finite and positive. `jump` is the signed fractional change.
    """
    slices = RangeSlices.of(quotes, SERIES_KEY, [F.col("seq")])
    previous_close = F.col("previous.close")
    jump_columns = {
        "previous_seq": F.col("previous.seq"),
        "previous_close": previous_close,
        "jump": (F.col("close") - previous_close) / previous_close,
    }
    lagged_df = slices.with_previous(quotes, "previous", F.struct("seq", "close"))
    return (
        lagged_df.withColumns(jump_columns)
        .filter(F.abs("jump") > threshold)
        .drop("previous")
    )


def compute_traded_volumes(quotes: DataFrame) -> DataFrame:
    """Compute the cumulative daily volume and its increment per symbol, source and event-time minute."""
    minute_start = floor_time(F.timestamp_millis("event_time_ms"), MINUTE.seconds)
    day_window = Window.partitionBy(*SERIES_KEY, "day").orderBy("window_start")
    return (
        quotes.groupBy(*SERIES_KEY, minute_start.alias("window_start"))
        .agg(F.max("volume").alias("volume"))
        .withColumn("day", utc_date("window_start"))
        .withColumn("running_volume", F.max("volume").over(day_window))
        .withColumn(
            "traded_volume",
            F.col("running_volume") - F.lag("running_volume", 1, 0).over(day_window),
        )
        .drop("volume", "day")
    )


def compute_source_divergence(
    quotes: DataFrame,
    anchor_source: str,
    max_age_seconds: int = 60,
    log: DataFrame | None = None,
) -> DataFrame:
    """Measure the relative deviation of closes from the latest `anchor_source` close, per symbol and source.

    This is an as-of join implemented as a single ordered scan. Anchor quotes sort first when send times tie.
    """
    is_anchor = F.col("source").eqNullSafe(anchor_source)
    order_by = [F.unix_micros("record_ts"), ~is_anchor, F.col("seq")]
    slices = RangeSlices.of(quotes if log is None else log, ["symbol"], order_by)
    priced_quotes = quotes.filter(is_valid_price(F.col("close")))
    is_anchor_fresh = F.col("anchor.record_ts") >= add_seconds(
        "record_ts", -max_age_seconds
    )
    relative_gap = F.when(
        is_anchor_fresh,
        F.abs(F.col("close") - F.col("anchor.close")) / F.col("anchor.close"),
    )
    return (
        slices.with_previous(
            priced_quotes, "anchor", F.when(is_anchor, F.struct("record_ts", "close"))
        )
        .filter(~is_anchor)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("quotes"),
            F.count(relative_gap).alias("matched"),
            F.avg(relative_gap).alias("mean_gap"),
            F.max(relative_gap).alias("max_gap"),
        )
    )


def with_previous_close(quotes: DataFrame, priced_daily_bars: DataFrame) -> DataFrame:
    """Add the symbol's last daily close before the quote's UTC day, its date, and the percent change since.

    The as-of lookup runs on one row per symbol and day. Quotes are only equi-joined to the result,
    which is materialized so that Spark knows whether it is small enough to broadcast.
    """
    dated_quotes = quotes.withColumn("day", utc_date("record_ts"))
    daily_closes = priced_daily_bars.select(
        "symbol", utc_date("window_start").alias("day"), "close"
    )
    lookup_keys = dated_quotes.select("symbol", "day").distinct()
    # Lookup key rows have a null close, so they sort before the same day's bar.
    symbol_window = Window.partitionBy("symbol").orderBy("day", "close")
    previous_columns = {
        "previous_day": F.max(F.when(F.col("close").isNotNull(), F.col("day"))).over(
            symbol_window
        ),
        "previous_close": F.last("close", ignorenulls=True).over(symbol_window),
    }
    lookup_df = (
        daily_closes.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumns(previous_columns)
        .filter(F.col("close").isNull())
        .drop("close")
    )
    return (
        join_lookup(
            dated_quotes, land(lookup_df, "previous_closes"), ["symbol", "day"], "left"
        )
        .withColumn(
            "pct_change", percent_change(F.col("previous_close"), F.col("close"))
        )
        .drop("day")
    )
