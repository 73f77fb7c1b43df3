"""Dashboard queries."""

from pyspark.sql import DataFrame, SparkSession

from quotebars.jobs.aggregation import BarStore, aggregate_messages
from quotebars.operators import dashboard
from quotebars.plans.inputs import read_current_bars
from quotebars.session import new_temp_path
from quotebars.settings import MINUTE
from quotebars.sources.dataset import read_table

DEFAULT_SYMBOL = "ZORVA.XA"


def close_series(
    spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Return a symbol's minute closes in chronological order."""
    return dashboard.series(read_table(spark, data_dir, "minute_bars"), symbol, "close")


def volume_series(
    spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Return a symbol's minute volumes in chronological order."""
    return dashboard.series(
        read_table(spark, data_dir, "minute_bars"), symbol, "volume_sum"
    )


def top_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols by volume on the latest day."""
    return dashboard.top_volumes(read_table(spark, data_dir, "minute_bars")).select(
        "symbol", "total_volume"
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols by percent gain on the latest day."""
    return dashboard.top_movers(read_table(spark, data_dir, "minute_bars")).select(
        "symbol", "pct_change"
    )


def symbol_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all symbols with at least one minute bar, for the symbol picker."""
    return dashboard.list_symbols(read_table(spark, data_dir, "minute_bars"))


def latest_day_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minute bars for the latest day across all symbols, as used by the leaderboards."""
    return dashboard.filter_latest_day(read_table(spark, data_dir, "minute_bars"))


def volume_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total volume (the top-volume metric) per symbol and day from the minute table."""
    return dashboard.volume_by_symbol(read_table(spark, data_dir, "minute_bars"))


def change_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percent change (the top-mover metric) per symbol and day from the minute table."""
    return dashboard.change_by_symbol(read_table(spark, data_dir, "minute_bars"))


def daily_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the top-volume and top-mover leaderboards for each day in the daily table."""
    return dashboard.build_daily_leaderboards(
        read_current_bars(spark, data_dir, "daily_bars")
    )


def close_series_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each symbol's closes to at most four points per hour, for long-range charts."""
    return dashboard.downsample_closes(
        read_current_bars(spark, data_dir, "minute_bars")
    )


def messages_to_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dead-letter and minute tables from raw messages, then return the latest day's top movers."""
    store = BarStore(spark, new_temp_path(spark, "top_movers"))
    aggregate_messages(read_table(spark, data_dir, "quote_messages"), store, [MINUTE])
    table = store.bars(MINUTE)
    return dashboard.top_movers(table.read(table.parts()[-1:]))
