"""Strategy backtests and portfolio risk metrics. Daily series are bounded by the number of calendar days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotebars.operators.feed import explode_watchlist_symbols
from quotebars.operators.indicators import with_daily_returns
from quotebars.operators.skew import join_lookup

# Moving averages within this factor are treated as equal, to ignore floating-point rounding error.
_CROSSOVER_TOLERANCE_FACTOR = 1.000000001


def backtest_ma_crossover(
    daily_bars: DataFrame,
    fast_spans: Sequence[int] = (3, 5, 10),
    slow_spans: Sequence[int] = (20, 50, 100),
    cost_rate: float = 0.001,
) -> DataFrame:
    """Backtest a moving average crossover (long while fast is above slow) for each symbol and pair of spans.

    The position is set at each valid close, once the slow window is full, and earns the next bar's return. Each
    position change is a trade costing the fraction `cost_rate` of equity. `hold_equity` is the buy-and-hold benchmark.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    moving_averages = {
        f"mean_{span}": F.avg("close").over(symbol_window.rowsBetween(1 - span, 0))
        for span in {*fast_spans, *slow_spans}
    }
    strategies = []
    for fast in fast_spans:
        for slow in slow_spans:
            is_long = (F.col("bars") >= slow) & (
                F.col(f"mean_{fast}")
                > _CROSSOVER_TOLERANCE_FACTOR * F.col(f"mean_{slow}")
            )
            was_long = F.lag(is_long, 1, False).over(symbol_window)
            span_columns = (F.lit(fast).alias("fast"), F.lit(slow).alias("slow"))
            strategies.append(
                F.struct(*span_columns, is_long.alias("holds"), was_long.alias("held"))
            )
    trade_count = F.count_if(F.col("holds") != F.col("held"))
    gross_equity = F.product(
        F.when(F.col("held"), 1 + F.col("daily_return")).otherwise(1.0)
    )
    return (
        with_daily_returns(daily_bars)
        .withColumns({"bars": F.row_number().over(symbol_window), **moving_averages})
        .withColumn("rules", F.array(*strategies))
        .select("symbol", "day", "close", "daily_return", F.inline("rules"))
        .groupBy("symbol", "fast", "slow")
        .agg(
            trade_count.alias("trades"),
            F.count_if("held").alias("bars_held"),
            (gross_equity * F.pow(1 - cost_rate, trade_count)).alias("equity"),
            (F.max_by("close", "day") / F.min_by("close", "day")).alias("hold_equity"),
        )
    )


def compute_value_at_risk(
    watchlists: DataFrame,
    returns: DataFrame,
    lookback_days: int = 250,
    tail_divisor: int = 20,
) -> DataFrame:
    """Compute the daily return and historical value at risk of each watchlist as an equal-weighted portfolio.

    The tail is the worst `1 / tail_divisor` of the previous `lookback_days` returns, so rows with fewer than
    `tail_divisor` prior returns are dropped. `value_at_risk` is the smallest tail loss, `expected_shortfall` is
    the mean tail loss, and `breached` flags a loss greater than `value_at_risk`.
    """
    portfolio_return = F.col("portfolio_return")
    num_days = F.size("history")
    lookback_window = (
        Window.partitionBy("watchlist_id")
        .orderBy("day")
        .rowsBetween(-lookback_days, -1)
    )
    tail_cutoff = F.element_at("tail", -1)
    tail_sum = F.aggregate("tail", F.lit(0.0), lambda acc, x: acc + x)
    return (
        join_lookup(
            explode_watchlist_symbols(watchlists),
            returns.select("symbol", "day", "daily_return"),
            ["symbol"],
        )
        .groupBy("watchlist_id", "day")
        .agg(
            F.count("*").alias("members"),
            F.avg("daily_return").alias("portfolio_return"),
        )
        .withColumn("history", F.collect_list(portfolio_return).over(lookback_window))
        .filter(num_days >= tail_divisor)
        .withColumn(
            "tail",
            F.slice(
                F.sort_array("history"), 1, F.ceil(num_days / tail_divisor).cast("int")
            ),
        )
        .select(
            *("watchlist_id", "day", "members", portfolio_return),
            num_days.alias("history_days"),
            (0.0 - tail_cutoff).alias("value_at_risk"),
            (0.0 - tail_sum / F.size("tail")).alias("expected_shortfall"),
            (portfolio_return < tail_cutoff).alias("breached"),
        )
    )
