"""Queries that relate symbols to each other and to the market."""

from pyspark.sql import DataFrame, SparkSession

from quotebars.operators import comovement, market, portfolios
from quotebars.plans.inputs import read_priced_bars, read_daily_returns
from quotebars.sources.dataset import read_table


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancer and decliner counts, the median return and an equal-weighted index."""
    return market.compute_market_breadth(read_daily_returns(spark, data_dir))


def market_beta_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's market beta from daily returns."""
    return market.compute_market_betas(read_daily_returns(spark, data_dir))


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily returns for each pair of symbols that share a watchlist."""
    return comovement.compute_watchlist_correlations(
        read_table(spark, data_dir, "watchlists"), read_daily_returns(spark, data_dir)
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into the connected components of their correlation graph."""
    symbols = read_table(spark, data_dir, "daily_bars")
    return comovement.group_correlated_symbols(
        symbols, watchlist_correlations(spark, data_dir)
    )


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine moving-average crossover strategies per symbol, net of costs, against buy-and-hold."""
    return portfolios.backtest_ma_crossover(
        read_priced_bars(spark, data_dir, "daily_bars")
    )


def watchlist_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's daily portfolio return, historical value at risk (VaR) and VaR breaches."""
    return portfolios.compute_value_at_risk(
        read_table(spark, data_dir, "watchlists"), read_daily_returns(spark, data_dir)
    )
