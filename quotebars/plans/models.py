"""Queries that fit a model to the stored bars and apply it."""

from pyspark.sql import DataFrame, SparkSession

from quotebars.models import anomalies, forecasts, peers, profiles, tiers, volatility
from quotebars.plans.inputs import (
    read_current_bars,
    read_priced_bars,
    read_daily_returns,
)
from quotebars.sources.dataset import read_table


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the dominant common factor of daily returns."""
    return profiles.factor_loadings(
        profiles.build_return_profiles(read_daily_returns(spark, data_dir))
    )


def approx_similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five approximate nearest neighbors by daily return similarity."""
    return peers.find_nearest_peers(
        profiles.build_return_profiles(read_daily_returns(spark, data_dir))
    )


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four tiers by volatility and trading volume."""
    return tiers.assign_tiers(
        tiers.compute_symbol_features(read_priced_bars(spark, data_dir, "daily_bars"))
    )


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily log volumes for the last two weeks, training on the earlier days."""
    return forecasts.forecast_volumes(read_table(spark, data_dir, "daily_bars"))


def large_move_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a daily move beyond 2% for the last two weeks, training on the earlier days."""
    return forecasts.forecast_large_moves(read_table(spark, data_dir, "daily_bars"))


def volatility_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a volatility clustering model per symbol and forecast next-day volatility and value at risk."""
    return volatility.fit_volatility(read_daily_returns(spark, data_dir))


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each minute bar against its symbol's time-of-day baseline for range, volume and quote count."""
    bars = read_current_bars(spark, data_dir, "minute_bars")
    return anomalies.score_bars(bars, anomalies.fit_baselines(bars))


def monitored_bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each monitored bar against its symbol's time-of-day baseline and flag anomalies."""
    bars = read_current_bars(spark, data_dir, "monitored_bars")
    return anomalies.score_bars(bars, anomalies.fit_baselines(bars))
