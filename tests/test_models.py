"""Test models against brute-force references, known parameters and holdout data."""

import math
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotebars.models import anomalies, forecasts, peers, profiles, tiers, volatility
from quotebars.operators.indicators import compute_daily_returns
from quotebars.plans import models
from quotebars.plans.inputs import read_current_bars
from quotebars.plans.sql import load_sql
from quotebars.sources.dataset import read_table
from tests.builders import (
    INF,
    utc_time,
    make_bar,
    make_bars_df,
    make_daily_series,
    make_daily_bar,
    make_df,
)
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.odd_data import generate_edge_case_tables, write_tables
from tests.stages import stage_sizes


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, large_dir, tmp_path_factory):
    return (
        large_dir
        if request.param == "sample"
        else write_tables(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=3)
        )
    )


def reference_profiles(folder):
    returns = (
        run_sql(load_sql("steps/returns"), folder)
        .to_pandas()
        .pivot(index="symbol", columns="day")["daily_return"]
    )
    returns = returns[(returns.count(axis=1) >= 10) & (returns.nunique(axis=1) > 1)]
    centred = returns.sub(returns.mean(axis=1), axis=0).fillna(0).to_numpy()
    return (
        list(returns.index),
        centred / np.linalg.norm(centred, axis=1, keepdims=True),
        returns.count(axis=1).tolist(),
    )


def check_peers_and_get_recall(result_df, symbols, vectors, k=5):
    """Validate peer ranks, uniqueness and similarities, and return recall against the exact k nearest neighbours."""
    index = {symbol: i for i, symbol in enumerate(symbols)}
    k = min(k, len(symbols) - 1)
    rows = sorted(collect_rows(result_df), key=lambda row: (row[0], -row[3], row[2]))
    assert [row[:2] for row in rows] == [
        (symbol, rank + 1) for symbol in sorted(symbols) for rank in range(k)
    ]
    assert len({(symbol, peer) for symbol, _, peer, _ in rows}) == len(rows)
    assert all(symbol != peer for symbol, _, peer, _ in rows)
    assert [row[3] for row in rows] == pytest.approx(
        [vectors[index[row[0]]] @ vectors[index[row[2]]] for row in rows]
    )
    # Skip each symbol's largest dot product, which is its self-similarity.
    threshold_chunks = [
        np.sort(chunk @ vectors.T)[:, -k - 1] - 1e-12
        for chunk in np.array_split(vectors, 20)
    ]
    thresholds = np.concatenate(threshold_chunks)
    return np.mean(
        [similarity >= thresholds[index[symbol]] for symbol, _, _, similarity in rows]
    )


def create_profiles(spark, vectors):
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    symbols = [f"S{i}" for i in range(len(vectors))]
    rows = [
        {"symbol": symbol, "profile": vector}
        for symbol, vector in zip(symbols, vectors.tolist(), strict=True)
    ]
    return (
        make_df(spark, "symbol string, returns bigint, profile array<double>", rows),
        symbols,
        vectors,
    )


def test_market_factor_matches_first_singular_vector(spark, folder):
    symbols, vectors, counts = reference_profiles(folder)
    loadings = vectors @ np.linalg.svd(vectors)[2][0]
    loadings *= np.sign(loadings.sum())
    explained_variance_ratio = float(np.mean(loadings**2))
    expected = [
        (*row, explained_variance_ratio)
        for row in zip(symbols, counts, loadings.tolist(), strict=True)
    ]
    assert_same_rows(collect_rows(models.market_factor(spark, folder)), expected)


@pytest.mark.parametrize("matrix_days", [0, 3_000])
def test_both_factor_solvers_match_svd_on_pure_noise(spark, matrix_days):
    profiles_df, symbols, vectors = create_profiles(
        spark, np.random.default_rng(3).normal(size=(150, 110))
    )
    loadings = vectors @ np.linalg.svd(vectors)[2][0]
    actual = dict(
        collect_rows(
            profiles.factor_loadings(profiles_df.coalesce(2), matrix_days),
            "symbol",
            "loading",
        )
    )
    assert [actual[symbol] for symbol in symbols] == pytest.approx(
        loadings * np.sign(loadings.sum()), abs=1e-8
    )


def test_approx_similar_symbols_has_high_recall(spark, folder):
    symbols, vectors, _ = reference_profiles(folder)
    assert (
        check_peers_and_get_recall(
            models.approx_similar_symbols(spark, folder), symbols, vectors
        )
        >= 0.9
    )


@pytest.mark.parametrize("market", ["sectors", "noise", "copies", "three"])
def test_peer_search_has_high_recall_across_distributions(spark, market):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3 if market == "three" else 900, 30))
    if market == "sectors":
        vectors += 2 * rng.normal(size=(12, 30))[rng.integers(12, size=900)]
    if market == "copies":
        vectors[:300] = vectors[0]
    profiles_df, symbols, vectors = create_profiles(spark, vectors)
    index_config = peers.PeerIndexConfig(tile=25 if market == "sectors" else 500)
    assert (
        check_peers_and_get_recall(
            peers.find_nearest_peers(profiles_df, index=index_config), symbols, vectors
        )
        >= 0.9
    )


def test_peer_search_prunes_most_pairs_on_noisy_single_factor_data(spark):
    rng = np.random.default_rng(4)
    returns = rng.uniform(0.3, 1.5, (10_000, 1)) * rng.normal(size=60) + rng.normal(
        size=(10_000, 60)
    )
    profiles_df, symbols, vectors = create_profiles(spark, returns)
    search = peers.search_peers(profiles_df, index=peers.PeerIndexConfig(recall=0.85))
    assert check_peers_and_get_recall(search.matches, symbols, vectors) >= 0.8
    assert search.products < 0.3 * len(symbols) ** 2


def test_index_training_does_not_run_one_task_per_cell(spark):
    profiles_df, symbols, vectors = create_profiles(
        spark, np.random.default_rng(5).normal(size=(600, 20))
    )
    with stage_sizes(spark) as task_counts:
        peers_df = peers.find_nearest_peers(
            profiles_df, index=peers.PeerIndexConfig(cell_symbols=2)
        )
    assert max(task_counts) < 300
    assert check_peers_and_get_recall(peers_df, symbols, vectors) >= 0.9


def test_single_profile_has_unit_loading_and_no_peers(spark):
    rows = make_daily_series("A", [1, 2] * 6) + make_daily_series(
        "DOUBLES", [2**n for n in range(12)]
    )
    rows += make_daily_series("NEW", [1, 2, 1])
    single_profile_df = profiles.build_return_profiles(
        compute_daily_returns(make_bars_df(spark, rows))
    )
    assert_same_rows(
        collect_rows(profiles.factor_loadings(single_profile_df)), [("A", 11, 1.0, 1.0)]
    )
    assert peers.find_nearest_peers(single_profile_df).isEmpty()


def test_tiers_are_converged_clusters_of_reference_features(spark, folder):
    result = (
        models.symbol_clusters(spark, folder)
        .toPandas()
        .set_index("symbol")
        .sort_index()
    )
    bars = run_sql(load_sql("steps/priced_days"), folder).to_pandas()
    groups = bars.assign(log_volume=np.log1p(bars.volume_sum)).groupby("symbol")
    expected = groups.agg(
        volatility=("daily_return", "std"), log_volume=("log_volume", "mean")
    )
    expected = expected[groups.daily_return.count() >= 10]
    assert list(result.index) == list(expected.index)
    assert result[expected.columns].to_numpy() == pytest.approx(expected.to_numpy())

    points = ((expected - expected.mean()) / expected.std(ddof=0)).to_numpy()
    assert set(result.cluster) == {0, 1, 2, 3}
    centroids = np.array(
        [points[result.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == result.cluster) >= 0.98
    assert (
        distances[range(len(points)), result.cluster].sum() <= 0.6 * (points**2).sum()
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


@pytest.mark.parametrize("levels", [[1.0], [1.0, 2.0, 3.0], [1.0, 1.001, 1.002, 1e3]])
def test_distinct_points_get_separate_tiers_when_enough_tiers_exist(spark, levels):
    rows = [
        {"symbol": f"S{n}", "volatility": level, "log_volume": 0.1}
        for n, level in enumerate(levels + [1.0] * 50)
    ]
    result_df = tiers.assign_tiers(
        make_df(spark, "symbol string, volatility double, log_volume double", rows)
    )
    assert sorted(set(collect_rows(result_df, "cluster", "volatility"))) == list(
        enumerate(levels)
    )


def test_symbols_with_extreme_closes_are_assigned_tiers(spark):
    closes_by_symbol = {
        "CALM": [1, 1.1] * 6,
        "HUGE": [1] * 11 + [1e200],
        "ENDLESS": [1] * 10 + [1e-200, 1e200],
    }
    daily_df = make_bars_df(
        spark,
        [
            row
            for symbol, closes in closes_by_symbol.items()
            for row in make_daily_series(symbol, closes)
        ],
    )
    result = sorted(
        collect_rows(
            tiers.assign_tiers(tiers.compute_symbol_features(daily_df)),
            "symbol",
            "volatility",
            "cluster",
        )
    )
    assert [row[:2] for row in result[1:]] == [
        ("ENDLESS", INF),
        ("HUGE", pytest.approx(1e200 / math.sqrt(11))),
    ]
    assert result[0][2] == 0 < result[1][2]


def held_out(folder, step, columns):
    last_day = "(SELECT CAST(max(window_start) AS DATE) FROM daily_bars)"
    rows = run_sql(
        f"FROM (SELECT symbol, day, {columns} FROM ({load_sql(step)})) WHERE day > {last_day} - 14",
        folder,
    )
    return [tuple(row.values()) for row in rows.drop_null().to_pylist()]


def test_forecasts_cover_exactly_the_holdout_rows(spark, folder):
    volumes_df = models.volume_forecast(spark, folder)
    moves_df = models.large_move_classifier(spark, folder)
    actuals_sql = "ln(1 + volume_sum) AS actual, lag(actual) OVER (PARTITION BY symbol ORDER BY day)"
    assert_same_rows(
        collect_rows(volumes_df.drop("predicted")),
        held_out(folder, "steps/current_days", actuals_sql),
    )
    assert_same_rows(
        collect_rows(moves_df.drop("probability")),
        held_out(folder, "steps/returns", "abs(daily_return) > 0.02"),
    )
    assert all(
        math.isfinite(value) for (value,) in collect_rows(volumes_df, "predicted")
    )
    assert all(0 <= value <= 1 for (value,) in collect_rows(moves_df, "probability"))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_volume_forecast_beats_previous_day_baseline(spark, data_root, scale):
    result = models.volume_forecast(spark, f"{data_root}/{scale}").toPandas()
    assert (result.predicted - result.actual).abs().mean() <= 0.9 * (
        result.baseline - result.actual
    ).abs().mean()


def test_large_move_classifier_beats_best_constant_baseline(spark, large_dir):
    result = models.large_move_classifier(spark, large_dir).toPandas()
    assert (
        (result.probability - result.large_move) ** 2
    ).mean() <= 0.92 * result.large_move.var(ddof=0)


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_volumes, forecasts.forecast_large_moves]
)
def test_forecasts_have_no_lookahead_and_are_independent_of_partitioning(
    spark, data_dir, forecast
):
    stored_df = read_table(spark, data_dir, "daily_bars")
    original_forecast_df = forecast(stored_df)
    cutoff_day = sorted(set(collect_rows(original_forecast_df, "day")))[3][0]
    is_perturbed = (
        F.unix_seconds("window_start")
        >= F.unix_date(F.lit(cutoff_day)).cast("bigint") * 86_400
    )
    factor = F.when(is_perturbed, 9).otherwise(1)
    perturbed_df = stored_df.withColumns(
        {name: F.col(name) * factor for name in ("close", "volume_sum")}
    )
    perturbed_forecast_df = forecast(perturbed_df.repartition(5))
    columns = ("symbol", "day", original_forecast_df.columns[-1])
    rows_through_cutoff = [
        sorted(collect_rows(df.where(F.col("day") <= cutoff_day), *columns))
        for df in (original_forecast_df, perturbed_forecast_df)
    ]
    assert rows_through_cutoff[0] == rows_through_cutoff[1]


@pytest.mark.parametrize("days", [2, 120])
def test_forecasts_handle_empty_or_constant_training_data(spark, days):
    stored_df = make_bars_df(spark, make_daily_series("FLAT", [5] * days))
    assert set(collect_rows(forecasts.forecast_volumes(stored_df), "predicted")) == {
        (math.log(2),)
    }
    assert all(
        0 < value <= 0.5
        for (value,) in collect_rows(
            forecasts.forecast_large_moves(stored_df), "probability"
        )
    )


def test_forecasts_are_fitted_even_on_ten_rows(spark):
    volumes_df = make_bars_df(
        spark,
        [make_daily_bar("A", day, volume_sum=(100, 300)[day % 2]) for day in range(13)],
    )
    forecast = collect_rows(
        forecasts.forecast_volumes(volumes_df, test_days=2), "actual", "predicted"
    )
    assert len(forecast) == 2 and all(
        abs(actual - predicted) < 0.35 for actual, predicted in forecast
    )
    closes_df = make_bars_df(
        spark,
        make_daily_series("CALM", [1, 1.001] * 3 + [1])
        + make_daily_series("WILD", [1, 1.2] * 3 + [1]),
    )
    probabilities = dict(
        collect_rows(
            forecasts.forecast_large_moves(closes_df, test_days=1),
            "symbol",
            "probability",
        )
    )
    assert probabilities["CALM"] < 0.2 and probabilities["WILD"] > 0.8


def reference_garch(returns, alpha, beta):
    """Compute the GARCH(1,1) log likelihood and next-day volatility by iterating over daily returns."""
    variance, log_likelihood = returns.var(), 0.0
    omega = variance * (1 - alpha - beta)
    for residual in returns - returns.mean():
        log_likelihood -= (
            math.log(2 * math.pi * variance) + residual**2 / variance
        ) / 2
        variance = omega + alpha * residual**2 + beta * variance
    return log_likelihood, math.sqrt(variance)


def test_volatility_fit_recovers_known_parameters_and_beats_grid_search(spark):
    rng = np.random.default_rng(1)
    variance, garch_returns = 1e-4, []
    for noise in rng.normal(size=6_000):
        garch_returns.append(noise * math.sqrt(variance))
        variance = 5e-6 + 0.15 * garch_returns[-1] ** 2 + 0.8 * variance
    series = {"LONG": np.array(garch_returns), "SHORT": np.array(garch_returns[:90])}
    series |= {
        "FLAT": np.zeros(50),
        "NEW": np.arange(5) / 99,
        "ONE": [0.1],
        "HUGE": [1e200, -1.0],
    }
    rows = [
        {
            "symbol": symbol,
            "day": utc_time("00:00:00", day).date(),
            "daily_return": daily_return,
        }
        for symbol, returns in series.items()
        for day, daily_return in reversed(list(enumerate(returns)))
    ]
    result_df = volatility.fit_volatility(
        make_df(spark, "symbol string, day date, daily_return double", rows)
    )
    fits = {row.symbol: row for row in result_df.collect()}
    degenerate_fits = [fits.pop(symbol) for symbol in ("FLAT", "ONE", "HUGE")]
    assert [
        (fit.status, fit.alpha, fit.log_likelihood, fit.next_volatility)
        for fit in degenerate_fits
    ] == [
        ("flat", 0, None, 0),
        ("flat", 0, None, 0),
        ("overflow", 0, None, INF),
    ]
    assert {symbol: fit.status for symbol, fit in fits.items()} == dict.fromkeys(
        ("LONG", "SHORT", "NEW"), "fitted"
    )
    assert (fits["LONG"].alpha, fits["LONG"].beta) == pytest.approx(
        (0.15, 0.8), abs=0.03
    )
    grid = [
        (alpha / 20, beta / 20) for alpha in range(10) for beta in range(20 - alpha)
    ]
    for symbol, fit in fits.items():
        expected = reference_garch(series[symbol], fit.alpha, fit.beta)
        assert (fit.log_likelihood, fit.next_volatility) == pytest.approx(expected)
        assert (
            fit.log_likelihood
            >= max(reference_garch(series[symbol], *point)[0] for point in grid) - 1e-9
        )
        assert fit.value_at_risk == pytest.approx(
            2.3263 * fit.next_volatility - fit.mean_return, rel=1e-4
        )


def test_anomalies_are_scored_against_time_of_day_baselines(spark):
    rng = np.random.default_rng(2)

    def make_typical_bar(time, day, minute, **overrides):
        volume = int((100_000 if time == "09:00:00" else 100) * rng.uniform(0.8, 1.25))
        measures = {
            "high": 100 + rng.uniform(0.1, 0.2),
            "volume_sum": volume,
            **overrides,
        }
        return make_bar(
            "A", utc_time(time, day) + timedelta(minutes=minute), 100, **measures
        )

    history = [
        make_typical_bar(*time_parts)
        for time_parts in product(("09:00:00", "13:00:00"), range(9), range(30))
    ]
    injected_bars = [
        make_typical_bar("13:00:00", 10, 0, volume_sum=100_000),
        make_typical_bar("13:00:00", 10, 1, high=130.0),
        make_typical_bar("13:00:00", 10, 2, count=40),
        make_typical_bar("13:00:00", 10, 3, high=INF),
    ]
    bars_df = make_bars_df(spark, history + injected_bars)
    scores_df = anomalies.score_bars(
        bars_df.union(make_bars_df(spark, [make_bar("NEW", "10:00:00")])),
        anomalies.fit_baselines(bars_df),
    )
    expected = zip(
        [row["window_start"] for row in injected_bars],
        ("volume", "range", "count", "prices"),
        strict=True,
    )
    assert sorted(
        collect_rows(scores_df.where("unusual"), "window_start", "reason")
    ) == list(expected)
    assert collect_rows(scores_df.where("score IS NULL"), "symbol", "reason") == [
        ("NEW", None)
    ]


def test_outlier_is_not_masked_in_small_sample(spark):
    bars_df = make_bars_df(
        spark,
        [
            make_bar("A", f"10:{n:02}:00", volume_sum=100 if n else 10**12)
            for n in range(16)
        ],
    )
    anomalies_df = anomalies.score_bars(
        bars_df, anomalies.fit_baselines(bars_df)
    ).where("unusual")
    assert collect_rows(anomalies_df, "window_start", "reason") == [
        (utc_time("10:00:00"), "volume")
    ]


def test_injected_volume_spikes_are_detected_with_few_false_positives(spark, large_dir):
    is_injected = (F.pmod(F.xxhash64("symbol", "window_start"), 20) == 0).alias(
        "planted"
    )
    volume = F.when(is_injected, F.try_multiply("volume_sum", F.lit(1_000))).otherwise(
        F.col("volume_sum")
    )
    bars_df = read_current_bars(spark, large_dir, "minute_bars").withColumn(
        "volume_sum", volume
    )
    scores_df = anomalies.score_bars(bars_df, anomalies.fit_baselines(bars_df))
    flag_rates = dict(
        collect_rows(
            scores_df.groupBy(is_injected).agg(F.avg(F.col("unusual").cast("int")))
        )
    )
    assert flag_rates[True] >= 0.9 and flag_rates[False] <= 0.02, flag_rates
