"""Tests for indicators, market statistics, sigma clipping and sketches against pure Python reference results."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise

import pytest

from quotebars.operators import audits, comovement, indicators, market, sketches
from quotebars.operators.clipping import find_outlier_quotes
from quotebars.plans.inputs import read_clean_ticks
from quotebars.schemas import TOPIC_RECORD_SCHEMA
from tests.builders import (
    INF,
    utc_time,
    make_bar,
    make_bars_df,
    make_daily_series,
    make_df,
    to_epoch_millis,
    make_quotes_df,
    make_tick,
    make_topic_record,
)
from tests.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize("spans", [(12, 26), (2, 400)])
def test_emas_match_recurrence_across_blocks_gaps_and_extreme_prices(spark, spans):
    rng = random.Random(1)
    start, bars, expected, emas = utc_time("00:00:00"), [], [], None
    for step in range(6_000):
        start += timedelta(
            minutes=1 if step < 4_000 else rng.choice([1, 1, 700, 5_000])
        )
        close = 1e300 if step == 900 else rng.uniform(50, 150)
        emas = emas or [close] * len(spans)
        emas = [
            prev_ema + 2 / (span + 1) * (close - prev_ema)
            for prev_ema, span in zip(emas, spans, strict=True)
        ]
        bars.append(make_bar("A", start, close))
        expected.append(("A", start, close, *emas))
    result_df = indicators.compute_close_emas(
        make_bars_df(spark, [*bars, make_bar("B", start, 7)]), spans
    )
    assert_same_rows(collect_rows(result_df), [*expected, ("B", start, 7.0, 7.0, 7.0)])


def test_rsi_for_rising_falling_flat_and_short_series(spark):
    closes = {
        "UP": range(1, 17),
        "DOWN": range(16, 0, -1),
        "FLAT": [3] * 16,
        "SHORT": range(1, 15),
    }
    daily_df = make_bars_df(
        spark,
        [
            row
            for symbol, series in closes.items()
            for row in make_daily_series(symbol, series)
        ],
    )
    result_df = indicators.compute_rsi(daily_df)
    assert result_df.count() == daily_df.count()
    assert Counter(
        collect_rows(result_df.filter("avg_gain IS NOT NULL"), "symbol", "rsi")
    ) == {
        ("UP", 100.0): 2,
        ("DOWN", 0.0): 2,
        ("FLAT", None): 2,
    }


def test_max_drawdown_reports_earliest_on_tie(spark):
    rows = make_daily_series("A", [4, 8, 8, 4, 7, 8, 16, 8])
    rows += make_daily_series("RISES", [1, 1, 2]) + make_daily_series("SINKS", [4, 1])
    assert sorted(
        collect_rows(indicators.compute_max_drawdowns(make_bars_df(spark, rows)))
    ) == [
        ("A", 0.5, date(2024, 1, 2), date(2024, 1, 4), date(2024, 1, 6)),
        ("RISES", 0.0, None, None, None),
        ("SINKS", 0.75, date(2024, 1, 1), date(2024, 1, 2), None),
    ]


@pytest.mark.parametrize("accuracy", [5, 50, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(accuracy)
    sizes = {
        date(2024, 1, day): size
        for day, size in enumerate([1, 2, 3, 10, 101, 5_000, 20_001], 1)
    }
    returns_by_day = {
        day: [rng.choice([0.5, *[rng.gauss(0, 1)] * 2]) for _ in range(n)]
        for day, n in sizes.items()
    }
    rows = [
        {"day": day, "daily_return": value}
        for day, values in returns_by_day.items()
        for value in values
    ]
    returns_df = make_df(
        spark,
        "day date, daily_return double, close double, previous_close double",
        rows,
    ).repartition(5)
    medians = collect_rows(
        market.compute_market_breadth(returns_df, accuracy), "day", "median_return"
    )
    assert_same_rows(
        medians,
        [(day, statistics.median(values)) for day, values in returns_by_day.items()],
    )


def test_watchlist_pairs_are_unique_across_tiles_and_watchlists(spark):
    watchlists = {
        1: [f"S{n}" for n in range(11)],
        2: ["S1", "S2", "É"],
        3: ["S2", "É", "S1"],
        4: ["ALONE"],
    }
    rows = [
        {"watchlist_id": key, "symbol": symbol}
        for key, symbols in watchlists.items()
        for symbol in symbols
    ]
    pairs_df = comovement.build_watchlist_pairs(
        make_df(spark, "watchlist_id bigint, symbol string", rows), tile=3
    )
    expected = {
        pair for names in watchlists.values() for pair in combinations(sorted(names), 2)
    }
    assert sorted(collect_rows(pairs_df)) == sorted(expected)


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    chain = random.Random(6).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *[(1_050, node) for node in range(1_000, 1_100) if node != 1_050],
    ]
    edges += [(2_000, 2_001), (2_001, 2_002), (2_002, 2_000), (2_001, 2_000)]
    edges_df = make_df(spark, "a int, b int", [{"a": a, "b": b} for a, b in edges])
    nodes = {node for edge in edges for node in edge}
    assert sorted(collect_rows(comovement.connected_components(edges_df))) == [
        (node, node // 1_000 * 1_000) for node in sorted(nodes) if node % 1_000
    ]


def test_finds_offset_gaps_within_and_across_bitmap_words(spark):
    offsets = [-65, -64, -1, 0, 0, 2, 62, 63, 64, 127, 130, 2**62]
    records_df = make_df(
        spark,
        TOPIC_RECORD_SCHEMA,
        [make_topic_record(offset, None) for offset in offsets],
    )
    gaps = [
        current - previous - 1
        for previous, current in pairwise(offsets)
        if current > previous + 1
    ]
    (audit,) = collect_rows(audits.find_offset_gaps(records_df))
    assert audit == (
        "eod-agg-1m",
        0,
        -65,
        2**62,
        11,
        1,
        len(gaps),
        sum(gaps),
        max(gaps),
    )


def reference_clipping(closes):
    remaining, removed, round_number = dict(closes), {}, 0
    while len(set(remaining.values())) > 1:
        round_number += 1
        mean, stddev = statistics.mean(remaining.values()), statistics.stdev(
            remaining.values()
        )
        outliers = [
            seq for seq, close in remaining.items() if abs(close - mean) > 4 * stddev
        ]
        if not outliers:
            break
        removed |= dict.fromkeys(outliers, round_number)
        remaining = {
            seq: close for seq, close in remaining.items() if seq not in removed
        }
    return removed


@pytest.mark.parametrize("task_limit", [0, 20, 50_000])
def test_single_task_and_distributed_clipping_match_reference(spark, task_limit):
    rng = random.Random(8)
    groups = {
        "LADDER": [round(rng.gauss(100, 1), 1) for _ in range(200)]
        + [1e300, -1e30, 1e9, 0.0, 0.0],
        "FLAT": [0.1] * 40 + [0.2],
        "ALONE": [5.0],
        "ZERO": [0.0, -0.0] * 20,
    }
    closes = [(symbol, close) for symbol, values in groups.items() for close in values]
    ticks = [
        make_tick(seq, symbol=symbol, close=close)
        for seq, (symbol, close) in enumerate(closes)
    ]
    expected = {}
    for symbol in groups:
        expected |= reference_clipping(
            (row["seq"], row["close"]) for row in ticks if row["symbol"] == symbol
        )
    outliers_df = find_outlier_quotes(
        make_quotes_df(spark, [*ticks, make_tick(-1, symbol="FLAT", close=INF)]),
        task_limit=task_limit,
    )
    assert sorted(collect_rows(outliers_df, "seq", "removed_in_round")) == sorted(
        expected.items()
    )
    assert max(expected.values()) >= 4


@pytest.fixture(scope="module", params=["sample", "many symbols"])
def traffic(request, spark, data_dir):
    """Yield clean quotes as a DataFrame and as collected rows.

    The synthetic dataset exceeds the capacity of every sketch and spans several task bundles.
    """
    if request.param == "sample":
        quotes_df = read_clean_ticks(spark, data_dir)
    else:
        symbol_expr = "CASE WHEN id % 3 = 0 THEN 'HOT' WHEN id % 300 IN (1, 2, 4) THEN 'EDGE' WHEN id % 117 = 1 THEN 'LIGHT'"
        quotes_df = spark.range(0, 120_000, 1, 7).selectExpr(
            f"{symbol_expr} ELSE concat('S', id) END AS symbol",
            "timestamp_millis(id * 100) AS record_ts",
            "id * 100 - pmod(hash(id), 5000) * pmod(id, 7) + 900 AS event_time_ms",
            "'quote' AS time_origin",
            "'feed' AS source",
        )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sketches, "TASKS_PER_BUNDLE", 2)
        yield quotes_df, collect_rows(
            quotes_df, "symbol", "record_ts", "event_time_ms", "time_origin", "source"
        )


def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates_and_order(
    traffic,
):
    quotes_df, rows = traffic
    windows = defaultdict(list)
    for symbol, record_ts, event_time, *_ in rows:
        hour = record_ts.replace(minute=0, second=0, microsecond=0)
        for key in (("1h", hour), ("1d", hour.replace(hour=0))):
            windows[key].append((symbol, event_time))
    result_df = sketches.estimate_active_symbols(quotes_df)
    estimates = {row[:2]: row[2:] for row in collect_rows(result_df)}
    assert estimates.keys() == windows.keys()
    for key, events in windows.items():
        exact_counts = (len({symbol for symbol, _ in events}), len(set(events)))
        assert estimates[key] == (
            len(events),
            *[pytest.approx(count, rel=0.03) for count in exact_counts],
        )
    with_duplicates_df = sketches.estimate_active_symbols(
        quotes_df.union(quotes_df).repartition(3)
    )
    assert_same_rows(
        collect_rows(with_duplicates_df.drop("quotes")),
        collect_rows(result_df.drop("quotes")),
    )


def test_lag_quantiles_are_within_rank_error(traffic):
    quotes_df, rows = traffic
    groups = defaultdict(list)
    for _, record_ts, event_time, origin, source in rows:
        if origin == "quote":
            groups[source, record_ts.date()].append(
                to_epoch_millis(record_ts) - event_time
            )
    result = collect_rows(sketches.estimate_lag_quantiles(quotes_df))
    assert len(result) == len(groups)
    for source, day, count, min_lag, *quantiles, max_lag in result:
        lags = groups[source, day]
        assert (count, min_lag, max_lag) == (len(lags), min(lags), max(lags))
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in lags
            assert sum(lag < value for lag in lags) <= (probability + 0.001) * count + 1
            assert (
                sum(lag <= value for lag in lags) >= (probability - 0.001) * count - 1
            )


def test_frequent_symbols_include_all_heavy_hitters_and_exclude_rare_symbols(traffic):
    quotes_df, rows = traffic
    counts = Counter((ts.date(), symbol) for symbol, ts, *_ in rows)
    daily_totals = Counter(row[1].date() for row in rows)
    reported = {
        row[:2]: row[2:]
        for row in collect_rows(sketches.find_frequent_symbols(quotes_df))
    }
    assert reported.keys() >= {
        key for key, count in counts.items() if count * 100 >= daily_totals[key[0]]
    }
    for key, (estimate, day_quotes) in reported.items():
        assert day_quotes == daily_totals[key[0]] and counts[key] >= 0.009 * day_quotes
        assert abs(estimate - counts[key]) <= 0.001 * day_quotes
