"""Edge case tests for the dashboard panels."""

import math
import random
from datetime import date

import pytest

from quotebars.operators import dashboard
from tests.builders import INF, utc_time, make_bar, make_bars_df, make_df
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def bars(spark):
    return make_bars_df(
        spark,
        [
            make_bar("OLD", utc_time("23:59:00", 1), 9, open=1.0, volume_sum=999),
            make_bar("UP", "10:01:00", 110, open=105.0, volume_sum=20),
            make_bar("UP", "10:00:00", 104, open=100.0, volume_sum=10),
            make_bar("O'DOWN", "10:00:00", 50, open=100.0, volume_sum=30),
            make_bar("ZERO", "00:00:00", 5, open=0.0),
        ],
    )


def test_series_is_ordered_by_time_and_matches_symbol_literally(bars):
    assert collect_rows(dashboard.series(bars, "UP", "close")) == [
        (utc_time("10:00:00"), 104.0),
        (utc_time("10:01:00"), 110.0),
    ]
    assert collect_rows(dashboard.series(bars, "O'DOWN", "volume_sum"), "value") == [
        (30,)
    ]
    assert dashboard.series(bars, "up", "close").isEmpty()
    assert dashboard.series(bars, "' OR ''='", "close").isEmpty()


def test_leaderboards_show_latest_day_with_symbol_tiebreak_and_nulls_last(bars):
    assert collect_rows(dashboard.top_volumes(bars), "symbol", "total_volume") == [
        ("O'DOWN", 30),
        ("UP", 30),
        ("ZERO", 1),
    ]
    assert collect_rows(dashboard.top_movers(bars), "symbol", "pct_change") == [
        ("UP", 10),
        ("O'DOWN", -50),
        ("ZERO", None),
    ]
    assert collect_rows(dashboard.list_symbols(bars)) == [
        ("O'DOWN",),
        ("OLD",),
        ("UP",),
        ("ZERO",),
    ]


def test_pct_change_uses_latest_bar_version_and_rounds_half_to_even(spark):
    rows = [
        make_bar("REVISED", "10:00:00", 1),
        make_bar("REVISED", "10:00:00", 3, open=2.0, ingest_ts=utc_time("11:00:00")),
        make_bar("HALF", "10:00:00", 33, open=32.0),
        make_bar("TINY", "10:00:00", 99.9999, open=100.0),
        make_bar("ENDLESS", "10:00:00", INF, open=1.0),
    ]
    pct_changes = dict(
        collect_rows(
            dashboard.top_movers(make_bars_df(spark, rows)), "symbol", "pct_change"
        )
    )
    assert pct_changes == {"REVISED": 50.0, "HALF": 3.12, "TINY": 0.0, "ENDLESS": None}
    assert math.copysign(1, pct_changes["TINY"]) == 1


def test_leaderboard_ranks_match_full_sort(spark):
    rng = random.Random(3)
    days = [date(2024, 1, 1), date(2024, 1, 2)]
    pct_changes = [1.5, 0.0, -2.0, None]
    totals = [
        {
            "day": day,
            "symbol": f"S{n}",
            "total_volume": rng.randrange(9),
            "pct_change": rng.choice(pct_changes),
        }
        for day, symbol_count in zip(days, (2, 80), strict=True)
        for n in range(symbol_count)
    ]
    expected = []
    for day in days:
        rows = [row for row in totals if row["day"] == day]
        by_volume = sorted(rows, key=lambda row: (-row["total_volume"], row["symbol"]))
        by_pct_change = sorted(
            rows, key=lambda row: (pct_changes.index(row["pct_change"]), row["symbol"])
        )
        ranked = [
            (*row.values(), by_volume.index(row) + 1, by_pct_change.index(row) + 1)
            for row in rows
        ]
        expected += [row for row in ranked if min(row[-2:]) <= 3]
    totals_df = make_df(
        spark, "day date, symbol string, total_volume bigint, pct_change double", totals
    )
    assert_same_rows(collect_rows(dashboard.build_leaderboards(totals_df, 3)), expected)
