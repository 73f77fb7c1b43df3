"""Tests for aggregating quotes into bars and applying the grace period in batch mode."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from quotebars.functions.numbers import add_volumes, sum_volumes
from quotebars.operators.audits import audit_volume_overflow
from quotebars.operators.bars import build_bars, daily_bars, minute_bars
from quotebars.operators.lateness import (
    build_closed_bars,
    is_late,
    find_late_quotes,
    assign_windows_with_closing_seq,
)
from quotebars.operators.resample import fill_gaps, resample_days
from quotebars.operators.snapshots import (
    drop_repeated_snapshots,
    compute_source_divergence,
)
from quotebars.plans.inputs import read_clean_ticks
from quotebars.settings import MINUTE, Grain
from tests.builders import (
    EPOCH,
    utc_time,
    make_bar,
    make_bars_df,
    make_daily_bar,
    make_df,
    to_epoch_millis,
    make_quotes_df,
    make_tick,
)
from tests.compare import assert_same_rows, collect_rows

# Quote 5 closes the 10:00 window exactly on the boundary, so 6 and 7 are late.
GRACE_TICKS = [
    make_tick(seq, send_time)
    for seq, send_time in enumerate(
        [
            "10:00:30",
            "10:00:10",
            "10:01:59.999999",
            "10:00:05",
            "10:02:00",
            "10:00:40",
            "10:00:50",
            "10:05:00",
        ],
        1,
    )
]


def test_open_and_close_use_arrival_order_not_timestamp(spark):
    ticks = [
        make_tick(9, "10:00:01", "a", source="last"),
        make_tick(2, "10:00:59", "A", source="first", high=20.0, volume=4),
    ]
    first_ms = to_epoch_millis(utc_time("10:00:59"))
    last_ms = to_epoch_millis(utc_time("10:00:01"))
    assert collect_rows(minute_bars(make_quotes_df(spark, ticks))) == [
        (
            "A",
            utc_time("10:00:00"),
            utc_time("10:01:00"),
            "1m",
            2.0,
            20.0,
            2.0,
            9.0,
            5,
            2,
            "first",
            first_ms,
            last_ms,
        )
    ]


def test_window_end_is_exclusive_for_pre_epoch_windows(spark):
    ticks = [make_tick(1, EPOCH - timedelta(microseconds=1)), make_tick(2, EPOCH)]
    assert sorted(
        collect_rows(daily_bars(make_quotes_df(spark, ticks)), "window_start", "open")
    ) == [
        (EPOCH - timedelta(days=1), 1.0),
        (EPOCH, 2.0),
    ]


def test_quote_clock_falls_back_to_send_time_for_pre_epoch_quotes(spark):
    ticks = [make_tick(1, time="08:30:10"), make_tick(2, date="1969-12-31")]
    bars_df = minute_bars(make_quotes_df(spark, ticks), clock="quote")
    assert sorted(collect_rows(bars_df, "window_start", "open")) == [
        (utc_time("08:30:00"), 1.0),
        (utc_time("10:00:00"), 2.0),
    ]


@pytest.mark.parametrize(
    ("copies", "total"), [(1, 2**63 - 2), (2, -4), (5, 2**63 - 10)]
)
def test_volume_overflow_wraps_around_and_is_reported(spark, copies, total):
    quotes_df = make_quotes_df(
        spark,
        [
            make_tick(seq, volume=2**63 - 2, source=f"feed{seq % 2}")
            for seq in range(copies)
        ],
    )
    assert collect_rows(build_bars(quotes_df), "volume_sum") == [(total,)] * 2
    audit_rows = collect_rows(
        audit_volume_overflow(quotes_df), "volume_sum", "exact_volume", "wrapped"
    )
    assert audit_rows == [(total, str(copies * (2**63 - 2)), copies > 1)] * 2


def test_volume_sum_is_null_only_when_all_inputs_are_null(spark):
    pairs = [(None, None), (None, 3), (2**63 - 1, 1), (-5, 2**44 + 3)]
    df = make_df(
        spark,
        "one bigint, other bigint",
        [{"one": left, "other": right} for left, right in pairs],
    )
    assert collect_rows(df.select(add_volumes("one", "other"))) == [
        (None,),
        (3,),
        (-(2**63),),
        (2**44 - 2,),
    ]
    assert collect_rows(
        df.filter("one IS NULL").agg(sum_volumes("one"), sum_volumes("other"))
    ) == [(None, 3)]


def test_bars_are_independent_of_partitioning_and_totals_reconcile_per_grain(
    spark, data_dir
):
    quotes_df = read_clean_ticks(spark, data_dir)
    bars_df = build_bars(quotes_df)
    assert_same_rows(
        collect_rows(build_bars(quotes_df.repartition(13))), collect_rows(bars_df)
    )
    totals_df = bars_df.groupBy("window_label").agg(
        F.sum("count").alias("quotes"), F.sum("volume_sum").alias("volume")
    )
    assert (
        collect_rows(totals_df, "quotes", "volume")
        == collect_rows(quotes_df.agg(F.count("*"), F.sum("volume"))) * 2
    )


def test_window_closes_exactly_at_end_plus_grace_period(spark):
    quotes_df = make_quotes_df(spark, GRACE_TICKS)
    assert sorted(collect_rows(find_late_quotes(quotes_df), "seq", "window_label")) == [
        (6, "1m"),
        (7, "1m"),
    ]
    assert sorted(
        collect_rows(
            build_closed_bars(quotes_df), "window_start", "open", "close", "count"
        )
    ) == [
        (utc_time("10:00:00"), 1.0, 4.0, 3),
        (utc_time("10:01:00"), 3.0, 3.0, 1),
        (utc_time("10:02:00"), 5.0, 5.0, 1),
    ]


def test_stream_time_is_per_partition_and_ignores_rejected_quotes(spark):
    ticks = [
        make_tick(1, "11:00:00", topic_partition=1),
        make_tick(2, "12:00:00", volume=-1),
    ]
    ticks += [make_tick(3), make_tick(4, topic_partition=1)]
    late_df = find_late_quotes(
        make_quotes_df(spark, ticks), [MINUTE], ["topic_partition"]
    )
    assert collect_rows(late_df, "seq", "stream_time") == [(4, utc_time("11:00:00"))]


@pytest.mark.parametrize("scope", [[], ["topic_partition"]])
def test_closing_seq_and_stream_time_identify_same_late_quotes(spark, data_dir, scope):
    quotes_df = read_clean_ticks(spark, data_dir)
    grains = [Grain("45s", 45, 7), Grain("1h", 3_600)]
    by_stream_time = collect_rows(
        find_late_quotes(quotes_df, grains, scope), "seq", "window_label"
    )
    by_closing_seq = collect_rows(
        assign_windows_with_closing_seq(quotes_df, grains, scope).filter(is_late()),
        "seq",
        "window_label",
    )
    assert by_stream_time and sorted(by_stream_time) == sorted(by_closing_seq)


def test_deduplicates_only_consecutive_snapshots_per_source(spark):
    closes = [1.0, 1.0, 2.0, 1.0, 1.0]
    ticks = [
        {**make_tick(1), "seq": seq, "close": close} for seq, close in enumerate(closes)
    ]
    quotes_df = make_quotes_df(
        spark, [*ticks, {**make_tick(1), "seq": 9, "source": "other"}]
    )
    assert sorted(collect_rows(drop_repeated_snapshots(quotes_df), "seq")) == [
        (0,),
        (2,),
        (3,),
        (9,),
    ]


def test_source_divergence_uses_latest_reference_quote_within_one_minute(spark):
    ticks = [
        make_tick(1, "09:59:59", close=1.0),
        make_tick(2, "10:00:00", close=110.0),
        make_tick(3, "10:00:00", close=50.0, source="anchor"),
        make_tick(4, "10:00:00", close=100.0, source="anchor"),
        make_tick(5, "10:01:00", close=130.0),
        make_tick(6, "10:01:00.000001", close=1.0),
    ]
    assert_same_rows(
        collect_rows(compute_source_divergence(make_quotes_df(spark, ticks), "anchor")),
        [("A", "feed", 4, 2, 0.2, 0.3)],
    )


def test_gaps_are_forward_filled_within_same_day_only(spark):
    bars_df = make_bars_df(
        spark,
        [
            make_bar("A", "23:55:00", 5, open=4.0),
            make_bar("A", "23:58:00", 6),
            make_bar("A", utc_time("00:02:00", 3), 7),
        ],
    )
    filled_df = fill_gaps(bars_df).orderBy("window_start")
    assert collect_rows(filled_df, "open", "count", "stale_minutes") == [
        (4.0, 1, 0),
        (5.0, 0, 1),
        (5.0, 0, 2),
        (6.0, 1, 0),
        (7.0, 1, 0),
    ]


def test_weekly_bar_can_span_two_months(spark):
    resampled_df = resample_days(
        make_bars_df(spark, [make_daily_bar("A", 31, 1), make_daily_bar("A", 32, 2)])
    )
    assert sorted(
        collect_rows(
            resampled_df,
            "window_label",
            "window_start",
            "window_end",
            "open",
            "close",
            "days",
        )
    ) == [
        ("1mo", utc_time("00:00:00", 1), utc_time("00:00:00", 32), 1.0, 1.0, 1),
        ("1mo", utc_time("00:00:00", 32), utc_time("00:00:00", 61), 2.0, 2.0, 1),
        ("1w", utc_time("00:00:00", 29), utc_time("00:00:00", 36), 1.0, 2.0, 2),
    ]


def test_invalid_settings_raise_value_error(spark):
    with pytest.raises(ValueError, match="positive length"):
        Grain("none", 0)
    with pytest.raises(ValueError, match="clock"):
        minute_bars(make_quotes_df(spark, []), clock="wall")
