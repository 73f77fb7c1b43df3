"""Tests for quote validation, normalisation and event time."""

from datetime import datetime

import pytest

from quotebars.functions.times import instant
from quotebars.operators.quotes import check_messages, split_valid, validate_quotes
from quotebars.schemas import MESSAGE_SCHEMA, TICK_SCHEMA
from tests.builders import (
    INF,
    NOW,
    utc_time,
    make_df,
    message,
    to_epoch_millis,
    make_quotes_df,
    make_tick,
)
from tests.compare import collect_rows

NAN = float("nan")
FETCHED_AT = "2024-01-03T00:00:00Z"


def test_validation_reports_first_failed_rule(spark):
    cases = [
        ({"symbol": None}, "missing_symbol"),
        ({"symbol": "\t\u2003", "date": None, "volume": -1}, "missing_symbol"),
        ({"date": " ", "open": NAN}, "missing_datetime"),
        ({"time": None}, "missing_datetime"),
        ({"low": NAN, "volume": -1}, "invalid_ohlc"),
        ({"volume": -1}, "invalid_volume"),
        ({"symbol": "\u00a0"}, None),
        ({"date": "N/A", "time": "N/A"}, None),
        ({"open": None, "volume": None}, None),
        ({"open": -INF, "high": -2.0, "low": 9.0}, None),
    ]
    validated_df = validate_quotes(
        make_df(
            spark,
            TICK_SCHEMA,
            [make_tick(seq, **fields) for seq, (fields, _) in enumerate(cases)],
        )
    )
    assert collect_rows(validated_df, "error") == [(error,) for _, error in cases]
    assert [df.count() for df in split_valid(validated_df)] == [4, 6]


def test_normalisation_fills_defaults_and_does_not_trim(spark):
    ticks = [
        make_tick(1, symbol=" straße.é ", source=" ", open=None, volume=None),
        make_tick(2, source="Feed "),
    ]
    assert collect_rows(
        make_quotes_df(spark, ticks), "symbol", "source", "open", "volume"
    ) == [
        (" STRASSE.É ", "stooq", 0.0, 0),
        ("A", "Feed ", 2.0, 1),
    ]


@pytest.mark.parametrize(
    ("date", "time", "fetched_at", "expected", "origin"),
    [
        (
            "2024-01-02",
            "10:00:05",
            FETCHED_AT,
            to_epoch_millis(utc_time("10:00:05")),
            "quote",
        ),
        ("2024-01-02", "10:00", None, to_epoch_millis(utc_time("10:00:00")), "quote"),
        (
            "2024-01-02",
            "10:00:05.123999999",
            None,
            to_epoch_millis(utc_time("10:00:05.123")),
            "quote",
        ),
        ("1969-12-31", "23:59:59.9999", None, -1, "quote"),
        ("2024-09-29", "03:00:00", None, 1727578800000, "quote"),
        (
            "2024-02-30",
            "10:00:05",
            FETCHED_AT,
            to_epoch_millis(utc_time("00:00:00", 3)),
            "fetched_at",
        ),
        (
            "2024-1-2",
            "3:4:5",
            "2024-01-03T02:00:00+02:00",
            to_epoch_millis(utc_time("00:00:00", 3)),
            "fetched_at",
        ),
        (
            "2024-01-02",
            "10:00:05\n",
            "2024-01-03T00:00:00.5Z",
            to_epoch_millis(utc_time("00:00:00.5", 3)),
            "fetched_at",
        ),
        ("2024-01-02", "10:00:05.1234567891", None, to_epoch_millis(NOW), "now"),
        ("2024-01-02", "24:00:00", None, to_epoch_millis(NOW), "now"),
        ("2024-01-02", "23:59:60", None, to_epoch_millis(NOW), "now"),
        ("N/A", "N/A", "2024-01-03T00:00:00", to_epoch_millis(NOW), "now"),
        ("N/A", "N/A", "2024-01-03T00:00Z", to_epoch_millis(NOW), "now"),
        ("N/A", "N/A", "2024-01-03T00:00:00+99:00", to_epoch_millis(NOW), "now"),
        ("1970-01-01", "00:00:00", FETCHED_AT, to_epoch_millis(NOW), "now"),
    ],
)
def test_event_time_falls_back_in_order(
    spark, date, time, fetched_at, expected, origin
):
    quotes_df = make_quotes_df(
        spark, [make_tick(1, date=date, time=time, fetched_at=fetched_at)]
    )
    assert collect_rows(quotes_df, "event_time_ms", "time_origin") == [
        (expected, origin)
    ]


def test_only_rejected_messages_keep_key_and_payload(spark):
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        [message(make_tick(1, symbol="a")), message(make_tick(2), raw="hello")],
    )
    assert collect_rows(
        check_messages(messages_df, NOW), "symbol", "error", "msg_key", "raw"
    ) == [
        ("A", None, None, None),
        (None, "parse_error", "key", "hello"),
    ]


def test_instant_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        instant(datetime(2024, 1, 1))


def test_symbol_uppercasing_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        quotes_df = make_quotes_df(
            spark, [make_tick(1, symbol="ibé"), make_tick(2, symbol="iß")]
        )
        assert collect_rows(quotes_df, "symbol") == [("IBÉ",), ("ISS",)]
        assert dict(quotes_df.dtypes)["symbol"] == "string"
    finally:
        locale.setDefault(original_locale)
