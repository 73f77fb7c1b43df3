"""Test data builders. All symbols, prices and payloads are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotebars.operators.quotes import clean_quotes
from quotebars.schemas import QUOTE_SCHEMA, STORED_BAR_SCHEMA, TICK_SCHEMA

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
NOW = datetime(2024, 2, 1, tzinfo=UTC)
INF = float("inf")


def utc_time(time: str, day: int = 2) -> datetime:
    """Return the UTC datetime for `time` on `day`, where day 1 is 2024-01-01."""
    return datetime.fromisoformat(f"2024-01-01T{time}+00:00") + timedelta(days=day - 1)


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from `rows`, with missing fields set to null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_tick(
    seq: int, sent_at: datetime | str = "10:00:00", symbol: str | None = "A", **fields
) -> dict:
    """Build a valid quote with all prices set to `seq`, unless overridden by `fields`."""
    sent_at = utc_time(sent_at) if isinstance(sent_at, str) else sent_at
    return {
        "seq": seq,
        "topic_partition": 0,
        "record_ts": sent_at,
        "symbol": symbol,
        "date": sent_at.date().isoformat(),
        "time": sent_at.strftime("%H:%M:%S"),
        **dict.fromkeys(("open", "high", "low", "close"), float(seq)),
        "volume": 1,
        "source": "feed",
        **fields,
    }


def message(quote: Mapping, **fields) -> dict:
    """Serialize a quote from `make_tick` into a message with a JSON payload."""
    payload = {
        name: quote[name] for name in QUOTE_SCHEMA.names if quote.get(name) is not None
    }
    json_safe_payload = {
        name: (
            json.dumps(value)
            if isinstance(value, float) and value - value != 0
            else value
        )
        for name, value in payload.items()
    }
    envelope = {name: quote[name] for name in ("seq", "topic_partition", "record_ts")}
    return {
        **envelope,
        "msg_key": "key",
        "raw": json.dumps(json_safe_payload),
        **fields,
    }


def make_quotes_df(spark: SparkSession, ticks: Iterable[Mapping]) -> DataFrame:
    return clean_quotes(make_df(spark, TICK_SCHEMA, ticks), NOW)


def make_bar(
    symbol: str, start: datetime | str, close: float = 1.0, label: str = "1m", **fields
) -> dict:
    """Build a stored bar with all prices set to `close`, unless overridden by `fields`."""
    start = utc_time(start) if isinstance(start, str) else start
    end = start + (timedelta(minutes=1) if label == "1m" else timedelta(days=1))
    return {
        "symbol": symbol,
        "window_start": start,
        "window_end": end,
        "window_label": label,
        **dict.fromkeys(("open", "high", "low", "close"), float(close)),
        "volume_sum": 1,
        "count": 1,
        "source": "feed",
        "first_event_time_ms": to_epoch_millis(start),
        "last_event_time_ms": to_epoch_millis(start),
        "ingest_ts": end,
        **fields,
    }


def make_daily_bar(symbol: str, day: int, close: float = 1.0, **fields) -> dict:
    return make_bar(symbol, utc_time("00:00:00", day), close, "1d", **fields)


def make_daily_series(
    symbol: str, closes: Iterable[float], first_day: int = 1
) -> list[dict]:
    return [
        make_daily_bar(symbol, day, close)
        for day, close in enumerate(closes, first_day)
    ]


def make_bars_df(spark: SparkSession, bars: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, STORED_BAR_SCHEMA, bars)


def make_topic_record(
    offset: int,
    value: Mapping | bytes | None,
    topic: str = "eod-agg-1m",
    partition: int = 0,
) -> dict:
    """Build a topic record. A mapping `value` is serialized as JSON; bytes and None are used as is."""
    if isinstance(value, Mapping):
        value = json.dumps(
            value, default=lambda ts: ts.isoformat().replace("+00:00", "Z")
        ).encode()
    return {
        "topic": topic,
        "topic_partition": partition,
        "topic_offset": offset,
        "record_ts": utc_time("12:00:00") + timedelta(seconds=offset % 1000),
        "msg_key": b"key",
        "msg_value": value,
    }


def make_response(
    response_id: int, body: str | None, status: int | None = 200, **fields
) -> dict:
    defaults = {
        "response_id": response_id,
        "watchlist_id": 1,
        "symbol": "a.us",
        "fetched_at": utc_time("10:00:07.9"),
    }
    return {**defaults, "status": status, "body": body, **fields}


def make_watchlist(watchlist_id: int, symbols: str, **fields) -> dict:
    defaults = {
        "url_template": "https://feed.invalid/?s=%s",
        "poll_interval_ms": 1000,
        "msg_key": None,
    }
    return {"watchlist_id": watchlist_id, "symbols": symbols, **defaults, **fields}
