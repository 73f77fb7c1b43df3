"""Synthetic input tables containing edge cases and corrupt records.

The data is skewed: one symbol and one partition hold a third of the rows. It includes negative and very large IDs,
tied timestamps, timestamps exactly on window boundaries, pre-1970 bars and send times, and duplicate rows.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from quotebars.schemas import TABLE_SCHEMAS
from tests.builders import (
    EPOCH,
    INF,
    make_arrow_table,
    utc_time,
    make_bar,
    make_daily_bar,
    message,
    make_response,
    make_tick,
    make_topic_record,
    make_watchlist,
)

SYMBOLS = [
    "ZORVA.XA",
    "O'B.X",
    "^IDX",
    "É.X",
    "\U0001f4c8.X",
    "\uff21.X",
    "A ",
    *(f"S{n}" for n in range(9)),
]
HEADER = "Symbol,Date,Time,Open,High,Low,Close,Volume"


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    messages = [_corrupt_record(rng, message(quote)) for quote in _generate_ticks(rng)]
    minute_bars = _add_revisions_and_duplicates(rng, _generate_minute_bars(rng))
    tables = {
        "quote_ticks": _generate_ticks(rng),
        "quote_messages": messages
        + [{**record, "seq": record["seq"] + 1} for record in messages[::9]],
        "minute_bars": minute_bars,
        "monitored_bars": minute_bars,
        "daily_bars": _add_revisions_and_duplicates(rng, _generate_daily_bars(rng)),
        "topic_records": _generate_topic_records(rng, minute_bars),
        "feed_responses": _generate_responses(rng),
        "watchlists": [
            make_watchlist(
                1,
                " zorva.xa,\t,S1,zorva.xa ,é.x",
                msg_key="desk",
                url_template="https://x.invalid/%s/%s",
            ),
            make_watchlist(
                2,
                ",".join(SYMBOLS) + ",FLAT,UNKNOWN",
                url_template="https://x.invalid/all",
            ),
            make_watchlist(3, " , ", msg_key=""),
            make_watchlist(4, "S1,S2", poll_interval_ms=-5),
        ],
        "dead_letters": [
            {
                "raw": rng.choice(
                    [None, "", row["raw"], f"INFO {row['raw']}", f"[{row['raw']}]"]
                ),
                "error": rng.choice(
                    [
                        "parse_error: at 1:2\nmore",
                        "parse_error",
                        "missing_symbol",
                        ":",
                        "",
                    ]
                ),
                "ingest_ts": row["record_ts"],
            }
            for row in messages[:120]
        ]
        * 2,
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_symbol(rng: random.Random) -> str:
    return SYMBOLS[0] if rng.random() < 0.33 else rng.choice(SYMBOLS)


def _random_price(rng: random.Random, base_price: float) -> float:
    return (
        round(base_price, 2)
        if rng.random() < 0.93
        else rng.choice([0.0, -0.0, -3.0, INF, -INF, 1e9, 1e-9])
    )


def _generate_send_times(rng: random.Random, count: int) -> list[datetime]:
    current_ts, send_times = utc_time("23:10:00"), []
    for _ in range(count):
        current_ts += timedelta(
            seconds=rng.choices([0, 5, 15, 120, 180], [10, 10, 5, 0.4, 0.2])[0]
        )
        lag = timedelta(
            seconds=rng.choices([0, 60, 120, 900, 7200], [40, 2, 2, 1, 1])[0]
        )
        send_times.append(
            current_ts - lag + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
        )
    return [EPOCH - timedelta(hours=1), EPOCH, *send_times]


def _generate_ticks(rng: random.Random) -> list[dict]:
    edge_case_overrides = [
        {"symbol": None},
        {"symbol": "\u2003"},
        {"symbol": "\u00a0"},
        {"date": "\t"},
        {"date": "2023-02-29", "fetched_at": "2024-01-03T02:00:00.9999+02:00"},
        {"time": "24:00:00"},
        {"time": "10:00 "},
        {"date": "1969-12-31", "time": "23:59:59.9995"},
        {"date": "1970-01-01", "time": "00:00", "fetched_at": "2024-01-03T00:00:00Z"},
        {"high": float("nan")},
        {"volume": -1},
        dict.fromkeys(("open", "high", "low", "close", "volume")),
    ]
    seq, ticks = -(2**62), []
    for record_ts in _generate_send_times(rng, 900):
        seq += rng.choices([2, 10**6, 2**56], [90, 9, 1])[0]
        quote = make_tick(
            seq,
            record_ts,
            rng.choice([str, str.lower])(_random_symbol(rng)),
            volume=rng.randrange(500),
        )
        quote |= {
            name: _random_price(rng, rng.gauss(100, 2))
            for name in ("open", "high", "low", "close")
        }
        quote["source"] = rng.choice(
            ["feed-amber", "feed-amber", "Feed-Amber", "other", " ", None]
        )
        quote["topic_partition"] = rng.choice([0, 0, 1, 7, -1])
        if ticks and rng.random() < 0.15:
            quote = {**ticks[-1], "seq": seq, "record_ts": record_ts}
        elif rng.random() < 0.12:
            quote |= rng.choice(edge_case_overrides)
        ticks.append(quote)
    return ticks


def _corrupt_record(rng: random.Random, record: dict) -> dict:
    raw = record["raw"]
    variants = [
        None,
        " ",
        "null",
        raw[:-9],
        f"[{raw}]",
        f"\ufeff{raw}",
        f"{raw} }}",
        raw.replace('"', "'"),
    ]
    variants += [
        f'{raw[:-1]},"volume":{volume}}}'
        for volume in ("7.9", '"7.9"', '"12"', "1e30", '""', "true")
    ]
    return {
        **record,
        "msg_key": rng.choice([None, "", "k"]),
        "raw": rng.choice(variants) if rng.random() < 0.15 else raw,
    }


def _generate_edge_case_measures(rng: random.Random, base_price: float) -> dict:
    prices = {
        name: _random_price(rng, base_price * rng.uniform(0.99, 1.01))
        for name in ("open", "high", "low")
    }
    return {
        **prices,
        "volume_sum": rng.choice([0, 0, 5, 5, 10**12]),
        "count": rng.randint(1, 3),
    }


def _generate_minute_bars(rng: random.Random) -> list[dict]:
    midnights = [EPOCH, utc_time("00:00:00", 2), utc_time("00:00:00", 3)]
    keys = {
        (
            _random_symbol(rng),
            rng.choice(midnights) + timedelta(minutes=rng.randint(-70, 70)),
        )
        for _ in range(900)
    }
    return [
        make_bar(
            symbol,
            start,
            _random_price(rng, rng.randint(98, 102)),
            **_generate_edge_case_measures(rng, 100),
        )
        for symbol, start in sorted(keys)
    ]


def _generate_daily_bars(rng: random.Random) -> list[dict]:
    days = [-19_725, -19_723, -19_722, *range(-40, 4)]
    market_returns = {day: rng.gauss(0, 0.02) for day in days}
    bars = [make_daily_bar("FLAT", day, 5.0) for day in days]
    for index, symbol in enumerate(SYMBOLS):
        price = 100.0
        for day in days[rng.choice([0, 0, 10, 40]) :]:
            price *= 1 + market_returns[day] * (index % 3 - 1) + rng.gauss(0, 0.012)
            close = rng.choices([round(price, 2), 0.0, INF, None], [90, 2, 2, 6])[0]
            if close is not None:
                bars.append(
                    make_daily_bar(
                        symbol, day, close, **_generate_edge_case_measures(rng, price)
                    )
                )
    return bars


def _add_revisions_and_duplicates(rng: random.Random, bars: list[dict]) -> list[dict]:
    delay = timedelta(microseconds=1)
    revisions = [
        {**row, "open": 99.0, "volume_sum": 3, "ingest_ts": row["ingest_ts"] + delay}
        for row in bars[::7]
    ]
    return bars + revisions + rng.sample(bars, 40) + [bars[0]] * (len(bars) // 2)


def _generate_topic_records(rng: random.Random, bars: list[dict]) -> list[dict]:
    offsets, records = {}, []
    for row in rng.sample(bars, 400):
        topic_partition = (
            rng.choice(["eod-agg-1m"] * 4 + ["eod-agg-daily", "eod-dlt", "EOD-DLT"]),
            rng.randrange(3),
        )
        offsets[topic_partition] = (
            offsets.get(topic_partition, -70)
            + rng.choices([1, 2, 64, 10**15], [80, 12, 6, 2])[0]
        )
        fields = {
            name: f"{value}inity".title() if value in (INF, -INF) else value
            for name, value in row.items()
        }
        fields |= {"raw": '{"a":1}', "error": "parse_error"}
        bad_fields = [
            {"symbol": None},
            {"symbol": 7},
            {"window_start": "2024-13-01T00:00:00Z"},
            {"error": None},
        ]
        bad_fields += [
            {"open": "1.5"},
            {"close": None},
            {"volume_sum": 1.5},
            {"ingest_ts": "soon"},
            {"source": [1]},
        ]
        value = rng.choices(
            [
                fields,
                fields | rng.choice(bad_fields),
                rng.choice([None, b"\xff{}", b"[]"]),
            ],
            [7, 2, 1],
        )
        records.append(
            make_topic_record(offsets[topic_partition], value[0], *topic_partition)
        )
    return records + records[::5]


def _generate_responses(rng: random.Random) -> list[dict]:
    rows = []
    for index, fetched_at in enumerate(_generate_send_times(rng, 700)):
        fields = [
            "X",
            "2024-01-02",
            "10:00:05",
            "10",
            "1.2e1",
            ".5",
            "11.",
            str(rng.randrange(-2, 90)),
        ]
        if rng.random() < 0.3:
            fields[rng.randrange(8)] = rng.choice(
                ["", "N/A", " 1", '"3"', 'a"b', '"a,\r\nb"', "1e999", "1,2"]
            )
        body = rng.choice(["\n", "\r\n", "\n\n"]).join(
            [HEADER, ",".join(fields), rng.choice(["", 'later"row'])]
        )
        status = rng.choices([200, 299, 300, 199, None], [6, 1, 1, 1, 1])[0]
        metadata = {
            "watchlist_id": rng.choice([1, 1, 99]),
            "symbol": _random_symbol(rng).lower(),
            "fetched_at": fetched_at,
        }
        rows.append(
            make_response(
                index * 3 - 1000,
                rng.choices([body, HEADER, None], [18, 1, 1])[0],
                status,
                **metadata,
            )
        )
    return rows
