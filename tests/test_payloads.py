"""Tests for JSON payload decoding and encoding. The malformed payloads are synthetic."""

import json
import random
import re
from collections import Counter
from contextlib import suppress
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotebars.operators.drift import profile_payload_fields
from quotebars.operators.payloads import decode_quotes, decode_records, encode
from quotebars.schemas import (
    DEAD_LETTER_SCHEMA,
    DOUBLE,
    MESSAGE_SCHEMA,
    QUOTE_SCHEMA,
    STORED_BAR_SCHEMA,
    STRING,
)
from tests.builders import EPOCH, INF, utc_time, make_bar, make_bars_df, make_df
from tests.compare import assert_same_rows, collect_rows

REJECTED_PAYLOADS = {
    None: "empty_payload",
    "": "empty_payload",
    " \t\u2003\n": "empty_payload",
    "\u00a0": "parse_error",
    "null": "null_quote",
    " null (1/5)": "null_quote",
    "nullable": "parse_error",
    "hello": "parse_error",
    "12": "parse_error",
    '"text"': "parse_error",
    '[{"symbol":"a"}]': "parse_error",
    '\ufeff{"symbol":"a"}': "parse_error",
    '{"symbol":"a"': "parse_error",
    '{"symbol":"a",}': "parse_error",
    "{'symbol':'a'}": "parse_error",
    '{"symbol":"line\nbreak"}': "parse_error",
    '{"symbol":{"x":1}}': "parse_error",
    '{"source":[]}': "parse_error",
    '{"open":NaN}': "parse_error",
    '{"other":NaN}': "parse_error",
    '{"open":01}': "parse_error",
    '{"open":true}': "parse_error",
    '{"open":[1]}': "parse_error",
    '{"open":"abc"}': "parse_error",
    '{"open":"1,5"}': "parse_error",
    '{"open":"1.5d"}': "parse_error",
    '{"open":"inf"}': "parse_error",
    '{"volume":"7.9"}': "parse_error",
    '{"volume":"NaN"}': "parse_error",
    '{"volume":9223372036854775808}': "parse_error",
    '{"volume":"-9223372036854775809"}': "parse_error",
    '{"volume":1e19}': "parse_error",
    '{"volume":9.223372036854775808e18}': "parse_error",
    '{"volume":1e99999999999999999999}': "parse_error",
    '{"open":"abc","open":1}': "parse_error",
    '{"symbol":{"x":1},"symbol":"a"}': "parse_error",
    '{"source":[],"source":null}': "parse_error",
    '{"d\\u0061te" : {},"date":"a"}': "parse_error",
}

DECODED_PAYLOADS = {
    "{}": {"symbol": None, "open": 0.0, "volume": 0},
    '{"open":null,"high":"","volume":""}': {"open": 0.0, "high": 0.0, "volume": 0},
    '{"open":"1.5","volume":"+12"}': {"open": 1.5, "volume": 12},
    '{"high":"Infinity","low":"-Infinity","close":1e999}': {
        "high": INF,
        "low": -INF,
        "close": INF,
    },
    '{"volume":7.9}': {"volume": 7},
    '{"volume":-0.9}': {"volume": 0},
    '{"volume":1.25e2}': {"volume": 125},
    '{"volume":9007199254740993e0}': {"volume": 9007199254740993},
    '{"volume":0.99999999999999999999e0}': {"volume": 0},
    '{"volume":-0.09223372036854775808E+20}': {"volume": -(2**63)},
    '{"volume":0e999,"volume":12345e-2}': {"volume": 123},
    '{"close":"1","close":null}': {"close": 0.0},
    '{"volume":9223372036854775807.5}': {"volume": 2**63 - 1},
    '{"symbol":1.50,"date":20240102,"time":true,"source":-0}': {
        "symbol": "1.50",
        "date": "20240102",
        "time": "true",
        "source": "-0",
    },
    '{"symbol":"{\\"x\\":1}","source":"[1]"}': {"symbol": '{"x":1}', "source": "[1]"},
    '{"symbol":"~\\u00e9\\\\","open":"2"}': {"symbol": "~é\\", "open": 2.0},
    '{"close":1,"close":2}': {"close": 2.0},
    '{"Symbol":"a","_flaw":"x","venue":{"symbol":"b","open":[]}}': {
        "symbol": None,
        "open": 0.0,
    },
    '\r\n {"symbol" : "a",\n"open" : "3"} trailing "text': {"symbol": "a", "open": 3.0},
    '{"symbol":"a"}{"symbol":"b"}': {"symbol": "a"},
}


def decode(spark, payloads):
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        [{"seq": seq, "raw": raw} for seq, raw in enumerate(payloads)],
    )
    return (
        decode_quotes(messages_df)
        .orderBy("seq")
        .select("error", *QUOTE_SCHEMA.names)
        .collect()
    )


@pytest.fixture(scope="module")
def decoded(spark):
    payloads = [*REJECTED_PAYLOADS, *DECODED_PAYLOADS]
    return dict(zip(payloads, decode(spark, payloads), strict=True))


@pytest.mark.parametrize("payload", REJECTED_PAYLOADS)
def test_rejected_payload_has_expected_error_and_null_fields(decoded, payload):
    assert tuple(decoded[payload]) == (
        REJECTED_PAYLOADS[payload],
        *[None] * len(QUOTE_SCHEMA),
    )


@pytest.mark.parametrize("payload", DECODED_PAYLOADS)
def test_edge_case_payload_is_decoded(decoded, payload):
    row = decoded[payload]
    assert row.error is None
    assert {name: row[name] for name in DECODED_PAYLOADS[payload]} == DECODED_PAYLOADS[
        payload
    ]


def test_large_and_deeply_nested_payloads_do_not_fail_the_job(spark):
    note = 'x\\"1:' * 300_000
    many_fields = ",".join(f'"k{n}":{n}' for n in range(50_000))
    payloads = [
        f'{{"note":"{note}","open":"2"}}',
        f'{{{many_fields},"open":"3"}}',
        f'{{"note":"{note}',
        '{"a":' * 9999,
    ]
    assert [(row.error, row.open) for row in decode(spark, payloads)] == [
        (None, 2.0),
        (None, 3.0),
        ("parse_error", None),
        ("parse_error", None),
    ]


class RawJsonNumber(str):
    """The text of an unquoted JSON number."""


def refuse(text):
    raise ValueError(text)


def all_occurrences(pairs):
    return {name: [value for key, value in pairs if key == name] for name, _ in pairs}


REFERENCE_PARSER = json.JSONDecoder(
    parse_int=RawJsonNumber,
    parse_float=RawJsonNumber,
    parse_constant=refuse,
    object_pairs_hook=all_occurrences,
)


def reference_parse_field(value, data_type):
    if isinstance(value, dict | list) or (
        isinstance(value, bool) and data_type != STRING
    ):
        refuse(value)
    if data_type == STRING:
        return json.dumps(value) if isinstance(value, bool) else value
    if value in (None, ""):
        return 0.0 if data_type == DOUBLE else 0
    if data_type == DOUBLE:
        float_match = re.fullmatch(
            r"NaN|-?Infinity|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value
        )
        return float(value) if float_match else refuse(value)
    if not isinstance(value, RawJsonNumber) and not re.fullmatch(r"[+-]?\d+", value):
        refuse(value)
    return (
        int(Decimal(value)) if -(2**63) - 1 < Decimal(value) < 2**63 else refuse(value)
    )


def reference_decode(raw):
    null_fields = [None] * len(QUOTE_SCHEMA)
    if not raw.strip():
        return ("empty_payload", *null_fields)
    try:
        value, _ = REFERENCE_PARSER.raw_decode(raw.lstrip())
        if not isinstance(value, dict):
            return ("null_quote" if value is None else "parse_error", *null_fields)
        fields = [
            [
                reference_parse_field(occurrence, field.dataType)
                for occurrence in value.get(field.name, [None])
            ]
            for field in QUOTE_SCHEMA
        ]
        return (None, *[occurrences[-1] for occurrences in fields])
    except ValueError:
        return ("parse_error", *null_fields)


def random_payload(rng):
    values = [
        '"a"',
        '""',
        '"1.5"',
        '"7"',
        '"NaN"',
        '"a:1\\"b"',
        '"\\\\"',
        '"{"',
        '"true"',
        '"\\n1"',
        "null",
    ] * 2
    values += [
        "0",
        "-12",
        "1.50",
        "2E+3",
        "1e-2",
        "12345678901234567890",
        "true",
        "[1]",
        '{"open":"x"}',
    ]
    names = rng.choices([*QUOTE_SCHEMA.names, "other"], k=rng.randrange(5))
    text = (
        "{"
        + ",".join(
            f'"{name}"{rng.choice([":", " : "])}{rng.choice(values)}' for name in names
        )
        + "}"
    )
    for _ in range(rng.choice([0, 0, 1, 2])):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(['"', "\\", ":", ",", "}", "{", "0", "-", ".", " ", ""])
            + text[position + 1 :]
        )
    return text


def test_decoding_matches_reference_parser(spark):
    rng = random.Random(7)
    payloads = [random_payload(rng) for _ in range(20_000)]
    actual = [
        (raw, *row) for raw, row in zip(payloads, decode(spark, payloads), strict=True)
    ]
    assert_same_rows(
        actual, [(raw, *reference_decode(raw)) for raw in payloads], ordered=True
    )


def test_field_profile_matches_reference_parser(spark):
    rng = random.Random(8)
    payloads = [random_payload(rng) for _ in range(3_000)] + [
        '{"":1,"\\u006fpen":[],"_":{},"_flaw":2} x',
        "[{}]",
    ]
    json_types = {
        RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }
    objects = []
    for raw in payloads:
        with suppress(ValueError):
            objects.append(REFERENCE_PARSER.raw_decode(raw.lstrip())[0])
    objects = [value for value in objects if isinstance(value, dict)]
    counts = Counter(
        (name, json_types[type(values[-1])])
        for value in objects
        for name, values in value.items()
    )
    rows = [
        {"seq": seq, "raw": raw, "record_ts": utc_time("10:00:00")}
        for seq, raw in enumerate([*payloads, None])
    ]
    usage = collect_rows(
        profile_payload_fields(make_df(spark, MESSAGE_SCHEMA, rows)),
        "field",
        "json_type",
        "messages",
        "share",
    )
    assert_same_rows(
        usage, [(*key, count, count / len(objects)) for key, count in counts.items()]
    )


def test_bar_encoding_round_trip_is_lossless(spark):
    edge_values = {
        "high": INF,
        "low": -INF,
        "open": 5e-324,
        "volume_sum": 2**63 - 1,
        "ingest_ts": utc_time("10:02:00.000010"),
    }
    stored_df = make_bars_df(
        spark,
        [
            make_bar('É"\n\U0001f4c8', "10:00:00", 0.1 + 0.2, **edge_values),
            make_bar("12", EPOCH.replace(year=1969)),
        ],
    )
    decoded_df = decode_records(
        stored_df.select(encode(STORED_BAR_SCHEMA).alias("text")),
        F.col("text"),
        STORED_BAR_SCHEMA,
    )
    assert collect_rows(decoded_df, *STORED_BAR_SCHEMA.names) == collect_rows(stored_df)


def test_timestamps_are_encoded_in_utc_across_dst_transitions(spark):
    timestamps = [
        utc_time("00:00:00", day) + timedelta(minutes=20 * step)
        for day in (97, 272)
        for step in range(150)
    ]
    dead_letters_df = make_df(
        spark,
        DEAD_LETTER_SCHEMA,
        [{"ingest_ts": timestamp} for timestamp in timestamps],
    )
    encoded_timestamps = [
        json.loads(text)["ingest_ts"]
        for (text,) in collect_rows(dead_letters_df.select(encode(DEAD_LETTER_SCHEMA)))
    ]
    assert encoded_timestamps == [
        timestamp.strftime("%Y-%m-%dT%H:%M:%SZ") for timestamp in timestamps
    ]


def test_encoding_omits_nulls_and_zero_fractional_seconds(spark):
    dead_letters_df = make_df(
        spark,
        DEAD_LETTER_SCHEMA,
        [{"error": "empty_payload", "ingest_ts": utc_time("10:00:00")}],
    )
    assert dead_letters_df.select(encode(DEAD_LETTER_SCHEMA)).first()[0] == (
        '{"error":"empty_payload","ingest_ts":"2024-01-02T10:00:00Z"}'
    )


def test_decode_records_keeps_fields_matching_schema_types(spark):
    text = (
        '{"symbol":"A","source":7,"open":"1.5","high":"Infinity","low":"NaN","close":2,"count":1.5,'
        '"window_start":"2024-01-02T12:00:00.1234567+02:00","window_end":"2024-01-02 10:01:00"}'
    )
    decoded_df = decode_records(
        make_df(spark, "text string", [{"text": text}, {"text": text[:-1]}]),
        F.col("text"),
        STORED_BAR_SCHEMA,
    )
    columns = (
        "well_formed",
        "symbol",
        "source",
        "open",
        "high",
        "low",
        "close",
        "count",
        "window_start",
        "window_end",
    )
    assert collect_rows(decoded_df, *columns) == [
        (
            True,
            "A",
            None,
            None,
            INF,
            None,
            2.0,
            None,
            utc_time("10:00:00.123456"),
            None,
        ),
        (False, *[None] * 9),
    ]


def test_record_with_trailing_content_is_malformed(spark):
    suffixes = {
        "": True,
        " \r\n": True,
        " (1/5)": False,
        "}": False,
        ",0": False,
        "] x": False,
        ",0] x": False,
    }
    cases = {
        payload + suffix: well_formed
        for payload in ('{"error":"é"}', '{"error":"}"}')
        for suffix, well_formed in suffixes.items()
    }
    decoded_df = decode_records(
        make_df(spark, "text string", [{"text": text} for text in cases]),
        F.col("text"),
        DEAD_LETTER_SCHEMA,
    )
    assert dict(collect_rows(decoded_df, "text", "well_formed")) == cases
