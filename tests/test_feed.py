"""Tests for feed response parsing, requests and polling.

No test uses the network; hosts and malformed bodies are synthetic.
"""

import csv
import io
import json
import random
import time
import urllib.error
import urllib.request
from http.client import HTTPResponse, IncompleteRead
from itertools import islice
from types import SimpleNamespace

import pytest

from quotebars.jobs.polling import (
    accept_watchlists,
    clock_ticks,
    read_landed_responses,
    poll_feed,
    poll_once,
)
from quotebars.jobs.publishing import publish_responses, open_skipped_response_table
from quotebars.operators.feed import check_responses, build_feed_requests, find_outages
from quotebars.schemas import FEED_RESPONSE_SCHEMA, WATCHLIST_SCHEMA
from quotebars.session import register_pickle_by_value
from quotebars.sources.feeds import HttpFeed, http_get
from quotebars.sources.topics import FolderTopic
from tests.builders import utc_time, make_df, make_response, make_watchlist
from tests.compare import collect_rows

register_pickle_by_value(__name__)

HEADER = "Symbol,Date,Time,Open,High,Low,Close,Volume"
ROW = "OTHER,2024-01-02,10:00:05,10,12,9.5,11,300"
BODY = f"{HEADER}\n{ROW}\n"

OUTCOMES = {
    BODY: "ok",
    f"{HEADER}\r\n{ROW}\r": "ok",
    f"\n\r\n{HEADER}\n\n{ROW}": "ok",
    f'{BODY}a later "row" is never read': "ok",
    f"Close,{HEADER}\nN/A,{ROW}": "ok",
    f'Note,{HEADER}\n"two\nlines, ""quoted""",{ROW}': "ok",
    BODY.replace("300", "-1"): "ok",
    None: "bad_body",
    "": "bad_body",
    f"{HEADER}\n": "bad_body",
    "one cell\r\n\r\n": "bad_body",
    f"{HEADER}\n \n{ROW}": "bad_body",
    f"{HEADER}\n{ROW},": "bad_body",
    BODY.replace("OTHER", 'OT"HER'): "bad_body",
    BODY.replace("OTHER", '"OT"HER'): "bad_body",
    BODY.replace("OTHER", '"OTHER'): "bad_body",
    BODY.replace(",", ";"): "bad_open",
    BODY.replace("Open", "open"): "bad_open",
    BODY.replace(",10,12,", ",N/A,,"): "bad_open",
    BODY.replace(",12,", ", 12,"): "bad_high",
    BODY.replace("9.5", "9.5d"): "bad_low",
    BODY.replace(",11,", ",NaN,"): "bad_close",
    BODY.replace(",11,", ",1e999,"): "bad_close",
    BODY.replace("300", "3.5"): "bad_volume",
    BODY.replace("300", str(2**63)): "bad_volume",
}


def check_response_bodies(spark, bodies):
    responses_df = make_df(
        spark,
        FEED_RESPONSE_SCHEMA,
        [make_response(response_id, body) for response_id, body in enumerate(bodies)],
    )
    return check_responses(responses_df).orderBy("response_id")


def test_response_bodies_have_expected_outcomes(spark):
    assert (
        dict(
            zip(
                OUTCOMES,
                [
                    row.outcome
                    for row in check_response_bodies(spark, OUTCOMES).collect()
                ],
                strict=True,
            )
        )
        == OUTCOMES
    )


def test_large_bodies_do_not_fail_job(spark):
    extra_columns = "x," * 200_000
    bodies = [
        '"' + 'a""' * 300_000,
        f"{extra_columns}{HEADER}\n{extra_columns}{ROW}",
        BODY + f"{ROW}\n" * 50_000,
    ]
    assert collect_rows(check_response_bodies(spark, bodies), "outcome") == [
        ("bad_body",),
        ("ok",),
        ("ok",),
    ]


def test_csv_fields_round_trip_across_quoting_modes(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices('a,"\n é', k=rng.randrange(6))) for _ in range(1_000)]
    bodies = []
    for text in texts:
        fields = {
            "Date": text,
            "Time": text[::-1],
            text + "?": text,
            **dict.fromkeys(HEADER.split(",")[3:], "1"),
        }
        body = io.StringIO()
        writer = csv.writer(
            body, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        )
        writer.writerows(
            zip(*rng.sample(list(fields.items()), len(fields)), strict=True)
        )
        bodies.append(body.getvalue())
    assert collect_rows(
        check_response_bodies(spark, bodies), "outcome", "date", "time"
    ) == [("ok", text, text[::-1]) for text in texts]


def test_requests_preserve_symbol_case_and_duplicates(spark):
    watchlists_df = make_df(
        spark,
        WATCHLIST_SCHEMA,
        [make_watchlist(1, " a.us,\t,B $1,a.us ", url_template="x/%s/%s")],
    )
    assert collect_rows(build_feed_requests(watchlists_df), "position", "url") == [
        (1, "x/a.us/%s"),
        (2, "x/B $1/%s"),
        (3, "x/a.us/%s"),
    ]


def test_producer_publishes_quotes_and_records_skipped_responses(spark, tmp_path):
    responses = [
        make_response(1, BODY),
        make_response(2, BODY, 500),
        make_response(3, None, None),
        make_response(4, BODY, watchlist_id=9),
    ]
    watchlists_df = make_df(
        spark, WATCHLIST_SCHEMA, [make_watchlist(1, "a.us", msg_key="desk")]
    )
    topic = FolderTopic(f"{tmp_path}/quotes")
    publish_responses(
        make_df(spark, FEED_RESPONSE_SCHEMA, responses),
        topic,
        f"{tmp_path}/skipped",
        watchlists_df,
    )

    first, second = sorted(
        collect_rows(topic.read(spark), "seq", "msg_key", "record_ts", "raw")
    )
    assert (first[:3], second[:2]) == ((1, "desk", utc_time("10:00:07.9")), (4, ""))
    assert json.loads(first[3]) == {
        **{"symbol": "a.us", "date": "2024-01-02", "time": "10:00:05"},
        **{"open": 10, "high": 12, "low": 9.5, "close": 11, "volume": 300},
        **{"source": "stooq", "fetched_at": "2024-01-02T10:00:07Z"},
    }
    skipped_df = open_skipped_response_table(spark, f"{tmp_path}/skipped").read()
    assert sorted(collect_rows(skipped_df, "response_id", "outcome")) == [
        (2, "bad_status"),
        (3, "no_response"),
    ]


def test_outage_spans_all_consecutive_failures(spark):
    statuses = [500, None, 200, 404, 404, None, 304, 204, 500, 500, 500]
    responses = [
        make_response(n, None, status, fetched_at=utc_time(f"10:{n // 2:02}:00"))
        for n, status in enumerate(statuses)
    ]
    outages_df = find_outages(make_df(spark, FEED_RESPONSE_SCHEMA, responses))
    assert sorted(
        collect_rows(outages_df, "first_response_id", "failures", "recovered_at")
    ) == [
        (3, 4, utc_time("10:03:00")),
        (8, 3, None),
    ]


def stand_in_site(url, timeout_seconds):
    symbol = url.rpartition("=")[2]
    if symbol == "slow":
        raise TimeoutError(timeout_seconds)
    return (503, b"\xff") if symbol == "down" else (200, BODY.encode())


def test_single_poll_stores_all_responses_and_reports_rejected_watchlists(
    spark, tmp_path
):
    watchlists = [
        make_watchlist(1, "a,slow,down,a"),
        make_watchlist(2, " , "),
        make_watchlist(3, "b", poll_interval_ms=0),
    ]
    accepted_df = accept_watchlists(
        make_df(spark, WATCHLIST_SCHEMA, watchlists), str(tmp_path)
    )
    poll_once(accepted_df, HttpFeed(get=stand_in_site), str(tmp_path))
    assert sorted(
        collect_rows(
            read_landed_responses(spark, str(tmp_path)), "position", "status", "body"
        )
    ) == [
        (1, 200, BODY),
        (2, None, None),
        (3, 503, "\ufffd"),
        (4, 200, BODY),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/refused_watchlists")
    assert sorted(collect_rows(rejected_df, "watchlist_id", "error")) == [
        (2, "no_symbols"),
        (3, "bad_interval"),
    ]


def test_each_watchlist_is_polled_at_its_own_interval(spark, tmp_path):
    watchlists = [
        make_watchlist(1, "a,slow", msg_key="fast"),
        make_watchlist(2, "b", poll_interval_ms=2_000, msg_key="lazy"),
    ]
    topic = FolderTopic(f"{tmp_path}/quotes")
    poll_feed(
        make_df(spark, WATCHLIST_SCHEMA, watchlists),
        HttpFeed(get=stand_in_site),
        topic,
        str(tmp_path),
        [0, 1_010, 7_500],
    )
    published = sorted(collect_rows(topic.read(spark), "seq", "msg_key"))
    keys = [key for _, key in published]
    assert (sorted(keys[:2]), keys[2], sorted(keys[3:])) == (
        ["fast", "lazy"],
        "fast",
        ["fast", "lazy"],
    )
    assert len({seq for seq, _ in published}) == 5


def test_restarted_poller_publishes_landed_responses_exactly_once(spark, tmp_path):
    watchlists_df = make_df(spark, WATCHLIST_SCHEMA, [make_watchlist(1, "a,b")])
    feed = HttpFeed(get=stand_in_site)
    topic = FolderTopic(f"{tmp_path}/quotes")
    poll_feed(watchlists_df, feed, topic, str(tmp_path), [0, 1_000])
    assert len(list(tmp_path.glob("responses/day=*/*.parquet"))) == 2
    poll_once(watchlists_df, feed, str(tmp_path))
    poll_feed(watchlists_df, feed, topic, str(tmp_path), [])
    assert sorted(collect_rows(topic.read(spark), "seq")) == sorted(
        collect_rows(read_landed_responses(spark, tmp_path), "response_id")
    )


def test_clock_ticks_at_most_once_per_period():
    periods = [tick // 20 for tick in islice(clock_ticks(20), 4)]
    assert periods == sorted(set(periods))


class FakeResponse(io.BytesIO):
    status = 200


class EndlessResponse(FakeResponse):
    def read1(self, size):
        time.sleep(0.01)
        return b"x"


def test_http_get_encodes_url_and_passes_timeout(monkeypatch):
    monkeypatch.setattr(
        urllib.request,
        "urlopen",
        lambda url, timeout: FakeResponse(f"{url} {timeout}".encode()),
    )
    response = http_get("https://feed.invalid/?s=^É A&f=%2C", 10)
    assert response == (200, b"https://feed.invalid/?s=%5E%C3%89%20A&f=%2C 10")


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "Too Many Requests", None, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get("https://feed.invalid/", 10) == (429, b"slow down")


def test_http_get_raises_on_truncated_body(monkeypatch):
    def fake_urlopen(url, timeout):
        raw_response = (
            b"HTTP/1.1 200 OK\r\nContent-Length: 3\r\n\r\n"
            + url.rpartition("/")[2].encode()
        )
        response = HTTPResponse(
            SimpleNamespace(makefile=lambda mode: io.BytesIO(raw_response))
        )
        response.begin()
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get("https://feed.invalid/300", 10) == (200, b"300")
    with pytest.raises(IncompleteRead):
        http_get("https://feed.invalid/30", 10)


def test_http_get_timeout_covers_slow_headers_and_redirects(monkeypatch):
    monkeypatch.setattr(
        urllib.request, "urlopen", lambda url, timeout: time.sleep(3) or FakeResponse()
    )
    start_time = time.monotonic()
    with pytest.raises(TimeoutError):
        http_get("https://feed.invalid/", 0.05)
    assert time.monotonic() - start_time < 2


def test_http_get_times_out_on_slow_body_and_rejects_file_urls(monkeypatch):
    monkeypatch.setattr(
        urllib.request, "urlopen", lambda url, timeout: EndlessResponse()
    )
    with pytest.raises(TimeoutError):
        http_get("https://feed.invalid/", 0.05)
    with pytest.raises(ValueError, match="not an HTTP address"):
        http_get(f"file://{__file__}", 10)
