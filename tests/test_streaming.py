"""Tests for streaming queries that receive input in multiple batches and restart between them."""

import gzip
import json
import os
import random
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException

from quotebars.jobs.publishing import LINE_MESSAGE, publish_lines, republish_bars
from quotebars.operators.bars import build_bars
from quotebars.operators.payloads import decode_quotes
from quotebars.operators.quotes import clean_quotes
from quotebars.plans.sql import load_sql
from quotebars.schemas import (
    BAR_SCHEMA,
    MESSAGE_SCHEMA,
    TICK_SCHEMA,
    TOPIC_RECORD_SCHEMA,
)
from quotebars.session import configured
from quotebars.settings import DAY, MINUTE, Grain
from quotebars.sources.folders import Folder, Journal
from quotebars.sources.lines import SMALL_FILE_BYTES
from quotebars.sources.tables import DayPartitionedTable
from quotebars.sources.topics import FolderTopic
from quotebars.sources.versioned import VersionedTable
from quotebars.streaming import boards, live_tables, ordered
from quotebars.streaming.aggregator import (
    QuoteClock,
    build_final_bars,
    start_aggregator,
)
from quotebars.streaming.app import StreamApp, await_all
from quotebars.streaming.lines import start_line_publisher
from quotebars.streaming.loader import load_records, open_warehouse, start_loader
from quotebars.streaming.resends import start_resend_filter
from quotebars.streaming.sessions import start_sessions
from tests.builders import (
    EPOCH,
    NOW,
    utc_time,
    make_bar,
    make_bars_df,
    make_df,
    message,
    make_quotes_df,
    make_tick,
    make_topic_record,
)
from tests.compare import assert_matches_sql, collect_rows
from tests.odd_data import generate_edge_case_tables, write_tables
from tests.stages import stage_sizes

TABLES = generate_edge_case_tables(seed=2)


@pytest.fixture(scope="module")
def whole(tmp_path_factory):
    """Write the full test dataset as input for the reference SQL queries."""
    return write_tables(tmp_path_factory.mktemp("whole"), TABLES)


class StreamInputDir:
    """A streaming source directory that tests append Parquet files to."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.path = str(folder)
        self.schema = schema

    def deliver(self, rows):
        make_df(self.spark, self.schema, rows).coalesce(1).write.mode("append").parquet(
            self.path
        )

    def stream(self):
        return self.spark.readStream.schema(self.schema).parquet(self.path)


@contextmanager
def crashing(owner, method, after):
    """Inject a failure just before or after a write and assert that the streaming query fails with it."""
    original = getattr(owner, method)

    def failing_write(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise OSError("crashed on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed on purpose"
    ):
        patch.setattr(owner, method, failing_write)
        yield


def deliver_with_crashes(source, rows, start_query):
    """Process rows in three batches. The second fails once before its state is written, and the third once after."""
    batch_size = len(rows) // 3
    for batch, crash_after in (
        (rows[:batch_size], None),
        (rows[batch_size:-batch_size], False),
        (rows[-batch_size:], True),
    ):
        source.deliver(batch)
        if crash_after is not None:
            with crashing(VersionedTable, "replace", crash_after):
                await_all(start_query())
        await_all(start_query())


def get_app_dir(app):
    return Path(urlsplit(app.path("")).path)


def sort_by_arrival(rows):
    return sorted(rows, key=lambda row: row["seq"])


class Aggregator:
    def __init__(self, app, folder, quote_clock=None):
        self.app = app
        self.inbox = StreamInputDir(app.spark, folder / "in", MESSAGE_SCHEMA)
        self.quote_clock = quote_clock
        self.minute, self.daily, self.dead = (
            FolderTopic(f"{folder}/{name}") for name in ("1m", "1d", "dead")
        )

    def start(self):
        bar_topics = {MINUTE: self.minute, DAY: self.daily}
        return start_aggregator(
            self.app, self.inbox.stream(), bar_topics, self.dead, self.quote_clock
        )

    def run(self, *messages):
        if messages:
            self.inbox.deliver(messages)
        await_all(*self.start())

    def payloads(self, topic):
        messages = sorted(
            collect_rows(topic.read(self.app.spark), "seq", "msg_key", "raw")
        )
        return [(key, json.loads(raw)) for _, key, raw in messages]

    def bars(self, topic):
        return sorted(
            (bar["window_start"], bar["open"], bar["close"], bar["count"])
            for _, bar in self.payloads(topic)
        )


def test_aggregator_emits_each_bar_once_across_restarts(app, tmp_path):
    job = Aggregator(app, tmp_path)
    job.run(
        message(make_tick(1, "10:00:30")),
        message(make_tick(2, "10:00:10")),
        message(make_tick(3, "10:01:59.999")),
    )
    assert job.bars(job.minute) == []

    invalid_message = message(
        make_tick(6, utc_time("12:00:00", 9)), raw=None, msg_key="sender"
    )
    job.run(
        message(make_tick(4, "10:00:05", "a")),
        message(make_tick(5, "10:02:00")),
        invalid_message,
    )
    first_bar = ("2024-01-02T10:00:00Z", 1, 4, 3)
    assert (job.bars(job.minute), job.bars(job.daily)) == ([first_bar], [])

    job.run(
        message(make_tick(7, "10:00:50")),
        message(make_tick(8, utc_time("00:05:00", 3))),
    )
    files = sorted(tmp_path.rglob("*.parquet"))
    job.run()
    assert sorted(tmp_path.rglob("*.parquet")) == files
    assert job.bars(job.minute) == [
        first_bar,
        ("2024-01-02T10:01:00Z", 3, 3, 1),
        ("2024-01-02T10:02:00Z", 5, 5, 1),
    ]
    assert job.bars(job.daily) == [("2024-01-02T00:00:00Z", 1, 7, 6)]
    assert {key for key, _ in job.payloads(job.minute)} == {"A"}
    ((key, dead_letter),) = job.payloads(job.dead)
    assert (key, dead_letter["error"], sorted(dead_letter)) == (
        "sender",
        "empty_payload",
        ["error", "ingest_ts"],
    )
    assert [entry.name for entry in get_app_dir(app).iterdir()] == ["progress"]


def test_quote_clock_quarantines_future_dated_quotes_without_closing_windows(
    app, tmp_path
):
    future_topic = FolderTopic(f"{tmp_path}/future")
    job = Aggregator(app, tmp_path, QuoteClock(future_topic))
    sent_at = utc_time("10:01:00")

    def process_ticks(*ticks):
        job.run(*[message(quote, record_ts=sent_at) for quote in ticks])

    process_ticks(
        make_tick(1, "10:00:30"),
        make_tick(2, "10:02:01"),
        make_tick(3, utc_time("10:00:00", 900)),
    )
    assert job.bars(job.minute) == []
    process_ticks(make_tick(4, "10:00:10"), make_tick(5, "10:02:00"))
    process_ticks(make_tick(6, "10:00:20"))
    assert (job.bars(job.minute), job.bars(job.daily)) == (
        [("2024-01-02T10:00:00Z", 1, 4, 2)],
        [],
    )
    quarantined = [
        (quote["seq"], quote["clock"]) for _, quote in job.payloads(future_topic)
    ]
    assert quarantined == [(2, "2024-01-02T10:02:01Z"), (3, "2026-06-18T10:00:00Z")]


def test_line_publisher_publishes_exactly_once_across_restarts_and_crashes(
    spark, app, tmp_path
):
    folder = tmp_path / "in"
    topic = FolderTopic(f"{tmp_path}/out")
    input_files = [("q.txt", "a\n\nb\n", False), ("old [1]/q.txt", "a\n\nb\n", True)]
    for age, (name, content, crash_after) in enumerate(input_files):
        (folder / name).parent.mkdir()
        (folder / name).write_text(content)
        os.utime(folder / name, (0, 10**9 - age * 10**8))
        with crashing(FolderTopic, "publish", crash_after):
            await_all(start_line_publisher(app, str(folder), topic))
        await_all(start_line_publisher(app, str(folder), topic))
    (folder / ".upload").write_text("half a li")
    with pytest.raises(ValueError, match="upload"):
        start_line_publisher(app, str(folder), topic)
    await_all(start_line_publisher(app, str(folder), topic, skip_hidden=True))
    published = sorted(
        collect_rows(
            topic.read(spark, LINE_MESSAGE), "seq", "file_name", "line_number", "raw"
        )
    )
    assert [row[1:] for row in published] == [
        (name, *line) for name, *_ in input_files for line in ((1, "a"), (3, "b"))
    ]


def test_small_file_backlog_uses_few_tasks_and_one_hidden_file_scan(
    spark, app, tmp_path, monkeypatch
):
    monkeypatch.setattr("quotebars.streaming.lines.FILES_PER_DELIVERY", 300)
    folder = tmp_path / "in"
    topic = FolderTopic(f"{tmp_path}/out")
    original_conf = spark.conf.getAll
    for index in range(600):
        (folder / str(index)).mkdir(parents=True)
        (folder / str(index) / "q.txt").write_text(str(index))
    hidden_data_patch = mock.patch.object(
        Folder, "hidden_data", autospec=True, side_effect=Folder.hidden_data
    )
    with hidden_data_patch as hidden_data_spy, stage_sizes(spark) as task_counts:
        query = start_line_publisher(app, str(folder), topic)
        active_query_ids = [active.id for active in spark.streams.active]
        await_all(query)
    assert sorted(
        int(raw) for (raw,) in collect_rows(topic.read(spark), "raw")
    ) == list(range(600))
    assert (
        hidden_data_spy.call_count,
        [count for count in task_counts if count >= 300],
    ) == (1, [])
    assert query.id in active_query_ids
    assert spark.conf.getAll == original_conf


def test_hidden_data_is_found_at_every_depth(spark, tmp_path):
    hidden_files = [tmp_path / ("d/" * depth) / "_q.txt" for depth in range(5)]
    for path in hidden_files:
        path.parent.mkdir(exist_ok=True)
        path.write_text("a")
        path.with_name("_SUCCESS").touch()
    assert Folder(spark, str(tmp_path)).hidden_data() == [
        f"file:{path}" for path in hidden_files
    ]


def test_streamed_lines_match_batch_for_any_file_size_and_encoding(
    spark, app, tmp_path
):
    # The invalid UTF-8 is synthetic test data.
    contents = [
        b"",
        b"\n",
        b"\r",
        b"a\r\n\r\n\n b\rc\r\r\n",
        b"\xef\xbb\xbf",
        b"\xef\xbb\xbfa\nb",
        b"a\xe2\x82\n\xff",
    ]
    files = {f"{index} +%.txt": content for index, content in enumerate(contents)}
    files |= {
        "packed.gz": gzip.compress(b"a\n\nb\n"),
        "large.txt": b"a\n" + b"x" * SMALL_FILE_BYTES + b"\n\nb",
    }
    folder = tmp_path / "in"
    stream_topic = FolderTopic(f"{tmp_path}/watched")
    batch_topic = FolderTopic(f"{tmp_path}/whole")
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content)
    await_all(start_line_publisher(app, str(folder), stream_topic))
    publish_lines(spark, str(folder), batch_topic)
    columns = ("seq", "file_name", "line_number", "raw", "record_ts")
    actual, expected = (
        sorted(collect_rows(topic.read(spark, LINE_MESSAGE), *columns))
        for topic in (stream_topic, batch_topic)
    )
    assert [row[1:] for row in actual] == [row[1:] for row in expected]
    assert len(actual) == 12


def test_backlog_can_be_split_into_micro_batches(spark, app, tmp_path):
    source = StreamInputDir(spark, tmp_path / "in", MESSAGE_SCHEMA)
    batch_sizes = []
    for seq in range(3):
        source.deliver([message(make_tick(seq))])
    backlog = FolderTopic(source.path, files_per_delivery=2).stream(spark)
    await_all(
        app.for_each_delivery(
            "sizes", backlog, lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
    )
    assert batch_sizes == [2, 1]


def test_aggregator_runs_with_processing_time_trigger(app, tmp_path):
    job = Aggregator(StreamApp(app.spark, app.app_id, "100 milliseconds"), tmp_path)
    queries = job.start()
    try:
        for seq, sent_at in enumerate(["10:00:30", "10:02:00"], 1):
            job.inbox.deliver([message(make_tick(seq, sent_at))])
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert job.bars(job.minute) == [("2024-01-02T10:00:00Z", 1, 1, 1)]


def test_streaming_windows_of_any_length_align_with_batch_windows(spark, app, tmp_path):
    grain = Grain("11m", 660)
    source = StreamInputDir(spark, tmp_path / "in", TICK_SCHEMA)
    ticks = [
        make_tick(1, EPOCH - timedelta(seconds=1)),
        make_tick(2, EPOCH),
        make_tick(3, "10:00:00"),
    ]
    source.deliver([*ticks, make_tick(4, "12:00:00")])
    bars = build_final_bars(clean_quotes(source.stream(), NOW), grain).select(
        *BAR_SCHEMA.names
    )
    await_all(app.write_parquet("bars", bars, f"{tmp_path}/out"))
    streamed = collect_rows(spark.read.parquet(f"{tmp_path}/out"))
    assert sorted(streamed) == sorted(
        collect_rows(build_bars(make_quotes_df(spark, ticks), [grain]))
    )


def test_app_rejects_outputs_written_by_another_app(spark, app, tmp_path):
    job = Aggregator(app, tmp_path)
    job.run(message(make_tick(1)))
    job.app = StreamApp(spark, f"{app.app_id}-other")
    with pytest.raises(FileExistsError, match="was not written by the application"):
        job.run(message(make_tick(2)))
    assert not spark.streams.active


def test_loader_routes_quarantines_and_ignores_replays(spark, app, tmp_path):
    source = StreamInputDir(spark, tmp_path / "in", TOPIC_RECORD_SCHEMA)
    routes = {"bars": "minutes", "more-bars": "minutes", "refused": "letters"}
    warehouse = open_warehouse(
        spark, f"{tmp_path}/out", routes, dead_letter_topics=["refused"]
    )
    records = [
        make_topic_record(5, make_bar("A", "10:00:00"), "bars"),
        make_topic_record(5, make_bar("B", "10:00:00"), "more-bars"),
        make_topic_record(6, {"error": "parse_error"}, "refused"),
        make_topic_record(7, {"symbol": "A"}, "bars"),
        make_topic_record(8, b"\xff{}", "bars"),
        make_topic_record(9, b'{"error":', "refused"),
        make_topic_record(10, None, "bars"),
        make_topic_record(11, make_bar("X", "10:00:00"), "unrelated"),
    ]
    source.deliver(records * 2)
    with crashing(DayPartitionedTable, "append", after=True):
        await_all(start_loader(app, source.stream(), warehouse))
    await_all(start_loader(app, source.stream(), warehouse))

    late_record = {
        **make_topic_record(1, make_bar("C", utc_time("10:00:00", -400)), "bars"),
        "record_ts": utc_time("10:02:00", -400),
    }
    source.deliver(
        [
            *records,
            late_record,
            make_topic_record(12, make_bar("A", "10:00:00"), "bars"),
        ]
    )
    await_all(start_loader(app, source.stream(), warehouse))

    loaded = warehouse.routes["bars"].table.read()
    assert sorted(collect_rows(loaded, "topic_offset", "symbol")) == [
        (1, "C"),
        (5, "A"),
        (5, "B"),
        (12, "A"),
    ]
    dead_letters = warehouse.routes["refused"].table.read()
    assert collect_rows(dead_letters, "raw", "error", "ingest_ts") == [
        (None, "parse_error", None)
    ]
    assert sorted(
        collect_rows(warehouse.quarantine.read(), "topic_offset", "flaw")
    ) == [
        (7, "missing_field"),
        (8, "not_utf8"),
        (9, "not_a_json_object"),
        (10, "no_value"),
    ]


def test_new_offsets_are_loaded_without_opening_old_files(spark, tmp_path):
    def load_offsets(*offsets):
        records = [
            make_topic_record(offset, make_bar("A", "10:00:00")) for offset in offsets
        ]
        load_records(
            make_df(spark, TOPIC_RECORD_SCHEMA, records),
            open_warehouse(spark, str(tmp_path)),
        )

    load_offsets(1, 2)
    (old_file,) = tmp_path.glob("eod_agg_1m/*/*.parquet")
    content = old_file.read_bytes()
    # Corrupt the file so that any attempt to read it fails.
    old_file.write_bytes(b"spoilt")
    load_offsets(3, 4)
    old_file.write_bytes(content)
    load_offsets(2, 4, 5)
    assert sorted(
        collect_rows(spark.read.parquet(f"{tmp_path}/eod_agg_1m"), "topic_offset")
    ) == [(n,) for n in range(1, 6)]


def test_loader_recovers_offsets_from_tables_when_journal_is_missing(spark, tmp_path):
    records = make_df(
        spark,
        TOPIC_RECORD_SCHEMA,
        [make_topic_record(1, make_bar("A", "10:00:00")), make_topic_record(2, None)],
    )
    warehouse = open_warehouse(spark, str(tmp_path))
    load_records(records, warehouse)
    load_records(
        records, replace(warehouse, offsets=Journal(spark, f"{tmp_path}/other notes"))
    )
    assert [table.read().count() for table in warehouse.tables()] == [1, 1, 0, 0]


def test_micro_batches_clean_up_temp_dirs_and_old_state_versions(spark, app, tmp_path):
    source = StreamInputDir(spark, tmp_path / "in", TICK_SCHEMA)
    target = f"{tmp_path}/out"
    for seq in range(20):
        source.deliver([make_tick(seq, f"10:{seq:02}:00")])
    quotes = clean_quotes(
        spark.readStream.schema(TICK_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(source.path),
        NOW,
    )
    checkpoint_root = get_app_dir(app).parents[1]
    existing_dirs = {
        *checkpoint_root.glob("rdd-*"),
        *checkpoint_root.glob("quotebars/*"),
    }
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        await_all(ordered.start_strict_bars(app, quotes, target))
    assert {
        *checkpoint_root.glob("rdd-*"),
        *checkpoint_root.glob("quotebars/*"),
    } - existing_dirs == {get_app_dir(app)}
    assert [
        len(list(get_app_dir(app).glob(f"open_bars/{pattern}")))
        for pattern in ("data/*", "manifests/*.json")
    ] == [1, 1]
    assert ordered.open_partition_bar_table(spark, target).read().count() == 18


def test_strict_bars_do_not_depend_on_batching_or_crashes(spark, app, tmp_path, whole):
    source = StreamInputDir(spark, tmp_path / "in", TICK_SCHEMA)
    target = f"{tmp_path}/out"
    quotes = clean_quotes(source.stream(), NOW)
    ticks = sort_by_arrival(TABLES["quote_ticks"])
    deliver_with_crashes(
        source, ticks, lambda: ordered.start_strict_bars(app, quotes, target)
    )
    assert_matches_sql(
        ordered.open_partition_bar_table(spark, target).read(),
        load_sql("stream_bars_strict_grace"),
        whole,
    )


def test_jump_alerts_do_not_depend_on_batching_or_crashes(spark, app, tmp_path, whole):
    source = StreamInputDir(spark, tmp_path / "in", TICK_SCHEMA)
    target = f"{tmp_path}/out"
    quotes = clean_quotes(source.stream(), NOW)
    ticks = sort_by_arrival(TABLES["quote_ticks"])
    deliver_with_crashes(
        source, ticks, lambda: ordered.start_jump_alerts(app, quotes, target)
    )
    assert_matches_sql(
        ordered.open_alert_table(spark, target).read(),
        load_sql("stream_price_jumps"),
        whole,
    )


def test_live_bars_do_not_depend_on_order_or_crashes(spark, app, tmp_path, whole):
    source = StreamInputDir(spark, tmp_path / "in", TICK_SCHEMA)
    target = f"{tmp_path}/out"
    quotes = clean_quotes(source.stream(), NOW)
    deliver_with_crashes(
        source,
        TABLES["quote_ticks"],
        lambda: live_tables.start_live_bars(app, quotes, target),
    )
    live_bars = (
        live_tables.open_live_bar_table(spark, target)
        .read()
        .select(*BAR_SCHEMA.names, "provisional")
    )
    assert_matches_sql(live_bars, load_sql("stream_live_bars"), whole)


def test_live_bar_is_finalized_by_quote_in_later_window(spark, app, tmp_path):
    source = StreamInputDir(spark, tmp_path / "in", TICK_SCHEMA)
    target = f"{tmp_path}/out"
    provisional_flags = []
    for seq, sent_at in enumerate(
        [
            utc_time("10:00:00", 2),
            utc_time("00:04:59", 3),
            utc_time("00:05:00", 3),
            utc_time("10:00:00", 1),
        ]
    ):
        source.deliver([make_tick(seq, sent_at)])
        await_all(
            live_tables.start_live_bars(app, clean_quotes(source.stream(), NOW), target)
        )
        live_bars = (
            live_tables.open_live_bar_table(spark, target)
            .read()
            .orderBy("window_start")
        )
        provisional_flags.append([row.provisional for row in live_bars.collect()])
    assert provisional_flags == [
        [True],
        [True, True],
        [False, True],
        [False, False, True],
    ]


def test_latest_quotes_do_not_depend_on_order_or_crashes(spark, app, tmp_path, whole):
    source = StreamInputDir(spark, tmp_path / "in", MESSAGE_SCHEMA)
    target = f"{tmp_path}/out"
    quotes = clean_quotes(decode_quotes(source.stream()), NOW)
    deliver_with_crashes(
        source,
        TABLES["quote_messages"],
        lambda: live_tables.start_latest_quotes(app, quotes, target),
    )
    assert_matches_sql(
        live_tables.open_latest_quote_table(spark, target).read(),
        load_sql("stream_latest_quotes"),
        whole,
    )


def test_leaderboards_do_not_depend_on_order_replays_or_crashes(
    spark, app, tmp_path, whole
):
    source = StreamInputDir(spark, tmp_path / "in", TOPIC_RECORD_SCHEMA)
    target = f"{tmp_path}/out"
    deliver_with_crashes(
        source,
        TABLES["topic_records"],
        lambda: boards.start_leaderboards(app, source.stream(), target),
    )
    assert_matches_sql(
        boards.open_leaderboard_table(spark, target).read(),
        load_sql("stream_dashboard_refresh"),
        whole,
    )


def test_leaderboards_reset_on_new_day_and_ignore_earlier_days(spark, app, tmp_path):
    source = StreamInputDir(spark, tmp_path / "in", TOPIC_RECORD_SCHEMA)
    target = f"{tmp_path}/out"
    leaderboard_symbols = []
    for offset, (symbol, day) in enumerate([("A", 2), ("B", 3), ("C", 2)]):
        source.deliver(
            [make_topic_record(offset, make_bar(symbol, utc_time("10:00:00", day)))]
        )
        await_all(boards.start_leaderboards(app, source.stream(), target))
        leaderboard_symbols += collect_rows(
            boards.open_leaderboard_table(spark, target).read(), "symbol"
        )
    assert leaderboard_symbols == [("A",), ("B",), ("B",)]


def test_leaderboard_uses_latest_version_of_republished_bar(spark, app, tmp_path):
    topic = FolderTopic(f"{tmp_path}/eod-agg-1m")
    versions = [
        make_bar("A", "10:00:00", 110, open=100.0, ingest_ts=utc_time("11:00:00")),
        make_bar("A", "10:00:00", 90, open=100.0),
    ]
    for _ in range(2):
        republish_bars(make_bars_df(spark, versions), topic)
    await_all(
        boards.start_leaderboards(app, topic.stream_records(spark), f"{tmp_path}/out")
    )
    assert collect_rows(
        boards.open_leaderboard_table(spark, f"{tmp_path}/out").read(), "pct_change"
    ) == [(10.0,)]
    assert len(set(collect_rows(topic.read(spark), "seq"))) == 4


def test_unseen_message_older_than_dedup_horizon_is_emitted_once(spark, app, tmp_path):
    source = StreamInputDir(spark, tmp_path / "in", MESSAGE_SCHEMA)
    topic = FolderTopic(f"{tmp_path}/out")
    source.deliver([message(make_tick(1, "12:00:00"))])
    await_all(start_resend_filter(app, source.stream(), topic, horizon_seconds=3_600))
    source.deliver(
        [
            message(make_tick(seq, sent_at))
            for seq, sent_at in enumerate(["08:00:00", "11:00:00", "11:00:01"], 2)
        ]
        * 2
    )
    with crashing(FolderTopic, "publish", after=True):
        await_all(
            start_resend_filter(app, source.stream(), topic, horizon_seconds=3_600)
        )
    await_all(start_resend_filter(app, source.stream(), topic, horizon_seconds=3_600))
    assert sorted(collect_rows(topic.read(spark), "seq")) == [(1,), (2,), (3,), (4,)]


def test_dedup_state_survives_restart_and_expires_after_horizon(spark, app, tmp_path):
    source = StreamInputDir(spark, tmp_path / "in", MESSAGE_SCHEMA)
    topic = FolderTopic(f"{tmp_path}/out")
    contents = [
        (None, None),
        ("", None),
        (None, ""),
        ("a", "b"),
        ("ab", ""),
        ("A", "b"),
    ]
    originals = [
        {"msg_key": key, "raw": raw, "record_ts": utc_time("10:00:00")}
        for key, raw in contents
    ]
    later_message = {**originals[3], "record_ts": utc_time("12:00:00")}
    duplicates_dropped_by_state = []
    for batch in (originals * 40, [*originals, later_message]):
        source.deliver([{**row, "seq": seq} for seq, row in enumerate(batch)])
        query = start_resend_filter(app, source.stream(), topic, horizon_seconds=3_600)
        await_all(query)
        (state,) = query.recentProgress[0].stateOperators
        duplicates_dropped_by_state.append(
            state.customMetrics["numDroppedDuplicateRows"]
        )
    deduplicated = collect_rows(topic.read(spark), "msg_key", "raw")
    assert sorted(deduplicated, key=repr) == sorted([*contents, ("a", "b")], key=repr)
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1]
    assert duplicates_dropped_by_state == [0, len(originals)]


def test_only_batches_with_messages_older_than_dedup_horizon_are_read_twice(
    spark, app, tmp_path
):
    source = StreamInputDir(spark, tmp_path / "in", MESSAGE_SCHEMA)
    topic = FolderTopic(f"{tmp_path}/out")
    for seq, sent_at in enumerate(["12:00:00", "14:00:00", "12:30:00"]):
        source.deliver([message(make_tick(seq, sent_at))] * 10)
    stream_df = FolderTopic(source.path, files_per_delivery=1).stream(spark)
    query = start_resend_filter(app, stream_df, topic, horizon_seconds=3_600)
    await_all(query)
    assert sorted(collect_rows(topic.read(spark), "seq")) == [(0,), (1,), (2,)]
    assert [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ] == [10, 10, 20]


def test_no_message_is_lost_when_duplicate_advances_watermark_after_horizon_shrinks(
    spark, app, tmp_path
):
    source = StreamInputDir(spark, tmp_path / "in", MESSAGE_SCHEMA)
    topic = FolderTopic(f"{tmp_path}/out")
    for seq, sent_at, horizon_seconds in [
        (1, "12:00:00", 36_000),
        (1, "12:00:00", 60),
        (2, "11:00:00", 60),
    ]:
        source.deliver([message(make_tick(seq, sent_at))])
        await_all(start_resend_filter(app, source.stream(), topic, horizon_seconds))
    assert sorted(collect_rows(topic.read(spark), "seq")) == [(1,), (2,)]


def test_resend_filter_handles_empty_batch_and_edge_case_timestamps(
    spark, app, tmp_path
):
    source = StreamInputDir(spark, tmp_path / "in", MESSAGE_SCHEMA)
    topic = FolderTopic(f"{tmp_path}/out")
    published_seqs = []
    for first_seq, timestamps in [
        (0, []),
        (0, [EPOCH, EPOCH - timedelta(days=9), None, utc_time("10:00:00")]),
        (10, [EPOCH]),
    ]:
        source.deliver(
            [
                {"seq": seq, "record_ts": sent_at}
                for seq, sent_at in enumerate(timestamps * 2, first_seq)
            ]
        )
        await_all(start_resend_filter(app, source.stream(), topic))
        published_seqs.append(
            sorted(seq for (seq,) in collect_rows(topic.read(spark), "seq"))
        )
    assert published_seqs == [[], [0, 1, 3], [0, 1, 3, 10]]


def test_sessions_merge_at_gap_boundary_and_resume_after_restart(spark, app, tmp_path):
    source = StreamInputDir(spark, tmp_path / "in", TICK_SCHEMA)
    target = f"{tmp_path}/out"
    batches = [
        [make_tick(1, "10:00:00"), make_tick(2, "10:02:00")],
        [
            make_tick(3, "10:04:00"),
            make_tick(4, "10:06:00.000001"),
            make_tick(5, "10:06:59.999999", "B"),
        ],
        [make_tick(6, "10:07:00", "B")],
    ]
    closed_sessions = []
    for batch in batches:
        source.deliver(random.Random(0).sample(batch, len(batch)))
        await_all(start_sessions(app, clean_quotes(source.stream(), NOW), target))
        closed_sessions.append(collect_rows(spark.read.parquet(target)))
    assert closed_sessions == [
        [],
        [],
        [("A", utc_time("10:00:00"), utc_time("10:04:00"), 3, 3)],
    ]


def test_streams_handle_bars_with_extreme_timestamps(spark, app, tmp_path):
    source = StreamInputDir(spark, tmp_path / "in", TOPIC_RECORD_SCHEMA)
    window_starts = [
        "0000-01-01T00:00:00+18:00",
        "1582-10-10T00:00:00Z",
        "2024-01-02T10:00:00Z",
        "9999-12-31T23:59:00-18:00",
    ]
    source.deliver(
        [
            make_topic_record(n, {"symbol": f"S{n}", "window_start": start})
            for n, start in enumerate(window_starts)
        ]
    )
    warehouse = open_warehouse(spark, f"{tmp_path}/tables")
    await_all(
        start_loader(app, source.stream(), warehouse),
        boards.start_leaderboards(app, source.stream(), f"{tmp_path}/top"),
    )
    table = warehouse.routes["eod-agg-1m"].table
    assert table.read().count() == 4
    assert collect_rows(table.read_latest_day(), "symbol") == [("S3",)]
    assert collect_rows(
        boards.open_leaderboard_table(spark, f"{tmp_path}/top").read(), "symbol"
    ) == [("S3",)]
