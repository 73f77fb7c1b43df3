"""Tests for batch job output and idempotency."""

import json
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from quotebars.jobs import maintenance, publishing
from quotebars.jobs.aggregation import BarStore, backfill_files, replay_messages
from quotebars.jobs.end_to_end import run_pipeline
from quotebars.operators.bars import daily_bars, minute_bars
from quotebars.operators.skew import HOT_KEY_ROWS
from quotebars.schemas import (
    DEAD_LETTER_SCHEMA,
    FEED_RESPONSE_SCHEMA,
    MESSAGE_SCHEMA,
    STORED_BAR_SCHEMA,
    TICK_SCHEMA,
)
from quotebars.settings import DAY, DEAD_LETTER_TOPIC, MINUTE, MINUTE_TOPIC
from quotebars.sources.folders import Folder
from quotebars.sources.topics import FolderTopic
from tests.builders import (
    INF,
    NOW,
    utc_time,
    make_bar,
    make_bars_df,
    make_daily_bar,
    make_df,
    message,
    make_quotes_df,
    make_response,
    make_tick,
)
from tests.compare import assert_same_rows, collect_rows
from tests.stages import shuffled_columns


def run_with_commit_failure(job):
    """Run a job that fails after writing its data and before committing it."""

    def fail(*args):
        raise OSError("interrupted on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="on purpose"
    ):
        patch.setattr(Folder, "add_text", fail)
        job()


def test_backfill_uses_quote_time_and_is_idempotent(spark, tmp_path):
    (tmp_path / "files").mkdir()
    lines = [
        message(make_tick(1, "10:00:50"))["raw"],
        "not json",
        message(make_tick(2, "10:00:10"))["raw"],
    ]
    (tmp_path / "files" / "quotes.jsonl").write_text("\n".join(lines))
    store = BarStore(spark, f"{tmp_path}/tables")
    for _ in range(2):
        backfill_files(f"{tmp_path}/files", store, NOW)
        assert sorted(
            collect_rows(
                store.read_bars(), "window_start", "open", "close", "ingest_ts"
            )
        ) == [
            (utc_time("00:00:00"), 1.0, 2.0, NOW),
            (utc_time("10:00:00"), 1.0, 2.0, NOW),
        ]
        assert collect_rows(store.dead_letters().read()) == [
            (2, "quotes.jsonl", "not json", "parse_error", NOW)
        ]


def test_replay_does_not_dead_letter_late_quotes(spark, tmp_path):
    ticks = [
        make_tick(1),
        make_tick(2, "10:30:00"),
        make_tick(3),
        make_tick(4, volume=-1),
    ]
    store = BarStore(spark, str(tmp_path))
    replay_messages(make_df(spark, MESSAGE_SCHEMA, map(message, ticks)), store)
    assert collect_rows(store.read_bars(), "window_start", "count") == [
        (utc_time("10:00:00"), 1)
    ]
    assert collect_rows(store.dead_letters().read(), "seq", "error") == [
        (4, "invalid_volume")
    ]


def test_upsert_is_atomic_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = maintenance.open_maintained_table(spark, str(tmp_path), MINUTE)
    stored_bars = [
        make_bar("A", utc_time("10:00:00", 1), 50),
        make_bar("A", "10:00:00", 60),
        make_bar("B", "10:00:00", 70),
    ]
    maintenance.initialize_table(make_bars_df(spark, stored_bars * 2), table)
    unaffected_files = table.read(["2024-01-01"]).inputFiles()
    rebuilt_df = minute_bars(
        make_quotes_df(spark, [make_tick(1), make_tick(2, "10:01:00")])
    )

    run_with_commit_failure(lambda: maintenance.upsert_bars(rebuilt_df, table))
    assert sorted(collect_rows(table.read(), "close")) == [(50,), (60,), (70,)]
    maintenance.upsert_bars(rebuilt_df, table)
    actions = sorted(collect_rows(table.read(), "close", "action"))
    assert actions == [(1, "replaced"), (2, "inserted"), (50, "kept"), (70, "kept")]
    maintenance.initialize_table(make_bars_df(spark, stored_bars), table)
    maintenance.upsert_bars(rebuilt_df, table)
    assert sorted(collect_rows(table.read(), "close", "count")) == [
        (1, 1),
        (2, 1),
        (50, 1),
        (70, 1),
    ]
    assert table.read(["2024-01-01"]).inputFiles() == unaffected_files


def test_merge_is_idempotent_per_batch_name(spark, tmp_path):
    def open_table():
        return maintenance.open_maintained_table(spark, str(tmp_path), DAY)

    maintenance.initialize_table(
        make_bars_df(spark, [make_daily_bar("A", 2, 5, source="stored")]), open_table()
    )
    updates_df = daily_bars(make_quotes_df(spark, [make_tick(1), make_tick(9)]))
    run_with_commit_failure(
        lambda: maintenance.merge_bars(updates_df, open_table(), "first")
    )
    for batch_name in ("first", "first", "second", "first"):
        maintenance.merge_bars(updates_df, open_table(), batch_name)
    columns = (
        "open",
        "high",
        "low",
        "close",
        "volume_sum",
        "count",
        "source",
        "action",
    )
    assert collect_rows(open_table().read(), *columns) == [
        (5, 9, 1, 9, 5, 5, "stored", "merged")
    ]


def test_recompaction_preserves_bars_and_rejects_existing_output(spark, tmp_path):
    revised_bar = make_bar("A", "10:00:00", 2, ingest_ts=utc_time("11:00:00"))
    stored_df = make_bars_df(
        spark, [make_bar("A", "10:00:00", 1), revised_bar, revised_bar]
    )
    compacted_df = maintenance.compact_table(stored_df, f"{tmp_path}/once").read()
    recompacted_df = maintenance.compact_table(compacted_df, f"{tmp_path}/twice").read()
    assert collect_rows(compacted_df) == [(*revised_bar.values(), 3, 2)]
    assert collect_rows(recompacted_df) == [(*revised_bar.values(), 1, 1)]
    with pytest.raises(FileExistsError):
        maintenance.compact_table(stored_df, f"{tmp_path}/once")


def test_compaction_shuffles_once_to_deduplicate_and_once_to_write(spark, tmp_path):
    with shuffled_columns() as shuffles:
        maintenance.compact_table(
            make_bars_df(
                spark, [make_bar("A", "10:00:00"), make_bar("B", "10:00:00")] * 2
            ),
            f"{tmp_path}/out",
        )
    assert len(shuffles) == 2


@pytest.mark.parametrize("repeats", [0, 1, 2 * HOT_KEY_ROWS])
def test_compaction_deduplicates_edge_cases_regardless_of_duplicate_count(
    spark, tmp_path, repeats
):
    latest = make_bar(
        "A", "10:00:00", float("nan"), source=None, ingest_ts=utc_time("11:00:00")
    )
    null_symbol = make_bar(None, "10:00:00")
    null_ingest_bars = [
        make_bar("A", "10:00:00", close, ingest_ts=None) for close in (5, 6)
    ]
    null_window = make_bar("B", "10:00:00", window_start=None)
    zero_close = make_bar("C", "10:00:00", 0)
    unique_bar = make_bar("D", "10:00:00")
    edge_cases = [
        make_bar("A", "10:00:00"),
        latest,
        latest,
        *null_ingest_bars,
        null_symbol,
        null_window,
        zero_close,
        make_bar("C", "10:00:00", -0.0),
    ]
    compacted_df = maintenance.compact_table(
        make_bars_df(spark, [*edge_cases * repeats, unique_bar]), f"{tmp_path}/out"
    ).read()
    deduplicated = [
        (latest, 5, 4),
        (null_symbol, 1, 1),
        (null_window, 1, 1),
        (zero_close, 2, 1),
    ]
    expected = [
        (*row.values(), copies * repeats, versions)
        for row, copies, versions in deduplicated
        if repeats
    ]
    assert_same_rows(
        collect_rows(compacted_df), [*expected, (*unique_bar.values(), 1, 1)]
    )
    assert "-0.0" not in repr(collect_rows(compacted_df, "close"))


def test_compaction_preaggregates_hot_keys_before_shuffle(spark, tmp_path):
    count = 3 * HOT_KEY_ROWS
    versions = [
        make_bar(
            "A", "10:00:00", n, ingest_ts=utc_time("11:00:00") + timedelta(seconds=n)
        )
        for n in range(count)
    ]
    with shuffled_columns() as shuffles:
        table = maintenance.compact_table(
            make_bars_df(spark, versions), f"{tmp_path}/out"
        )
    assert collect_rows(table.read()) == [(*versions[-1].values(), count, count)]
    assert any("sum" in columns for columns in shuffles)


def test_compaction_of_empty_input_returns_empty_table(spark, tmp_path):
    assert (
        maintenance.compact_table(make_bars_df(spark, []), f"{tmp_path}/out")
        .read()
        .isEmpty()
    )


def test_valid_and_rejected_quotes_are_written_to_separate_partitions(spark, tmp_path):
    maintenance.split_quotes_by_validity(
        make_df(spark, TICK_SCHEMA, [make_tick(1), make_tick(2, symbol=None)]),
        f"{tmp_path}/out",
    )
    partition_dfs = [
        spark.read.parquet(f"{tmp_path}/out/side={side}")
        for side in ("valid", "rejected")
    ]
    assert [collect_rows(df, "seq", "error") for df in partition_dfs] == [
        [(1, None)],
        [(2, "missing_symbol")],
    ]


def test_republished_bars_are_plain_json_keyed_by_symbol(spark, tmp_path):
    stored_bar = make_bar(
        "É", "10:00:00", 1.5, high=INF, ingest_ts=utc_time("10:02:00.000123")
    )
    topic = FolderTopic(str(tmp_path))
    publishing.republish_bars(make_bars_df(spark, [stored_bar, stored_bar]), topic)
    (seq, key, raw), (other_seq, _, _) = collect_rows(
        topic.read(spark), "seq", "msg_key", "raw"
    )
    timestamps = {
        "window_start": "2024-01-02T10:00:00Z",
        "window_end": "2024-01-02T10:01:00Z",
        "ingest_ts": "2024-01-02T10:02:00.000123Z",
    }
    assert (key, json.loads(raw)) == (
        "É",
        {**stored_bar, **timestamps, "high": "Infinity"},
    )
    assert list(json.loads(raw)) == STORED_BAR_SCHEMA.names and seq != other_seq


@pytest.mark.parametrize("shape", ["equal", "every eighth large", "wild"])
def test_balanced_publishing_spreads_bytes_and_seq_ranges_across_partitions(
    spark, tmp_path, shape
):
    rng = random.Random(1)
    sizes = {
        "equal": [0] * 3_000,
        "every eighth large": [900 if n % 8 == 0 else 3 for n in range(3_000)],
        "wild": [int(rng.paretovariate(0.7)) % 200_000 for _ in range(3_000)],
    }[shape]
    rows = [
        {
            "seq": 7 * n - 99,
            "raw": "x" * size or None,
            "record_ts": utc_time("10:00:00"),
        }
        for n, size in enumerate(sizes)
    ]
    topic = FolderTopic(str(tmp_path))
    publishing.publish_balanced(
        make_df(spark, MESSAGE_SCHEMA, rng.sample(rows, len(rows))), topic, 8
    )
    published_df = topic.read(spark, publishing.MESSAGE_WITH_OFFSET)
    published_rows = sorted(
        collect_rows(published_df, "seq", "raw", "topic_partition", "topic_offset")
    )
    assert [row[:2] for row in published_rows] == [
        (row["seq"], row["raw"]) for row in rows
    ]
    for partition in range(8):
        partition_rows = [
            (len(raw or ""), offset)
            for _, raw, topic_partition, offset in published_rows
            if topic_partition == partition
        ]
        assert [offset for _, offset in partition_rows] == list(
            range(len(partition_rows))
        )
        assert (
            sum(size for size, _ in partition_rows) <= max(sizes) + 1.2 * sum(sizes) / 8
        )
    assert all(
        len({row[2] for row in published_rows[start : start + 960]}) == 8
        for start in range(0, 2_000, 50)
    )


def test_each_distinct_dead_letter_is_recovered_or_stays_unchanged(spark, tmp_path):
    valid_payload = message(make_tick(1))["raw"]
    invalid_payload = message(make_tick(1, volume=-1))["raw"]
    payloads = [
        f"INFO {valid_payload}",
        f"\ufeff{valid_payload}",
        f"[{valid_payload}]",
        f"INFO {invalid_payload}",
        "no brace",
        None,
    ]
    dead_letters = [
        {"raw": raw, "error": "parse_error: why", "ingest_ts": utc_time("10:00:00")}
        for raw in payloads
    ]
    topic = FolderTopic(f"{tmp_path}/quotes")
    publishing.recover_dead_letters(
        make_df(spark, DEAD_LETTER_SCHEMA, dead_letters * 2), topic, f"{tmp_path}/dead"
    )
    assert sorted(collect_rows(topic.read(spark), "raw")) == [
        (valid_payload,),
        (valid_payload,),
        (f"{valid_payload}]",),
    ]
    assert topic.read(spark).select(F.count_distinct("seq")).first()[0] == 3
    remaining_df = publishing.open_dead_letter_table(spark, f"{tmp_path}/dead").read()
    assert sorted(collect_rows(remaining_df), key=repr) == sorted(
        (tuple(row.values()) for row in dead_letters[3:]), key=repr
    )


def test_pipeline_preserves_open_bar_state_across_runs(spark, app, tmp_path):
    def make_quote_response(response_id, quote_time, volume):
        body = f"Date,Time,Open,High,Low,Close,Volume\n2024-01-02,{quote_time},1,1,1,1,{volume}"
        return make_response(response_id, body, fetched_at=utc_time(quote_time))

    batches = [
        [make_quote_response(1, "10:00:10", 5), make_quote_response(2, "10:00:20", -1)],
        [make_quote_response(3, "10:00:30", 7), make_quote_response(4, "10:02:00", 9)],
    ]
    for responses in batches:
        warehouse = run_pipeline(
            make_df(spark, FEED_RESPONSE_SCHEMA, responses), app.app_id, str(tmp_path)
        )
    assert collect_rows(
        warehouse.routes[MINUTE_TOPIC].table.read(), "symbol", "volume_sum"
    ) == [("A.US", 12)]
    assert collect_rows(warehouse.routes[DEAD_LETTER_TOPIC].table.read(), "error") == [
        ("invalid_volume",)
    ]
