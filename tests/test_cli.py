"""End-to-end tests that chain CLI commands into typical operational workflows."""

import time

import pytest

from quotebars.cli import build_parser, main
from quotebars.schemas import BAR_SCHEMA
from quotebars.session import new_run_id
from quotebars.settings import FEED_URL_TEMPLATE
from quotebars.sources.stored import read_stored
from quotebars.streaming.boards import LEADERBOARD_SCHEMA
from tests.builders import make_bar, make_daily_bar, message, make_tick
from tests.compare import collect_rows
from tests.odd_data import write_tables


def run(*args):
    main([str(arg) for arg in args])


@pytest.fixture
def files(spark, tmp_path):
    ticks = [
        make_tick(1, symbol="o'a"),
        make_tick(3, symbol="o'a"),
        make_tick(4, "10:02:00", "b"),
    ]
    lines = [message(quote)["raw"] for quote in ticks]
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "quotes.jsonl").write_text(
        "\n".join([*lines, f"INFO {lines[0]}"])
    )
    return tmp_path / "files"


def test_jsonl_pipeline_populates_panels_and_recovers_dead_letters(
    spark, files, tmp_path, capsys
):
    outputs = [tmp_path / name for name in ("eod-agg-1m", "eod-agg-daily", "eod-dlt")]
    run(
        "watch-lines",
        files,
        tmp_path / "lines",
        "--key",
        "desk",
        "--app-id",
        new_run_id("watch"),
    )
    run("balance", tmp_path / "lines", tmp_path / "quotes", "--partitions", "2")
    quote_clock_args = ("--clock", "quote", "--future", tmp_path / "future")
    run(
        "aggregate",
        tmp_path / "quotes",
        *outputs,
        *quote_clock_args,
        "--app-id",
        new_run_id("aggregate"),
    )
    run("load", tmp_path / "tables", *outputs, "--app-id", new_run_id("load"))
    run("compact", tmp_path / "tables/eod_agg_1m", tmp_path / "compact")
    run("panel", "top-movers", tmp_path / "compact")
    assert (
        "|O'A   |2024-01-02|1.0       |3.0       |200.0     |"
        in capsys.readouterr().out
    )

    run(
        "recover",
        tmp_path / "tables/eod_dlt",
        tmp_path / "recovered",
        tmp_path / "still_dead",
    )
    run("republish", tmp_path / "compact", tmp_path / "again")
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("recovered", "again")
    ] == [1, 1]


def test_backfill_rerun_is_queryable_and_old_folder_is_listed_as_unused(
    spark, files, tmp_path, capsys
):
    for _ in range(2):
        run("backfill", files, tmp_path / "tables", "--now", "2024-02-01T00:00:00Z")
    run("unused-folders", tmp_path / "tables/bars_1m")
    (unused_path,) = capsys.readouterr().out.split()
    assert unused_path.startswith(f"{tmp_path}/tables/bars_1m/data/1-")
    run(
        "panel",
        "close",
        tmp_path / "tables/bars_1m",
        "--symbol",
        "O'A",
        "--output",
        tmp_path / "result",
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/result"), "value") == [(3.0,)]


def test_second_publish_appends_with_higher_sequence_numbers(spark, files, tmp_path):
    run("publish-lines", files, tmp_path / "quotes")
    run("publish-lines", files, tmp_path / "quotes")
    seqs, line_numbers = zip(
        *sorted(
            collect_rows(spark.read.parquet(f"{tmp_path}/quotes"), "seq", "line_number")
        ),
        strict=True,
    )
    assert (len(set(seqs)), line_numbers) == (8, (1, 2, 3, 4) * 2)

    run(
        "filter-resends",
        tmp_path / "quotes",
        tmp_path / "cleaned",
        "--app-id",
        new_run_id("filter"),
    )
    run(
        "follow",
        tmp_path / "cleaned",
        tmp_path / "live",
        "--keep",
        "live-bars",
        "--app-id",
        new_run_id("follow"),
    )
    assert sorted(
        collect_rows(
            read_stored(spark, f"{tmp_path}/live", BAR_SCHEMA), "symbol", "count"
        )
    ) == [("B", 1), ("O'A", 2)]


def test_merge_is_idempotent_and_upsert_replaces_bar(spark, tmp_path):
    base_dir = write_tables(
        tmp_path,
        {"daily_bars": [make_daily_bar("A", 2)], "quote_ticks": [make_tick(7)]},
    )
    options = [
        "--grain",
        "1d",
        "--batch",
        "monday",
        "--start-from",
        f"{base_dir}/daily_bars.parquet",
    ]
    for _ in range(2):
        run("merge", f"{base_dir}/quote_ticks.parquet", f"{base_dir}/merged", *options)
    assert collect_rows(
        read_stored(spark, f"{base_dir}/merged", BAR_SCHEMA), "open", "close", "count"
    ) == [(1, 7, 2)]
    run(
        "upsert",
        f"{base_dir}/quote_ticks.parquet",
        f"{base_dir}/merged",
        "--grain",
        "1d",
    )
    assert collect_rows(
        read_stored(spark, f"{base_dir}/merged", BAR_SCHEMA), "open", "close", "count"
    ) == [(7, 7, 1)]


def test_poll_records_requests_with_no_response(spark, tmp_path):
    # The URL has no HTTP scheme, so it is rejected before any connection is attempted.
    run(
        "poll",
        tmp_path / "quotes",
        tmp_path / "polled",
        "--symbols",
        "a, b",
        "--url-template",
        "none:%s",
        "--once",
    )
    skipped_df = spark.read.parquet(f"{tmp_path}/polled/skipped")
    assert sorted(collect_rows(skipped_df, "symbol", "outcome")) == [
        ("a", "no_response"),
        ("b", "no_response"),
    ]


def test_streaming_replay_and_leaderboards_are_consistent(spark, data_root, tmp_path):
    run(
        "run-all",
        f"{data_root}/sf0.001/feed_responses.parquet",
        tmp_path,
        "--app-id",
        new_run_id("all"),
    )
    run(
        "keep-boards",
        tmp_path / "topics/eod-agg-1m",
        tmp_path / "boards",
        "--app-id",
        new_run_id("boards"),
    )
    run(
        "panel",
        "top-volumes",
        tmp_path / "tables/eod_agg_1m",
        "--output",
        tmp_path / "panel",
    )
    leaderboards_df = read_stored(
        spark, f"{tmp_path}/boards", LEADERBOARD_SCHEMA
    ).filter("volume_rank <= 10")
    panel_df = spark.read.parquet(f"{tmp_path}/panel")
    assert (
        sorted(collect_rows(leaderboards_df, "symbol", "total_volume"))
        == sorted(collect_rows(panel_df, "symbol", "total_volume"))
        != []
    )

    run("replay", tmp_path / "topics/quotes", tmp_path / "replayed")
    replayed_keys, streamed_keys = (
        set(
            collect_rows(
                read_stored(spark, f"{tmp_path}/{name}", BAR_SCHEMA),
                "symbol",
                "window_start",
            )
        )
        for name in ("replayed/bars_1m", "tables/eod_agg_1m")
    )
    assert replayed_keys and replayed_keys <= streamed_keys


def test_named_query_prints_rows(spark, data_dir, capsys):
    run("query", "symbol_list", data_dir, "--rows", "1000")
    assert "ZORVA.XA" in capsys.readouterr().out


def test_named_query_accepts_settings_and_defaults_event_time_to_now(
    spark, tmp_path, capsys
):
    tables = {
        "quote_ticks": [make_tick(1, date="soon")],
        "minute_bars": [make_bar("B", "10:00:00", 7.25)],
    }
    input_dir = write_tables(tmp_path, tables)
    run("query", "close_series", input_dir, "--set", "symbol=B")
    assert "7.25" in capsys.readouterr().out
    run("query", "quote_normalize", input_dir, "--output", tmp_path / "result")
    assert spark.read.parquet(
        f"{tmp_path}/result"
    ).first().event_time_ms / 1_000 == pytest.approx(time.time(), abs=600)


def test_poll_uses_default_url_template():
    assert (
        build_parser()
        .parse_args(["poll", "topic", "target", "--symbols", "A"])
        .url_template
        == FEED_URL_TEMPLATE
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["panel", "symbols", "no/such/table"], "no table at"),
        (["load", "target", "unknown", "--app-id", "none"], "no table for unknown"),
        (
            [
                "aggregate",
                "in",
                "1m",
                "1d",
                "dead",
                "--clock",
                "quote",
                "--app-id",
                "none",
            ],
            "go together",
        ),
        (["query", "close_series", "folder", "--set", "colour=red"], "it has: symbol"),
        (["query", "no_such_query", "folder"], "invalid choice"),
        (["compact", "a", "b", "--conf", "no-value"], "KEY=VALUE"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, arguments, complaint):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments)
    assert complaint in capsys.readouterr().err


def test_jdbc_options_are_read_from_file(tmp_path):
    # The URL and password are dummy values.
    (tmp_path / "db").write_text(
        "# serving\nurl = jdbc:x://db.invalid/quotes?ssl=true\n\npassword=not=real\n"
    )
    args = build_parser().parse_args(
        ["load", "out", "topic", "--app-id", "a", "--jdbc-options", f"{tmp_path}/db"]
    )
    assert args.jdbc_options == {
        "url": "jdbc:x://db.invalid/quotes?ssl=true",
        "password": "not=real",
    }
