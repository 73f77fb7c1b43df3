"""Tests for physical plans: column pruning, predicate pushdown, shuffles and Python UDF usage."""

import re

import pytest

from quotebars.operators.bars import minute_bars
from quotebars.operators.feed import check_responses
from quotebars.operators.lateness import build_closed_bars
from quotebars.operators.messages import BAR_SPEC, validate_records
from quotebars.operators.quotes import check_messages, split_valid
from quotebars.plans.catalog import QUERIES
from quotebars.plans.inputs import stream_clean_ticks, read_clean_ticks
from quotebars.settings import MINUTE
from quotebars.sources.dataset import read_table
from quotebars.streaming.app import await_all
from quotebars.streaming.sessions import start_sessions

EXPECTED_SHUFFLES = {
    "message_decode": 0,
    "quote_normalize": 0,
    "feed_response_outcomes": 0,
    "quote_vs_previous_close": 0,
    "bars_1m": 2,
    "approx_active_symbols": 2,
    "approx_heavy_symbols": 2,
    "approx_lag_quantiles": 2,
    "bars_1d": 2,
    "bars_quote_clock": 2,
    "bar_gap_fill": 2,
    "close_moving_bands": 2,
    "crossover_backtest": 2,
    "daily_returns_volatility": 2,
    "intraday_vwap": 2,
    "max_drawdown": 2,
    "traded_volume_bars": 2,
    "volatility_model_fit": 2,
}

# The JVM interprets methods larger than this many bytes instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8_000


def explain(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_query_has_expected_shuffle_count(spark, data_dir, capsys, name):
    plan = explain(QUERIES[name](spark, data_dir), capsys)
    assert count_shuffles(plan) == EXPECTED_SHUFFLES[name]
    assert not re.search("Cartesian|NestedLoop|EvalPython|SinglePartition", plan)


def test_grace_period_logic_shuffles_bars_but_not_quotes(spark, data_dir, capsys):
    assert (
        count_shuffles(
            explain(
                build_closed_bars(read_clean_ticks(spark, data_dir), [MINUTE]), capsys
            )
        )
        == 2
    )


def test_minute_bars_use_hash_aggregation_without_sorting_quotes(
    spark, data_dir, capsys
):
    _, _, pre_shuffle_plan = explain(
        QUERIES["bars_1m"](spark, data_dir), capsys, "simple"
    ).rpartition("Exchange")
    assert "HashAggregate" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan


def test_filters_do_not_duplicate_json_parsing(spark, data_dir, capsys):
    quotes_df, _ = split_valid(
        check_messages(read_table(spark, data_dir, "quote_messages"))
    )
    plan = explain(minute_bars(quotes_df.filter("close > 0 AND symbol <> 'A'")), capsys)
    expected_parse_count = 3  # One parse for all payloads, plus two for irregular ones.
    assert plan.count("from_json(") == expected_parse_count


@pytest.mark.parametrize(
    ("table", "check"),
    [
        ("quote_messages", check_messages),
        ("feed_responses", check_responses),
        ("topic_records", lambda records_df: validate_records(records_df, BAR_SPEC)),
    ],
)
def test_parsing_codegen_stays_below_jit_method_size_limit(
    spark, data_dir, capsys, table, check
):
    code = explain(check(read_table(spark, data_dir, table)), capsys, "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_COMPILED_METHOD_BYTES
    )


def test_panel_queries_push_down_filters_and_prune_columns(spark, data_dir, capsys):
    close_series_plan = explain(QUERIES["close_series"](spark, data_dir), capsys)
    assert "EqualTo(symbol,ZORVA.XA)" in close_series_plan
    assert (
        "ReadSchema: struct<symbol:string,window_start:timestamp,close:double>"
        in close_series_plan
    )
    top_volumes_plan = explain(QUERIES["top_volumes"](spark, data_dir), capsys)
    assert (
        "GreaterThanOrEqual(window_start," in top_volumes_plan
        and "TakeOrderedAndProject" in top_volumes_plan
    )
    assert (
        "ReadSchema: struct<symbol:string,window_start:timestamp,volume_sum:bigint>"
        in top_volumes_plan
    )


def test_sketches_prune_unused_columns(spark, data_dir, capsys):
    (schema,) = re.findall(
        "ReadSchema: .*",
        explain(QUERIES["approx_heavy_symbols"](spark, data_dir), capsys),
    )
    assert "fetched_at" not in schema and "source" not in schema


def test_version_deduplication_prunes_unused_columns(spark, data_dir, capsys):
    plan = explain(QUERIES["max_drawdown"](spark, data_dir), capsys)
    assert (
        "ReadSchema: struct<symbol:string,window_start:timestamp,close:double,ingest_ts:timestamp>"
        in plan
    )


def test_sessions_are_merged_before_the_shuffle(spark, app, data_dir, tmp_path, capsys):
    query = start_sessions(
        app, stream_clean_ticks(spark, data_dir), f"{tmp_path}/sessions"
    )
    await_all(query)
    query.explain()
    _, _, pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")
    assert "MergingSessions" in pre_shuffle_plan
