"""Tests for range-sliced scans and lookup joins: correctness and load distribution under key skew."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotebars.operators.dashboard import series
from quotebars.operators.skew import RangeSlices, join_lookup, split_hot_keys
from quotebars.session import configured
from tests.builders import make_df
from tests.compare import collect_rows


@pytest.mark.parametrize("count", [1, 2, 7, 64, 5_000])
def test_scans_match_sequential_reference_for_any_slice_count(spark, count):
    rng = random.Random(count)
    positions = {
        (rng.choice("ab"), rng.choice([-(2**63), 0, 2**62]) + rng.randrange(999))
        for _ in range(600)
    }
    keys = ["hot"] * 40 + [None] * 10 + [f"cold {n}" for n in range(30)]
    values = [None] * 300 + list(range(-99, 99))
    rows = [
        {
            "key": rng.choice(keys),
            "major": major,
            "minor": minor,
            "value": rng.choice(values),
        }
        for major, minor in sorted(positions)
    ]
    expected, values_by_key = [], {}
    for row in rows:
        preceding = values_by_key.setdefault(row["key"], [])
        expected.append(
            (max(preceding), sum(preceding), preceding[-1])
            if preceding
            else (None, None, None)
        )
        preceding += [] if row["value"] is None else [row["value"]]

    df = make_df(
        spark,
        "key string, major string, minor bigint, value bigint",
        rng.sample(rows, len(rows)),
    )
    slices = RangeSlices.of(df, ["key"], [F.col("major"), F.col("minor")], count)
    value = F.col("value")
    results = [
        slices.with_earlier(df, "result", F.max, value),
        slices.with_earlier(df, "result", F.sum, value),
        slices.with_previous(df, "result", value),
    ]
    columns = [
        [row.result for row in result.orderBy("major", "minor").collect()]
        for result in results
    ]
    assert list(zip(*columns, strict=True)) == expected


def test_slices_are_balanced_with_hot_key_and_clustered_or_tied_positions(spark):
    id_col = F.col("id")
    df = spark.range(60_000).withColumn(
        "time", F.when(id_col < 30_000, 5).otherwise(id_col * id_col * id_col)
    )
    df = df.withColumn("key", F.when(id_col % 3 == 0, -1).otherwise(id_col % 500))
    slices = RangeSlices.of(df, ["key"], [F.col("time"), id_col], count=30)
    sizes = [
        size
        for _, size in slices.with_index(df, "slice").groupBy("slice").count().collect()
    ]
    assert len(sizes) == 30
    assert max(sizes) < 2 * 2_000


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark):
    id_col = F.col("id")
    df = spark.range(0, 300_000, 1, 8).select(
        F.when(id_col % 3 > 0, 0).otherwise(id_col).alias("key"), id_col
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with configured(spark, skew_join_conf):
        joined = join_lookup(
            df, df.groupBy("key").agg(F.min(id_col).alias("least")), ["key"]
        )
        result = (
            joined.groupBy("key")
            .agg(F.max(id_col - F.col("least")).alias("span"))
            .filter("span > 0")
        )
        assert result.collect() == [(0, 299_999)]
        assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()


def test_series_distributes_duplicate_windows_across_partitions(spark):
    bar_exprs = (
        "'A' AS symbol",
        "timestamp_seconds(60) AS window_start",
        "1d AS close",
    )
    bars = spark.range(0, 8_000, 1, 8).selectExpr(*bar_exprs)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = Counter(
            collect_rows(series(bars, "A", "close").select(F.spark_partition_id()))
        )
    assert max(partition_sizes.values()) <= 2_000


def test_left_lookup_join_keeps_unmatched_and_null_keys(spark):
    df = make_df(spark, "key string", [{"key": "a"}, {"key": "b"}, {}])
    lookup = make_df(
        spark, "key string, value int", [{"key": "a", "value": 1}, {"value": 2}]
    )
    assert set(collect_rows(join_lookup(df, lookup, ["key"], "left"))) == {
        ("a", 1),
        ("b", None),
        (None, None),
    }


def test_split_hot_keys_isolates_hot_keys_without_losing_rows(spark):
    key_expr = "CASE id % 5 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id END AS key"
    hot_df, remaining_df = split_hot_keys(
        spark.range(0, 50_000, 1, 4).selectExpr(key_expr), ["key"]
    )
    assert Counter(collect_rows(hot_df)) == {(-1,): 10_000, (None,): 10_000}
    assert sorted(collect_rows(remaining_df)) == [
        (row_id,) for row_id in range(50_000) if row_id % 5 > 1
    ]
