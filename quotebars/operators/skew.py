"""Skew-resistant ordered scans and joins that stay parallel when one key holds a large share of all rows."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotebars.operators.columns import with_columns_evaluated_once

ROWS_PER_SLICE = 2_000_000
# Sorting this many rows in one task is faster than splitting them into slices.
MIN_ROWS_PER_SLICE = 100_000
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 20
HOT_KEY_ROWS = 2_000
MAX_HOT_KEYS = 10_000

Aggregate = Callable[[Column], Column]


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with `lookup_df` so that adaptive query execution can split the hot keys of `df`.

    Spark splits a skewed partition only if both sides come directly from a shuffle and the next operator
    does not rely on the join's partitioning. A lookup that was just grouped by `keys` breaks the first
    condition, and grouping by them after the join breaks the second. Adding their hash as a join key restores both.
    A lookup that Spark measures as small is still broadcast.
    """
    key_hash = {"_key_hash": F.xxhash64(*keys)}
    joined_df = df.withColumns(key_hash).join(
        lookup_df.withColumns(key_hash), [*key_hash, *keys], how
    )
    return joined_df.drop(*key_hash)


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with hot keys, which are too frequent for a single task, and all other rows.

    One sampling pass estimates which keys have at least `HOT_KEY_ROWS` rows, and the top `MAX_HOT_KEYS` of those
    are hot. The estimate only affects routing: each row appears in exactly one output, with all rows of its key.
    """
    key_hash = F.xxhash64(*keys)
    sampled_keys = df.select(key_hash.alias("key")).sample(
        fraction=SAMPLES_PER_SLICE / HOT_KEY_ROWS, seed=0
    )
    frequent_keys = (
        sampled_keys.groupBy("key").count().filter(F.col("count") >= SAMPLES_PER_SLICE)
    )
    is_hot = key_hash.isin(
        [
            row.key
            for row in frequent_keys.orderBy(F.desc("count"))
            .limit(MAX_HOT_KEYS)
            .collect()
        ]
    )
    return df.filter(is_hot), df.filter(~is_hot)


@dataclass(frozen=True)
class RangeSlices:
    """A range partitioning of rows, by key hash and then sort order, into slices of roughly equal size.

    A window partitioned by key sends all of a key's rows to one task. These scans partition by key *and*
    slice instead. Most keys fit within one slice, while a hot key spans many. For a key that crosses a slice
    boundary, each slice is first reduced to a partial aggregate; these are accumulated in order; and the
    result is prepended to the next slice as a seed row. Results are exact wherever the boundaries (`cuts`) fall.
    """

    keys: Sequence[str]
    position: Mapping[str, Column]
    cuts: Column
    count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column],
        count: int | None = None,
    ) -> Self:
        """Compute slice boundaries from a sample of `df`. `MAX_SLICES` indirectly bounds the sample size.

        `order_by` columns must be non-null integers, booleans or strings; tied rows share a slice and have no
        defined order. `df` only determines the boundaries, so pass the cheapest table with the same distribution.
        """
        sort_columns = {
            "_key": F.xxhash64(F.lit(0), *keys),
            **{f"_order{n}": expr for n, expr in enumerate(order_by)},
        }
        sort_keys_df = df.withColumns(sort_columns).select(*sort_columns)
        row_count = sort_keys_df.count()
        if count is None:
            shuffle_partitions = int(
                df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            count = min(
                MAX_SLICES,
                row_count // MIN_ROWS_PER_SLICE,
                max(4 * shuffle_partitions, math.ceil(row_count / ROWS_PER_SLICE)),
            )
        if count <= 1:
            return cls(keys, sort_columns, F.lit(None), 1)
        fraction = min(1.0, count * SAMPLES_PER_SLICE / max(row_count, 1))
        sample = (
            sort_keys_df.sample(fraction=fraction, seed=0)
            .toArrow()
            .sort_by([(name, "ascending") for name in sort_columns])
        )
        count = max(1, min(count, len(sample)))
        boundaries = sample.take(np.arange(1, count) * len(sample) // count)
        # A scalar subquery sends the boundaries to tasks in one compact block and keeps them out of the plan text.
        boundaries_table = pa.table(
            {
                "cuts": pa.array(
                    [boundaries.to_pylist()], pa.list_(pa.struct(boundaries.schema))
                )
            }
        )
        return cls(
            keys,
            sort_columns,
            df.sparkSession.createDataFrame(boundaries_table).scalar(),
            count,
        )

    def with_index(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's slice index, using an unrolled binary search that compiles to straight-line code."""
        sort_key = F.struct(
            *[expr.alias(field) for field, expr in self.position.items()]
        )
        df = df.withColumns({"_position": sort_key, output_col: F.lit(0)})
        slice_index = F.col(output_col)
        for bit in reversed(range((self.count - 1).bit_length())):
            candidate_index = slice_index + 2**bit
            reaches_boundary = F.get(self.cuts, candidate_index - 1) <= F.col(
                "_position"
            )
            df = df.withColumn(
                output_col,
                F.when(reaches_boundary, candidate_index).otherwise(slice_index),
            )
        return df.drop("_position")

    def with_earlier(
        self, df: DataFrame, output_col: str, agg_func: Aggregate, value: Column
    ) -> DataFrame:
        """Add the `F.max`, `F.min` or `F.sum` of `value` over the preceding rows with the same keys."""
        return self._scan(
            df, output_col, value, summarize=agg_func, accumulate=agg_func
        )

    def with_previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the last non-null `value` among the preceding rows with the same keys."""
        return self._scan(
            df,
            output_col,
            value,
            summarize=lambda column: F.max_by(
                column, F.when(column.isNotNull(), F.struct(*self.position))
            ),
            accumulate=lambda column: F.last(column, ignorenulls=True),
        )

    def _scan(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        summarize: Aggregate,
        accumulate: Aggregate,
    ) -> DataFrame:
        scan_value, slice_index, (_, *order_by) = (
            F.col("_value"),
            F.col("_slice"),
            self.position,
        )
        sliced_df = self.with_index(df, "_slice").withColumns(
            {**self.position, "_value": value}
        )
        running_aggregate = accumulate(scan_value).over(
            _preceding_rows_window([*self.keys, "_slice"], order_by)
        )
        if self.count == 1:
            return sliced_df.withColumn(output_col, running_aggregate).drop(
                *self.position, "_slice", "_value"
            )
        is_boundary_key = F.col("_key").isin(
            F.get(self.cuts, slice_index - 1)["_key"],
            F.get(self.cuts, slice_index)["_key"],
        )
        seed_rows = (
            with_columns_evaluated_once(sliced_df, {"_spans_a_cut": is_boundary_key})
            .filter("_spans_a_cut")
            .groupBy(*self.keys, slice_index)
            .agg(summarize(scan_value).alias("_value"))
            .withColumn(
                "_value",
                accumulate(scan_value).over(
                    _preceding_rows_window(self.keys, ["_slice"])
                ),
            )
        )
        return (
            sliced_df.unionByName(seed_rows, allowMissingColumns=True)
            .withColumn(output_col, running_aggregate)
            .filter(F.col(order_by[0]).isNotNull())
            .drop(*self.position, "_slice", "_value")
        )


def numbered(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each key. See `RangeSlices.of` for the requirements on `order_by`."""
    numbered_df = RangeSlices.of(df, keys, order_by).with_earlier(
        df, output_col, F.sum, F.lit(1)
    )
    return numbered_df.withColumn(output_col, F.coalesce(output_col, F.lit(0)))


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
