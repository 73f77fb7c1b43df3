"""Exponential moving averages (EMAs) computed without iterating over each symbol's history.

The recurrence is linear, so each block of rows is first averaged from an initial value of zero, as a running
weighted sum. The contribution of earlier rows is then added from the final values of the preceding blocks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lower bound on weights within a block, which keeps weighted values well clear of double underflow.
_MIN_BLOCK_WEIGHT = 1e-100
_MAX_BLOCK_LENGTH = 10_000
# The natural logarithm of the ratio between the largest and smallest positive doubles.
_DOUBLE_LOG_RANGE = 1_455


@dataclass(frozen=True)
class ExponentialAverage:
    """An EMA of `column` with smoothing factor `weight`, seeded with the first value and output as `name`."""

    name: str
    column: str
    weight: float

    def __post_init__(self) -> None:
        if not 0 < self.weight < 1:
            raise ValueError(
                f"the weight must lie strictly between 0 and 1, got {self.weight}"
            )

    def fade(self, steps: Column) -> Column:
        """Return the decay factor after `steps` rows."""
        return F.pow(1 - self.weight, steps)


def with_exponential_averages(
    df: DataFrame, order_col: str, emas: Sequence[ExponentialAverage]
) -> DataFrame:
    """Add `emas` per symbol, ordered by `order_col`, an integer column that must be unique within each symbol."""
    decay_rates = [-math.log1p(-ema.weight) for ema in emas]
    block_length = min(
        _MAX_BLOCK_LENGTH, int(-math.log(_MIN_BLOCK_WEIGHT) / max(decay_rates))
    )
    # The contribution of a block that started this many rows back underflows to exactly 0 in double precision.
    lookback_rows = math.ceil(_DOUBLE_LOG_RANGE / min(decay_rates)) + block_length

    blocks = _average_within_blocks(df, order_col, emas, block_length)
    step, ema_columns = F.col("_step"), {}
    for ema in emas:
        combined_ema = F.col(ema.name) + F.col(f"_carried_{ema.name}") * ema.fade(step)
        ema_columns[ema.name] = F.when(
            F.col("_before") + step == 1, F.col(ema.column)
        ).otherwise(combined_ema)
    return (
        blocks.join(
            _carry_between_blocks(blocks, emas, lookback_rows), ["symbol", "_block"]
        )
        .withColumns(ema_columns)
        .select(*df.columns, *ema_columns)
    )


def _average_within_blocks(
    df: DataFrame, order_col: str, emas: Sequence[ExponentialAverage], block_length: int
) -> DataFrame:
    """Add `_block`, the one-based row number within it (`_step`), and each block-local EMA starting from 0."""
    running_window = (
        Window.partitionBy("symbol", "_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_emas = {}
    for ema in emas:
        scale = ema.fade(block_length - F.col("_step"))
        local_emas[ema.name] = (
            F.sum(F.col(ema.column) * ema.weight * scale).over(running_window) / scale
        )
    # A nullable join key would add a null filter to one side of the later join and prevent shuffle reuse.
    block_id = F.coalesce(F.floor(F.col(order_col) / block_length), F.lit(0))
    return (
        df.withColumn("_block", block_id)
        .withColumn("_step", F.row_number().over(running_window))
        .withColumns(local_emas)
    )


def _carry_between_blocks(
    blocks: DataFrame, emas: Sequence[ExponentialAverage], lookback_rows: int
) -> DataFrame:
    """Return one row per block with its preceding row count (`_before`) and initial EMA values (`_carried_*`)."""
    row_offset = F.col("_before")
    row_count = F.col("_steps")
    symbol_window = Window.partitionBy("symbol").orderBy("_block")
    lookback_window = (
        Window.partitionBy("symbol")
        .orderBy(row_offset)
        .rangeBetween(-lookback_rows, -1)
    )

    def summarize_block(ema: ExponentialAverage) -> Column:
        first_value = F.min_by(ema.column, "_step")
        last_ema = F.max_by(ema.name, "_step")
        return F.struct(first_value.alias("first"), last_ema.alias("last")).alias(
            ema.name
        )

    def compute_carry(ema: ExponentialAverage) -> Column:
        summary = F.col(ema.name)
        block_ends = F.collect_list(
            F.struct(
                summary["last"].alias("value"), (row_offset + row_count).alias("row")
            )
        ).over(lookback_window)
        decayed_seed = F.first(summary["first"]).over(symbol_window) * ema.fade(
            row_offset
        )
        carry = F.aggregate(
            block_ends,
            decayed_seed,
            lambda acc, end: acc + end["value"] * ema.fade(row_offset - end["row"]),
        )
        return carry.alias(f"_carried_{ema.name}")

    return (
        blocks.groupBy("symbol", "_block")
        .agg(F.max("_step").alias("_steps"), *map(summarize_block, emas))
        .withColumn("_before", F.sum(row_count).over(symbol_window) - row_count)
        .select("symbol", "_block", row_offset, *map(compute_carry, emas))
    )
