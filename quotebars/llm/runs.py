"""Cutting a table into runs of consecutive keys, so that ordered work spreads over tasks."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from quotebars.functions.arrays import array_literal
from quotebars.operators.skew import MAX_SLICES, SAMPLES_PER_SLICE, RangeSlices


@dataclass(frozen=True)
class KeyRanges:
    """Ranges of the integer column `key` with about equally many rows. Null keys belong to the first run.

    `starts` holds the first key of every run but the first. Unlike those of a range partitioning, these bounds
    depend on the keys alone, so every rerun finds the same ones. There are fewer than `MAX_SLICES`.
    """

    key: str
    starts: list[int]

    @classmethod
    def of(cls, rows: DataFrame, key: str, rows_per_run: int) -> Self:
        """Choose the bounds from a hashed sample of the keys."""
        total = rows.count()
        count = min(MAX_SLICES, math.ceil(total / rows_per_run))
        if count <= 1:
            return cls(key, [])
        drawn = F.col(key).isNotNull() & (
            F.pmod(F.xxhash64(key), total) < count * SAMPLES_PER_SLICE
        )
        sample = sorted(
            row[0] for row in rows.filter(drawn).select(key).distinct().collect()
        )
        return cls(
            key,
            sorted(
                {
                    sample[run * len(sample) // count]
                    for run in range(1, count)
                    if sample
                }
            ),
        )

    @property
    def count(self) -> int:
        """The number of runs."""
        return len(self.starts) + 1

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Add the column `run`, counted from 0."""
        cuts = array_literal(
            [{"key": start} for start in self.starts],
            StructType().add("key", LongType()),
        )
        return RangeSlices(
            [], {"key": F.col(self.key).cast("bigint")}, cuts, self.count
        ).with_index(rows, "run")
