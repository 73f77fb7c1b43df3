"""Detect price outliers with iterative sigma clipping.

Equal close prices are always kept or removed together, so clipping runs on each group's distinct closes and counts.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotebars.functions.numbers import is_finite, has_multiple_values
from quotebars.functions.times import utc_date
from quotebars.operators.skew import join_lookup
from quotebars.schemas import DATE, DOUBLE, INT, STRING, build_schema
from quotebars.session import checkpoint, land, register_pickle_by_value

register_pickle_by_value(__name__)

_GROUP_KEY = ("symbol", "day")
_OUTLIER_SCHEMA = build_schema(
    symbol=STRING, day=DATE, close=DOUBLE, removed_in_round=INT
)


def find_outlier_quotes(
    quotes: DataFrame, deviations: float = 4.0, task_limit: int = 50_000
) -> DataFrame:
    """Return the outlier quotes for each symbol and UTC day, with a 1-based `removed_in_round`.

    Each round removes every close more than `deviations` sample standard deviations from the mean of the
    remaining closes, until a round removes nothing. Groups with at most `task_limit` distinct closes run all
    rounds in a single task. Larger groups stay distributed and require one job per round.
    """
    closes = quotes.filter(is_finite(F.col("close"))).select(
        "seq", "symbol", utc_date("record_ts").alias("day"), "close"
    )
    counts = checkpoint(
        closes.groupBy(*_GROUP_KEY, "close").agg(F.count("*").alias("quotes"))
    )
    large_groups = checkpoint(
        counts.groupBy(*_GROUP_KEY).count().filter(F.col("count") > task_limit)
    )
    if large_groups.isEmpty():
        outliers = _clip_with_arrow(counts, deviations)
    else:
        outliers = reduce(
            DataFrame.unionByName,
            _clip_distributed(
                join_lookup(counts, large_groups, _GROUP_KEY, "left_semi"), deviations
            ),
            _clip_with_arrow(
                join_lookup(counts, large_groups, _GROUP_KEY, "left_anti"), deviations
            ),
        )
    return join_lookup(
        closes, land(outliers, "clipped"), [*_GROUP_KEY, "close"]
    ).select("seq", *_OUTLIER_SCHEMA.names)


def _clip_distributed(counts: DataFrame, deviations: float) -> Iterator[DataFrame]:
    """Yield the closes removed in each round, scaling by each group's maximum absolute close to avoid overflow."""
    close, weight = F.col("close"), F.col("quotes")
    distance = F.abs(close / F.col("scale") - F.col("mean"))
    for round_number in count(1):
        scales = counts.groupBy(*_GROUP_KEY).agg(
            F.when(has_multiple_values(close), F.max(F.abs(close))).alias("scale")
        )
        scaled = join_lookup(counts, scales.dropna(), _GROUP_KEY)
        means = scaled.groupBy(*_GROUP_KEY).agg(
            (F.sum(close / F.col("scale") * weight) / F.sum(weight)).alias("mean")
        )
        with_means = join_lookup(scaled, means, _GROUP_KEY)
        stddev = F.sqrt(F.sum(distance * distance * weight) / (F.sum(weight) - 1))
        thresholds = with_means.groupBy(*_GROUP_KEY).agg(
            (stddev * deviations).alias("limit")
        )
        flagged = checkpoint(
            join_lookup(with_means, thresholds, _GROUP_KEY).select(
                *counts.columns, (distance > F.col("limit")).alias("out")
            )
        )
        outliers = flagged.filter("out")
        if outliers.isEmpty():
            return
        yield outliers.select(
            *_GROUP_KEY, close, F.lit(round_number).alias("removed_in_round")
        )
        changed_groups = outliers.select(*_GROUP_KEY).distinct()
        counts = join_lookup(
            flagged.filter(~F.col("out")).drop("out"),
            changed_groups,
            _GROUP_KEY,
            "left_semi",
        )


def _clip_with_arrow(counts: DataFrame, deviations: float) -> DataFrame:
    groups = counts.groupBy(*_GROUP_KEY).agg(
        F.sort_array(F.collect_list(F.struct("close", "quotes"))).alias("closes")
    )
    return groups.mapInArrow(
        partial(_clip_batches, deviations=deviations), _OUTLIER_SCHEMA
    )


def _clip_batches(
    batches: Iterator[pa.RecordBatch], deviations: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = batch["closes"].flatten()
        group_ids = batch["closes"].value_parent_indices().to_numpy()
        closes = entries.field("close").to_numpy()
        removal_rounds = _compute_removal_rounds(
            group_ids, closes, entries.field("quotes").to_numpy(), deviations
        )
        is_outlier = removal_rounds > 0
        outliers = batch.drop_columns("closes").take(group_ids[is_outlier])
        yield outliers.append_column(
            "close", pa.array(closes[is_outlier])
        ).append_column("removed_in_round", pa.array(removal_rounds[is_outlier]))


def _compute_removal_rounds(
    group_ids: np.ndarray, closes: np.ndarray, counts: np.ndarray, deviations: float
) -> np.ndarray:
    """Return the round in which each distinct close is removed, or 0 if it is kept.

    Inputs must be sorted by group. The computation is vectorised across all groups.
    """
    removal_rounds = np.zeros(len(closes), np.int32)
    active = np.arange(len(closes))
    round_number = 0
    while len(active):
        round_number += 1
        _, starts, group_index, n_distinct = np.unique(
            group_ids[active],
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        # Scaling by a power of two is lossless and prevents overflow when squaring.
        exponent = np.frexp(np.maximum.reduceat(np.abs(closes[active]), starts))[1]
        scaled = np.ldexp(closes[active], -exponent[group_index])
        weight = counts[active]
        total_weight = np.add.reduceat(weight, starts)
        distance = np.abs(
            scaled
            - (np.add.reduceat(scaled * weight, starts) / total_weight)[group_index]
        )
        stddev = np.sqrt(
            np.add.reduceat(distance**2 * weight, starts)
            / np.maximum(total_weight - 1, 1)
        )
        is_outlier = (distance > deviations * stddev[group_index]) & (
            n_distinct[group_index] > 1
        )
        removal_rounds[active[is_outlier]] = round_number
        active = active[
            ~is_outlier & np.logical_or.reduceat(is_outlier, starts)[group_index]
        ]
    return removal_rounds
