"""Helpers for adding columns that are expensive to compute."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each only once regardless of downstream use.

    Predicate pushdown inlines projected expressions into filters, which could, for example, reparse a payload
    for every field the filter references. Spark does not inline generators, so the columns are wrapped in one.
    """
    computed = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(
        *[name for name in df.columns if name not in columns],
        F.inline(F.array(computed))
    )
