"""Stored bars can be delivered twice or sent again with new values. These operators settle which counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotebars.functions.numbers import add_volumes, is_valid_price
from quotebars.operators.skew import split_hot_keys
from quotebars.schemas import PRICE_COLUMNS, STORED_BAR_SCHEMA

BAR_KEY = ("symbol", "window_start")

_VALUE_COLUMNS = [name for name in STORED_BAR_SCHEMA.names if name not in BAR_KEY]


def get_current_bars(stored: DataFrame) -> DataFrame:
    """One row per bar of a table: that with the latest `ingest_ts`. Rows that tie on it are copies.

    There is one aggregate per column, so unused columns are never read and copies merge before the shuffle.
    """
    return stored.groupBy(*BAR_KEY).agg(*_latest_value_aggregates())


def get_priced_bars(stored: DataFrame) -> DataFrame:
    """The current bars whose close is finite and positive."""
    return get_current_bars(stored).filter(is_valid_price(F.col("close")))


def compact_bars(stored: DataFrame) -> DataFrame:
    """The current bars, with how many `copies` and distinct `versions` of each were stored."""
    crowded, others = split_hot_keys(stored, BAR_KEY)
    return _compact_in_one_shuffle(others).unionByName(_compact_hot_keys(crowded))


def replace_bars(current: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """`current` with each `rebuilt` bar `replaced` or `inserted`. Other bars keep their `action`."""
    return _merge_tables(current, rebuilt, "replaced", {})


def extend_bars(current: DataFrame, later: DataFrame) -> DataFrame:
    """`current` with the bars of `later` quotes `merged` in or `inserted`. Other bars keep their `action`."""
    merged = {
        **{
            name: F.col(f"old.{name}")
            for name in ("open", "source", "first_event_time_ms")
        },
        "high": F.greatest("old.high", "new.high"),
        "low": F.least("old.low", "new.low"),
        "volume_sum": add_volumes("old.volume_sum", "new.volume_sum"),
        "count": F.col("old.count") + F.col("new.count"),
    }
    return _merge_tables(current, later, "merged", merged)


def _compact_in_one_shuffle(stored: DataFrame) -> DataFrame:
    """Bring each bar's rows to one task, where equal rows share a rank and the highest rank counts the versions."""
    # Adding zero turns -0.0 into 0.0, as grouping by the prices does for crowded bars.
    bars = stored.withColumns({name: F.col(name) + 0.0 for name in PRICE_COLUMNS})
    ranked = bars.withColumn(
        "version",
        F.dense_rank().over(Window.partitionBy(*BAR_KEY).orderBy(*_VALUE_COLUMNS)),
    )
    counts = [
        F.count("*").alias("copies"),
        F.max("version").cast("bigint").alias("versions"),
    ]
    return ranked.groupBy(*BAR_KEY).agg(*_latest_value_aggregates(), *counts)


def _compact_hot_keys(stored: DataFrame) -> DataFrame:
    """Merge first the copies and then the versions, each before its shuffle, so that no task gets all of a bar."""
    versions = stored.groupBy(*STORED_BAR_SCHEMA.names).agg(
        F.count("*").alias("copies")
    )
    counts = [F.sum("copies").alias("copies"), F.count("*").alias("versions")]
    return versions.groupBy(*BAR_KEY).agg(*_latest_value_aggregates(), *counts)


def _latest_value_aggregates() -> list[Column]:
    return [F.max_by(name, "ingest_ts").alias(name) for name in _VALUE_COLUMNS]


def _merge_tables(
    old: DataFrame, new: DataFrame, action: str, on_match: Mapping[str, Column]
) -> DataFrame:
    """Join two tables with one row per bar. A match takes `on_match` and otherwise the new values."""
    old = old.withColumn("present", F.lit(True))
    new = new.withColumn("present", F.lit(True))
    only_old = F.col("new.present").isNull()
    only_new = F.col("old.present").isNull()

    def choose(name: str, inserted: Column, matched: Column) -> Column:
        return (
            F.when(only_old, F.col(f"old.{name}"))
            .when(only_new, inserted)
            .otherwise(matched)
            .alias(name)
        )

    values = [
        choose(name, F.col(f"new.{name}"), on_match.get(name, F.col(f"new.{name}")))
        for name in _VALUE_COLUMNS
    ]
    return (
        old.alias("old")
        .join(new.alias("new"), list(BAR_KEY), "full")
        .select(*BAR_KEY, *values, choose("action", F.lit("inserted"), F.lit(action)))
    )
