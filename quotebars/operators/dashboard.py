"""Queries over stored bars for the dashboard panels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotebars.functions.numbers import rounded_percent_change, sum_volumes
from quotebars.functions.times import floor_time, utc_date
from quotebars.operators.skew import join_lookup
from quotebars.settings import LEADERBOARD_SIZE, DAY, HOUR, Grain


def series(bars: DataFrame, symbol: str, measure: str) -> DataFrame:
    """Return one symbol's full `measure` time series, oldest first. `symbol` is a literal, never parsed as SQL."""
    points = (
        bars.filter(F.col("symbol") == F.lit(symbol))
        .select("window_start", measure)
        .toDF("time", "value")
    )
    # The secondary sort key avoids skew by spreading a heavily duplicated window across tasks.
    return points.orderBy("time", F.spark_partition_id())


def list_symbols(bars: DataFrame) -> DataFrame:
    """Return the distinct symbols in `bars`, in code-point order."""
    return bars.select("symbol").distinct().orderBy("symbol")


def get_latest_day(bars: DataFrame) -> DataFrame:
    """Return one row with `day_start`, the start of the latest UTC day on which any symbol has a bar."""
    return bars.agg(floor_time(F.max("window_start"), DAY.seconds).alias("day_start"))


def filter_latest_day(bars: DataFrame) -> DataFrame:
    """Filter bars to the latest day. Predicate pushdown lets the Parquet reader skip older row groups."""
    return bars.filter(F.col("window_start") >= get_latest_day(bars).scalar())


def volume_by_symbol(bars: DataFrame) -> DataFrame:
    """Aggregate total volume, bar count and quote count per symbol and UTC day, without deduplicating."""
    return bars.groupBy("symbol", utc_date("window_start").alias("day")).agg(
        sum_volumes(F.coalesce("volume_sum", F.lit(0))).alias("total_volume"),
        F.count("*").alias("bars"),
        F.sum("count").alias("quotes"),
    )


def change_by_symbol(bars: DataFrame) -> DataFrame:
    """Compute the open-to-close percent change per symbol and UTC day, using each window's latest version."""
    return (
        bars.groupBy("symbol", utc_date("window_start").alias("day"))
        .agg(
            F.max_by(
                "open", F.struct(-F.unix_micros("window_start"), "ingest_ts")
            ).alias("first_open"),
            F.max_by("close", F.struct("window_start", "ingest_ts")).alias(
                "last_close"
            ),
        )
        .withColumn(
            "pct_change",
            rounded_percent_change(F.col("first_open"), F.col("last_close")),
        )
    )


def top_volumes(bars: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the latest day's top symbols by volume, in descending order."""
    return (
        volume_by_symbol(filter_latest_day(bars))
        .orderBy(*_ranking_order("total_volume"))
        .limit(size)
    )


def top_movers(bars: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the latest day's top symbols by signed percent change, descending. Large losses rank low."""
    return (
        change_by_symbol(filter_latest_day(bars))
        .orderBy(*_ranking_order("pct_change"))
        .limit(size)
    )


def build_leaderboards(totals: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the symbols on each day's volume or mover leaderboard, with their exact ranks on both.

    `totals` has one row per `day` and `symbol`, with `total_volume` and `pct_change`. Ranking every row
    with a window would put a whole day in one task. Instead, each task contributes its local top N, and
    the few leaders are then ranked by counting the rows that outrank them.
    """
    rank_measures = {"volume_rank": "total_volume", "mover_rank": "pct_change"}
    entry = F.struct("symbol", *rank_measures.values())
    leaderboards = [
        totals.withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("day").orderBy(*_ranking_order(measure))
            ),
        )
        .filter(F.col("place") <= size)
        .select("day", entry.alias("leader"))
        for measure in rank_measures.values()
    ]
    leaders = (
        leaderboards[0]
        .union(leaderboards[1])
        .groupBy("day")
        .agg(F.collect_set("leader").alias("leaders"))
    )
    return (
        join_lookup(totals, leaders, ["day"])
        .withColumn("leader", F.explode("leaders"))
        .groupBy("day", "leader")
        .agg(
            *[
                (F.count_if(_outranks_leader(measure)) + 1).cast("int").alias(rank)
                for rank, measure in rank_measures.items()
            ]
        )
        .select("day", "leader.*", *rank_measures)
    )


def build_daily_leaderboards(
    daily_bars: DataFrame, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Build each day's volume and mover leaderboards from deduplicated daily bars."""
    totals = daily_bars.select(
        utc_date("window_start").alias("day"),
        "symbol",
        F.col("volume_sum").alias("total_volume"),
        rounded_percent_change(F.col("open"), F.col("close")).alias("pct_change"),
    )
    return build_leaderboards(totals, size)


def downsample_closes(bars: DataFrame, grain: Grain = HOUR) -> DataFrame:
    """Downsample deduplicated bars to the first, last, lowest and highest close per symbol and period.

    A line through these points looks like the full series when a period is one pixel wide (M4; Jugel
    et al., 2014). Ties on close are broken by earliest time.
    """
    time = F.col("window_start")
    value = F.col("close")
    point = F.struct(time.alias("time"), value.alias("value"))
    m4_points = [
        F.min(point),
        F.max(point),
        *[F.min_by(point, F.struct(key, time)) for key in (value, -value)],
    ]
    return (
        bars.groupBy("symbol", floor_time(time, grain.seconds))
        .agg(F.array_distinct(F.array(*m4_points)).alias("points"))
        .select("symbol", F.inline("points"))
    )


def _ranking_order(measure: str) -> list[Column]:
    return [F.col(measure).desc_nulls_last(), F.col("symbol").asc()]


def _outranks_leader(measure: str) -> Column:
    value = F.col(measure)
    leader_value = F.col(f"leader.{measure}")
    wins_tie = value.eqNullSafe(leader_value) & (
        F.col("symbol") < F.col("leader.symbol")
    )
    return (
        (value > leader_value) | (value.isNotNull() & leader_value.isNull()) | wins_tie
    )
