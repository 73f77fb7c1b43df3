"""Append-only tables, stored as plain Parquet partitioned by UTC day or accessed through JDBC."""

import secrets
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotebars.functions.arrays import array_literal
from quotebars.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND, utc_date
from quotebars.schemas import DATE, STRING, build_schema
from quotebars.sources.folders import Folder

_JDBC_RANGE_OPTIONS = ("partitionColumn", "lowerBound", "upperBound")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser recognises as empty."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def sort_days(days: Iterable[str]) -> list[str]:
    """Sort Spark-formatted date strings chronologically. Spark prefixes years beyond 9999 with `+`."""
    return sorted(days, key=lambda day: (day.startswith("+"), day))


def list_day_partitions(folder: Folder) -> list[str]:
    """List the `day=` partition values in `folder`, oldest first."""
    return sort_days(
        name.removeprefix("day=") for name in folder.names() if name.startswith("day=")
    )


def append_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that appends files to a folder.

    Hadoop stages output under the attempt id, which defaults to 0, and commits everything it finds there.
    A random id prevents this write from committing files left behind by a crashed job.
    """
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )


def rebalance_for_write(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Rebalance and sort `df` for a write partitioned by `partition_cols`.

    Rebalancing coalesces small partitions into few files and splits large ones across tasks. Sorting by
    symbol lets a query for one symbol skip most of each file.
    """
    sort_cols = [name for name in ("symbol", "window_start") if name in df.columns]
    return df.hint("rebalance", *partition_cols).sortWithinPartitions(
        *partition_cols, *sort_cols
    )


class AppendTable(ABC):
    """An append-only table partitioned by the UTC day of its `time` column. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, schema: StructType, time: str) -> None:
        self.spark = spark
        self.schema = schema
        self.time = time

    @abstractmethod
    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the rows for the given `YYYY-MM-DD` days, or all rows by default."""

    @abstractmethod
    def read_latest_day(self) -> DataFrame:
        """Read the rows for the latest day without scanning other days."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""

    def append_new(
        self, df: DataFrame, key_cols: Sequence[str], ts_col: str | None = None
    ) -> None:
        """Deduplicate `df` on `key_cols` and append only new keys, making retried or resumed writes idempotent.

        Keys are checked against the table itself, so duplicates of any age are detected. Rows with the same key must
        have the same day and `ts_col` value, because only that range of the table is scanned. `df` is evaluated twice.
        """
        ts_col = ts_col or self.time
        days, start, end = df.agg(
            F.collect_set(self._day().cast("string")),
            F.unix_micros(F.min(ts_col)),
            F.unix_micros(F.max(ts_col)),
        ).first()
        if days:
            deduplicated = df.select(*self.schema.names).dropDuplicates(list(key_cols))
            self.append(
                deduplicated.join(
                    self.read_span(days, ts_col, start, end),
                    list(key_cols),
                    "left_anti",
                )
            )

    def read_span(
        self, days: Iterable[str], ts_col: str, start_micros: int, end_micros: int
    ) -> DataFrame:
        """Read the rows for the given days whose `ts_col` is within an inclusive range of epoch microseconds."""
        bounds = (
            F.timestamp_micros(F.lit(micros)) for micros in (start_micros, end_micros)
        )
        return self.read(days).filter(F.col(ts_col).between(*bounds))

    def _day(self) -> Column:
        return utc_date(self.time)


class DayPartitionedTable(AppendTable):
    """Parquet files under `path/day=YYYY-MM-DD`, readable by any engine."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time: str
    ) -> None:
        super().__init__(spark, schema, time)
        self.path = path

    def days(self) -> list[str]:
        """List the days that have rows, oldest first, without reading any data."""
        return list_day_partitions(Folder(self.spark, self.path))

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        folder = Folder(self.spark, self.path)
        if days is None:
            paths = [self.path] if folder.exists() else []
        else:
            paths = [
                f"{self.path}/day={day}"
                for day in sorted(set(days).intersection(self.days()))
            ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(build_schema(self.schema, day=DATE)).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).drop("day")

    def read_latest_day(self) -> DataFrame:
        return self.read(self.days()[-1:])

    def append(self, df: DataFrame) -> None:
        output_df = df.select(*self.schema.names, self._day().alias("day"))
        append_writer(rebalance_for_write(output_df, "day")).partitionBy("day").parquet(
            self.path
        )


class JdbcTable(AppendTable):
    """An existing database table. `options` are Spark JDBC options, such as `url` and `user`.

    Unless `partitionColumn` is set, reads are split into `numPartitions` ranges of `time`, by default one per core.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        time: str,
        options: Mapping[str, str],
    ) -> None:
        super().__init__(spark, schema, time)
        self._options = {**options, "dbtable": name}

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        if days is None:
            return self._read_days(*self._stored_day_numbers())
        dates = array_literal(sorted(days), STRING).cast("array<date>")
        first, last = (
            self.spark.range(1)
            .select(*map(F.unix_date, (F.array_min(dates), F.array_max(dates))))
            .first()
        )
        return self._read_days(first, last).filter(F.array_contains(dates, self._day()))

    def read_latest_day(self) -> DataFrame:
        _, last_day = self._stored_day_numbers()
        return self._read_days(last_day, last_day)

    def append(self, df: DataFrame) -> None:
        df.select(*self.schema.names).write.format("jdbc").options(
            **self._options
        ).mode("append").save()

    def _stored_day_numbers(self) -> tuple[int | None, int | None]:
        """Return the first and last stored dates as epoch days, pushing the aggregation down to the database."""
        query = f"(SELECT MIN({self.time}) AS earliest, MAX({self.time}) AS latest FROM {self._options['dbtable']}) t"
        base_options = {
            key: value
            for key, value in self._options.items()
            if key not in _JDBC_RANGE_OPTIONS
        }
        bounds = self.spark.read.load(
            format="jdbc", **base_options | {"dbtable": query}
        )
        return bounds.select(
            *[
                F.unix_date(utc_date(F.col(name).cast("timestamp")))
                for name in bounds.columns
            ]
        ).first()

    def _read_days(self, first: int | None, last: int | None) -> DataFrame:
        if first is None:
            return empty_dataframe(self.spark, self.schema)
        start, end = (
            F.timestamp_micros(F.lit(day * SECONDS_PER_DAY * MICROS_PER_SECOND))
            for day in (first, last + 1)
        )
        bounds = (
            self.spark.range(1).select(start.cast("string"), end.cast("string")).first()
        )
        range_options = dict(
            zip(_JDBC_RANGE_OPTIONS, (self.time, *bounds), strict=True)
        )
        options = {
            "numPartitions": self.spark.sparkContext.defaultParallelism,
            **range_options,
            **self._options,
        }
        df = self.spark.read.load(format="jdbc", **options)
        typed_df = df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        # Use a simple range predicate so that it can be pushed down to the database.
        return typed_df.filter((F.col(self.time) >= start) & (F.col(self.time) < end))
