"""A versioned Parquet table with atomic partition overwrites.

Overwriting plain Parquet in place loses data if the job fails midway. Instead, each commit writes the
affected partitions to a new folder and then adds a small manifest with the location of every partition.
Readers use the latest manifest, so commits are atomic. The manifest also records the batches applied
so far, which makes replaying a batch idempotent.
"""

import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotebars.functions.times import utc_date
from quotebars.sources.folders import Folder, Journal
from quotebars.sources.tables import rebalance_for_write, empty_dataframe, sort_days


class BatchId(NamedTuple):
    """Identifies a batch by a monotonically increasing `number` within a `series`, such as a streaming query."""

    series: str
    number: int = 0


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)


def by_day(time: str) -> Column:
    """Return an expression that partitions by the UTC day of the `time` column."""
    return utc_date(time)


def by_month(time: str) -> Column:
    """Return an expression that partitions by the UTC month of `time`, for tables too small for daily files."""
    return F.trunc(utc_date(time), "month")


class VersionedTable:
    """A table optionally partitioned by `partition_expr`, a non-null date. Supports one writer at a time.

    A `private` table, such as a stream's state, is read only by its writer, so files written by this instance are
    deleted as soon as they are superseded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_expr: Column | None = None,
        private: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._part = (
            F.lit("all") if partition_expr is None else partition_expr.cast("string")
        ).alias("part")
        self._manifests = Journal(spark, f"{path}/manifests", forget=private)
        self._private = private
        self._written: set[str] = set()

    def parts(self) -> list[str]:
        """List the non-empty partitions, oldest first."""
        return sort_days(self._current().folders)

    def parts_of(self, df: DataFrame) -> list[str]:
        """List the partitions that the rows of `df` belong to."""
        return sorted(row.part for row in df.select(self._part).distinct().collect())

    def has_applied(self, batch: BatchId) -> bool:
        """Return whether `batch` has already been committed."""
        return self._current().applied.get(batch.series, -1) >= batch.number

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions, or of the whole table. Later commits do not affect the result."""
        folders = self._current().folders
        selected = sorted(
            folders if partitions is None else folders.keys() & set(partitions)
        )
        if not selected:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{folders[key]}" for key in selected]
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        batch: BatchId | None = None,
    ) -> None:
        """Overwrite `partitions`, or the whole table, with `df`. Skip the write if `batch` was already applied."""
        if batch is not None and self.has_applied(batch):
            return
        manifest = self._current()
        folder = f"data/{manifest.version + 1}-{uuid.uuid4().hex}"
        output_df = rebalance_for_write(
            df.select(*self.schema.names, self._part), "part"
        )
        output_df.write.partitionBy("part").parquet(f"{self.path}/{folder}")

        names = Folder(self.spark, f"{self.path}/{folder}").names()
        written = {
            name.removeprefix("part="): f"{folder}/{name}"
            for name in names
            if name.startswith("part=")
        }
        replaced = manifest.folders.keys() if partitions is None else set(partitions)
        unchanged = {
            partition: path
            for partition, path in manifest.folders.items()
            if partition not in replaced
        }
        if unexpected_partitions := sorted(unchanged.keys() & written.keys()):
            raise ValueError(
                f"rows fall into parts that were not to be replaced: {unexpected_partitions}"
            )
        applied_batches = (
            manifest.applied
            if batch is None
            else {**manifest.applied, batch.series: batch.number}
        )
        new_manifest = _Manifest(
            manifest.version + 1, {**unchanged, **written}, applied_batches
        )
        self._manifests.add(asdict(new_manifest))
        if self._private:
            self._written.add(folder)
            self._remove_superseded(new_manifest)

    def unused_folders(self) -> list[str]:
        """List the unreferenced data folders. A retention job may delete them once readers of old snapshots finish."""
        manifest = self._current()
        referenced = {path.split("/")[1] for path in manifest.folders.values()}
        names = Folder(self.spark, f"{self.path}/data").names()
        candidates = [
            name for name in names if int(name.partition("-")[0]) <= manifest.version
        ]
        return [
            f"{self.path}/data/{name}" for name in candidates if name not in referenced
        ]

    def _current(self) -> _Manifest:
        return _Manifest(**self._manifests.newest() or {})

    def _remove_superseded(self, manifest: _Manifest) -> None:
        superseded = self._written - {
            path.rpartition("/")[0] for path in manifest.folders.values()
        }
        for folder in superseded:
            Folder(self.spark, self.path).remove(folder)
        self._written -= superseded
