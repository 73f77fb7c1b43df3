"""A cutoff timestamp that can be updated between the micro-batches of a running stream."""

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quotebars.session import ScratchDir
from quotebars.sources.folders import Journal


class CutoffTable(ScratchDir):
    """A single-timestamp table that a stream rereads for each micro-batch. A literal would be fixed at query start.

    Spark pushes predicates on the cutoff down to Parquet scans, so non-matching row groups are skipped.
    """

    def __init__(self, spark: SparkSession, micros: int) -> None:
        super().__init__(spark, "cutoff")
        self._journal = Journal(spark, self._folder, forget=True)
        self._journal.add({"micros": micros})
        self._table = spark.read.schema("micros bigint").json(self._folder)

    def instant(self) -> Column:
        """Return a scalar subquery for the cutoff in effect when a micro-batch is planned."""
        return self._table.select(F.timestamp_micros("micros")).scalar()

    def move(self, micros: int) -> None:
        """Update the cutoff for subsequent micro-batches."""
        self._journal.add({"micros": micros})
        # Spark caches a table's file listing until it is refreshed, and refreshTable requires a named table or view.
        catalog = self._table.sparkSession.catalog
        view_name = f"cutoff_{uuid.uuid4().hex}"
        self._table.createTempView(view_name)
        catalog.refreshTable(view_name)
        catalog.dropTempView(view_name)
