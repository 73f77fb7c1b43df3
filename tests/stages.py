"""Test helpers for inspecting Spark stages and shuffles."""

import io
import re
from contextlib import contextmanager, redirect_stdout
from unittest import mock

from pyspark import TaskContext
from pyspark.sql import DataFrameWriter


@contextmanager
def stage_sizes(spark):
    """Yield a list that is populated on exit with the task count of each stage started in the block, by any thread."""
    start_stage_id = _run_marker_stage(spark)
    task_counts = []
    yield task_counts
    stages = map(
        spark.sparkContext.statusTracker().getStageInfo,
        range(start_stage_id + 1, _run_marker_stage(spark)),
    )
    task_counts += [stage.numTasks for stage in stages if stage]
    assert task_counts


@contextmanager
def shuffled_columns():
    """Yield a list that collects the column names of each shuffle planned for a Parquet write inside the block."""
    shuffles = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        with redirect_stdout(io.StringIO()) as plan:
            writer._df.explain("formatted")
        exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan.getvalue())
        shuffles.extend(
            set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
        )
        original_parquet(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", parquet_spy):
        yield shuffles


def _run_marker_stage(spark):
    return (
        spark.sparkContext.parallelize([0], 1)
        .map(lambda _: TaskContext.get().stageId())
        .first()
    )
