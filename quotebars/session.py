"""Helpers for the Spark session and the shared checkpoint directory for data that must survive executor loss."""

import atexit
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Self

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def build_session(
    app_name: str = "quotebars", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for these jobs. None of the settings affect results."""
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Unlike the default encoding, this one has statistics, so time filters can skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Prevent checkpoints from accumulating in long-running jobs.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Each streaming query has its own session. These two settings let them share the codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Capturing the Python call site of each column expression costs more than building the expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(overrides or {}),
    }
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    if (
        _is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. A local session without it gets one that lasts as long as it does."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="quotebars-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_run_id(name: str) -> str:
    """Generate a unique application ID prefixed with `name`."""
    return f"{name}-{uuid.uuid4().hex}"


def get_app_folder(spark: SparkSession, app_id: str) -> str:
    """Return the directory where application `app_id` persists its progress and state between runs."""
    return f"{get_checkpoint_root(spark)}/quotebars/{app_id}"


def new_temp_path(spark: SparkSession, name: str) -> str:
    """Generate a unique path under the shared checkpoint directory."""
    return get_app_folder(spark, new_run_id(name))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate the lineage with a reliable checkpoint, which survives executor loss."""
    checkpoint_dir = get_checkpoint_root(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


class ScratchDir:
    """A temporary directory for intermediate tables, deleted when its `with` block or the application exits."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._folder = new_temp_path(spark, name)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def land(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as a Parquet table in this directory and read it back."""
        path = f"{self._folder}/{new_run_id('table')}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


def land(rows: DataFrame, name: str) -> DataFrame:
    """Materialize `rows` like `checkpoint`, but as Parquet, which provides column pruning and size statistics."""
    return ScratchDir(rows.sparkSession, name).land(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the `with` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings inside the `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_with_conf(
    spark: SparkSession,
    settings: Mapping[str, str],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Return `read_fn`'s result as a DataFrame in `spark`, with `settings` pinned to its source and `spark.conf` unchanged.

    A file stream rereads its originating session's config on every micro-batch, long after any `configured` block exits.
    """
    source_session = spark.newSession()
    view_name = f"source_{uuid.uuid4().hex}"
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - source_session.conf.getAll.items():
        source_session.conf.set(key, value)
    read_fn(source_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], None]]
) -> None:
    """Run independent actions concurrently to keep the cluster busy. A failure is raised after all have finished."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so the module does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
