"""Start and await the queries of a streaming application."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotebars.session import get_app_folder, configured
from quotebars.sources.folders import Folder
from quotebars.sources.topics import FolderTopic, Topic
from quotebars.sources.versioned import BatchId

_POLL_INTERVAL_SECONDS = 1

# Spark's default state store keeps all state on the heap, where a backlog of open windows would not fit.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamApp:
    """A group of streaming queries whose checkpoints and state are stored in the shared folder, under `app_id`.

    With a trigger `interval` such as `"10 seconds"`, queries run until stopped. Without one, they process the
    available input and terminate, which suits a scheduled run. State is stored in RocksDB unless the session
    configures another state store.
    """

    spark: SparkSession
    app_id: str
    interval: str | None = None

    def path(self, name: str) -> str:
        """Return the path of `name` within this application's folder."""
        return f"{get_app_folder(self.spark, self.app_id)}/{name}"

    def publish(self, name: str, messages: DataFrame, topic: Topic) -> StreamingQuery:
        """Start or resume the query called `name`, which appends a stream of messages to `topic`."""
        return self._start(
            name,
            topic.writer(messages),
            topic.path if isinstance(topic, FolderTopic) else None,
        )

    def write_parquet(
        self, name: str, stream: DataFrame, folder: str
    ) -> StreamingQuery:
        """Start or resume the query called `name`, which appends a stream to `folder` exactly once."""
        return self._start(
            name, stream.writeStream.format("parquet").option("path", folder), folder
        )

    def for_each_delivery(
        self,
        name: str,
        stream: DataFrame,
        handler: Callable[[DataFrame, BatchId], None],
        owned: str | None = None,
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch and its `BatchId`. The last micro-batch is replayed after a failure.

        `owned` is an output folder that records those batch ids, so no other query may write to it.
        """
        series = f"{self.app_id}/{name}"
        return self._start(
            name,
            stream.writeStream.foreachBatch(
                lambda df, n: handler(df, BatchId(series, n))
            ),
            owned,
        )

    def _start(
        self, name: str, writer: DataStreamWriter, owned: str | None
    ) -> StreamingQuery:
        checkpoint_path = self.path(f"progress/{name}")
        # A new query's batch ids start at 0, so a previously used output folder would silently skip them as replays.
        if (
            owned
            and not Folder(self.spark, checkpoint_path).exists()
            and Folder(self.spark, owned).names()
        ):
            raise FileExistsError(
                f"{owned} was not written by the application {self.app_id!r}; choose a new folder"
            )
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        named_writer = writer.queryName(f"{self.app_id}/{name}").trigger(**trigger)
        defaults = {
            key: value
            for key, value in _ROCKSDB_STATE_CONF.items()
            if self.spark.conf.get(key, None) is None
        }
        with configured(self.spark, defaults):
            return named_writer.option("checkpointLocation", checkpoint_path).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query
                for query in running
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
