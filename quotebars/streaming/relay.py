"""Publish micro-batches with batch writes, without duplicating messages on retry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotebars.sources.folders import Journal
from quotebars.sources.topics import Topic
from quotebars.sources.versioned import BatchId
from quotebars.streaming.app import StreamApp


class IdempotentPublisher:
    """Journals each micro-batch before publishing it. Only retried batches are deduplicated against the topic."""

    def __init__(self, app: StreamApp, name: str, topic: Topic) -> None:
        self._journal = Journal(app.spark, app.path(f"begun/{name}"), forget=True)
        self._topic = topic
        self._again = False

    def last_note(self) -> dict:
        """Return the journal entry of the most recently started micro-batch, or an empty dict."""
        return self._journal.newest() or {}

    def begin(self, batch_id: BatchId, **metadata: int | None) -> dict:
        """Journal the metadata that all attempts at `batch_id` must share, and return the first attempt's entry."""
        self._again = self.last_note().get("delivery") == batch_id.number
        if not self._again:
            self._journal.add({"delivery": batch_id.number, **metadata})
        return self.last_note()

    def publish(self, messages: DataFrame, identity: Column) -> None:
        """Publish the micro-batch's messages. On a retry, skip those whose `identity` is already in the topic."""
        if self._again:
            # Ensure the topic exists: the previous attempt may have failed before creating it.
            self._topic.publish(messages.limit(0))
            published_keys = self._topic.read(messages.sparkSession).select(
                identity.alias("sent")
            )
            messages = messages.join(
                published_keys, identity == F.col("sent"), "left_anti"
            )
        self._topic.publish(messages)
