"""End-to-end pipeline: producer, aggregator and loader, connected by file-based topics."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from quotebars.jobs.publishing import publish_responses
from quotebars.settings import (
    DAILY_TOPIC,
    DAY,
    DEAD_LETTER_TOPIC,
    MINUTE,
    MINUTE_TOPIC,
    TOPIC_TABLES,
)
from quotebars.sources.topics import FolderTopic
from quotebars.streaming.aggregator import start_aggregator
from quotebars.streaming.app import StreamApp, await_all
from quotebars.streaming.loader import Warehouse, open_warehouse, start_loader


def run_pipeline(
    responses: DataFrame,
    app_id: str,
    output_dir: str,
    watchlists: DataFrame | None = None,
    now: datetime | None = None,
) -> Warehouse:
    """Process new feed responses and load the results into the serving tables under `output_dir`.

    Open bars remain in the application's streaming state, and a later call with the same `app_id` and
    `output_dir` resumes from that state.
    """
    spark = responses.sparkSession
    app = StreamApp(spark, app_id)
    quotes_topic = FolderTopic(f"{output_dir}/topics/quotes")
    output_topics = {
        name: FolderTopic(f"{output_dir}/topics/{name}") for name in TOPIC_TABLES
    }
    warehouse = open_warehouse(spark, f"{output_dir}/tables")

    publish_responses(responses, quotes_topic, f"{output_dir}/skipped", watchlists)
    bar_topics = {MINUTE: output_topics[MINUTE_TOPIC], DAY: output_topics[DAILY_TOPIC]}
    await_all(
        *start_aggregator(
            app,
            quotes_topic.stream(spark),
            bar_topics,
            output_topics[DEAD_LETTER_TOPIC],
            now=now,
        )
    )
    records = reduce(
        DataFrame.unionByName,
        [topic.stream_records(spark) for topic in output_topics.values()],
    )
    await_all(start_loader(app, records, warehouse))
    return warehouse
