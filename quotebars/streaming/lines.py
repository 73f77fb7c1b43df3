"""Streaming line producer that publishes each new file in a watched directory once."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotebars.session import cached, read_with_conf
from quotebars.sources.folders import escape_glob
from quotebars.sources.lines import (
    open_lines,
    check_no_hidden_files,
    small_file_settings,
    with_small_file_text,
)
from quotebars.sources.topics import Topic
from quotebars.sources.versioned import BatchId
from quotebars.streaming.app import StreamApp
from quotebars.streaming.relay import IdempotentPublisher

FILES_PER_DELIVERY = 10_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_line_publisher(
    app: StreamApp,
    input_dir: str,
    topic: Topic,
    key: str = "",
    deliveries: DataFrame | None = None,
    skip_hidden: bool = False,
) -> StreamingQuery:
    """Publish the non-empty lines of each new file under `input_dir`, searched recursively; see `open_lines`.

    Files must be complete when they appear and are tracked by path, regardless of modification time. Each micro-batch's
    sequence numbers are offset by the current time in nanoseconds. Data under a name starting with `_` or `.` fails the
    stream, unless `skip_hidden` is set to treat such files as in-progress uploads. After a crash, duplicates in a Kafka
    topic are avoided only if the topic is read using its headers.
    """
    spark = app.spark
    publisher = IdempotentPublisher(app, "lines", topic)

    def validate_file_names() -> None:
        if not skip_hidden:
            check_no_hidden_files(spark, input_dir)

    def publish_batch(files_df: DataFrame, batch_id: BatchId) -> None:
        # Without a trigger interval the input files are fixed at startup, so the initial check covers all micro-batches.
        if app.interval is not None:
            validate_file_names()
        with cached(files_df):
            file_count, unread_paths = files_df.agg(
                F.count("*"), F.collect_list(F.when(F.isnull("text"), F.col("path")))
            ).first()
            if file_count:
                after_seq = publisher.begin(batch_id, after_seq=time.time_ns())[
                    "after_seq"
                ]
                with open_lines(
                    spark, input_dir, deliveries, unread_paths, texts=files_df
                ) as lines:
                    messages = lines.withColumns(
                        {"seq": F.col("seq") + after_seq, "msg_key": F.lit(key)}
                    )
                    publisher.publish(messages, identity=F.col("seq"))

    def read_file_stream(session: SparkSession) -> DataFrame:
        options = {
            "recursiveFileLookup": True,
            "maxFileAge": "1000000d",
            "maxFilesPerTrigger": FILES_PER_DELIVERY,
        }
        return with_small_file_text(
            session.readStream.load(
                escape_glob(input_dir), "binaryFile", _BINARY_FILE_SCHEMA, **options
            )
        )

    validate_file_names()
    return app.for_each_delivery(
        "lines",
        read_with_conf(spark, small_file_settings(spark), read_file_stream),
        publish_batch,
    )
