"""Topics: append-only logs of keyed text messages, stored in a folder or in Kafka.

Published rows require `seq`, `msg_key`, `raw` and `record_ts`. `seq` defines the message order, because parallel
writers do not preserve row order.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Literal, Protocol, get_args
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quotebars.functions.text import decode_utf8
from quotebars.operators.partitioning import partition_by_symbol
from quotebars.schemas import MESSAGE_SCHEMA, TOPIC_POSITION_SCHEMA, TOPIC_RECORD_SCHEMA
from quotebars.sources.folders import Folder
from quotebars.sources.tables import append_writer

KafkaOrder = Literal["offset", "header"]

_MAX_KAFKA_PARTITIONS = 2**16


class Topic(Protocol):
    """The interface that jobs use to read from and write to a topic."""

    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available messages with `schemas.MESSAGE_SCHEMA`."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages with `schemas.MESSAGE_SCHEMA`."""

    def stream_records(self, spark: SparkSession) -> DataFrame:
        """Stream binary records, including partition and offset, with `schemas.TOPIC_RECORD_SCHEMA`."""

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of messages."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Streaming writes are exactly-once, and extra columns are preserved.

    A stream reads a backlog in one micro-batch unless `files_per_delivery` is set. Setting it bounds the state size,
    but lets the watermark advance between files, so more quotes can be late.
    """

    path: str
    files_per_delivery: int | None = None

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def read(
        self, spark: SparkSession, schema: StructType = MESSAGE_SCHEMA
    ) -> DataFrame:
        return spark.read.schema(schema).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        options = (
            {"maxFilesPerTrigger": self.files_per_delivery}
            if self.files_per_delivery
            else {}
        )
        return (
            spark.readStream.schema(MESSAGE_SCHEMA)
            .options(**options)
            .parquet(self.path)
        )

    def stream_records(self, spark: SparkSession) -> DataFrame:
        return self.stream(spark).select(
            F.lit(self.name).alias("topic"),
            "topic_partition",
            F.col("seq").alias("topic_offset"),
            "record_ts",
            F.col("msg_key").cast("binary"),
            F.col("raw").cast("binary").alias("msg_value"),
        )

    def publish(self, messages: DataFrame) -> None:
        if Folder(messages.sparkSession, self.path).has("_spark_metadata"):
            raise ValueError(
                f"{self.path} belongs to a stream; its readers would not see a batch's files"
            )
        append_writer(_with_partition(messages)).parquet(self.path)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            _with_partition(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through Spark's connector. Writes are at-least-once.

    Messages are partitioned by symbol and sent in `seq` order. The partition count is fetched from the broker unless
    `partitions` is set. `order` selects whether readers derive the topic-wide order from offsets or from `seq`
    headers. `options`, such as `kafka.client.id` or `maxOffsetsPerTrigger`, are passed to the connector unchanged.
    """

    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partitions: int | None = None
    order: KafkaOrder = "offset"

    def read(self, spark: SparkSession) -> DataFrame:
        return messages_from_kafka(
            spark.read.load(format="kafka", **self.read_options(spark)), self.order
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return messages_from_kafka(
            spark.readStream.load(format="kafka", **self.read_options(spark)),
            self.order,
        )

    def stream_records(self, spark: SparkSession) -> DataFrame:
        return records_from_kafka(
            spark.readStream.load(format="kafka", **self.read_options(spark))
        )

    def publish(self, messages: DataFrame) -> None:
        num_partitions = self.partitions or self._count_partitions(
            messages.sparkSession
        )
        messages_to_kafka(messages, num_partitions).write.format("kafka").options(
            **self.write_options()
        ).save()

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        # A streaming DataFrame cannot be sorted, but each micro-batch can.
        resolved_topic = replace(
            self,
            partitions=self.partitions or self._count_partitions(messages.sparkSession),
        )
        return messages.writeStream.foreachBatch(
            lambda batch_df, _: resolved_topic.publish(batch_df)
        )

    def read_options(self, spark: SparkSession) -> dict[str, str]:
        """Return connector options that read from the earliest offsets and split large partitions across tasks."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return connector options for writing to the topic."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }

    def _count_partitions(self, spark: SparkSession) -> int:
        properties = spark._jvm.java.util.Properties()
        for key, value in self.write_options().items():
            if key.startswith("kafka."):
                properties.setProperty(key.removeprefix("kafka."), value)
        admin = spark._jvm.org.apache.kafka.clients.admin.AdminClient.create(properties)
        try:
            return (
                admin.describeTopics([self.name])
                .allTopicNames()
                .get()[self.name]
                .partitions()
                .size()
            )
        finally:
            admin.close()


def open_topic(
    uri: str,
    kafka_options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> Topic:
    """The topic at `kafka://host:port[,host:port]/name[?partitions=8&order=header]`; any other address is a folder."""
    if not uri.startswith("kafka://"):
        return FolderTopic(uri, max_files_per_trigger)
    location, _, query = uri.removeprefix("kafka://").partition("?")
    (brokers, _, name), params = location.partition("/"), dict(parse_qsl(query))
    num_partitions = params.pop("partitions", None)
    order = params.pop("order", "offset")
    if not brokers or not name or params or order not in get_args(KafkaOrder):
        raise ValueError(
            f"expected kafka://brokers/topic[?partitions=N&order=offset|header], got {uri!r}"
        )
    return KafkaTopic(
        brokers,
        name,
        kafka_options or {},
        int(num_partitions) if num_partitions else None,
        order,
    )


def to_text_records(records: DataFrame) -> DataFrame:
    """Decode binary topic records to `schemas.TEXT_RECORD_SCHEMA`."""
    decoded_cols = [
        decode_utf8(F.col("msg_key")).alias("msg_key"),
        decode_utf8(F.col("msg_value")).alias("raw"),
    ]
    return records.select(*TOPIC_POSITION_SCHEMA.names, *decoded_cols)


def records_from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to `schemas.TOPIC_RECORD_SCHEMA`."""
    return kafka_df.select(
        "topic", "partition", "offset", "timestamp", "key", "value"
    ).toDF(*TOPIC_RECORD_SCHEMA.names)


def messages_from_kafka(kafka_df: DataFrame, order: KafkaOrder = "offset") -> DataFrame:
    """Convert Kafka connector rows to `schemas.MESSAGE_SCHEMA`, with `seq` comparable across producers.

    `offset` orders by offset, then partition, which is correct as long as each symbol stays in one partition.
    `header` orders by the `seq` header, which also works across partitions but must be present on every message.
    """
    seq = F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")
    if order == "header":
        header = F.get(F.filter("headers", lambda entry: entry["key"] == "seq"), 0)[
            "value"
        ]
        missing_header_error = F.raise_error(
            "a message has no seq header; read this topic with order=offset"
        )
        seq = F.coalesce(header.cast("string").try_cast("bigint"), missing_header_error)
    decoded_cols = [decode_utf8(F.col(name)) for name in ("key", "value")]
    return kafka_df.select(seq, "partition", *decoded_cols, "timestamp").toDF(
        *MESSAGE_SCHEMA.names
    )


def messages_to_kafka(messages: DataFrame, num_partitions: int) -> DataFrame:
    """Convert messages to Kafka connector rows. The connector cannot set `record_ts`; Kafka uses the send time.

    Messages with a `topic_offset` keep their assigned partition. Others are partitioned by symbol rather than key,
    since they may all share one key, often the empty one. One task writes each partition so that offsets follow `seq`.
    """
    has_offset = "topic_offset" in messages.columns
    seq_header = F.struct(
        F.lit("seq").alias("key"),
        F.col("seq").cast("string").cast("binary").alias("value"),
    )
    return (
        messages.withColumn(
            "partition",
            (
                F.col("topic_partition")
                if has_offset
                else partition_by_symbol(num_partitions)
            ),
        )
        .repartitionById(num_partitions, "partition")
        .sortWithinPartitions("seq")
        .select("partition", "msg_key", "raw", F.array(seq_header))
        .toDF("partition", "key", "value", "headers")
    )


def _with_partition(messages: DataFrame) -> DataFrame:
    return (
        messages
        if "topic_partition" in messages.columns
        else messages.withColumn("topic_partition", F.lit(0))
    )
