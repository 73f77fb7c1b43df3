"""Remove duplicates caused by producer retries from the message stream."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotebars.functions.json_text import to_json_object
from quotebars.functions.numbers import LONG_MIN
from quotebars.functions.text import digest
from quotebars.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND
from quotebars.session import cached, register_pickle_by_value
from quotebars.sources.topics import Topic
from quotebars.sources.versioned import BatchId
from quotebars.streaming.app import StreamApp
from quotebars.streaming.clock import with_watermarked_clock
from quotebars.streaming.cutoff import CutoffTable
from quotebars.streaming.relay import IdempotentPublisher

register_pickle_by_value(__name__)


def start_resend_filter(
    app: StreamApp,
    messages: DataFrame,
    topic: Topic,
    horizon_seconds: int = SECONDS_PER_DAY,
) -> StreamingQuery:
    """Deduplicate messages on `msg_key`, `raw` and `record_ts`, and publish them to `topic`.

    Message digests are kept in state for `horizon_seconds`, measured by `record_ts`. The horizon only bounds that state:
    a message that is older on arrival is still published, though it may duplicate one that has been evicted.

    Streaming deduplication has no map-side step, so each task deduplicates locally before the shuffle. This stops a
    producer stuck in a retry loop from overloading the single task that holds its message's state.

    Streaming deduplication also drops messages older than the horizon, so those go through a bypass branch. That branch
    pushes its timestamp filter down to the source, skipping Parquet row groups whose statistics rule out old messages.
    """
    publisher = IdempotentPublisher(app, "resends", topic)
    record_micros = F.unix_micros("record_ts")
    content_hash = digest(to_json_object("msg_key", "raw", record_micros))
    retention_micros = horizon_seconds * MICROS_PER_SECOND
    cutoff = CutoffTable(
        app.spark, _bypass_until(publisher.last_note(), retention_micros)
    )

    def publish_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            horizon, latest_micros = (
                publisher.last_note().get(name, LONG_MIN)
                for name in ("next_horizon", "latest")
            )
            next_horizon, latest_micros, bypass_count = batch_df.agg(
                F.greatest(F.max(record_micros) - retention_micros, F.lit(horizon)),
                F.greatest(F.max(record_micros), F.lit(latest_micros)),
                F.count_if(~F.col("filtered")),
            ).first()
            metadata = publisher.begin(
                batch_id,
                horizon=horizon,
                next_horizon=next_horizon,
                latest=latest_micros,
            )
            # Spark's watermark never exceeds this horizon, so no newer message has been dropped as late.
            output_df = batch_df.filter(
                F.col("filtered") & (record_micros > metadata["horizon"])
            ).drop("filtered")
            if bypass_count:
                late_df = batch_df.filter(
                    ~F.col("filtered") & (record_micros <= metadata["horizon"])
                ).drop("filtered")
                deduped_late_df = (
                    late_df.groupBy(content_hash)
                    .agg(F.min_by(F.struct("*"), "seq").alias("message"))
                    .select("message.*")
                )
                output_df = output_df.union(deduped_late_df)
            publisher.publish(output_df, identity=content_hash)
        cutoff.move(_bypass_until(metadata, retention_micros))

    hashed_df = messages.withColumn("content", content_hash)
    locally_deduped_df = hashed_df.mapInArrow(_deduplicate_by_content, hashed_df.schema)
    watermarked_df = with_watermarked_clock(
        locally_deduped_df, "record_ts", f"{horizon_seconds} seconds"
    )
    deduped_df = watermarked_df.dropDuplicates(["content", "clock"]).select(
        *messages.columns, F.lit(True).alias("filtered")
    )
    bypass_df = messages.filter(F.col("record_ts") <= cutoff.instant()).select(
        "*", F.lit(False)
    )
    return app.for_each_delivery("resends", deduped_df.union(bypass_df), publish_batch)


def _bypass_until(metadata: dict, retention_micros: int) -> int:
    """Return the next micro-batch's inclusive `record_ts` cutoff for the bypass branch, in microseconds."""
    horizon = metadata.get("next_horizon", LONG_MIN)
    latest_micros = metadata.get("latest", LONG_MIN)
    # After a restart with shorter retention, even a duplicate of a message in state can advance the horizon.
    retention_shortened = latest_micros - retention_micros > horizon
    # Reading extra rows is harmless, so clamp to the epoch, which every source can represent.
    return max(latest_micros if retention_shortened else horizon, 0)


def _deduplicate_by_content(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch["content"]), batch["content"]))
