"""Assign messages to topic partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotebars.functions.text import upper
from quotebars.operators.skew import numbered
from quotebars.session import ScratchDir

# Message sizes within one size class differ by at most this factor and are treated as equal.
SIZE_CLASS_RATIO = 1.2


def partition_by_symbol(num_partitions: int) -> Column:
    """Hash-partition messages by payload symbol, regardless of key. Falls back to `seq` if there is no symbol."""
    symbol = upper(F.get_json_object("raw", "$.symbol"))
    return F.pmod(
        F.hash(F.coalesce(symbol, F.col("seq").cast("string"))), num_partitions
    )


def assign_balanced_partitions(
    messages: DataFrame, num_partitions: int, scratch: ScratchDir
) -> DataFrame:
    """Assign `topic_partition` to balance bytes across partitions, and a 0-based `topic_offset` in `seq` order.

    Messages are assigned round-robin, largest size class first and by `seq` within a class. Every message after a
    partition's first is then at most `SIZE_CLASS_RATIO` times the mean size of the previous round, so no partition
    exceeds the largest message plus that multiple of the mean partition size. There are fewer than 120 classes, so
    any run of 120 times `num_partitions` consecutive messages covers every partition.
    """
    if num_partitions < 1:
        raise ValueError("a topic needs at least one partition")
    size_bytes = F.octet_length(F.concat_ws("", "msg_key", "raw"))
    size_class = F.coalesce(F.floor(F.log(SIZE_CLASS_RATIO, size_bytes)), F.lit(-1))
    size_classes = scratch.land(messages.select("seq", size_class.alias("size_class")))
    ranked = numbered(size_classes, [], [-F.col("size_class"), F.col("seq")], "turn")
    assignments = scratch.land(
        ranked.select(
            "seq", (F.col("turn") % num_partitions).cast("int").alias("topic_partition")
        )
    )
    offsets = numbered(assignments, ["topic_partition"], [F.col("seq")], "topic_offset")
    return messages.drop("topic_partition", "topic_offset").join(offsets, "seq")
