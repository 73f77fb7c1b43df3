"""Schema drift detection on raw JSON payloads, since decoding hides renamed, retyped and new fields."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotebars.functions import json_text
from quotebars.functions.times import utc_date
from quotebars.operators.columns import with_columns_evaluated_once
from quotebars.operators.skew import join_lookup
from quotebars.schemas import QUOTE_SCHEMA
from quotebars.session import checkpoint


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Count messages per UTC day, top-level field and JSON type, with their `share` of the day's objects.

    Only payloads that begin with a well-formed object are counted, and duplicate keys use their last value. A field
    is `known` if it is in the quote schema, and `is_new` on the first day it appears with that type.
    """
    names, day = F.col("names"), F.col("day")
    payloads = messages.select("seq", utc_date("record_ts").alias("day"), "raw")
    objects = with_columns_evaluated_once(
        payloads, {"members": json_text.parse_members(F.col("raw"))}
    ).filter("members IS NOT NULL")
    objects = with_columns_evaluated_once(
        objects,
        {"names": F.reverse("members.name"), "tokens": F.reverse("members.token")},
    )
    has_unique_names = F.size(F.array_distinct(names)) == F.size(names)
    last_value_indices = F.transform(
        F.array_distinct(names),
        lambda name: (F.array_position(names, name) - 1).cast("int"),
    )
    indices = F.when(
        has_unique_names, F.transform(names, lambda _, index: index)
    ).otherwise(last_value_indices)
    # The sentinel index -1 yields a null field, which counts the objects themselves, including empty ones.
    counts = checkpoint(
        objects.withColumn("place", F.explode(F.array_append(indices, -1)))
        .groupBy(
            day,
            F.get(names, "place").alias("field"),
            json_text.kind(F.get("tokens", "place")).alias("json_type"),
        )
        .agg(F.count("*").alias("messages"), F.min("seq").alias("first_seq"))
    )
    totals = counts.filter("field IS NULL").select(
        day, F.col("messages").alias("objects")
    )
    return join_lookup(counts.filter("field IS NOT NULL"), totals, ["day"]).select(
        *counts.columns,
        (F.col("messages") / F.col("objects")).alias("share"),
        F.col("field").isin(QUOTE_SCHEMA.names).alias("known"),
        (day == F.min(day).over(Window.partitionBy("field", "json_type"))).alias(
            "is_new"
        ),
    )
