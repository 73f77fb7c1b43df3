"""Serialize bars and dead letters as keyed JSON messages, and deserialize them from topic records."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotebars.operators.payloads import decode_records, encode
from quotebars.schemas import DEAD_LETTER_SCHEMA, FUTURE_QUOTE_SCHEMA, STORED_BAR_SCHEMA


@dataclass(frozen=True)
class RecordSpec:
    """The payload `schema` and `required` fields of an output topic."""

    schema: StructType
    required: tuple[str, ...]


BAR_SPEC = RecordSpec(STORED_BAR_SCHEMA, required=("symbol", "window_start"))
DEAD_LETTER_SPEC = RecordSpec(DEAD_LETTER_SCHEMA, required=("error",))


def build_bar_messages(bars: DataFrame) -> DataFrame:
    """Serialize timestamped bars as messages keyed by symbol. Requires a `seq` column."""
    return _to_messages(bars, "symbol", STORED_BAR_SCHEMA)


def build_dead_letter_messages(rejects: DataFrame) -> DataFrame:
    """Serialize timestamped rejected records as messages, preserving their original key and `seq`."""
    return _to_messages(rejects, "msg_key", DEAD_LETTER_SCHEMA)


def build_future_quote_messages(quotes: DataFrame) -> DataFrame:
    """Serialize clean quotes as messages keyed by symbol. Requires a `clock` column."""
    return _to_messages(quotes, "symbol", FUTURE_QUOTE_SCHEMA)


def validate_records(records: DataFrame, spec: RecordSpec) -> DataFrame:
    """Decode binary records into typed columns and add `flaw`, the validation error that prevents loading, if any."""
    text = F.col("msg_value").cast("string")
    error = (
        F.when(
            F.col("well_formed"),
            F.when(reduce(or_, map(F.isnull, spec.required)), "missing_field"),
        )
        .when(text.isNull(), "no_value")
        .when(~F.is_valid_utf8(text), "not_utf8")
        .otherwise("not_a_json_object")
    )
    decoded = decode_records(records, F.try_validate_utf8(text), spec.schema)
    return decoded.withColumn("flaw", error).drop("well_formed")


def _to_messages(df: DataFrame, key_col: str, schema: StructType) -> DataFrame:
    return df.select("seq", key_col, encode(schema), F.current_timestamp()).toDF(
        "seq", "msg_key", "raw", "record_ts"
    )
