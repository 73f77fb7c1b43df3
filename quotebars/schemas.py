"""Explicit schemas for all records and tables. The library never uses schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `fields`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


PRICE_COLUMNS = ("open", "high", "low", "close")

# `seq` is the arrival order within a log. It is unique and may have gaps.
MESSAGE_SCHEMA = build_schema(
    seq=LONG, topic_partition=INT, msg_key=STRING, raw=STRING, record_ts=TIMESTAMP
)

TOPIC_POSITION_SCHEMA = build_schema(
    topic=STRING, topic_partition=INT, topic_offset=LONG, record_ts=TIMESTAMP
)
TOPIC_RECORD_SCHEMA = build_schema(
    TOPIC_POSITION_SCHEMA, msg_key=BINARY, msg_value=BINARY
)
TEXT_RECORD_SCHEMA = build_schema(TOPIC_POSITION_SCHEMA, msg_key=STRING, raw=STRING)

QUOTE_SCHEMA = build_schema(
    symbol=STRING,
    date=STRING,
    time=STRING,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=LONG,
    source=STRING,
    fetched_at=STRING,
)
TICK_SCHEMA = build_schema(
    build_schema(seq=LONG, topic_partition=INT, record_ts=TIMESTAMP), QUOTE_SCHEMA
)

BAR_SCHEMA = build_schema(
    symbol=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    window_label=STRING,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume_sum=LONG,
    count=LONG,
    source=STRING,
    first_event_time_ms=LONG,
    last_event_time_ms=LONG,
)
STORED_BAR_SCHEMA = build_schema(BAR_SCHEMA, ingest_ts=TIMESTAMP)

# A mergeable partial aggregate: a bar plus its first and last sequence numbers and its latest send time.
PARTIAL_BAR_SCHEMA = build_schema(
    BAR_SCHEMA, first_seq=LONG, last_seq=LONG, latest_ts=TIMESTAMP
)

DEAD_LETTER_SCHEMA = build_schema(raw=STRING, error=STRING, ingest_ts=TIMESTAMP)

# A valid quote that was quarantined because its event time, `clock`, is too far ahead of its send time.
FUTURE_QUOTE_SCHEMA = build_schema(
    build_schema(
        seq=LONG,
        clock=TIMESTAMP,
        record_ts=TIMESTAMP,
        symbol=STRING,
        source=STRING,
        volume=LONG,
    ),
    **dict.fromkeys(PRICE_COLUMNS, DOUBLE),
)

WATCHLIST_SCHEMA = build_schema(
    watchlist_id=LONG,
    symbols=STRING,
    url_template=STRING,
    poll_interval_ms=LONG,
    msg_key=STRING,
)
FEED_RESPONSE_SCHEMA = build_schema(
    response_id=LONG,
    watchlist_id=LONG,
    symbol=STRING,
    fetched_at=TIMESTAMP,
    status=INT,
    body=STRING,
)
LINE_FILE_SCHEMA = build_schema(
    file_id=LONG, file_name=STRING, modified_at=TIMESTAMP, content=STRING
)

# Schemas of the tables in a data directory. Each table is stored as `<name>.parquet`.
TABLE_SCHEMAS = {
    "quote_messages": MESSAGE_SCHEMA,
    "quote_ticks": TICK_SCHEMA,
    "watchlists": WATCHLIST_SCHEMA,
    "feed_responses": FEED_RESPONSE_SCHEMA,
    "line_files": LINE_FILE_SCHEMA,
    "topic_records": TOPIC_RECORD_SCHEMA,
    "minute_bars": STORED_BAR_SCHEMA,
    "daily_bars": STORED_BAR_SCHEMA,
    "monitored_bars": STORED_BAR_SCHEMA,
    "dead_letters": DEAD_LETTER_SCHEMA,
}
