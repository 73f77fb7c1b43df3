"""Sessionize quotes by symbol, emitting each session after an inactivity gap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotebars.functions.numbers import sum_volumes
from quotebars.functions.times import add_seconds
from quotebars.schemas import TIMESTAMP, LONG, STRING, build_schema
from quotebars.session import configured
from quotebars.streaming.app import StreamApp
from quotebars.streaming.clock import clock_to_timestamp, with_watermarked_clock

SESSION_SCHEMA = build_schema(
    symbol=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    quotes=LONG,
    volume_sum=LONG,
)

# Merge sessions locally first; otherwise every quote for a symbol is shuffled to the one task that holds its sessions.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def sessionize_quotes(
    quotes: DataFrame, gap_seconds: int = 120, grace_seconds: int = 60
) -> DataFrame:
    """Group each symbol's quotes at most `gap_seconds` apart into sessions, emitted after the gap and grace period."""
    session_bounds = {
        "started_at": clock_to_timestamp("session_window.start"),
        "ended_at": add_seconds(clock_to_timestamp("session_window.end"), -gap_seconds),
    }
    return (
        with_watermarked_clock(quotes, "record_ts", f"{grace_seconds} seconds")
        .groupBy("symbol", F.session_window("clock", f"{gap_seconds} seconds"))
        .agg(F.count("*").alias("quotes"), sum_volumes("volume").alias("volume_sum"))
        .withColumns(session_bounds)
        .select(*SESSION_SCHEMA.names)
    )


def start_sessions(
    app: StreamApp,
    quotes: DataFrame,
    target: str,
    gap_seconds: int = 120,
    grace_seconds: int = 60,
) -> StreamingQuery:
    """Append completed sessions from a stream of clean quotes to the Parquet directory `target`."""
    with configured(app.spark, _LOCAL_SESSION_MERGE_CONF):
        return app.write_parquet(
            "sessions", sessionize_quotes(quotes, gap_seconds, grace_seconds), target
        )
