"""Names and durations shared by the producers, the aggregator and the loader."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Grain:
    """The length of an epoch-aligned tumbling window, and the grace period for late quotes after it ends."""

    label: str
    seconds: int
    grace_seconds: int = 0

    def __post_init__(self) -> None:
        if self.seconds <= 0 or self.grace_seconds < 0:
            raise ValueError(
                f"a grain needs a positive length and a grace of at least 0, got {self}"
            )


MINUTE = Grain("1m", 60, grace_seconds=60)
HOUR = Grain("1h", 3_600)
DAY = Grain("1d", 86_400, grace_seconds=300)

# The grains that the aggregator emits and the serving tables store.
GRAINS = (MINUTE, DAY)

# The aggregator's output topics, and the serving table that each is loaded into.
MINUTE_TOPIC = "eod-agg-1m"
DAILY_TOPIC = "eod-agg-daily"
DEAD_LETTER_TOPIC = "eod-dlt"
MINUTE_TABLE = "eod_agg_1m"
DAILY_TABLE = "eod_agg_daily"
DEAD_LETTER_TABLE = "eod_dlt"
TOPIC_TABLES = {
    MINUTE_TOPIC: MINUTE_TABLE,
    DAILY_TOPIC: DAILY_TABLE,
    DEAD_LETTER_TOPIC: DEAD_LETTER_TABLE,
}

# The CSV feed's name, used as the source of polled quotes and as the default for quotes without a source.
DEFAULT_SOURCE = "stooq"
# The feed's public URL, with a %s placeholder for the symbol.
FEED_URL_TEMPLATE = "https://stooq.com/q/l/?s=%s&f=sd2t2ohlcv&h&e=csv"
FEED_TIMEOUT_SECONDS = 10.0

# Number of rows in each dashboard leaderboard.
LEADERBOARD_SIZE = 10
