"""Data quality and reconciliation queries on the stored data."""

from pyspark.sql import DataFrame, SparkSession

from quotebars.operators import audits, drift
from quotebars.operators.quotes import check_messages
from quotebars.plans.inputs import read_clean_ticks, read_current_bars
from quotebars.session import land
from quotebars.sources.dataset import read_table


def dead_letter_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages by day and reason."""
    return audits.summarize_dead_letters(read_table(spark, data_dir, "dead_letters"))


def message_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's messages by outcome: dead-lettered, dropped as late, in an open window or in a bar."""
    validated_df = check_messages(read_table(spark, data_dir, "quote_messages"))
    return audits.count_message_outcomes(
        land(validated_df.select("seq", "record_ts", "error"), "checked")
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost and redelivered records for each topic partition."""
    return audits.find_offset_gaps(read_table(spark, data_dir, "topic_records"))


def bar_grain_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each daily bar with its aggregated minute bars to detect late quotes and missing bars."""
    return audits.reconcile_grains(
        read_current_bars(spark, data_dir, "minute_bars"),
        read_current_bars(spark, data_dir, "daily_bars"),
    )


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars corrupted by bad quotes that pass validation."""
    return audits.find_bar_issues(
        read_current_bars(spark, data_dir, "minute_bars").union(
            read_current_bars(spark, data_dir, "daily_bars")
        )
    )


def bar_volume_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bar's volume with its exact total to detect 64-bit integer overflow."""
    return audits.audit_volume_overflow(read_clean_ticks(spark, data_dir))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the JSON fields and types observed each day, and which of them are new."""
    return drift.profile_payload_fields(read_table(spark, data_dir, "quote_messages"))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which watchlist symbols have current, stale or no bars, and which symbols with bars are unwatched."""
    return audits.audit_watchlist_coverage(
        read_table(spark, data_dir, "watchlists"),
        read_table(spark, data_dir, "minute_bars"),
    )
