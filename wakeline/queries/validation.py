"""Validation and cleaning of raw pings, as individual steps or a full pipeline."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import cleaning
from wakeline.plans.clean_store import CleanStore, PingDayStore
from wakeline.schemas import PING_KEY
from wakeline.sources import inputs
from wakeline.sources.days import iter_daily_batches
from wakeline.sources.scratch import create_scratch_dir


def validate_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid ping with the validation rules it fails."""
    return cleaning.invalid_pings(
        inputs.pings(spark, data_dir).select(*PING_KEY, "file_date")
    )


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates and return each distinct ping with its occurrence count."""
    return cleaning.dedup_exact(inputs.pings(spark, data_dir))


def dedup_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw pings by vessel, timestamp and position."""
    return cleaning.dedup_pings(inputs.pings(spark, data_dir))


def flag_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw pings with a sentinel value for speed, course or heading."""
    return cleaning.flag_sentinels(inputs.pings(spark, data_dir))


def exclude_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace speed, course and heading sentinels in the raw pings with null."""
    return cleaning.exclude_sentinels(inputs.pings(spark, data_dir))


def flag_unreliable_imo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw pings with a missing or placeholder IMO number."""
    return cleaning.flag_unreliable_imo(inputs.pings(spark, data_dir))


def flag_sparse_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw pings with a missing status, draft or cargo."""
    return cleaning.flag_sparse_fields(inputs.pings(spark, data_dir))


def exclude_sentinel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strictly cleaned dataset, dropping pings with a speed, course or heading sentinel."""
    return cleaning.strictly_clean_pings(inputs.pings(spark, data_dir))


def clean_pings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate, deduplicate, mask and flag all pings; store them and quarantine the invalid ones."""
    return CleanStore(spark, output or create_scratch_dir(spark, "processed")).rebuild(
        inputs.pings(spark, data_dir)
    )


def clean_run_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean all pings and report rows read, failures by rule, duplicates and rows written per daily file."""
    store = CleanStore(spark, output or create_scratch_dir(spark, "processed"))
    return store.rebuild_with_report(inputs.pings(spark, data_dir))


def clean_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean each daily file independently and write it to the clean store, leaving other days unchanged."""
    return CleanStore(
        spark, output or create_scratch_dir(spark, "processed")
    ).refresh_days(inputs.pings(spark, data_dir))


def late_ping_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the daily files in order into a clean store partitioned by ping date, and return the merge log."""
    store = PingDayStore(spark, output or create_scratch_dir(spark, "processed"))
    for batch_df in iter_daily_batches(inputs.pings(spark, data_dir)):
        store.merge(batch_df)
    return store.merge_log.read()
