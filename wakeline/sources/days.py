"""Helpers for filtering and batching a table by date."""

from collections.abc import Iterable, Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.config import CATCH_UP_DAYS


def collect_distinct_days(df: DataFrame, date_column: Column | str) -> list[date]:
    """Collect a column's distinct non-null dates, sorted. The result is small, with at most one value per day."""
    return sorted(
        value
        for (value,) in df.select(date_column).distinct().collect()
        if value is not None
    )


def is_in_days(date_column: str, days: Iterable[date]) -> Column:
    """Return a predicate that is true when the date column matches one of the given days."""
    literals = ", ".join(f"DATE '{day}'" for day in days)
    return F.expr(f"{date_column} IN ({literals})" if literals else "false")


def chunk_days(
    spark: SparkSession, days: list[date], days_per_chunk: int | None = None
) -> list[list[date]]:
    """Split a backlog of days into chunks for batch processing."""
    chunk_size = days_per_chunk or CATCH_UP_DAYS.get(spark)
    return [
        days[start : start + chunk_size] for start in range(0, len(days), chunk_size)
    ]


def iter_daily_batches(
    df: DataFrame, days_per_batch: int | None = None
) -> Iterator[DataFrame]:
    """Yield batches of whole days by `file_date`, oldest first. An empty table yields one empty batch."""
    chunks = chunk_days(
        df.sparkSession, collect_distinct_days(df, "file_date"), days_per_batch
    )
    if not chunks:
        yield df
    for days in chunks:
        yield df.filter(f"file_date BETWEEN DATE '{days[0]}' AND DATE '{days[-1]}'")
