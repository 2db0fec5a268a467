"""Data quality metrics for the raw ping feed, per daily file or per hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.clock import utc_date
from wakeline.functions.geo import is_valid_position
from wakeline.operators.cleaning import TIME_FIRST_PING_KEY, valid_pings
from wakeline.operators.profiling import aggregate_per_column, count_equal_sql, preview
from wakeline.schemas import (
    MOTION_SENTINELS,
    PING_COLUMNS,
    PING_FIELDS,
    PING_KEY,
    SENTINELS,
)


def null_and_sentinel_profile(pings: DataFrame) -> DataFrame:
    """Profile nulls, sentinels and blanks per daily file and column, including the previous file's null rate."""
    count_exprs = {
        field.name: {
            "null_count": "count_if({} IS NULL)",
            "sentinel_count": (
                count_equal_sql(SENTINELS[field.name])
                if field.name in SENTINELS
                else "0L"
            ),
            "blank_count": (
                "count_if(trim({}) = '')" if field.type == "string" else "0L"
            ),
        }
        for field in PING_FIELDS
    }
    profile = aggregate_per_column(pings, count_exprs, per=["file_date"]).selectExpr(
        "file_date",
        "column_name",
        "row_count",
        "null_count",
        "sentinel_count",
        "blank_count",
        "100 * null_count / row_count AS null_pct",
        "100 * sentinel_count / row_count AS sentinel_pct",
    )
    date_window = Window.partitionBy("column_name").orderBy("file_date")
    return profile.withColumn("previous_null_pct", F.lag("null_pct").over(date_window))


def duplicate_counts(pings: DataFrame) -> DataFrame:
    """Count exact duplicates, key duplicates, conflicting keys and keys seen in an earlier file, per daily file."""
    version_counts = pings.groupBy("file_date", *PING_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    key_counts = version_counts.groupBy("file_date", *PING_KEY).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("versions")
    )
    return (
        key_counts.withColumn(
            "first_sent",
            F.min("file_date").over(Window.partitionBy(*TIME_FIRST_PING_KEY)),
        )
        .groupBy("file_date")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(copies - versions) AS exact_copies"),
            F.expr("sum(copies - 1) AS key_copies"),
            F.expr("count_if(versions > 1) AS conflicting_keys"),
            F.expr("count_if(first_sent < file_date) AS resent_keys"),
        )
    )


def hourly_feed_quality(pings: DataFrame) -> DataFrame:
    """Count rows, late arrivals, invalid positions and sentinels per event-time hour, for batch or streaming input."""
    counts = pings.groupBy(F.window("ts", "1 hour")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("file_date") > utc_date("ts")).alias("late_rows"),
        F.count_if(~is_valid_position("lat", "lon")).alias("bad_positions"),
        *(
            F.count_if(F.col(name) == value).alias(f"{name}_sentinels")
            for name, value in MOTION_SENTINELS.items()
        ),
    )
    return counts.selectExpr("window.start AS window_start", "* EXCEPT (window)")


def first_ping_location(pings: DataFrame) -> DataFrame:
    """Return the vessel, position and date of the earliest valid ping, as sample input to test a weather service."""
    earliest_ping = preview(
        valid_pings(pings).select(*PING_KEY), TIME_FIRST_PING_KEY, rows=1
    )
    return earliest_ping.select("mmsi", "lat", "lon", utc_date("ts").alias("ping_date"))
