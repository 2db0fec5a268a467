"""Data profiling queries for the raw pings and the port list."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.config import DEFAULT_THRESHOLDS
from wakeline.operators import feed_quality, ports, profiling, sketches
from wakeline.schemas import HARBOR_SIZES, PING_COLUMNS, SENTINELS
from wakeline.sources import inputs, ping_csv
from wakeline.sql_functions import register_tables

_FEED_HEALTH_SQL = """
WITH reports AS (
    SELECT utc_date(ts) AS ping_date, failed_rules(mmsi, ts, lat, lon) AS failed FROM raw_pings WHERE ts_present(ts)
), gaps AS (
    SELECT utc_date(ts) AS ping_date, distance_km(lat, lon, end_lat, end_lon) AS km FROM signal_gaps({gap_s})
)
SELECT ping_date, reports, invalid, coalesce(gaps, 0) AS gaps, farthest_dark_km
FROM (SELECT ping_date, count(*) AS reports, count_if(failed != '') AS invalid FROM reports GROUP BY ALL)
LEFT JOIN (SELECT ping_date, count(*) AS gaps, max(km) AS farthest_dark_km FROM gaps GROUP BY ALL) USING (ping_date)
"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the raw pings."""
    return profiling.table_shape(_read_raw_pings(spark, data_dir))


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types from all its values to detect schema drift between files."""
    checked_lines = ping_csv.check_files(inputs.read_csv_lines(spark, data_dir))
    return profiling.infer_column_types(
        ping_csv.field_text(checked_lines, "file_id"), per=["file_id"]
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw pings, ordered by their columns."""
    return profiling.preview(_read_raw_pings(spark, data_dir))


def ping_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five pings of each landed CSV file."""
    return ping_csv.first_pings(
        ping_csv.check_files(inputs.read_csv_lines(spark, data_dir))
    )


def first_ping_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and date of the earliest valid ping, for testing a weather service."""
    return feed_quality.first_ping_location(inputs.pings(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the raw pings."""
    return profiling.null_counts(_read_raw_pings(spark, data_dir))


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each column that contains nulls."""
    return profiling.null_rates(_read_raw_pings(spark, data_dir))


def sentinel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sentinel values for speed, course, heading and IMO number."""
    return profiling.sentinel_counts(_read_raw_pings(spark, data_dir), SENTINELS)


def null_and_sentinel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, sentinels and blanks per daily file and column to detect data quality drift."""
    return feed_quality.null_and_sentinel_profile(inputs.pings(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicates in the raw pings."""
    return profiling.duplicate_count(_read_raw_pings(spark, data_dir))


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates, duplicate keys, conflicts and redelivered pings per daily file."""
    return feed_quality.duplicate_counts(inputs.pings(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of the code and identity columns by frequency."""
    columns = (
        "vessel_type",
        "status",
        "cargo",
        "transceiver_class",
        "imo",
        "vessel_name",
    )
    return profiling.ranked_value_counts(inputs.pings(spark, data_dir), columns)


def approx_heavy_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect default MMSIs and placeholder identifiers by finding heavy hitters in the feed."""
    return sketches.find_heavy_hitters(inputs.pings(spark, data_dir))


def value_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the string and missing harbor size values."""
    return profiling.value_type_counts(inputs.ports(spark, data_dir), "harbor_size")


def null_or_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ports with a null or empty harbor size. Whitespace-only values are not matched."""
    return profiling.null_or_empty_rows(inputs.ports(spark, data_dir), "harbor_size")


def out_of_domain_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ports whose harbor size is not one of the four allowed values."""
    return profiling.out_of_domain_rows(
        inputs.ports(spark, data_dir), "harbor_size", HARBOR_SIZES
    )


def domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every harbor size is an allowed value and count the violations."""
    return profiling.domain_check(
        inputs.ports(spark, data_dir), "harbor_size", HARBOR_SIZES
    )


def unknown_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each unknown harbor size."""
    return profiling.unknown_value_counts(
        inputs.ports(spark, data_dir), "harbor_size", HARBOR_SIZES
    )


def harbor_size_unknown_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ports with an unknown harbor size, showing the invalid value."""
    return ports.unknown_harbor_sizes(inputs.ports(spark, data_dir))


def harbor_size_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each monthly edition of the port list for harbor sizes outside the four allowed values."""
    return ports.harbor_size_check(inputs.port_editions(spark, data_dir))


def _read_raw_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.pings(spark, data_dir).select(*PING_COLUMNS)


def feed_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings, invalid pings and signal gaps per day using the library's SQL functions and views."""
    register_tables(inputs.pings(spark, data_dir), inputs.ports(spark, data_dir))
    return spark.sql(_FEED_HEALTH_SQL, gap_s=DEFAULT_THRESHOLDS.gap_s)
