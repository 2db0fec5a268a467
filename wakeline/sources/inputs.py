"""Readers for the input tables in a data directory, each stored as a file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from wakeline import schemas
from wakeline.sources.files import NO_FILE_AGE_LIMIT_OPTIONS, Folder


def pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw AIS position reports (pings)."""
    return _read(spark, data_dir, "ais_pings", schemas.PING_SCHEMA)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed CSV files, one row per line."""
    return ensure_min_parallelism(
        _read(spark, data_dir, "ais_csv_lines", schemas.CSV_LINE_SCHEMA)
    )


def archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the download attempts for the daily zip files, including their payloads."""
    return _read(spark, data_dir, "ais_archives", schemas.ARCHIVE_SCHEMA)


def weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded weather API responses."""
    return ensure_min_parallelism(
        _read(spark, data_dir, "weather_responses", schemas.WEATHER_RESPONSE_SCHEMA)
    )


def ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the port list with only the required columns."""
    return _read(spark, data_dir, "ports", schemas.PORT_SCHEMA)


def read_full_port_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the port list with all source columns."""
    return spark.read.parquet(f"{data_dir}/ports.parquet")


def port_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the subsequent monthly editions of the port list."""
    return _read(spark, data_dir, "port_editions", schemas.PORT_EDITION_SCHEMA)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the analyst verdicts on vessel-days."""
    return _read(spark, data_dir, "vessel_reviews", schemas.REVIEW_SCHEMA)


def read_ping_stream(
    spark: SparkSession, data_dir: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read `pings` as a file stream, including both existing and newly added files."""
    return _read_stream(
        spark, data_dir, "ais_pings", schemas.PING_SCHEMA, max_batch_bytes
    )


def read_weather_stream(
    spark: SparkSession, data_dir: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read `weather_responses` as a file stream."""
    return _read_stream(
        spark,
        data_dir,
        "weather_responses",
        schemas.WEATHER_RESPONSE_SCHEMA,
        max_batch_bytes,
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan to the default parallelism, only if it has at most half that many partitions.

    Compressed text is small on disk but slow to parse, so the input split count underestimates the work.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def _read(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def _read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    max_batch_bytes: int | None,
) -> DataFrame:
    path = f"{data_dir}/{name}.parquet"
    if not Folder(spark, path).exists():
        # A file stream source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{data_dir}/{{{name}}}.parquet"
    options = NO_FILE_AGE_LIMIT_OPTIONS | (
        {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    )
    return spark.readStream.schema(schema).options(**options).parquet(path)
