"""Read the port list from a CSV file with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.csv_text import null_if_missing

# Maps source CSV headers to internal column names.
SOURCE_COLUMN_MAPPING = {
    "Main Port Name": "port_name",
    "Latitude": "port_lat",
    "Longitude": "port_lon",
    "Harbor Size": "harbor_size",
}

# Missing-value tokens written by spreadsheets, databases and C libraries.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Trimming is disabled because the source uses a single space for unknown values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_port_csv(
    spark: SparkSession, path: str, null_tokens: tuple[str, ...] = NULL_TOKENS
) -> DataFrame:
    """Read all columns as strings, preserving whitespace. Empty fields and `null_tokens` become null."""
    raw_df = spark.read.csv(path, multiLine=True, enforceSchema=False, **CSV_OPTIONS)
    columns = (
        null_if_missing(f"`{name}`", null_tokens).alias(
            SOURCE_COLUMN_MAPPING.get(name, name)
        )
        for name in raw_df.columns
    )
    return raw_df.select(*columns)


def with_port_id(ports_df: DataFrame) -> DataFrame:
    """Cast `port_id` to bigint, or generate it by hashing the name and coordinates if the column is missing."""
    if "port_id" in ports_df.columns:
        return ports_df.withColumn("port_id", F.col("port_id").cast("bigint"))
    return ports_df.withColumn(
        "port_id", F.xxhash64("port_name", "port_lat", "port_lon")
    )
