"""Data profiling for one day of pings or one edition of the port list."""

import sys
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.text import quote_value
from wakeline.operators import profiling
from wakeline.operators.cleaning import TIME_FIRST_PING_KEY
from wakeline.plans.raw_store import RawStore
from wakeline.schemas import HARBOR_SIZES, PING_COLUMNS, SENTINELS
from wakeline.sources.archives import ArchiveServer, calendar, day_manifest
from wakeline.sources.port_csv import read_port_csv


@dataclass(frozen=True)
class TableProfile:
    """A table's summary statistics (`profile`), preview (`first_rows`) and schema (`columns`)."""

    profile: DataFrame
    first_rows: DataFrame

    @property
    def columns(self) -> DataFrame:
        """Column names and types, in schema order."""
        return profiling.declared_types(self.first_rows)

    def show_layout(self) -> None:
        """Print the schema and preview rows to stderr, to keep them separate from the job's output."""
        columns = ", ".join(
            f"{name} {spark_type}" for name, spark_type in self.first_rows.dtypes
        )
        preview_lines = (
            f"Row: {row}"
            for (row,) in self.first_rows.select(F.to_json(F.struct("*"))).collect()
        )
        print(f"Columns: {columns}", *preview_lines, sep="\n", file=sys.stderr)


def fetch_and_profile_day(
    spark: SparkSession, day: str, server: ArchiveServer, raw_folder: str
) -> TableProfile:
    """Download one day (YYYY-MM-DD) to the raw folder unless it is already fully loaded, and profile its raw pings."""
    file_date = date.fromisoformat(day)
    store = RawStore(spark, raw_folder)
    store.load(
        server(store.days_to_fetch(day_manifest(calendar(spark, file_date, file_date))))
    )
    return profile_raw_pings(store.loaded_pings([file_date]))


def profile_raw_pings(raw_pings: DataFrame) -> TableProfile:
    """Profile the source columns of raw pings, using the earliest pings as the preview."""
    pings = raw_pings.select(*PING_COLUMNS)
    return TableProfile(
        profiling.table_profile(pings, SENTINELS),
        profiling.preview(pings, TIME_FIRST_PING_KEY),
    )


def profile_port_list(spark: SparkSession, csv_path: str) -> TableProfile:
    """Profile a port list CSV and count ports by harbor size, since any monthly edition may add unexpected values."""
    ports = read_port_csv(spark, csv_path)
    size_counts = profiling.value_counts(ports, "harbor_size")
    unknown_sizes = profiling.out_of_domain_rows(
        size_counts, "harbor_size", HARBOR_SIZES
    )
    quoted_size = quote_value(F.col("harbor_size"))
    null_pct = F.lit(None)
    profile = (
        profiling.table_profile(ports)
        .withColumnRenamed("column_name", "item")
        .union(size_counts.select(F.lit("harbor_size"), quoted_size, "n", null_pct))
        .union(unknown_sizes.select(F.lit("unknown_size"), quoted_size, "n", null_pct))
        .union(
            unknown_sizes.select(
                F.lit("unknown_total"),
                F.lit("*"),
                F.expr("coalesce(sum(n), 0)"),
                null_pct,
            )
        )
    )
    return TableProfile(profile, ports.limit(profiling.PREVIEW_ROWS))
