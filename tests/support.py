"""Test data builders and result comparison helpers. All vessels, ports and weather responses are synthetic."""

import io
import json
import math
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline import schemas
from wakeline.sources.files import Folder
from wakeline.sources.published import ResultFolder

DAY = date(2024, 1, 15)
HOUR = 3600
DEGREES_PER_KM = 1 / 111.19508
"""Degrees of latitude per kilometre."""

TABLES = (
    "ais_pings",
    "ais_csv_lines",
    "ais_archives",
    "weather_responses",
    "ports",
    "port_editions",
    "vessel_reviews",
)


def at(seconds: float) -> datetime:
    """Return the UTC timestamp `seconds` after the start of `DAY`."""
    return datetime(2024, 1, 15, tzinfo=UTC) + timedelta(seconds=seconds)


def make_ping(
    seconds: float | None,
    lat: float | None = 10.0,
    lon: float | None = 20.0,
    mmsi: int | None = 1,
    **overrides,
) -> dict:
    """Build a raw ping record. `file_date` defaults to the date of its timestamp."""
    ts = None if seconds is None else at(seconds)
    return {
        "mmsi": mmsi,
        "ts": ts,
        "lat": lat,
        "lon": lon,
        "file_date": ts.date() if ts else DAY,
        **overrides,
    }


def pings(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return make_df(spark, records, schemas.PING_SCHEMA)


def ports(spark: SparkSession, *records: tuple) -> DataFrame:
    """Build a ports DataFrame from (latitude, longitude, harbor size) tuples, with IDs starting at 1."""
    rows = [
        (port_id, f"Port {port_id}", *record)
        for port_id, record in enumerate(records, start=1)
    ]
    return make_df(spark, rows, schemas.PORT_SCHEMA)


def make_csv_line(seconds: int = 0, **overrides: str) -> str:
    """Build a valid ping CSV line, with optional field overrides."""
    values = f"1,{at(seconds):%Y-%m-%dT%H:%M:%S},10.5,20.25,3.5,90.0,511.0,ALPHA,IMO1234567,CALL,70,0,100,20,5.5,70,A"
    return ",".join(
        {**dict(zip(schemas.PING_COLUMNS, values.split(","))), **overrides}.values()
    )


def make_archive(
    *lines: str,
    header: str = schemas.PING_HEADER,
    member: str = "AIS_2024_01_15.csv",
    line_end: str = "\n",
) -> bytes:
    """Build a zip archive with a single CSV member."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        zip_file.writestr(member, line_end.join((header, *lines)) + line_end)
    return buffer.getvalue()


def make_weather_body(day: date = DAY, **series: list) -> str:
    """Build a JSON weather response body with hourly series starting at midnight."""
    times = [f"{day}T{hour:02d}:00" for hour in range(max(map(len, series.values())))]
    return json.dumps(
        {
            "hourly_units": dict.fromkeys(series, "unit"),
            "hourly": {"time": times, **series},
        }
    )


def make_response(
    response_id: int, body: str | None, variable: str = "windspeed_10m", **overrides
) -> dict:
    """Build a weather response for the default `make_ping` grid cell, using the endpoint that serves `variable`."""
    endpoint = "historical_forecast" if variable == "visibility" else "archive"
    request = {
        "endpoint": endpoint,
        "latitude": 10.125,
        "longitude": 20.125,
        "request_date": DAY,
        "variable_list": variable,
    }
    return {
        "response_id": response_id,
        **request,
        "fetched_at": at(30 * HOUR),
        "http_status": 200,
        "body": body,
        **overrides,
    }


def make_responses_df(spark: SparkSession, responses: Iterable[dict]) -> DataFrame:
    return make_df(spark, responses, schemas.WEATHER_RESPONSE_SCHEMA)


def make_df(
    spark: SparkSession, records: Iterable[dict | tuple], schema: str
) -> DataFrame:
    """Build a JVM-backed DataFrame via Arrow, avoiding a round trip through Python workers on each use."""
    spark_schema = StructType.fromDDL(schema)
    rows = [
        record if isinstance(record, dict) else dict(zip(spark_schema.names, record))
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    table = _sort_table((df.select(*columns) if columns else df).toArrow())
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_executed_plan(df: DataFrame) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 2000}):
        return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and count the rows output by its file scans. The plan must not contain shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def haversine_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(haversine)))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_at(folder_name: str, after: bool = False) -> Iterator[None]:
    """Simulate a crash just before (or after) the named folder is updated, and expect the block to fail."""
    original_swap = ResultFolder._swap

    def failing_swap(folder: ResultFolder, *args) -> None:
        should_fail = folder.path.endswith(f"/{folder_name}")
        if after or not should_fail:
            original_swap(folder, *args)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with mock.patch.object(ResultFolder, "_swap", failing_swap), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


@contextmanager
def killed_after_moves(count: int) -> Iterator[None]:
    """Simulate a crash with no rollback after `count` file or folder moves, and expect the block to fail."""
    original_move, moved = Folder.move, []

    def failing_move(folder: Folder, names: set[str], target: str) -> None:
        for name in sorted(names):
            if len(moved) == count:
                raise RuntimeError("killed on purpose")
            moved.append(name)
            original_move(folder, [name], target)

    with mock.patch.object(Folder, "move", failing_move), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


@contextmanager
def stopped_while_publishing() -> Iterator[None]:
    """Expect the block to fail mid-publish, after old files are moved to backup but before new ones are moved in."""
    original_move = Folder.move

    def failing_move(folder: Folder, names: set[str], target: str) -> None:
        if "_draft" in folder.path:
            raise RuntimeError("stopped on purpose")
        original_move(folder, names, target)

    with mock.patch.object(Folder, "move", failing_move), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def run_sql(
    sql: str, data_dir: str, ping_filter: str = "true", **table_overrides: pa.Table
) -> pa.Table:
    """Run SQL in DuckDB against a data directory, optionally filtering pings or overriding tables."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if name in table_overrides:
                connection.register(name, table_overrides[name])
            else:
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{source}' WHERE {ping_filter if name == 'ais_pings' else True}"
                )
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        _normalise_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, (a, b) in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if a != b
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def assert_externally_readable(folder: ResultFolder) -> None:
    """Assert that a plain Parquet read of the folder returns the same rows as `ResultFolder.read`."""
    expected_df = folder.read()
    assert_tables_equal(
        folder.spark.read.parquet(folder.path).select(*expected_df.columns), expected_df
    )


def _normalise_table(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return _sort_table(table.cast(pa.schema(fields)))


def _sort_table(table: pa.Table) -> pa.Table:
    return table.sort_by([(name, "ascending") for name in table.column_names])
