"""Tests for zip archive ingestion and the full pipeline built on it. Corrupt archives are synthetic."""

import io
import zipfile
from datetime import timedelta
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    DAY,
    HOUR,
    make_archive,
    at,
    make_csv_line,
    make_df,
    ports,
    make_response,
    make_responses_df,
    collect_rows,
    stopped_at,
    make_weather_body,
)
from wakeline.config import Thresholds
from wakeline.plans.full_run import FullPipeline
from wakeline.plans.inspection import fetch_and_profile_day
from wakeline.schemas import ARCHIVE_SCHEMA, PING_COLUMNS, PING_HEADER
from wakeline.sources.published import ResultFolder


def make_downloads_df(spark, *attempts):
    """Build a downloads DataFrame from (volume_id, status, payload) tuples, given in fetch order."""
    rows = [
        (i, volume_id, DAY, at(i), status, payload)
        for i, (volume_id, status, payload) in enumerate(attempts)
    ]
    return make_df(spark, rows, ARCHIVE_SCHEMA)


@pytest.fixture(scope="module")
def unpacked_by_hand(data_dir):
    """Map each volume ID to its first valid download, as a (download, lines) tuple."""
    volumes = {}
    attempts = pq.read_table(f"{data_dir}/ais_archives.parquet").sort_by(
        [("fetched_at", "ascending"), ("download_id", "ascending")]
    )
    for attempt in attempts.to_pylist():
        try:
            csv_bytes = zipfile.ZipFile(io.BytesIO(attempt["payload"] or b"")).read(
                f"AIS_{attempt['file_date']:%Y_%m_%d}.csv"
            )
        except (zipfile.BadZipFile, KeyError):
            continue
        lines = csv_bytes.decode("utf-8-sig").replace("\r\n", "\n").split("\n")
        if attempt["http_status"] == 200 and lines[0] == PING_HEADER:
            volumes.setdefault(attempt["volume_id"], (attempt, lines))
    return volumes


def test_pipeline_handles_extreme_timestamps(spark, tmp_path):
    timestamps = (
        "0000-01-01T00:00:00",
        "0001-01-01T00:00:00",
        "1970-01-01T00:00:00",
        "9999-12-31T23:59:59",
    )
    downloads_df = make_downloads_df(
        spark,
        (
            1,
            200,
            make_archive(make_csv_line(), *(make_csv_line(ts=ts) for ts in timestamps)),
        ),
    )
    pipeline = FullPipeline(spark, str(tmp_path))
    events_df = pipeline.run(downloads_df, ports(spark), make_responses_df(spark, []))
    assert collect_rows(events_df.selectExpr("year(ts)", "year(end_ts)")) == [
        (1, 1970),
        (1970, 2024),
        (2024, 9999),
    ]
    assert collect_rows(pipeline.quarantine.read(), "failed_rules") == [("ts_present",)]


def test_pipeline_resumes_and_reruns_only_changed_stages(spark, tmp_path, monkeypatch):
    downloads_df = make_downloads_df(
        spark,
        (1, 200, make_archive(make_csv_line(0))),
        (2, 503, None),
        (3, 200, make_archive(make_csv_line(3 * HOUR))),
    )
    far_port_df = ports(spark, (0.0, 0.0, "Large"))
    empty_weather_df = make_responses_df(spark, [])
    pipeline = FullPipeline(spark, str(tmp_path))
    swap_spy = mock.create_autospec(ResultFolder._swap, side_effect=ResultFolder._swap)
    monkeypatch.setattr(ResultFolder, "_swap", swap_spy)

    def count_writes():
        written_paths = [call.args[0].path for call in swap_spy.call_args_list]
        return [
            written_paths.count(table.path)
            for table in (
                pipeline.raw.pings,
                pipeline.clean.pings,
                pipeline.fused,
                pipeline.event_changes,
            )
        ]

    with stopped_at("fused"):
        pipeline.run(downloads_df, far_port_df, empty_weather_df)
    for _ in range(2):
        assert collect_rows(
            pipeline.run(downloads_df, far_port_df, empty_weather_df),
            "anomaly_type",
            "near_port",
        ) == [("going_dark", False)]
        assert count_writes() == [1, 1, 1, 1]

    near_port_df = ports(spark, (10.5, 20.25, "Large"))
    assert collect_rows(
        pipeline.run(downloads_df, near_port_df, empty_weather_df), "near_port"
    ) == [(True,)]
    assert (
        FullPipeline(spark, str(tmp_path), Thresholds(gap_s=4 * HOUR))
        .run(downloads_df, near_port_df, empty_weather_df)
        .isEmpty()
    )
    assert count_writes() == [1, 1, 2, 3]


def test_new_day_or_weather_rewrites_only_affected_partitions(spark, tmp_path):
    def make_download(day_offset, *hours):
        day = DAY + timedelta(days=day_offset)
        payload = make_archive(
            *(make_csv_line(hour * HOUR) for hour in hours),
            member=f"AIS_{day:%Y_%m_%d}.csv",
        )
        return day_offset, day_offset, day, at(0), 200, payload

    def list_first_day_files():
        return [
            table.read([DAY]).inputFiles()
            for table in (
                pipeline.clean.pings,
                pipeline.fused,
                pipeline.daily_events,
                pipeline.digest,
            )
        ]

    pipeline = FullPipeline(spark, str(tmp_path))
    initial_downloads = [make_download(0, 1, 5), make_download(1, 30)]
    pipeline.run(
        make_df(spark, initial_downloads, ARCHIVE_SCHEMA),
        ports(spark),
        make_responses_df(spark, []),
    )
    clean_files, *downstream_files = list_first_day_files()

    with_duplicate_df = make_df(
        spark, [*initial_downloads, make_download(2, 30, 50)], ARCHIVE_SCHEMA
    )
    events_df = pipeline.run(
        with_duplicate_df, ports(spark), make_responses_df(spark, [])
    )
    assert collect_rows(events_df, "ts", "suspicion") == [
        (at(hour * HOUR), "unknown") for hour in (1, 5, 30)
    ]
    assert pipeline.fused.read().count() == 4
    assert list_first_day_files() == [clean_files, *downstream_files]

    storm_df = make_responses_df(
        spark,
        [
            make_response(
                1,
                make_weather_body(windspeed_10m=[80.0] * 2),
                latitude=10.625,
                longitude=20.375,
            )
        ],
    )
    assert collect_rows(
        pipeline.run(with_duplicate_df, ports(spark), storm_df), "ts", "suspicion"
    )[0] == (at(HOUR), "low")
    assert list_first_day_files()[0] == clean_files
