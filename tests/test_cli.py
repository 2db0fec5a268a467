"""Tests for the CLI, using synthetic local files in place of the public services."""

from functools import partial
from unittest import mock

import pytest

from tests.support import (
    HOUR,
    make_archive,
    make_csv_line,
    collect_rows,
    make_weather_body,
)
from wakeline import cli
from wakeline.plans.flagging import EventStore
from wakeline.queries.catalog import get_all_queries
from wakeline.schemas import PING_HEADER
from wakeline.sources import database, weather_service


@pytest.fixture
def site(spark, tmp_path):
    (tmp_path / "2024").mkdir()
    (tmp_path / "2024" / "AIS_2024_01_15.zip").write_bytes(
        make_archive(make_csv_line(0), make_csv_line(0), make_csv_line(3 * HOUR))
    )
    (tmp_path / "ports.csv").write_text(
        "Main Port Name,Latitude,Longitude,Harbor Size\nHome,10.5,20.25, \n"
    )
    return tmp_path


def parse_shown_rows(capsys):
    return [
        [cell.strip() for cell in line.strip("|").split("|")]
        for line in capsys.readouterr().out.splitlines()
    ]


def test_profile_day(site, capsys):
    cli.main(
        [
            "profile-day",
            "--date",
            "2024-01-15",
            "--folder",
            str(site / "out"),
            "--archive-url",
            site.as_uri(),
        ]
    )
    output_rows = parse_shown_rows(capsys)
    assert ["2", "ts", "timestamp"] in output_rows
    assert ["duplicates", "*", "1", "NULL"] in output_rows
    assert ["sentinel", "heading", "3", "NULL"] in output_rows


def test_stored_archive_is_reparsed_without_downloading(site, capsys):
    base_args = ["profile-day", "--date", "2024-01-15", "--archive-url", site.as_uri()]
    cli.main([*base_args, "--folder", str(site / "first")])
    first_run_rows = parse_shown_rows(capsys)
    (site / "2024" / "AIS_2024_01_15.zip").write_bytes(make_archive(make_csv_line(5)))
    cli.main(
        [
            *base_args,
            "--folder",
            str(site / "second"),
            "--archives-of",
            str(site / "first"),
        ]
    )
    assert parse_shown_rows(capsys) == first_run_rows


@pytest.mark.parametrize("date_option", [[], ["--date", "15.01.2024"]])
def test_rejects_missing_or_invalid_date(date_option):
    with pytest.raises(SystemExit):
        cli.main(["profile-day", "--folder", "unused", *date_option])


def test_inspect_ports(site, capsys):
    cli.main(["inspect-ports", "--ports", str(site / "ports.csv")])
    assert ["unknown_size", "' '", "1", "NULL"] in parse_shown_rows(capsys)


def test_run(spark, site, monkeypatch):
    storm_body = make_weather_body(windspeed_10m=[80.0], visibility=[5000.0]).encode()
    monkeypatch.setattr(
        weather_service,
        "live_service",
        partial(weather_service.live_service, lambda url: (200, storm_body)),
    )
    date_args = ["--first-day", "2024-01-15", "--last-day", "2024-01-15"]
    path_args = [
        "--ports",
        str(site / "ports.csv"),
        "--folder",
        str(site / "out"),
        "--archive-url",
        site.as_uri(),
    ]
    cli.main(["run", *date_args, *path_args])
    events_df = EventStore(spark, str(site / "out" / "events")).read()
    assert collect_rows(events_df, "anomaly_type", "port_name", "suspicion") == [
        ("going_dark", "Home", "low")
    ]
    assert (
        spark.read.parquet(str(site / "out" / "dashboard" / "positions")).count() == 1
    )

    cli.main(["run", *date_args, *path_args, "--gap-s", str(4 * HOUR)])
    assert EventStore(spark, str(site / "out" / "events")).read().isEmpty()


def test_ingest_landed(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "AIS_2024_01_15.csv").write_text(
        f"{PING_HEADER}\n{make_csv_line()}\n"
    )
    cli.main(
        [
            "ingest-landed",
            "--landing",
            str(tmp_path / "landing"),
            "--folder",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out" / "pings")).count() == 1


def test_profile_files(spark, tmp_path, capsys):
    (tmp_path / "AIS_2024_01_15.csv").write_text(
        f"{PING_HEADER}\n{make_csv_line(imo='')}\n{make_csv_line(1)}\n"
    )
    cli.main(["profile-files", "--pings", str(tmp_path)])
    assert ["nulls", "imo", "1", "50.0"] in parse_shown_rows(capsys)


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_queries()
    )


def test_query_persists_table_and_export_writes_csv(spark, tiny_dir, tmp_path, capsys):
    store_path = str(tmp_path / "vessels")
    export_path = str(tmp_path / "saved")
    cli.main(
        ["query", "vessel_registry_upsert", "--inputs", tiny_dir, "--store", store_path]
    )
    assert parse_shown_rows(capsys)[1][:2] == ["mmsi", "vessel_name"]
    cli.main(
        ["export", "--table", store_path, "--save", export_path, "--format", "csv"]
    )
    stored_df = spark.read.parquet(store_path)
    assert collect_rows(
        spark.read.csv(export_path, stored_df.schema, header=True, escape='"')
    ) == collect_rows(stored_df)


def test_query_without_persisted_tables_rejects_store_option(tiny_dir):
    with pytest.raises(SystemExit, match="keeps no tables"):
        cli.main(["query", "going_dark", "--inputs", tiny_dir, "--store", "unused"])


def test_copy_to_database_forwards_rows_key_and_jdbc_options(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path), mode="append")
    with mock.patch.object(database, "insert_new_rows") as mock_insert:
        cli.main(
            [
                "copy-to-database",
                "--table",
                str(tmp_path),
                "--jdbc-url",
                "jdbc:x",
                "--into",
                "ids",
                "--key",
                "id",
            ]
        )
    copied_df, key_columns, jdbc_options = mock_insert.call_args.args
    assert (collect_rows(copied_df), key_columns, jdbc_options) == (
        [(0,), (1,)],
        ["id"],
        {"url": "jdbc:x", "dbtable": "ids"},
    )
