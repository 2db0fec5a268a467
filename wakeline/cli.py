"""Command-line interface to fetch and profile data, run the end-to-end pipeline, or run a single query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame

from wakeline.config import Thresholds
from wakeline.operators.reports import flags_by_type
from wakeline.plans import inspection
from wakeline.plans.archive_store import ArchiveStore
from wakeline.plans.dashboard import Dashboard
from wakeline.plans.full_run import FullPipeline
from wakeline.plans.weather_store import WeatherStore
from wakeline.queries.catalog import get_all_queries
from wakeline.session import build_session
from wakeline.sources import archives, database, ping_csv, port_csv, weather_service
from wakeline.streaming.ingest import CsvIngest

_MAX_SHOWN_ROWS = 1000
_DATE_ARGUMENT = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD", "required": True}

_ARGUMENTS = {
    "name": {
        "choices": list(get_all_queries()),
        "metavar": "NAME",
        "help": "a name that the list command shows",
    },
    "--date": {**_DATE_ARGUMENT, "help": "the day to fetch"},
    "--first-day": {**_DATE_ARGUMENT, "help": "the first day to fetch"},
    "--last-day": {**_DATE_ARGUMENT, "help": "the last day to fetch"},
    "--folder": {
        "required": True,
        "help": "where tables are kept; on a cluster, a shared file system",
    },
    "--landing": {"required": True, "help": "the folder in which CSV files arrive"},
    "--pings": {
        "required": True,
        "help": "a daily CSV file with its date in its path, or a folder of them",
    },
    "--ports": {"required": True, "help": "the port list as a CSV file"},
    "--inputs": {"required": True, "help": "the folder that holds the input tables"},
    "--store": {
        "help": "for a job that keeps tables: where, so that a later call can go on from them"
    },
    "--table": {
        "required": True,
        "help": "the folder of a table that a job has stored",
    },
    "--save": {
        "help": "a new folder to write the rows to as plain files; without it, the first rows are shown"
    },
    "--format": {
        "choices": ["parquet", "csv", "json", "orc"],
        "default": "parquet",
        "help": "the format to save in",
    },
    "--jdbc-url": {
        "required": True,
        "help": "the database; its JDBC library must be on Spark's class path",
    },
    "--into": {"required": True, "help": "the table in the database"},
    "--key": {
        "required": True,
        "nargs": "+",
        "help": "the columns that identify a row",
    },
    "--archive-url": {
        "default": archives.PUBLIC_ARCHIVE_URL,
        "help": "where the daily archives are published",
    },
    "--archives-of": {
        "metavar": "FOLDER",
        "help": "take the archives kept under an earlier --folder; download none",
    },
    "--wind-url": {
        "default": weather_service.ENDPOINT_URLS["archive"],
        "help": "the service for wind",
    },
    "--visibility-url": {
        "default": weather_service.ENDPOINT_URLS["historical_forecast"],
        "help": "the service for visibility",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wakeline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        return subparser

    source_args = ("--archive-url", "--archives-of", "--wind-url", "--visibility-url")
    add_command(
        "profile-day",
        _profile_day,
        "--date",
        "--folder",
        "--archive-url",
        "--archives-of",
    )
    add_command("profile-files", _profile_files, "--pings")
    add_command("inspect-ports", _inspect_ports, "--ports")
    run_parser = add_command(
        "run", _run, "--first-day", "--last-day", "--ports", "--folder", *source_args
    )
    for field in fields(Thresholds):
        option = f"--{field.name.replace('_', '-')}"
        run_parser.add_argument(
            option,
            type=field.type,
            default=field.default,
            help="a rule limit; by default %(default)s",
        )
    add_command("repair-archives", _repair_archives, "--folder")
    add_command("ingest-landed", _ingest_landed, "--landing", "--folder")
    add_command("list", _list)
    add_command("query", _query, "name", "--inputs", "--store", "--save", "--format")
    add_command("export", _export, "--table", "--save", "--format")
    add_command(
        "copy-to-database",
        _copy_to_database,
        "--table",
        "--jdbc-url",
        "--into",
        "--key",
    )
    return parser


def _profile_day(options: argparse.Namespace) -> None:
    """Download one day of pings and profile it."""
    server = _build_archive_server(options)
    raw_path = f"{options.folder}/raw"
    _show_inspection(
        inspection.fetch_and_profile_day(
            build_session(), options.date.isoformat(), server, raw_path
        )
    )


def _profile_files(options: argparse.Namespace) -> None:
    """Profile ping files that are already extracted."""
    _show_inspection(
        inspection.profile_raw_pings(
            ping_csv.scan_pings(build_session(), options.pings)
        )
    )


def _inspect_ports(options: argparse.Namespace) -> None:
    """Profile a port list and check its harbor sizes."""
    _show_inspection(inspection.profile_port_list(build_session(), options.ports))


def _run(options: argparse.Namespace) -> None:
    """Download, clean and enrich pings and flag anomalies for a date range, resuming from previous runs."""
    spark = build_session()
    thresholds = Thresholds(
        **{field.name: getattr(options, field.name) for field in fields(Thresholds)}
    )
    pipeline = FullPipeline(spark, options.folder, thresholds)
    manifest_df = archives.day_manifest(
        archives.calendar(spark, options.first_day, options.last_day)
    )
    pipeline.ingest(
        _build_archive_server(options)(pipeline.raw.days_to_fetch(manifest_df))
    )
    pipeline.validate()

    weather_store = WeatherStore(spark, f"{options.folder}/weather")
    urls = {"archive": options.wind_url, "historical_forecast": options.visibility_url}
    weather_store.gather(
        pipeline.unfused_pings(), weather_service.live_service(urls=urls)
    )
    pipeline.fuse(
        port_csv.with_port_id(port_csv.read_port_csv(spark, options.ports)),
        weather_store.answers.read(),
    )

    events_df = pipeline.flag()
    Dashboard(spark, f"{options.folder}/dashboard").publish(events_df)
    _show(flags_by_type(events_df).orderBy("anomaly_type"))


def _repair_archives(options: argparse.Namespace) -> None:
    """Verify stored ZIP archives and their members, re-extract corrupt members, and mark corrupt ZIPs for download."""
    findings_df = ArchiveStore(build_session(), f"{options.folder}/archives").repair()
    _show(
        findings_df.groupBy("file_kind", "state").count().orderBy("file_kind", "state")
    )


def _ingest_landed(options: argparse.Namespace) -> None:
    """Ingest and clean CSV files added to the landing directory since the last run."""
    spark = build_session()
    CsvIngest(spark, options.folder).run_available(
        ping_csv.stream_text(spark, options.landing)
    )


def _list(_: argparse.Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, query in get_all_queries().items():
        print(f"{name:<27}{inspect.getdoc(query).splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run a single query on a directory of input tables."""
    query = get_all_queries()[options.name]
    if options.store and "output" not in inspect.signature(query).parameters:
        raise SystemExit(f"{options.name} keeps no tables, so it takes no --store")
    query_kwargs = {"output": options.store} if options.store else {}
    _save_or_show(query(build_session(), options.inputs, **query_kwargs), options)


def _export(options: argparse.Namespace) -> None:
    """Export the current rows of a stored table to plain files for a dashboard or another tool."""
    _save_or_show(_read_stored_table(options.table), options)


def _copy_to_database(options: argparse.Namespace) -> None:
    """Insert rows from a stored table into a database table, skipping keys that already exist."""
    jdbc_options = {"url": options.jdbc_url, "dbtable": options.into}
    database.insert_new_rows(
        _read_stored_table(options.table), options.key, jdbc_options
    )


def _build_archive_server(options: argparse.Namespace) -> archives.ArchiveServer:
    if options.archives_of:
        return ArchiveStore(build_session(), f"{options.archives_of}/archives").serve
    store = ArchiveStore(build_session(), f"{options.folder}/archives")
    return store.in_front_of(archives.live_archives(options.archive_url))


def _read_stored_table(path: str) -> DataFrame:
    return build_session().read.parquet(path)


def _save_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.save(
            options.save,
            options.format,
            **(port_csv.CSV_OPTIONS if options.format == "csv" else {}),
        )
    else:
        df.show(truncate=False)


def _show_inspection(report: inspection.TableProfile) -> None:
    _show(report.columns)
    _show(report.first_rows)
    _show(report.profile.orderBy(*report.profile.columns))


def _show(df: DataFrame) -> None:
    df.show(_MAX_SHOWN_ROWS, truncate=False)
