"""Test that direct reads of published tables return exactly the current rows after reruns and interrupted writes."""

from datetime import date

import pytest

from tests.support import (
    assert_externally_readable,
    assert_tables_equal,
    make_df,
    killed_after_moves,
    collect_rows,
    stopped_while_publishing,
)
from wakeline.queries import anomalies, reports, validation, weather
from wakeline.sources.published import AppendTable, OverwriteTable

MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)
NUMBERS_SCHEMA = "day date, key int, value string"


def make_numbers_df(spark, *records):
    return make_df(spark, records, NUMBERS_SCHEMA)


@pytest.mark.parametrize(
    "query, subfolder, file_format",
    [
        (validation.clean_pings, "pings", "parquet"),
        (validation.clean_sink, "pings", "parquet"),
        (anomalies.flagged_events, "", "parquet"),
        (anomalies.event_sink, "", "json"),
        (reports.dashboard_extract, "counts", "parquet"),
    ],
)
def test_publish_is_idempotent_across_restart_and_rerun(
    spark, tiny_dir, tmp_path, query, subfolder, file_format
):
    with stopped_while_publishing():
        query(spark, tiny_dir, str(tmp_path))
    query(spark, tiny_dir, str(tmp_path))
    files_before = sorted(tmp_path.rglob("*"))
    result_df = query(spark, tiny_dir, str(tmp_path))
    stored_df = spark.read.load(
        str(tmp_path / subfolder), file_format, result_df.schema
    )
    assert_tables_equal(stored_df.select(*result_df.columns), result_df)
    assert sorted(tmp_path.rglob("*")) == files_before and not result_df.isEmpty()


def test_enriched_pings_are_partitioned_by_ping_date(spark, tiny_dir, tmp_path):
    monday_df = weather.fuse_pings(spark, tiny_dir, str(tmp_path)).filter(
        "to_date(ts) = '2024-01-15'"
    )
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "ping_date=2024-01-15")), monday_df
    )


@pytest.mark.parametrize("day_column", ["day", None])
def test_overwrite_can_read_from_target_and_deletes_no_files(
    spark, tmp_path, day_column
):
    table = OverwriteTable(spark, str(tmp_path), day_column)
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not ours")
    initial_df = table.replace(
        make_numbers_df(spark, (MONDAY, 1, "a"), (MONDAY, 2, None), (TUESDAY, 3, "c"))
    )
    old_files = {path.name for path in tmp_path.rglob("part-*")}
    assert collect_rows(table.replace(initial_df.filter("key = 2"))) == [
        (MONDAY, 2, None)
    ]
    assert collect_rows(
        spark.read.parquet(str(tmp_path), pathGlobFilter="*.parquet"), "key"
    ) == [(2,)]
    assert {
        path.name for path in (tmp_path / "_replaced").rglob("part-*")
    } == old_files and unrelated_file.exists()
    assert collect_rows(table.replace(make_numbers_df(spark))) == []


def test_overwrites_only_specified_partitions_and_recovers_from_interruption(
    spark, tmp_path
):
    table = OverwriteTable(spark, str(tmp_path), "day")
    table.replace(make_numbers_df(spark, (MONDAY, 1, "a"), (TUESDAY, 2, "b")))
    with stopped_while_publishing():
        table.replace(make_numbers_df(spark, (MONDAY, 3, "c")), [MONDAY])
    assert collect_rows(
        table.replace(make_numbers_df(spark, (MONDAY, 3, "c")), [MONDAY]), "key"
    ) == [(2,), (3,)]
    assert collect_rows(table.replace(make_numbers_df(spark), [TUESDAY]), "key") == [
        (3,)
    ]


def test_overwrite_can_change_file_format(spark, tmp_path):
    df = make_numbers_df(spark, (MONDAY, 1, "a"))
    for file_format in ("json", "parquet", "orc"):
        assert collect_rows(
            OverwriteTable(spark, str(tmp_path), "day", file_format).replace(df)
        ) == collect_rows(df)


@pytest.mark.parametrize("kind", [OverwriteTable, AppendTable])
def test_table_is_empty_before_first_write(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path / "numbers"), "day", schema=NUMBERS_SCHEMA)
    assert (
        collect_rows(table.read()),
        collect_rows(table.read([MONDAY])),
        table.days(),
    ) == ([], [], [])


def test_upsert_updates_versions_of_changed_partitions_only(spark, tmp_path):
    table = OverwriteTable(spark, str(tmp_path), "day", schema=NUMBERS_SCHEMA)
    table.upsert(
        make_numbers_df(spark, (MONDAY, 1, "a"), (MONDAY, 2, "b"), (TUESDAY, 3, "c")),
        ["key"],
    )
    versions_before = dict(collect_rows(table.versions()))
    table.upsert(
        make_numbers_df(spark, (MONDAY, 2, "B"), (MONDAY, 4, "d"), (TUESDAY, 3, "c")),
        ["key"],
    )
    assert collect_rows(table.read(), "key", "value") == [
        (1, "a"),
        (2, "B"),
        (3, "c"),
        (4, "d"),
    ]
    assert [
        day
        for day, version in collect_rows(table.versions())
        if version != versions_before[day]
    ] == [MONDAY]
    assert_externally_readable(table)


@pytest.mark.parametrize("day_column", ["day", None])
@pytest.mark.parametrize("moves", range(1, 6))
def test_crash_between_file_moves_recovers_all_old_or_all_new_rows(
    spark, tmp_path, day_column, moves
):
    table = OverwriteTable(spark, str(tmp_path), day_column, schema=NUMBERS_SCHEMA)
    table.replace(make_numbers_df(spark, (MONDAY, 1, "old"), (TUESDAY, 2, "old")))
    with killed_after_moves(moves):
        table.replace(make_numbers_df(spark, (MONDAY, 1, "new"), (TUESDAY, 2, "new")))
    assert (
        collect_rows(table.read_for_update(), "value")
        == [("old" if moves < 3 else "new",)] * 2
    )
    assert_externally_readable(table)


@pytest.mark.parametrize("day_column", ["day", None])
def test_retried_batch_overwrites_previous_attempt(spark, tmp_path, day_column):
    table = AppendTable(spark, str(tmp_path), day_column, schema=NUMBERS_SCHEMA)
    for batch_id in range(3):
        table.append(
            make_numbers_df(
                spark, (TUESDAY if batch_id == 2 else MONDAY, batch_id, "first")
            ),
            batch_id,
        )
    assert collect_rows(table.read_before(2), "key") == [(0,), (1,)]
    assert collect_rows(
        table.append(make_numbers_df(spark, (MONDAY, 2, "again")), 2)
    ) == [(MONDAY, 2, "again")]
    assert collect_rows(table.read(), "key", "value") == [
        (0, "first"),
        (1, "first"),
        (2, "again"),
    ]
    assert (table.batches(), collect_rows(table.read_batch(1), "key")) == (
        [0, 1, 2],
        [(1,)],
    )
    assert_externally_readable(table)
