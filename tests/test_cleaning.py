"""Tests for validation, deduplication, the clean ping stores and the vessel registry."""

from datetime import timedelta

import pytest

from tests.support import (
    DAY,
    HOUR,
    assert_externally_readable,
    assert_tables_equal,
    at,
    make_ping,
    pings,
    collect_rows,
    run_sql,
    stopped_at,
)
from wakeline.operators import cleaning
from wakeline.operators.tracks import Tracks
from wakeline.plans.clean_store import CleanStore, PingDayStore
from wakeline.plans.registries import VesselRegistry
from wakeline.queries import validation
from wakeline.queries.definitions import get_definition_sql
from wakeline.sources import inputs
from wakeline.sources.days import iter_daily_batches

NEXT_DAY = DAY + timedelta(days=1)


def test_validation_accepts_boundary_values_and_rejects_nulls(spark):
    raw_df = pings(
        spark,
        [
            make_ping(0, 90.0, -180.0),
            make_ping(None, 91.0, None, mmsi=None),
            make_ping(1, None, 180.0),
        ],
    )
    assert collect_rows(cleaning.valid_pings(raw_df), "ts") == [(at(0),)]
    assert collect_rows(cleaning.invalid_pings(raw_df), "failed_rules") == [
        ("lat_in_range",),
        ("mmsi_present,ts_present,lat_in_range,lon_in_range",),
    ]
    assert cleaning.valid_pings(raw_df, {"timed": cleaning.ts_present}).count() == 2


def test_masks_only_exact_sentinel_values(spark):
    raw_df = pings(
        spark,
        [
            make_ping(0, sog=102.3, cog=0.0),
            make_ping(1, sog=102.2, cog=360.0),
            make_ping(2),
        ],
    )
    assert collect_rows(
        cleaning.clean_pings(raw_df), "ts", "sog", "sog_sentinel", "cog", "cog_sentinel"
    ) == [
        (at(0), None, True, 0.0, False),
        (at(1), 102.2, False, None, True),
        (at(2), None, False, None, False),
    ]
    assert collect_rows(cleaning.strictly_clean_pings(raw_df), "ts") == [(at(2),)]
    with pytest.raises(ValueError):
        cleaning.exclude_sentinels(raw_df, "keep")


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_is_deterministic_across_code_paths(
    spark, whole_or_sliced, partitions
):
    duplicates = [
        make_ping(0, 0.0, sog=None, vessel_name="A"),
        make_ping(0, -0.0, sog=102.3, vessel_name="b"),
        make_ping(0, 0.0, sog=102.3, vessel_name="Z", width=None),
        make_ping(0, 0.0, sog=102.3, vessel_name="Z", width=4.0),
    ]
    raw_df = pings(spark, duplicates * 30).repartition(partitions)
    assert collect_rows(
        cleaning.clean_pings(raw_df), "sog", "vessel_name", "width"
    ) == [(None, "Z", 4.0)]
    assert collect_rows(
        cleaning.clean_columns(raw_df, "vessel_name"), "vessel_name"
    ) == [("Z",)]
    assert collect_rows(
        Tracks.from_raw(raw_df, "sog", "vessel_name").pings, "sog", "vessel_name"
    ) == [(None, "Z")]


def test_clean_store_rebuild_is_idempotent_and_quarantines_invalid_rows(
    spark, tmp_path
):
    store = CleanStore(spark, str(tmp_path))
    raw_df = pings(
        spark, [make_ping(0), make_ping(0, file_date=NEXT_DAY), make_ping(1, 91.0)]
    )
    store.rebuild(raw_df)
    assert collect_rows(store.rebuild(raw_df), "ts", "file_date") == [(at(0), DAY)]
    assert collect_rows(spark.read.parquet(store.quarantine.path), "failed_rules") == [
        ("lat_in_range",)
    ]


def test_report_reconciles_row_counts_without_extra_scans(spark, tmp_path):
    first_day_records = [
        make_ping(0, sog=102.3),
        make_ping(0, sog=102.3),
        make_ping(None, lat=91.0),
        make_ping(1, imo="IMO1", status=0),
    ]
    raw_df = pings(spark, [*first_day_records, make_ping(0, file_date=NEXT_DAY)])
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    instrumented_df = raw_df.coalesce(2).mapInArrow(count_rows, raw_df.schema)
    baseline_df = CleanStore(spark, str(tmp_path / "plain")).rebuild(instrumented_df)
    baseline_rows_read = row_counter.value
    store = CleanStore(spark, str(tmp_path / "reported"))
    for _ in range(2):
        store.rebuild_with_report(instrumented_df)
    assert row_counter.value == 3 * baseline_rows_read
    assert_tables_equal(store.pings.read().select(*baseline_df.columns), baseline_df)
    assert collect_rows(store.quarantine.read(), "failed_rules") == [
        ("ts_present,lat_in_range",)
    ]

    single_count_metrics = [
        "duplicates",
        "imo_unreliable",
        "invalid",
        "lat_in_range",
        "sog_sentinel",
        "status_missing",
        "ts_present",
    ]
    first_day_counts = dict.fromkeys(single_count_metrics, 1) | {
        "read": 4,
        "stored": 2,
        "draft_missing": 2,
        "cargo_missing": 2,
    }
    expected = [
        *((DAY, *item) for item in first_day_counts.items()),
        (NEXT_DAY, "read", 1),
        (NEXT_DAY, "duplicates", 1),
    ]
    report_df = spark.read.parquet(str(tmp_path / "reported" / "report"))
    assert (collect_rows(report_df.filter("n > 0")), report_df.count()) == (
        sorted(expected),
        30,
    )


def test_refreshing_one_day_preserves_other_partitions(spark, tiny_dir, tmp_path):
    original_df = validation.clean_sink(spark, tiny_dir, str(tmp_path))
    day_filter = f"file_date = DATE '{DAY}'"
    assert_tables_equal(
        original_df.filter(day_filter),
        run_sql(get_definition_sql("clean_pings"), tiny_dir, day_filter),
    )
    refreshed_df = CleanStore(spark, str(tmp_path)).refresh_days(
        pings(spark, [make_ping(0)])
    )
    assert refreshed_df.filter(day_filter).count() == 1
    assert_tables_equal(
        refreshed_df.filter(f"NOT {day_filter}"),
        original_df.filter(f"NOT {day_filter}"),
    )


def test_incremental_merge_matches_batch_cleaning(spark, tiny_dir, tmp_path):
    store = PingDayStore(spark, str(tmp_path))
    for batch_index, batch_df in enumerate(
        iter_daily_batches(inputs.pings(spark, tiny_dir), days_per_batch=1)
    ):
        if batch_index == 2:
            with stopped_at("pings"):
                store.merge(batch_df)
        if batch_index == 4:
            with stopped_at("pings", after=True):
                store.merge(batch_df)
        store.merge(batch_df)
    assert_tables_equal(
        store.merge_log.read(), run_sql(get_definition_sql("late_ping_merge"), tiny_dir)
    )
    assert_tables_equal(
        store.pings.read().drop("ping_date"),
        run_sql(get_definition_sql("clean_pings"), tiny_dir),
    )
    assert_externally_readable(store.pings)
    assert_externally_readable(store.merge_log)


def test_late_pings_are_deduplicated_against_unmasked_stored_values(spark, tmp_path):
    store = PingDayStore(spark, str(tmp_path))
    store.merge(
        pings(
            spark,
            [make_ping(-HOUR), make_ping(0, sog=102.3, cog=5.0), make_ping(1, sog=7.0)],
        )
    )
    previous_day_files = store.pings.read([at(-HOUR).date()]).inputFiles()
    late_df = pings(
        spark,
        [
            make_ping(0, cog=1.0, file_date=NEXT_DAY),
            make_ping(1, sog=6.0, file_date=NEXT_DAY),
        ],
    )
    store.merge(late_df)
    assert collect_rows(store.merge_log.read())[-1] == (NEXT_DAY, DAY, 0, 1, 1, 2)
    assert collect_rows(store.pings.read([DAY]), "ts", "sog", "cog") == [
        (at(0), None, 5.0),
        (at(1), 6.0, None),
    ]
    assert store.pings.read([at(-HOUR).date()]).inputFiles() == previous_day_files

    files_before = sorted(store.pings.read().inputFiles())
    log_before = collect_rows(store.merge_log.read())
    store.merge(late_df)
    assert sorted(store.pings.read().inputFiles()) == files_before
    assert collect_rows(store.merge_log.read()) == log_before


def test_vessel_registry_keeps_latest_known_value_per_attribute(spark, tmp_path):
    registry = VesselRegistry(spark, str(tmp_path))
    newer_df = pings(
        spark,
        [
            make_ping(5, vessel_name="NEW ", length=0.0),
            make_ping(9, vessel_name="  ", imo="IMO0000000"),
        ],
    )
    for batch_df in (
        newer_df,
        pings(spark, [make_ping(1, vessel_name="OLD", imo="IMO1", length=30.0)]),
        newer_df,
    ):
        registry.merge(batch_df)
    assert collect_rows(registry.read()) == [
        (1, "NEW ", "IMO1", None, None, 0.0, None, at(1), at(9))
    ]
    assert collect_rows(spark.read.parquet(str(tmp_path)), "mmsi") == [(1,)]
