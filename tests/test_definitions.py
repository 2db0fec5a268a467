"""Tests that every query with a SQL definition returns the same result as that definition."""

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import TABLES, assert_tables_equal, run_sql, settings
from wakeline.config import MAX_BROADCAST_ROWS
from wakeline.queries.catalog import get_all_queries
from wakeline.queries.definitions import get_definition_sql, list_definition_names

QUERIES = get_all_queries()
DEFINED_QUERIES = sorted(QUERIES.keys() & set(list_definition_names()))
ORDER_DEPENDENT_QUERIES = [
    "track_segments",
    "position_spikes",
    "loitering",
    "port_approach_no_arrival",
    "port_visits",
    "port_daily_traffic",
    "voyages",
    "vessel_name_history",
    "port_context_effect",
    "flag_positions",
    "flag_incidents",
    "repeat_offenders",
    "value_counts",
    "meetings_under_way",
    "vessel_track_store",
]


@pytest.fixture(scope="module")
def rough_dir(data_dir, tmp_path_factory):
    """Build a skewed, dirty dataset: a third of the pings on one MMSI, random nulls, duplicates and tied timestamps."""
    output_dir = tmp_path_factory.mktemp("rough")
    for name in TABLES:
        shutil.copyfile(f"{data_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    rng = np.random.default_rng(7)
    pings = pq.read_table(f"{data_dir}/ais_pings.parquet")
    pings = pa.concat_tables([pings, pings.filter(rng.random(len(pings)) < 0.1)])
    columns = {name: pings[name] for name in pings.column_names}
    mmsis = pc.unique(pings["mmsi"]).sort()
    columns["mmsi"] = pc.if_else(
        pc.is_in(pings["mmsi"], mmsis[: len(mmsis) // 4]), mmsis[0], pings["mmsi"]
    )
    columns["ts"] = pc.if_else(
        rng.random(len(pings)) < 0.3,
        pc.floor_temporal(pings["ts"], 10, "minute"),
        pings["ts"],
    )
    for name in columns.keys() - {"mmsi", "file_date"}:
        columns[name] = pc.if_else(
            np.random.default_rng(list(name.encode())).random(len(pings)) < 0.03,
            None,
            columns[name],
        )
    pq.write_table(pa.table(columns), output_dir / "ais_pings.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def assert_matches_definition(spark, input_dir, query_name):
    assert_tables_equal(
        QUERIES[query_name](spark, input_dir),
        run_sql(get_definition_sql(query_name), input_dir),
    )


@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_query_matches_sql_definition(spark, data_dir, name):
    assert_matches_definition(spark, data_dir, name)


@pytest.mark.parametrize("name", ORDER_DEPENDENT_QUERIES)
def test_order_dependent_query_matches_definition_on_sliced_dirty_data(
    spark, rough_dir, sliced, name
):
    assert_matches_definition(spark, rough_dir, name)


@pytest.mark.parametrize(
    "name", ["fuse_pings", "port_proximity_tiered", "dark_rendezvous"]
)
def test_query_matches_definition_without_broadcast_joins(spark, data_dir, name):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, MAX_BROADCAST_ROWS.name: 0}
    ):
        assert_matches_definition(spark, data_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "hypothesis_report",
        "gap_threshold_sweep",
        "port_context_effect",
        "late_ping_merge",
        "stream_going_dark",
        "clean_run_report",
        "vessel_track_store",
        "map_window_store",
        "mmsi_handovers",
        "stream_reporting_sessions",
    ],
)
def test_query_matches_definition_on_empty_tables(spark, empty_dir, name):
    assert_matches_definition(spark, empty_dir, name)
