"""Tests for calling the library's formulas and rules from Spark SQL."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    DAY,
    HOUR,
    DEGREES_PER_KM,
    at,
    haversine_km,
    make_ping,
    pings,
    get_executed_plan,
    ports,
    collect_rows,
)
from wakeline.config import Thresholds
from wakeline.sources import inputs
from wakeline.sql_functions import (
    register_function,
    register_functions,
    register_tables,
)


def test_scalar_functions(spark):
    register_functions(spark, Thresholds(max_speed_kn=30))
    expected_by_expr = {
        "distance_km(10, 179.5, -11, -179)": pytest.approx(
            haversine_km(10, 179.5, -11, -179)
        ),
        "distance_km(NULL, 0, 0, 0)": None,
        "knots(1.852, 1800)": 2.0,
        "knots(1, 0)": None,
        "utc_date(TIMESTAMP '2024-01-16 01:00:00+02')": DAY,
        "nearest_hour(TIMESTAMP '2024-01-15 00:30:00Z')": at(HOUR),
        "zone_radius_km('Medium')": 5.0,
        "zone_radius_km(' ')": 1.0,
        "is_impossible_move(60, 3600)": True,
        "is_bad_weather(NULL, 999)": True,
        "failed_rules(1, NULL, 91, 180)": "ts_present,lat_in_range",
    }
    result_df = spark.sql(
        f"SELECT {', '.join(f'{expr} AS answer_{i}' for i, expr in enumerate(expected_by_expr))}"
    )
    assert (
        dict(zip(expected_by_expr, result_df.toArrow().to_pylist()[0].values()))
        == expected_by_expr
    )


def test_sql_rule_predicates_are_pushed_down_without_python_udfs(spark, tiny_dir):
    register_tables(inputs.pings(spark, tiny_dir), inputs.ports(spark, tiny_dir))
    register_function(spark, "draft_is_plausible", "draft double", F.col("draft") <= 25)
    plan = get_executed_plan(
        spark.sql(
            "SELECT mmsi FROM raw_pings WHERE lat_in_range(lat) AND draft_is_plausible(draft)"
        )
    )
    assert (
        "GreaterThanOrEqual(lat,-90.0)" in plan
        and "LessThanOrEqual(draft,25.0)" in plan
        and "Python" not in plan
    )


def test_table_functions(spark):
    ping_rows = [
        make_ping(0, sog=102.3),
        make_ping(0, sog=102.3),
        make_ping(HOUR, sog=1.0),
        make_ping(4 * HOUR, sog=2.0),
        make_ping(0, mmsi=2),
    ]
    register_tables(
        pings(spark, ping_rows),
        ports(spark, (10 + 3 * DEGREES_PER_KM, 20.0, "Small"), (11.0, 20.0, "Large")),
    )
    assert collect_rows(spark.sql("SELECT sog FROM vessel_track(1)")) == [
        (1.0,),
        (2.0,),
        (None,),
    ]
    assert collect_rows(spark.sql("SELECT mmsi, ts FROM signal_gaps(3600)")) == [
        (1, at(HOUR))
    ]
    assert collect_rows(
        spark.sql("SELECT port_id, port_km FROM ports_within(10, 20, 50)")
    ) == [(1, pytest.approx(3))]
