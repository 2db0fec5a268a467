"""Register the library's formulas, rules and lookups as functions for `spark.sql`.

These are SQL UDFs, which Spark inlines into the query plan, so they run without Python workers.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions import clock, geo
from wakeline.operators import cleaning
from wakeline.operators.ports import with_port_radius, zone_radius_km
from wakeline.operators.tracks import SEGMENT_COLUMNS, Tracks, is_impossible_move
from wakeline.operators.weather import is_bad_weather
from wakeline.schemas import PING_KEY_SCHEMA
from wakeline.sources.published import create_empty_df

_TABLE_FUNCTIONS = {
    "vessel_track(vessel bigint)": "SELECT * FROM clean_pings WHERE mmsi = vessel",
    "signal_gaps(longer_than_s bigint)": "SELECT * FROM track_segments WHERE elapsed_s > longer_than_s",
    "ports_within(lat double, lon double, km double)": """
        SELECT port_id, port_name, radius_km, distance_km(lat, lon, port_lat, port_lon) AS port_km
        FROM port_zones WHERE locatable AND distance_km(lat, lon, port_lat, port_lon) <= km""",
}


def register_functions(
    spark: SparkSession, limits: Thresholds = DEFAULT_THRESHOLDS
) -> None:
    """Register the scalar SQL functions in the session, using the same expressions as the operators."""
    coordinate_params = ("lat", "lon", "end_lat", "end_lon")
    functions = {
        "distance_km": (
            ", ".join(f"{name} double" for name in coordinate_params),
            geo.distance_km(*coordinate_params),
        ),
        "knots": ("km double, elapsed_s bigint", geo.speed_knots("km", "elapsed_s")),
        "utc_date": ("ts timestamp", clock.utc_date("ts")),
        "nearest_hour": ("ts timestamp", clock.nearest_hour("ts")),
        "zone_radius_km": ("harbor_size string", zone_radius_km()),
        "is_impossible_move": (
            "km double, elapsed_s bigint",
            is_impossible_move(limits=limits),
        ),
        "is_bad_weather": (
            "wind_kmh double, visibility_m double",
            is_bad_weather(limits),
        ),
        "mmsi_present": ("mmsi bigint", cleaning.mmsi_present()),
        "ts_present": ("ts timestamp", cleaning.ts_present()),
        "lat_in_range": ("lat double", cleaning.lat_in_range()),
        "lon_in_range": ("lon double", cleaning.lon_in_range()),
        "failed_rules": (PING_KEY_SCHEMA, cleaning.failed_rules()),
    }
    for name, (parameters, body) in functions.items():
        register_function(spark, name, parameters, body)


def register_function(
    spark: SparkSession, name: str, parameters: str, body: Column
) -> None:
    """Register a column expression, such as a custom validation rule, as a SQL function taking `parameters`."""
    plan = (
        create_empty_df(spark, parameters)
        .select(body.alias(name))
        ._jdf.queryExecution()
        .analyzed()
    )
    sql = plan.projectList().head().child().sql()
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURN {sql}")


def register_tables(
    raw_df: DataFrame, ports_df: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> None:
    """Register the scalar functions, temporary views of the pings and ports, and table functions over those views.

    The views are `raw_pings`, `clean_pings`, `track_segments` and `port_zones`. The table functions are
    `vessel_track(mmsi)`, `signal_gaps(longer_than_s)` and `ports_within(lat, lon, km)`.
    """
    spark = raw_df.sparkSession
    register_functions(spark, limits)
    views = {
        "raw_pings": raw_df,
        "clean_pings": cleaning.clean_pings(raw_df),
        "track_segments": Tracks.from_raw(raw_df).segments().select(*SEGMENT_COLUMNS),
        "port_zones": with_port_radius(ports_df),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for signature, query in _TABLE_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS TABLE RETURN {query}"
        )
