"""Build weather API requests, parse and validate the responses, and join the readings to positions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.clock import HOUR_S, nearest_hour, utc_date
from wakeline.functions.geo import cell_index
from wakeline.operators.joins import lookup

CELL_DEG = 0.25
CELL_KEY = ("cell_y", "cell_x")
CELL_HOUR_KEY = (*CELL_KEY, "hour_ts")
CELL_DAY_KEY = (*CELL_KEY, "request_date")

# For each weather variable: its output column, its API name, and the only endpoint with historical data for it.
WEATHER_VARIABLES = (
    ("wind_kmh", "windspeed_10m", "archive"),
    ("visibility_m", "visibility", "historical_forecast"),
)
WEATHER_COLUMNS = tuple(column for column, _, _ in WEATHER_VARIABLES)

_RESPONSE_KEY = ("response_id", "variable_name", "endpoint", "http_status")
_STRICT_JSON_OPTIONS = {"allowNonNumericNumbers": "false"}
_HOUR_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"


def with_weather_key(positions: DataFrame) -> DataFrame:
    """Add the weather join key: grid cell and nearest hour."""
    return positions.withColumns(
        {
            "cell_y": cell_index("lat", CELL_DEG),
            "cell_x": cell_index("lon", CELL_DEG),
            "hour_ts": nearest_hour("ts"),
        }
    )


def with_response_cell(responses: DataFrame) -> DataFrame:
    """Add the grid cell containing each response's coordinates."""
    return responses.withColumns(
        {
            "cell_y": cell_index("latitude", CELL_DEG),
            "cell_x": cell_index("longitude", CELL_DEG),
        }
    )


def get_weather_keys(pings: DataFrame) -> DataFrame:
    """Return the pings' distinct (cell, hour) keys with the request date, cell centre and ping count."""
    keys = (
        with_weather_key(pings).groupBy(*CELL_HOUR_KEY).agg(F.count("*").alias("pings"))
    )
    return keys.select(
        *CELL_HOUR_KEY,
        utc_date("hour_ts").alias("request_date"),
        *_cell_centre_columns(),
        "pings",
    )


def get_cell_days(positions: DataFrame) -> DataFrame:
    """Return the distinct (cell, day) keys for which the positions need weather data."""
    return (
        with_weather_key(positions)
        .select(*CELL_KEY, utc_date("hour_ts").alias("request_date"))
        .distinct()
    )


def build_weather_requests(positions: DataFrame) -> DataFrame:
    """Build one request per cell, day and variable, not per ping or hour, since a response covers a full day."""
    stack_args = ", ".join(
        f"'{variable}', '{endpoint}'" for _, variable, endpoint in WEATHER_VARIABLES
    )
    requests = get_cell_days(positions).selectExpr(
        "*",
        f"stack({len(WEATHER_VARIABLES)}, {stack_args}) AS (variable_name, endpoint)",
    )
    return requests.select("*", *_cell_centre_columns())


def filter_responses_for_positions(
    responses: DataFrame, positions: DataFrame
) -> DataFrame:
    """Filter responses to the positions' cells and days. With few positions, this avoids parsing most bodies."""
    return lookup(
        with_response_cell(responses),
        get_cell_days(positions),
        CELL_DAY_KEY,
        "left_semi",
    ).drop(*CELL_KEY)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse bodies into one row per response and requested variable, with `unit`, `times` and `entries`.

    Invalid JSON is treated as having no keys, and missing arrays default to empty. `entries` holds the variable's raw
    JSON values; `readings` holds them as doubles, with null for non-numeric values.
    """
    # The parser ignores content after the first value. It reaches the sentinel key only if there is no trailing data.
    wrapped = F.try_parse_json(
        F.concat(F.lit('{"body":'), "body", F.lit(',"whole":true}'))
    )
    is_fully_parsed = F.try_variant_get("_json", "$.whole", "boolean")
    valid_json = F.when(is_fully_parsed, F.col("_json"))
    series = F.col("_hourly")[F.col("variable_name")]
    entries = series.try_cast("array<variant>")
    # Parsing an array from text is several times faster than casting each element, but all must match the type.
    times = F.from_json(
        F.when(is_fully_parsed, F.col("body")), "hourly struct<time: array<string>>"
    )["hourly"]["time"]
    numeric_series = F.from_json(
        F.to_json(series), "array<double>", _STRICT_JSON_OPTIONS
    )
    return (
        responses.withColumn("_json", wrapped)
        .select(
            *responses.columns,
            F.try_variant_get(
                valid_json, "$.body.hourly_units", "map<string, string>"
            ).alias("_units"),
            F.try_variant_get(
                valid_json, "$.body.hourly", "map<string, variant>"
            ).alias("_hourly"),
            F.coalesce(times, F.array()).alias("times"),
        )
        .withColumn("variable_name", explode_variables())
        .select(
            *responses.columns,
            "variable_name",
            F.coalesce(
                F.col("_units")[F.col("variable_name")], F.lit("not returned")
            ).alias("unit"),
            "times",
            F.coalesce(entries, F.array()).alias("entries"),
            F.coalesce(
                numeric_series, F.transform(entries, _parse_number), F.array()
            ).alias("readings"),
        )
    )


def explode_variables() -> Column:
    """Explode a request's `variable_list` into one row per distinct variable name."""
    return F.explode(F.array_distinct(F.split("variable_list", ",")))


def with_summary(parsed_responses: DataFrame) -> DataFrame:
    """Add `first_times` and `first_values`: text previews of the first three timestamps and six readings."""

    def format_entry(entry: Column) -> Column:
        return F.coalesce(
            F.replace(F.format_number(_parse_number(entry), 1), F.lit(",")),
            F.to_json(entry),
        )

    return parsed_responses.withColumns(
        {
            "first_times": F.array_join(F.slice("times", 1, 3), ",", "null"),
            "first_values": F.array_join(
                F.transform(F.slice("entries", 1, 6), format_entry), ",", "null"
            ),
        }
    )


def with_coverage(parsed_responses: DataFrame) -> DataFrame:
    """Add `hours_total`, `hours_filled` (non-null entry count) and `populated` (at least one non-null entry)."""
    non_null_entries = F.filter("entries", lambda entry: ~F.is_variant_null(entry))
    with_counts = parsed_responses.withColumns(
        {"hours_total": F.size("entries"), "hours_filled": F.size(non_null_entries)}
    )
    return with_counts.withColumn("populated", F.col("hours_filled") > 0)


def with_date_check(parsed_responses: DataFrame) -> DataFrame:
    """Add `on_requested_day`, since an endpoint can return a complete series for the wrong day.

    All timestamps start with the requested date if and only if the minimum and maximum do.
    """
    matches_date = " AND ".join(
        f"startswith({bound_func}(times), string(request_date))"
        for bound_func in ("array_min", "array_max")
    )
    is_complete = "size(times) > 0 AND NOT exists(times, entry -> entry IS NULL)"
    return parsed_responses.selectExpr(
        "*", f"{is_complete} AND {matches_date} AS on_requested_day"
    )


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Return the status, unit and a preview of timestamps and readings per response and variable."""
    return with_summary(parse_responses(responses)).select(
        *_RESPONSE_KEY, "unit", "first_times", "first_values"
    )


def compute_response_coverage(responses: DataFrame) -> DataFrame:
    """Count total and non-null hourly values per response and variable."""
    return with_coverage(parse_responses(responses)).select(
        *_RESPONSE_KEY, "hours_total", "hours_filled", "populated"
    )


def check_response_dates(responses: DataFrame) -> DataFrame:
    """Check that timestamps fall on the requested date, per response and variable."""
    return with_date_check(parse_responses(responses)).select(
        *_RESPONSE_KEY, "request_date", "on_requested_day"
    )


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return the summary, coverage and date check per response and variable, regardless of HTTP status."""
    checked = with_date_check(with_summary(with_coverage(parse_responses(responses))))
    coverage_columns = ("hours_total", "hours_filled", "populated")
    return checked.select(
        *_RESPONSE_KEY,
        "unit",
        *coverage_columns,
        "first_times",
        "first_values",
        "on_requested_day",
    )


def verify_sources(responses: DataFrame) -> DataFrame:
    """Assess each endpoint and variable by counting successful, populated and correctly dated responses."""
    is_successful = F.col("http_status") == 200
    is_populated = is_successful & F.col("populated")
    is_confirmed = is_populated & F.col("on_requested_day")
    return (
        audit_responses(responses)
        .groupBy("endpoint", "variable_name")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(is_successful).alias("answered"),
            F.count_if(is_populated).alias("populated"),
            F.count_if(is_confirmed).alias("confirmed"),
            F.count_if(is_populated & ~is_confirmed).alias("false_successes"),
            *(
                F.sum(F.when(is_confirmed, F.col(column)).otherwise(0)).alias(column)
                for column in ("hours_filled", "hours_total")
            ),
            (F.count_if(is_confirmed) > 0).alias("viable"),
        )
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Flatten successful responses to one row per response, variable and element of the time array."""
    hourly = _explode_hourly_readings(
        parse_responses(responses.filter("http_status = 200")), F.size("times") > 0
    )
    return hourly.select(
        "response_id",
        "variable_name",
        "entry_no",
        "endpoint",
        "latitude",
        "longitude",
        "hour_ts",
        "reading",
    )


def extract_trusted_readings(responses: DataFrame) -> DataFrame:
    """Extract readings by cell and hour, keeping those from the variable's designated endpoint and requested day.

    Each weather column is a struct that sorts by recency and ends with `reading`, so `max` picks the latest revision.
    """
    source_filters = {
        column: f"variable_name = '{name}' AND endpoint = '{endpoint}'"
        for column, name, endpoint in WEATHER_VARIABLES
    }
    endpoints = [endpoint for _, _, endpoint in WEATHER_VARIABLES]
    successful = responses.filter("http_status = 200").filter(
        F.col("endpoint").isin(endpoints)
    )
    parsed_responses = with_date_check(
        parse_responses(with_response_cell(successful)).filter(
            " OR ".join(source_filters.values())
        )
    )
    hourly = _explode_hourly_readings(parsed_responses, F.col("on_requested_day"))
    revision = "struct(fetched_at, response_id, entry_no, reading)"
    return hourly.selectExpr(
        *CELL_HOUR_KEY,
        *(
            f"if({condition} AND reading IS NOT NULL, {revision}, NULL) AS {column}"
            for column, condition in source_filters.items()
        ),
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Keep the latest reading per cell, hour and variable. Accepts `extract_trusted_readings` output or its own."""
    latest = readings.groupBy(*CELL_HOUR_KEY).agg(
        *(F.max(column).alias(column) for column in WEATHER_COLUMNS)
    )
    # Use a single predicate: a separate `hour_ts` filter would be pushed down and parse every timestamp twice.
    return latest.filter(
        f"if(hour_ts IS NULL, NULL, coalesce({', '.join(WEATHER_COLUMNS)})) IS NOT NULL"
    )


def extract_reading_values(readings: DataFrame) -> DataFrame:
    """Extract the numeric values from the structs returned by `get_latest_readings`."""
    return readings.selectExpr(
        *CELL_HOUR_KEY, *(f"{column}.reading AS {column}" for column in WEATHER_COLUMNS)
    )


def weather_hourly(responses: DataFrame) -> DataFrame:
    """Return hourly wind and visibility per cell, each from its own endpoint. Later failures never erase a value."""
    return extract_reading_values(
        get_latest_readings(extract_trusted_readings(responses))
    )


def join_weather(
    positions: DataFrame, weather: DataFrame, how: str = "left"
) -> DataFrame:
    """Join wind and visibility to positions on grid cell and nearest hour."""
    return lookup(with_weather_key(positions), weather, CELL_HOUR_KEY, how)


def is_bad_weather(limits: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Check for high wind or low visibility. Evaluates to null if a missing value makes the result unknown."""
    return F.expr(
        f"wind_kmh >= {limits.high_wind_kmh}D OR visibility_m < {limits.low_visibility_m}D"
    )


def with_suspicion(
    gaps: DataFrame, weather: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add `suspicion` based on the weather at the start of each gap.

    The weather is a model estimate, so bad conditions lower suspicion but never filter out a gap.
    """
    has_bad_weather = is_bad_weather(limits)
    return join_weather(gaps, weather).withColumn(
        "suspicion",
        F.when(has_bad_weather, "low")
        .when(~has_bad_weather, "high")
        .otherwise("unknown"),
    )


def forward_fill_weather(
    keys: DataFrame, weather: DataFrame, max_age_h: int = 3
) -> DataFrame:
    """Forward-fill weather up to `max_age_h` hours for each distinct cell and hour in `keys`, with each value's age.

    Each window partition has one row per hour, so its size is bounded by the date range regardless of ping volume.
    """
    hourly = (
        keys.select(*CELL_HOUR_KEY, F.lit(True).alias("wanted"))
        .unionByName(weather, allowMissingColumns=True)
        .groupBy(*CELL_HOUR_KEY)
        .agg(*(F.max(column).alias(column) for column in ("wanted", *WEATHER_COLUMNS)))
        .withColumn("second", F.unix_seconds("hour_ts"))
    )
    lookback_window = (
        Window.partitionBy(*CELL_KEY)
        .orderBy("second")
        .rangeBetween(-max_age_h * HOUR_S, 0)
    )
    filled_columns = []
    for column, age_column in zip(WEATHER_COLUMNS, ("wind_age_h", "visibility_age_h")):
        measured_at = F.max(F.when(F.col(column).isNotNull(), F.col("second"))).over(
            lookback_window
        )
        filled_columns.append(
            F.last(column, ignorenulls=True).over(lookback_window).alias(column)
        )
        filled_columns.append(
            ((F.col("second") - measured_at) / HOUR_S).cast("int").alias(age_column)
        )
    return (
        hourly.select(*CELL_HOUR_KEY, "wanted", *filled_columns)
        .filter("wanted")
        .drop("wanted")
    )


def _cell_centre_columns() -> list[Column]:
    return [
        F.expr(f"({cell} + 0.5D) * {CELL_DEG}D AS {name}")
        for cell, name in zip(CELL_KEY, ("latitude", "longitude"))
    ]


def _explode_hourly_readings(parsed_responses: DataFrame, wanted: Column) -> DataFrame:
    """Explode responses matching `wanted` into hourly readings. A separate filter would parse the bodies twice."""
    hour_ts = F.when(
        F.col("_time").rlike(_HOUR_PATTERN),
        F.concat("_time", F.lit(":00Z")).try_cast("timestamp"),
    )
    hourly = parsed_responses.select(
        "*", F.posexplode(F.when(wanted, F.col("times"))).alias("entry_no", "_time")
    )
    return hourly.withColumns(
        {"hour_ts": hour_ts, "reading": F.get("readings", "entry_no")}
    )


def _parse_number(entry: Column) -> Column:
    """Cast a numeric variant to double, or return null. Strings keep their JSON quotes, so they fail the cast."""
    return F.to_json(entry).try_cast("double")
