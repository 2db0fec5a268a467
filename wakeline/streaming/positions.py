"""Streaming jobs for latest vessel positions, port traffic, and pings sent in bad weather."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.clock import utc_date
from wakeline.operators import weather
from wakeline.operators.cleaning import valid_pings, with_ping_date
from wakeline.operators.joins import lookup, materialize_and_broadcast_if_small
from wakeline.operators.port_calls import recompute_port_traffic
from wakeline.operators.ports import label_port_context
from wakeline.operators.tracks import get_latest_positions
from wakeline.schemas import PING_KEY, PING_KEY_SCHEMA, WEATHER_RESPONSE_SCHEMA
from wakeline.sources.days import collect_distinct_days
from wakeline.sources.published import create_empty_df
from wakeline.sources.scratch import cached
from wakeline.streaming.job import FeedJob

_POSITION_SCHEMA = (
    f"{PING_KEY_SCHEMA}, near_port boolean, port_id bigint, port_name string"
)
_WINDOW_SCHEMA = "port_id bigint, window_start timestamp, pings bigint, vessels bigint, window_date date"
_MATCH_SCHEMA = f"{PING_KEY_SCHEMA}, hour_ts timestamp, wind_kmh double, visibility_m double, weather_date date"


class LatestPosition(FeedJob):
    """Maintains each vessel's latest position and current port. Late pings never overwrite a newer position."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, ports: DataFrame):
        super().__init__(spark, folder)
        self.ports = ports
        self.positions = self._published("positions", _POSITION_SCHEMA)

    def prepare(self, pings: DataFrame) -> DataFrame:
        return get_latest_positions(valid_pings(pings))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            label_port_context(batch, self.ports).drop("port_km")
        ) as updated_positions:
            self.positions.upsert(updated_positions, ["mmsi"])

    def result(self) -> DataFrame:
        return self.positions.read()


class PortTraffic(FeedJob):
    """Maintains `sliding_port_traffic`. Distinct counts are not additive, so affected windows are recomputed."""

    def __init__(self, spark: SparkSession, folder: str, ports: DataFrame):
        super().__init__(spark, folder)
        self.ports = ports
        self.pings = self._appended(
            "pings", f"{PING_KEY_SCHEMA}, port_id bigint", "ping_date"
        )
        self.windows = self._published("windows", _WINDOW_SCHEMA, "window_date")

    def prepare(self, pings: DataFrame) -> DataFrame:
        return valid_pings(pings).select(*PING_KEY)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        port_pings = (
            label_port_context(batch, self.ports)
            .filter("near_port")
            .select(*PING_KEY, "port_id")
            .distinct()
        )
        new_pings = self.pings.append(with_ping_date(port_pings), batch_id)
        # A ping just after midnight also falls in windows that start on the previous day.
        days = collect_distinct_days(
            new_pings, F.explode(F.array("ping_date", utc_date("ts - INTERVAL 1 HOUR")))
        )
        pings = self.pings.read({*days, *(day + timedelta(days=1) for day in days)})
        with cached(
            recompute_port_traffic(pings, new_pings).withColumn(
                "window_date", utc_date("window_start")
            )
        ) as counts:
            self.windows.upsert(counts, ["port_id", "window_start"])

    def result(self) -> DataFrame:
        return self.windows.read().drop("window_date")


class BadWeatherPings(FeedJob):
    """Joins the ping and weather response streams, keeping pings sent in high wind or low visibility.

    A revised response can retract a match, which a stream-stream join cannot express. Both sides are therefore stored
    partitioned by weather date, and the join is recomputed for a cell-hour key whenever either side has new rows for it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, limits: Thresholds = DEFAULT_THRESHOLDS
    ):
        super().__init__(spark, folder)
        self.limits = limits
        readings = weather.get_latest_readings(
            weather.extract_trusted_readings(
                create_empty_df(spark, WEATHER_RESPONSE_SCHEMA)
            )
        )
        self.pings = self._appended(
            "pings", f"{PING_KEY_SCHEMA}, weather_date date", "weather_date"
        )
        self.readings = self._appended(
            "readings", readings.schema.toNullable().toDDL(), "weather_date"
        )
        self.matches = self._published("matches", _MATCH_SCHEMA, "weather_date")

    def prepare(self, pings: DataFrame, responses: DataFrame) -> DataFrame:
        return (
            valid_pings(pings)
            .select(*PING_KEY)
            .unionByName(responses, allowMissingColumns=True)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        weather_date = utc_date("hour_ts").alias("weather_date")
        pings = weather.with_weather_key(batch.filter("mmsi IS NOT NULL")).select(
            *PING_KEY, weather_date
        )
        readings = weather.get_latest_readings(
            weather.extract_trusted_readings(batch.filter("mmsi IS NULL"))
        )
        new_pings = self.pings.append(pings, batch_id)
        new_readings = self.readings.append(
            readings.select("*", weather_date), batch_id
        )
        new_rows = weather.with_weather_key(new_pings).unionByName(
            new_readings, allowMissingColumns=True
        )
        affected_keys = materialize_and_broadcast_if_small(
            new_rows.select(*weather.CELL_HOUR_KEY).distinct()
        )
        days = collect_distinct_days(affected_keys, utc_date("hour_ts"))
        existing = weather.with_weather_key(self.matches.read_for_update(days))
        unaffected = lookup(
            existing, affected_keys, weather.CELL_HOUR_KEY, "left_anti"
        ).drop(*weather.CELL_KEY)
        self.matches.replace(
            self.matches_in(affected_keys, days).unionByName(unaffected), days
        )

    def matches_in(self, cell_hours: DataFrame, days: list[date]) -> DataFrame:
        """Join stored pings to bad-weather readings for the given cell-hour keys, which must fall within `days`."""
        pings, readings = (
            lookup(df, cell_hours, weather.CELL_HOUR_KEY, "left_semi")
            for df in (
                weather.with_weather_key(self.pings.read(days)),
                self.readings.read(days),
            )
        )
        bad_weather = weather.extract_reading_values(
            weather.get_latest_readings(readings)
        ).filter(weather.is_bad_weather(self.limits))
        return (
            weather.join_weather(pings, bad_weather, "inner")
            .drop(*weather.CELL_KEY)
            .distinct()
        )

    def result(self) -> DataFrame:
        return self.matches.read().drop("weather_date")
