"""Streaming jobs that use the input tables as file sources.

Each call processes the files added since the last call with the same `output` and returns the cumulative result.
Append-only alerts for the latest day are returned, but are not persisted until a later day has started.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.config import MAX_BATCH_BYTES
from wakeline.sources import inputs
from wakeline.sources.scratch import create_scratch_dir
from wakeline.streaming.alerts import GoingDarkAlerts, IdentityAlerts
from wakeline.streaming.daily_rules import PassageAlerts, SpeedAlerts
from wakeline.streaming.ingest import DedupPings, FeedQuality
from wakeline.streaming.loitering import LoiteringAlerts
from wakeline.streaming.positions import BadWeatherPings, LatestPosition, PortTraffic
from wakeline.streaming.replay import replay_by_day
from wakeline.streaming.sessions import ReportingSessions


def stream_dedup_pings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the ping stream across receivers and files."""
    return replay_by_day(
        _read_ping_stream(spark, data_dir),
        DedupPings(spark, output or create_scratch_dir(spark, "dedup")),
    )


def stream_feed_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute hourly feed quality metrics: volume, late pings, invalid positions and sentinels."""
    return FeedQuality(spark, output or create_scratch_dir(spark, "quality")).catch_up(
        _read_ping_stream(spark, data_dir)
    )


def stream_latest_position(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each vessel's last known position and current port."""
    job = LatestPosition(
        spark,
        output or create_scratch_dir(spark, "positions"),
        inputs.ports(spark, data_dir),
    )
    return job.catch_up(_read_ping_stream(spark, data_dir))


def stream_port_traffic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count pings and vessels per port zone over a one-hour sliding window."""
    job = PortTraffic(
        spark,
        output or create_scratch_dir(spark, "port-traffic"),
        inputs.ports(spark, data_dir),
    )
    return job.catch_up(_read_ping_stream(spark, data_dir))


def stream_weather_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the ping stream to late-arriving weather responses to find pings sent in high wind or low visibility."""
    job = BadWeatherPings(spark, output or create_scratch_dir(spark, "bad-weather"))
    weather_stream = inputs.read_weather_stream(
        spark, data_dir, MAX_BATCH_BYTES.get(spark)
    )
    return job.catch_up(_read_ping_stream(spark, data_dir), weather_stream)


def stream_going_dark(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return open and closed alerts for vessels that stop reporting, corrected for late-arriving pings."""
    job = GoingDarkAlerts(spark, output or create_scratch_dir(spark, "going-dark"))
    return job.catch_up(_read_ping_stream(spark, data_dir))


def stream_identity_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each new vessel name that an MMSI reports after its first."""
    return IdentityAlerts(
        spark, output or create_scratch_dir(spark, "identity")
    ).catch_up(_read_ping_stream(spark, data_dir))


def stream_speed_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit append-only alerts for physically impossible speeds, ignoring late pings."""
    job = SpeedAlerts(spark, output or create_scratch_dir(spark, "speed"))
    return replay_by_day(_read_ping_stream(spark, data_dir), job)


def stream_loitering(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect open-water loitering, keeping state across files and ignoring late pings."""
    ports = inputs.ports(spark, data_dir)
    job = LoiteringAlerts(
        spark, output or create_scratch_dir(spark, "loitering"), ports
    )
    return replay_by_day(_read_ping_stream(spark, data_dir), job)


def stream_port_passages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit append-only alerts for vessels that leave a port zone without stopping, ignoring late pings."""
    ports = inputs.ports(spark, data_dir)
    job = PassageAlerts(spark, output or create_scratch_dir(spark, "passages"), ports)
    return replay_by_day(_read_ping_stream(spark, data_dir), job)


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each vessel's on-time pings, persisting each session after an inactivity timeout."""
    job = ReportingSessions(spark, output or create_scratch_dir(spark, "sessions"))
    return replay_by_day(_read_ping_stream(spark, data_dir), job)


def _read_ping_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_ping_stream(spark, data_dir, MAX_BATCH_BYTES.get(spark))
