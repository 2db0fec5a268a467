"""Anomaly detection thresholds and Spark session settings for tuning the library on a cluster."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Thresholds:
    """Anomaly detection thresholds. Every rule takes an instance, so an analysis can vary them together."""

    gap_s: int = 7200
    """A vessel is considered dark when consecutive pings are more than this many seconds apart."""
    still_kn: float = 0.5
    """A vessel is considered stationary at or below this speed over ground."""
    loiter_s: int = 7200
    loiter_pings: int = 3
    """A vessel is loitering when stationary at sea for at least `loiter_s` seconds and `loiter_pings` pings."""
    max_speed_kn: float = 60.0
    jitter_km: float = 1.0
    """Movement faster than `max_speed_kn` is implausible, unless the distance is below `jitter_km`."""
    high_wind_kmh: float = 50.0
    low_visibility_m: float = 1000.0
    """Wind of at least `high_wind_kmh` or visibility below `low_visibility_m` may explain a reporting gap."""
    meeting_s: int = 3600
    meeting_km: float = 0.5
    dark_meeting_km: float = 10.0
    """Two vessels meet when they overlap for `meeting_s` seconds within `meeting_km` (`dark_meeting_km` if dark)."""


DEFAULT_THRESHOLDS = Thresholds()


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark configuration setting defined by this library."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


MIN_SLICE_ROWS = IntSetting("spark.wakeline.minSliceRows", 100_000)
"""Minimum rows per slice when an order-dependent operation splits the rows of a single key."""

MAX_BROADCAST_ROWS = IntSetting("spark.wakeline.maxBroadcastRows", 500_000)
"""Maximum rows in a broadcast lookup table, verified with a count before broadcasting."""

PAIR_BLOCK_ROWS = IntSetting("spark.wakeline.pairBlockRows", 2_000)
"""Maximum episodes per location and hour before meeting detection splits them across tasks."""

MAX_BATCH_BYTES = IntSetting("spark.wakeline.maxBatchBytes", 256 * 1024**3)
"""Maximum input file bytes per micro-batch when a streaming job processes a backlog."""

CATCH_UP_DAYS = IntSetting("spark.wakeline.catchUpDays", 31)
"""Days per backfill batch, which bounds the work lost if a run is interrupted. Does not affect results."""


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions configured in the session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
