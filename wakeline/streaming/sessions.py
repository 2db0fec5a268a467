"""Sessionize a ping stream into continuous reporting periods per vessel."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.clock import utc_date
from wakeline.operators.cleaning import is_on_time, valid_pings
from wakeline.schemas import PING_SCHEMA
from wakeline.sources.published import create_empty_df
from wakeline.sources.scratch import cached
from wakeline.streaming.job import FeedJob

_SESSION_SCHEMA = (
    "mmsi bigint, ts timestamp, end_ts timestamp, duration_s bigint, pings bigint"
)
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class ReportingSessions(FeedJob):
    """Writes a session once the watermark has passed its window, so no on-time ping can extend it.

    Files must arrive in date order, but their rows may be unordered, so the watermark delay is one day.
    Spark evicts session and deduplication state older than the watermark. Rows whose event date differs from their file
    date are quarantined in `set_aside`, as are files older than the latest one at job startup. A running job cannot
    detect such late files, and drops any of their rows that are older than the watermark.
    """

    settings = {
        # Merge sessions before the shuffle, so a default MMSI reaches its stateful task as a few sessions, not every ping.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
    }

    def __init__(
        self, spark: SparkSession, folder: str, limits: Thresholds = DEFAULT_THRESHOLDS
    ):
        super().__init__(spark, folder)
        self.limits = limits
        self.sessions = self._appended("sessions", _SESSION_SCHEMA)
        self.set_aside = self._appended("set_aside", PING_SCHEMA)

    def prepare(self, pings: DataFrame) -> DataFrame:
        [latest_day] = self.open_sessions().agg(F.max(utc_date("end_ts"))).first()
        on_time = is_on_time(latest_day or date.min)
        # The state store compares keys bytewise. Adding zero normalizes -0.0 to 0.0 for deduplication.
        normalized = valid_pings(pings.filter(on_time)).selectExpr(
            "mmsi", "ts", "lat + 0D AS lat", "lon + 0D AS lon"
        )
        closed_sessions = (
            normalized.withWatermark("ts", "1 day")
            .dropDuplicates()
            .groupBy("mmsi", F.session_window("ts", f"{self.limits.gap_s} seconds"))
            .count()
        )
        quarantined = pings.filter(~on_time).select(F.struct("*").alias("other"))
        return closed_sessions.select(self._session().alias("session")).unionByName(
            quarantined, allowMissingColumns=True
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as cached_batch:
            self.sessions.append(
                cached_batch.filter("session IS NOT NULL").select("session.*"), batch_id
            )
            self.set_aside.append(
                cached_batch.filter("other IS NOT NULL").select("other.*"), batch_id
            )

    def result(self) -> DataFrame:
        return self.sessions.read_before(self.batches_done())

    def latest(self) -> DataFrame:
        return self.result().unionByName(self.open_sessions())

    def open_sessions(self) -> DataFrame:
        """Return the in-progress sessions from the checkpointed state."""
        if not self.batches_done():
            return create_empty_df(self.spark, _SESSION_SCHEMA)
        return (
            self.state()
            .select("value.*")
            .select(self._session().alias("session"))
            .select("session.*")
        )

    def _session(self) -> Column:
        """Build the session struct, subtracting the gap that Spark's session window adds after the last ping."""
        start_s = F.unix_seconds("session_window.start")
        end_s = F.unix_seconds("session_window.end") - self.limits.gap_s
        return F.struct(
            "mmsi",
            F.timestamp_seconds(start_s).alias("ts"),
            F.timestamp_seconds(end_s).alias("end_ts"),
            (end_s - start_s).alias("duration_s"),
            F.col("count").alias("pings"),
        )
