"""Append-only alerts, emitted only for complete days because they are never retracted."""

from abc import abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.operators import rules
from wakeline.operators.cleaning import is_on_time, valid_pings
from wakeline.operators.runs import Runs, port_visit_spec
from wakeline.operators.tracks import Tracks, get_latest_positions
from wakeline.schemas import PING_KEY, PING_KEY_SCHEMA, PING_SCHEMA, TRACK_ORDER
from wakeline.sources.scratch import stage
from wakeline.streaming.job import FeedJob

_VISIT_STATE_COLUMNS = (*TRACK_ORDER, "pings", "heard_sides", "closest_km", "min_sog")


class DailyRule(FeedJob):
    """Applies a rule day by day to a feed whose files arrive in date order. Rows within a file may be unordered.

    Rows from the latest file are buffered in `held` until a later file arrives; to flush the buffer at the end of a
    feed, ingest any row with a later `file_date`. Rows whose event date differs from their file date, or that arrive
    after their day was closed, are quarantined in `set_aside`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, limits: Thresholds = DEFAULT_THRESHOLDS
    ):
        super().__init__(spark, folder)
        self.limits = limits
        self.held = self._appended(
            "held", f"{PING_KEY_SCHEMA}, sog double, file_date date", "file_date"
        )
        self.set_aside = self._appended("set_aside", PING_SCHEMA)

    @abstractmethod
    def close_days(self, pings_df: DataFrame, next_day: date, batch_id: int) -> None:
        """Evaluate the rule on the valid pings of the days completed by `batch_id`, up to but excluding `next_day`."""

    def prepare(self, pings_df: DataFrame) -> DataFrame:
        return pings_df

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        open_day = self._open_day(batch_id)
        self.set_aside.append(batch_df.filter(~is_on_time(open_day)), batch_id)
        # Stage the required columns, because micro-batches get no column pruning and every scan decodes all columns.
        staged_df = stage(
            batch_df.filter(f"file_date >= DATE '{open_day}'").select(
                *PING_KEY, "sog", "file_date"
            )
        )
        latest_day = staged_df.agg(F.max("file_date")).first()[0] or open_day
        self.held.append(staged_df.filter(f"file_date = DATE '{latest_day}'"), batch_id)
        if latest_day > open_day:
            complete_days_df = self.held.read([open_day]).unionByName(
                staged_df.filter(f"file_date < DATE '{latest_day}'")
            )
            self.close_days(
                _filter_valid_on_time(complete_days_df), latest_day, batch_id
            )

    def open_pings(self) -> DataFrame:
        """Return the valid pings buffered for the latest day, which may still be incomplete."""
        next_batch_id = self.batches_done()
        return _filter_valid_on_time(
            self.held.read_before(next_batch_id, [self._open_day(next_batch_id)])
        )

    def _open_day(self, batch_id: int) -> date:
        """Return the latest `file_date` in the batches before `batch_id`."""
        days_desc = reversed(self.held.days())
        return next(
            (
                day
                for day in days_desc
                if any(stored_id < batch_id for stored_id in self.held.batches(day))
            ),
            date.min,
        )


class _ConsecutivePingRule(DailyRule):
    """A rule that needs each vessel's last ping, however old. Batches that close days save this state in `carried`."""

    alert_schema: str
    carried_schema: str

    def __init__(
        self, spark: SparkSession, folder: str, limits: Thresholds = DEFAULT_THRESHOLDS
    ):
        super().__init__(spark, folder, limits)
        self.alerts = self._appended("alerts", self.alert_schema)
        self.carried = self._appended("carried", self.carried_schema)

    @abstractmethod
    def judge(
        self, pings_df: DataFrame, state_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Evaluate the rule on complete days and return the final alerts and the updated state."""

    def close_days(self, pings_df: DataFrame, next_day: date, batch_id: int) -> None:
        alerts_df, state_df = self.judge(pings_df, self._carried_to(batch_id))
        self.alerts.append(alerts_df, batch_id)
        self.carried.append(state_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read_before(self.batches_done())

    def latest(self) -> DataFrame:
        """Return `result` plus provisional alerts for the latest day. These are not stored, and the day stays open."""
        provisional_alerts_df, _ = self.judge(
            self.open_pings(), self._carried_to(self.batches_done())
        )
        return self.result().unionByName(provisional_alerts_df)

    def _carried_to(self, batch_id: int) -> DataFrame:
        return self.carried.read_batch(
            max(
                (
                    stored_id
                    for stored_id in self.carried.batches()
                    if stored_id < batch_id
                ),
                default=-1,
            )
        )


class SpeedAlerts(_ConsecutivePingRule):
    """Alerts on impossible moves. Each vessel's last position is kept as state to detect moves that span files."""

    alert_schema = f"""{PING_KEY_SCHEMA}, end_ts timestamp, end_lat double, end_lon double, elapsed_s bigint, km double,
        implied_kn double"""
    carried_schema = PING_KEY_SCHEMA

    def judge(
        self, pings_df: DataFrame, state_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        pings_df = pings_df.select(*PING_KEY).unionByName(state_df)
        return rules.speed_inconsistency(
            Tracks.from_raw(pings_df), self.limits
        ), get_latest_positions(pings_df)


class PassageAlerts(_ConsecutivePingRule):
    """Alerts when a vessel crosses a port zone without stopping. State is each vessel's last ping and open visit."""

    alert_schema = f"""{PING_KEY_SCHEMA}, end_ts timestamp, port_id bigint, port_name string, pings bigint,
        closest_km double"""
    carried_schema = f"""{PING_KEY_SCHEMA}, visit struct<ts: timestamp, lat: double, lon: double, pings: bigint,
        heard_sides: bigint, closest_km: double, min_sog: double>"""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ports: DataFrame,
        limits: Thresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(spark, folder, limits)
        self.ports = ports

    def judge(
        self, pings_df: DataFrame, state_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        # The ping restored from state needs no `sog`, since its visit's `min_sog` already includes it.
        pings_df = pings_df.unionByName(
            state_df.drop("visit"), allowMissingColumns=True
        )
        tracks = Tracks.from_raw(pings_df, "sog").with_ports(self.ports)
        runs = Runs(
            tracks,
            rules.passage_measures(tracks, self.limits),
            constant=["port_id", "port_name"],
        )
        visits_df = runs.find(port_visit_spec()).select(
            "mmsi", *_VISIT_STATE_COLUMNS, "end_ts", "port_id", "port_name", "is_last"
        )
        visits_df = stage(_extend_carried_visits(visits_df, state_df))

        alerts_df = visits_df.filter(rules.is_passage(self.limits)).select(
            *rules.PASSAGE_COLUMNS
        )
        open_visits_df = visits_df.filter("is_last").select(
            "mmsi", F.struct(*_VISIT_STATE_COLUMNS).alias("visit")
        )
        return alerts_df, get_latest_positions(pings_df).join(
            open_visits_df, "mmsi", "left"
        )


def _filter_valid_on_time(df: DataFrame) -> DataFrame:
    return valid_pings(df.filter(is_on_time())).drop("file_date")


def _extend_carried_visits(visits_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Merge each visit that starts at a ping in `state_df` with the saved `visit` that ended at that ping."""
    merged_columns = {
        **{name: F.coalesce(f"visit.{name}", name) for name in TRACK_ORDER},
        "pings": F.col("pings") + F.zeroifnull(F.col("visit.pings") - 1),
        "heard_sides": F.col("heard_sides") + F.zeroifnull("visit.heard_sides"),
        "closest_km": F.least("closest_km", "visit.closest_km"),
        "min_sog": F.least("min_sog", "visit.min_sog"),
    }
    return (
        visits_df.join(state_df, list(PING_KEY), "left")
        .withColumns(merged_columns)
        .drop("visit")
    )
