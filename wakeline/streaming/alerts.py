"""Signal gap and vessel name change alerts, which late-arriving data can revise."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.clock import seconds_between, utc_date
from wakeline.operators import identity
from wakeline.operators.cleaning import valid_pings
from wakeline.operators.rules import get_period_endpoints
from wakeline.schemas import PING_KEY
from wakeline.sources.scratch import cached
from wakeline.streaming.job import FeedJob

_POSITION_TYPE = "struct<ts: timestamp, lat: double, lon: double>"
_ACTIVE_PERIOD_SCHEMA = f"mmsi bigint, first {_POSITION_TYPE}, last {_POSITION_TYPE}, end_ts timestamp, gap_s bigint, alert_state string"
_NAME_SCHEMA = "mmsi bigint, vessel_name string, first_ts timestamp"
_NEW_NAME_SCHEMA = "mmsi bigint, vessel_name string, name_no bigint, first_ts timestamp, previous_name string"


class GoingDarkAlerts(FeedJob):
    """Raises an `open` alert when a vessel stops reporting, and marks it `closed` when reporting resumes.

    The table has one row per active period (continuous reporting by a vessel), along with the signal gap after it.
    Late pings extend, merge or add periods, which updates or retracts alerts. Open gaps are measured against the latest
    event time in the whole feed. Periods are partitioned by the end date of their gap, since a ping cannot affect a gap
    that ended before it. Merging the same pings again changes nothing, so batch processing is idempotent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, limits: Thresholds = DEFAULT_THRESHOLDS
    ):
        super().__init__(spark, folder)
        self.limits = limits
        self.spells = self._published("spells", _ACTIVE_PERIOD_SCHEMA, "end_date")

    def prepare(self, pings_df: DataFrame) -> DataFrame:
        return valid_pings(pings_df).select(*PING_KEY)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        [previous_max_event_s] = (
            self.spells.read_for_update([date.max])
            .agg(F.max(F.unix_seconds("last.ts")))
            .first()
        )
        first_day, max_event_s = batch_df.select(
            F.coalesce(F.min(utc_date("ts")), F.lit(date.max)),
            F.greatest(F.max(F.unix_seconds("ts")), F.lit(previous_max_event_s)),
        ).first()
        affected_days = [day for day in self.spells.days() if day >= first_day]
        new_periods_df = get_period_endpoints(batch_df, self.limits).drop("period")
        periods_df = self._joined_up(
            new_periods_df.unionByName(
                self.spells.read(affected_days).select(*new_periods_df.columns)
            )
        )
        end_ts = F.lead("first.ts").over(Window.partitionBy("mmsi").orderBy("spell_no"))
        gaps_df = periods_df.select(
            "mmsi", "first", "last", end_ts.alias("end_ts")
        ).withColumns(
            {
                "gap_s": F.coalesce(F.unix_seconds("end_ts"), F.lit(max_event_s))
                - F.unix_seconds("last.ts"),
                "end_date": F.coalesce(utc_date("end_ts"), F.lit(date.max)),
            }
        )
        alert_state_sql = f"CASE WHEN end_ts IS NOT NULL THEN 'closed' WHEN gap_s > {self.limits.gap_s} THEN 'open' END"
        self.spells.replace(
            gaps_df.selectExpr("*", f"{alert_state_sql} AS alert_state"), affected_days
        )

    def result(self) -> DataFrame:
        return (
            self.spells.read()
            .filter("alert_state IS NOT NULL")
            .select("mmsi", "last.*", "end_ts", "gap_s", "alert_state")
        )

    def _joined_up(self, periods_df: DataFrame) -> DataFrame:
        """Merge active periods that are not separated by a signal gap. A vessel has at most a few dozen per day."""
        window = Window.partitionBy("mmsi").orderBy("first")
        return (
            periods_df.withColumn(
                "heard_until",
                F.max("last.ts").over(
                    window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            )
            .withColumn(
                "spell_no",
                F.count_if(
                    seconds_between("heard_until", "first.ts") > self.limits.gap_s
                ).over(window),
            )
            .groupBy("mmsi", "spell_no")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        )


class IdentityAlerts(FeedJob):
    """Alerts when an MMSI starts using a new name. A late ping can move a name's first-seen time earlier."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.names = self._published("names", _NAME_SCHEMA)
        self.alerts = self._published("alerts", _NEW_NAME_SCHEMA)

    def prepare(self, pings_df: DataFrame) -> DataFrame:
        return identity.get_first_name_uses(valid_pings(pings_df))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as name_updates_df:
            self.names.upsert(name_updates_df, ["mmsi", "vessel_name"])
        self.alerts.replace(identity.find_name_changes(self.names.read()))

    def result(self) -> DataFrame:
        return self.alerts.read()
