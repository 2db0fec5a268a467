"""End-to-end batch pipeline: ingest, validate, enrich, detect anomalies and write the events."""

import logging
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.digests import rows_digest
from wakeline.operators.cleaning import invalid_pings, with_ping_date
from wakeline.operators.daily_events import (
    detect_cross_day_events,
    detect_intraday_events,
)
from wakeline.operators.events import EVENT_SCHEMA
from wakeline.operators.ports import project_ports
from wakeline.operators.weather import filter_responses_for_positions, weather_hourly
from wakeline.plans.clean_store import PingDayStore
from wakeline.plans.flagging import EventStore
from wakeline.plans.fusion import fuse_pings
from wakeline.plans.raw_store import RawStore
from wakeline.schemas import INVALID_PING_SCHEMA
from wakeline.sources.days import collect_distinct_days, is_in_days
from wakeline.sources.published import OverwriteTable

log = logging.getLogger(__name__)


class FullPipeline:
    """Incremental pipeline that stores the output of every stage under one root folder.

    On completion, each stage checkpoints its per-day input versions under `built_from`. Later runs reprocess only the
    days whose inputs changed, so an interrupted run resumes at the unfinished stage, and a new daily file is cleaned,
    enriched and checked for anomalies without reading the other days' pings.
    """

    def __init__(
        self, spark: SparkSession, folder: str, limits: Thresholds = DEFAULT_THRESHOLDS
    ):
        self.spark = spark
        self.folder = folder
        self.limits = limits
        self.raw = RawStore(spark, f"{folder}/raw")
        self.clean = PingDayStore(spark, f"{folder}/processed")
        self.quarantine = OverwriteTable(
            spark, f"{folder}/quarantine", "file_date", schema=INVALID_PING_SCHEMA
        )
        self.fused = OverwriteTable(spark, f"{folder}/fused", "ping_date")
        self.daily_events = OverwriteTable(
            spark, f"{folder}/daily_events", "ping_date", schema=EVENT_SCHEMA
        )
        self.digest = OverwriteTable(spark, f"{folder}/digest", "ping_date")
        self.events = EventStore(spark, f"{folder}/events")
        self.event_changes = OverwriteTable(spark, f"{folder}/event_changes")

    def run(
        self, downloads: DataFrame, ports: DataFrame, responses: DataFrame
    ) -> DataFrame:
        """Run every stage on the archive downloads and return the stored events."""
        self.ingest(downloads)
        self.validate()
        self.fuse(ports, responses)
        return self.flag()

    def ingest(self, downloads: DataFrame) -> None:
        """Load new volumes. Volumes without a usable download trigger a warning but do not fail the run."""
        self.raw.load(downloads)
        if pending_count := self.raw.pending_volumes().count():
            log.warning(
                "%d volumes stay pending; see the ledger at %s",
                pending_count,
                self.raw.ledger.path,
            )

    def validate(self) -> None:
        """Clean the daily files that have new data, deduplicating against all earlier volumes and days."""

        def clean_days(days: list[date]) -> None:
            raw_pings = self.raw.loaded_pings(days).drop("volume_id")
            self.quarantine.replace(invalid_pings(raw_pings), days)
            self.clean.upsert(raw_pings)

        loads_by_day = (
            self.raw.ledger.read()
            .filter("rows_loaded > 0")
            .groupBy(F.col("file_date").alias("day"))
        )
        self._update(
            "validate",
            clean_days,
            loads_by_day.agg(rows_digest("download_id").alias("version")),
        )

    def unfused_pings(self) -> DataFrame:
        """Return clean pings for days that changed since their last enrichment, so their weather can be fetched."""
        return self.clean.pings.read(
            self._outdated_days("fuse", self.clean.pings.versions())
        )

    def fuse(self, ports: DataFrame, responses: DataFrame) -> None:
        """Add port context and weather to days whose pings or weather changed, or to all days if the ports changed."""
        ports = project_ports(ports)

        def enrich_days(days: list[date]) -> None:
            clean_pings = self.clean.pings.read(days)
            next_days = [day + timedelta(days=1) for day in days if day < date.max]
            day_responses = responses.filter(
                is_in_days("request_date", {*days, *next_days})
            )
            enriched = fuse_pings(
                clean_pings,
                ports,
                weather_hourly(
                    filter_responses_for_positions(day_responses, clean_pings)
                ),
            )
            self.fused.replace(with_ping_date(enriched), days)

        # Pings in the last half hour of a day join to the next day's weather.
        responses_by_day = responses.withColumn(
            "day", F.explode(F.array("request_date", F.date_sub("request_date", 1)))
        )
        weather_digests = responses_by_day.groupBy("day").agg(
            rows_digest("response_id", "fetched_at").alias("weather")
        )
        [ports_digest] = ports.select(rows_digest(*ports.columns)).first()
        context = F.concat_ws(" ", F.lit(ports_digest), "weather").alias("context")
        input_versions = (
            self.clean.pings.versions()
            .join(weather_digests, "day", "left")
            .select("day", "version", context)
        )
        self._update("fuse", enrich_days, input_versions)

    def flag(self) -> DataFrame:
        """Apply the anomaly rules to changed days and to the digest of all days, then return the stored events."""

        def detect_daily_events(days: list[date]) -> None:
            intraday_events, digest = detect_intraday_events(
                self.fused.read(days), self.limits
            )
            self.daily_events.replace(intraday_events, days)
            self.digest.replace(digest, days)

        def merge_events(_: list[date]) -> None:
            cross_day_events = detect_cross_day_events(self.digest.read(), self.limits)
            changes = self.events.merge(
                cross_day_events.unionByName(self.daily_events.read())
            )
            self.event_changes.replace(
                changes.groupBy("anomaly_type", "change_kind").count()
            )

        input_versions = self.fused.versions().withColumn(
            "context", F.lit(repr(self.limits))
        )
        self._update("judge", detect_daily_events, input_versions)
        self._update("store", merge_events, input_versions)
        return self.events.read()

    def _update(
        self,
        stage: str,
        process_days: Callable[[list[date]], None],
        input_versions: DataFrame,
    ) -> None:
        """Reprocess a stage's outdated days and checkpoint its inputs.

        `input_versions` has one row per `day`, with the `version` of its pings and any `context` the stage depends on.
        """
        if days := self._outdated_days(stage, input_versions):
            log.info("Stage %s has %d days to do", stage, len(days))
            process_days(days)
            self._built_from(stage).replace(input_versions)

    def _outdated_days(self, stage: str, input_versions: DataFrame) -> list[date]:
        return collect_distinct_days(
            input_versions.join(
                self._built_from(stage).read_for_update(),
                input_versions.columns,
                "left_anti",
            ),
            "day",
        )

    def _built_from(self, stage: str) -> OverwriteTable:
        path = f"{self.folder}/built_from/{stage}"
        return OverwriteTable(
            self.spark, path, schema="day date, version string, context string"
        )
