"""Streaming loitering detection, with each vessel's open run kept as state between micro-batches.

Partitioning by vessel sends all its rows to one task, which causes skew: a default MMSI can account for a third of the
pings. The job therefore uses two streams. The first splits complete days into run segments within each slice. Only a
slice's first and last segments can belong to a longer run, so the second stream merges only those. It uses a window
function, since keyed state would require a Python call per vessel per batch.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.operators.rules import is_loitering
from wakeline.operators.runs import Runs, idle_run_spec
from wakeline.operators.sequences import SLICE_COL
from wakeline.operators.tracks import Tracks
from wakeline.schemas import PING_KEY_SCHEMA
from wakeline.sources.published import AppendTable
from wakeline.sources.scratch import stage
from wakeline.streaming.daily_rules import DailyRule
from wakeline.streaming.job import FeedJob

_RUN_SCHEMA = (
    "mmsi bigint, start_s bigint, lat double, lon double, end_s bigint, pings bigint"
)
_SEGMENT_SCHEMA = f"{_RUN_SCHEMA}, is_idle boolean, is_first boolean, is_last boolean, until timestamp, slice_no int, piece_no bigint"
_ALERT_SCHEMA = f"{PING_KEY_SCHEMA}, end_ts timestamp, duration_s bigint, pings bigint"
_IS_BOUNDARY_SQL = "(is_first OR is_last)"


class LoiteringAlerts(DailyRule):
    """Writes an alert when a run ends, including by a signal gap. Open runs appear in the result once long enough."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ports: DataFrame,
        limits: Thresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(spark, folder, limits)
        self.ports = ports
        self.pieces = self._appended("pieces", _SEGMENT_SCHEMA)
        self.alerts = self._appended("alerts", _ALERT_SCHEMA)
        self.runs = RunTracker(spark, f"{folder}/runs", self.alerts, limits)

    def close_days(self, pings_df: DataFrame, next_day: date, batch_id: int) -> None:
        # Do not overwrite segments from a previous attempt, since the second stream may already have consumed them.
        if batch_id not in self.pieces.batches():
            self.pieces.append(self._pieces(pings_df, next_day), batch_id)
        if self.pieces.batches():
            self.runs.run_available(self.pieces.stream())

    def result(self) -> DataFrame:
        return self.runs.result().unionByName(
            _to_loitering_alerts(self.runs.open_runs(), self.limits)
        )

    def latest(self) -> DataFrame:
        runs_df = _merge_run_segments(
            self.runs.open_runs(),
            self._pieces(self.open_pings(), date(1970, 1, 1)),
            self.limits.gap_s,
        )
        return self.runs.result().unionByName(
            _to_loitering_alerts(runs_df, self.limits)
        )

    def _pieces(self, pings_df: DataFrame, next_day: date) -> DataFrame:
        """Build run segments, with a marker for each slice that starts non-idle. `until` is the start of `next_day`."""
        tracks = Tracks.from_raw(pings_df, "sog").with_ports(self.ports)
        segments_df = Runs(tracks).pieces(
            [idle_run_spec(self.limits).mark(tracks.window())]
        )
        return segments_df.filter(
            F.expr(_IS_BOUNDARY_SQL) | is_loitering(self.limits)
        ).selectExpr(
            "mmsi",
            "unix_seconds(ts) AS start_s",
            "lat",
            "lon",
            "unix_seconds(end_ts) AS end_s",
            "pings",
            "label IS NOT NULL AS is_idle",
            "is_first",
            "is_last",
            f"TIMESTAMP '{next_day} 00:00:00Z' AS until",
            f"{SLICE_COL if tracks.sequences.cut_keys else 0} AS slice_no",
            "piece_no",
        )


class RunTracker(FeedJob):
    """Merges a stream of segments into runs. A run is kept in state only while a later ping could still extend it."""

    def __init__(
        self, spark: SparkSession, folder: str, alerts: AppendTable, limits: Thresholds
    ):
        super().__init__(spark, folder)
        self.alerts = alerts
        self.limits = limits
        self.carried = AppendTable(
            spark, f"{self.checkpoint}/carried", schema=_RUN_SCHEMA
        )

    def prepare(self, segments_df: DataFrame) -> DataFrame:
        return segments_df

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        [closed_until_s] = batch_df.agg(F.max(F.unix_seconds("until"))).first()
        runs_df = stage(
            _merge_run_segments(
                self.carried.read_batch(batch_id - 1), batch_df, self.limits.gap_s
            )
        )
        is_timed_out = (
            F.col("end_s") + self.limits.gap_s < F.lit(closed_until_s)
        ).eqNullSafe(True)
        is_open = F.col("is_last") & ~is_timed_out
        self.alerts.append(
            _to_loitering_alerts(runs_df.filter(~is_open), self.limits), batch_id
        )
        self.carried.append(runs_df.filter(is_open).drop("is_last"), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read_before(self.batches_done())

    def open_runs(self) -> DataFrame:
        """Return the open runs in the checkpoint, regardless of duration."""
        return self.carried.read_batch(self.batches_done() - 1)


def _merge_run_segments(
    open_runs_df: DataFrame, segments_df: DataFrame, gap_s: int
) -> DataFrame:
    """Merge each vessel's open run and new segments into runs. `is_last` marks runs that no segment has ended."""
    state_df = open_runs_df.selectExpr(
        "*", "true AS is_idle", "false AS is_first", "true AS is_last"
    )
    # Segments that are complete runs stay partitioned by slice, so at most two per slice share the vessel's partition.
    partition_keys = ("mmsi", "own_slice")
    keyed_df = segments_df.unionByName(state_df, allowMissingColumns=True).withColumn(
        "own_slice", F.when(~F.expr(_IS_BOUNDARY_SQL), F.col("slice_no"))
    )
    window = Window.partitionBy(*partition_keys).orderBy(
        "until", "slice_no", "piece_no"
    )
    is_idle_across_boundary = F.lag(F.expr("is_idle AND is_last")).over(
        window
    ) & F.expr("is_idle AND is_first")
    continues_run = is_idle_across_boundary & (
        F.col("start_s") - F.lag("end_s").over(window) <= gap_s
    )
    numbered_df = keyed_df.withColumns(
        {
            "place": F.row_number().over(window),
            "run_no": F.count_if(~continues_run.eqNullSafe(True)).over(window),
            "is_last": F.col("is_last") & F.lead("mmsi").over(window).isNull(),
        }
    )
    grouped_runs = numbered_df.filter("is_idle").groupBy(*partition_keys, "run_no")
    return grouped_runs.agg(
        *(F.min_by(name, "place").alias(name) for name in ("start_s", "lat", "lon")),
        F.max("end_s").alias("end_s"),
        F.sum("pings").alias("pings"),
        F.max("is_last").alias("is_last"),
    ).drop("own_slice", "run_no")


def _to_loitering_alerts(runs_df: DataFrame, limits: Thresholds) -> DataFrame:
    return runs_df.selectExpr(
        "mmsi",
        "timestamp_seconds(start_s) AS ts",
        "lat",
        "lon",
        "timestamp_seconds(end_s) AS end_ts",
        "end_s - start_s AS duration_s",
        "pings",
    ).filter(is_loitering(limits))
