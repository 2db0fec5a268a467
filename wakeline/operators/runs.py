"""Sessionization of consecutive pings into runs, such as port visits or idle periods.

Within each track slice, runs are numbered by a window function and then aggregated, reusing the track's shuffle.
This produces partial runs, since a run may continue in the next slice. Only a slice's first and last partial runs
can cross a boundary, so merging gathers at most two rows per slice, regardless of track or run length.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.clock import seconds_between
from wakeline.operators.sequences import IS_OVERLAP_COL, SLICE_COL
from wakeline.operators.tracks import Tracks, is_idle


@dataclass(frozen=True)
class Run:
    """A run specification: consecutive pings that satisfy `inside`, share a `label` and are at most `max_step_s` apart.

    Pings where `inside` is null are skipped: they neither extend nor end a run.
    """

    inside: Column
    label: Column | None = None
    max_step_s: int | None = None

    def mark(self, window: WindowSpec) -> Column:
        """Return a marker struct identifying the partial run that a ping belongs to, or null.

        A slice's first ping gets an unlabelled marker if `inside` is false, so that runs are not merged across it.
        """
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        def get_previous_match(value: Column) -> Column:
            return F.last(F.when(self.inside, value), ignorenulls=True).over(
                preceding_window
            )

        continues_run = F.last(self.inside, ignorenulls=True).over(preceding_window)
        if self.label is not None:
            continues_run &= self.label == get_previous_match(self.label)
        if self.max_step_s is not None:
            continues_run &= (
                F.unix_seconds("ts") - get_previous_match(F.unix_seconds("ts"))
                <= self.max_step_s
            )

        ping_no = F.count(self.inside).over(running_window)
        marker = _segment_struct(
            number=F.count_if(self.inside & ~continues_run.eqNullSafe(True)).over(
                running_window
            ),
            label=F.when(self.inside, "" if self.label is None else self.label),
            max_step_s=self.max_step_s,
            is_first=ping_no == 1,
            is_last=ping_no == F.count(self.inside).over(full_window),
        )
        return F.when(self.inside | (~self.inside & (ping_no == 1)), marker)


class Measure(NamedTuple):
    """A run metric: a per-ping `value` and the aggregate function (`merges`) that combines pings or partial runs.

    A ping on a slice boundary is evaluated in both slices, each of which sees only its own side of the boundary.
    """

    value: Column
    merges: Callable[[str], Column]


def earliest(column: str) -> Column:
    """Aggregate a `Measure` to the value of the run's first ping. A numeric ordering key preserves hash aggregation."""
    return F.min_by(column, "_row_no")


@dataclass(frozen=True)
class Runs:
    """Finds runs in `tracks`, computing additional `measures` and keeping columns that are `constant` within a run.

    Every run has `mmsi`, a string `label`, the `ts`, `lat` and `lon` of its first ping, `end_ts`, `duration_s`,
    `pings`, and `is_last`, which is true if no ping has ended it. `kind_no` is the index of its run specification.
    """

    tracks: Tracks
    measures: Mapping[str, Measure] = field(default_factory=dict)
    constant: Sequence[str] = ()

    def find(self, *specs: Run, wanted: Column | bool = True) -> DataFrame:
        """Find the runs for all `specs` in a single pass over the pings, filtered by the `wanted` predicate."""
        window = self.tracks.window()
        run_filter = F.col("label").isNotNull() & wanted
        runs = self.pieces([spec.mark(window) for spec in specs])
        if self.tracks.sequences.cut_keys:
            runs = self.joined_up(runs.filter(run_filter | F.col("at_cut")))
        return runs.filter(run_filter)

    def pieces(self, markers: Sequence[Column]) -> DataFrame:
        """Aggregate marked pings into partial runs per slice. `at_cut` flags those that may cross a slice boundary."""
        sequences = self.tracks.sequences
        pings = self.tracks.overlapping.select(
            *sequences.group,
            *self.constant,
            *(
                measure.value.alias(name)
                for name, measure in self._all_measures().items()
            ),
            F.row_number().over(self.tracks.window()).alias("_row_no"),
            F.array(*markers).alias("_marks"),
        )
        return (
            pings.select("*", F.posexplode("_marks").alias("kind_no", "_mark"))
            .filter("_mark IS NOT NULL")
            .select("*", "_mark.*")
            .groupBy(
                *sequences.group,
                "kind_no",
                "piece_no",
                "label",
                "max_step_s",
                *self.constant,
            )
            .agg(*self._aggregates())
            .withColumn("at_cut", sequences.is_cut() & F.expr("is_first OR is_last"))
        )

    def joined_up(self, partial_runs: DataFrame) -> DataFrame:
        """Merge contiguous partial runs. A vessel's boundary rows share a window partition; the rest stay per slice."""
        partition_keys = ("mmsi", "kind_no", "_own_slice")
        window = Window.partitionBy(*partition_keys).orderBy(SLICE_COL, "piece_no")
        step_s = F.unix_seconds("ts") - F.unix_seconds(F.lag("end_ts").over(window))
        continues_run = (
            F.col("is_first")
            & F.lag("is_last").over(window)
            & (F.col("label") == F.lag("label").over(window))
            & (F.col("max_step_s").isNull() | (step_s <= F.col("max_step_s")))
        )
        numbered = partial_runs.withColumn(
            "_own_slice", F.when(~F.col("at_cut"), F.col(SLICE_COL))
        ).withColumns(
            {
                "_row_no": F.row_number().over(window),
                "_run_no": F.count_if(~continues_run.eqNullSafe(True)).over(window),
                "is_last": F.col("is_last") & F.lead(SLICE_COL).over(window).isNull(),
            }
        )
        runs = numbered.groupBy(
            *partition_keys, "_run_no", "label", *self.constant
        ).agg(*self._aggregates())
        return runs.drop("_own_slice", "_run_no")

    def _all_measures(self) -> dict[str, Measure]:
        return {
            "ts": Measure(F.col("ts"), F.min),
            "lat": Measure(F.col("lat"), earliest),
            "lon": Measure(F.col("lon"), earliest),
            "end_ts": Measure(F.col("ts"), F.max),
            "pings": Measure(F.expr(f"if({IS_OVERLAP_COL}, 0, 1)"), F.sum),
            **self.measures,
        }

    def _aggregates(self) -> list[Column]:
        return [
            *(
                measure.merges(name).alias(name)
                for name, measure in self._all_measures().items()
            ),
            seconds_between("min(ts)", "max(end_ts)").alias("duration_s"),
            F.max("is_first").alias("is_first"),
            F.max("is_last").alias("is_last"),
        ]


def group_marker(
    condition: Column, number: Column | int = 0, label: Column | str = ""
) -> Column:
    """Return a marker for `Runs.pieces` that groups a slice's pings matching `condition` by `number` and `label`."""
    return F.when(condition, _segment_struct(number, label))


def idle_run_spec(
    limits: Thresholds = DEFAULT_THRESHOLDS, near_port_column: str = "near_port"
) -> Run:
    """Return the run specification for idling in open water. A gap ends the run; pings with no speed are skipped."""
    return Run(
        F.when(F.col("sog").isNotNull(), is_idle(limits, near_port_column)),
        max_step_s=limits.gap_s,
    )


def port_visit_spec() -> Run:
    """Return the run specification for consecutive pings in the same port zone, regardless of gaps."""
    return Run(F.col("near_port"), label=F.col("port_id"))


def _segment_struct(
    number: Column | int,
    label: Column | str,
    max_step_s: int | None = None,
    is_first: Column | bool = False,
    is_last: Column | bool = False,
) -> Column:
    return F.struct(
        F.lit(number).cast("bigint").alias("piece_no"),
        F.lit(label).cast("string").alias("label"),
        F.lit(max_step_s).cast("bigint").alias("max_step_s"),
        F.lit(is_first).alias("is_first"),
        F.lit(is_last).alias("is_last"),
    )
