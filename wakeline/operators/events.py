"""Single-pass evaluation of all five anomaly rules over the tracks, producing one event table."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.clock import seconds_between
from wakeline.functions.geo import speed_knots
from wakeline.operators import rules
from wakeline.operators.runs import (
    Measure,
    Runs,
    earliest,
    group_marker,
    idle_run_spec,
    port_visit_spec,
)
from wakeline.operators.tracks import Tracks, is_gap, is_impossible_move
from wakeline.operators.weather import with_suspicion
from wakeline.schemas import PING_KEY
from wakeline.sources.scratch import stage

ANOMALY_TYPES = (
    "going_dark",
    "loitering",
    "speed_inconsistency",
    "identity_inconsistency",
    "port_approach_no_arrival",
)
GOING_DARK, LOITERING, SPEED, IDENTITY, PORT_APPROACH = ANOMALY_TYPES

EVENT_KEY = ("anomaly_type", *PING_KEY)
PING_CONTEXT_COLUMNS = ("vessel_type", "near_port", "port_name")
EVENT_SCHEMA = """anomaly_type string, mmsi bigint, ts timestamp, end_ts timestamp, lat double, lon double,
    vessel_type int, near_port boolean, port_name string, metric double, suspicion string, context string"""
EVENT_COLUMNS = tuple(column.split()[0] for column in EVENT_SCHEMA.split(","))
RULE_INPUT_COLUMNS = ("sog", "vessel_name", "vessel_type")


class _EventMapping(NamedTuple):
    """SQL expressions that map a rule's finding to event columns."""

    end_ts: str
    metric: str
    context: str


_EVENT_MAPPINGS = {
    GOING_DARK: _EventMapping(
        end_ts="next_ts",
        metric="elapsed_s",
        context="'Silent for ' || elapsed_s DIV 60 || ' min, heard again ' || floor(km) || ' km away'",
    ),
    LOITERING: _EventMapping(
        end_ts="end_ts",
        metric="duration_s",
        context="'Still in open water for ' || duration_s DIV 60 || ' min over ' || pings || ' pings'",
    ),
    SPEED: _EventMapping(
        end_ts="next_ts",
        metric="implied_kn",
        context="'Moved ' || floor(km) || ' km in ' || elapsed_s || ' s'",
    ),
    IDENTITY: _EventMapping(
        end_ts="ts",
        metric="name_count",
        context="'Broadcast ' || name_count || ' names, first ' || first_name || ', then ' || second_name",
    ),
    PORT_APPROACH: _EventMapping(
        end_ts="end_ts",
        metric="closest_km",
        context="'Passed ' || coalesce(port_name, 'a port') || ' at ' || floor(1000 * closest_km) || ' m with no stop'",
    ),
}


def prepare_rule_tracks(raw_pings: DataFrame, ports: DataFrame) -> Tracks:
    """Clean raw pings and build tracks with all the columns that the rules require."""
    return Tracks.from_raw(raw_pings, *RULE_INPUT_COLUMNS).with_ports(ports)


def detect_events(tracks: Tracks, limits: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Evaluate the five rules independently. The result is staged in scratch storage, so it is cheap to reuse.

    The pings are shuffled, sorted and read once. Each is tagged for the rules that apply to it, and a single
    aggregation computes the episode measures for all rules.
    """
    measures = {
        **rules.passage_measures(tracks, limits),
        "vessel_type": Measure(F.col("vessel_type"), earliest),
        "next_ts": Measure(F.col("end_ts"), F.max),
        "km": Measure(F.col("km"), F.max),
    }
    episodes = Runs(tracks.with_steps(), measures, constant=["near_port", "port_name"])
    is_finding = F.col("label").isNotNull() & (
        F.when(_is_anomaly_type(LOITERING), rules.is_loitering(limits))
        .when(_is_anomaly_type(PORT_APPROACH), rules.is_passage(limits))
        .otherwise(True)
    )
    partial_episodes = stage(
        episodes.pieces(_episode_markers(tracks, limits)).filter(
            is_finding | F.col("at_cut")
        )
    )

    # Names and runs at a slice boundary must be evaluated across slices. Both sets are small, so stage them separately.
    vessel_names = partial_episodes.filter(
        _is_anomaly_type(IDENTITY)
    ).withColumnRenamed("label", "vessel_name")
    conflicts = rules.identity_inconsistency(vessel_names, PING_CONTEXT_COLUMNS)
    cross_slice_events = _findings_to_events(
        conflicts.withColumn("anomaly_type", F.lit(IDENTITY)), IDENTITY
    )
    if tracks.sequences.cut_keys:
        merged_episodes = episodes.joined_up(partial_episodes.filter("at_cut")).filter(
            is_finding
        )
        cross_slice_events = cross_slice_events.union(
            _episodes_to_events(merged_episodes)
        )
    return _episodes_to_events(
        partial_episodes.filter(~F.col("at_cut") & ~_is_anomaly_type(IDENTITY))
    ).union(stage(cross_slice_events))


def gap_events(events: DataFrame) -> DataFrame:
    """Return the `going_dark` events, the only type that weather can explain."""
    return events.filter(F.col("anomaly_type") == GOING_DARK)


def grade_events(
    events: DataFrame, weather: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add `suspicion` to gap events based on the hourly weather. It is null for other events."""
    graded_gaps = with_suspicion(gap_events(events), weather, limits).select(
        *EVENT_COLUMNS
    )
    return graded_gaps.unionByName(
        events.filter(F.col("anomaly_type") != GOING_DARK), allowMissingColumns=True
    )


def event_changes(old_events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Diff two event tables by key, returning each event's latest values and its `change_kind`.

    An event is `updated` when its `end_ts` or `metric` changed. `differs` also covers the descriptive columns.
    """
    values = F.struct(*(name for name in EVENT_COLUMNS if name not in EVENT_KEY))
    joined = old_events.select(*EVENT_KEY, values.alias("old")).join(
        new_events.select(*EVENT_KEY, values.alias("new")), list(EVENT_KEY), "full"
    )
    change_kind_sql = """CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL THEN 'deleted'
        WHEN old.end_ts <=> new.end_ts AND old.metric <=> new.metric THEN 'unchanged'
        ELSE 'updated'
    END AS change_kind"""
    changes = joined.selectExpr(
        *EVENT_KEY,
        change_kind_sql,
        "NOT old <=> new AS differs",
        "coalesce(new, old) AS latest",
    )
    return changes.select(*EVENT_KEY, "change_kind", "differs", "latest.*")


def _episode_markers(tracks: Tracks, limits: Thresholds) -> list[Column]:
    """Return a marker column for each of the `ANOMALY_TYPES`, identifying the episode that a ping belongs to.

    Gaps and position jumps are single-ping episodes. The identity rule needs the first occurrence of every vessel
    name, so it marks the pings where the name changes.
    """
    window = tracks.window()
    row_number = F.row_number().over(window)
    vessel_name = F.col("vessel_name")
    markers = {
        GOING_DARK: group_marker(is_gap(limits=limits), row_number),
        LOITERING: idle_run_spec(limits).mark(window),
        SPEED: group_marker(is_impossible_move(limits=limits), row_number),
        IDENTITY: group_marker(
            ~vessel_name.eqNullSafe(F.lag(vessel_name).over(window)), label=vessel_name
        ),
        PORT_APPROACH: port_visit_spec().mark(window),
    }
    return [markers[anomaly_type] for anomaly_type in ANOMALY_TYPES]


def _is_anomaly_type(anomaly_type: str) -> Column:
    return F.col("kind_no") == ANOMALY_TYPES.index(anomaly_type)


def _episodes_to_events(episodes: DataFrame) -> DataFrame:
    findings = episodes.withColumns(
        {
            "anomaly_type": F.get(F.lit(list(ANOMALY_TYPES)), "kind_no"),
            "elapsed_s": seconds_between("ts", "next_ts"),
        }
    ).withColumn("implied_kn", speed_knots("km", "elapsed_s"))
    return _findings_to_events(findings, GOING_DARK, LOITERING, SPEED, PORT_APPROACH)


def _findings_to_events(findings: DataFrame, *anomaly_types: str) -> DataFrame:
    def build_case_sql(field: str) -> str:
        cases = (
            f"WHEN '{name}' THEN {getattr(_EVENT_MAPPINGS[name], field)}"
            for name in anomaly_types
        )
        return f"CASE anomaly_type {' '.join(cases)} END"

    return findings.selectExpr(
        *EVENT_KEY,
        *PING_CONTEXT_COLUMNS,
        f"{build_case_sql('end_ts')} AS end_ts",
        f"double({build_case_sql('metric')}) AS metric",
        f"{build_case_sql('context')} AS context",
    )
