"""Reporting tables for the dashboard and analysts. They read `events` more than once, so materialise it first."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.clock import HOUR_S, seconds_between, utc_date
from wakeline.operators.events import ANOMALY_TYPES, EVENT_KEY, PING_CONTEXT_COLUMNS
from wakeline.operators.sequences import Sequences, with_rank
from wakeline.sources.scratch import stage

DASHBOARD_DIMENSIONS = ("flag_date", "anomaly_type", "vessel_type", "near_port")


@dataclass(frozen=True)
class FlagFilter:
    """The dashboard's three filters. A filter set to None matches all events."""

    vessel_types: Collection[int] | None = None
    anomaly_types: Collection[str] | None = None
    near_port: bool | None = None

    def condition(self) -> Column:
        """Return a predicate that is true for events matching all three filters."""
        predicate = F.lit(True)
        if self.vessel_types is not None:
            predicate &= F.col("vessel_type").isin(list(self.vessel_types))
        if self.anomaly_types is not None:
            predicate &= F.col("anomaly_type").isin(list(self.anomaly_types))
        if self.near_port is not None:
            predicate &= F.col("near_port") == self.near_port
        return predicate


MAP_VIEWS = {
    "all": FlagFilter(),
    "open_water_trade": FlagFilter(
        range(70, 90), ("going_dark", "loitering"), near_port=False
    ),
    "near_port": FlagFilter(near_port=True),
}


def with_flag_date(events: DataFrame) -> DataFrame:
    """Add `flag_date`, the UTC start date, so that each event is counted on only one day."""
    return events.withColumn("flag_date", utc_date("ts"))


def flag_positions(events: DataFrame) -> DataFrame:
    """Select each event's key, its position and the columns that the map filters on."""
    return events.select(*EVENT_KEY, *PING_CONTEXT_COLUMNS)


def filter_flags(events: DataFrame, flag_filter: FlagFilter) -> DataFrame:
    """Return the events that match `flag_filter`."""
    return events.filter(flag_filter.condition())


def map_views(
    events: DataFrame, views: Mapping[str, FlagFilter] = MAP_VIEWS
) -> DataFrame:
    """Return the flagged positions for each named view, in a single pass over the events."""
    matching_views = F.array_compact(
        F.array(*(F.when(view.condition(), name) for name, view in views.items()))
    )
    return flag_positions(events).select(
        F.explode(matching_views).alias("view_name"), "*"
    )


def flags_by_type(events: DataFrame) -> DataFrame:
    """Return the count and share of events for each anomaly type."""
    counts = events.groupBy("anomaly_type").agg(F.count("*").alias("flags"))
    return counts.withColumn("share", F.col("flags") / _row_count(events))


def flags_by_day(events: DataFrame, pings: DataFrame) -> DataFrame:
    """Count flags by type for every day in the clean pings' date range, with ratios to traffic and the daily mean."""
    daily_pings = stage(
        with_flag_date(pings).groupBy("flag_date").agg(F.count("*").alias("pings"))
    )
    date_spine = daily_pings.selectExpr(
        "explode(sequence(min(flag_date), max(flag_date))) AS flag_date"
    )
    daily_flags = (
        with_flag_date(events)
        .groupBy("flag_date")
        .agg(
            F.count("*").alias("flags"),
            *(
                F.expr(f"count_if(anomaly_type = '{name}') AS {name}")
                for name in ANOMALY_TYPES
            ),
        )
    )
    daily_counts = (
        date_spine.join(daily_flags, "flag_date", "left")
        .join(daily_pings, "flag_date", "left")
        .fillna(0)
    )
    daily_mean = F.try_divide(_row_count(events), _row_count(date_spine))
    return daily_counts.withColumns(
        {
            "flags_per_1000_pings": F.expr("try_divide(1000 * flags, pings)"),
            "vs_mean": F.try_divide("flags", daily_mean),
        }
    )


def dashboard_counts(events: DataFrame) -> DataFrame:
    """Compute the flag count, vessel count and flag share for every grouping set of `DASHBOARD_DIMENSIONS`.

    `totals_code` is the grouping ID: one bit per rolled-up dimension, with the first as the most significant. Events
    are pre-aggregated per vessel before the cube expands the rows.
    """
    per_vessel = with_flag_date(events).groupBy(*DASHBOARD_DIMENSIONS, "mmsi").count()
    counts = per_vessel.cube(*DASHBOARD_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("totals_code"),
        F.sum("count").alias("flags"),
        F.count_distinct("mmsi").alias("vessels"),
    )
    share = F.col("flags") / _row_count(events)
    return counts.select(
        "totals_code", *DASHBOARD_DIMENSIONS, "flags", "vessels", share.alias("share")
    )


def hypothesis_report(events: DataFrame, pings: DataFrame) -> DataFrame:
    """Summarise each rule's flag count, its distribution across vessels, and the near-port/open-water split."""
    per_vessel = events.groupBy("anomaly_type", "mmsi").agg(
        F.count("*").alias("flags"), F.count_if("near_port").alias("near_port_flags")
    )
    per_type = per_vessel.groupBy("anomaly_type").agg(
        F.sum("flags").alias("flags"),
        F.count("*").alias("vessels"),
        F.sum("near_port_flags").alias("near_port_flags"),
        F.expr("min(struct(-flags, mmsi)).mmsi AS top_mmsi"),
        F.max("flags").alias("top_mmsi_flags"),
    )
    all_types = events.sparkSession.range(1).select(
        F.explode(F.lit(list(ANOMALY_TYPES))).alias("anomaly_type")
    )
    report = all_types.join(per_type, "anomaly_type", "left").fillna(
        0, ["flags", "vessels", "near_port_flags", "top_mmsi_flags"]
    )
    return report.select(
        "anomaly_type",
        "flags",
        F.try_divide("flags", _row_count(events)).alias("flag_share"),
        "vessels",
        F.try_divide("vessels", _row_count(pings.select("mmsi").distinct())).alias(
            "vessel_share"
        ),
        "near_port_flags",
        F.expr("flags - near_port_flags AS open_water_flags"),
        "top_mmsi",
        "top_mmsi_flags",
    )


def vessel_day_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest suspicious or benign verdict for each vessel-day as its `label`."""
    return (
        reviews.filter("verdict IN ('suspicious', 'benign')")
        .groupBy("mmsi", "activity_date")
        .agg(F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias("label"))
    )


def false_positive_rates(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the share of flagged, labelled vessel-days that analysts marked benign, by rule and `near_port`."""
    flagged_days = events.select(
        "anomaly_type", "near_port", "mmsi", utc_date("ts").alias("activity_date")
    ).distinct()
    counts = (
        flagged_days.join(vessel_day_labels(reviews), ["mmsi", "activity_date"], "left")
        .groupBy("anomaly_type", "near_port")
        .agg(
            F.count("*").alias("flagged_days"),
            F.count("label").alias("labelled_days"),
            F.count_if(F.col("label") == "benign").alias("benign_days"),
        )
    )
    return counts.selectExpr(
        "*", "try_divide(benign_days, labelled_days) AS false_positive_rate"
    )


def sample_events_for_review(
    events: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Return a random sample stratified by anomaly type and `near_port`; `weight` scales it back to all events.

    Events are ranked by a hash of their key, so the sample is deterministic regardless of input order. Spark applies
    the rank limit before the shuffle, so a large stratum is never sent in full to a single task.
    """
    strata = ["anomaly_type", "near_port"]
    rank = F.row_number().over(
        Window.partitionBy(*strata).orderBy(
            F.xxhash64(F.lit(seed), *EVENT_KEY), *EVENT_KEY
        )
    )
    sampled = events.withColumn("draw_no", rank).filter(f"draw_no <= {per_stratum}")
    stratum_sizes = events.groupBy(*strata).agg(F.count("*").alias("stratum_flags"))
    return sampled.join(stratum_sizes, strata).selectExpr(
        *EVENT_KEY,
        "near_port",
        "stratum_flags",
        f"stratum_flags / least(stratum_flags, {per_stratum}) AS weight",
    )


def merge_into_incidents(events: DataFrame, max_gap_s: int = HOUR_S) -> DataFrame:
    """Merge each vessel's events that overlap or are at most `max_gap_s` apart, so each incident is reviewed once."""
    sequences = Sequences.plan(events, "mmsi", ["ts"])
    types = sorted(ANOMALY_TYPES)
    intervals = events.groupBy("mmsi", "ts").agg(
        F.max("end_ts").alias("end_ts"),
        *(F.expr(f"count_if(anomaly_type = '{name}') AS {name}") for name in types),
    )
    intervals = sequences.with_earlier_max(
        sequences.settle(intervals), "busy_until", F.col("end_ts")
    )
    is_new_incident = F.when(
        seconds_between("busy_until", "ts") <= max_gap_s, 0
    ).otherwise(1)
    incident_types = F.array_compact(
        F.array(*(F.when(F.sum(name) > 0, name) for name in types))
    )
    return (
        sequences.with_running_total(intervals, "incident_no", is_new_incident)
        .groupBy("mmsi", "incident_no")
        .agg(
            F.min("ts").alias("ts"),
            F.max("end_ts").alias("end_ts"),
            F.expr(f"sum({' + '.join(types)}) AS flags"),
            F.size(incident_types).alias("type_count"),
            F.array_join(incident_types, ",").alias("anomaly_types"),
        )
        .drop("incident_no")
    )


def repeat_offenders(events: DataFrame, min_days: int = 2) -> DataFrame:
    """Build a watch list of vessels flagged on at least `min_days` days, ranked first by number of rules triggered."""
    vessel_days = (
        with_flag_date(events)
        .groupBy("mmsi", "flag_date")
        .agg(F.count("*").alias("flags"), F.collect_set("anomaly_type").alias("types"))
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_key = F.date_sub(
        "flag_date",
        F.row_number().over(Window.partitionBy("mmsi").orderBy("flag_date")),
    )
    vessels = (
        vessel_days.withColumn("streak", streak_key)
        .withColumn(
            "streak_days", F.count("*").over(Window.partitionBy("mmsi", "streak"))
        )
        .groupBy("mmsi")
        .agg(
            F.sum("flags").alias("flags"),
            F.expr("size(array_distinct(flatten(collect_set(types)))) AS type_count"),
            F.count("*").alias("flagged_days"),
            F.max("streak_days").alias("longest_streak"),
            F.max("flag_date").alias("last_date"),
        )
        .filter(f"flagged_days >= {min_days}")
    )
    sort_keys = [
        -F.col("type_count"),
        -F.col("flagged_days"),
        -F.col("flags"),
        F.col("mmsi"),
    ]
    return with_rank(vessels, "watch_rank", sort_keys).select(
        "mmsi", "watch_rank", *vessels.columns[1:]
    )


def _row_count(df: DataFrame) -> Column:
    return df.select(F.count("*")).scalar()
