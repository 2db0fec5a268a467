"""Signal gap analysis: threshold selection, and unintentional causes such as receiver outages and weather."""

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.clock import HOUR_S, period_index
from wakeline.functions.geo import cell_index
from wakeline.operators.joins import lookup
from wakeline.operators.tracks import is_gap
from wakeline.operators.weather import CELL_HOUR_KEY, with_weather_key
from wakeline.schemas import PING_KEY
from wakeline.sources.scratch import stage

CANDIDATE_THRESHOLDS_S = (900, 1800, 3600, 7200, 14400, 28800, 86400)

# Weather bands in ascending order, each mapped to its exclusive upper bound.
WIND_BANDS_KMH = {"light": 25.0, "fresh": 50.0, "high": math.inf}
VISIBILITY_BANDS_M = {"low": 1000.0, "moderate": 10000.0, "good": math.inf}

_SPAN_SIZES_HOURS = (1, 64, 64**2, 64**3)


def threshold_sweep(
    segments: DataFrame, thresholds_s: Sequence[int] = CANDIDATE_THRESHOLDS_S
) -> DataFrame:
    """Aggregate the gaps that each candidate threshold would flag, near ports and in open water. Requires `near_port`."""
    explode_thresholds_sql = f"explode(array({', '.join(f'{seconds}L' for seconds in thresholds_s)})) AS threshold_s"
    gap_stats = (
        segments.filter(f"elapsed_s > {min(thresholds_s)}")
        .selectExpr("mmsi", "near_port", "elapsed_s", explode_thresholds_sql)
        .filter("elapsed_s > threshold_s")
        .groupBy("threshold_s", "near_port")
        .agg(
            F.count("*").alias("gaps"),
            F.count_distinct("mmsi").alias("vessels"),
            F.sum("elapsed_s").alias("silent_s"),
        )
    )
    combinations = segments.sparkSession.sql(
        "SELECT explode(array(true, false)) AS near_port"
    ).selectExpr(explode_thresholds_sql, "*")
    return combinations.join(gap_stats, combinations.columns, "left").fillna(0)


def find_unusual_gaps_by_type(
    segments: DataFrame, percentile: int = 99, min_threshold_s: int = 1800
) -> DataFrame:
    """Find gaps longer than both `min_threshold_s` and the exact `percentile` of the vessel type's reporting intervals.

    The percentile comes from a histogram of whole seconds, so a very common type costs no more than a rare one.
    The same aggregation retains the individual intervals above `min_threshold_s`, avoiding a second pass over the tracks.
    """
    candidate = F.when(
        F.col("elapsed_s") > min_threshold_s, F.struct(*PING_KEY, "end_ts")
    ).alias("candidate")
    interval_counts = stage(
        segments.filter("elapsed_s > 0")
        .groupBy("vessel_type", "elapsed_s", candidate)
        .count()
    )
    type_window = Window.partitionBy("vessel_type")
    thresholds = (
        interval_counts.groupBy("vessel_type", "elapsed_s")
        .agg(F.sum("count").alias("n"))
        .withColumns(
            {
                "up_to_here": F.sum("n").over(type_window.orderBy("elapsed_s")),
                "total": F.sum("n").over(type_window),
            }
        )
        .filter(f"100 * up_to_here >= {percentile} * total")
        .groupBy("vessel_type")
        .agg(
            F.greatest(F.min("elapsed_s"), F.lit(min_threshold_s)).alias("threshold_s")
        )
    )
    return (
        lookup(
            interval_counts.filter(f"elapsed_s > {min_threshold_s}"),
            thresholds,
            ["vessel_type"],
            "inner",
        )
        .filter("elapsed_s > threshold_s")
        .selectExpr("candidate.*", "elapsed_s AS gap_s", "vessel_type", "threshold_s")
    )


def receiver_coverage(
    gaps: DataFrame, pings: DataFrame, area_deg: float = 1.0
) -> DataFrame:
    """Classify receiver coverage in the cell where each gap started. No pings there may indicate a receiver outage.

    Only clock hours fully inside the gap count, so any ping in them comes from another vessel. Hours are rolled up into
    progressively longer spans, so even a centuries-long gap from a corrupt timestamp looks up only a few hundred rows.
    """
    area_columns = {
        "area_y": cell_index("lat", area_deg),
        "area_x": cell_index("lon", area_deg),
    }
    activity_rollup = (
        pings.withColumns({**area_columns, "hour_no": period_index("ts", HOUR_S)})
        .groupBy(*area_columns, "hour_no")
        .agg(F.count_distinct("mmsi").alias("vessels"))
        .withColumn("hours", F.explode(F.lit(list(_SPAN_SIZES_HOURS))))
        .groupBy(*area_columns, "hours", F.expr("floor(hour_no / hours) AS span_no"))
        .agg(F.count("*").alias("hours_heard"), F.max("vessels").alias("vessels"))
    )
    gap_spans = gaps.withColumns(area_columns).select(
        "mmsi", "ts", "end_ts", *area_columns, F.inline_outer(_aligned_spans_in_gap())
    )
    coverage_stats = (
        lookup(gap_spans, activity_rollup, [*area_columns, "hours", "span_no"])
        .groupBy("mmsi", "ts", "end_ts")
        .agg(
            F.expr("coalesce(sum(hours), 0) AS hours_inside"),
            F.expr("coalesce(sum(hours_heard), 0) AS hours_heard"),
            F.expr("coalesce(max(vessels), 0) AS peak_vessels"),
        )
    )
    coverage_sql = "CASE hours_heard WHEN 0 THEN 'none' WHEN hours_inside THEN 'full' ELSE 'partial' END AS coverage"
    return coverage_stats.selectExpr("*", coverage_sql)


def gap_rate_by_weather(
    segments: DataFrame, weather: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the fraction of segments that are gaps, by the wind and visibility bands at their start.

    Segments are pre-aggregated per cell and hour so that busy cells do not skew the join.
    """
    hourly_counts = (
        with_weather_key(segments)
        .groupBy(*CELL_HOUR_KEY)
        .agg(
            F.count("*").alias("segments"),
            F.count_if(is_gap(limits=limits)).alias("gaps"),
        )
    )
    bands = (
        _bucketize("wind_kmh", WIND_BANDS_KMH).alias("wind_band"),
        _bucketize("visibility_m", VISIBILITY_BANDS_M).alias("visibility_band"),
    )
    return (
        hourly_counts.join(weather, list(CELL_HOUR_KEY), "left")
        .groupBy(*bands)
        .agg(F.sum("segments").alias("segments"), F.sum("gaps").alias("gaps"))
        .withColumn("gap_rate", F.col("gaps") / F.col("segments"))
    )


def _aligned_spans_in_gap() -> Column:
    """Return the minimal set of aligned (`hours`, `span_no`) spans covering the clock hours fully inside a gap."""
    start_index = {
        hours: period_index("ts", hours * HOUR_S) + 1 for hours in _SPAN_SIZES_HOURS
    }
    stop_index = {
        hours: period_index("end_ts", hours * HOUR_S) for hours in _SPAN_SIZES_HOURS
    }

    def build_spans(hours: int, start: Column, stop: Column) -> Column:
        indices = F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())
        return F.transform(
            indices,
            lambda index: F.struct(F.lit(hours).alias("hours"), index.alias("span_no")),
        )

    max_hours = _SPAN_SIZES_HOURS[-1]
    span_arrays = [
        build_spans(max_hours, start_index[max_hours], stop_index[max_hours])
    ]
    for hours, parent_hours in pairwise(_SPAN_SIZES_HOURS):
        covered_from = start_index[parent_hours] * (parent_hours // hours)
        covered_to = F.greatest(
            covered_from, stop_index[parent_hours] * (parent_hours // hours)
        )
        span_arrays += [
            build_spans(
                hours, start_index[hours], F.least(covered_from, stop_index[hours])
            ),
            build_spans(hours, covered_to, stop_index[hours]),
        ]
    return F.concat(*span_arrays)


def _bucketize(column: str, bands: Mapping[str, float]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col(column) < upper_bound, name)
            for name, upper_bound in bands.items()
        ),
        F.lit("unknown"),
    )
