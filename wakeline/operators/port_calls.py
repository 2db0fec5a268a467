"""Port visits, the voyages between them and baseline port traffic statistics.

Input tracks require `sog` and the port context.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.clock import DAY_S, period_index, utc_date
from wakeline.operators.joins import lookup, materialize_and_broadcast_if_small
from wakeline.operators.rules import visit_measures
from wakeline.operators.runs import Runs, port_visit_spec
from wakeline.operators.sequences import Sequences
from wakeline.operators.tracks import Tracks, is_gap, is_impossible_move
from wakeline.sources.scratch import stage

_TRAVEL_METRICS = ("sailed_km", "gaps", "impossible_moves")
_QUARTER_HOUR_S = 900


def port_visits(tracks: Tracks, limits: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Return one row per run of consecutive pings in a port zone. `arrived` is true if the vessel stopped there."""
    visit_columns = ("port_id", "ts", "end_ts", "pings", "closest_km", "min_sog")
    visit_runs = Runs(tracks, visit_measures(), constant=["port_id"]).find(
        port_visit_spec()
    )
    visits = tracks.sequences.settle(
        visit_runs.select("mmsi", "lat", "lon", *visit_columns)
    )
    arrived = (F.col("min_sog") <= limits.still_kn).eqNullSafe(True).alias("arrived")
    return tracks.sequences.with_row_number(visits, "visit_no").select(
        "mmsi", "visit_no", *visit_columns, arrived
    )


def voyages(tracks: Tracks, limits: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Return the voyages between each vessel's consecutive arrivals, with counts of gaps and impossible moves."""
    return aggregate_voyages(
        aggregate_legs(build_leg_steps(tracks), tracks.sequences, limits)
    )


def build_leg_steps(tracks: Tracks) -> DataFrame:
    """Return each ping with its step to the next ping and its `leg_no`.

    A leg is a port visit plus the open-water passage after it. `onward` is false for steps within the visit.
    """
    steps = tracks.steps("port_id").withColumn(
        "onward", ~(F.col("port_id") == F.col("next_port_id")).eqNullSafe(True)
    )
    enters_port = (F.col("onward") & F.col("next_port_id").isNotNull()).cast("int")
    with_entry_count = tracks.sequences.with_running_total(
        steps, "entries", enters_port
    )
    return with_entry_count.withColumn("leg_no", F.col("entries") - enters_port).drop(
        "entries"
    )


def aggregate_legs(
    steps: DataFrame, sequences: Sequences, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate the output of `build_leg_steps` by leg. `voyage_no` is the vessel's running count of arrivals.

    If the vessel arrived, steps within the visit are excluded from the travel metrics because they belong to no voyage.
    """
    step_metrics = (
        F.col("km"),
        is_gap(limits=limits).cast("bigint"),
        is_impossible_move(limits=limits).cast("bigint"),
    )
    arrived = _has_arrived(limits)
    travel_totals = (
        F.when(arrived, F.sum(F.when(F.col("onward"), metric)))
        .otherwise(F.sum(metric))
        .alias(name)
        for name, metric in zip(_TRAVEL_METRICS, step_metrics)
    )
    legs = steps.groupBy("mmsi", "leg_no").agg(
        F.max("port_id").alias("port_id"),
        F.min("ts").alias("ts"),
        F.max(F.when(F.col("near_port"), F.col("ts"))).alias("left_ts"),
        arrived,
        *travel_totals,
    )
    leg_sequences = Sequences("mmsi", ("leg_no",))
    if sequences.cut_keys:
        # An MMSI that is skewed by ping count may also be skewed by leg count.
        legs = stage(legs)
        leg_sequences = Sequences.plan(legs, leg_sequences.key, leg_sequences.order)
    return leg_sequences.with_running_total(
        legs, "voyage_no", F.col("arrived").cast("int")
    )


def aggregate_voyages(legs: DataFrame) -> DataFrame:
    """Aggregate legs into voyages. Each arrival is used twice: to end one voyage and to start the next."""
    exploded_legs = legs.selectExpr(
        "*", "explode(if(arrived, array(false, true), array(false))) AS is_end"
    )
    return (
        exploded_legs.groupBy("mmsi", F.expr("voyage_no - int(is_end) AS voyage_no"))
        .agg(
            F.expr(
                "max(port_id) FILTER (WHERE arrived AND NOT is_end) AS from_port_id"
            ),
            F.expr("max(port_id) FILTER (WHERE is_end) AS to_port_id"),
            F.expr("max(left_ts) FILTER (WHERE arrived AND NOT is_end) AS depart_ts"),
            F.expr("max(ts) FILTER (WHERE is_end) AS arrive_ts"),
            *(
                F.expr(f"sum({name}) FILTER (WHERE NOT is_end) AS {name}")
                for name in _TRAVEL_METRICS
            ),
        )
        .filter("depart_ts IS NOT NULL AND arrive_ts IS NOT NULL")
    )


def port_daily_traffic(visits: DataFrame) -> DataFrame:
    """Compute arrivals, distinct vessels, dwell time in seconds and peak occupancy per port and UTC day.

    Occupancy is a running sum over the distinct seconds at which it changes, so each window partition is bounded by
    the 86,400 seconds in a day.
    """
    daily_stays = (
        visits.filter("arrived")
        .withColumn(
            "day_no",
            F.explode(
                F.sequence(period_index("ts", DAY_S), period_index("end_ts", DAY_S))
            ),
        )
        .selectExpr(
            "port_id",
            "day_no",
            "mmsi",
            f"unix_seconds(ts) - day_no * {DAY_S} AS since",
            f"unix_seconds(end_ts) - day_no * {DAY_S} AS until",
        )
    )
    stay_events = daily_stays.selectExpr(
        "port_id",
        "day_no",
        "mmsi",
        "since >= 0 AS is_arrival",
        f"least(until, {DAY_S}) - greatest(since, 0) AS stay_s",
        f"stack(2, true, greatest(since, 0), false, least(until, {DAY_S})) AS (is_start, second)",
    )
    # An MMSI's stays can be adjacent but never overlap. Count an entry unless a stay extends back from this second,
    # and an exit unless a stay extends forward from it.
    vessel_events = stay_events.groupBy("port_id", "day_no", "mmsi", "second").agg(
        F.expr("int(NOT any(NOT is_start AND stay_s > 0)) AS came"),
        F.expr("int(NOT any(is_start AND stay_s > 0)) AS went"),
        F.expr("count_if(is_start AND is_arrival) AS arrivals"),
        F.expr("sum(if(is_start, stay_s, 0)) AS stay_s"),
    )
    is_first_vessel_event = (
        F.row_number().over(
            Window.partitionBy("port_id", "day_no", "mmsi").orderBy("second")
        )
        == 1
    )
    totals_by_second = (
        vessel_events.withColumn("vessels", is_first_vessel_event.cast("int"))
        .groupBy("port_id", "day_no", "second")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("came", "went", "arrivals", "vessels", "stay_s")
            )
        )
    )
    port_day_window = Window.partitionBy("port_id", "day_no").orderBy("second")
    return (
        totals_by_second.withColumn(
            "present",
            F.sum(F.col("came") - F.col("went")).over(port_day_window) + F.col("went"),
        )
        .groupBy("port_id", "day_no")
        .agg(
            *(F.sum(name).alias(name) for name in ("arrivals", "vessels", "stay_s")),
            F.max("present").alias("peak_vessels"),
        )
        .selectExpr(
            "port_id",
            "date_from_unix_date(int(day_no)) AS traffic_date",
            "* EXCEPT (port_id, day_no)",
        )
    )


def sliding_port_traffic(port_pings: DataFrame) -> DataFrame:
    """Count pings and distinct vessels per `port_id` in one-hour windows that slide every 15 minutes.

    Pings are pre-aggregated by vessel and quarter-hour to reduce the rows replicated across overlapping windows.
    """
    return (
        port_pings.groupBy("port_id", "mmsi", _quarter_hour_start().alias("quarter"))
        .count()
        .groupBy(
            "port_id",
            F.window("quarter", "1 hour", f"{_QUARTER_HOUR_S} seconds")["start"].alias(
                "window_start"
            ),
        )
        .agg(F.sum("count").alias("pings"), F.count_distinct("mmsi").alias("vessels"))
    )


def recompute_port_traffic(port_pings: DataFrame, new_pings: DataFrame) -> DataFrame:
    """Recompute `sliding_port_traffic` over deduplicated `port_pings`, only for windows affected by `new_pings`."""

    def get_offset_quarters(min_offset: int, max_offset: int) -> DataFrame:
        with_offsets = new_pings.select(
            "port_id",
            _quarter_hour_start().alias("quarter"),
            F.explode(F.lit(list(range(min_offset, max_offset + 1)))),
        )
        quarter = F.timestamp_seconds(
            F.unix_seconds("quarter") + F.col("col") * _QUARTER_HOUR_S
        )
        return materialize_and_broadcast_if_small(
            with_offsets.select("port_id", quarter.alias("quarter")).distinct()
        )

    relevant_pings = lookup(
        port_pings.withColumn("quarter", _quarter_hour_start()),
        get_offset_quarters(-3, 3),
        ["port_id", "quarter"],
        "semi",
    )
    affected_windows = get_offset_quarters(-3, 0).withColumnRenamed(
        "quarter", "window_start"
    )
    return sliding_port_traffic(relevant_pings.distinct()).join(
        affected_windows, affected_windows.columns, "left_semi"
    )


def find_unusual_routes(
    voyages: DataFrame, cutoff_date: date, min_probability: float = 0.05
) -> DataFrame:
    """Score voyages arriving on or after `cutoff_date` against the destinations of earlier ones from the same port."""
    valid_voyages = voyages.filter("impossible_moves = 0")
    in_scoring_period = utc_date("arrive_ts") >= F.lit(cutoff_date)
    route_counts = (
        valid_voyages.filter(~in_scoring_period)
        .groupBy("from_port_id", "to_port_id")
        .agg(F.count("*").alias("route_voyages"))
    )
    origin_stats = route_counts.groupBy("from_port_id").agg(
        F.sum("route_voyages").alias("origin_voyages"),
        F.expr(
            "min(struct(-route_voyages, to_port_id)).to_port_id AS expected_port_id"
        ),
    )
    enriched_voyages = lookup(
        lookup(valid_voyages.filter(in_scoring_period), origin_stats, ["from_port_id"]),
        route_counts,
        ["from_port_id", "to_port_id"],
    )
    return enriched_voyages.selectExpr(
        "mmsi",
        "voyage_no",
        "from_port_id",
        "to_port_id",
        "coalesce(origin_voyages, 0) AS origin_voyages",
        "coalesce(route_voyages, 0) AS route_voyages",
        "coalesce(route_voyages, 0) / origin_voyages AS probability",
        "expected_port_id",
    ).withColumn("unusual", F.col("probability") < min_probability)


def _quarter_hour_start() -> Column:
    return F.timestamp_seconds(period_index("ts", _QUARTER_HOUR_S) * _QUARTER_HOUR_S)


def _has_arrived(limits: Thresholds) -> Column:
    """Return an aggregate expression that is true if the vessel stopped in port.

    Uses speed because the navigation status is often stale or missing.
    """
    return F.expr(
        f"coalesce(any(near_port AND sog <= {limits.still_kn}D), false)"
    ).alias("arrived")
