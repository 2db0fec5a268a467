"""Grid-based traffic analysis: density maps, anchorage detection and speed anomaly scoring."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.clock import utc_date
from wakeline.functions.geo import cell_index
from wakeline.operators.graphs import connected_components
from wakeline.operators.joins import lookup
from wakeline.operators.tracks import is_idle
from wakeline.sources.scratch import stage

ZOOM_CELL_DEG = (4.0, 1.0, 0.25, 0.0625)
SPEED_BAND_LIMITS_KN = (0.5, 5.0, 10.0, 15.0, 20.0)


def with_grid_cell(positions: DataFrame, cell_deg: float) -> DataFrame:
    """Add `cell_y` and `cell_x` indices on a regular latitude/longitude grid."""
    return positions.withColumns(
        {"cell_y": cell_index("lat", cell_deg), "cell_x": cell_index("lon", cell_deg)}
    )


def build_density_grid(
    pings: DataFrame, events: DataFrame, zoom_cell_deg: Sequence[float] = ZOOM_CELL_DEG
) -> DataFrame:
    """Count pings, vessels and flags per cell at several zoom levels. Cell sizes must be multiples of the smallest.

    Pings are counted once, per vessel on the finest grid; the coarser levels roll up from those counts.
    """
    min_cell_deg = min(zoom_cell_deg)
    points_df = pings.selectExpr(
        "mmsi", "lat", "lon", "1 AS pings", "0 AS flags"
    ).union(events.selectExpr("mmsi", "lat", "lon", "0", "1"))
    sum_exprs = [F.sum("pings").alias("pings"), F.sum("flags").alias("flags")]
    zoom_counts_df = (
        with_grid_cell(points_df, min_cell_deg)
        .groupBy("cell_y", "cell_x", "mmsi")
        .agg(*sum_exprs)
        .withColumn(
            "cell_deg", F.explode(F.lit([float(size) for size in zoom_cell_deg]))
        )
        .withColumns(
            {
                axis: F.expr(f"int(floor({axis} / round(cell_deg / {min_cell_deg}D)))")
                for axis in ("cell_y", "cell_x")
            }
        )
    )
    return (
        zoom_counts_df.groupBy("cell_deg", "cell_y", "cell_x")
        .agg(sum_exprs[0], F.count_distinct("mmsi").alias("vessels"), sum_exprs[1])
        .selectExpr("*", "try_divide(1000 * flags, pings) AS flags_per_1000_pings")
    )


def find_anchorages(
    pings: DataFrame,
    cells_per_degree: int = 16,
    min_vessels: int = 2,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Find cells with at least `min_vessels` vessels idle in open water, and cluster adjacent cells into areas.

    Each area is identified by its first cell. `pings` must include `sog` and the port context.
    """
    cells_per_180_deg = 180 * cells_per_degree

    def wrap_cell_x(x_sql: str) -> str:
        return f"pmod({x_sql} + {cells_per_180_deg}, {2 * cells_per_180_deg}) - {cells_per_180_deg}"

    idle_df = with_grid_cell(pings.filter(is_idle(limits)), 1 / cells_per_degree)
    cell_vessels_df = stage(
        idle_df.selectExpr(
            f"struct(cell_y AS y, {wrap_cell_x('cell_x')} AS x) AS node", "mmsi"
        ).distinct()
    )
    nodes_df = stage(
        cell_vessels_df.groupBy("node")
        .agg(F.count("*").alias("cell_vessels"))
        .filter(f"cell_vessels >= {min_vessels}")
    )
    edges_df = (
        nodes_df.selectExpr(
            "node", "stack(4, 0, 1, 1, -1, 1, 0, 1, 1) AS (north, east)"
        )
        .selectExpr(
            "node",
            f"struct(node.y + north AS y, {wrap_cell_x('node.x + east')} AS x) AS neighbour",
        )
        .join(nodes_df.selectExpr("node AS neighbour"), "neighbour", "left_semi")
    )
    components_df = connected_components(nodes_df, edges_df)
    area_stats_df = (
        lookup(cell_vessels_df, components_df, ["node"], "inner")
        .groupBy("component")
        .agg(
            F.count_distinct("node").alias("area_cells"),
            F.count_distinct("mmsi").alias("area_vessels"),
        )
    )
    return lookup(components_df, area_stats_df, ["component"]).selectExpr(
        "node.y AS cell_y",
        "node.x AS cell_x",
        "cell_vessels",
        "component.y AS area_y",
        "component.x AS area_x",
        "area_cells",
        "area_vessels",
    )


def score_speed_anomalies(
    pings: DataFrame,
    start_date: date,
    cell_deg: float = 0.25,
    band_limits_kn: Sequence[float] = SPEED_BAND_LIMITS_KN,
) -> DataFrame:
    """Score vessel-days from `start_date` onward against each cell's baseline speed distribution before that date.

    A ping's surprisal is the negative log probability of its speed band in the cell, with add-one (Laplace) smoothing.
    """
    bands = range(len(band_limits_kn) + 1)
    band_sql = " + ".join(f"int(sog > {limit}D)" for limit in band_limits_kn)
    binned_df = with_grid_cell(pings.filter("sog IS NOT NULL"), cell_deg).withColumns(
        {"band": F.expr(band_sql), "activity_date": utc_date("ts")}
    )
    in_scoring_period = F.expr(f"ts >= TIMESTAMP '{start_date} 00:00:00Z'")
    baseline_df = (
        binned_df.filter(~in_scoring_period)
        .groupBy("cell_y", "cell_x")
        .agg(
            F.count("*").alias("seen"),
            F.array(*(F.expr(f"count_if(band = {band})") for band in bands)).alias(
                "seen_by_band"
            ),
        )
    )
    surprisal = F.expr(
        f"ln((coalesce(seen, 0) + {len(bands)}) / (coalesce(seen_by_band[band], 0) + 1))"
    )
    scoring_df = (
        binned_df.filter(in_scoring_period)
        .groupBy("mmsi", "activity_date", "cell_y", "cell_x", "band")
        .count()
    )
    ping_count = F.col("count")
    return (
        lookup(scoring_df, baseline_df, ["cell_y", "cell_x"])
        .groupBy("mmsi", "activity_date")
        .agg(
            F.sum(ping_count).alias("pings"),
            F.sum(F.when(F.col("seen").isNull(), ping_count).otherwise(0)).alias(
                "unseen_pings"
            ),
            (F.sum(ping_count * surprisal) / F.sum(ping_count)).alias("mean_surprise"),
            F.max(surprisal).alias("max_surprise"),
        )
    )
