"""Bounded-size sketches for approximate distinct counts, quantiles and frequent items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import utc_date
from wakeline.operators.joins import broadcast_if_small
from wakeline.operators.profiling import unpivot_columns
from wakeline.operators.tracks import Tracks
from wakeline.operators.traffic import with_grid_cell

IDENTIFIER_COLUMNS = ("mmsi", "imo", "call_sign", "vessel_name")

_HLL_LG_CONFIG_K = 14
_QUANTILE_ACCURACY = 2000


def build_daily_vessel_sketches(pings: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Build a HyperLogLog sketch of the vessels per grid cell and UTC day, with a standard error under 1%."""
    return (
        with_grid_cell(pings, cell_deg)
        .groupBy("cell_y", "cell_x", utc_date("ts").alias("activity_date"))
        .agg(F.hll_sketch_agg("mmsi", _HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_vessel_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vessels per cell from `build_daily_vessel_sketches`, by day and overall (`period` 'all')."""
    return (
        sketches.selectExpr(
            "*", "explode(array(string(activity_date), 'all')) AS period"
        )
        .groupBy("cell_y", "cell_x", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("vessels"))
    )


def compute_track_quantiles(
    tracks: Tracks, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of reported speed, reporting interval and implied speed per vessel type.

    The rank error is at most 0.05%.
    """
    fractions_sql = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    summaries_sql = ", ".join(
        f"struct('{measure}' AS measure, count({measure}) AS n,"
        f" percentile_approx(double({measure}), {fractions_sql}, {_QUANTILE_ACCURACY}) AS estimates)"
        for measure in ("sog", "elapsed_s", "implied_kn")
    )
    return (
        tracks.steps()
        .groupBy("vessel_type")
        .agg(F.expr(f"array({summaries_sql}) AS summaries"))
        .selectExpr("vessel_type", "inline(summaries)")
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .select(
            "vessel_type",
            "measure",
            F.get(F.lit(list(percentiles)), "place").alias("pct"),
            "n",
            "estimate",
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str] = IDENTIFIER_COLUMNS, min_share: float = 0.002
) -> DataFrame:
    """Return the values of each column that occur in at least `min_share` of all rows, with their row counts.

    A frequent-items sketch yields about 1 / `min_share` candidates per column, with no false negatives. A second
    scan counts only those candidates, so the shuffle stays small regardless of cardinality.
    """
    support = 0.99 * min_share
    stack_args = ", ".join(
        f"'{name}', CAST({name}_freqItems AS array<string>)" for name in columns
    )
    candidates = (
        df.freqItems(list(columns), support)
        .selectExpr(f"stack({len(columns)}, {stack_args}) AS (column_name, candidates)")
        .selectExpr("column_name", "explode(candidates) AS value_text")
    )
    return (
        unpivot_columns(df, columns)
        .join(
            broadcast_if_small(candidates, int(len(columns) / support)),
            candidates.columns,
            "left_semi",
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("estimated_rows"))
        .filter(F.col("estimated_rows") / df.select(F.count("*")).scalar() >= min_share)
    )
