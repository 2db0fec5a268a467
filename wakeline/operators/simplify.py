"""Track simplification within a given error tolerance.

The algorithm is Douglas-Peucker with a time-synchronous distance (Meratnia and de By, 2004). Spark flags the required
pings, which divide tracks into independent spans, and NumPy simplifies all spans of an Arrow batch together.
A span that is very long or crosses a slice boundary is deferred: Spark splits it by the same rule, one pass per
recursion level, until each part fits in a task. The result is therefore independent of track size and slicing.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.geo import EARTH_RADIUS_KM, distance_sql
from wakeline.operators.joins import lookup, materialize_and_broadcast_if_small
from wakeline.operators.sequences import Sequences
from wakeline.operators.tracks import Tracks
from wakeline.schemas import PING_KEY, TRACK_ORDER
from wakeline.sources.scratch import stage

_SHARP_TURN_TOLERANCE_FACTOR = 3


def simplify_tracks(
    tracks: Tracks,
    tolerance_km: float = 0.2,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    task_pings: int = 200_000,
) -> DataFrame:
    """Return a subset of pings from which all others can be interpolated in time to within `tolerance_km`.

    The endpoints of every track and signal gap are always kept. No task holds a span of more than `task_pings` pings.
    """
    tolerance_km *= 1 - 1e-9
    window = tracks.window()
    schema = tracks.pings.select(*PING_KEY).schema
    shifts = (("prev", F.lag), ("next", F.lead))
    neighbour_cols = {
        f"{side}_{name}": shift(name).over(window)
        for side, shift in shifts
        for name in TRACK_ORDER
    }
    is_slice_boundary = tracks.sequences.is_cut() & F.expr(
        "prev_ts IS NULL OR next_ts IS NULL"
    )
    flagged_df = tracks.pings.withColumns(neighbour_cols).select(
        *PING_KEY,
        F.unix_seconds("ts").alias("second"),
        (_is_required(tolerance_km, limits) & ~is_slice_boundary).alias("required"),
        (is_slice_boundary | (F.row_number().over(window) % task_pings == 0)).alias(
            "breaks_off"
        ),
    )
    simplify_partition = partial(_simplify_batches, tolerance_km=tolerance_km)
    sorted_df = flagged_df.sortWithinPartitions(*PING_KEY)
    simplified_df = stage(
        sorted_df.mapInArrow(
            simplify_partition, f"{schema.toDDL()}, required boolean, deferred boolean"
        )
    )
    retained_df = simplified_df.filter("NOT deferred").select(*PING_KEY)
    deferred_df = simplified_df.filter("deferred")
    if deferred_df.isEmpty():
        return retained_df
    deferred_results = _simplify_deferred(
        stage(deferred_df.distinct()), tolerance_km, limits, task_pings
    )
    return reduce(
        DataFrame.union, (df.select(*PING_KEY) for df in deferred_results), retained_df
    )


def _is_required(tolerance_km: float, limits: Thresholds) -> Column:
    """Return whether a ping is a track endpoint, borders a gap, or is far off the line between its neighbours.

    Keeping these sharp turns up front resolves an MMSI that jumps between many transmitters in a single pass.
    """
    max_interval_sql = "greatest(unix_seconds(ts) - unix_seconds(prev_ts), unix_seconds(next_ts) - unix_seconds(ts))"
    is_sharp_turn = (
        _interpolation_error_expr("prev_", "next_")
        > _SHARP_TURN_TOLERANCE_FACTOR * tolerance_km
    )
    return (
        F.expr(
            f"prev_ts IS NULL OR next_ts IS NULL OR {max_interval_sql} > {limits.gap_s}"
        )
        | is_sharp_turn
    )


def _should_split_near_middle(depth: int) -> bool:
    """Return whether to restrict the split point to the middle half of a span at this recursion depth.

    The maximum-error ping may repeatedly fall next to an endpoint, making the work quadratic. In deep recursion, every
    fourth level therefore uses the maximum-error ping of the middle half. On such a track, that is also a turning point.
    """
    return depth >= 16 and depth % 4 == 0


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], tolerance_km: float
) -> Iterator[pa.RecordBatch]:
    """Simplify each batch up to its last span boundary, carrying the incomplete span over to the next batch.

    A span that lacks a required ping at either end is emitted in full and flagged as `deferred`.
    """
    pending_span = None
    for batch in batches:
        rows = (
            batch if pending_span is None else pa.concat_batches([pending_span, batch])
        )
        epoch_s, lat, lon, required, is_forced_boundary = (
            rows[name].to_numpy(zero_copy_only=False)
            for name in ("second", "lat", "lon", "required", "breaks_off")
        )
        boundaries = np.flatnonzero(required | is_forced_boundary)
        last_boundary = int(boundaries[-1])
        is_step_deferred = np.repeat(
            ~(required[boundaries[:-1]] & required[boundaries[1:]]), np.diff(boundaries)
        )
        deferred = np.append(is_step_deferred, False) | np.append(
            False, is_step_deferred
        )
        deferred[boundaries] |= ~required[boundaries]
        required = required[: last_boundary + 1]
        keep_mask = _refine_keep_mask(
            epoch_s, lat, lon, required | deferred, tolerance_km
        ) & (required | ~deferred)
        yield _select_output_rows(rows, keep_mask[:last_boundary], deferred=False)
        yield _select_output_rows(rows, deferred, deferred=True)
        pending_span = rows.slice(last_boundary)
    if pending_span is not None:
        yield _select_output_rows(
            pending_span, np.asarray(pending_span["required"]), deferred=False
        )


def _select_output_rows(
    batch: pa.RecordBatch, mask: np.ndarray, deferred: bool
) -> pa.RecordBatch:
    selected = batch.select([*PING_KEY, "required"]).take(np.flatnonzero(mask))
    return selected.append_column("deferred", pa.repeat(deferred, len(selected)))


def _simplify_deferred(
    pings: DataFrame, tolerance_km: float, limits: Thresholds, task_pings: int
) -> Iterator[DataFrame]:
    """Yield the additional pings to keep from deferred spans. The input includes the spans' `required` endpoints."""
    sequences = Sequences.plan(pings, "mmsi", TRACK_ORDER)
    is_endpoint = F.col("required") | _is_required(tolerance_km, limits)
    flagged_df = stage(
        sequences.with_neighbours(pings, TRACK_ORDER).select(
            *PING_KEY, "required", is_endpoint.alias("is_end")
        )
    )
    numbered_df = sequences.with_running_total(
        sequences.with_row_number(flagged_df, "place"), "stretch", F.expr("int(is_end)")
    )
    staged_df = stage(numbered_df.withColumn("ping", F.struct("place", *TRACK_ORDER)))
    endpoints_df = staged_df.filter("is_end")
    yield endpoints_df.filter("NOT required")

    spans_df = endpoints_df.selectExpr("mmsi", "stretch", "ping AS first").join(
        endpoints_df.selectExpr("mmsi", "stretch - 1 AS stretch", "ping AS last"),
        ["mmsi", "stretch"],
    )
    interior_df = lookup(
        staged_df.filter("NOT is_end"), spans_df, ["mmsi", "stretch"]
    ).withColumn("chosen", F.lit(False))
    fits_in_task = F.expr(f"last.place - first.place < {task_pings}")
    for depth in count():
        interior_df = stage(
            interior_df.select(*PING_KEY, "ping", "first", "last", "chosen")
        )
        yield interior_df.filter("chosen")
        yield _refine_spans(
            interior_df.filter(~F.col("chosen") & fits_in_task), tolerance_km, depth
        )
        interior_df = interior_df.filter(~F.col("chosen") & ~fits_in_task)
        if interior_df.isEmpty():
            return
        interior_df = _split_spans(interior_df, tolerance_km, depth)


def _split_spans(interior_df: DataFrame, tolerance_km: float, depth: int) -> DataFrame:
    """Run one level of Douglas-Peucker as a Spark aggregation.

    Spans within the tolerance are dropped. In the rest, the `chosen` split point becomes the new `first` or `last`.
    """
    interior_df = interior_df.withColumns(
        {
            "start": F.col("first.place"),
            "error": _interpolation_error_expr("first.", "last."),
        }
    )
    offset = "(ping.place - start - 1)"
    size = "(last.place - start - 1)"
    is_eligible = (
        f"{offset} >= {size} DIV 4 AND {offset} < {size} - {size} DIV 4"
        if _should_split_near_middle(depth)
        else "true"
    )
    splits_df = interior_df.groupBy("mmsi", "start").agg(
        F.max("error").alias("worst"),
        F.expr(
            f"max_by(ping, struct(error, -ping.place)) FILTER (WHERE {is_eligible}) AS split"
        ),
    )
    return lookup(
        interior_df,
        materialize_and_broadcast_if_small(
            splits_df.filter(F.col("worst") > tolerance_km)
        ),
        ["mmsi", "start"],
        "inner",
    ).withColumns(
        {
            "chosen": F.expr("ping.place = split.place"),
            "first": F.expr("if(ping.place > split.place, split, first)"),
            "last": F.expr("if(ping.place < split.place, split, last)"),
        }
    )


def _refine_spans(interior_df: DataFrame, tolerance_km: float, depth: int) -> DataFrame:
    """Finish simplifying spans that now fit in a single task, resuming at the given recursion depth."""

    def refine_span(span: pa.Table) -> pa.Table:
        span = span.sort_by("place")
        first = span["first"][0].as_py()
        last = span["last"][0].as_py()
        coords = (
            np.concatenate(([first[name]], span[name], [last[name]]))
            for name in ("second", "lat", "lon")
        )
        keep_mask = np.concatenate(([True], np.zeros(len(span), bool), [True]))
        return span.select(PING_KEY).filter(
            _refine_keep_mask(*coords, keep_mask, tolerance_km, depth)[1:-1]
        )

    endpoint_exprs = (
        f"struct(unix_seconds({end}.ts) AS second, {end}.lat, {end}.lon) AS {end}"
        for end in ("first", "last")
    )
    input_df = interior_df.selectExpr(
        *PING_KEY,
        "unix_seconds(ts) AS second",
        "ping.place",
        "first.place AS start",
        *endpoint_exprs,
    )
    return input_df.groupBy("mmsi", "start").applyInArrow(
        refine_span, interior_df.select(*PING_KEY).schema
    )


def _refine_keep_mask(
    epoch_s: np.ndarray,
    lat: np.ndarray,
    lon: np.ndarray,
    keep_mask: np.ndarray,
    tolerance_km: float,
    depth: int = 0,
) -> np.ndarray:
    """Add each span's maximum-error ping to `keep_mask`, in place, until all other pings are within the tolerance."""
    candidates = np.flatnonzero(~keep_mask)
    while (candidates := candidates[~keep_mask[candidates]]).size:
        endpoints = np.flatnonzero(keep_mask)
        next_endpoint_idx = np.searchsorted(endpoints, candidates)
        errors = _interpolation_error_km(
            epoch_s,
            lat,
            lon,
            endpoints[next_endpoint_idx - 1],
            candidates,
            endpoints[next_endpoint_idx],
        )
        span_starts = np.flatnonzero(np.diff(next_endpoint_idx, prepend=-1))
        span_sizes = np.diff(span_starts, append=candidates.size)
        exceeds_tolerance = np.maximum.reduceat(errors, span_starts) > tolerance_km
        if _should_split_near_middle(depth):
            offset = np.arange(candidates.size) - np.repeat(span_starts, span_sizes)
            size = np.repeat(span_sizes, span_sizes)
            errors[(offset < size // 4) | (offset >= size - size // 4)] = -1
        is_max_error = errors == np.repeat(
            np.maximum.reduceat(errors, span_starts), span_sizes
        )
        keep_mask[
            np.minimum.reduceat(
                np.where(is_max_error, candidates, keep_mask.size), span_starts
            )[exceeds_tolerance]
        ] = True
        candidates = candidates[np.repeat(exceeds_tolerance, span_sizes)]
        depth += 1
    return keep_mask


def _interpolation_error_expr(start_prefix: str, end_prefix: str) -> Column:
    """Build the Spark equivalent of `_interpolation_error_km`, given the column prefixes of the two endpoints."""
    elapsed, duration = (
        f"(unix_seconds({prefix}ts) - unix_seconds({start_prefix}ts))"
        for prefix in ("", end_prefix)
    )
    fraction = f"({elapsed} / greatest({duration}, 1))"
    lat = f"({start_prefix}lat + {fraction} * ({end_prefix}lat - {start_prefix}lat))"
    lon = f"({start_prefix}lon + {fraction} * (pmod({end_prefix}lon - {start_prefix}lon + 180, 360) - 180))"
    return F.expr(distance_sql(lat, lon, "lat", "lon"))


def _interpolation_error_km(
    epoch_s: np.ndarray,
    lat: np.ndarray,
    lon: np.ndarray,
    start_idx: np.ndarray,
    ping_idx: np.ndarray,
    end_idx: np.ndarray,
) -> np.ndarray:
    fraction = (epoch_s[ping_idx] - epoch_s[start_idx]) / np.maximum(
        epoch_s[end_idx] - epoch_s[start_idx], 1
    )
    estimated_lat = np.radians(
        lat[start_idx] + fraction * (lat[end_idx] - lat[start_idx])
    )
    estimated_lon = np.radians(
        lon[start_idx]
        + fraction * (np.mod(lon[end_idx] - lon[start_idx] + 180, 360) - 180)
    )
    true_lat = np.radians(lat[ping_idx])
    true_lon = np.radians(lon[ping_idx])
    haversine = (
        np.sin((true_lat - estimated_lat) / 2) ** 2
        + np.cos(true_lat)
        * np.cos(estimated_lat)
        * np.sin((true_lon - estimated_lon) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))
