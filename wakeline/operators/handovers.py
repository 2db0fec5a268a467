"""Detect possible MMSI handovers, where one track ends permanently and another starts nearby soon after."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, PAIR_BLOCK_ROWS, Thresholds
from wakeline.functions.clock import seconds_between
from wakeline.functions.geo import distance_km
from wakeline.functions.vectors import Vector
from wakeline.operators import cleaning
from wakeline.operators.graphs import find_chain_heads
from wakeline.operators.joins import lookup
from wakeline.operators.proximity import max_block_size, find_nearby_pairs
from wakeline.operators.sequences import Sequences
from wakeline.operators.tracks import is_impossible_move
from wakeline.schemas import TRACK_ORDER
from wakeline.sources.scratch import stage

_RANKING_COLUMNS = ("km", "elapsed_s", "old.mmsi AS old_mmsi", "new.mmsi AS new_mmsi")
_RADIUS_GROWTH_FACTOR = 8
_MIN_RADIUS_KM = 0.005


def mmsi_handovers(
    raw_pings: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS, max_km: float = 10.0
) -> DataFrame:
    """Return mutual best matches between the last ping of an `old_mmsi` and the first ping of a `new_mmsi`.

    A candidate must follow within the gap threshold, lie within `max_km`, imply a feasible move and not report a
    different hull length. Candidates are ranked by distance, then elapsed time, then MMSIs, all ascending. An MMSI
    whose best match is not mutual does not fall back to its next candidate.
    """
    endpoints = stage(get_track_endpoints(raw_pings))
    last_pings, first_pings = (
        _dedup_endpoints(endpoints.select("mmsi", f"{endpoint}.*"), limits)
        for endpoint in ("last", "first")
    )
    radii = _search_radii(last_pings.unionByName(first_pings), max_km)
    forward_matches = _find_best_candidates(
        last_pings, first_pings, "old", radii, limits
    )
    matched_first_pings = first_pings.join(
        forward_matches.selectExpr("new_mmsi AS mmsi"), "mmsi", "left_semi"
    )
    mutual_matches = forward_matches.join(
        _find_best_candidates(matched_first_pings, last_pings, "new", radii, limits),
        ["old_mmsi", "new_mmsi"],
        "left_semi",
    )
    return mutual_matches.select(
        "old_mmsi", "new_mmsi", *TRACK_ORDER, "end_ts", "elapsed_s", "km"
    )


def build_mmsi_lineages(handovers: DataFrame) -> DataFrame:
    """Chain the output of `mmsi_handovers` into sequences of MMSIs that may belong to the same hull.

    Returns one row per `mmsi`, where `mmsi_no` is its position among the `mmsi_count` MMSIs from `first_mmsi` to
    `last_mmsi`. `taken_up_at` is the time of its first ping (null at the start of a chain) and `given_up_at` the time
    of its last ping (null at the end). An MMSI has at most one predecessor and one successor, which starts later, so
    chains have no branches or cycles. Chain length is unbounded.
    """
    edges = stage(handovers.select("old_mmsi", "new_mmsi", "ts", "end_ts"))
    heads = find_chain_heads(
        edges.selectExpr("new_mmsi AS node", "old_mmsi AS previous")
    ).toDF("mmsi", "head")
    endpoints = edges.selectExpr(
        "stack(2, old_mmsi, NULL, ts, new_mmsi, end_ts, NULL) AS (mmsi, taken_up_at, given_up_at)"
    )
    usage_periods = endpoints.groupBy("mmsi").agg(
        *(F.max(name).alias(name) for name in ("taken_up_at", "given_up_at"))
    )
    members = stage(
        usage_periods.join(heads, "mmsi", "left").withColumn(
            "first_mmsi", F.coalesce("head", "mmsi")
        )
    )
    last_mmsi = F.max(F.when(F.isnull("given_up_at"), F.col("mmsi"))).alias("last_mmsi")
    chains = members.groupBy("first_mmsi").agg(
        last_mmsi, F.count("*").alias("mmsi_count")
    )
    numbered = Sequences.plan(members, "first_mmsi", ["taken_up_at"]).with_row_number(
        members, "mmsi_no"
    )
    return lookup(numbered, chains, ["first_mmsi"]).select(
        "mmsi",
        "first_mmsi",
        "last_mmsi",
        "mmsi_no",
        "mmsi_count",
        "taken_up_at",
        "given_up_at",
    )


def get_track_endpoints(raw_pings: DataFrame) -> DataFrame:
    """Return the `first` and `last` valid ping of each MMSI, including its `length`.

    Duplicate pings are resolved in the same aggregation, so the data is reduced before any shuffle.
    """
    valid_pings = cleaning.valid_pings(
        cleaning.prune_columns_for_dedup(raw_pings, ["length"])
    )
    tie_breakers = [
        sort_key
        for name in cleaning.tie_breaker_columns(valid_pings)
        for sort_key in (F.isnull(name), F.col(name))
    ]
    ping = F.struct(*TRACK_ORDER, "length")
    descending_order = (-F.unix_micros("ts"), -F.col("lat"), -F.col("lon"))
    return valid_pings.groupBy("mmsi").agg(
        F.min_by(ping, F.struct(*TRACK_ORDER, *tie_breakers)).alias("first"),
        F.min_by(ping, F.struct(*descending_order, *tie_breakers)).alias("last"),
    )


def _dedup_endpoints(pings: DataFrame, limits: Thresholds) -> DataFrame:
    """Deduplicate pings that differ only by MMSI, keeping the lowest because it always wins the tie-break."""
    deduplicated = pings.groupBy(*TRACK_ORDER, "length").agg(
        F.min("mmsi").alias("mmsi")
    )
    period = F.floor(F.unix_seconds("ts") / limits.gap_s)
    return deduplicated.withColumns(
        {"period": period, "place": Vector.at("lat", "lon").struct()}
    )


def _search_radii(pings: DataFrame, max_km: float) -> list[float]:
    """Return increasing search radii up to `max_km`, starting small enough to avoid oversized blocks if possible."""
    radii = [max_km]
    max_block_rows = PAIR_BLOCK_ROWS.get(pings.sparkSession)
    while (
        radii[0] > _MIN_RADIUS_KM and max_block_size(pings, radii[0]) > max_block_rows
    ):
        radii.insert(0, radii[0] / _RADIUS_GROWTH_FACTOR)
    return radii


def _find_best_candidates(
    query_pings: DataFrame,
    candidate_pings: DataFrame,
    query_side: str,
    radii: list[float],
    limits: Thresholds,
) -> DataFrame:
    """Return the best candidate for each query ping. `query_side` is its side of the handover, "old" or "new".

    Candidates are ranked by distance first, so a ping matched at one radius is excluded from wider searches. In a
    busy port nearly all pings match within metres, which avoids most pairwise comparisons.
    """
    candidate_side, period_offset = ("new", 1) if query_side == "old" else ("old", -1)
    candidate_pings = candidate_pings.withColumn(
        "period", F.explode(F.array("period", F.col("period") - period_offset))
    )
    candidate_sql = f"struct({', '.join(_RANKING_COLUMNS)}, old.ts, old.lat, old.lon, new.ts AS end_ts)"
    matches = []
    for radius_km in radii:
        pairs = find_nearby_pairs(query_pings, candidate_pings, radius_km).toDF(
            query_side, candidate_side
        )
        best_matches = (
            _filter_candidate_pairs(pairs, radius_km, limits)
            .groupBy(f"{query_side}.mmsi")
            .agg(F.expr(f"min({candidate_sql}) AS best"))
        )
        matches.append(stage(best_matches))
        query_pings = query_pings.join(matches[-1], "mmsi", "left_anti")
    return reduce(DataFrame.union, matches).select("best.*")


def _filter_candidate_pairs(
    pairs: DataFrame, radius_km: float, limits: Thresholds
) -> DataFrame:
    km = distance_km("old.lat", "old.lon", "new.lat", "new.lon")
    return (
        pairs.withColumns({"elapsed_s": seconds_between("old.ts", "new.ts"), "km": km})
        .filter(f"elapsed_s BETWEEN 1 AND {limits.gap_s}")
        .filter(
            "(old.length > 0 AND new.length > 0 AND old.length != new.length) IS NOT TRUE"
        )
        .filter((F.col("km") <= radius_km) & ~is_impossible_move(limits=limits))
    )
