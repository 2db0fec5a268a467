"""Split the pings of an MMSI shared by multiple transmitters into physically plausible tracks.

Pings are grouped by the vessel attributes configured in the transmitter, then split into fragments at every
impossible move. Fragments are linked when one starts near the end of another. Link candidates come from sorting each
area's unmatched endpoints by time, which avoids pairwise comparison of pings or fragments.

Pings are cleaned as part of this process. A single sort by vessel deduplicates them and detects impossible moves.
Vessel attributes account for most of a row's size, so they are shuffled only for shared MMSIs.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.clock import seconds_between
from wakeline.functions.geo import cell_id
from wakeline.functions.text import normalise_identifier
from wakeline.operators.cleaning import clean_columns
from wakeline.operators.events import RULE_INPUT_COLUMNS, detect_events
from wakeline.operators.graphs import find_chain_heads
from wakeline.operators.joins import lookup, materialize_and_broadcast_if_small
from wakeline.operators.sequences import Sequences
from wakeline.operators.tracks import Tracks, is_impossible_between, is_impossible_move
from wakeline.schemas import PING_KEY, TRACK_ORDER
from wakeline.sources.scratch import stage

VESSEL_ATTRIBUTE_COLUMNS = (
    "vessel_name",
    "imo",
    "call_sign",
    "vessel_type",
    "length",
    "width",
    "transceiver_class",
)

_MIN_JUMPS = 5
_MIN_JUMP_SHARE = 0.1
_NEIGHBOURHOOD_DEG = 1.0


class _Search(NamedTuple):
    """Settings for one pass that matches fragment endpoints within the cells of a grid offset by `shift_deg`."""

    cell_deg: float
    shift_deg: float
    speed_share: float = 1.0
    """Maximum implied speed of a link, as a fraction of the maximum plausible speed."""
    max_pause_s: int | None = None
    same_sender: bool = True


# Match likely links first, from coarse to fine cells, so isolated transmitters are resolved before those in dense
# areas. Then accept any plausible link, and finally links across different vessel attributes, in case those changed.
_LINK_SEARCH_PASSES = (
    _Search(3, 0.3, speed_share=0.35, max_pause_s=2700),
    _Search(1 / 4, 0, speed_share=0.35, max_pause_s=2700),
    _Search(1 / 16, 0.1, speed_share=0.5, max_pause_s=2700),
    _Search(3, 1.4),
    _Search(1 / 2, 0.2, max_pause_s=7200, same_sender=False),
)


def split_tracks(
    pings: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Assign each clean ping a `track_no`, starting at 1 per MMSI, so that no track contains an impossible move.

    A single-transmitter vessel keeps one track, except for position outliers, which `track_pings` identifies.
    `pings` may be raw or clean, must include `VESSEL_ATTRIBUTE_COLUMNS`, and is scanned several times.
    """
    tracks = Tracks.from_raw(pings)
    jump = F.col("is_jump").eqNullSafe(True).cast("int")
    with_jump_counts = tracks.sequences.with_running_total(
        _with_jump_flag(tracks, limits), "jumps_so_far", jump
    )
    clean = stage(
        with_jump_counts.select(
            *PING_KEY,
            "is_jump",
            (F.col("jumps_so_far") - jump + 1).alias("fragment_no"),
        )
    )
    shared_mmsis = materialize_and_broadcast_if_small(_find_frequent_jump_mmsis(clean))
    unshared_pings = lookup(clean, shared_mmsis, ["mmsi"], "anti").selectExpr(
        *PING_KEY, "struct(string(mmsi) AS sender, fragment_no) AS fragment"
    )
    return _assign_tracks(
        unshared_pings.union(
            _build_shared_mmsi_fragments(pings, shared_mmsis, [], limits)
        ),
        limits,
    )


def build_transmitter_tracks(
    pings: DataFrame, columns: Sequence[str], limits: Thresholds = DEFAULT_THRESHOLDS
) -> Tracks:
    """Build tracks that treat each transmitter of a shared MMSI as a separate vessel. Other MMSIs are not split.

    The output `mmsi` is a composite string key of MMSI and track number; `with_track_no` parses it. `pings` has the
    same requirements as in `split_tracks`.
    """
    clean = stage(
        _with_jump_flag(Tracks.from_raw(pings, *columns), limits).select(
            *PING_KEY, *columns, "is_jump"
        )
    )
    shared_mmsis = materialize_and_broadcast_if_small(_find_frequent_jump_mmsis(clean))
    shared_pings = stage(
        _assign_tracks(
            _build_shared_mmsi_fragments(pings, shared_mmsis, columns, limits), limits
        )
    )
    unshared_pings = lookup(clean, shared_mmsis, ["mmsi"], "anti").withColumn(
        "track_no", F.lit(1)
    )
    keyed_dfs = (
        df.selectExpr("mmsi || '/' || track_no AS mmsi", *TRACK_ORDER, *columns)
        for df in (unshared_pings, shared_pings)
    )
    return Tracks.from_clean(reduce(DataFrame.union, keyed_dfs))


def with_track_no(df: DataFrame) -> DataFrame:
    """Split the composite `mmsi` key from `build_transmitter_tracks` into adjacent `mmsi` and `track_no` columns."""
    key_exprs = [
        f"bigint(split_part(mmsi, '/', {part_no})) AS {name}"
        for part_no, name in enumerate(("mmsi", "track_no"), 1)
    ]
    mmsi_index = df.columns.index("mmsi")
    return df.selectExpr(
        *df.columns[:mmsi_index], *key_exprs, *df.columns[mmsi_index + 1 :]
    )


def find_events_by_track(
    pings: DataFrame, ports: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Run the five detection rules on the output of `build_transmitter_tracks` and return events with `track_no`.

    Without the split, the many impossible moves between transmitters sharing an MMSI mask their gaps and loitering.
    """
    return with_track_no(
        detect_events(
            build_transmitter_tracks(pings, RULE_INPUT_COLUMNS, limits).with_ports(
                ports
            ),
            limits,
        )
    )


def find_shared_mmsis(
    tracks: Tracks, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return MMSIs that jump too often to be one transmitter with occasional outliers, with their `jumps` count."""
    return _find_frequent_jump_mmsis(_with_jump_flag(tracks, limits))


def _with_jump_flag(tracks: Tracks, limits: Thresholds) -> DataFrame:
    """Add `is_jump`: true if the move to the next ping is impossible, null for a vessel's last ping."""
    return tracks.steps().withColumn(
        "is_jump",
        F.when(F.col("end_ts").isNotNull(), is_impossible_move(limits=limits)),
    )


def _find_frequent_jump_mmsis(pings: DataFrame) -> DataFrame:
    counts = pings.groupBy("mmsi").agg(
        F.count_if("is_jump").alias("jumps"), F.count("is_jump").alias("moves")
    )
    return counts.filter(
        f"jumps >= {_MIN_JUMPS} AND jumps >= {_MIN_JUMP_SHARE}D * moves"
    ).drop("moves")


def _build_shared_mmsi_fragments(
    pings: DataFrame,
    shared_mmsis: DataFrame,
    columns: Sequence[str],
    limits: Thresholds,
) -> DataFrame:
    """Return the key columns, `columns` and `fragment` for the clean pings of shared MMSIs."""
    shared_pings = stage(
        clean_columns(
            lookup(pings, shared_mmsis, ["mmsi"], "semi"),
            *dict.fromkeys((*columns, *VESSEL_ATTRIBUTE_COLUMNS)),
        )
    )
    return stage(_with_fragment(stage(_with_sender(shared_pings, columns)), limits))


def _assign_tracks(fragment_pings: DataFrame, limits: Thresholds) -> DataFrame:
    """Replace each ping's `fragment` with its `track_no` and `track_pings`."""
    position = F.struct(*TRACK_ORDER)
    fragments = stage(
        fragment_pings.groupBy("mmsi", "fragment").agg(
            F.min(position).alias("first"),
            F.max(position).alias("last"),
            F.count("*").alias("pings"),
        )
    )
    track_lookup = materialize_and_broadcast_if_small(
        _map_fragments_to_tracks(fragments, _link_fragments(fragments, limits)).drop(
            "head"
        )
    )
    return lookup(fragment_pings, track_lookup, ["fragment"]).drop("fragment")


def _with_sender(pings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the key columns, `columns` and `sender`, which combines the MMSI with a hash of the vessel attributes.

    A ping missing one attribute takes the hash of a more frequent nearby sender that matches on all the others.
    """
    area_key = ["mmsi", "area"]
    attribute_columns = [
        "normal_name" if name == "vessel_name" else name
        for name in VESSEL_ATTRIBUTE_COLUMNS
    ]
    normalised = pings.withColumns(
        {
            "normal_name": normalise_identifier("vessel_name"),
            "area": cell_id("lat", "lon", _NEIGHBOURHOOD_DEG),
        }
    )

    def build_signature_sql(masked_column: str | None = None) -> str:
        values = (
            "NULL" if name == masked_column else name for name in attribute_columns
        )
        return f"xxhash64({', '.join(f'{value} IS NULL, {value}' for value in values)})"

    signature_variants = f"explode(array({', '.join(map(build_signature_sql, (None, *attribute_columns)))})) AS signature"
    canonical_signatures = (
        normalised.groupBy(*area_key, *attribute_columns)
        .count()
        .selectExpr(
            *area_key,
            f"struct(count, {build_signature_sql()} AS signature) AS candidate",
            signature_variants,
        )
        .groupBy(*area_key, "signature")
        .agg(F.expr("max(candidate).signature AS adopted"))
    )
    resolved = lookup(
        normalised.selectExpr("*", f"{build_signature_sql()} AS signature"),
        canonical_signatures,
        [*area_key, "signature"],
    )
    return resolved.selectExpr(*PING_KEY, *columns, "mmsi || '/' || adopted AS sender")


def _with_fragment(sender_pings: DataFrame, limits: Thresholds) -> DataFrame:
    """Replace `sender` with `fragment`, which identifies a run of one sender's pings with no impossible move."""
    sequences = Sequences.plan(sender_pings, "sender", TRACK_ORDER)
    start_flag = F.when(~is_impossible_between("prev_", "", limits), 0).otherwise(1)
    numbered = sequences.with_running_total(
        sequences.with_neighbours(sender_pings, TRACK_ORDER), "fragment_no", start_flag
    )
    return numbered.select(
        *sender_pings.drop("sender").columns,
        F.struct("sender", "fragment_no").alias("fragment"),
    )


def _map_fragments_to_tracks(fragments: DataFrame, links: DataFrame) -> DataFrame:
    """Map each fragment to the `track_no` and `track_pings` of its chain."""
    heads = find_chain_heads(links).withColumnRenamed("node", "fragment")
    chained = fragments.join(heads, "fragment", "left").withColumn(
        "head", F.coalesce("head", "fragment")
    )
    chains = chained.groupBy("mmsi", "head").agg(
        F.min("first").alias("first"), F.sum("pings").alias("track_pings")
    )
    tracks = stage(chains.select("*", "first.*"))
    numbered = Sequences.plan(tracks, "mmsi", TRACK_ORDER).with_row_number(
        tracks, "track_no"
    )
    return lookup(
        chained.select("fragment", "head"),
        numbered.select("head", "track_no", "track_pings"),
        ["head"],
    )


def _link_fragments(fragments: DataFrame, limits: Thresholds) -> DataFrame:
    """Link fragments (`node`) to predecessors (`previous`). No endpoint is matched twice, so links form chains."""
    unmatched = fragments.selectExpr(
        "mmsi", "fragment", "stack(2, false, first, true, last) AS (is_end, at)"
    ).selectExpr("mmsi", "fragment", "is_end", "at.*")
    sort_columns = (*TRACK_ORDER, "is_end")
    links = []
    for search in _LINK_SEARCH_PASSES:
        cell = cell_id(
            f"(lat + {search.shift_deg}D)",
            f"(lon + {search.shift_deg}D)",
            search.cell_deg,
        )
        with_area = unmatched.withColumn(
            "area",
            F.concat_ws("@", "fragment.sender" if search.same_sender else "mmsi", cell),
        )
        endpoints = Sequences.plan(with_area, "area", sort_columns).with_neighbours(
            with_area, (*sort_columns, "fragment")
        )
        match_results = stage(
            endpoints.select(
                *unmatched.columns,
                F.when(
                    _is_continuation("prev_", "", search, limits),
                    F.col("prev_fragment"),
                ).alias("previous"),
                _is_continuation("", "next_", search, limits)
                .eqNullSafe(True)
                .alias("continued"),
            )
        )
        links.append(
            match_results.filter("previous IS NOT NULL").selectExpr(
                "fragment AS node", "previous"
            )
        )
        unmatched = match_results.filter("previous IS NULL AND NOT continued").select(
            *unmatched.columns
        )
    return reduce(DataFrame.union, links)


def _is_continuation(
    from_prefix: str, to_prefix: str, search: _Search, limits: Thresholds
) -> Column:
    """Check whether the `to_prefix` endpoint is a fragment start that can follow the `from_prefix` fragment end."""
    too_far = is_impossible_between(
        from_prefix,
        to_prefix,
        replace(limits, max_speed_kn=search.speed_share * limits.max_speed_kn),
    )
    can_link = F.col(f"{from_prefix}is_end") & ~F.col(f"{to_prefix}is_end") & ~too_far
    if search.max_pause_s is None:
        return can_link
    return can_link & (
        seconds_between(f"{from_prefix}ts", f"{to_prefix}ts") <= search.max_pause_s
    )
