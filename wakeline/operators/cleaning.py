"""Validation, deduplication and sentinel value handling."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.clock import utc_date
from wakeline.schemas import (
    IMO_PLACEHOLDER,
    MOTION_SENTINELS,
    PING_COLUMNS,
    PING_KEY,
    QUALITY_FLAGS,
    SPARSE_FIELDS,
)

Rules = Mapping[str, Callable[[], Column]]

TIME_FIRST_PING_KEY = ("ts", "mmsi", "lat", "lon")
"""The ping key with its highest-cardinality column first, which makes Spark sorts much faster."""


def mmsi_present() -> Column:
    """Check that the MMSI is not null. It is the only reliable identifier for assigning a ping to a track."""
    return F.expr("mmsi IS NOT NULL")


def ts_present() -> Column:
    """Check that the timestamp is not null. It is required to order a ping within its track."""
    return F.expr("ts IS NOT NULL")


def lat_in_range() -> Column:
    """Check that latitude is within [-90, 90]. Transponders send 91 when they have no fix."""
    return F.expr("lat >= -90 AND lat <= 90")


def lon_in_range() -> Column:
    """Check that longitude is within [-180, 180]. Transponders send 181 when they have no fix."""
    return F.expr("lon >= -180 AND lon <= 180")


VALIDATION_RULES: Rules = {
    rule.__name__: rule
    for rule in (mmsi_present, ts_present, lat_in_range, lon_in_range)
}


def is_valid(rules: Rules = VALIDATION_RULES) -> Column:
    """Return true where every rule passes. Uses a plain conjunction to allow predicate pushdown."""
    return reduce(and_, (rule() for rule in rules.values()))


def violates_rule(condition: Column) -> Column:
    """Return true where the rule's condition is false or null."""
    return ~condition.eqNullSafe(True)


def failed_rules(rules: Rules = VALIDATION_RULES) -> Column:
    """Return the comma-separated names of the rules that a row fails."""
    return F.concat_ws(
        ",", *(F.when(violates_rule(rule()), name) for name, rule in rules.items())
    )


def validate_pings(pings: DataFrame, rules: Rules = VALIDATION_RULES) -> DataFrame:
    """Add a `failed_rules` column listing each row's validation failures."""
    return pings.withColumn("failed_rules", failed_rules(rules))


def valid_pings(pings: DataFrame, rules: Rules = VALIDATION_RULES) -> DataFrame:
    """Return the rows that pass every rule."""
    return pings.filter(is_valid(rules))


def invalid_pings(pings: DataFrame, rules: Rules = VALIDATION_RULES) -> DataFrame:
    """Return the rows that fail at least one rule, with a `failed_rules` column."""
    return validate_pings(pings.filter(violates_rule(is_valid(rules))), rules)


def with_ping_date(pings: DataFrame) -> DataFrame:
    """Add `ping_date`, the UTC date of `ts`. Duplicates of a ping share it regardless of their source file."""
    return pings.withColumn("ping_date", utc_date("ts"))


def is_on_time(since: date = date.min) -> Column:
    """Return true where `file_date` matches the ping's UTC date and is on or after `since`. Never null."""
    return (
        (F.col("file_date") == utc_date("ts")) & F.expr(f"file_date >= DATE '{since}'")
    ).eqNullSafe(True)


def dedup_exact(pings: DataFrame) -> DataFrame:
    """Collapse and count exact duplicates, which occur when several receivers log the same broadcast."""
    return pings.groupBy(*PING_COLUMNS).agg(
        F.count("*").alias("copies"), F.min("file_date").alias("first_file_date")
    )


def tie_breaker_columns(pings: DataFrame) -> list[str]:
    """Return the columns that break ties between rows with the same key, in priority order."""
    return [
        name
        for name in (*PING_COLUMNS, "file_date")
        if name in pings.columns and name not in PING_KEY
    ]


def dedup_sort_order(pings: DataFrame) -> list[Column]:
    """Return the sort order for deduplication: tie-breaker columns ascending, nulls last."""
    return [F.asc_nulls_last(name) for name in tie_breaker_columns(pings)]


def rank_within_key(
    pings: DataFrame, within: Sequence[str] = (), then_by: Sequence[str] = ()
) -> Column:
    """Return the 1-based row number per ping key and `within`, ordered by `dedup_sort_order` and `then_by`."""
    return F.row_number().over(
        Window.partitionBy(*TIME_FIRST_PING_KEY, *within).orderBy(
            *dedup_sort_order(pings), *then_by
        )
    )


def prune_columns_for_dedup(pings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the ping key, `columns`, and the tie-breakers that precede them in `dedup_sort_order`.

    Later columns cannot change which values of `columns` survive deduplication, so they need not be read.
    """
    tie_breakers = tie_breaker_columns(pings)
    prefix_length = max(
        (tie_breakers.index(name) + 1 for name in columns if name in tie_breakers),
        default=0,
    )
    return pings.select(
        *PING_KEY,
        *tie_breakers[:prefix_length],
        *(name for name in columns if name not in tie_breakers),
    )


def dedup_pings(pings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by vessel, time, position and `within`, keeping the first row in `dedup_sort_order`.

    Spark also applies the rank limit before the shuffle, so heavily duplicated keys are reduced map-side.
    """
    if not tie_breaker_columns(pings):
        return pings.dropDuplicates([*within, *PING_KEY])
    return (
        pings.withColumn("_place", rank_within_key(pings, within))
        .filter("_place = 1")
        .drop("_place")
    )


def flag_sentinels(pings: DataFrame) -> DataFrame:
    """Add `sog_sentinel`, `cog_sentinel` and `heading_sentinel`, which flag values that mean "unavailable"."""
    return pings.withColumns(
        {
            f"{name}_sentinel": F.expr(f"{name} <=> {value}D")
            for name, value in _applicable_sentinels(pings)
        }
    )


def exclude_sentinels(
    pings: DataFrame, mode: Literal["mask", "drop"] = "mask"
) -> DataFrame:
    """Remove speed, course and heading sentinels so that they do not affect the rules.

    `mask` replaces them with null. `drop` removes their rows, which loses about half of a feed and creates false gaps.
    """
    if mode == "mask":
        return pings.withColumns(
            {
                name: F.expr(f"nullif({name}, {value}D)")
                for name, value in _applicable_sentinels(pings)
            }
        )
    if mode == "drop":
        return reduce(
            DataFrame.where,
            (
                f"NOT {name} <=> {value}D"
                for name, value in _applicable_sentinels(pings)
            ),
            pings,
        )
    raise ValueError(f"mode must be 'mask' or 'drop', not {mode!r}")


def flag_unreliable_imo(pings: DataFrame) -> DataFrame:
    """Add `imo_unreliable`, which flags null or placeholder IMO numbers."""
    return pings.withColumn(
        "imo_unreliable", F.expr(f"imo IS NULL OR imo = '{IMO_PLACEHOLDER}'")
    )


def flag_sparse_fields(pings: DataFrame) -> DataFrame:
    """Add `status_missing`, `draft_missing` and `cargo_missing`. These fields are too sparse to impute."""
    return pings.withColumns(
        {f"{name}_missing": F.expr(f"{name} IS NULL") for name in SPARSE_FIELDS}
    )


def mask_and_flag(pings: DataFrame) -> DataFrame:
    """Apply the row-level cleaning steps: mask sentinels and add all quality flags."""
    return flag_sparse_fields(
        flag_unreliable_imo(exclude_sentinels(flag_sentinels(pings)))
    )


def restore_raw_pings(cleaned_pings: DataFrame) -> DataFrame:
    """Undo `mask_and_flag` so that stored rows can be compared with incoming rows."""
    restored_columns = {
        name: F.expr(f"if({name}_sentinel, {value}D, {name})")
        for name, value in _applicable_sentinels(cleaned_pings)
    }
    return cleaned_pings.withColumns(restored_columns).drop(*QUALITY_FLAGS)


def clean_pings(pings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return valid, deduplicated pings with sentinels masked and quality flags added."""
    return mask_and_flag(dedup_pings(valid_pings(pings), within))


def clean_columns(pings: DataFrame, *columns: str) -> DataFrame:
    """Return the key and `columns` of `clean_pings`, reading and shuffling only the required columns."""
    return exclude_sentinels(
        dedup_pings(valid_pings(prune_columns_for_dedup(pings, columns))).select(
            *PING_KEY, *columns
        )
    )


def strictly_clean_pings(pings: DataFrame) -> DataFrame:
    """Return valid, deduplicated pings with no speed, course or heading sentinel, flagging unreliable IMO numbers."""
    return flag_unreliable_imo(
        exclude_sentinels(dedup_pings(valid_pings(pings)), "drop")
    )


def _applicable_sentinels(pings: DataFrame) -> list[tuple[str, float]]:
    return [
        (name, value)
        for name, value in MOTION_SENTINELS.items()
        if name in pings.columns
    ]
