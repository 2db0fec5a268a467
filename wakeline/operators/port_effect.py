"""Measure how much port context reduces false-positive loitering flags."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.operators.ports import FLAT_RADIUS_KM, label_port_context
from wakeline.operators.rules import is_loitering
from wakeline.operators.runs import Runs, idle_run_spec
from wakeline.operators.tracks import Tracks
from wakeline.schemas import HARBOR_RADIUS_KM

PORT_CONTEXT_SETTINGS = ("none", "flat", "tiered")


def port_context_effect(
    tracks: Tracks,
    ports: DataFrame,
    flat_radius_km: float = FLAT_RADIUS_KM,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compare loitering totals with ports ignored (`none`), a single `flat` radius and `tiered` radii. Requires `sog`.

    Runs are detected separately for each setting because a port zone can split a run as well as remove it. All
    settings are evaluated in a single pass.
    """
    pings = tracks.overlapping.withColumn("near_none", F.lit(False))
    for setting, radius in (("flat", flat_radius_km), ("tiered", HARBOR_RADIUS_KM)):
        pings = label_port_context(pings, ports, radius).selectExpr(
            *pings.columns, f"near_port AS near_{setting}"
        )
    run_specs = [
        idle_run_spec(limits, f"near_{setting}") for setting in PORT_CONTEXT_SETTINGS
    ]
    flags = Runs(replace(tracks, overlapping=pings)).find(
        *run_specs, wanted=is_loitering(limits)
    )
    vessel_totals = flags.groupBy("mmsi", "kind_no").agg(
        F.count("*").alias("flags"),
        F.lit(1).alias("vessels"),
        F.sum("duration_s").alias("total_duration_s"),
    )
    return vessel_totals.select(
        F.inline(F.array(*map(_setting_totals, PORT_CONTEXT_SETTINGS)))
    )


def _setting_totals(setting: str) -> Column:
    """Build the result row for `setting` as a global aggregate, so a setting with no flags still produces a row."""
    return F.struct(
        F.lit(setting).alias("setting"),
        *(
            _sum_for_setting(name, setting).alias(name)
            for name in ("flags", "vessels", "total_duration_s")
        ),
        (
            1
            - F.try_divide(
                _sum_for_setting("flags", setting), _sum_for_setting("flags", "none")
            )
        ).alias("reduction"),
    )


def _sum_for_setting(column_name: str, setting: str) -> Column:
    return F.zeroifnull(
        F.sum(
            F.when(
                F.col("kind_no") == PORT_CONTEXT_SETTINGS.index(setting),
                F.col(column_name),
            )
        )
    )
