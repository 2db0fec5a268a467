"""Classify vessels by kind from their movement patterns."""

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.models.fitting import fit_in_parallel
from wakeline.operators.tracks import Tracks, is_gap, is_idle, is_impossible_move
from wakeline.sources.scratch import stage

# AIS vessel type codes for each kind. All other codes map to "other", except 0, which means unknown.
KIND_CODES = {
    "fishing": (30,),
    "towing": (31, 32, 52),
    "leisure": (36, 37),
    "passenger": range(60, 70),
    "trade": range(70, 90),
}
KINDS = [*KIND_CODES, "other"]

# Model features, defined as SQL aggregates over the steps of a vessel.
FEATURES = {
    "moving_share": "count_if(moving) / count(*)",
    "port_share": "avg(int(near_port))",
    "idle_share": "count_if(idle) / count(*)",
    "slow_speed": "percentile_approx(sog, 0.2, 100) FILTER (WHERE moving)",
    "cruising_speed": "percentile_approx(sog, 0.8, 100) FILTER (WHERE moving)",
    "mean_speed": "avg(sog) FILTER (WHERE moving)",
    "speed_spread": "stddev_pop(sog) FILTER (WHERE moving AND NOT near_port)",
    "speed_made_good": "avg(implied_kn) FILTER (WHERE moving AND regular)",
    "mean_turn": "avg(abs(pmod(next_cog - cog + 180, 360) - 180)) FILTER (WHERE moving AND regular)",
    "daytime_share": "avg(int(pmod(unix_seconds(ts) / 3600 + lon / 15, 24) BETWEEN 6 AND 18)) FILTER (WHERE moving)",
    "moving_step_s": "avg(elapsed_s) FILTER (WHERE moving AND regular)",
    "still_step_s": "avg(elapsed_s) FILTER (WHERE NOT moving AND regular)",
    "hours_heard": "(unix_seconds(max(ts)) - unix_seconds(min(ts))) / 3600",
    "sailed_km": "sum(km) FILTER (WHERE regular)",
    "departures": "count_if(near_port AND NOT next_near_port)",
    "several_ports": "int(min(port_id) != max(port_id))",
}

_UNKNOWN = -1

_MIN_PARTITIONS = 8
_VESSELS_PER_PARTITION = 100_000


def vessel_features(
    tracks: Tracks, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute `FEATURES` and `declared_kind` per vessel. Requires `sog`, `cog`, `vessel_type` and the port context."""
    steps = tracks.steps("cog", "near_port").withColumns(
        {
            "moving": F.col("sog") > thresholds.still_kn,
            "idle": is_idle(thresholds),
            "regular": ~is_gap(limits=thresholds)
            & ~is_impossible_move(limits=thresholds),
        }
    )
    vessels = steps.groupBy("mmsi").agg(
        F.expr(
            "max_by(vessel_type, struct(ts, lat, lon)) FILTER (WHERE vessel_type != 0) AS vessel_type"
        ),
        *(
            F.expr(f"double(coalesce({sql}, {_UNKNOWN})) AS {name}")
            for name, sql in FEATURES.items()
        ),
    )
    return vessels.withColumn(
        "declared_kind", vessel_kind_from_code(F.col("vessel_type"))
    ).drop("vessel_type")


def vessel_kind_from_code(code: Column) -> Column:
    """Map an AIS vessel type code to its kind."""
    return F.coalesce(
        *(F.when(code.isin(*codes), kind) for kind, codes in KIND_CODES.items()),
        F.when(code != 0, "other"),
    )


def classify_vessels(
    vessels: DataFrame, num_folds: int = 3, seed: int = 0
) -> DataFrame:
    """Predict each vessel's kind from `vessel_features`, and flag a `mismatch` with its declared kind.

    Predictions are out-of-fold: each fold is scored by a random forest trained on the other folds. This prevents a
    falsely declared kind from leaking into that vessel's own prediction.
    """
    folds_df = stage(
        vessels.withColumn("fold", F.pmod(F.xxhash64("mmsi"), F.lit(num_folds)))
    )
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        folds_df
    )
    label = F.array_position(F.lit(KINDS), F.col("declared_kind")) - 1
    labelled_df = vectors.filter("declared_kind IS NOT NULL").withColumn("label", label)
    labelled_folds = {
        fold for (fold,) in labelled_df.select("fold").distinct().collect()
    }
    num_partitions = max(_MIN_PARTITIONS, folds_df.count() // _VESSELS_PER_PARTITION)

    def predict_fold(fold: int) -> DataFrame:
        holdout_df = vectors.filter(f"fold = {fold}")
        kind = F.lit("other")
        if labelled_folds - {fold}:
            # Bootstrap sampling depends on row position, so fix the partitioning and sort order for reproducibility.
            train_df = labelled_df.filter(f"fold != {fold}").repartition(
                num_partitions, "mmsi"
            )
            model = RandomForestClassifier(numTrees=40, maxDepth=7, seed=seed).fit(
                train_df.sortWithinPartitions("mmsi")
            )
            # Copy the model to drop its training summary. The summary references the session, which cannot be
            # serialised for tasks once it has been used to observe metrics.
            holdout_df = model.copy().transform(holdout_df)
            kind = F.get(F.lit(KINDS), F.col("prediction").cast("int"))
        return holdout_df.select("mmsi", "declared_kind", kind.alias("predicted_kind"))

    predictions = reduce(
        DataFrame.union,
        fit_in_parallel(vessels.sparkSession, predict_fold, range(num_folds)),
    )
    return predictions.selectExpr("*", "declared_kind != predicted_kind AS mismatch")
