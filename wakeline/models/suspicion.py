"""Score vessel-days for suspicious activity, using analysts' labels, to prioritise the review queue."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.clock import utc_date
from wakeline.functions.text import normalise_identifier
from wakeline.operators.reports import vessel_day_labels
from wakeline.operators.tracks import Tracks, is_gap, is_idle, is_impossible_move

VESSEL_DAY_KEY = ["mmsi", "activity_date"]

# Model features, defined as SQL aggregates over the steps of a vessel-day.
FEATURES = {
    "log_pings": "ln(count(*))",
    "port_share": "avg(int(near_port))",
    "log_sailed_km": "log1p(sum(if(impossible, 0, km)))",
    "dark_at_sea": "max(int(gap AND NOT near_port))",
    "dark_in_port": "max(int(gap AND near_port))",
    "log_dark_hours": "log1p(sum(if(gap, elapsed_s, 0)) / 3600)",
    "log_idle_hours": "log1p(sum(if(idle AND NOT gap, elapsed_s, 0)) / 3600)",
    "idle_share": "count_if(idle) / count(*)",
    "stopped_at_sea": "int(any(idle) AND max(sog) > 3)",
    "any_jump": "max(int(impossible))",
    "unreturned_jump": "int(count_if(impossible) = 1)",
    "log_jumps": "log1p(count_if(impossible))",
    "renamed": "int(min(name_hash) != max(name_hash))",
    "misreported_share": "avg(int(abs(implied_kn - (sog + next_sog) / 2) > 5)) FILTER (WHERE NOT (impossible OR gap))",
}


def vessel_day_features(
    tracks: Tracks, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute `FEATURES` for each vessel-day. Requires `sog`, `vessel_name` and the port context."""
    name = normalise_identifier("vessel_name")
    steps = tracks.steps("sog").withColumns(
        {
            "activity_date": utc_date("ts"),
            "gap": is_gap(limits=thresholds),
            "idle": is_idle(thresholds),
            "impossible": is_impossible_move(limits=thresholds),
            "name_hash": F.when(name.isNotNull(), F.xxhash64(name)),
        }
    )
    return steps.groupBy(*VESSEL_DAY_KEY).agg(
        *(
            F.expr(f"double(coalesce({sql}, 0)) AS {name}")
            for name, sql in FEATURES.items()
        )
    )


def with_labels(
    days: DataFrame, reviews: DataFrame, test_start_date: date
) -> DataFrame:
    """Add `label` and `data_split`. A temporal split mirrors production, where scored days follow the training data."""
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.col("activity_date") < test_start_date, "train")
        .otherwise("test")
    )
    return days.join(vessel_day_labels(reviews), VESSEL_DAY_KEY, "left").withColumn(
        "data_split", split
    )


def train(labelled_days: DataFrame) -> DataFrame:
    """Fit a logistic regression on the `train` split. Return one row with an `intercept` and a weight per feature.

    If the training data does not contain both classes, fitting is skipped and all weights are zero.
    """
    train_df = labelled_days.filter("data_split = 'train'").withColumn(
        "label", F.expr("double(label = 'suspicious')")
    )
    weights = dict.fromkeys(("intercept", *FEATURES), 0.0)
    if train_df.select(F.count_distinct("label")).first()[0] == 2:
        vectors = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(train_df)
        model = LogisticRegression(regParam=0.02, maxIter=30, tol=1e-4).fit(vectors)
        weights = {
            "intercept": model.intercept,
            **dict(zip(FEATURES, model.coefficients.toArray().tolist())),
        }
    # Round the weights for reproducibility, since their last digits depend on task completion order.
    columns = ", ".join(f"{weight:.6f}D AS {name}" for name, weight in weights.items())
    return labelled_days.sparkSession.sql(f"SELECT {columns}")


def with_score(days: DataFrame, model: DataFrame) -> DataFrame:
    """Add `score`, the predicted probability that a vessel-day is suspicious."""
    weights = model.first()
    log_odds = " + ".join(
        [
            f"{weights['intercept']}D",
            *(f"{weights[name]}D * {name}" for name in FEATURES),
        ]
    )
    return days.selectExpr("*", f"1 / (1 + exp(-({log_odds}))) AS score")
