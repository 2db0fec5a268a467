"""Unsupervised clustering of vessel-days by behaviour."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.models.fitting import fit_in_parallel
from wakeline.operators.joins import broadcast_if_small
from wakeline.sources.scratch import stage

FEATURES = ("mean_sog", "port_share", "idle_share")

_EPSILON = 1e-12


def cluster_vessel_days(
    daily_summary: DataFrame, num_clusters: int = 5, num_runs: int = 5
) -> DataFrame:
    """Cluster vessel-days by their standardised `FEATURES`; `outlier_score` is the distance to the cluster centroid.

    K-means can converge to a poor local optimum, so it is run with `num_runs` seeds and the lowest-cost model is used.
    """
    days = stage(
        daily_summary.filter("mean_sog IS NOT NULL").select(
            "mmsi", "activity_date", *FEATURES
        )
    )
    stats = days.selectExpr(
        *(f"struct(avg({name}), coalesce(stddev_pop({name}), 0))" for name in FEATURES)
    ).first()
    scaled_cols = {
        name: (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, stats)
        if stddev > _EPSILON
    }
    if not scaled_cols:
        return days.selectExpr(
            "mmsi", "activity_date", "0 AS cluster_no", "0D AS outlier_score"
        )
    vectors = VectorAssembler(
        inputCols=list(scaled_cols), outputCol="features"
    ).transform(days.withColumns(scaled_cols))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster_no"
        ).fit(vectors)

    best_model = min(
        fit_in_parallel(days.sparkSession, fit_kmeans, range(num_runs)),
        key=lambda model: model.summary.trainingCost,
    )
    clustered = best_model.transform(vectors)
    centroids = clustered.groupBy("cluster_no").agg(
        *(F.avg(name).alias(f"usual_{name}") for name in scaled_cols)
    )
    squared_distance = " + ".join(
        f"pow({name} - usual_{name}, 2)" for name in scaled_cols
    )
    return clustered.join(
        broadcast_if_small(centroids, num_clusters), "cluster_no"
    ).selectExpr(
        "mmsi",
        "activity_date",
        "cluster_no",
        f"sqrt({squared_distance}) AS outlier_score",
    )
