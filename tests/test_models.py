"""Test model accuracy on held-out data and check for label leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import DAY, assert_tables_equal, make_df, collect_rows, run_sql
from wakeline.models import behaviour, suspicion, vessel_kind
from wakeline.queries import vessels
from wakeline.queries.definitions import get_definition_sql
from wakeline.queries.shared import load_labelled_tracks
from wakeline.sources import inputs
from wakeline.sources.scratch import stage

TEST_START_DATE = date(2024, 1, 17)
VESSEL_DAY = suspicion.VESSEL_DAY_KEY
SUMMARY_SCHEMA = "mmsi bigint, activity_date date, mean_sog double, port_share double, idle_share double"


def test_behaviour_clusters_are_compact_and_converged(spark, data_dir):
    summary_pdf = (
        run_sql(get_definition_sql("vessel_daily_summary"), data_dir)
        .to_pandas()
        .dropna(subset="mean_sog")
    )
    clustered_pdf = summary_pdf.merge(
        vessels.behaviour_clusters(spark, data_dir).toPandas(),
        on=VESSEL_DAY,
        how="outer",
        validate="1:1",
    )
    points = clustered_pdf[list(behaviour.FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert sorted(set(clustered_pdf["cluster_no"])) == [0, 1, 2, 3, 4]
    centroids = np.array(
        [
            points[clustered_pdf["cluster_no"] == cluster_no].mean(axis=0)
            for cluster_no in range(5)
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        clustered_pdf["outlier_score"],
        distances[np.arange(len(clustered_pdf)), clustered_pdf["cluster_no"]],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == clustered_pdf["cluster_no"]).mean() >= 0.98
    assert (clustered_pdf["outlier_score"] ** 2).sum() <= 0.3 * (points**2).sum()


@pytest.mark.parametrize(
    "speeds, groups",
    [
        ([], 0),
        ([0.1] * 7, 1),
        ([1.0, 1.0, 2.0, 9.0, None], 3),
        ([0.0] * 500 + [1.0, 2.0, 3.0, 4.0], 5),
    ],
)
def test_cluster_count_does_not_exceed_distinct_points(spark, speeds, groups):
    summary_df = make_df(
        spark,
        [(mmsi, DAY, speed, 0.1, 0.0) for mmsi, speed in enumerate(speeds)],
        SUMMARY_SCHEMA,
    )
    assignments = collect_rows(
        behaviour.cluster_vessel_days(summary_df), "cluster_no", "outlier_score"
    )
    assert {cluster for cluster, _ in assignments} == set(range(groups))
    assert all(score == pytest.approx(0, abs=1e-9) for _, score in assignments)


def test_suspicion_classifier_meets_auc_threshold_on_train_and_test_splits(
    spark, large_dir, tmp_path
):
    scored_df = vessels.suspicion_classifier(spark, large_dir, output=str(tmp_path))
    scored_pdf = scored_df.toPandas()
    assert scored_pdf["score"].between(0, 1).all()
    for split in ("train", "test"):
        suspicious_scores, benign_scores = (
            scored_pdf.loc[
                (scored_pdf["data_split"] == split) & (scored_pdf["label"] == label),
                "score",
            ].to_numpy()
            for label in ("suspicious", "benign")
        )
        assert (
            np.sign(suspicious_scores[:, None] - benign_scores).mean() + 1
        ) / 2 > 0.75

    features_df = suspicion.vessel_day_features(
        load_labelled_tracks(spark, large_dir, "sog", "vessel_name")
    )
    rescored_df = suspicion.with_score(features_df, spark.read.parquet(str(tmp_path)))
    assert_tables_equal(
        rescored_df.select(*VESSEL_DAY, "score"), scored_df.select(*VESSEL_DAY, "score")
    )


def test_only_training_labels_affect_scores(spark, data_dir):
    features_df = stage(
        suspicion.vessel_day_features(
            load_labelled_tracks(spark, data_dir, "sog", "vessel_name")
        )
    )
    reviews_df = inputs.read_reviews(spark, data_dir)

    def relabel_and_score(condition):
        relabelled_df = reviews_df.withColumn(
            "verdict", F.when(condition, "suspicious").otherwise(F.col("verdict"))
        )
        vessel_days_df = suspicion.with_labels(
            features_df, relabelled_df, TEST_START_DATE
        )
        return suspicion.with_score(
            vessel_days_df, suspicion.train(vessel_days_df)
        ).select(*VESSEL_DAY, "score")

    assert_tables_equal(
        relabel_and_score(F.col("activity_date") >= TEST_START_DATE),
        relabel_and_score(F.lit(False)),
    )
    assert collect_rows(
        relabel_and_score(F.col("activity_date") < TEST_START_DATE)
        .select("score")
        .distinct()
    ) == [(0.5,)]


def test_vessel_classifier_outperforms_majority_class_baseline(spark, data_dir):
    predictions_pdf = vessels.vessel_type_classifier(spark, data_dir).toPandas()
    labelled_pdf = predictions_pdf.dropna(subset="declared_kind")
    assert sorted(predictions_pdf["mmsi"]) == sorted(
        set(run_sql(get_definition_sql("clean_pings"), data_dir)["mmsi"].to_pylist())
    )
    assert predictions_pdf["predicted_kind"].isin(vessel_kind.KINDS).all()
    assert (
        predictions_pdf["mismatch"]
        .isna()
        .equals(predictions_pdf["declared_kind"].isna())
    )
    assert (
        1 - labelled_pdf["mismatch"].mean()
        > labelled_pdf["declared_kind"].value_counts(normalize=True).max() + 0.25
    )


def test_vessel_label_does_not_leak_into_its_own_prediction(spark, tiny_dir):
    features_df = stage(
        vessel_kind.vessel_features(
            load_labelled_tracks(spark, tiny_dir, "sog", "cog", "vessel_type")
        )
    )
    mislabelled_mmsi = features_df.agg(F.max("mmsi")).first()[0]
    relabelled_df = features_df.withColumn(
        "declared_kind",
        F.when(F.col("mmsi") == mislabelled_mmsi, "passenger").otherwise("fishing"),
    )
    assert collect_rows(
        vessel_kind.classify_vessels(relabelled_df).where(f"mmsi = {mislabelled_mmsi}")
    ) == [(mislabelled_mmsi, "passenger", "fishing", True)]
    single_vessel_df = vessel_kind.classify_vessels(
        relabelled_df.where(f"mmsi = {mislabelled_mmsi}")
    )
    assert collect_rows(single_vessel_df, "predicted_kind") == [("other",)]


def test_vessel_classifier_runs_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    feature_exprs = (f"double(id) AS {name}" for name in vessel_kind.FEATURES)
    features_df = spark.range(12).selectExpr(
        "id AS mmsi", "'fishing' AS declared_kind", *feature_exprs
    )
    assert (
        collect_rows(vessel_kind.classify_vessels(features_df), "predicted_kind")
        == [("fishing",)] * 12
    )
