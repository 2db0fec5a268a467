"""Test that sketches and samples stay within their stated error bounds."""

import numpy as np
import pytest

from tests.support import collect_rows, run_sql
from wakeline.operators import reports, sketches
from wakeline.queries import reports as report_queries
from wakeline.queries import tracks, traffic
from wakeline.queries.definitions import get_definition_sql


def test_approx_vessel_counts_cover_all_cells_and_match_stored_sketches(
    spark, data_dir, tmp_path
):
    exact_rows = run_sql(
        get_definition_sql("exact_vessel_counts"), data_dir
    ).to_pylist()
    exact_counts = {tuple(row.values())[:3]: row["vessels"] for row in exact_rows}
    estimated_rows = collect_rows(
        traffic.approx_vessel_counts(spark, data_dir, str(tmp_path))
    )
    assert {row[:3]: row[3] for row in estimated_rows} == pytest.approx(
        exact_counts, rel=0.03, abs=1
    )
    assert (
        collect_rows(sketches.estimate_vessel_counts(spark.read.parquet(str(tmp_path))))
        == estimated_rows
    )


def test_merged_daily_sketches_count_distinct_vessels_in_dense_cell(spark):
    pings_df = spark.range(300_000).selectExpr(
        "id % 200000 AS mmsi",
        "timestamp_seconds(id DIV 150000 * 86400) AS ts",
        "0D AS lat",
        "0D AS lon",
    )
    counts = dict(
        collect_rows(
            sketches.estimate_vessel_counts(
                sketches.build_daily_vessel_sketches(pings_df)
            ),
            "period",
            "vessels",
        )
    )
    assert counts == pytest.approx(
        {"1970-01-01": 150_000, "1970-01-02": 150_000, "all": 200_000}, rel=0.03
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, large_dir):
    steps_pdf = (
        run_sql(get_definition_sql("ping_steps"), large_dir)
        .to_pandas()
        .fillna({"vessel_type": -1})
    )
    values_by_group = {
        (vessel_type, measure): group[measure].dropna().to_numpy()
        for vessel_type, group in steps_pdf.groupby("vessel_type")
        for measure in ("sog", "elapsed_s", "implied_kn")
    }
    quantiles = collect_rows(tracks.approx_track_quantiles(spark, large_dir).fillna(-1))
    assert len(quantiles) == 3 * sum(
        len(group) > 0 for group in values_by_group.values()
    )
    for vessel_type, measure, pct, n, estimate in quantiles:
        group = values_by_group[vessel_type, measure]
        assert n == len(group)
        assert np.isclose(group, estimate, rtol=1e-9).any()
        assert (group < estimate - 1e-9).mean() <= (pct + 0.2) / 100
        assert (group <= estimate + 1e-9).mean() >= (pct - 0.2) / 100


def test_finds_heavy_hitters_in_high_cardinality_column(spark):
    df = spark.range(0, 200_000, 1, 7).selectExpr(
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id >= 199400 THEN -1 WHEN id < 570 THEN -2 ELSE id END AS value"
    )
    assert collect_rows(sketches.find_heavy_hitters(df, ["value"])) == [
        ("value", "-1", 400)
    ]


def test_stratified_sample_is_balanced_and_weights_sum_to_stratum_sizes(
    spark, data_dir
):
    key_columns = ["anomaly_type", "mmsi", "lat", "lon", "near_port"]
    events_pdf = run_sql(get_definition_sql("rule_events"), data_dir).to_pandas()
    sample_pdf = (
        report_queries.flag_review_sample(spark, data_dir).toArrow().to_pandas()
    )
    stratum_sizes = events_pdf.groupby(["anomaly_type", "near_port"]).size()
    strata = sample_pdf.groupby(["anomaly_type", "near_port"])
    assert strata.size().to_dict() == stratum_sizes.clip(upper=20).to_dict()
    assert strata["stratum_flags"].max().to_dict() == stratum_sizes.to_dict()
    assert strata["weight"].sum().to_dict() == pytest.approx(stratum_sizes.to_dict())
    assert not sample_pdf.duplicated([*key_columns, "ts"]).any()
    assert set(sample_pdf[key_columns].itertuples(index=False)) <= set(
        events_pdf[key_columns].itertuples(index=False)
    )


def test_sample_is_independent_of_row_order_and_has_no_time_bias(spark):
    events_df = spark.range(20_000).selectExpr(
        "string(id % 40) AS anomaly_type",
        "1L AS mmsi",
        "timestamp_seconds(id) AS ts",
        "0D AS lat",
        "0D AS lon",
        "true AS near_port",
    )
    sample_df = reports.sample_events_for_review(events_df)
    assert collect_rows(sample_df) == collect_rows(
        reports.sample_events_for_review(events_df.repartition(7))
    )
    assert sample_df.selectExpr("avg(unix_seconds(ts))").first()[0] == pytest.approx(
        10_000, abs=700
    )
