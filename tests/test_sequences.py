"""Tests that sliced windows match brute-force results per key and split skewed keys across slices."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, make_ping, pings, collect_rows, settings
from wakeline.config import MIN_SLICE_ROWS
from wakeline.operators.sequences import IS_OVERLAP_COL, SLICE_COL, Sequences, with_rank
from wakeline.operators.tracks import Tracks

SCHEMA = "key bigint, place int, value int"


def make_records():
    """Generate records with a skewed key distribution and some null values."""
    rng = random.Random(0)
    sizes = (1, 2, 7, 40, 400)
    return [
        (key, index, rng.choice([None, 1, 2, 3]))
        for key, size in enumerate(sizes)
        for index in range(size)
    ]


def test_neighbours_and_row_numbers_match_brute_force(spark, whole_or_sliced):
    df = make_df(spark, make_records(), SCHEMA)
    sequences = Sequences.plan(df, "key", ["place"])
    result_df = sequences.with_row_number(
        sequences.with_neighbours(df, ["value"]), "row_no"
    )

    expected = []
    for key, group in groupby(make_records(), lambda record: record[0]):
        values = [None, *(value for _, _, value in group), None]
        expected += [
            (key, index, index + 1, values[index], values[index + 2])
            for index in range(len(values) - 2)
        ]
    assert (
        collect_rows(result_df, "key", "place", "row_no", "prev_value", "next_value")
        == expected
    )


def test_running_total_and_preceding_max_match_brute_force(spark, whole_or_sliced):
    records = [
        (key, index, (index * 37) % 101 + index) for key, index, _ in make_records()
    ]
    df = make_df(spark, records, SCHEMA)
    sequences = Sequences.plan(df, "key", ["place"])
    totals_df = sequences.with_running_total(df, "total", F.col("value"))
    result_df = sequences.with_earlier_max(totals_df, "most", F.col("value"))

    expected = []
    for key, index, value in records:
        preceding_values = [
            other[2] for other in records if other[0] == key and other[1] < index
        ]
        expected.append(
            (
                key,
                index,
                sum(preceding_values) + value,
                max(preceding_values, default=None),
            )
        )
    assert collect_rows(result_df, "key", "place", "total", "most") == expected


def test_segments_span_slices_with_duplicates_signed_zeros_and_fractional_seconds(
    spark, whole_or_sliced
):
    seconds = [i * 1.000001 for i in range(12)]
    ping_rows = [
        make_ping(second, lat, 1 / 3)
        for second in seconds
        for lat in (0.0, -0.0, 91.0) * 4
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        segments = collect_rows(
            Tracks.from_raw(pings(spark, ping_rows)).segments(), "ts", "end_ts"
        )
    timestamps = [make_ping(second)["ts"] for second in seconds]
    assert segments == list(zip(timestamps, timestamps[1:]))


def test_rank_orders_text_by_code_point(spark, whole_or_sliced):
    words = [
        None,
        "",
        " ",
        '"',
        "Z",
        "a",
        "é",
        "￮",
        "\U0001f6a2",
        *(f"w{i:03d}" for i in range(200)),
    ]
    ranked_df = with_rank(
        make_df(spark, [(word,) for word in words], "word string"),
        "rank",
        [F.col("word")],
    )
    assert collect_rows(ranked_df, "rank", "word") == list(
        enumerate([None, *sorted(words[1:])], start=1)
    )


@pytest.mark.parametrize(
    "time", ["id", "0"], ids=["spread in time", "all at one instant"]
)
def test_skewed_key_is_split_evenly(spark, time):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", f"{time} AS time", "id"
    )
    with settings(spark, {MIN_SLICE_ROWS.name: 1000}):
        sequences = Sequences.plan(df, "key", ["time", "id"])
    assert sequences.cut_keys == (-1,)
    assert not sequences.has_large_tie
    assert (
        sequences.sliced(df)
        .groupBy("key", SLICE_COL)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 300_000 / 16
    )


def test_detects_large_group_of_duplicates(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "if(id % 3 = 0, 0, id) AS time"
    )
    with settings(spark, {MIN_SLICE_ROWS.name: 1000}):
        assert Sequences.plan(df, "key", ["time"]).has_large_tie


def test_results_are_exact_with_thousands_of_slices(spark):
    df = spark.range(200_000).selectExpr("1 AS key", "id")
    with settings(
        spark, {MIN_SLICE_ROWS.name: 1, "spark.sql.shuffle.partitions": 5000}
    ):
        sequences = Sequences.plan(df, "key", ["id"])
    assert len(sequences.cuts) > 10_000
    numbered_df = sequences.with_row_number(
        sequences.with_neighbours(df, ["id"]), "row_no"
    )
    assert numbered_df.filter("row_no != id + 1 OR NOT next_id <=> id + 1").count() == 1
    overlapping_df = sequences.overlapping(df).withColumn(
        "next_id", F.lead("id").over(sequences.window())
    )
    assert (
        overlapping_df.filter(
            f"NOT {IS_OVERLAP_COL} AND NOT next_id <=> id + 1"
        ).count()
        == 1
    )
