"""Tests that many rows with the same ID and text get distinct, deterministic salts and are spread across tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import count_rows, documents, replace_random_words, random_text
from tests.support import make_df, settings
from wakeline.config import MAX_BROADCAST_ROWS, MIN_SLICE_ROWS
from wakeline.llm.jaccard_join import near_duplicate_classes
from wakeline.llm.mixing import cycling_weights, mix_sources
from wakeline.llm.repeats import distinct_texts, with_duplicate_salt
from wakeline.llm.rows import join_row_results, select_keyed_texts

NUM_DUPLICATES = 600
TEXT = random_text(100, "flood")
SMALL_TASKS_CONF = {
    MIN_SLICE_ROWS.name: 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1,
}


@pytest.fixture
def flood(spark):
    with settings(spark, SMALL_TASKS_CONF):
        yield spark.range(NUM_DUPLICATES, numPartitions=6).select(
            F.expr("7L AS doc_id"), F.lit(TEXT).alias("text")
        )


def max_partition_rows(df) -> int:
    return max(
        Counter(
            row["task"]
            for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    )


def test_salts_are_distinct_and_independent_of_partitioning(spark):
    records = (
        [(1, "a", "y")] * 9
        + [(1, "a", "x")] * 4
        + [(1, "b", "z"), (2, "a", "z")]
        + [(None, None, None)] * 3
    )
    docs = make_df(spark, records, "doc_id bigint, text string, row string").withColumn(
        "_metadata", F.expr("map(1, 2)")
    )
    columns = ("doc_id", "text", "row", "salt")
    salted = count_rows(with_duplicate_salt(docs, "salt"), *columns)
    assert len(salted) == len(records) and Counter(
        row[:3] for row in salted
    ) == Counter(records)
    assert {row[:3] for row in salted if row[3] is None} == set(records) - {
        (1, "a", "y")
    }
    with settings(spark, {MIN_SLICE_ROWS.name: 2, MAX_BROADCAST_ROWS.name: 0}):
        assert (
            count_rows(with_duplicate_salt(docs.repartition(3), "salt"), *columns)
            == salted
        )


def test_distinct_texts_removes_duplicates(flood):
    assert count_rows(distinct_texts(flood), "doc_id", "text") == {(7, TEXT): 1}


def test_join_row_results_spreads_skewed_key_across_partitions(spark, flood):
    docs = flood.union(documents(spark, [(8, "another")]))
    joined = join_row_results(
        docs, select_keyed_texts(docs).groupBy("key").count(), lambda results: results
    )
    assert count_rows(joined, "doc_id", "count") == {
        (7, NUM_DUPLICATES): NUM_DUPLICATES,
        (8, 1): 1,
    }
    assert max_partition_rows(joined) <= NUM_DUPLICATES / 2


def test_near_duplicate_classes_keeps_one_row_of_skewed_key(spark, flood):
    classes = near_duplicate_classes(
        flood.union(documents(spark, [(8, replace_random_words(TEXT, 1, "near"))]))
    )
    expected = {
        (7, 7, NUM_DUPLICATES, True): 1,
        (7, 7, NUM_DUPLICATES, False): NUM_DUPLICATES - 1,
        (8, 7, NUM_DUPLICATES, False): 1,
    }
    assert count_rows(classes, "doc_id", "class_id", "n_links", "kept") == expected
    assert max_partition_rows(classes) <= NUM_DUPLICATES / 2


def test_mix_sources_meets_target_and_spreads_skewed_key_across_partitions(flood):
    docs = flood.withColumn("source", F.lit("web"))
    mixed = mix_sources(docs, cycling_weights(docs), share=1.5).documents
    assert count_rows(mixed, "taken") == {
        (100,): NUM_DUPLICATES / 2,
        (200,): NUM_DUPLICATES / 2,
    }
    assert max_partition_rows(mixed) <= NUM_DUPLICATES / 2
