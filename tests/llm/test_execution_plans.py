"""Tests that physical plans avoid extra text shuffles, Cartesian and nested loop joins, and row-wise Python UDFs."""

import re

import pytest

import corpus_pipeline
from tests.support import settings
from wakeline.llm import queries

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


def count_text_shuffles(df, capsys) -> int:
    """Count the shuffles in the physical plan whose input includes a `text` or `html` column."""
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    return len(re.findall(r"\) Exchange\nInput .*\b(?:text|html)#", plan))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (queries.substring_dedup, 1),
        (queries.token_counts, 0),
        (queries.personal_data, 0),
        (queries.source_mix, 0),
        (queries.page_texts, 0),
    ],
)
def test_queries_shuffle_text_only_to_modify_it(
    spark, tiny_dir, capsys, query, shuffles
):
    with settings(spark, NO_BROADCAST_CONF):
        assert count_text_shuffles(query(spark, tiny_dir), capsys) == shuffles


@pytest.mark.parametrize(("number", "shuffles"), list(enumerate([0, 0, 0, 1, 1])))
def test_each_stage_shuffles_text_at_most_once(
    spark, tiny_dir, capsys, number, shuffles
):
    _, stage_fn = corpus_pipeline.STAGES[number]
    with settings(spark, NO_BROADCAST_CONF):
        result = stage_fn(
            spark, queries.read_table(spark, tiny_dir, "documents"), tiny_dir
        )
        assert count_text_shuffles(result, capsys) == shuffles
