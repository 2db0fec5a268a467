"""Tests that every operator handles empty input, all-null rows, and column name collisions."""

import os

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import random_text
from tests.support import make_df
from wakeline.llm.decontamination import find_benchmark_leaks
from wakeline.llm.embedding_dedup import near_duplicate_vectors
from wakeline.llm.html_text import extract_text
from wakeline.llm.jaccard_join import near_duplicate_classes
from wakeline.llm.line_dedup import drop_repeated_lines
from wakeline.llm.mixing import cycling_weights, mix_sources
from wakeline.llm.personal_data import find_personal_data
from wakeline.llm.quality import score_quality, train_quality_model
from wakeline.llm.queries import TOKENIZER_FILE
from wakeline.llm.substring_dedup import remove_repeated_passages
from wakeline.llm.token_counts import count_tokens

# Operators, keyed by one of the columns they add.
OPERATORS = {
    "n_removed": remove_repeated_passages,
    "n_dropped": drop_repeated_lines,
    "n_tokens": lambda docs: count_tokens(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ),
    "spans": find_personal_data,
    "taken": lambda docs: mix_sources(docs, cycling_weights(docs)).documents,
    "leaks": lambda docs: find_benchmark_leaks(
        docs, docs.withColumn("item_id", F.col("doc_id"))
    ),
    "score": lambda docs: score_quality(
        docs, train_quality_model(docs, docs.withColumn("quality", F.col("label")))
    ),
    "title": extract_text,
    "class_id": near_duplicate_classes,
    "component_id": near_duplicate_vectors,
}
PASSTHROUGH_COLUMNS = [
    "key",
    "id",
    "count",
    "node",
    "bucket",
    "pool",
    "first",
    "draw",
    "part",
    "_work_0",
    "_WORK_1",
    "a.b `c`",
]


def make_wide_table(spark, result_column):
    schema = "doc_id int, vec_id int, text string, html string, source string, embedding array<float>, label int"
    text = random_text(60, "text")
    records = [
        (row_id, row_id, text, text, "web", [1.0, 2.0], 1) for row_id in (1, 2, 2)
    ] + [(None,) * 7] * 2
    return make_df(spark, records, schema).withColumns(
        dict.fromkeys([*PASSTHROUGH_COLUMNS, result_column], F.lit("mine"))
    )


@pytest.mark.parametrize("result_column", OPERATORS)
def test_overwrites_result_column_and_preserves_other_columns(spark, result_column):
    result = OPERATORS[result_column](make_wide_table(spark, result_column).coalesce(2))
    rows = result.collect()
    assert len(rows) == 5 and len(result.columns) == len(set(result.columns))
    assert all(
        row[result_column] != "mine"
        and {row[name] for name in PASSTHROUGH_COLUMNS} == {"mine"}
        for row in rows
    )


@pytest.mark.parametrize("result_column", OPERATORS)
def test_empty_input_returns_empty_result(spark, result_column):
    assert (
        OPERATORS[result_column](
            make_wide_table(spark, result_column).limit(0)
        ).collect()
        == []
    )
