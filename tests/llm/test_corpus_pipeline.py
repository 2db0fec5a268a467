"""Integration tests for the corpus pipeline, with each stage applied to the previous stage's output."""

import shutil
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import collect_by_id, replace_random_words, random_text, table
from tests.support import make_df
from wakeline.llm import queries
from wakeline.sources.scratch import stage

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def run_stages(spark, docs, data_dir):
    outputs = []
    for _, stage_fn in corpus_pipeline.STAGES:
        outputs.append(docs := stage(stage_fn(spark, docs, data_dir)))
    return outputs


def test_each_stage_drops_expected_documents(spark, data_dir):
    items = [item["text"] for item in table(data_dir, "benchmark")]
    good_ids = {
        label["doc_id"] for label in table(data_dir, "labels") if label["quality"]
    }
    lines = (
        line
        for doc in table(data_dir, "documents")
        if doc["doc_id"] in good_ids
        for line in doc["text"].split("\n")
    )
    clean_lines = [
        line
        for line in lines
        if len(line) > 700 and not any(item in line for item in items)
    ]
    first, second, third, fourth = clean_lines[:80:20]
    texts = {
        1: f"{first}\n{second}",
        2: f"{third}\n{second}",
        3: "Spam " * 200,
        4: None,
        5: f"{first}\n{second}",
        6: replace_random_words(third, 1, "near copy"),
        7: f"{fourth} {items[0]}",
    }
    records = [
        (doc_id, text, None, None, len(text or ""))
        for doc_id, text in [*texts.items(), (1, texts[1])]
    ]
    conflicting_cols = ["score", "kept", "others", "leaks", "taken", "size", "copy_no"]
    docs = make_df(spark, records, SCHEMA).withColumns(
        dict.fromkeys(conflicting_cols, F.lit("mine"))
    )
    *filter_outputs, mixed = run_stages(spark, docs, data_dir)

    ids_by_stage = [
        sorted(row.doc_id for row in output.collect()) for output in filter_outputs
    ]
    assert ids_by_stage == [[1, 1, 2, 5, 6, 7], [1, 1, 2, 6, 7], [1, 2, 7], [1, 2]]
    assert all(output.dtypes == docs.dtypes for output in filter_outputs)
    assert sorted(
        mixed.select("doc_id", "text", "n_chars", "score", "kept").collect()
    ) == [
        (1, texts[1], len(texts[1]), "mine", "mine"),
        (2, third, len(third), "mine", "mine"),
    ]
    assert mixed.filter("doc_id = 2").select("taken", "size", "copy_no").collect() == [
        ("mine", len(third.split()), 0)
    ]


def test_run_without_labels_drops_near_duplicate_and_preserves_long_text(
    spark, tiny_dir, tmp_path, caplog
):
    article = "\n".join(random_text(15, line) for line in range(40))
    book = "\n".join(random_text(20, ("book", line)) for line in range(10_000))
    texts = [
        article,
        replace_random_words(article, 1, "near copy"),
        f"{random_text(15, 0)}\n{random_text(90, 'own')}",
        book,
    ]
    records = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)
    ]
    make_df(spark, records, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, [], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    shutil.copyfile(f"{tiny_dir}/benchmark.parquet", tmp_path / "benchmark.parquet")
    assert collect_by_id(corpus_pipeline.run(spark, str(tmp_path)), "text") == {
        0: article,
        2: random_text(90, "own"),
        3: book,
    }
    assert "No document has a quality label" in caplog.text


def test_stages_handle_empty_corpus(spark, tiny_dir):
    assert all(
        output.isEmpty()
        for output in run_stages(spark, make_df(spark, [], SCHEMA), tiny_dir)
    )


def test_run_removes_duplicates_and_benchmark_leaks(spark, data_dir):
    mixed_rows = corpus_pipeline.run(spark, data_dir).collect()
    texts = [row.text for row in mixed_rows if row.copy_no == 0]
    assert len(texts) == len(set(texts)) > 0.5 * len(table(data_dir, "documents"))
    assert not any(
        item["text"] in text for item in table(data_dir, "benchmark") for text in texts
    )
    assert 1 < max(Counter(row.doc_id for row in mixed_rows).values()) <= 3
    class_ids = collect_by_id(
        queries.near_duplicate_documents(spark, data_dir), "class_id"
    )
    assert len({class_ids[row.doc_id] for row in mixed_rows}) == len(texts)
