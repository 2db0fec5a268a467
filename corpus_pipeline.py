"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the directory
containing the `documents`, `labels` and `benchmark` tables. Every stage except the last returns its input columns,
regardless of their names. See `wakeline.llm` for how nulls, duplicate rows and empty tables are handled.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.decontamination import find_benchmark_leaks
from wakeline.llm.jaccard_join import drop_near_copies
from wakeline.llm.line_dedup import drop_repeated_lines
from wakeline.llm.mixing import cycling_weights, mix_sources
from wakeline.llm.quality import score_quality, train_quality_model
from wakeline.llm.queries import MIN_QUALITY, read_table, training_labels
from wakeline.llm.rows import column_named
from wakeline.sources.scratch import stage

log = logging.getLogger(__name__)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no text or score below `MIN_QUALITY`.

    The quality model is trained on the labelled documents in `sf_dir`. If there are none, `docs` is returned unchanged.
    """
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    if not model.is_trained:
        log.warning(
            "No document has a quality label, so none is dropped for its quality"
        )
        return docs
    return _apply_filter(
        docs, lambda df: score_quality(df, model).filter(F.col("score") >= MIN_QUALITY)
    )


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines seen in an earlier document, drop documents that become blank, and update `n_chars` if present."""
    keep_condition = (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    deduped = _apply_filter(
        docs, lambda df: drop_repeated_lines(df).filter(keep_condition)
    )
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Documents without words are always kept.

    Compares both the current texts and the originals (before line deduplication) from `documents` in `sf_dir`.
    """
    return drop_near_copies(docs, read_table(spark, sf_dir, "documents"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _apply_filter(
        docs, lambda df: find_benchmark_leaks(df, benchmark).filter("NOT contaminated")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents with source weights cycling through 1, 2, 3 in source order, returning one row per copy.

    Adds `size`, `taken_for` and `copy_no`, replacing any existing columns with those names.
    """
    added_cols = ("size", "taken_for", "copy_no")
    docs = docs.drop(*added_cols)
    mixed = mix_sources(
        _pack_passthrough_columns(docs, "source"), cycling_weights(docs)
    ).corpus()
    return mixed.select("others.*", "text", *added_cols).select(
        *map(column_named, docs.columns), *added_cols
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output to the shared scratch directory and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def _apply_filter(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return (
        filter_fn(_pack_passthrough_columns(docs))
        .select("others.*", "text")
        .select(*map(column_named, docs.columns))
    )


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's inputs and pack all columns except `text` into a struct so it cannot overwrite them."""
    passthrough = F.struct(*map(column_named, docs.drop("text").columns))
    return docs.select("doc_id", "text", *required_cols, passthrough.alias("others"))
