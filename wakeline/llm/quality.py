"""Line-level document quality scoring.

A conditional random field labels each line good or bad based on its own features and those of its neighbours. A
document's score is the expected fraction of its text that is in good lines.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import to_list_array, list_lengths, lengths_to_offsets
from wakeline.llm.batches import map_slices, make_sliced_udf
from wakeline.llm.crf import ChainModel, ChainBatch, fit
from wakeline.llm.line_features import FEATURES, LineFeatures, with_neighbours
from wakeline.llm.rows import add_struct_fields
from wakeline.operators.joins import broadcast_if_small
from wakeline.sources.scratch import stage


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_lines: int = 400_000,
    l2: float = 1.0,
    seed: int = 0,
) -> ChainModel:
    """Train a model on document-level `labels` (`doc_id`, `quality` 0 or 1), using text features only.

    To bound memory, training uses a seeded sample of whole labelled documents: at most `max_documents`, with at most
    `max_lines` lines in total. Null labels are ignored, and multiple labels for a document are averaged. With no
    labels, `is_trained` is false and the model gives every line a probability of 0.5.
    """
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sample = matched_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
        max_documents
    )
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(sample, max_documents), "doc_id"
    )
    hashed_texts = texts.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text"))
    schema = "draw bigint, label double, sizes array<double>, features array<float>"
    examples = stage(
        map_slices(hashed_texts, _build_training_examples, schema).dropDuplicates(
            ["draw"]
        )
    )
    counts = examples.selectExpr("draw", "size(sizes) AS lines").filter(
        F.col("lines") <= max_lines
    )
    totals = (
        counts.orderBy("draw")
        .limit(max_documents)
        .selectExpr("draw", "sum(lines) OVER (ORDER BY draw) AS total")
    )
    within_budget = broadcast_if_small(
        totals.filter(F.col("total") <= max_lines), max_documents
    )
    training_table = (
        examples.join(within_budget, "draw", "left_semi").toArrow().sort_by("draw")
    )

    sizes, features = (
        training_table[name].combine_chunks() for name in ("sizes", "features")
    )
    chains = ChainBatch(list_lengths(sizes))
    features = with_neighbours(
        features.flatten().to_numpy().reshape(-1, len(FEATURES)), chains
    )
    return fit(
        features,
        sizes.flatten().to_numpy(),
        chains,
        training_table["label"].to_numpy(),
        l2,
    )


def score_quality(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Add `line_scores`, the probability that each line is good, and `score`, their length-weighted mean.

    Length is measured in non-whitespace bytes. Empty or whitespace-only texts score 0.
    """

    def score_batch(texts: pa.Array) -> list:
        lines = LineFeatures(texts)
        chains = ChainBatch(lines.counts)
        probs = model.marginals(with_neighbours(lines.features, chains), chains)
        return [
            chains.totals(chains.shares(lines.sizes) * probs).clip(0, 1),
            to_list_array(chains.offsets, probs),
        ]

    return add_struct_fields(
        docs,
        make_sliced_udf(score_batch, "score double, line_scores array<double>")("text"),
    )


def _build_training_examples(docs: pa.RecordBatch) -> list:
    lines = LineFeatures(docs["text"])
    offsets = lengths_to_offsets(lines.counts)
    features = to_list_array(offsets * len(FEATURES), lines.features.ravel())
    return [docs["draw"], docs["label"], to_list_array(offsets, lines.sizes), features]
