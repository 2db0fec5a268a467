"""Grouping of likely misspellings in a corpus with their more frequent spellings."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.pivotal_grams import MIN_WORD_LENGTH, find_one_edit_pairs
from wakeline.operators.graphs import find_chain_heads
from wakeline.sources.scratch import stage


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return a row (`doc_id`, `word`) per maximal run of at least `min_length` characters in A-Z, a-z or U+00C0-U+00FF.

    Only A-Z are lowercased. Null or empty texts yield no words, and input rows are not deduplicated.
    """
    tokens = F.regexp_extract_all("text", F.lit(rf"[A-Za-zÀ-ÿ]{{{min_length},}}+"), 0)
    ascii_lowered = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    # `lower` is much faster but also lowercases accented letters, so use it only for ASCII tokens.
    word = F.when(F.length("run") == F.octet_length("run"), F.lower("run")).otherwise(
        ascii_lowered
    )
    return docs.select("doc_id", F.explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
) -> DataFrame:
    """Return one row per distinct `word` of at least `min_length` code points that occurs `n` >= `min_count` times.

    `n_near` counts the words at edit distance 1. The most frequent of them (the smallest on ties) is the word's `form`
    if its count `form_n` is at least `min_ratio` times `n`; otherwise both are null. `root` is the word reached by
    following `form` transitively. Words may have any length. Null words and extra columns are ignored, and empty input
    yields an empty result.
    """
    if min_length < MIN_WORD_LENGTH or min_ratio <= 1:
        raise ValueError(
            f"min_length must be at least {MIN_WORD_LENGTH}, and min_ratio above 1"
        )
    # A single comparison prevents pushdown of the length filter, so it runs after the aggregation on far fewer rows.
    is_eligible = (
        F.least(F.col("n") - min_count, F.nvl(F.length("word"), F.lit(0)) - min_length)
        >= 0
    )
    words = stage(
        occurrences.groupBy("word").agg(F.count("*").alias("n")).filter(is_eligible)
    )

    pairs = find_one_edit_pairs(words).selectExpr(
        "stack(2, word, other, other, word) AS (word, other)"
    )
    pairs_with_counts = pairs.join(
        words.selectExpr("word AS other", "n AS other_n"), "other"
    )
    most_frequent = F.min_by(
        F.struct("other", "other_n"), F.struct(-F.col("other_n"), "other")
    )
    neighbours = pairs_with_counts.groupBy("word").agg(
        F.count("*").alias("n_near"), most_frequent.alias("best")
    )
    form = F.when(F.col("best.other_n") >= min_ratio * F.col("n"), F.col("best"))
    with_forms = stage(words.join(neighbours, "word", "left").withColumn("best", form))

    roots = find_chain_heads(
        with_forms.filter("best IS NOT NULL").selectExpr(
            "word AS node", "best.other AS previous"
        )
    )
    return with_forms.join(
        roots.withColumnRenamed("node", "word"), "word", "left"
    ).selectExpr(
        "word",
        "best.other AS form",
        "coalesce(head, word) AS root",
        "n",
        "coalesce(n_near, 0) AS n_near",
        "best.other_n AS form_n",
    )
