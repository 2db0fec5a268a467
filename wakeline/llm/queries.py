"""Queries that run each corpus operator on a data directory, with equivalent DuckDB SQL where it can be expressed.

The directory contains `documents`, `labels`, `benchmark`, `pages` and `embeddings`, each as `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.capture_index import CaptureIndex
from wakeline.llm.decontamination import find_benchmark_leaks
from wakeline.llm.embedding_dedup import near_duplicate_vectors
from wakeline.llm.html_text import extract_text
from wakeline.llm.id_digests import sha256_of_ids
from wakeline.llm.identifiers import IDENTIFIER_KINDS
from wakeline.llm.jaccard_join import near_duplicate_classes
from wakeline.llm.line_dedup import drop_repeated_lines
from wakeline.llm.mixing import cycling_weights, mix_sources
from wakeline.llm.personal_data import find_personal_data
from wakeline.llm.prefix_trie import Trie
from wakeline.llm.quality import score_quality, train_quality_model
from wakeline.llm.substring_dedup import remove_repeated_passages
from wakeline.llm.token_counts import count_tokens
from wakeline.llm.warc import list_captures, read_captures, write_archives
from wakeline.operators.joins import lookup, materialize_and_broadcast_if_small
from wakeline.sources.scratch import create_scratch_dir

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
MIN_QUALITY = 0.7


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the quality model."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality model's training labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a digest of the remaining words."""
    deduped = remove_repeated_passages(_texts(spark, data_dir))
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", _digest(normalized_text).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM split
), passages AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
        AS passage
    FROM words
), judged AS (
    SELECT *, place + 49 <= n_words AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated FROM passages
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT split.doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (row_no)
GROUP BY row_no, split.doc_id
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents, and return line counts and a digest of the remaining text."""
    deduped = drop_repeated_lines(_texts(spark, data_dir))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", _digest(F.col("text")).alias("kept_sha256")
    )


LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 10 AND min(doc_id) OVER (PARTITION BY line_key) < doc_id AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY row_no, doc_id
"""


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens, and flag documents over `TOKEN_LIMIT`. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs = _texts(spark, data_dir).withColumn(
        "n_bytes", F.expr("coalesce(octet_length(text), 0L)")
    )
    with_counts = count_tokens(docs, tokenizer_path)
    return with_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of known-format identifiers, and all spans, learned ones too."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return find_personal_data(_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        _digest(format_spans(filter_spans(*IDENTIFIER_KINDS))).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix, with sources weighted 1, 2, 3, 1 ... in order."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mix = mix_sources(docs, cycling_weights(docs))
    with_targets = lookup(
        mix.documents, materialize_and_broadcast_if_small(mix.targets), ["source"]
    )
    return with_targets.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, the count and ids of its leaked items, and their top similarity."""
    return find_benchmark_leaks(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaks)) AS n_items",
        "coalesce(array_max(leaks.similarity), 0D) AS similarity",
        "array_join(leaks.item_id, ',') AS items",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, from a model trained without the holdout set."""
    docs = _texts(spark, data_dir)
    scored = score_quality(
        docs, train_quality_model(docs, training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's title and visible text, and flag those whose indentation and columns were flattened."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text", "flattened"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return near_duplicate_classes(_texts(spark, data_dir)).select(
        "doc_id", "class_id", "n_links", "kept"
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), shingles AS (
    SELECT DISTINCT row_no,
        string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        AS shingle
    FROM words
    QUALIFY place = 1 OR place + 4 <= n_words
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.row_no != b.row_no
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reach (row_no, reached) AS (
    SELECT row_no, doc_id FROM split
    UNION
    SELECT links.other, reach.reached FROM reach JOIN links USING (row_no)
)
SELECT doc_id, class_id, coalesce(n_links, 0) AS n_links, doc_id = class_id AS kept
FROM split
JOIN (SELECT row_no, min(reached) AS class_id FROM reach GROUP BY row_no) AS classes USING (row_no)
LEFT JOIN (SELECT row_no, count(*) AS n_links FROM links GROUP BY row_no) AS degrees USING (row_no)
"""


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate cluster within its label and its link count (cosine similarity >= 0.98)."""
    clustered = near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return clustered.select(
        "vec_id", "n_links", "component_id", "kept", "audited_recall"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as indexed WARC files, read each one back by URL, and return its record and payload metadata."""
    pages = read_table(spark, data_dir, "pages")
    output_dir = output or create_scratch_dir(spark, "crawl")
    write_archives(pages, f"{output_dir}/warc")
    index = CaptureIndex.build(
        list_captures(spark, f"{output_dir}/warc"), f"{output_dir}/index"
    )
    return read_captures(index.of_urls(pages), f"{output_dir}/warc").selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "refers_to",
    )


def summarize_trie(trie: Trie) -> DataFrame:
    """Return the trie's nodes, each with a digest of the ids of the conversations that end there."""
    node_key = ["conv_id", "depth"]
    with_ends = trie.nodes.join(
        sha256_of_ids(trie.ends, node_key, "member_id"), node_key, "left"
    )
    return with_ends.select(
        *trie.nodes.columns,
        F.coalesce("sha256", _digest(F.lit(""))).alias("ends_sha256"),
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)
