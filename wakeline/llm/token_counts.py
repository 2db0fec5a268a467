"""Count tokens without encoding the full corpus.

A text's token count is the sum of the subword piece counts of its pre-tokens. Each distinct pre-token in the corpus is
encoded once, and its piece count is joined to the per-document frequencies. The most frequent pre-tokens would be hot
keys in that join, so they are broadcast and joined map-side; only the rare ones are shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wakeline.config import MAX_BROADCAST_ROWS
from wakeline.llm.arrays import to_list_array
from wakeline.llm.batches import map_slices, make_sliced_udf
from wakeline.llm.pre_tokens import PreTokenizer
from wakeline.llm.rows import KEY_TYPE, join_row_results, select_keyed_texts
from wakeline.llm.words import hash_strings
from wakeline.sources.scratch import stage

_SLICE_BYTES = 2 << 20
"""Each distinct word is processed once per slice, so larger slices are more efficient."""

_MAX_BROADCAST_PRE_TOKEN_BYTES = 64

_FREQUENCIES_SCHEMA = f"key {KEY_TYPE}, tokens bigint, rare array<struct<pre_token: string, times: bigint>>"


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `n_tokens`, the token count of each full `text` according to the `tokenizers` library; 0 for empty text.

    No special tokens are added, and no truncation or padding is applied. A special token that appears literally in a
    text counts as one token. `tokenizer_file` is a JSON file that only needs to exist on the driver.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    splitter = PreTokenizer(tokenizer)
    vocabulary = stage(_build_vocabulary(docs, splitter, tokenizer))
    frequent = docs.sparkSession.sparkContext.broadcast(
        _sort_by_hash(_select_most_frequent(vocabulary).toArrow())
    )
    count_batch = partial(_count_pre_tokens, splitter=splitter, frequent=frequent)
    doc_counts = stage(
        map_slices(
            select_keyed_texts(docs),
            count_batch,
            _FREQUENCIES_SCHEMA,
            slice_size=_SLICE_BYTES,
        )
    )
    rare = doc_counts.select("key", F.inline("rare")).join(
        vocabulary.drop("times"), "pre_token"
    )
    subtotals = doc_counts.selectExpr("key", "tokens", "1 AS copies").union(
        rare.selectExpr("key", "times * pieces", "0")
    )
    totals = subtotals.groupBy("key").agg(
        F.expr("sum(tokens) DIV sum(copies) AS n_tokens")
    )
    return join_row_results(docs, totals, lambda total: total)


def _build_vocabulary(
    docs: DataFrame, splitter: PreTokenizer, tokenizer: Tokenizer
) -> DataFrame:
    """Return each distinct `pre_token` with its corpus frequency (`times`) and piece count (`pieces`)."""
    piece_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    piece_tokenizer.normalizer = None
    piece_tokenizer.no_truncation()
    piece_tokenizer.no_padding()
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(piece_tokenizer)

    def count_occurrences(batch: pa.RecordBatch) -> list:
        pre_tokens, _, occurrences = splitter.occurrences(batch["text"])
        return [pre_tokens, np.bincount(occurrences, minlength=len(pre_tokens))]

    def count_pieces(pre_tokens: pa.Array) -> list:
        encode = partial(broadcast_tokenizer.value.encode, add_special_tokens=False)
        return [[len(encode(pre_token)) for pre_token in pre_tokens.to_pylist()]]

    slice_counts = map_slices(
        docs.select("text"),
        count_occurrences,
        "pre_token string, times bigint",
        slice_size=_SLICE_BYTES,
    )
    frequencies = slice_counts.groupBy("pre_token").agg(F.sum("times").alias("times"))
    return frequencies.withColumn(
        "pieces", make_sliced_udf(count_pieces, "pieces int")("pre_token")["pieces"]
    )


def _select_most_frequent(vocabulary: DataFrame) -> DataFrame:
    """Select the most frequent short pre-tokens within the broadcast limit. A histogram cutoff avoids a global sort."""
    candidates = vocabulary.filter(
        F.octet_length("pre_token") <= _MAX_BROADCAST_PRE_TOKEN_BYTES
    )
    frequency_bucket = F.floor(4 * F.log2("times"))
    remaining_rows = MAX_BROADCAST_ROWS.get(vocabulary.sparkSession)
    for bucket, row_count in sorted(
        candidates.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        remaining_rows -= row_count
        if remaining_rows < 0:
            return candidates.filter(frequency_bucket > bucket).select(
                "pre_token", "pieces"
            )
    return candidates.select("pre_token", "pieces")


def _sort_by_hash(vocabulary: pa.Table) -> pa.RecordBatch:
    """Sort the lookup table by pre-token hash so that tasks can binary search it without building an index."""
    pre_tokens, piece_counts = (
        column.combine_chunks() for column in vocabulary.columns
    )
    hashed = pa.record_batch(
        {
            "hash": hash_strings(pre_tokens),
            "pre_token": pre_tokens,
            "pieces": piece_counts,
        }
    )
    return hashed.sort_by("hash")


def _lookup_piece_counts(
    vocabulary: pa.RecordBatch, pre_tokens: pa.Array
) -> np.ndarray:
    """Return each pre-token's piece count, or -1 if it is not in `vocabulary`."""
    if not len(vocabulary):
        return np.full(len(pre_tokens), -1)
    candidates = vocabulary.take(
        np.searchsorted(vocabulary["hash"].to_numpy(), hash_strings(pre_tokens)).clip(
            max=len(vocabulary) - 1
        )
    )
    return np.where(
        pc.equal(candidates["pre_token"].cast(pa.string()), pre_tokens),
        candidates["pieces"],
        -1,
    )


def _count_pre_tokens(
    docs: pa.RecordBatch, splitter: PreTokenizer, frequent: Broadcast
) -> list:
    """Return each text's token count from frequent pre-tokens (`tokens`) and the frequencies of its `rare` ones."""
    pre_tokens, text_idx, occurrences = splitter.occurrences(docs["text"])
    piece_counts = _lookup_piece_counts(frequent.value, pre_tokens).take(occurrences)
    is_rare = piece_counts < 0
    token_counts = np.bincount(
        text_idx, weights=piece_counts.clip(min=0), minlength=len(docs)
    ).astype(np.int64)
    pairs, counts = np.unique(
        text_idx[is_rare] << 32 | occurrences[is_rare], return_counts=True
    )
    rare = pa.StructArray.from_arrays(
        [pre_tokens.take(pairs & 0xFFFFFFFF), pa.array(counts)], ["pre_token", "times"]
    )
    return [
        docs["key"],
        token_counts,
        to_list_array(np.searchsorted(pairs >> 32, np.arange(len(docs) + 1)), rare),
    ]
