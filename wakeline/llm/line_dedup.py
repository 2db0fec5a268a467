"""Deduplicate lines across documents using a sharded minimal perfect hash index.

Lines are hashed to 128 bits and counted, and the distinct repeated hashes are partitioned into shards. In each shard,
a perfect hash function indexes three arrays: a fingerprint that rejects lines not in the index, the number of documents
containing the line, and the smallest of their ids. Line text is never shuffled or joined.

An index measured to be small is broadcast and probed map-side. A larger index stays distributed and the line hashes
are shuffled to their shards. To handle skew, each shard is replicated in proportion to the frequency of its lines.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.config import IntSetting, get_shuffle_partitions
from wakeline.llm.arrays import to_list_array, run_bounds
from wakeline.llm.batches import rows_to_columns, map_slices, make_sliced_udf
from wakeline.llm.perfect_hash import PerfectHash
from wakeline.llm.repeats import distinct_texts
from wakeline.llm.rows import (
    KEY_TYPE,
    join_row_results,
    add_struct_fields,
    select_keyed_texts,
    sortable_doc_id,
)
from wakeline.operators.joins import materialize_and_broadcast_if_small
from wakeline.sources.scratch import stage

MAX_BROADCAST_INDEX_BYTES = IntSetting(
    "spark.wakeline.maxBroadcastIndexBytes", 64 << 20
)
"""The repeated-line index is broadcast only if its measured size is within this limit."""

_SHARD_SCHEMA = """shard bigint, holders bigint, bytes bigint,
    level_sizes array<bigint>, bits binary, fingerprints binary, counts binary, first_ids binary"""
_ARRAY_COLUMNS = ("level_sizes", "bits", "fingerprints", "counts", "first_ids")
_RESULT_SCHEMA = "text string, n_lines bigint, n_dropped bigint"


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 10,
    min_documents: int = 2,
    shard_lines: int = 1 << 16,
) -> DataFrame:
    """Drop lines found in at least `min_documents` documents from `text`, keeping them only in the smallest `doc_id`.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z. Lines shorter than
    `min_chars` code points after trimming are always kept. Rows with the same id count as one document. Adds `n_lines`
    (counted before dropping; an empty text has one line) and `n_dropped`. A null text stays null.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    index = _LineIndex.build(
        _explode_lines(select_keyed_texts(docs), min_chars), shard_lines
    )
    if index.bytes <= MAX_BROADCAST_INDEX_BYTES.get(docs.sparkSession):
        return add_struct_fields(docs, index.probe_in_place(min_chars, min_documents))
    drop_lines_udf = make_sliced_udf(_drop_lines, _RESULT_SCHEMA)
    duplicate_lines = index.probe_at_shards(
        _explode_lines(distinct_texts(docs), min_chars), min_documents
    )
    return join_row_results(
        docs, duplicate_lines, lambda result: drop_lines_udf("text", result["line_nos"])
    )


def _explode_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    schema = f"key {KEY_TYPE}, line_no int, high bigint, low bigint"
    return map_slices(texts, partial(_build_line_rows, min_chars=min_chars), schema)


@dataclass(frozen=True)
class _LineIndex:
    """An index of repeated lines, stored as one row per shard. `holders` is the sum of all lines' document counts."""

    shards: DataFrame
    shard_count: int
    holders: int
    bytes: int

    @classmethod
    def build(cls, lines: DataFrame, shard_lines: int) -> "_LineIndex":
        line_counts = lines.groupBy("high", "low").agg(
            F.count_distinct("key.id").alias("documents"),
            F.min("key.id").alias("first_id"),
        )
        repeated_lines = stage(line_counts.filter("documents > 1"))
        shard_count = max(1, math.ceil(repeated_lines.count() / shard_lines))
        sharded_lines = repeated_lines.withColumn(
            "shard", F.pmod("high", F.lit(shard_count))
        )
        shards = stage(
            sharded_lines.groupBy("shard").applyInArrow(_Shard.pack, _SHARD_SCHEMA),
            max_rows_per_file=16,
        )
        return cls(
            shards,
            shard_count,
            *(
                total or 0
                for total in shards.agg(F.sum("holders"), F.sum("bytes")).first()
            ),
        )

    def probe_in_place(self, min_chars: int, min_documents: int) -> Column:
        """Broadcast all shards and return a struct column with each document's deduplicated text and line counts."""
        shards_by_id = {row["shard"]: row for row in self.shards.toArrow().to_pylist()}
        broadcast_shards = self.shards.sparkSession.sparkContext.broadcast(shards_by_id)
        shard_count = self.shard_count

        def deduplicate_batch(texts: pa.Array, doc_ids: pa.Array) -> list:
            text_indices, line_nos, high, low = _hash_lines(texts, min_chars)
            line_doc_ids = doc_ids.to_numpy()[text_indices]
            shard_ids = high % shard_count
            is_duplicate = np.zeros(len(text_indices), bool)
            for shard_id, stored in broadcast_shards.value.items():
                in_shard = shard_ids == shard_id
                is_duplicate[in_shard] = _Shard(stored).copies(
                    high[in_shard], low[in_shard], line_doc_ids[in_shard], min_documents
                )
            offsets = np.searchsorted(
                text_indices[is_duplicate], np.arange(len(texts) + 1)
            )
            return _drop_lines(texts, to_list_array(offsets, line_nos[is_duplicate]))

        return make_sliced_udf(deduplicate_batch, _RESULT_SCHEMA)(
            "text", sortable_doc_id()
        )

    def probe_at_shards(self, lines: DataFrame, min_documents: int) -> DataFrame:
        """Return the `line_nos` to drop from each document. Each task loads one shard at a time."""
        num_partitions = get_shuffle_partitions(lines.sparkSession)
        load_fraction = F.greatest(
            F.col("holders") / max(1, self.holders), F.lit(1 / self.shard_count)
        )
        shards = self.shards.withColumn(
            "replicas", F.ceil(load_fraction * num_partitions)
        )
        replicas = shards.select(
            "shard",
            F.expr("explode(sequence(0L, replicas - 1)) AS replica"),
            F.struct(*_ARRAY_COLUMNS).alias("arrays"),
        )
        probes = (
            lines.withColumn("shard", F.pmod("high", F.lit(self.shard_count)))
            .join(
                materialize_and_broadcast_if_small(shards.select("shard", "replicas")),
                "shard",
            )
            .withColumn("replica", F.pmod(F.xxhash64("key"), "replicas"))
            .drop("replicas")
        )
        copartitioned = probes.unionByName(
            replicas, allowMissingColumns=True
        ).repartition("shard", "replica")
        duplicate_lines = copartitioned.sortWithinPartitions(
            "shard", F.isnull("arrays")
        ).mapInArrow(
            partial(_probe_sorted, min_documents=min_documents),
            f"key {KEY_TYPE}, line_no int",
        )
        return duplicate_lines.groupBy("key").agg(
            F.collect_set("line_no").alias("line_nos")
        )


class _Shard:
    """A deserialized index shard. Uses just over 20 bytes per line."""

    def __init__(self, stored: Mapping):
        self.function = PerfectHash(stored["level_sizes"], stored["bits"])
        self.fingerprints = np.frombuffer(stored["fingerprints"], np.int64)
        self.counts = np.frombuffer(stored["counts"], np.uint32)
        self.first_ids = np.frombuffer(stored["first_ids"], np.int64)

    @staticmethod
    def pack(lines: pa.Table) -> pa.Table:
        """Build a shard from its line counts and serialize it as a single row."""
        high, low, counts, first_ids = (
            lines[name].to_numpy() for name in ("high", "low", "documents", "first_id")
        )
        keys = high.view(np.uint64), low.view(np.uint64)
        perfect_hash = PerfectHash.build(*keys)
        slot_order = np.argsort(perfect_hash.slots(*keys))
        arrays = {
            "bits": perfect_hash.bits,
            "fingerprints": low[slot_order].tobytes(),
            "counts": counts[slot_order]
            .clip(max=2**32 - 1)
            .astype(np.uint32)
            .tobytes(),
            "first_ids": first_ids[slot_order].tobytes(),
        }
        sizes = {
            "holders": counts.sum(),
            "bytes": sum(map(len, arrays.values())),
            "level_sizes": perfect_hash.level_sizes,
        }
        return pa.Table.from_pylist(
            [{"shard": lines["shard"][0].as_py(), **sizes, **arrays}]
        )

    def copies(
        self, high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of the lines that occur in at least `min_documents` documents, one of them with a lower id."""
        slots = self.function.slots(high.view(np.uint64), low.view(np.uint64))
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == low)
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.first_ids[slots] < doc_ids)
        )


def _probe_sorted(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate lines. Input must be sorted so that each shard row directly precedes its probe lines."""
    shard = None
    for batch in batches:
        is_shard = np.asarray(batch["arrays"].is_valid())
        for start, stop in pairwise(run_bounds(is_shard).tolist()):
            if is_shard[start]:
                shard = _Shard(batch["arrays"][stop - 1].as_py())
            else:
                lines = batch[start:stop]
                columns = (
                    column.to_numpy()
                    for column in (
                        lines["high"],
                        lines["low"],
                        lines["key"].field("id"),
                    )
                )
                yield lines.select(["key", "line_no"]).filter(
                    shard.copies(*columns, min_documents)
                )


def _hash_lines(texts: pa.Array, min_chars: int) -> tuple[np.ndarray, ...]:
    """Return the text index, line number, and high and low hash halves of each line of at least `min_chars`."""
    positions, digests = [], []
    for text_index, text in enumerate(
        texts.cast(pa.binary()).fill_null(b"").to_pylist()
    ):
        for line_no, line in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if (
                len(line) >= 4 * min_chars
                or len(line.decode(errors="replace")) >= min_chars
            ):
                positions.append((text_index, line_no))
                digests.append(xxhash.xxh3_128_digest(line))
    hash_halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
    return *np.array(positions, np.int64).reshape(-1, 2).T, *hash_halves.T


def _build_line_rows(docs: pa.RecordBatch, min_chars: int) -> list:
    text_indices, *columns = _hash_lines(docs["text"], min_chars)
    return [docs["key"].take(text_indices), *columns]


def _drop_lines(texts: pa.Array, line_no_lists: pa.Array) -> list:
    results = []
    for text, line_nos in zip(
        texts.cast(pa.binary()).to_pylist(), line_no_lists.to_pylist()
    ):
        lines, to_drop = (text or b"").split(b"\n"), set(line_nos or ())
        filtered_text = (
            b"\n".join(
                line for line_no, line in enumerate(lines) if line_no not in to_drop
            )
            if to_drop
            else text
        )
        results.append((filtered_text, len(lines), len(to_drop)))
    return rows_to_columns(results, 3)
