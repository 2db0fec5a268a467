"""Compute a digest of each group's sorted ids, for groups of any size."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from wakeline.llm.batches import chunked, map_rows
from wakeline.sources.scratch import stage

_IDS_PER_CHUNK = 8192


def sha256_of_ids(
    rows: DataFrame, key_columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return the hex `sha256` of each group's non-null ids, sorted ascending and joined as comma-separated decimals.

    Sorting and serializing a large group is spread across tasks. SHA-256 itself cannot be parallelized, so the
    serialized chunks are then streamed through a single task, one chunk at a time.
    """
    key_schema = rows.select(*key_columns).schema.toDDL()
    sorted_ids = stage(
        rows.select(*key_columns, id_column).dropna(subset=id_column)
    ).orderBy(*key_columns, id_column)
    chunks = map_rows(sorted_ids, _pieces, f"{key_schema}, first_id bigint, ids string")
    sorted_chunks = chunks.repartition(*key_columns).sortWithinPartitions(
        *key_columns, "first_id"
    )
    return map_rows(sorted_chunks, _hash_id_chunks, f"{key_schema}, sha256 string")


def _pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
    for key, group_rows in groupby(rows, lambda row: row[:-1]):
        for ids in chunked((row[-1] for row in group_rows), _IDS_PER_CHUNK):
            yield *key, ids[0], ",".join(map(str, ids))


def _hash_id_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
    for key, chunks in groupby(rows, lambda row: row[:-2]):
        digest = hashlib.sha256(next(chunks)[-1].encode())
        for *_, ids in chunks:
            digest.update(f",{ids}".encode())
        yield *key, digest.hexdigest()
