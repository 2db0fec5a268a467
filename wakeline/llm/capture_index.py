"""A two-level index that maps URLs to web archive records.

Each capture is stored as a line `key time {details}`. Spark sorts the lines, and each task writes its range as a shard:
compressed blocks of lines, followed by a sparse index of the first key in each block. A lookup binary-searches the
shard list, then the shard's block index, and reads and searches only the blocks that may contain the key.
"""

import uuid
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, islice
from typing import Self

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.batches import chunked, map_rows
from wakeline.llm.urls import host_key, percent_encode_url, url_key
from wakeline.llm.warc import GZIP_WBITS, LOCATION_TYPE, write_files
from wakeline.sources.files import Folder
from wakeline.sources.scratch import stage
from wakeline.sources.task_files import ExecutorFolder

_DETAILS_SCHEMA = (
    f"url string, captured_at string, place {LOCATION_TYPE}, original {LOCATION_TYPE}"
)
_SHARD_SCHEMA = "file string, directory_offset bigint, directory_length bigint, first_key string, last_key string"
_SHARD_KEY_LENGTH = 128
"""Keys in the broadcast shard list are truncated to this length. This may add searches but never drops a result."""

_KeyRangeFunction = Callable[[str | None], list[tuple[str, str]]]


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index persisted in a folder."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        captures: DataFrame,
        folder: str,
        block_lines: int = 1024,
        shard_blocks: int = 8192,
    ) -> Self:
        """Build an index of the output of `warc.list_captures` in a new folder.

        Sorting on the full line avoids skew: even a host or URL with a third of all captures spans many shards.
        """
        spark = captures.sparkSession
        details = F.concat_ws(
            " ", F.regexp_replace("captured_at", "[^0-9]", ""), F.to_json(F.struct("*"))
        )
        lines = stage(
            map_rows(
                captures.select("url", details.alias("details")),
                _format_index_lines,
                "line string",
            )
        )
        writer = partial(_write_shards, block_lines, shard_blocks)
        write_files(
            lines.orderBy("line"), f"{folder}/blocks", writer, _SHARD_SCHEMA
        ).write.parquet(f"{folder}/shards")
        return cls(spark, folder)

    def of_urls(self, urls: DataFrame) -> DataFrame:
        """Return each capture whose `url_key` matches an input `url`, once. Null matches captures without a URL."""
        return self._within(urls.select("url"), _url_key_ranges)

    def of_domain(self, domain: str) -> DataFrame:
        """Return all captures from a domain and its subdomains."""
        return self._within(
            self.spark.range(1).select(F.lit(domain).alias("domain")),
            _domain_key_ranges,
        )

    def _within(self, wanted: DataFrame, key_ranges: _KeyRangeFunction) -> DataFrame:
        """Return the captures in the key ranges of the `wanted` values.

        The shard list is small enough to collect: one shard per build task, plus one per eight million lines by default.
        """
        manifest = self.spark.read.parquet(f"{self.folder}/shards").collect()
        shards = self.spark.sparkContext.broadcast(
            sorted(manifest, key=lambda shard: (shard.first_key, shard.last_key))
        )
        searches = map_rows(
            wanted,
            partial(_route_to_shards, shards, key_ranges),
            "shard int, low string, high string",
        )
        sorted_searches = stage(searches.distinct()).orderBy("shard", "low")
        blocks_folder = ExecutorFolder(Folder(self.spark, f"{self.folder}/blocks").uri)
        matches = map_rows(
            sorted_searches,
            partial(_search_shards, shards, blocks_folder),
            "details string",
        )
        return stage(
            matches.select(F.from_json("details", _DETAILS_SCHEMA).alias("capture"))
        ).select("capture.*")


def _url_key_ranges(url: str | None) -> list[tuple[str, str]]:
    """Return the exact-match range for a URL's key. Keys never contain a character that sorts before `!`."""
    key = url_key(url)
    return [(key, f"{key}!")]


def _domain_key_ranges(domain: str) -> list[tuple[str, str]]:
    """Return a prefix range for each separator that can follow a domain in a key: path, subdomain and port."""
    key = host_key(percent_encode_url(domain))
    return [(key + separator, key + chr(ord(separator) + 1)) for separator in "),:"]


def _format_index_lines(captures: Iterator[tuple]) -> Iterator[tuple]:
    return ((f"{url_key(url)} {details}",) for url, details in captures)


def _write_shards(
    block_lines: int, shard_blocks: int, folder: ExecutorFolder, rows: Iterator[tuple]
) -> Iterator[tuple]:
    blocks = chunked((line for (line,) in rows), block_lines)
    for first_block in blocks:
        filename = f"{uuid.uuid4().hex}.gz"
        block_index = []
        with folder.create(filename) as file:
            for block in chain([first_block], islice(blocks, shard_blocks - 1)):
                offset, length = file.tell(), file.write(_compress_lines(block))
                block_index.append(f"{_extract_key(block[0])} {offset} {length}")
            offset, length = file.tell(), file.write(_compress_lines(block_index))
        yield filename, offset, length, *(
            _extract_key(line)[:_SHARD_KEY_LENGTH]
            for line in (first_block[0], block[-1])
        )


def _route_to_shards(
    shards: Broadcast, key_ranges: _KeyRangeFunction, wanted: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield `(shard_id, low, high)` for each key range `[low, high)` and every shard it may overlap."""
    first_keys, last_keys = (
        [shard[field] for shard in shards.value] for field in ("first_key", "last_key")
    )
    for (value,) in wanted:
        for low, high in key_ranges(value):
            for shard_id in range(
                bisect_left(last_keys, low[:_SHARD_KEY_LENGTH]),
                bisect_left(first_keys, high),
            ):
                yield shard_id, low, high


def _search_shards(
    shards: Broadcast, folder: ExecutorFolder, searches: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the JSON details of the captures in each key range.

    Lines start with their key and a space, so they can be binary-searched without parsing.
    """
    open_cached = lru_cache(1)(folder.open)

    @lru_cache(4)
    def read_lines(filename: str, offset: int, length: int) -> list[str]:
        return (
            zlib.decompress(open_cached(filename).read_at(length, offset), GZIP_WBITS)
            .decode()
            .split("\n")
        )

    for shard_id, low, high in searches:
        filename, *index_location = shards.value[shard_id][:3]
        block_index = read_lines(filename, *index_location)
        for entry in block_index[
            max(0, bisect_left(block_index, low) - 1) : bisect_left(block_index, high)
        ]:
            lines = read_lines(filename, *map(int, entry.split(" ")[1:]))
            for line in lines[bisect_left(lines, low) : bisect_left(lines, high)]:
                yield (line.split(" ", 2)[2],)


def _compress_lines(lines: list[str]) -> bytes:
    return zlib.compress("\n".join(lines).encode(), wbits=GZIP_WBITS)


def _extract_key(line: str) -> str:
    return line.partition(" ")[0]
