"""Write web pages as WARC files (ISO 28500), and read their records sequentially or by byte range.

Each record is a separate gzip member, so it can be read without decompressing the rest of the file.
"""

import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.config import get_shuffle_partitions
from wakeline.llm.batches import map_rows
from wakeline.llm.rows import MAX_ID
from wakeline.llm.urls import percent_encode_url
from wakeline.operators.joins import lookup, materialize_and_broadcast_if_small
from wakeline.sources.files import Folder, TemporaryFolder
from wakeline.sources.scratch import stage
from wakeline.sources.task_files import ExecutorFolder

GZIP_WBITS = 31
"""The zlib `wbits` value for reading and writing gzip members."""
LOCATION_TYPE = "struct<file: string, offset: bigint, length: bigint>"

# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_SCAN_BYTES = 1 << 15
_CAPTURE_HEADER_FIELDS = {
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "kind": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "digest": "warc-payload-digest",
}


class _Record(NamedTuple):
    fields: dict[str, str]
    """The WARC header fields, keyed by lowercase name."""
    payload: bytes

    @property
    def page_id(self) -> int | None:
        return (
            int(self.fields["warc-page-id"]) if "warc-page-id" in self.fields else None
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 128 << 20,
) -> DataFrame:
    """Write one record per row (`page_id`, `url`, `html`) to a new folder. Return each `file` and its `records` count.

    The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least `min_revisit_bytes` are deduplicated:
    the smallest `page_id` is written as a response, and the others as revisits that reference it and have no payload.
    Null ids sort last, and rows tied for the smallest id are all responses; exact duplicate rows also share a record
    id. A null or empty URL becomes `about:blank`, and other columns are ignored. Files roll over once they reach
    `file_bytes`, but records are never split. Empty input produces no files.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    df = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    df = df.withColumn("digest", F.sha2("payload", 256)).withColumns(
        {
            "record_id": F.md5(F.to_json(F.struct("page_id", "url", "digest"))),
            "rank": F.nvl("page_id", F.lit(MAX_ID)),
        }
    )
    by_payload = df.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = by_payload.agg(
        F.min(F.struct("rank", "record_id")).alias("first"),
        F.count("*").alias("copies"),
    )
    original_id = F.when(
        F.col("first.rank") < F.col("rank"), F.col("first.record_id")
    ).alias("original")
    records = lookup(
        df,
        materialize_and_broadcast_if_small(originals.filter("copies > 1")),
        ["digest"],
    ).select("page_id", "url", "payload", "digest", "record_id", original_id)
    warc_date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    return write_files(
        records,
        folder,
        partial(_write_records, warc_date, file_bytes),
        "file string, records bigint",
    )


def write_files(
    df: DataFrame, folder: str, write_fn: Callable, schema: str
) -> DataFrame:
    """Run `write_fn(ExecutorFolder, rows)` in tasks to write uniquely named files, and return its row for each `file`.

    Files go to a staging folder and are committed only once Spark has accepted their task, so failed or duplicate task
    attempts leave no orphan files.
    """
    spark = df.sparkSession
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    target = ExecutorFolder(Folder(spark, folder).uri)
    with TemporaryFolder(spark, folder, "_draft") as staging:
        staged_files = stage(
            map_rows(df, partial(write_fn, ExecutorFolder(staging.uri)), schema)
        )
        return stage(
            map_rows(
                staged_files,
                partial(_commit_files, target, posixpath.basename(staging.path)),
                schema,
            )
        )


def list_captures(spark: SparkSession, folder: str) -> DataFrame:
    """List the response and revisit records in a folder's `.warc.gz` files, including files written by other tools.

    Returns each record's `url`, `captured_at` and location (`place`), plus the location of the `original` for revisits.
    Some crawlers omit `WARC-Refers-To`; such revisits resolve to a response with the same payload digest.
    """
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.gz").select(
        "_metadata.file_name"
    )
    schema = ", ".join(
        [
            *(f"{name} string" for name in _CAPTURE_HEADER_FIELDS),
            f"place {LOCATION_TYPE}",
        ]
    )
    records = stage(
        map_rows(
            files,
            partial(_scan_archives, ExecutorFolder(Folder(spark, folder).uri)),
            schema,
        )
    )
    responses, revisits = (
        records.filter(F.col("kind") == record_type)
        for record_type in ("response", "revisit")
    )
    response_keys = responses.selectExpr(
        "explode(array(record_id, digest)) AS name", "place"
    ).filter("name IS NOT NULL")
    originals = response_keys.groupBy("name").agg(F.min("place").alias("original"))
    resolved = lookup(
        revisits.withColumn("name", F.coalesce("refers_to", "digest")),
        originals,
        ["name"],
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "url", "captured_at", "place", "original"
    )


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """Read captures by byte range, returning `page_id`, `url`, `record_type`, `refers_to` and the full `payload`.

    For a revisit, `payload` and `refers_to` are the original's payload and page id, or null if it is not in the folder.
    Reading fails if a payload does not match its SHA-256 digest. `captures` is evaluated twice.
    """
    # Set the partition count explicitly, since Spark would size partitions by the location rows, not by the records.
    ranges = captures.select("place", "original").repartitionByRange(
        get_shuffle_partitions(captures.sparkSession), "place"
    )
    sorted_ranges = ranges.sortWithinPartitions("place")
    schema = "page_id bigint, url string, record_type string, refers_to bigint, payload binary"
    return map_rows(
        sorted_ranges,
        partial(
            _read_records_at, ExecutorFolder(Folder(captures.sparkSession, folder).uri)
        ),
        schema,
    )


def _commit_files(
    folder: ExecutorFolder, draft: str, files: Iterator[tuple]
) -> Iterator[tuple]:
    for name, *metadata in files:
        folder.publish(f"{draft}/{name}", name)
        yield name, *metadata


def _write_records(
    moment: str, file_bytes: int, folder: ExecutorFolder, pages: Iterator[tuple]
) -> Iterator[tuple]:
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.warc.gz"
        with folder.create(name) as file:
            for count, page in enumerate(chain([first_page], pages), start=1):
                file.write(
                    zlib.compress(_serialize_record(moment, *page), wbits=GZIP_WBITS)
                )
                if file.tell() >= file_bytes:
                    break
        yield name, count


def _serialize_record(
    moment: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    record_id: str,
    original_id: str | None,
) -> bytes:
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if original_id else payload
    )
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": _format_urn(record_id),
        "WARC-Date": moment,
        "WARC-Target-URI": percent_encode_url(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": original_id and _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original_id and _format_urn(original_id),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _format_urn(md5: str) -> str:
    return f"<{uuid.UUID(md5, version=3).urn}>"


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_record(record: bytes) -> _Record:
    header, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or len(rest) != int(
        fields["content-length"]
    ) + len(_BLANK_LINE):
        raise ValueError("A gzip member does not hold exactly one WARC record")
    return _Record(fields, rest[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2])


def _scan_archives(folder: ExecutorFolder, files: Iterator[tuple]) -> Iterator[tuple]:
    for (name,) in files:
        with folder.stream(name) as file:
            for offset, length, content in _iter_gzip_members(file):
                fields = _parse_record(content).fields
                if fields["warc-type"] in ("response", "revisit"):
                    yield *map(fields.get, _CAPTURE_HEADER_FIELDS.values()), (
                        name,
                        offset,
                        length,
                    )


def _iter_gzip_members(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        length = len(buffer)
        parts = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (buffer := file.read(_SCAN_BYTES)):
                raise EOFError(f"An archive ends within the record at byte {offset}")
            length += len(buffer)
            parts.append(decompressor.decompress(buffer))
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), b"".join(parts)
        offset += length - len(buffer)


def _read_records_at(
    folder: ExecutorFolder, places: Iterator[tuple]
) -> Iterator[tuple]:
    open_cached = lru_cache(16)(folder.open)

    @lru_cache(4)
    def read_record(file: str, offset: int, length: int) -> _Record:
        return _parse_record(
            zlib.decompress(open_cached(file).read_at(length, offset), GZIP_WBITS)
        )

    for location, original_location in places:
        record = read_record(**location)
        original = original_location and read_record(**original_location)
        record_type = record.fields["warc-type"]
        digest = record.fields.get("warc-payload-digest", "").removeprefix("sha256:")
        payload = (
            record.payload
            if record_type == "response"
            else original and original.payload
        )
        if (
            payload is not None
            and len(digest) == 64
            and digest != hashlib.sha256(payload).hexdigest()
        ):
            raise ValueError(
                f"The payload of the record at {location} does not match its digest"
            )
        yield record.page_id, record.fields[
            "warc-target-uri"
        ], record_type, original and original.page_id, payload
