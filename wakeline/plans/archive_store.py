"""Store downloaded zip archives and their members unmodified, so any day can be reparsed without downloading again."""

import hashlib
import logging
import posixpath
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import date
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.config import get_shuffle_partitions
from wakeline.operators.joins import broadcast_if_small
from wakeline.sources import archives
from wakeline.sources.archives import (
    DOWNLOAD_SCHEMA,
    VOLUME,
    ArchiveServer,
    contents,
    fault_of,
    member_names,
)
from wakeline.sources.days import chunk_days, collect_distinct_days, is_in_days
from wakeline.sources.files import Folder, TemporaryFolder
from wakeline.sources.published import OverwriteTable
from wakeline.sources.scratch import scratch_scope, stage
from wakeline.sources.task_files import CHUNK_BYTES, ExecutorFolder

log = logging.getLogger(__name__)

_FILE_SCHEMA = (
    "file_kind string, file_name string, size_bytes bigint, sha256 string, path string"
)
_RECEIVED_SCHEMA = f"{DOWNLOAD_SCHEMA}, fault string, {_FILE_SCHEMA}, draft string"
_PENDING_SCHEMA = "file_date date, volume_id bigint, fault string"
_MAX_FILE_NAME_LENGTH = 200


class ArchiveStore:
    """Stores each volume's zip and members under `files`, with a file `catalog` and a table of `pending` volumes.

    Tasks write each download to a staging file as it arrives and extract it from there. The files from a volume's
    earliest usable download are renamed to their final paths before being added to the catalog.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.files = ExecutorFolder(Folder(spark, folder).uri)
        self.catalog = OverwriteTable(
            spark,
            f"{folder}/catalog",
            "file_date",
            schema=f"{DOWNLOAD_SCHEMA}, {_FILE_SCHEMA}",
        )
        self.pending = OverwriteTable(
            spark, f"{folder}/pending", "file_date", schema=_PENDING_SCHEMA
        )

    def keep(self, downloads: DataFrame) -> None:
        """Store volumes missing from the catalog. Those with no usable download are logged without failing the job."""
        for days in chunk_days(
            self.spark, collect_distinct_days(downloads, "file_date")
        ):
            with scratch_scope(), TemporaryFolder(
                self.spark, self.folder, "_arriving"
            ) as staging_folder:
                self._keep_days(
                    downloads.where(is_in_days("file_date", days)),
                    days,
                    posixpath.basename(staging_folder.path),
                )
        if fault_counts := dict(self.pending.read().groupBy("fault").count().collect()):
            log.warning(
                "Volumes that stay pending, by the fault of their last download: %s",
                fault_counts,
            )

    def serve(self, manifest: DataFrame) -> DataFrame:
        """Act as an `ArchiveServer`, returning the `location` of each stored zip for the manifest's days."""
        return self._as_downloads(
            self.catalog.read(collect_distinct_days(manifest, "file_date"))
        )

    def in_front_of(self, server: ArchiveServer) -> ArchiveServer:
        """Wrap `server` in a read-through cache that fetches and stores only missing or incomplete days."""

        def serve(manifest: DataFrame) -> DataFrame:
            complete_days = self.catalog.read().join(
                self.pending.read(), "file_date", "left_anti"
            )
            days_to_fetch = collect_distinct_days(
                manifest.join(complete_days, "file_date", "left_anti"), "file_date"
            )
            downloads = server(manifest.where(is_in_days("file_date", days_to_fetch)))
            self.keep(downloads)
            stored = self.serve(manifest)
            return stored.unionByName(
                downloads.join(stored, "download_id", "left_anti"),
                allowMissingColumns=True,
            )

        return serve

    def audit(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return the catalog, optionally filtered to `days`, with each file's `state`: intact, altered or missing.

        Tasks read each file in chunks and compare its size and checksum with those recorded when it was stored.
        """
        # Set the partition count explicitly, since Spark would size the job from the catalog rather than the files.
        catalog_entries = self.catalog.read(days).repartition(
            get_shuffle_partitions(self.spark), "path"
        )
        return catalog_entries.mapInArrow(
            partial(_with_integrity_state, self.files),
            f"{self.catalog.schema}, state string",
        )

    def repair(self, days: Iterable[date] | None = None) -> DataFrame:
        """Run `audit`, repair damaged volumes and return the audit results.

        A volume with a damaged file is removed from the catalog. If its zip is intact, it is immediately re-extracted
        and added back. Otherwise, or if the repair is interrupted, it stays pending as `damaged_in_store` and the
        next run downloads it.
        """
        self.catalog.recover()
        audit_results = stage(self.audit(days))
        damaged = audit_results.where("state != 'intact'").select(*VOLUME).distinct()
        if damaged_days := collect_distinct_days(damaged, "file_date"):
            log.warning(
                "%d volumes have damaged files, from %s to %s",
                damaged.count(),
                damaged_days[0],
                damaged_days[-1],
            )
            self.pending.upsert(
                damaged.withColumn("fault", F.lit("damaged_in_store")), VOLUME
            )
            intact_entries = self.catalog.read(damaged_days).join(
                damaged, list(VOLUME), "left_anti"
            )
            self.catalog.replace(intact_entries, damaged_days)
            self.keep(
                self._as_downloads(
                    audit_results.where("state = 'intact'").join(
                        damaged, list(VOLUME), "left_semi"
                    )
                )
            )
        return audit_results

    def _as_downloads(self, catalog_entries: DataFrame) -> DataFrame:
        location = F.concat(F.lit(f"{self.files.uri}/"), "path").alias("location")
        return catalog_entries.where("file_kind = 'archive'").select(
            *archives.DOWNLOAD, location
        )

    def _keep_days(self, downloads: DataFrame, days: list[date], drafts: str) -> None:
        stored = self.catalog.read_for_update(days)
        stored_volumes = stored.where("file_kind = 'archive'").select(*VOLUME)
        new_downloads = downloads.join(
            broadcast_if_small(stored_volumes, stored_volumes.count()),
            list(VOLUME),
            "left_anti",
        )
        stage_batches = partial(
            _stage_downloads,
            self.files,
            drafts,
            to_arrow_schema(StructType.fromDDL(_RECEIVED_SCHEMA)),
        )
        staged = stage(
            archives.with_sources(new_downloads).mapInArrow(
                stage_batches, _RECEIVED_SCHEMA
            )
        )

        selected = staged.join(
            archives.earliest_usable(staged), [*VOLUME, "download_id"], "left_semi"
        )
        published = selected.mapInArrow(
            partial(_publish_staged_files, self.files), selected.schema
        )
        catalog = self.catalog.replace(
            stored.unionByName(published.select(*stored.columns)), days
        )

        last_fault = F.max_by("fault", F.struct("fetched_at", "download_id")).alias(
            "fault"
        )
        attempts = staged.unionByName(
            self.pending.read_for_update(days), allowMissingColumns=True
        )
        pending_attempts = attempts.join(
            catalog.where(is_in_days("file_date", days)), list(VOLUME), "left_anti"
        )
        self.pending.replace(pending_attempts.groupBy(*VOLUME).agg(last_fault), days)


def _stage_downloads(
    files: ExecutorFolder,
    drafts: str,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            download | result
            for download, content in contents(batch)
            for result in _draft(
                files, f"{drafts}/{uuid.uuid4().hex}", download, content
            )
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _draft(
    files: ExecutorFolder, staging_path: str, download: dict, content: BinaryIO
) -> Iterator[dict]:
    """Stage and extract a download, yielding metadata for each file, or a `fault` if the download is unusable."""
    files.save(staging_path, content)
    volume_path = (
        f"files/file_date={download['file_date']}/volume_id={download['volume_id']}"
    )
    zip_name = download["member"].removesuffix(".csv") + ".zip"
    with files.open(staging_path) as stream:
        if fault := fault_of(download["http_status"], stream, download["member"]):
            yield {"fault": fault}
            return
        yield _get_file_metadata(files, staging_path) | {
            "file_kind": "archive",
            "file_name": zip_name,
            "path": f"{volume_path}/{zip_name}",
        }
        with zipfile.ZipFile(stream) as archive:
            for index, name in enumerate(member_names(archive)):
                with archive.open(name) as member:
                    files.save(f"{staging_path}-{index}", member)
                path = f"{volume_path}/members/{_sanitize_file_name(name)}"
                yield _get_file_metadata(files, f"{staging_path}-{index}") | {
                    "file_kind": "member",
                    "file_name": name,
                    "path": path,
                }


def _get_file_metadata(files: ExecutorFolder, path: str) -> dict:
    digest = hashlib.sha256()
    with files.open(path) as stream:
        while chunk := stream.read(min(CHUNK_BYTES, stream.size())):
            digest.update(chunk)
        return {
            "draft": path,
            "size_bytes": stream.size(),
            "sha256": digest.hexdigest(),
        }


def _with_integrity_state(
    files: ExecutorFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        states = [
            _check_file_integrity(files, **metadata)
            for metadata in batch.select(["path", "size_bytes", "sha256"]).to_pylist()
        ]
        yield batch.append_column("state", pa.array(states, pa.string()))


def _check_file_integrity(
    files: ExecutorFolder, path: str, size_bytes: int, sha256: str
) -> str:
    if not files.holds(path):
        return "missing"
    actual = _get_file_metadata(files, path)
    return (
        "intact"
        if (actual["size_bytes"], actual["sha256"]) == (size_bytes, sha256)
        else "altered"
    )


def _sanitize_file_name(member_name: str) -> str:
    """Return a unique file name for a zip member that prevents path traversal and is neither hidden nor too long."""
    encoded_name = quote(member_name, safe="")
    if encoded_name[:1].isalnum() and len(encoded_name) <= _MAX_FILE_NAME_LENGTH:
        return encoded_name
    return f"{hashlib.sha256(encoded_name.encode()).hexdigest()[:32]}+{encoded_name[-_MAX_FILE_NAME_LENGTH:]}"


def _publish_staged_files(
    files: ExecutorFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for staging_path, path in zip(
            batch["draft"].to_pylist(), batch["path"].to_pylist()
        ):
            files.publish(staging_path, path)
        yield batch
