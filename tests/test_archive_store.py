"""Tests that zip archives and their members are stored byte for byte. Corrupt and malicious archives are synthetic."""

import hashlib
import io
import random
import tracemalloc
import warnings
import zipfile
from functools import partial

import pyarrow.parquet as pq

from tests.support import (
    make_archive,
    assert_externally_readable,
    make_csv_line,
    collect_rows,
    stopped_at,
)
from tests.test_archives import make_downloads_df
from wakeline.plans.archive_store import ArchiveStore
from wakeline.schemas import PING_HEADER
from wakeline.sources.task_files import ExecutorFolder
from wakeline.sources.web import fetch_url

CSV_MEMBER = (
    "AIS_2024_01_15.csv",
    f"\N{BYTE ORDER MARK}{PING_HEADER}\r\n{make_csv_line()}\r\n".encode(),
)


def make_zip(*members):
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as zip_file:
        for name, data in members:
            zip_file.writestr(name, data)
    return buffer.getvalue()


def read_stored_files(store_dir):
    return {
        path: path.read_bytes()
        for path in (store_dir / "files").rglob("*")
        if path.is_file()
    }


def test_member_names_cannot_cause_path_traversal_or_collisions(spark, tmp_path):
    names = [
        "../../../../../up",
        f"{tmp_path}/abs",
        "..",
        "a",
        "a/b",
        "a%2Fb",
        "é" * 300,
        "AIS_2024_01_15.zip",
    ]
    members = {name: name.encode() for name in names} | dict(
        [CSV_MEMBER, ("empty", b"")]
    )
    payload = make_zip(("a", b"shadowed"), ("folder/", b""), *members.items())
    store_dir = tmp_path / "raw store"
    store = ArchiveStore(spark, str(store_dir))
    store.keep(make_downloads_df(spark, (1, 200, payload), (2, 200, payload)))

    catalog_rows = collect_rows(store.catalog.read(), "file_kind", "file_name", "path")
    expected = {
        store_dir / path: payload if kind == "archive" else members[name]
        for kind, name, path in catalog_rows
    }
    assert read_stored_files(store_dir) == expected and len(expected) == 2 * (
        len(members) + 1
    )
    assert list(tmp_path.iterdir()) == [store_dir]


def test_retry_rewrites_partial_files_and_skips_complete_files(spark, tmp_path):
    store = ArchiveStore(spark, str(tmp_path))
    downloads_df = make_downloads_df(spark, (1, 200, make_zip(CSV_MEMBER)))
    with stopped_at("catalog"):
        store.keep(downloads_df)
    original_files = read_stored_files(tmp_path)
    for path, data in original_files.items():
        path.write_bytes(data[:10])
    assert store.catalog.read().isEmpty() and len(original_files) == 2

    store.keep(downloads_df)
    mtimes = [path.stat().st_mtime_ns for path in original_files]
    store.keep(make_downloads_df(spark, (1, 200, make_archive(make_csv_line(7)))))
    assert (
        read_stored_files(tmp_path) == original_files
        and [path.stat().st_mtime_ns for path in original_files] == mtimes
    )
    assert_externally_readable(store.catalog)


def test_failed_volume_is_logged_and_stays_pending_until_download_succeeds(
    spark, tmp_path, caplog
):
    valid_zip = make_zip(CSV_MEMBER, ("notes.txt", b"intact"))
    attempts = [
        (1, 503, valid_zip),
        (2, 200, None),
        (3, 200, valid_zip.replace(b"intact", b"broken")),
        (4, 200, valid_zip),
    ]
    store = ArchiveStore(spark, str(tmp_path))
    store.keep(make_downloads_df(spark, *attempts))
    assert collect_rows(store.pending.read(), "volume_id", "fault") == [
        (1, "http_error"),
        (2, "broken_zip"),
        (3, "broken_zip"),
    ]
    assert "stay pending" in caplog.text and len(read_stored_files(tmp_path)) == 3

    store.keep(
        make_downloads_df(
            spark, *attempts, (1, 200, valid_zip), (1, 200, make_zip(CSV_MEMBER))
        ).filter("volume_id = 1")
    )
    assert collect_rows(store.pending.read(), "volume_id") == [(2,), (3,)]
    assert set(collect_rows(store.catalog.read(), "volume_id", "download_id")) == {
        (1, 4),
        (4, 3),
    }


def test_repair_reextracts_damaged_members_and_marks_corrupt_zip_for_redownload(
    spark, tmp_path
):
    payload = make_zip(CSV_MEMBER, ("../notes é.txt", b"intact"), ("empty", b""))
    store = ArchiveStore(spark, str(tmp_path))
    downloads_df = make_downloads_df(spark, *((n, 200, payload) for n in (1, 2, 3)))
    store.keep(downloads_df)
    catalog_rows = collect_rows(store.catalog.read(), "volume_id", "file_name", "path")
    original_files = read_stored_files(tmp_path)
    paths = {
        (volume_id, name): tmp_path / path for volume_id, name, path in catalog_rows
    }
    intact_mtime = paths[3, CSV_MEMBER[0]].stat().st_mtime_ns
    paths[1, "../notes é.txt"].write_bytes(b"rotten")
    paths[1, CSV_MEMBER[0]].unlink()
    paths[2, "AIS_2024_01_15.zip"].write_bytes(payload[:-1])

    damaged_files = collect_rows(
        store.repair().filter("state != 'intact'"), "volume_id", "file_name", "state"
    )
    assert damaged_files == [
        (1, "../notes é.txt", "altered"),
        (1, CSV_MEMBER[0], "missing"),
        (2, "AIS_2024_01_15.zip", "altered"),
    ]
    assert (
        collect_rows(store.audit(), "volume_id", "state")
        == [(1, "intact")] * 4 + [(3, "intact")] * 4
    )
    assert collect_rows(store.pending.read(), "volume_id", "fault") == [
        (2, "damaged_in_store")
    ]

    store.keep(downloads_df)
    assert (
        read_stored_files(tmp_path) == original_files
        and paths[3, CSV_MEMBER[0]].stat().st_mtime_ns == intact_mtime
    )
    assert (
        collect_rows(store.catalog.read(), "volume_id", "file_name", "path")
        == catalog_rows
        and store.pending.read().isEmpty()
    )


def test_download_is_streamed_with_bounded_memory(tmp_path):
    content = random.Random(0).randbytes(32 << 20)
    (tmp_path / "large.zip").write_bytes(content)
    save = partial(ExecutorFolder(tmp_path.as_uri()).save, "copy")
    tracemalloc.start()
    status, _ = fetch_url((tmp_path / "large.zip").as_uri(), receive=save)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        status == 200
        and peak_bytes < len(content) / 4
        and (tmp_path / "copy").read_bytes() == content
    )
