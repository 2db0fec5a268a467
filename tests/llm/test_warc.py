"""Tests that pages round-trip through WARC byte for byte and index lookups match a full scan. All pages are synthetic."""

import gzip
import hashlib
import random
from collections import Counter
from types import SimpleNamespace

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, count_rows, random_text, table
from tests.support import make_df
from wakeline.llm import queries
from wakeline.llm.capture_index import CaptureIndex
from wakeline.llm.urls import url_key
from wakeline.llm.warc import list_captures, read_captures, write_archives

PAGE_SCHEMA = "page_id int, url string, html string"
LONG_PATH = "http://long.example/" + "x" * 500


@pytest.mark.parametrize(
    ("url", "key"),
    [
        (
            "HTTPS://me@WWW.News.Example.com.:443/A?y=2&x=1#top",
            "com,example,news)/A?x=1&y=2",
        ),
        ("http://example.com:8080", "com,example:8080)/"),
        ("http://10.0.0.1/é b\r\n", "10.0.0.1)/%C3%A9%20b%0D%0A"),
        ("http://[::1]:81?a", "[::1]:81)/?a"),
        ("no url", "no%20url"),
        (None, "about:blank"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    rng = random.Random(0)
    crawl_dir = tmp_path_factory.mktemp("crawl")
    bodies = [
        *EDGE_CASE_TEXTS,
        "a" * 99,
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\n" * 9,
        *(random_text(30, i) for i in range(200)),
    ]
    hosts = ["a.example", "b.a.example", "a.example:81", "a-b.example", "ab.example"]
    urls = [f"http://{host}/{i}" for host in hosts for i in range(30)]
    urls += [
        None,
        "",
        "x\r\nWARC-Type: revisit",
        *(f"{LONG_PATH}{i}" for i in range(40)),
    ]
    urls += ["http://hot.example/"] * 90
    pages = [
        (page_id, rng.choice(urls), rng.choice(bodies))
        for page_id in rng.sample(range(-5, 900), 600)
    ]
    pages += [(1000 + i, urls[i], body) for i, body in enumerate(bodies[:12] * 2)]
    pages += [
        (None, urls[0], "é" * 50),
        (-9, urls[1], bodies[20]),
        (-9, urls[1], bodies[20]),
    ]
    pages_df = (
        make_df(spark, pages, PAGE_SCHEMA)
        .selectExpr("*", "1 AS payload", "2 AS digest")
        .coalesce(2)
    )
    archive_dir = str(crawl_dir / "web archives")
    files = write_archives(pages_df, archive_dir, file_bytes=50_000)
    index = CaptureIndex.build(
        list_captures(spark, archive_dir),
        str(crawl_dir / "index"),
        block_lines=7,
        shard_blocks=6,
    )
    return SimpleNamespace(
        pages=pages,
        given=pages_df,
        folder=crawl_dir,
        archives=archive_dir,
        files=files,
        index=index,
    )


def expected_records(pages):
    def nulls_last_key(page_id):
        return page_id is None, page_id or 0

    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            (other_id for other_id, _, other_html in pages if other_html == html),
            key=nulls_last_key,
        )
        is_revisit = len(payload) >= 100 and nulls_last_key(
            original_id
        ) < nulls_last_key(page_id)
        yield (
            (page_id, "revisit", original_id, payload)
            if is_revisit
            else (page_id, "response", None, payload)
        )


def test_all_pages_round_trip_through_index(crawl):
    records = read_captures(crawl.index.of_urls(crawl.given), crawl.archives)
    assert count_rows(
        records, "page_id", "record_type", "refers_to", "payload"
    ) == Counter(expected_records(crawl.pages))


def test_archives_are_standard_warc_with_deduplicated_payloads(crawl):
    files = list((crawl.folder / "web archives").iterdir())
    assert (
        sorted(path.name for path in files)
        == sorted(row.file for row in crawl.files.collect())
        and len(files) > 3
    )
    content = b"".join(gzip.decompress(path.read_bytes()) for path in files)
    type_counts = Counter()
    assert content.count("é".encode() * 50) == 1
    while content:
        header, _, content = content.partition(b"\r\n\r\n")
        fields = dict(
            line.split(": ", 1)
            for line in header.decode().removeprefix("WARC/1.1\r\n").split("\r\n")
        )
        type_counts[fields["WARC-Type"]] += 1
        content = content[int(fields["Content-Length"]) + 4 :]
    assert type_counts == Counter(
        record_type for _, record_type, *_ in expected_records(crawl.pages)
    )
    with pytest.raises(FileExistsError):
        write_archives(crawl.given, crawl.archives)


def test_url_and_domain_lookups_return_only_matching_captures(spark, crawl):
    lookup_urls = [
        "http://a.example/1",
        "http://hot.example/",
        f"{LONG_PATH}3",
        "http://absent.example/",
    ]
    lookup_df = make_df(
        spark,
        [(url.replace("http://", "https://www."),) for url in lookup_urls * 2],
        "url string",
    )
    url_counts = Counter((url,) for _, url, _ in crawl.pages if url)
    assert count_rows(crawl.index.of_urls(lookup_df), "url") == {
        url: count for url, count in url_counts.items() if url[0] in lookup_urls
    }
    domain_url_counts = {
        url: count for url, count in url_counts.items() if "a.example" in url[0]
    }
    assert count_rows(crawl.index.of_domain("A.example"), "url") == domain_url_counts


def test_lookup_reads_only_matching_block_and_record(spark, tmp_path):
    pages = make_df(
        spark,
        [
            (page_id, f"http://a.example/{page_id:03d}", str(page_id))
            for page_id in range(100)
        ],
        PAGE_SCHEMA,
    )
    write_archives(pages.coalesce(1), str(tmp_path / "warc"))
    index = CaptureIndex.build(
        list_captures(spark, str(tmp_path / "warc")),
        str(tmp_path / "index"),
        block_lines=10,
    )
    for path in tmp_path.rglob("*.gz"):
        # Deliberately corrupt the first half of each file so that a full scan would fail.
        content = path.read_bytes()
        path.write_bytes(bytes(len(content) // 2) + content[len(content) // 2 :])
    result = read_captures(
        index.of_urls(pages.filter("page_id = 95")), str(tmp_path / "warc")
    )
    assert count_rows(result, "page_id", "payload") == {(95, b"95"): 1}


def test_third_party_revisit_is_resolved_by_digest_alone(spark, tmp_path):
    def make_record(record_type, path, digest=None, payload=""):
        block = f"HTTP/1.1 200 OK\r\n\r\n{payload}"
        fields = [
            f"WARC-Type: {record_type}",
            f"WARC-Target-URI: http://a.example/{path}",
            f"Content-Length: {len(block)}",
        ]
        fields += [
            "WARC-Date: 2024-01-15T00:00:00Z",
            *[f"WARC-Payload-Digest: sha1:{digest}"] * bool(digest),
        ]
        return gzip.compress(
            "\r\n".join(["WARC/1.0", *fields, "", block, "", ""]).encode()
        )

    originals = [
        make_record("request", "a", "A"),
        make_record("response", "a", "A", "one"),
        make_record("response", "b", None, "two"),
    ]
    revisits = [
        make_record("revisit", "again", "A"),
        make_record("revisit", "lost", "B"),
        make_record("revisit", "blank"),
    ]
    for name, records in (("earlier", originals), ("later", revisits)):
        (tmp_path / f"{name}.warc.gz").write_bytes(b"".join(records))
    result = read_captures(list_captures(spark, str(tmp_path)), str(tmp_path))
    payloads = {"a": b"one", "b": b"two", "again": b"one", "lost": None, "blank": None}
    assert count_rows(result, "url", "payload") == {
        (f"http://a.example/{path}", data): 1 for path, data in payloads.items()
    }


def test_truncated_archive_raises_error(spark, crawl, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        next((crawl.folder / "web archives").iterdir()).read_bytes()[:-5]
    )
    with pytest.raises(Exception, match="ends within the record"):
        list_captures(spark, str(tmp_path))


def test_archived_pages_query_matches_reference_and_handles_empty_input(
    spark, tiny_dir, tmp_path
):
    pages = [
        (page["page_id"], page["url"], page["html"])
        for page in table(tiny_dir, "pages")
    ]
    expected = Counter(
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_id,
        )
        for page_id, record_type, original_id, payload in expected_records(pages)
    )
    assert count_rows(queries.archived_pages(spark, tiny_dir), "*") == expected
    make_df(spark, [], PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []
