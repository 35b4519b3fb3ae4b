"""Tests for the web archive. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import rows
from tonemill.llm import queries
from tonemill.llm.capture_index import CaptureIndex, url_key
from tonemill.llm.warc_records import (
    CorruptRecordError,
    Page,
    Record,
    build_capture_record,
)
from tonemill.llm.web_archive import ArchiveSettings, WebArchive
from tonemill.runtime import create_small_dataframe

NOON = datetime(2025, 1, 1, 12, tzinfo=timezone.utc)
URLS = [
    None,
    "",
    "http://a.example.org/x",
    "https://example.org/é\r\nA: b",
    "http://example.net/",
]
BODIES = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n\r\n", "long " * 500_000]
PAGES = [
    (k, URLS[k % 5], BODIES[k] if k < len(BODIES) else f"page {k % 7}")
    for k in range(60)
]


def expected_records(pages, min_bytes=0):
    payloads = [(page_id, (body or "").encode()) for page_id, _, body in pages]
    max_id_by_payload = {
        payload: k
        for k, payload in sorted(pair for pair in payloads if pair[0] is not None)
    }
    for page_id, payload in payloads:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = (
            page_id is not None
            and page_id < max_id_by_payload[payload]
            and len(payload) >= min_bytes
        )
        type_and_reference = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        yield page_id, payload, digest, *type_and_reference


def records(captures_df):
    return rows(
        captures_df, "page_id", "payload", "payload_digest", "record_type", "refers_to"
    )


def build_archive(spark, archive_dir, pages, **settings):
    df = create_small_dataframe(spark, pages, queries.SCHEMAS["pages"]).repartition(3)
    archive = WebArchive(spark, str(archive_dir))
    archive.write(
        with_conflicting_columns(df, "payload content key"),
        NOON,
        ArchiveSettings(**settings),
    )
    return archive


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    return build_archive(
        spark, archive_dir, PAGES, file_bytes=3_000, index_block_lines=4
    )


def test_pages_round_trip_despite_partial_file_from_failed_task(archive):
    Path(archive.folder, "warc", "left-behind.warc.gz.part").write_bytes(
        b"\x1f\x8b cut off"
    )
    assert records(archive.read()) == list(expected_records(PAGES))


def test_writes_standard_gzipped_warc_with_deduplicated_payloads(archive):
    file_contents = [
        gzip.decompress(p.read_bytes())
        for p in Path(archive.folder, "warc").glob("*.gz")
    ]
    assert len(file_contents) > 3
    assert all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        for content in file_contents
    )
    assert b"".join(file_contents).count(b"page 3") == 1


def test_fetches_captures_by_page_url_and_site(spark, archive):
    def fetch_page_ids(fetch, *lookup_rows):
        captures_df = fetch(
            create_small_dataframe(spark, lookup_rows, "page_id long, url string")
        )
        return [k for (k,) in rows(captures_df, "page_id")]

    assert fetch_page_ids(
        archive.fetch, (2, URLS[2]), (2, URLS[2]), (5, None), (4, URLS[2])
    ) == [2, 5]
    assert fetch_page_ids(
        archive.fetch_urls, (0, "HTTPS://www.example.net:443#top")
    ) == list(range(4, 60, 5))
    assert fetch_page_ids(
        archive.fetch_under, (0, "a.example.org"), (0, "zzz")
    ) == list(range(2, 60, 5))


def test_handles_null_ids_duplicate_rows_and_small_payloads(spark, tmp_path):
    pages = [(None, "u", "same"), (1, "u", "same"), (1, "u", "same"), (2, "v", "same")]
    pages += [(2, "v", "same"), (3, "u", "no"), (4, "u", "no")]
    captures_df = build_archive(spark, tmp_path, pages, min_revisit_bytes=3).read()
    assert records(captures_df) == list(expected_records(pages, min_bytes=3))


def test_empty_archive_has_no_captures(spark, tmp_path):
    assert records(build_archive(spark, tmp_path, []).read()) == []


def test_index_lookup_reads_only_required_blocks(spark, tmp_path):
    index = CaptureIndex(spark, str(tmp_path))
    entries = [(f"k{n // 3:03}", str(n)) for n in range(300)]
    index.write(
        create_small_dataframe(spark, entries, "key string, value string"),
        block_lines=4,
    )
    first_shard = spark.read.parquet(f"{tmp_path}/shards").orderBy("first_key").first()
    # Corrupt the first block, which the lookup should never read.
    with open(tmp_path / "blocks" / first_shard.file, "r+b") as shard_file:
        shard_file.write(b"broken")
    matches_df = index.look_up(
        create_small_dataframe(spark, [("k05",), ("k0995",), (None,)], "prefix string")
    )
    assert rows(matches_df, "key", "value") == entries[150:180]


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "https://me@WWW.News.Example.org:443/A?c=2&b=1#top": "org,example,news)/a?b=1&c=2",
        "http://example.org:8080": "org,example:8080)/",
        "example.org/é \n": "org,example)/%c3%a9%20%0a",
        None: ")/",
    }
    df = create_small_dataframe(spark, [(url,) for url in expected_keys], "url string")
    assert dict(df.select("url", url_key(col("url"))).collect()) == expected_keys


def test_rejects_modified_or_truncated_record():
    content = build_capture_record(
        Page(1, "u"), b"payload", "2025-01-01T12:00:00Z", None
    ).to_bytes()
    modified_record = Record.parse(content.replace(b"payload\r", b"paylord\r"))
    with pytest.raises(CorruptRecordError):
        modified_record.payload_for(modified_record)
    with pytest.raises(CorruptRecordError):
        Record.parse(content[:-6])


def test_archived_pages_query_returns_all_sample_pages(spark, sample_tables):
    expected = expected_records(rows(queries.table(spark, sample_tables, "pages")))
    expected_with_sizes = [
        (page_id, len(payload), *rest) for page_id, payload, *rest in expected
    ]
    assert rows(queries.archived_pages(spark, sample_tables)) == expected_with_sizes
