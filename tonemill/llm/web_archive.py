"""Store web pages as WARC files with a capture index and deduplicated payloads."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    octet_length,
    sha2,
    shiftright,
    struct,
    to_json,
    unhex,
    when,
)

from tonemill.llm.block_files import BlockReader, BlockWriter
from tonemill.llm.capture_index import CaptureIndex, url_key
from tonemill.llm.frames import map_rows
from tonemill.llm.warc_records import (
    Page,
    Record,
    build_capture_record,
    build_warcinfo_record,
)
from tonemill.runtime import broadcast_if_small, materialise

_LOCATION_SCHEMA = "file string, offset long, length long"
_INDEX_ENTRY_SCHEMA = (
    f"record struct<{_LOCATION_SCHEMA}>, response struct<{_LOCATION_SCHEMA}>"
)
_WRITTEN_RECORD_SCHEMA = f"content binary, page_id long, url string, is_revisit boolean, record struct<{_LOCATION_SCHEMA}>"
_CAPTURE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long,"
    " payload_digest string, payload binary"
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Archive write options.

    Payloads of at least ``min_revisit_bytes`` are deduplicated. Files roll over at ``file_bytes``.
    """

    min_revisit_bytes: int = 0
    file_bytes: int = 1 << 30
    index_block_lines: int = 1_000


@dataclass(frozen=True)
class WebArchive:
    """A WARC archive in a directory accessible to both Spark and PyArrow on every executor.

    Reads return one row per capture: page_id, url (percent-encoded; ``about:blank`` if missing),
    record_type, refers_to (page id of a revisit's response), payload_digest and the full, verified
    payload.
    """

    spark: SparkSession
    folder: str

    @property
    def index(self) -> CaptureIndex:
        return CaptureIndex(self.spark, f"{self.folder}/index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        settings: ArchiveSettings = ArchiveSettings(),
    ) -> None:
        """Write a new archive with one record for each row (page_id, url, html).

        Among pages with identical payloads, the one with the largest id is written as the response
        and the rest as revisits. Null html becomes an empty payload, a page with a null id is
        always a response, and duplicate rows yield duplicate records. Other columns are ignored.
        """
        date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        warc_dir = f"{self.folder}/warc"

        def write_records(rows: Iterator[tuple]) -> Iterator[tuple]:
            for first_row in rows:
                with BlockWriter(warc_dir, ".warc.gz") as writer:
                    writer.append(build_warcinfo_record(writer.name, date).to_bytes())
                    for content_hash, page_id, url, payload, original in chain(
                        [first_row], rows
                    ):
                        refers_to = Page(**original) if original else None
                        record = build_capture_record(
                            Page(page_id, url), payload, date, refers_to
                        )
                        location = (writer.name, *writer.append(record.to_bytes()))
                        yield content_hash, page_id, url, refers_to is not None, location
                        if writer.size >= settings.file_bytes:
                            break

        captures = _with_revisit_targets(pages, settings.min_revisit_bytes)
        records = materialise(
            map_rows(captures, write_records, _WRITTEN_RECORD_SCHEMA), "records"
        )
        self.index.write(_build_index_entries(records), settings.index_block_lines)

    def fetch(self, pages: DataFrame) -> DataFrame:
        """Return the captures for each distinct (page_id, url), omitting unmatched pages."""
        return self._captures(pages.select(_capture_key().alias("prefix")))

    def fetch_urls(self, urls: DataFrame) -> DataFrame:
        """Return all captures that have the same URL key as an input ``url``."""
        return self._captures(
            urls.select(concat(url_key("url"), lit("#")).alias("prefix"))
        )

    def fetch_under(self, urls: DataFrame) -> DataFrame:
        """Return all captures under each ``url`` prefix, such as a site's home page."""
        return self._captures(urls.select(url_key("url").alias("prefix")))

    def read(self) -> DataFrame:
        """Return all captures in the archive."""
        return self._captures(self.spark.range(1).select(lit("").alias("prefix")))

    def _captures(self, prefixes: DataFrame) -> DataFrame:
        warc_dir = f"{self.folder}/warc"

        def read_records(rows: Iterator[tuple]) -> Iterator[tuple]:
            with BlockReader(warc_dir) as record_reader, BlockReader(
                warc_dir
            ) as response_reader:
                for location, response_location in rows:
                    record = response = Record.parse(
                        record_reader.read(*location.values())
                    )
                    if response_location:
                        response = Record.parse(
                            response_reader.read(*response_location.values())
                        )
                    yield (
                        record.page_id,
                        record.fields["WARC-Target-URI"],
                        record.fields["WARC-Type"],
                        response.page_id if response_location else None,
                        record.fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                        response.payload_for(record),
                    )

        entries = self.index.look_up(prefixes).select(
            from_json("value", _INDEX_ENTRY_SCHEMA).alias("entry")
        )
        locations = entries.select("entry.record", "entry.response")
        # Location rows are much smaller than the records they point to, so set the partition
        # count explicitly to stop Spark from coalescing partitions by size.
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        clustered = locations.repartition(
            n_partitions, "record.file", shiftright("record.offset", 20)
        )
        return map_rows(
            clustered.sortWithinPartitions("record"), read_records, _CAPTURE_SCHEMA
        )


def _capture_key() -> Column:
    """Build the index key, including the page id so that one URL's captures can span shards."""
    page_id = coalesce(col("page_id").cast("string"), lit(""))
    return concat(url_key("url"), lit("#"), page_id, lit("#"))


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return (content, page_id, url, payload, original), where original is a revisit's target page.

    Duplicate payloads are detected with SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    captures = pages.select(col("page_id").cast("long"), "url", payload)
    captures = captures.withColumn("content", unhex(sha2("payload", 256)))
    last_page = F.max(struct("page_id", "url")).alias("last")
    candidates = captures.where(octet_length("payload") >= min_revisit_bytes)
    duplicates = candidates.groupBy("content").agg(
        last_page, F.min("page_id").alias("first")
    )
    duplicates = duplicates.where(col("first") < col("last.page_id")).select(
        "content",
        col("last.page_id").alias("last_id"),
        col("last.url").alias("last_url"),
    )
    duplicates = broadcast_if_small(materialise(duplicates, "repeated"))
    joined = captures.join(duplicates, "content", "left")
    original = struct(col("last_id").alias("page_id"), col("last_url").alias("url"))
    original = when(col("page_id") < col("last_id"), original).alias("original")
    return joined.select("content", "page_id", "url", "payload", original)


def _build_index_entries(records: DataFrame) -> DataFrame:
    """Map each record's key to its location and, for a revisit, the location of its response."""
    responses = records.where(~col("is_revisit")).groupBy("content")
    last_response = F.max(struct("page_id", "url", "record"))
    responses = responses.agg(last_response["record"].alias("response"))
    revisits = records.where("is_revisit").join(
        materialise(responses, "responses"), "content"
    )
    entries = records.where(~col("is_revisit")).unionByName(
        revisits, allowMissingColumns=True
    )
    value = to_json(struct("record", "response"))
    return entries.select(_capture_key().alias("key"), value.alias("value"))
