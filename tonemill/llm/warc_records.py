"""Build and parse WARC 1.1 records for captured pages: responses and identical-payload revisits."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

from tonemill.errors import TonemillError

# Profile URI defined by the WARC standard for a revisit with an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PAGE_ID_HEADER = "Tonemill-Page-ID"
_BLANK_LINE = b"\r\n\r\n"


class CorruptRecordError(TonemillError):
    """Raised when a record is malformed or its content does not match its headers."""


class Page(NamedTuple):
    """The id and URL of a captured page. Either may be None."""

    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        """The URL, percent-encoded for use in a header."""
        return quote(self.url or "about:blank", safe=string.punctuation)

    def record_id(self, digest: str, date: str) -> str:
        name = f"{self.uri} {self.page_id} {digest} {date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


class Record(NamedTuple):
    """A WARC record's header fields and content block."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, content: bytes) -> Record:
        header, _, body = content.partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = {
            name: value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = int(fields.pop("Content-Length", 0))
        if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
            raise CorruptRecordError(f"no whole WARC record: {content[:80]!r}")
        return cls(fields, body[:length])

    def to_bytes(self) -> bytes:
        fields = self.fields | {"Content-Length": len(self.block)}
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        )
        return b"".join([header.encode(), _BLANK_LINE, self.block, _BLANK_LINE])

    @property
    def page_id(self) -> int | None:
        return (
            int(self.fields[_PAGE_ID_HEADER])
            if _PAGE_ID_HEADER in self.fields
            else None
        )

    def payload_for(self, capture: Record) -> bytes:
        """Return this response's payload after verifying its id and digest against ``capture``."""
        payload = self.block.partition(_BLANK_LINE)[2]
        capture_id = capture.fields["WARC-Record-ID"]
        ids_match = (
            capture.fields.get("WARC-Refers-To", capture_id)
            == self.fields["WARC-Record-ID"]
        )
        if (
            not ids_match
            or payload_digest(payload) != capture.fields["WARC-Payload-Digest"]
        ):
            raise CorruptRecordError(
                f"the payload of {capture_id} is not the one that was captured"
            )
        return payload


def payload_digest(payload: bytes) -> str:
    """Return the conventional WARC digest: base32-encoded SHA-1 with a ``sha1:`` prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_warcinfo_record(file_name: str, date: str) -> Record:
    """Build the warcinfo record that starts and describes a WARC file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, file_name).urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: tonemill\r\nformat: WARC File Format 1.1\r\n")


def build_capture_record(
    page: Page, payload: bytes, date: str, original: Page | None
) -> Record:
    """Build a response record with the payload, or a revisit referring to ``original`` if given."""
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
    }
    if page.page_id is not None:
        fields[_PAGE_ID_HEADER] = str(page.page_id)
    if original:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = original.record_id(digest, date)
        fields["WARC-Refers-To-Target-URI"] = original.uri
        fields["WARC-Refers-To-Date"] = date
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    return Record(
        fields,
        http_header % len(payload) + _BLANK_LINE + (b"" if original else payload),
    )
