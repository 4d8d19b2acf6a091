"""Serialize and parse WARC 1.1 (ISO 28500) records. Each is a separate gzip member to allow random access."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Mapping
from typing import Any
from urllib.parse import quote

COMPRESSION_LEVEL = 4

_GZIP_WBITS = 31
_NULL_URL_PLACEHOLDER = "about:invalid"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DOUBLE_CRLF = b"\r\n\r\n"


class CorruptRecordError(ValueError):
    pass


def gzip_member(data: bytes) -> bytes:
    return zlib.compress(data, COMPRESSION_LEVEL, _GZIP_WBITS)


def gunzip_member(member: bytes) -> bytes:
    try:
        return zlib.decompress(member, _GZIP_WBITS)
    except zlib.error as error:
        raise CorruptRecordError("a gzip member is damaged") from error


def build_warcinfo_record(stem: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(stem, date),
        "WARC-Date": date,
    }
    block = b"software: tunemart\r\nformat: WARC File Format 1.1\r\n"
    return _build_record(fields | {"Content-Type": "application/warc-fields"}, block)


def build_capture_record(
    page: Mapping[str, Any], original: Mapping[str, Any] | None, payload: bytes
) -> bytes:
    """Build a response record, or a revisit record referencing `original` if given.

    `page` and `original` both contain ``page_id``, ``url``, ``date`` and ``key``.
    """
    digest = hashlib.sha1(payload).digest()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(*page.values(), digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if not original:
        return _build_record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(*original.values(), digest),
        "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
        "WARC-Refers-To-Date": original["date"],
        "WARC-Refers-To-Page-ID": original["page_id"],
        "WARC-Refers-To-Index-Key": original["key"],
    }
    return _build_record(fields | revisit_fields, http_headers)


def parse_capture(member: bytes) -> dict[str, Any]:
    """Parse a response or revisit record. Response payloads are validated against their length and digest."""
    warc_headers, _, body = gunzip_member(member).partition(_DOUBLE_CRLF)
    fields = _fields(warc_headers)
    http_headers, _, payload = body[: int(fields["content-length"])].partition(
        _DOUBLE_CRLF
    )
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    payload_size = int(_fields(http_headers)["content-length"])
    is_response = fields["warc-type"] == "response"
    if is_response and (len(payload), hashlib.sha1(payload).digest()) != (
        payload_size,
        digest,
    ):
        raise CorruptRecordError(
            f"the payload of {fields['warc-record-id']} does not match its headers"
        )
    page_id, refers_to = (
        fields.get(name) for name in ("warc-page-id", "warc-refers-to-page-id")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": _get_url_field(fields, "warc-target-uri"),
        "date": fields["warc-date"],
        "record_type": fields["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "refers_to_url": _get_url_field(fields, "warc-refers-to-target-uri"),
        "refers_to_key": fields.get("warc-refers-to-index-key"),
        "refers_to_date": fields.get("warc-refers-to-date"),
        "payload_bytes": payload_size,
        "payload_digest": digest.hex(),
        "payload": payload if is_response else None,
    }


def _build_record(fields: Mapping[str, Any], block: bytes) -> bytes:
    return gzip_member(
        _format_headers("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _DOUBLE_CRLF
    )


def _format_headers(start_line: str, fields: Mapping[str, Any]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _DOUBLE_CRLF


def _fields(headers: bytes) -> dict[str, str]:
    lines = (line.partition(": ") for line in headers.decode().split("\r\n")[1:])
    return {name.lower(): value for name, _, value in lines}


def _get_url_field(fields: Mapping[str, str], name: str) -> str | None:
    return None if fields.get(name) == _NULL_URL_PLACEHOLDER else fields.get(name)


def _make_record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _escape_header_url(url: str | None) -> str:
    """Percent-encode spaces and control characters to prevent header injection."""
    return (
        _NULL_URL_PLACEHOLDER
        if url is None
        else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    )
