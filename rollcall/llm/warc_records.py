"""Encode and decode WARC 1.1 records, each a separate gzip member to allow random access."""

import gzip
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from urllib.parse import quote

_LINE_END = b"\r\n"
_BLANK_LINE = 2 * _LINE_END
_VERSION = "WARC/1.1"
_DIGEST_LABEL = "sha256:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def encode_record(page: dict, compression: int) -> bytes:
    """Encode a page as a gzipped ``response`` record, or as a ``revisit`` without the payload."""
    is_revisit = page["record_type"] == "revisit"
    payload = b"" if is_revisit else page["payload"]
    block = _HTTP_HEADER_TEMPLATE % page["payload_bytes"] + _BLANK_LINE + payload
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": page["date"],
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda m: quote(m[0]), page["url"] or ""
        ),
        "WARC-Payload-Digest": _DIGEST_LABEL + page["payload_digest"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to_record"],
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    header = _LINE_END.join(line.encode() for line in lines)
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, compression, mtime=0
    )


def decode_record(member: bytes) -> dict:
    """Decode the fields and payload of one gzipped record, raising an error if it is corrupt."""
    header, _, body = gzip.decompress(member).partition(_BLANK_LINE)
    version, *lines = (line.decode() for line in header.split(_LINE_END))
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if version != _VERSION or body[length:] != _BLANK_LINE:
        raise ValueError("not a whole WARC 1.1 record")
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"] or None,
        "date": fields["WARC-Date"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload": body[:length].partition(_BLANK_LINE)[2],
    }


@dataclass
class ByteRange:
    """A contiguous byte range of a file, and the ``offset, length`` of the records it covers."""

    file: str
    start: int
    end: int
    records: list[tuple[int, int]] = field(default_factory=list)


def coalesce_ranges(
    locations: Iterable[tuple[str, int, int]], max_gap: int, max_bytes: int
) -> Iterator[ByteRange]:
    """Merge sorted ``file, offset, length`` locations into byte ranges to reduce read requests.

    A range can span gaps of up to ``max_gap`` bytes, and exceeds ``max_bytes`` only if it holds a
    single oversized record.
    """
    current = None
    for file, offset, length in locations:
        end = offset + length
        current = current or ByteRange(file, offset, end)
        if (
            file != current.file
            or offset - current.end > max_gap
            or end - current.start > max_bytes
        ):
            if current.records:
                yield current
            current = ByteRange(file, offset, end)
        current.end = end
        current.records.append((offset, length))
    if current:
        yield current
