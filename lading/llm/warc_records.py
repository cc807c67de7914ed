"""Read and write individual WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

import json
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from urllib.parse import quote

from lading.llm.zip_directory import DamagedArchive

# WARC extension field that stores the page's key.
PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 1


def write_record(page: Mapping, date: str) -> bytes:
    """Return a gzipped response record, or a revisit if an ``original`` has the same payload."""
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, page["digest"])
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original)
        fields["WARC-Refers-To-Date"] = date
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["bytes"],
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    record = (
        _format_headers("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Parse a record into WARC fields, HTTP headers (both keyed by lowercase name) and payload."""
    try:
        record = (
            zlib.decompress(data, _GZIP_WBITS) if data.startswith(b"\x1f\x8b") else data
        )
    except zlib.error as error:
        raise DamagedArchive(f"A record can't be decompressed: {error}") from error
    warc_header, _, rest = record.partition(_BLANK_LINE)
    fields = _parse_headers(warc_header)
    length = fields.get("content-length", "")
    if (
        not warc_header.startswith(b"WARC/")
        or not length.isdecimal()
        or int(length) > len(rest)
    ):
        raise DamagedArchive("The index doesn't point to a whole WARC record")
    block = rest[: int(length)]
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, {}, block
    http_headers, _, payload = block.partition(_BLANK_LINE)
    return fields, _parse_headers(http_headers), payload


def format_index_line(
    page: Mapping, date: str, filename: str, offset: int, length: int
) -> str:
    url = _target_uri(page)
    entry = {
        "url": url,
        "mime": "warc/revisit" if page["original"] else "text/html",
        "status": 200,
        "digest": f"sha1:{page['digest']}",
        "filename": filename,
        "offset": offset,
        "length": length,
    }
    return f"{_surt_key(url)} {re.sub(r'\D', '', date)} {json.dumps(entry)}\n"


def parse_index_entries(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Yield the parsed JSON of each CDXJ index line, skipping metadata lines starting with '!'."""
    buffer = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, buffer = (buffer + chunk).split(b"\n")
        for line in lines:
            if line.strip() and not line.startswith(b"!"):
                yield json.loads(line.split(b" ", 2)[-1])


def gunzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WBITS)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise DamagedArchive("A compressed index ends too early")


def _format_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}


def _target_uri(page: Mapping) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _record_id(page: Mapping, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page["page_id"]} {digest} {page["url"]}').urn}>"


def _surt_key(url: str) -> str:
    """Return the URL in SURT form (host reversed), the sort key of web archive indexes."""
    host, _, path = url.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"
