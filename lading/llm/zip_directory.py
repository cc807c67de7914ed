"""Locate the members of a ZIP file using range reads, following PKWARE's APPNOTE 6.3."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Record layouts. Unused fields are skipped as padding.
_EOCD = struct.Struct("<4s4x2xHIIH")
_ZIP64_LOCATOR = struct.Struct("<4s4xQ4x")
_ZIP64_EOCD = struct.Struct("<4s28xQQQ")
_DIRECTORY_ENTRY = struct.Struct("<4s4xHH8xIIHHH8xI")
_LOCAL_HEADER = struct.Struct("<4s22xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_FIELD = 1
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_READ_BYTES = 2**18


class DamagedArchive(ValueError):
    """Raised when a file's contents don't match its format or its index."""


class Member(NamedTuple):
    name: str
    method: int
    stored_bytes: int
    header_offset: int


def list_members(file: pa.NativeFile) -> list[Member]:
    """Return the central directory entries, reading only the end of the file."""
    count, size, offset = _find_directory(file)
    directory = read_range(file, offset, size)
    members = []
    pos = 0
    for _ in range(count):
        flags, method, compressed_size, uncompressed_size, *lengths, header_offset = (
            _unpack(_DIRECTORY_ENTRY, b"PK\1\2", directory, pos)
        )
        name_pos = pos + _DIRECTORY_ENTRY.size
        extra_pos = name_pos + lengths[0]
        pos = name_pos + sum(lengths)
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise DamagedArchive(f"{name} is encrypted")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        _, compressed_size, header_offset = _resolve_zip64_values(
            (uncompressed_size, compressed_size, header_offset), extra
        )
        members.append(Member(name, method, compressed_size, header_offset))
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return a member's data offset. Its local header and directory entry may differ in length."""
    header = read_range(file, member.header_offset, _LOCAL_HEADER.size)
    return (
        member.header_offset
        + len(header)
        + sum(_unpack(_LOCAL_HEADER, b"PK\3\4", header))
    )


def stream_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield a member's decompressed content in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise DamagedArchive(
            f"{member.name} has the unknown compression {member.method}"
        )
    start = data_offset(file, member)
    end = start + member.stored_bytes
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for pos in range(start, end, _READ_BYTES):
        chunk = read_range(file, pos, min(_READ_BYTES, end - pos))
        yield decompressor.decompress(chunk) if member.method == DEFLATED else chunk


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    if offset < 0 or offset + length > file.size():
        raise DamagedArchive(
            f"Bytes {offset} to {offset + length} lie outside the file"
        )
    return file.read_at(length, offset)


def _find_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset."""
    length = min(file.size(), _ZIP64_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - length, length)
    pos = max(length - _EOCD.size + 1, 0)
    # The archive comment may also contain the signature, but only the real record ends at EOF.
    while length >= _EOCD.size and (pos := tail.rfind(b"PK\5\6", 0, pos + 3)) >= 0:
        *directory_info, comment_length = _unpack(_EOCD, b"PK\5\6", tail, pos)
        if pos + _EOCD.size + comment_length != length:
            continue
        locator = tail[max(pos - _ZIP64_LOCATOR.size, 0) : pos]
        if not locator.startswith(b"PK\6\7"):
            return tuple(directory_info)
        (offset,) = _unpack(_ZIP64_LOCATOR, b"PK\6\7", locator)
        return _unpack(
            _ZIP64_EOCD, b"PK\6\6", read_range(file, offset, _ZIP64_EOCD.size)
        )
    raise DamagedArchive("The file doesn't end with a ZIP directory")


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace 32-bit overflow sentinels with the values from the ZIP64 extra field, in order."""
    num_sentinels = values.count(_ZIP64_SENTINEL)
    pos = 0
    while num_sentinels and pos + 4 <= len(extra):
        header_id, length = struct.unpack_from("<HH", extra, pos)
        if (
            header_id == _ZIP64_FIELD
            and min(length, len(extra) - pos - 4) >= 8 * num_sentinels
        ):
            zip64_values = iter(
                struct.unpack_from(f"<{num_sentinels}Q", extra, pos + 4)
            )
            return tuple(
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            )
        pos += 4 + length
    return values


def _unpack(
    layout: struct.Struct, signature: bytes, data: bytes, offset: int = 0
) -> tuple[int, ...]:
    if len(data) < offset + layout.size or not data.startswith(signature, offset):
        raise DamagedArchive(f"Expected a ZIP record that begins with {signature!r}")
    return layout.unpack_from(data, offset)[1:]
