"""ZIP packages of stored members: written as a stream, read by ranges.

The members are not compressed by the package, so any part of one can be read where it lies.  All
sizes and offsets are written in the 64-bit form, and sizes follow a member's data, so that neither
a member nor the package is ever held in memory.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

ReadAt = Callable[[int, int], bytes]  # (size, offset) -> bytes

_LOCAL, _DESCRIPTOR, _ENTRY = b"PK\x03\x04", b"PK\x07\x08", b"PK\x01\x02"
_END64, _LOCATOR, _END = b"PK\x06\x06", b"PK\x06\x07", b"PK\x05\x06"
_VERSION, _STREAMED, _STORED, _DATE = 45, 0x0808, 0, 0x21  # sizes after the data, names in UTF-8; 1 January 1980
_NEXT_FIELD = 0xFFFFFFFF  # the value stands in the 64-bit field
#: The end record is 22 bytes and a comment of at most 65,535, and the locator's 20 bytes come before it.
_TAIL = 22 + 65_535 + 20


class PackageStream:
    """Bytes of a package, piece by piece: start_member, data, end_member, and close at the end."""

    def __init__(self):
        self.at, self.entries = 0, []

    def _count(self, piece: bytes) -> bytes:
        self.at += len(piece)
        return piece

    def start_member(self, name: str) -> bytes:
        self.name, self.offset, self.size, self.crc = name.encode("utf-8"), self.at, 0, 0
        sizes = struct.pack("<HHQQ", 1, 16, 0, 0)
        return self._count(_LOCAL + struct.pack("<5HIIIHH", _VERSION, _STREAMED, _STORED, 0, _DATE, 0, _NEXT_FIELD,
                                                _NEXT_FIELD, len(self.name), len(sizes)) + self.name + sizes)

    def data(self, piece: bytes) -> bytes:
        self.size, self.crc = self.size + len(piece), zlib.crc32(piece, self.crc)
        return self._count(piece)

    def end_member(self) -> bytes:
        sizes = struct.pack("<HHQQQ", 1, 24, self.size, self.size, self.offset)
        self.entries.append(_ENTRY + struct.pack(
            "<6HIIIHHHHHII", _VERSION, _VERSION, _STREAMED, _STORED, 0, _DATE, self.crc, _NEXT_FIELD, _NEXT_FIELD,
            len(self.name), len(sizes), 0, 0, 0, 0, _NEXT_FIELD) + self.name + sizes)
        return self._count(_DESCRIPTOR + struct.pack("<IQQ", self.crc, self.size, self.size))

    def close(self, comment: bytes = b"") -> bytes:
        directory, start, n = b"".join(self.entries), self.at, len(self.entries)
        end64 = _END64 + struct.pack("<QHHIIQQQQ", 44, _VERSION, _VERSION, 0, 0, n, n, len(directory), start)
        locator = _LOCATOR + struct.pack("<IQI", 0, start + len(directory), 1)
        end = _END + struct.pack("<HHHHIIH", 0, 0, 0xFFFF, 0xFFFF, _NEXT_FIELD, _NEXT_FIELD, len(comment)) + comment
        return self._count(directory + end64 + locator + end)


@dataclass(frozen=True)
class Member:
    name: str
    stored: bool
    header_at: int
    size: int

    def data_at(self, read_at: ReadAt) -> int:
        """Where the data begins; the header before it has a name and extra fields of its own lengths."""
        header = read_at(30, self.header_at)
        if header[:4] != _LOCAL:
            raise ValueError(f"no member header for {self.name}")
        return self.header_at + 30 + sum(struct.unpack("<HH", header[26:30]))


def _directory_place(read_at: ReadAt, length: int) -> tuple[int, int]:
    """(offset, size) of the central directory, from the end record or its 64-bit form."""
    tail_at = max(0, length - _TAIL)
    tail = read_at(length - tail_at, tail_at)
    end = tail.rfind(_END)
    while end >= 0 and (end + 22 > len(tail)
                        or end + 22 + int.from_bytes(tail[end + 20:end + 22], "little") != len(tail)):
        end = tail.rfind(_END, 0, end)  # a comment may hold the signature
    if end < 0:
        raise ValueError("not a ZIP package: no end record")
    size, offset = struct.unpack("<II", tail[end + 12:end + 20])
    if end >= 20 and tail[end - 20:end - 16] == _LOCATOR:
        record = read_at(56, struct.unpack("<Q", tail[end - 12:end - 4])[0])
        if record[:4] != _END64:
            raise ValueError("no 64-bit end record where its locator points")
        size, offset = struct.unpack("<QQ", record[40:56])
    return offset, size


def _wide_fields(extra: bytes, *values: int) -> list[int]:
    """The values, those that did not fit into 32 bits taken from the 64-bit field in turn."""
    wide, at = b"", 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack("<HH", extra[at:at + 4])
        if kind == 1:
            wide = extra[at + 4:at + 4 + size]
        at += 4 + size
    out = []
    for value in values:
        if value == _NEXT_FIELD and len(wide) >= 8:
            value, wide = int.from_bytes(wide[:8], "little"), wide[8:]
        out.append(value)
    return out


def members(read_at: ReadAt, length: int) -> Iterator[Member]:
    """The members of a package of ``length`` bytes, as its central directory lists them."""
    offset, size = _directory_place(read_at, length)
    directory, at = read_at(size, offset), 0
    while at < len(directory):
        if directory[at:at + 4] != _ENTRY:
            raise ValueError("damaged central directory")
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, full, name, extra, comment = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        header_at, = struct.unpack("<I", directory[at + 42:at + 46])
        text, rest = at + 46, at + 46 + name
        full, packed, header_at = _wide_fields(directory[rest:rest + extra], full, packed, header_at)
        yield Member(directory[text:rest].decode("utf-8", "replace"), method == _STORED, header_at, packed)
        at = rest + extra + comment
