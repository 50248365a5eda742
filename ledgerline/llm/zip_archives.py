"""Reading members of a ZIP archive by ranges, from its directories alone."""

from __future__ import annotations

import struct
from collections.abc import Callable
from dataclasses import dataclass

_END, _END64, _LOCATOR64, _ENTRY, _LOCAL = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02", b"PK\x03\x04"
_FULL16, _FULL32 = 0xFFFF, 0xFFFFFFFF


@dataclass(frozen=True)
class Member:
    """A file in the archive; ``method`` 0 means stored as it is."""

    name: str
    method: int
    size: int
    packed_size: int
    header: int


class ZipArchive:
    """An archive behind ``read_at(offset, length)``, which may be a file, a buffer or a remote object.

    Only the directories and the ranges asked for are read. ZIP64 records and fields are
    followed where the plain ones are full.
    """

    def __init__(self, read_at: Callable[[int, int], bytes], length: int):
        self.read_at = read_at
        tail_at = max(0, length - 22 - _FULL16)
        tail = read_at(tail_at, length - tail_at)
        end = tail.rfind(_END)
        while end >= 0 and len(tail) - end >= 22 and end + 22 + struct.unpack_from("<H", tail, end + 20)[0] != len(tail):
            end = tail.rfind(_END, 0, end)
        if end < 0 or len(tail) - end < 22:
            raise ValueError("not a ZIP archive: no end of central directory")
        count, size, start = struct.unpack_from("<HII", tail, end + 10)
        if count == _FULL16 or size == _FULL32 or start == _FULL32:
            locator = read_at(tail_at + end - 20, 20)
            if locator[:4] != _LOCATOR64:
                raise ValueError("damaged ZIP archive: no ZIP64 locator")
            record = read_at(struct.unpack_from("<Q", locator, 8)[0], 56)
            if record[:4] != _END64:
                raise ValueError("damaged ZIP archive: no ZIP64 end of central directory")
            count, size, start = struct.unpack_from("<QQQ", record, 32)
        self.members = {m.name: m for m in self._entries(read_at(start, size), count)}

    @staticmethod
    def _entries(directory: bytes, count: int):
        at = 0
        for _ in range(count):
            if directory[at:at + 4] != _ENTRY:
                raise ValueError("damaged ZIP archive: bad central directory")
            method, = struct.unpack_from("<H", directory, at + 10)
            packed, size, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
            header, = struct.unpack_from("<I", directory, at + 42)
            name = directory[at + 46:at + 46 + name_size].decode("utf-8", "replace")
            extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
            while len(extra) >= 4:
                kind, length = struct.unpack_from("<HH", extra)
                if kind == 1:  # ZIP64: the full fields only, in this order
                    wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                    size = next(wide) if size == _FULL32 else size
                    packed = next(wide) if packed == _FULL32 else packed
                    header = next(wide) if header == _FULL32 else header
                extra = extra[4 + length:]
            yield Member(name, method, size, packed, header)
            at += 46 + name_size + extra_size + comment_size

    def stored_at(self, name: str) -> int:
        """Where the bytes of a stored member begin."""
        member = self.members[name]
        if member.method:
            raise ValueError(f"{name} is compressed and can't be read by ranges")
        local = self.read_at(member.header, 30)
        if local[:4] != _LOCAL:
            raise ValueError("damaged ZIP archive: bad local header")
        return member.header + 30 + sum(struct.unpack_from("<HH", local, 26))

    def read(self, name: str) -> bytes:
        """A whole stored member."""
        return self.read_at(self.stored_at(name), self.members[name].size)
