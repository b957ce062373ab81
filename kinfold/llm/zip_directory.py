"""Locate the members of a ZIP or ZIP64 file using range reads, without extracting the archive."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ValueError(f"expected the ZIP record {self.signature!r}")
        return struct.unpack_from(self.layout, data, offset)


# Signatures and layouts of the records in the ZIP specification. Unused fields are skipped.
_EOCD = _RecordLayout(b"PK\5\6", "<4xH4xHIIH")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\6\7", "<8xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\6\6", "<16xI12xQQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\1\2", "<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\3\4", "<26xHH")
_ZIP64_EXTRA, _SEE_ZIP64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF

_CHUNK_BYTES = 2**18


class Member(NamedTuple):
    """A central directory entry. `stored_size` is the compressed size in bytes."""

    name: str
    method: int
    crc: int
    stored_size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> list[Member]:
    """Return the members listed in the central directory. Raise ValueError if the file is corrupt."""
    count, size, offset = _locate_directory(file)
    directory = file.read_at(size, offset)
    position = 0
    members = []
    for _ in range(count):
        flags, method, crc, stored_size, uncompressed_size, *lengths, header_offset = (
            _DIRECTORY_ENTRY.unpack(directory, position)
        )
        name_start = position + _DIRECTORY_ENTRY.size
        extra_start = name_start + lengths[0]
        position = name_start + sum(lengths)
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"member {name} is encrypted")
        zip64_values = _zip64_values(directory[extra_start : extra_start + lengths[1]])
        zip32_values = (uncompressed_size, stored_size, header_offset)
        _, stored_size, header_offset = (
            next(zip64_values, n) if n == _SEE_ZIP64 else n for n in zip32_values
        )
        members.append(Member(name, method, crc, stored_size, header_offset))
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return a member's data offset. Its local header and directory entry may differ in length."""
    size = _LOCAL_HEADER.size
    lengths = _LOCAL_HEADER.unpack(file.read_at(size, member.header_offset))
    return member.header_offset + size + sum(lengths)


def read_member_chunks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield a stored or deflated member's content in chunks, then verify its CRC-32 checksum."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"member {member.name} uses compression method {member.method}"
        )
    start = data_offset(file, member)
    end, crc = start + member.stored_size, 0
    offsets = range(start, end, _CHUNK_BYTES)
    chunks = (
        file.read_at(min(_CHUNK_BYTES, end - offset), offset) for offset in offsets
    )
    for chunk in (
        decompress_chunks(chunks, -zlib.MAX_WBITS)
        if member.method == DEFLATED
        else chunks
    ):
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise ValueError(f"member {member.name} fails its checksum")


def decompress_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    locator_size = _ZIP64_EOCD_LOCATOR.size
    tail_size = min(file.size(), locator_size + _EOCD.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    position = max(len(tail) - _EOCD.size + len(_EOCD.signature), 0)
    # The ZIP comment may also contain the signature, but only the real EOCD record ends at EOF.
    while (position := tail.rfind(_EOCD.signature, 0, position)) >= 0:
        disk, *directory, comment_size = _EOCD.unpack(tail, position)
        if position + _EOCD.size + comment_size == len(tail):
            break
    else:
        raise ValueError("no ZIP central directory; the file may be cut off")
    if position >= locator_size and tail.startswith(
        _ZIP64_EOCD_LOCATOR.signature, position - locator_size
    ):
        (zip64_eocd_offset,) = _ZIP64_EOCD_LOCATOR.unpack(tail, position - locator_size)
        disk, *directory = _ZIP64_EOCD.unpack(
            file.read_at(_ZIP64_EOCD.size, zip64_eocd_offset)
        )
    if disk:
        raise ValueError("the ZIP file spans several disks")
    return tuple(directory)


def _zip64_values(extra: bytes) -> Iterator[int]:
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_EXTRA:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, 4)
        extra = extra[4 + size :]
