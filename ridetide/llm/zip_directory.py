"""Parse a ZIP or ZIP64 central directory and read members by byte range, without extraction."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signatures and struct layouts of ZIP records; "x" skips unused fields.
_EOCD = b"PK\x05\x06", struct.Struct("<4xHH2xHIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<16xII8xQQQ")
_CENTRAL_HEADER = b"PK\x01\x02", struct.Struct("<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")

_ZIP64_EXTRA, _SEE_ZIP64 = 1, 0xFFFFFFFF
_IS_ENCRYPTED, _HAS_UTF8_NAME = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 1 << 20


class ZipMember(NamedTuple):
    """A central directory entry."""

    name: str
    method: int
    crc32: int
    size: int
    compressed_size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> list[ZipMember]:
    """List all members using two or three range reads at the end of the file."""
    num_entries, size, offset = _locate_directory(file)
    directory = file.read_at(size, offset)
    members = []
    pos = 0
    for _ in range(num_entries):
        fields = _unpack(_CENTRAL_HEADER, directory, pos)
        flags, method, crc32, compressed_size, file_size, *lengths, header_offset = (
            fields
        )
        name_pos = pos + _CENTRAL_HEADER[1].size
        extra_pos = name_pos + lengths[0]
        pos = name_pos + sum(lengths)
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _HAS_UTF8_NAME else "cp437"
        )
        if flags & _IS_ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        members.append(
            ZipMember(
                name,
                method,
                crc32,
                *_apply_zip64_extra([file_size, compressed_size, header_offset], extra),
            )
        )
    return members


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return the offset of a member's data.

    Reads the local header, whose length may differ from that of the central directory header.
    """
    size = _LOCAL_HEADER[1].size
    lengths = _unpack(_LOCAL_HEADER, file.read_at(size, member.header_offset))
    return member.header_offset + size + sum(lengths)


def read_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the lines of a stored or deflated member, also decompressing ``.gz`` files.

    A checksum mismatch raises ``ValueError`` only after the whole member has been read.
    """
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} has the unsupported compression method {member.method}"
        )
    start = read_data_offset(file, member)
    end = start + member.compressed_size
    chunk_offsets = range(start, end, _CHUNK_BYTES)
    chunks = (
        file.read_at(min(_CHUNK_BYTES, end - offset), offset)
        for offset in chunk_offsets
    )
    if member.method == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    chunks = _verify_checksum(chunks, member)
    if member.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    if partial_line:
        yield partial_line


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    (signature, layout), locator_size = _EOCD, _ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + layout.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature may also appear in the comment; only the real EOCD record's comment ends at EOF.
    pos = tail.rfind(signature, 0, max(len(tail) - layout.size + len(signature), 0))
    while pos >= 0 and pos + layout.size + layout.unpack_from(tail, pos)[-1] != len(
        tail
    ):
        pos = tail.rfind(signature, 0, pos)
    if pos < 0:
        raise ValueError("not a ZIP file, or one that was cut off")
    *fields, _ = _unpack(_EOCD, tail, pos)
    if pos >= locator_size and tail.startswith(_ZIP64_LOCATOR[0], pos - locator_size):
        (eocd_offset,) = _unpack(_ZIP64_LOCATOR, tail, pos - locator_size)
        fields = _unpack(_ZIP64_EOCD, file.read_at(_ZIP64_EOCD[1].size, eocd_offset))
    disk, directory_disk, num_entries, size, offset = fields
    if disk or directory_disk:
        raise ValueError("ZIP files that span several disks are not supported")
    return num_entries, size, offset


def _unpack(
    record: tuple[bytes, struct.Struct], buffer: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, layout = record
    if not buffer.startswith(signature, offset) or offset + layout.size > len(buffer):
        raise ValueError("the ZIP directory is damaged")
    return layout.unpack_from(buffer, offset)


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, in order."""
    while _SEE_ZIP64 in values:
        if len(extra) < 4:
            raise ValueError("a ZIP64 extra field is missing")
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    return values


def _verify_checksum(chunks: Iterable[bytes], member: ZipMember) -> Iterator[bytes]:
    checksum = 0
    for chunk in chunks:
        checksum = zlib.crc32(chunk, checksum)
        yield chunk
    if checksum != member.crc32:
        raise ValueError(f"{member.name} is damaged")


def _decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress concatenated streams, yielding at most ``_CHUNK_BYTES`` at a time."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = zlib.decompressobj(window_bits)
    yield decompressor.flush()
