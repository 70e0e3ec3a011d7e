"""List ZIP members from the central directory, following PKWARE's APPNOTE, with ZIP64 support."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
GZIP_BITS, DEFLATE_BITS = 31, -15

# Each record's signature and the `struct` format of its remaining fields; `x` skips unused fields.
_EOCD_RECORD = b"PK\x05\x06", "<H6xIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<4xQ4x"
_ZIP64_EOCD_RECORD = b"PK\x06\x06", "<12xI20xQQ"
_CENTRAL_DIRECTORY_HEADER = b"PK\x01\x02", "<4xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<22xHH"

_END_BYTES = 22
_LOCATOR_BYTES = 20
_ENTRY_BYTES = 46
_LOCAL_HEADER_BYTES = 30
_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_FIELD, _IN_ZIP64_FIELD = 1, 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800
_CHUNK_BYTES = 1 << 18


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or cannot be read without extraction."""


@dataclass(frozen=True)
class ZipMember:
    """A central directory entry. `size` is the compressed size in bytes."""

    name: str
    method: int
    header_offset: int
    size: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the data offset; the local header's length may differ from the directory's."""
        lengths = _read_record(file, _LOCAL_HEADER, self.header_offset)
        return self.header_offset + _LOCAL_HEADER_BYTES + sum(lengths)

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Iterate over the member's uncompressed content in chunks."""
        if self.method not in (STORED, DEFLATED):
            raise ArchiveError(f"{self.name} uses compression method {self.method}")
        start = self.data_offset(file)
        raw_chunks = (
            file.read_at(min(_CHUNK_BYTES, self.size - offset), start + offset)
            for offset in range(0, self.size, _CHUNK_BYTES)
        )
        return (
            raw_chunks
            if self.method == STORED
            else decompress_chunks(raw_chunks, DEFLATE_BITS)
        )


def list_zip_members(file: pa.NativeFile) -> list[ZipMember]:
    """List the members of a ZIP file using only its central directory."""
    size, offset = _find_central_directory(file)
    directory = file.read_at(size, offset)
    members = []
    pos = 0
    while pos < size:
        flags, method, compressed_size, uncompressed_size, *lengths, header_offset = (
            _unpack(_CENTRAL_DIRECTORY_HEADER, directory, pos)
        )
        name_end = pos + _ENTRY_BYTES + lengths[0]
        encoding = "utf-8" if flags & _UTF8_FLAG else "cp437"
        name = directory[pos + _ENTRY_BYTES : name_end].decode(encoding)
        if flags & _ENCRYPTED_FLAG:
            raise ArchiveError(f"{name} is encrypted")
        extra = directory[name_end : name_end + lengths[1]]
        _, compressed_size, header_offset = _resolve_zip64_fields(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        members.append(ZipMember(name, method, header_offset, compressed_size))
        pos += _ENTRY_BYTES + sum(lengths)
    return members


def decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if decompressor and not decompressor.eof:
        raise ArchiveError("a compressed stream ends early")


def _find_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    tail_bytes = min(file.size(), _LOCATOR_BYTES + _END_BYTES + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_bytes, file.size() - tail_bytes)
    # The signature may also appear in a comment. The real EOCD record's comment ends at EOF.
    pos = max(len(tail) - _END_BYTES + len(_EOCD_RECORD[0]), 0)
    while (pos := tail.rfind(_EOCD_RECORD[0], 0, pos)) >= 0:
        disk, size, offset, comment_length = _unpack(_EOCD_RECORD, tail, pos)
        if pos + _END_BYTES + comment_length == len(tail):
            break
    else:
        raise ArchiveError("there is no ZIP directory; the file may be cut short")
    if pos >= _LOCATOR_BYTES and tail.startswith(
        _ZIP64_LOCATOR[0], pos - _LOCATOR_BYTES
    ):
        (zip64_eocd_offset,) = _unpack(_ZIP64_LOCATOR, tail, pos - _LOCATOR_BYTES)
        disk, size, offset = _read_record(file, _ZIP64_EOCD_RECORD, zip64_eocd_offset)
    if disk or offset + size > file.size():
        raise ArchiveError("the ZIP directory does not lie within this file")
    return size, offset


def _resolve_zip64_fields(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those in the ZIP64 extra field, in order."""
    n_overflowed = values.count(_IN_ZIP64_FIELD)
    pos = 0
    while n_overflowed and pos + 4 <= len(extra):
        field_id, length = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_FIELD and length >= 8 * n_overflowed:
            zip64_values = iter(struct.unpack_from(f"<{n_overflowed}Q", extra, pos + 4))
            return [
                next(zip64_values) if value == _IN_ZIP64_FIELD else value
                for value in values
            ]
        pos += 4 + length
    return values


def _read_record(
    file: pa.NativeFile, record_spec: tuple[bytes, str], offset: int
) -> tuple:
    signature, layout = record_spec
    return _unpack(
        record_spec, file.read_at(len(signature) + struct.calcsize(layout), offset), 0
    )


def _unpack(record_spec: tuple[bytes, str], data: bytes, offset: int) -> tuple:
    signature, layout = record_spec
    end = offset + len(signature) + struct.calcsize(layout)
    if not data.startswith(signature, offset) or end > len(data):
        raise ArchiveError(f"the ZIP record {signature!r} is missing or cut short")
    return struct.unpack_from(layout, data, offset + len(signature))
