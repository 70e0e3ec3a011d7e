"""Read WARC records from ZIP packages, such as WACZ files, without extracting them.

Reading has two steps. `read_index` parses each package's ZIP directory, finds the offsets of its
stored archive members, and converts the CDXJ indexes into byte ranges of the package. Those rows
can be filtered, for example by URL. `read_records` then fetches only those ranges, repartitioning
them so that many tasks can read one large package in parallel.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor
from pyspark.sql.pandas.types import from_arrow_schema

from stockcast.llm.warc_writer import resolve_file_system
from stockcast.llm.zip_directory import (
    GZIP_BITS,
    STORED,
    ArchiveError,
    decompress_chunks,
    list_zip_members,
)
from stockcast.operators.skew import prepare_skew_lookup
from stockcast.session import compute_partitions
from stockcast.sources.store import Table

# Size of the byte range assigned to a task as a unit and fetched in one request.
RANGE_BYTES = 1 << 20

# Skipping a gap smaller than this is not worth another request.
_MAX_GAP_BYTES = 64 << 10
_BATCH_BYTES = 4 << 20
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")

_INDEX_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "mime": pa.string(),
    }
)
_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "warc-page-id",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(_HEADER_BY_COLUMN, pa.string()) | {"payload": pa.binary()}
)


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List `package` URIs from the `write_packages` manifest, falling back to `*.wacz` files."""
    manifest = Table(spark, f"{folder}/packages")
    if manifest.exists():
        return manifest.read().select("package")
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files.selectExpr("path package")


def read_index(packages: DataFrame) -> DataFrame:
    """Return each indexed record's `package`, `offset`, `length`, `url`, `timestamp` and `mime`.

    Offsets are relative to the package. Package URIs are deduplicated and nulls are skipped. A
    package that is corrupt, has no index or has deflated archive members fails the job with an
    `ArchiveError` that names it.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        addresses = (
            address for batch in batches for address in batch["package"].to_pylist()
        )
        return _to_record_batches(
            (row for address in addresses for row in _read_index_rows(address)),
            _INDEX_SCHEMA,
        )

    return (
        packages.select("package")
        .dropna()
        .repartition(compute_partitions(packages.sparkSession), "package")
        .distinct()
        .mapInArrow(read_partition, from_arrow_schema(_INDEX_SCHEMA))
    )


def read_records(index: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the record for each `read_index` row, decompressing it if needed.

    A record has `record_id`, `record_type`, `url`, `date`, `page_id`, `refers_to` and
    `declared_digest` from its header, null where absent, and its full `payload` without the
    HTTP header. Revisits have an empty payload; see `resolve_revisits`. Empty input produces
    empty output.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        records = (
            record
            for address, package_entries in groupby(entries, itemgetter(0))
            for record in _read_records_at(
                address, (entry[1:] for entry in package_entries), range_bytes
            )
        )
        return _to_record_batches(records, _RECORD_SCHEMA)

    range_id = floor(col("offset") / range_bytes)
    return (
        index.select("package", "offset", "length")
        .repartition(compute_partitions(index.sparkSession), "package", range_id)
        .sortWithinPartitions("package", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's `columns` and `original_page_id` from the response it refers to.

    They are null if that response is missing from `records`. The input is scanned three times.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original_page_id"),
        *columns,
    ).dropDuplicates(["refers_to"])
    revisits = records.where(is_revisit).drop(*columns)
    revisits = revisits.join(prepare_skew_lookup(originals), "refers_to", "left")
    return non_revisits.unionByName(revisits, allowMissingColumns=True)


@contextmanager
def _open_package(address: str) -> Iterator[pa.NativeFile]:
    fs, path = resolve_file_system(address)
    with fs.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, KeyError, zlib.error) as error:
            raise ArchiveError(f"{address}: {error}") from error


def _read_index_rows(address: str) -> Iterator[dict]:
    with _open_package(address) as file:
        members = list_zip_members(file)
        archives = {
            member.name.removeprefix("archive/"): (
                member.data_offset(file),
                member.size,
            )
            for member in members
            if member.name.startswith("archive/") and member.method == STORED
        }
        indexes = [
            member for member in members if member.name.endswith(_INDEX_SUFFIXES)
        ]
        if not indexes:
            raise ArchiveError("there is no index")
        for index in indexes:
            chunks = index.chunks(file)
            if index.name.endswith(".gz"):
                chunks = decompress_chunks(chunks, GZIP_BITS)
            for line in _lines(chunks):
                _, timestamp, metadata = line.decode().split(" ", 2)
                metadata = json.loads(metadata)
                start, size = archives.get(metadata["filename"], (0, 0))
                offset, length = int(metadata["offset"]), int(metadata["length"])
                if not 0 <= offset < offset + length <= size:
                    raise ArchiveError(
                        f"no stored member {metadata['filename']} has byte {offset}"
                    )
                location = {
                    "package": address,
                    "offset": start + offset,
                    "length": length,
                }
                yield metadata | location | {"timestamp": timestamp}


def _lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield index lines, skipping blank lines and metadata lines that start with `!`."""
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from (
            line for line in lines if line.strip() and not line.startswith(b"!")
        )
    if remainder:
        yield from _lines([remainder + b"\n"])


def _read_records_at(
    address: str, byte_ranges: Iterable[tuple[int, int]], max_bytes: int
) -> Iterator[dict]:
    with _open_package(address) as file:
        for group in _coalesce_byte_ranges(byte_ranges, max_bytes):
            base_offset = group[0][0]
            data = file.read_at(max(end for _, end in group) - base_offset, base_offset)
            yield from (
                _parse_record(data[start - base_offset : end - base_offset])
                for start, end in group
            )


def _coalesce_byte_ranges(
    byte_ranges: Iterable[tuple[int, int]], max_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) pairs into nearby (start, end) ranges to fetch together."""
    group: list[tuple[int, int]] = []
    for offset, length in byte_ranges:
        if group and (
            offset - group[-1][1] > _MAX_GAP_BYTES or offset - group[0][0] >= max_bytes
        ):
            yield group
            group = []
        group.append((offset, offset + length))
    if group:
        yield group


def _parse_record(data: bytes) -> dict:
    record = data if data.startswith(b"WARC/") else zlib.decompress(data, GZIP_BITS)
    header, _, body = record.partition(b"\r\n\r\n")
    version, *lines = (
        header.decode().replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    )
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    size = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= size <= len(body):
        raise ArchiveError("an indexed range is not a whole WARC record")
    block = body[:size]
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if is_http else block
    return {column: fields.get(name) for column, name in _HEADER_BY_COLUMN.items()} | {
        "payload": payload
    }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about `_BATCH_BYTES`, estimating each row as its payload plus 1 KiB."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += 1024 + len(row.get("payload", b""))
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
