"""Write pages as WARC 1.1 records into ZIP packages that can be read without extraction.

A package is laid out like a WACZ file. Its members are stored, not deflated, and each record is
a separate gzip stream:

    archive/data.warc.gz    the records
    indexes/index.cdx       a sorted CDXJ index with each record's offset and length
    datapackage.json        the members, with their sizes and digests

Each task writes its own packages under unique names. Only those listed in the `packages` manifest
table are considered committed, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import string
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, length, struct, to_json

from stockcast.llm.batches import iter_text_slices, configure_arrow_batch_size
from stockcast.llm.rows import null_to_empty, text_digest
from stockcast.llm.zip_directory import GZIP_BITS
from stockcast.operators.skew import prepare_skew_lookup, broadcast_if_small
from stockcast.sources.filesystem import Folder
from stockcast.sources.store import Table

PACKAGE_BYTES = 1 << 30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The index is sorted in memory, so also roll over to a new package when it reaches this size.
_INDEX_BYTES = 64 << 20
_WARC_FILENAME = "data.warc.gz"


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the file system and path for an absolute path or URI as formatted by Spark."""
    return FileSystem.from_uri(uri if uri.startswith("/") else quote(uri, safe=":/@"))


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_from_bytes: int = 1000,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write a record for each (`page_id`, `url`, `html`) row and return the package manifest.

    The manifest has `package` (a URI) and `n_records`. Identical payloads of at least
    `revisit_from_bytes` are deduplicated: the largest ID is written as a response and the others
    as revisits of it, without a payload. Smaller payloads are always responses. `captured_at`
    sets the record date and defaults to now.

    Payloads are never truncated, and null HTML is treated as empty. A null URL becomes
    `about:blank`, and characters not allowed in a header are percent-encoded. A null ID is omitted
    from its record and sorts lowest. Duplicate rows produce duplicate records, and other ties are
    broken by record ID. Other columns are ignored; empty input produces no packages.
    """
    spark = pages.sparkSession
    configure_arrow_batch_size(spark)
    records = pages.select(
        "page_id",
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
        text_digest("html").alias("digest"),
    ).withColumn("record", text_digest(to_json(struct("page_id", "url", "digest"))))
    originals = (
        records.filter(length("payload") >= revisit_from_bytes)
        .groupBy("digest")
        .agg(
            expr("max(struct(page_id, record)).record AS original"),
            count("*").alias("n"),
        )
        .filter("n > 1")
        .drop("n")
    )
    output_uri = Folder(spark, folder).uri()
    date = (captured_at or datetime.now()).astimezone(timezone.utc)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            batch[part]
            for batch in batches
            for part in iter_text_slices(batch["payload"])
        )
        rows = (row for part in parts for row in part.to_pylist())
        for first_row in rows:
            address = f"{output_uri}/{uuid.uuid4().hex}.wacz"
            n_records = _write_package(
                address, chain([first_row], rows), date, package_bytes
            )
            yield pa.record_batch({"package": [address], "n_records": [n_records]})

    with_originals = records.join(
        broadcast_if_small(prepare_skew_lookup(originals)), "digest", "left"
    )
    manifest = with_originals.drop("digest").mapInArrow(
        write_partition, "package string, n_records bigint"
    )
    return Table(spark, f"{folder}/packages").replace(manifest)


def _write_package(
    address: str, rows: Iterator[dict], date: datetime, max_bytes: int
) -> int:
    """Write rows until the package is full and return the number of records written."""
    index_lines: list[bytes] = []
    warc_date = f"{date:%Y-%m-%dT%H:%M:%SZ}"
    index_date = f"{date:%Y%m%d%H%M%S}"

    def iter_records() -> Iterator[bytes]:
        offset = index_bytes = 0
        for row in rows:
            record, metadata = _build_record(row, warc_date)
            location = {
                "offset": offset,
                "length": len(record),
                "filename": _WARC_FILENAME,
            }
            line = f"{_surt_key(metadata['url'])} {index_date} {json.dumps(metadata | location)}\n"
            index_lines.append(line.encode())
            yield record
            offset = offset + len(record)
            index_bytes = index_bytes + len(line)
            if offset >= max_bytes or index_bytes >= _INDEX_BYTES:
                return

    fs, path = resolve_file_system(address)
    fs.create_dir(path.rpartition("/")[0])
    with fs.open_output_stream(path, buffer_size=1 << 20) as file:
        with zipfile.ZipFile(file, "w") as package:
            resources = [
                _write_zip_member(package, f"archive/{_WARC_FILENAME}", iter_records()),
                _write_zip_member(package, "indexes/index.cdx", sorted(index_lines)),
            ]
            descriptor = {"profile": "data-package", "resources": resources}
            _write_zip_member(
                package, "datapackage.json", [json.dumps(descriptor).encode()]
            )
    return len(index_lines)


def _write_zip_member(
    package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict:
    """Stream a member of unknown size into the package and return its resource descriptor."""
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _build_record(row: dict, date: str) -> tuple[bytes, dict]:
    """Return a gzip-compressed WARC record and its index metadata."""
    payload = row["payload"]
    is_revisit = row["original"] not in (None, row["record"])
    url = quote(row["url"] or "about:blank", safe=string.punctuation)
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode() + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(row["record"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": digest,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(row["original"]) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    compressor = zlib.compressobj(1, wbits=GZIP_BITS)
    record = compressor.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"
    )
    mime = "warc/revisit" if is_revisit else "text/html"
    return record + compressor.flush(), {
        "url": url,
        "mime": mime,
        "status": 200,
        "digest": digest,
    }


def _record_id(key: bytes) -> str:
    return f"<urn:uuid:{uuid.UUID(bytes=key[:16], version=5)}>"


def _surt_key(url: str) -> str:
    """Build a SURT key, reversing the host so a site's pages sort together: `org,example)/a`."""
    host, _, path = url.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"
