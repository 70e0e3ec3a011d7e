"""Build sets of hashed word shingles and count how many occur elsewhere in the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stockcast.llm.batches import (
    to_bytes_array,
    hash_byte_strings,
    iter_text_slices,
    split_words,
    configure_arrow_batch_size,
)
from stockcast.session import compute_partitions

# A task holds the shingles of about this much text at a time while it looks for duplicates.
TEXT_BYTES_PER_BUCKET = 8 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Each text's summary, which counts shingles shared within its slice, is shuffled with the payloads.
_COUNT_FIELDS = {
    "digest": pa.binary(),
    "n_shingles": pa.int64(),
    "n_shared": pa.int64(),
}
_TEXT_SUMMARY_FIELDS = _COUNT_FIELDS | {"owner": pa.int64()}
_SHINGLE_PAYLOAD_FIELDS = {
    "owners": pa.binary(),
    "single": pa.binary(),
    "repeated": pa.binary(),
}
_MESSAGE_SCHEMA = pa.schema(
    {"bucket": pa.int64()} | _TEXT_SUMMARY_FIELDS | _SHINGLE_PAYLOAD_FIELDS
)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    ASCII letters are lowercased. A shorter text yields one shingle, or none if it has no words.
    """
    words, text_indices = split_words(pc.ascii_lower(texts))
    n_words = np.bincount(text_indices, minlength=len(texts))
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.zeros(len(words) + width * len(texts), np.uint64)
    word_hashes = hash_byte_strings(to_bytes_array(words.dictionary))[
        words.indices.to_numpy()
    ]
    padded[np.arange(len(words)) + width * text_indices] = word_hashes
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    starts = np.cumsum(n_words + width) - n_words - width
    ends = starts + np.maximum(n_words - width + 1, n_words > 0)
    return [
        _sorted_unique(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def with_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Map rows of `digest` and `text` to `digest`, `shingles` and `set_key`, a hash of the set."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in _iter_deduplicated_slices(batches):
            sets = [
                hashes.view(np.int64)
                for hashes in compute_shingle_sets(batch_slice["text"], width)
            ]
            keys = [xxhash.xxh3_128_digest(hashes) for hashes in sets]
            yield pa.record_batch(
                {"digest": batch_slice["digest"], "shingles": sets, "set_key": keys}
            )

    schema = "digest binary, shingles array<bigint>, set_key binary"
    return texts.select("digest", "text").mapInArrow(shingle_batches, schema)


def count_shared_shingles(texts: DataFrame, width: int, n_bytes: int) -> DataFrame:
    """Return `n_shingles` and `n_shared`, an upper bound on shared shingles, for each `digest`.

    `texts` has `digest`, `text` and `owner`, a numeric text id; `n_bytes` is the total text size.
    Shingles are shuffled to their bucket as packed 32-bit hashes, and the owner ids of shared ones
    are shuffled back in packed form too. This costs about five bytes per shingle if adjacent rows
    have close ids, and a hash collision can only increase `n_shared`. A shingle duplicated within
    a slice of texts is sent once, so that very common passages do not skew their buckets.
    """
    configure_arrow_batch_size(texts.sparkSession)
    n_buckets = max(
        compute_partitions(texts.sparkSession), n_bytes // TEXT_BYTES_PER_BUCKET
    )
    # Sort so that a retried task produces the same slices and its payloads match earlier attempts.
    return (
        texts.select("owner", "digest", "text")
        .sortWithinPartitions("owner")
        .mapInArrow(
            partial(_emit_shingle_messages, width, n_buckets),
            from_arrow_schema(_MESSAGE_SCHEMA),
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda messages: _emit_shared_shingle_owners(messages, n_buckets),
            from_arrow_schema(_MESSAGE_SCHEMA),
        )
        .groupBy("bucket")
        .applyInArrow(
            _aggregate_shared_counts, from_arrow_schema(pa.schema(_COUNT_FIELDS))
        )
        .groupBy("digest", "n_shingles")
        .agg(F.min("n_shared").alias("n_shared"))
    )


def _iter_deduplicated_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield slices of the batches, each deduplicated by digest."""
    for batch in batches:
        for batch_slice in (batch[rows] for rows in iter_text_slices(batch["text"])):
            codes = batch_slice["digest"].dictionary_encode().indices
            yield batch_slice.take(np.unique(codes, return_index=True)[1])


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    duplicate_positions = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[duplicate_positions]] = is_duplicate[
        order[duplicate_positions + 1]
    ] = True
    return is_duplicate


def _group_by_bucket(
    values: np.ndarray, n_buckets: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition 64-bit `values`; return each non-empty bucket with its indices in order."""
    buckets = _buckets(values, n_buckets)
    order = np.argsort(buckets, kind="stable")
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    return zip(bucket_ids.tolist(), np.split(order, starts[1:]))


def _buckets(values: np.ndarray, n_buckets: int) -> np.ndarray:
    mixed = values.view(np.uint64) * _ODD_MULTIPLIER >> np.uint64(32)
    return (mixed % n_buckets).astype(np.min_scalar_type(n_buckets))


def _compress_owner_ids(owner_ids: np.ndarray) -> bytes:
    return zstandard.compress(np.diff(owner_ids, prepend=0).tobytes(), 1)


def _decode_messages(messages: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return a bucket's text summaries, its payloads, and the payloads' decoded owner ids."""
    payloads = messages.filter(messages["digest"].is_null())
    delta_buffers = map(zstandard.decompress, payloads["owners"].to_pylist())
    owner_ids = [
        np.frombuffer(buffer, np.int64).cumsum() for buffer in (b"", *delta_buffers)
    ]
    return (
        messages.filter(messages["digest"].is_valid()),
        payloads,
        np.concatenate(owner_ids),
    )


def _emit_shingle_messages(
    width: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one summary per text and one shingle payload per slice and bucket."""
    for batch_slice in _iter_deduplicated_slices(batches):
        sets = compute_shingle_sets(batch_slice["text"], width)
        sizes = [len(hashes) for hashes in sets]
        hashes, text_indices = np.concatenate(sets), np.repeat(
            np.arange(len(sets)), sizes
        )
        is_duplicate = _duplicate_mask(hashes)
        owner_ids = batch_slice["owner"].to_numpy()
        summaries = dict.fromkeys(_SHINGLE_PAYLOAD_FIELDS, [None] * len(sets)) | {
            "bucket": _buckets(owner_ids, n_buckets),
            "owner": owner_ids,
            "digest": batch_slice["digest"],
            "n_shingles": sizes,
            "n_shared": np.bincount(text_indices[is_duplicate], minlength=len(sets)),
        }
        yield pa.RecordBatch.from_pydict(summaries, _MESSAGE_SCHEMA)
        payloads = _build_shingle_payloads(
            hashes[~is_duplicate],
            owner_ids[text_indices[~is_duplicate]],
            _sorted_unique(hashes[is_duplicate]),
            n_buckets,
        )
        yield pa.RecordBatch.from_pylist(list(payloads), _MESSAGE_SCHEMA)


def _build_shingle_payloads(
    singleton_hashes: np.ndarray,
    owner_ids: np.ndarray,
    duplicate_hashes: np.ndarray,
    n_buckets: int,
) -> Iterator[dict]:
    hashes = np.concatenate([singleton_hashes, duplicate_hashes])
    low_bits = hashes.astype(np.uint32)
    for bucket, indices in _group_by_bucket(hashes, n_buckets):
        singleton_indices = indices[indices < len(singleton_hashes)]
        yield {
            "bucket": bucket,
            "owners": _compress_owner_ids(owner_ids[singleton_indices]),
            "single": low_bits[singleton_indices].tobytes(),
            "repeated": low_bits[indices[len(singleton_indices) :]].tobytes(),
        }


def _emit_shared_shingle_owners(messages: pa.Table, n_buckets: int) -> pa.Table:
    """Emit each owner id to its summary's bucket, once per shingle shared with another text."""
    summaries, payloads, owner_ids = _decode_messages(messages)
    hashes = b"".join(payloads["single"].to_pylist() + payloads["repeated"].to_pylist())
    shared_owner_ids = np.sort(
        owner_ids[_duplicate_mask(np.frombuffer(hashes, np.uint32))[: len(owner_ids)]]
    )
    owner_messages = [
        {"bucket": bucket, "owners": _compress_owner_ids(shared_owner_ids[indices])}
        for bucket, indices in _group_by_bucket(shared_owner_ids, n_buckets)
    ]
    return pa.concat_tables(
        [
            summaries.cast(_MESSAGE_SCHEMA),
            pa.Table.from_pylist(owner_messages, _MESSAGE_SCHEMA),
        ]
    )


def _aggregate_shared_counts(messages: pa.Table) -> pa.Table:
    summaries, _, shared_owner_ids = _decode_messages(messages)
    shared_owner_ids = np.sort(shared_owner_ids)
    owner_ids = summaries["owner"].to_numpy()
    n_cross_slice = np.searchsorted(
        shared_owner_ids, owner_ids, "right"
    ) - np.searchsorted(shared_owner_ids, owner_ids)
    n_shared = summaries["n_shared"].to_numpy() + n_cross_slice
    return pa.table(
        [summaries["digest"], summaries["n_shingles"], n_shared], list(_COUNT_FIELDS)
    )
