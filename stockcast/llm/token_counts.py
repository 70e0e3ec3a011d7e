"""Compute exact SentencePiece token counts without encoding most of the text.

No vocabulary piece spans the start of a run of spaces, so a text's count is the sum over its
*pre-tokens*: each a run of spaces plus the text up to the next run. Tasks look them up in two
tiers: a broadcast hash table of the corpus's frequent pre-tokens, then a cache of those that the
Python worker has already encoded. No shuffle is needed, even to build the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import islice, pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from sentencepiece import SentencePieceProcessor

from stockcast.llm.batches import (
    to_bytes_array,
    hash_byte_strings,
    flatten_to_bytes,
    iter_text_slices,
    configure_arrow_batch_size,
)
from stockcast.llm.rows import ScratchDirectory, null_to_empty

# SentencePiece represents a space as this character, so it cannot distinguish the two.
SPACE_MARK = "▁"

# Longer pre-tokens are never cached, which bounds the memory used by the table and the caches.
MAX_CACHED_LENGTH = 64

# The encoder uses about 50x its input size in memory, so longer pre-tokens are encoded in chunks.
MAX_ENCODE_LENGTH = 4096

_SLICE_BYTES = 4 << 20
_LOOKED_UP_AT_ONCE = 1 << 19
_ENCODED_AT_ONCE = 1 << 12
_SUMMARIES_PER_TASK = 64
_SUMMARY_SCHEMA = "pre_token binary, n bigint"


def count_document_tokens(
    documents: DataFrame,
    model_path: str,
    table_entries: int = 1 << 17,
    cache_entries: int = 1 << 18,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` (excluding special tokens) for each row.

    The lookup table is keyed by 64-bit pre-token hashes and uses about 18 bytes per entry. The
    table and cache sizes affect only performance. The model file is read on the driver.

    Texts are counted in full, with null treated as empty and strings like `</s>` as ordinary text.
    Ids are passed through, so they may be null or duplicated. Other columns are ignored; empty
    input produces empty output.
    """
    model = Path(model_path).read_bytes()
    encoder = SentencePieceProcessor(model_proto=model)
    _validate_no_multiword_pieces(encoder)
    configure_arrow_batch_size(documents.sparkSession)
    frequent = find_frequent_pre_tokens(documents, table_entries)
    table = _build_hash_table(
        hash_byte_strings(frequent), _encoded_lengths(encoder, frequent)
    )
    # A worker deserializes a broadcast once, so all of its tasks share the dict as a cache.
    broadcast_state = documents.sparkSession.sparkContext.broadcast((model, table, {}))

    @arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(*broadcast_state.value, cache_entries)
        for texts in batches:
            counts = [
                counter.count(texts[rows])
                for rows in iter_text_slices(texts, _SLICE_BYTES)
            ]
            yield pa.array(np.concatenate(counts))

    text = null_to_empty("text")
    n_bytes = octet_length(text).cast("bigint")
    return documents.select(
        "doc_id", n_bytes.alias("n_bytes"), count_tokens(text).alias("n_tokens")
    )


def find_frequent_pre_tokens(documents: DataFrame, limit: int) -> np.ndarray:
    """Return up to `limit` short pre-tokens, including all with a corpus share above 1/`limit`.

    Each task builds a Misra-Gries summary of its texts. The summaries are staged to files and
    merged 64 at a time until one is left.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        texts = (
            batch["text"][rows]
            for batch in batches
            for rows in iter_text_slices(batch["text"], _SLICE_BYTES)
        )
        yield from _build_misra_gries_summary(map(_count_pre_tokens, texts), limit)

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _build_misra_gries_summary(map(pa.table, batches), limit)

    with ScratchDirectory(documents.sparkSession) as scratch:
        texts = documents.select(null_to_empty("text").alias("text"))
        summaries = scratch.stage(
            texts.mapInArrow(summarize_partition, _SUMMARY_SCHEMA)
        )
        while (n_entries := summaries.count()) > limit:
            n_tasks = -(-n_entries // (limit * _SUMMARIES_PER_TASK))
            summaries = scratch.stage(
                summaries.coalesce(n_tasks).mapInArrow(merge_summaries, _SUMMARY_SCHEMA)
            )
        return to_bytes_array(summaries.toArrow()["pre_token"].combine_chunks())


class _TokenCounter:
    """Counts tokens within a single task."""

    def __init__(
        self,
        model: bytes,
        table: tuple[np.ndarray, np.ndarray],
        cache: dict,
        cache_entries: int,
    ) -> None:
        self._encoder = SentencePieceProcessor(model_proto=model)
        self._keys, self._lengths = table
        self._cache = cache
        self._cache_entries = cache_entries

    def count(self, texts: pa.Array) -> np.ndarray:
        pre_tokens, text_offsets = _pre_tokenize(texts)
        lengths = map(self._lengths_of, _iter_chunks(pre_tokens, _LOOKED_UP_AT_ONCE))
        return np.diff(np.cumsum(np.concatenate([[0], *lengths]))[text_offsets])

    def _lengths_of(self, pre_tokens: pa.Array) -> np.ndarray:
        dict_encoded = pre_tokens.dictionary_encode()
        distinct = to_bytes_array(dict_encoded.dictionary)
        lengths = self._from_table(hash_byte_strings(distinct))
        is_oversized = (
            pc.binary_length(dict_encoded.dictionary).to_numpy() > MAX_ENCODE_LENGTH
        )
        lengths[is_oversized] = [
            self._in_parts(pre_token) for pre_token in distinct[is_oversized]
        ]
        is_miss = lengths == 0
        lengths[is_miss] = self._through_cache(distinct[is_miss])
        return lengths[dict_encoded.indices.to_numpy()]

    def _from_table(self, keys: np.ndarray) -> np.ndarray:
        """Look up token counts with vectorized linear probing, returning 0 for missing keys."""
        slots = keys % len(self._keys)
        pending = np.arange(len(keys))
        while len(pending):
            probe_slots = slots[pending]
            pending = pending[
                (self._lengths[probe_slots] > 0)
                & (self._keys[probe_slots] != keys[pending])
            ]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._lengths[slots].astype(np.int64)

    def _through_cache(self, pre_tokens: np.ndarray) -> np.ndarray:
        cache = self._cache
        lengths = np.fromiter(
            map(cache.get, pre_tokens, repeat(0)), np.int64, len(pre_tokens)
        )
        is_miss = lengths == 0
        lengths[is_miss] = _encoded_lengths(self._encoder, pre_tokens[is_miss])
        new_entries = zip(pre_tokens[is_miss], lengths[is_miss].tolist())
        cache.update(
            entry for entry in new_entries if len(entry[0]) <= MAX_CACHED_LENGTH
        )
        for oldest_key in list(islice(cache, max(len(cache) - self._cache_entries, 0))):
            del cache[oldest_key]
        return lengths

    def _in_parts(self, pre_token: bytes) -> int:
        """Count the tokens of an oversized pre-token by encoding it in chunks.

        Splits fall only between characters that are not adjacent in any piece, so no token spans
        one. Each later chunk starts one character early to absorb the encoder's leading space.
        """
        text = pre_token[1:].decode(errors="surrogateescape")

        def count_tokens(chunk: str) -> int:
            return len(self._encoder.encode(chunk.encode(errors="surrogateescape")))

        total = start = 0
        while True:
            positions = range(start + MAX_ENCODE_LENGTH, len(text))
            split_at = next(
                (
                    pos
                    for pos in positions
                    if text[pos - 1 : pos + 1] not in self._joined
                ),
                None,
            )
            total += count_tokens(text[start:split_at])
            if split_at is None:
                return total
            start = split_at - 1
            total -= count_tokens(text[start])

    @cached_property
    def _joined(self) -> set[str]:
        pieces = (
            piece.replace(SPACE_MARK, " ")
            for piece in _iter_vocab_pieces(self._encoder)
        )
        return {left + right for piece in pieces for left, right in pairwise(piece)}


def _iter_chunks(values: Sequence, size: int) -> Iterator[Sequence]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _iter_vocab_pieces(encoder: SentencePieceProcessor) -> Iterator[str]:
    return map(encoder.id_to_piece, range(encoder.get_piece_size()))


def _validate_no_multiword_pieces(encoder: SentencePieceProcessor) -> None:
    probe = " A  b\t\nﬁ  "
    if encoder.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK):
        raise ValueError(
            "the model must put a space before a text and leave it otherwise as it is"
        )
    if any(
        SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in _iter_vocab_pieces(encoder)
    ):
        raise ValueError("the model has pieces that span several words")


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened pre-tokens of all texts and the offsets that delimit each text."""
    normalized = pc.replace_substring(
        texts.cast(pa.binary()), SPACE_MARK.encode(), b" "
    )
    prefixed = pc.if_else(
        pc.equal(normalized, b""),
        normalized,
        pc.binary_join_element_wise(b" ", normalized, b""),
    )
    data, offsets = flatten_to_bytes(prefixed)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    pre_tokens = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return pre_tokens, np.searchsorted(boundaries, offsets)


def _encoded_lengths(
    encoder: SentencePieceProcessor, pre_tokens: np.ndarray
) -> np.ndarray:
    """Return the token count of each pre-token.

    The leading space is stripped because the encoder adds it back. It does not do so for empty
    input, so a lone space is explicitly counted as one token.
    """
    lengths = (
        len(tokens)
        for chunk in _iter_chunks(pre_tokens, _ENCODED_AT_ONCE)
        for tokens in encoder.encode(
            [pre_token[1:] for pre_token in chunk], num_threads=1
        )
    )
    return np.maximum(np.fromiter(lengths, np.int64, len(pre_tokens)), 1)


def _count_pre_tokens(texts: pa.Array) -> pa.Table:
    pre_tokens, counts = _pre_tokenize(texts)[0].value_counts().flatten()
    is_cacheable = pc.less_equal(pc.binary_length(pre_tokens), MAX_CACHED_LENGTH)
    return pa.table({"pre_token": pre_tokens.cast(pa.binary()), "n": counts}).filter(
        is_cacheable
    )


def _build_misra_gries_summary(
    counts: Iterable[pa.Table], limit: int
) -> list[pa.RecordBatch]:
    """Sum the counts, decrementing them all whenever more than `limit` pre-tokens would remain."""

    def merge_and_prune(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("pre_token", use_threads=False)
        sums = grouped.aggregate([("n", "sum")])
        n = sums["n_sum"].to_numpy()
        if len(n) > limit:
            n = n - np.partition(n, -limit - 1)[-limit - 1]
        return pa.table({"pre_token": sums["pre_token"], "n": n}).filter(n > 0)

    buffered: list[pa.Table] = []
    for table in counts:
        buffered.append(table)
        if sum(map(len, buffered)) > 2 * limit:
            buffered = [merge_and_prune(buffered)]
    return merge_and_prune(buffered).to_batches() if buffered else []


def _build_hash_table(
    keys: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the key and length arrays of a linear-probing hash table with a load factor of 0.5."""
    n_slots = 2 * len(keys) + 1
    slot_keys = np.zeros(n_slots, np.uint64)
    slot_lengths = np.zeros(n_slots, np.uint8)
    for key, length in zip(keys.tolist(), lengths.tolist()):
        slot = key % n_slots
        while slot_lengths[slot]:
            slot = (slot + 1) % n_slots
        slot_keys[slot], slot_lengths[slot] = key, length
    return slot_keys, slot_lengths
