"""Array helpers for operators that process Arrow batches of text on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

# Intermediate arrays use tens of times as much memory as the text slice they are built from.
SLICE_BYTES = 1 << 20

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a size.

    The default is 64 MB, and every task holds several copies of a batch in off-heap memory.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "4m")


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over slices of whole texts, each holding at most `max_bytes` plus one text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    boundaries = [
        *np.unique(starts // max_bytes, return_index=True)[1].tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace; return the words and each word's source text index."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(word_lists).to_numpy()
    )
    non_empty = pc.binary_length(words).to_numpy() > 0
    return words.dictionary_encode().filter(non_empty), text_indices[non_empty]


def to_bytes_array(texts: pa.Array) -> np.ndarray:
    """Convert non-null texts to an array of Python bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_byte_strings(values: np.ndarray) -> np.ndarray:
    """Return an unsigned 64-bit hash of each byte string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges `[start, end)` into one array."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
