"""Language identification from averaged embeddings of hashed subwords.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017): a
linear softmax over the mean embedding, trained by stochastic gradient descent. It is fitted on a
bounded sample, broadcast, and applied to each full text without a shuffle.

20% of the sample is held out to calibrate two rejection criteria. The confidence score is scaled
by text length to estimate the probability that the prediction is correct. A minimum vocabulary
coverage is also required, because softmax predicts a language even for unseen scripts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
)

from stockcast.llm.batches import (
    flatten_to_bytes,
    iter_text_slices,
    split_words,
    configure_arrow_batch_size,
)
from stockcast.llm.rows import hash_to_uniform
from stockcast.session import materialize

UNDETERMINED = "und"
LETTER = r"\p{L}"

# Below this score, the prediction is more likely wrong than right.
MIN_SCORE = 0.5

MAX_LANGUAGES = 1000

# The broadcast embedding table takes at most 2 ** 19 * (16 + 2) * 4 bytes: 38 MB.
BUCKET_BITS = 19
DIMENSIONS = 16
LONGEST_SUBWORD = 5

_NO_SUBWORD = 1 << BUCKET_BITS
_MAX_EXCERPT_WORDS = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 512 << 10
_BLOCK_ROWS = 1 << 15

# Mean pooling gives each embedding a fraction of the gradient, so it needs a higher learning rate.
_EMBEDDING_STEP, _OUTPUT_STEP = 8.0, 0.02

_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    If `languages` is empty, it always predicts `und` and rejects only texts without letters.

    Each row of `table` holds a subword's embedding, a seen-in-training flag, and a constant 1 for
    counting subwords. Logits are `mean_embedding @ output * n_subwords ** exponent`.
    """

    languages: Sequence[str]
    table: np.ndarray
    output: np.ndarray
    exponent: float = 0.0
    min_familiar: float = 0.0

    def predict(self, texts: pa.Array, min_score: float = MIN_SCORE) -> pa.StructArray:
        """Return `lang_pred`, `score` and `rejected` for each text."""
        has_letter = np.asarray(
            pc.match_substring_regex(texts, LETTER).fill_null(False)
        )
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rejected = ~has_letter
        if self.languages and has_letter.any():
            sums = self._sums(texts.filter(has_letter))
            means = sums / sums[:, -1:]
            probs = _softmax(
                means[:, :-2] @ self.output * sums[:, -1:] ** self.exponent
            )
            labels[has_letter] = np.array(self.languages, object)[probs.argmax(axis=1)]
            scores[has_letter] = max_probs = probs.max(axis=1)
            rejected[has_letter] = (max_probs < min_score) | (
                means[:, -2] < self.min_familiar
            )
        columns = [pa.array(labels, pa.string()), scores, rejected]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])

    def _sums(self, texts: pa.Array) -> np.ndarray:
        """Sum the `table` rows for each text's subwords, computing each distinct word once."""
        words, text_indices = split_words(texts)
        data, offsets = _encode_words(words.dictionary)

        def get_byte_vectors(start: int, end: int) -> np.ndarray:
            buckets = _hash_subwords(data[start : end + LONGEST_SUBWORD])[
                :, : end - start
            ]
            return self.table.take(buckets, axis=0).sum(axis=0)

        def get_word_vectors(start: int, end: int) -> np.ndarray:
            return word_vectors.take(words.indices[start:end].to_numpy(), axis=0)

        word_vectors = self._run_sums(get_byte_vectors, offsets, np.float32)
        text_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return self._run_sums(get_word_vectors, text_offsets, np.float64)

    def _run_sums(
        self,
        get_rows: Callable[[int, int], np.ndarray],
        offsets: np.ndarray,
        dtype: type,
    ) -> np.ndarray:
        """Compute segment sums between ascending offsets, one block at a time to bound memory."""
        sums = np.zeros((len(offsets) - 1, self.table.shape[1]), dtype)
        for start in range(0, offsets[-1], _BLOCK_ROWS):
            end = min(start + _BLOCK_ROWS, offsets[-1])
            segments = slice(
                offsets.searchsorted(start, "right") - 1, offsets.searchsorted(end)
            )
            segment_starts = np.maximum(offsets[segments] - start, 0)
            sums[segments] += np.add.reduceat(
                get_rows(start, end), segment_starts, dtype=dtype
            )
        return sums


def train_language_model(
    labelled: DataFrame, sample_bytes: int = 2 << 20, epochs: int = 2, seed: int = 0
) -> LanguageModel:
    """Train a classifier on rows with a non-null `lang` and at least one letter in `text`.

    The sample contains distinct, untruncated texts. `sample_bytes` is split equally across
    languages, and each may exceed its budget by at most one text. Training uses about 30 times
    the sample size in driver memory. The result is deterministic regardless of row order.
    """
    sample = _sample_training_texts(labelled, sample_bytes, seed)
    languages = sorted({row.lang for row in sample})
    if not languages:
        return LanguageModel([], np.empty((0, 0)), np.empty((0, 0)))
    rng = np.random.default_rng(seed)
    training, held_out = [], []
    for row in sample:
        excerpts = _generate_excerpts(row.text, languages.index(row.lang), rng)
        (held_out if row.place % 5 == 0 else training).extend(excerpts)

    embeddings, output = _fit_sgd(training, len(languages), epochs, rng)
    if len(languages) < DIMENSIONS:
        # The model is linear, so with few languages it is cheaper to average logits.
        embeddings = embeddings @ output
        output = np.eye(len(languages))
    table = np.pad(embeddings, ((0, 1), (0, 2)))
    table[:_NO_SUBWORD, -1] = 1
    for excerpt in training:
        table[excerpt.buckets, -2] = 1
    return _calibrate_model(LanguageModel(languages, table, output), held_out)


def predict_language(
    spark: SparkSession,
    model: LanguageModel,
    text: Column | str,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return a struct column of `lang_pred`, `score` and `rejected`, computed from `text` only."""
    configure_arrow_batch_size(spark)
    broadcast_model = spark.sparkContext.broadcast(vars(model))

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_batch(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        parts = [
            local_model.predict(texts[part], min_score)
            for part in iter_text_slices(texts, _SLICE_BYTES)
        ]
        return pa.concat_arrays(parts)

    return predict_batch(make_valid_utf8(text))


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` (0 to 1) and `rejected` for each input row.

    Rejected texts still get their most likely language, with ties broken by name. Texts that are
    null or have no letters are labelled `und`, scored 0 and rejected. Texts are not truncated.
    Ids are passed through, so they may be null or duplicated. Other columns are ignored. Empty
    input produces empty output.
    """
    prediction = predict_language(documents.sparkSession, model, "text", min_score)
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop the rows that `identify_languages` rejects, preserving all columns."""
    return documents.filter(
        ~predict_language(documents.sparkSession, model, "text", min_score).rejected
    )


class _Excerpt(NamedTuple):
    """A span of consecutive words, stored as distinct subword buckets and relative frequencies."""

    language: int
    buckets: np.ndarray
    shares: np.ndarray
    n_subwords: int


def _sample_training_texts(
    labelled: DataFrame, sample_bytes: int, seed: int
) -> list[Row]:
    """Collect a stratified sample: `lang`, `place` (1-based random rank per language), `text`."""
    eligible = labelled.filter(
        col("lang").isNotNull() & col("text").rlike(LETTER)
    ).select(
        "lang",
        "text",
        octet_length("text").alias("size"),
        hash_to_uniform(lit(seed), "text").alias("lot"),
    )
    totals = materialize(
        eligible.groupBy("lang").agg(
            F.sum("size").alias("total"), F.min("lot").alias("first_lot")
        )
    )
    n_languages = totals.count()
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {n_languages} values; at most {MAX_LANGUAGES} can be learned"
        )
    bytes_per_lang = max(sample_bytes // max(n_languages, 1), 1)
    window = Window.partitionBy("lang").orderBy("lot", "text")
    sampled = (
        eligible.join(broadcast(totals), "lang")
        .filter(f"lot <= greatest(first_lot, {2 * bytes_per_lang} / total)")
        .distinct()
        .withColumns(
            {"place": row_number().over(window), "so_far": F.sum("size").over(window)}
        )
        .filter(f"so_far - size < {bytes_per_lang}")
    )
    return sorted(sampled.select("lang", "place", "text").collect())


def _encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased, space-prefixed words as flat UTF-8 bytes, with their offsets."""
    lowered = pc.utf8_lower(words).cast(pa.binary())
    return flatten_to_bytes(pc.binary_join_element_wise(b" ", lowered, b""))


def _hash_subwords(data: np.ndarray) -> np.ndarray:
    """Hash the byte n-grams of length 2 to `LONGEST_SUBWORD` at each offset into buckets.

    Any non-letter ASCII byte is a word boundary.
    """
    size = len(data)
    data = np.pad(data, (0, LONGEST_SUBWORD))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    data = np.where(is_letter, data, ord(" ")).astype(np.uint64)

    buckets = np.empty((LONGEST_SUBWORD - 1, size), np.int32)
    ngrams = data[:size]
    valid = is_letter[:size] | is_letter[1 : size + 1]
    for offset in range(1, LONGEST_SUBWORD):
        ngrams = ngrams << np.uint64(8) | data[offset : size + offset]
        hashed = ngrams * _HASH_MULTIPLIER >> np.uint64(64 - BUCKET_BITS)
        buckets[offset - 1] = np.where(valid, hashed, _NO_SUBWORD)
        valid = valid & is_letter[offset : size + offset]
    return buckets


def _generate_excerpts(
    text: str, label: int, rng: np.random.Generator
) -> Iterator[_Excerpt]:
    """Split a text into random-length excerpts, favouring short ones (harder to classify)."""
    words = split_words(pa.array([text]))[0].dictionary_decode()
    data, offsets = _encode_words(words)
    buckets, start = _hash_subwords(data), 0
    while start < len(words):
        end = min(start + int(_MAX_EXCERPT_WORDS ** rng.random()), len(words))
        bucket_ids = buckets[:, offsets[start] : offsets[end]]
        unique_ids, counts = np.unique(
            bucket_ids[bucket_ids != _NO_SUBWORD], return_counts=True
        )
        if total := int(counts.sum()):
            yield _Excerpt(
                label, unique_ids, (counts / total).astype(np.float32), total
            )
        start = end


def _fit_sgd(
    excerpts: Sequence[_Excerpt],
    n_languages: int,
    epochs: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with per-excerpt SGD, decaying the learning rate linearly to zero.

    Embeddings start at zero, so unseen subwords contribute nothing to the logits.
    """
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    output = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, n_languages)).astype(
        np.float32
    )
    order = np.concatenate([rng.permutation(len(excerpts)) for _ in range(epochs)])
    for step, excerpt_index in enumerate(order.tolist()):
        label, buckets, frequencies, _ = excerpts[excerpt_index]
        vectors = embeddings[buckets]
        mean = frequencies @ vectors
        grad = _softmax(mean @ output)
        grad[label] -= 1
        grad *= 1 - step / len(order)
        embeddings[buckets] = vectors - np.outer(
            frequencies, _EMBEDDING_STEP * (output @ grad)
        )
        output -= _OUTPUT_STEP * np.outer(mean, grad)
    return embeddings, output


def _calibrate_model(
    model: LanguageModel, held_out: Sequence[_Excerpt]
) -> LanguageModel:
    """Grid-search the logit scale and length exponent by log loss; set the coverage threshold."""
    if not held_out:
        return model
    means = np.array([x.shares @ model.table[x.buckets] for x in held_out], np.float64)
    logits = means[:, :-2] @ model.output
    sizes = np.array([[x.n_subwords] for x in held_out])
    label_indices = np.arange(len(held_out)), [x.language for x in held_out]

    def log_loss(params: tuple[float, float]) -> float:
        scale, exponent = params
        return -np.log(
            _softmax(logits * scale * sizes**exponent)[label_indices] + 1e-12
        ).mean()

    grid = (
        (s, e) for s in np.geomspace(0.01, 100, 41) for e in np.linspace(0, 0.75, 4)
    )
    scale, exponent = min(grid, key=log_loss)
    # Hash collisions make unseen subwords look known, so set the threshold halfway between the
    # collision rate and the coverage of known-language text, capped at the latter.
    collision_rate = model.table[:, -2].mean()
    known_coverage = np.quantile(means[:, -2], 0.01)
    min_coverage = float(min(known_coverage, (collision_rate + known_coverage) / 2))
    return LanguageModel(
        model.languages, model.table, model.output * scale, exponent, min_coverage
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
