"""A lexical text encoder for running the domain check without an external model.

Text is tokenized into words and character trigrams, so plurals and misspellings still share
tokens. Tokens are weighted by inverse document frequency (IDF) over the known descriptions, so
names outweigh boilerplate. Each token's hash determines its vector dimension and sign
(Weinberger et al., "Feature Hashing for Large Scale Multitask Learning", 2009). Vectors are
comparable only if they come from the same encoder.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    arrow_udf,
    concat,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    split,
    transform,
)

# Maps a text column name to a vector column. Any model wrapped in a UDF fits this interface.
Encoder = Callable[[str], Column]

DIMENSIONS = 384

# Number of token hash buckets. Limits the broadcast weight array to 1 MB.
VOCABULARY_SIZE = 2**18

# IDF smoothing term. Tokens found in less than this fraction of descriptions get similar weights,
# so a single unknown word does not dominate a sentence.
RARE_SHARE = 0.01

# Words that carry no information about the domain or schema, including the sentence prefixes.
STOP_WORDS = (
    "a an and are as at by code columns csv dataset file for in is it items its no of on or "
    "sold such that the these this to under with"
).split()


def _hashed_tokens(text_col: str) -> Column:
    words = array_except(
        split(lower(text_col), r"[^\p{L}\p{M}]+"), lit(["", *STOP_WORDS])
    )
    padded_text = concat(lit(" "), array_join(words, " "), lit(" "))
    trigrams = regexp_extract_all(padded_text, lit("(?=(.[^ ].))."), 1)
    return transform(
        concat(trigrams, words), lambda token: pmod(F.hash(token), VOCABULARY_SIZE)
    )


def _unit_vectors(tokens: pa.Array, weights: np.ndarray) -> pa.Array:
    token_ids = tokens.flatten().to_numpy()
    row_indices = np.repeat(np.arange(len(tokens)), tokens.value_lengths().fill_null(0))
    sign_bit, dimension = np.divmod(token_ids % (2 * DIMENSIONS), DIMENSIONS)
    vectors = np.zeros((len(tokens), DIMENSIONS), np.float32)
    np.add.at(
        vectors,
        (row_indices, dimension),
        np.where(sign_bit, -weights[token_ids], weights[token_ids]),
    )
    norms = np.linalg.norm(vectors, axis=1)
    normalized = [
        vector / norm if norm else None for vector, norm in zip(vectors, norms)
    ]
    return pa.array(normalized, pa.list_(pa.float32()))


def fit_encoder(descriptions: DataFrame) -> Encoder:
    """Fit IDF weights on the `doc_text` column of `descriptions` and return an encoder.

    The encoder produces unit vectors, or null for text with no words left after stop word removal.
    """
    doc_tokens = descriptions.select(
        explode(array_distinct(_hashed_tokens("doc_text"))).alias("piece")
    )
    token_counts = doc_tokens.groupBy("piece").count().toArrow()
    # Unseen tokens default to a document frequency of 1.
    doc_freq = np.ones(VOCABULARY_SIZE, np.float32)
    doc_freq[token_counts["piece"].to_numpy()] = token_counts["count"].to_numpy()
    relative_doc_freq = doc_freq / max(descriptions.count(), 1)
    idf = np.log((1 + 2 * RARE_SHARE) / (relative_doc_freq + RARE_SHARE))
    broadcast_idf = descriptions.sparkSession.sparkContext.broadcast(idf)

    @arrow_udf("array<float>")
    def vectorize(tokens: pa.Array) -> pa.Array:
        return _unit_vectors(tokens, broadcast_idf.value)

    return lambda text_col: vectorize(_hashed_tokens(text_col))


def encode_domain_texts(
    sentences: DataFrame, profiles: DataFrame, notes: DataFrame, encode: Encoder
) -> DataFrame:
    """Encode each domain check text, returning `text_kind`, `source_id`, `text` and `embedding`."""
    upload_texts = sentences.unpivot(
        "file_id", ["column_sentence", "item_sentence"], "kind", "text"
    )
    texts = (
        profiles.selectExpr(
            "'item_profile' text_kind", "profile_id source_id", "doc_text text"
        )
        .union(notes.selectExpr("concat(category, '_note')", "note_id", "doc_text"))
        .union(upload_texts.select("kind", "file_id", "text"))
    )
    return texts.withColumn("embedding", encode("text"))
