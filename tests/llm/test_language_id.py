"""Test language identification for held-out accuracy and score calibration."""

import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, when

from stockcast.llm import jobs, language_id
from stockcast.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tests.llm.support import count_rows, create_documents_df


@pytest.fixture(scope="module")
def labelled(sample):
    return pq.read_table(f"{sample}/documents.parquet").to_pylist()


@pytest.fixture(scope="module")
def model(spark, sample):
    return train_language_model(
        jobs.read_table(spark, sample, "documents").filter("doc_id < 700")
    )


def get_text_for_language(labelled, lang):
    return " ".join(row["text"] for row in labelled[700:] if row["lang"] == lang)


def test_job_is_accurate_on_held_out_data_without_label_leakage(
    spark, sample, labelled, tmp_path
):
    held_out_ids = {
        row["doc_id"] for row in labelled if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    }
    corrupted_lang = when(col("doc_id").isin(held_out_ids), "xx").otherwise(col("lang"))
    mislabelled_df = jobs.read_table(spark, sample, "documents").withColumn(
        "lang", corrupted_lang
    )
    mislabelled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")

    predictions = sorted(jobs.language_id(spark, sample).collect())
    assert {row.doc_id for row in predictions if row.held_out} == held_out_ids
    true_labels = {row["doc_id"]: row["lang"] for row in labelled}
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
    assert np.mean([row.rejected for row in predictions]) <= 0.005
    rerun_predictions = sorted(jobs.language_id(spark, str(tmp_path)).collect())
    assert [row.lang_pred for row in rerun_predictions] == [
        row.lang_pred for row in predictions
    ]
    assert [row.score for row in rerun_predictions] == pytest.approx(
        [row.score for row in predictions]
    )


def test_single_word_scores_are_calibrated(model, labelled):
    rng = random.Random(10)
    words = [
        (lang, word)
        for lang in model.languages
        for word in rng.sample(get_text_for_language(labelled, lang).split(), 1500)
        if word.isalpha()
    ]
    predictions = model.predict(pa.array([word for _, word in words]))
    correct = np.array(predictions.field("lang_pred")) == [lang for lang, _ in words]
    scores = np.array(predictions.field("score"))
    rejected = np.array(predictions.field("rejected"))
    assert abs(scores.mean() - correct.mean()) < 0.03
    assert correct[~rejected].mean() > 0.9 and correct[rejected].mean() < 0.7


def test_handles_edge_case_rows(spark, model, labelled):
    english = get_text_for_language(labelled, "en")
    german = get_text_for_language(labelled, "de")
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, "12 + 3 … 😀"),
            (None, german),
            (4, german),
            (4, german),
        ],
        (5, f"{english[:200_000]} {german * 25}"),
        (6, "Этот текст написан на языке, которого модель никогда не видела"),
    ]
    input_df = create_documents_df(spark, rows)
    result_df = identify_languages(input_df, model)
    assert count_rows(
        result_df.filter("doc_id IS DISTINCT FROM 6"), "doc_id", "lang_pred"
    ) == Counter(
        [
            (1, "und"),
            (2, "und"),
            (3, "und"),
            (None, "de"),
            (4, "de"),
            (4, "de"),
            (5, "de"),
        ]
    )
    assert all(0 <= score <= 1 for (score,) in count_rows(result_df, "score"))
    filtered_df = drop_unidentified(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert count_rows(filtered_df, "doc_id") == Counter([(None,), (4,), (4,), (5,)])


@pytest.mark.parametrize("block_rows", [1, 7])
def test_scores_are_independent_of_block_size(model, labelled, monkeypatch, block_rows):
    word_pairs = zip(
        get_text_for_language(labelled, "en").split()[:100],
        get_text_for_language(labelled, "de").split(),
    )
    texts = pa.array([sep.join(pair) for pair in word_pairs for sep in ("", " ")])
    expected = model.predict(texts).field("score").to_pylist()
    monkeypatch.setattr(language_id, "_BLOCK_ROWS", block_rows)
    assert model.predict(texts).field("score").to_pylist() == pytest.approx(
        expected, abs=1e-5
    )


def test_peak_memory_is_bounded_for_very_long_word(model):
    texts = pa.array(["letters" * 1_000_000])
    tracemalloc.start()
    try:
        model.predict(texts)
        assert tracemalloc.get_traced_memory()[1] < 2 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_tolerates_invalid_utf8(spark, model, labelled):
    # Prepend invalid UTF-8 bytes to simulate corrupted text.
    valid_df = create_documents_df(spark, [(1, get_text_for_language(labelled, "fr"))])
    corrupted_df = valid_df.withColumn("text", expr("string(X'FFC3') || text"))
    assert identify_languages(corrupted_df, model).first().lang_pred == "fr"


def test_trains_on_few_labels_with_nulls_and_duplicates(spark):
    rows = [(1, "aaa aab", "a")] * 50 + [(2, "zzz zzy", "z")]
    rows += [(3, "mmm", None), (4, None, "n"), (5, "42", "n")]
    small_model = train_language_model(
        create_documents_df(spark, rows, "lang string"), sample_bytes=4
    )
    assert small_model.languages == ["a", "z"]
    assert small_model.predict(pa.array(["aaa", "zzy"])).field(
        "lang_pred"
    ).to_pylist() == ["a", "z"]


def test_untrained_model_rejects_only_texts_without_letters(spark):
    untrained_model = train_language_model(
        create_documents_df(spark, [], "lang string")
    )
    result_df = identify_languages(
        create_documents_df(spark, [(1, "word"), (2, "1")]), untrained_model
    )
    assert count_rows(result_df) == Counter(
        [(1, "und", 0.0, False), (2, "und", 0.0, True)]
    )
    assert (
        identify_languages(create_documents_df(spark, []), untrained_model).collect()
        == []
    )
