"""Test the pipeline on sample documents with injected duplicates, contamination and edge cases."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from stockcast.session import stage
from tests.llm.support import count_rows, create_documents_df, replace_words, table

EXTRA_COLUMNS = "lang string, source string"


def write_tables(spark, data_dir, rows, items):
    create_documents_df(spark, rows, EXTRA_COLUMNS).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, sample, tmp_path):
    sample_rows = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    clean_rows = []
    for lang in ("en", "de"):
        words = sorted(
            {
                w
                for row in sample_rows
                if row["lang"] == lang
                for w in row["text"].split()
            }
        )
        clean_rows += [
            (len(clean_rows) + n, " ".join(words[n::40]), lang, "abc"[n % 3])
            for n in range(40)
        ]
    text = clean_rows[0][1]
    leaked_text = " ".join(clean_rows[1][1].split()[50:80])
    injected_rows = [
        *[(101, None, "en", "a"), (102, "", None, None), (103, "1 2 3", "de", "a")],
        *[(-1, text, "en", "a"), clean_rows[2]],
        (104, replace_words(text, 9), "en", "b"),
        (None, " ".join(reversed(text.split())), None, None),
    ]
    data_dir = write_tables(
        spark, tmp_path, clean_rows + injected_rows, [(1, leaked_text)]
    )

    docs_df, removed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(stage_fn(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes and count_rows(
            filtered_df
        ) <= count_rows(docs_df)
        removed_ids[name] = sorted(
            row[0] for row in (count_rows(docs_df) - count_rows(filtered_df)).elements()
        )
        docs_df = filtered_df
    assert removed_ids == {
        "language_id": [101, 102, 103],
        "exact_dedup": [-1, 2],
        "near_dedup": [104],
        "decontamination": [1],
    }

    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    assert set(count_rows(mixed_df.drop("epoch"))) <= set(count_rows(docs_df))
    words = Counter()
    for row in mixed_df.collect():
        words[row.source] += len(row.text.split())
    assert words["a"] > 2 * words["b"] > 3 * words["c"] > 0


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
