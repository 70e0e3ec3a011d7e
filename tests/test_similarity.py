"""Tests for exact and approximate similarity search (against brute force) and the text encoder."""

import numpy as np
import pyarrow as pa
import pytest

from stockcast.operators import approximate_search, similarity, text_encoding
from stockcast.plans import uploads
from tests.support import (
    sample_dir,
    run_duckdb_query,
    collect_sorted_tuples,
    make_upload_row,
    write_inputs,
)


def cosine_similarities(queries, corpus):
    left, right = (np.array(side, float) for side in (queries, corpus))
    norm_products = np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    return np.round(left @ right.T / norm_products, 4)


@pytest.fixture
def vectors():
    """Return a vector factory that uses small integers so duplicates and score ties are common."""
    rng = np.random.default_rng(5)
    return lambda n: [[float(x) for x in rng.choice([-1, 1, 2], 3)] for _ in range(n)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("tile_rows", [7, similarity.TILE_ROWS])
def test_nearest_neighbours_match_brute_force_for_any_tile_size(
    spark, vectors, tile_rows
):
    queries = list(zip([1] * 50 + [2, 3], range(52), vectors(52)))
    corpus = list(zip([1] * 40 + [2, 2, 4], range(43, 0, -1), vectors(43)))
    expected = []
    for shop, query_id, vector in queries:
        candidates = [
            (-cosine_similarities([vector], [other])[0, 0], id_)
            for other_shop, id_, other in corpus
            if other_shop == shop
        ]
        top_matches = [(id_, -score) for score, id_ in sorted(candidates)[:3]] or [
            (None, None)
        ]
        expected += [
            (query_id, rank, *match) for rank, match in enumerate(top_matches, start=1)
        ]
    neighbours = similarity.find_nearest_neighbours(
        spark.createDataFrame(queries, "shop int, probe int, vector array<float>"),
        spark.createDataFrame(corpus, "shop int, id int, vector array<float>"),
        ["shop"],
        "id",
        k=3,
        keep_unmatched=True,
        tile_rows=tile_rows,
    )
    assert (
        collect_sorted_tuples(neighbours, "probe", "match_rank", "id", "similarity")
        == expected
    )


@pytest.mark.parametrize("tile_rows", [4, similarity.TILE_ROWS])
def test_shared_corpus_candidates_include_best_match_per_category(
    spark, vectors, tile_rows
):
    queries, notes = vectors(10), vectors(12)
    pairs = similarity.find_candidates_by_category(
        spark.createDataFrame(enumerate(queries), "probe int, vector array<float>"),
        spark.createDataFrame(
            zip(range(12), "ab" * 6, notes),
            "id int, category string, vector array<float>",
        ),
        "id",
        tile_rows,
    )
    scores = cosine_similarities(queries, notes)
    expected = [
        (n, "ab"[category], scores[n, category::2].max())
        for n in range(10)
        for category in (0, 1)
    ]
    assert (
        collect_sorted_tuples(pairs.groupBy("probe", "category").max("similarity"))
        == expected
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_approximate_search_finds_close_matches(spark, size):
    data_dir = sample_dir(size)
    files = run_duckdb_query(
        data_dir, "SELECT * FROM upload_vectors WHERE item_vector IS NOT NULL"
    )
    profiles = run_duckdb_query(data_dir, "SELECT * FROM item_profiles")
    scores = cosine_similarities(
        files["item_vector"].to_pylist(), profiles["embedding"].to_pylist()
    )
    row_by_file_id = {id_: row for row, id_ in enumerate(files["file_id"].to_pylist())}
    column_by_profile_id = {
        id_: column for column, id_ in enumerate(profiles["profile_id"].to_pylist())
    }

    approx_scores = np.full((len(files), 3), -1.0)
    for match in uploads.approx_profile_search(spark, data_dir).collect():
        row = row_by_file_id[match.file_id]
        assert match.similarity == scores[row, column_by_profile_id[match.profile_id]]
        approx_scores[row, match.match_rank - 1] = match.similarity
    assert (np.diff(approx_scores) <= 0).all()
    exact_scores = -np.sort(-scores)[:, :3]
    for rank in (0, 2):
        is_close = exact_scores[:, rank] >= 0.6
        assert (
            approx_scores[is_close, rank] >= exact_scores[is_close, rank] - 0.02
        ).mean() >= 0.95


@pytest.mark.parametrize("max_cells", [approximate_search.MAX_CELLS, 20])
def test_recall_among_twenty_thousand_profiles(spark, max_cells):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(400, 32))
    corpus, queries = (
        (centroids[rng.integers(400, size=n)] + rng.normal(0, 0.5, (n, 32))).astype(
            np.float32
        )
        for n in (20_000, 300)
    )

    def make_vector_df(id_column, vectors):
        return spark.createDataFrame(
            pa.table({id_column: range(len(vectors)), "vector": list(vectors)})
        )

    neighbours = approximate_search.find_approximate_neighbours(
        make_vector_df("probe", queries),
        make_vector_df("id", corpus),
        "id",
        k=3,
        max_cells=max_cells,
    )
    top_matches = np.argsort(-cosine_similarities(queries, corpus))[:, :3]
    ground_truth = {
        (query_id, match)
        for query_id, matches in enumerate(top_matches)
        for match in matches
    }
    assert len(
        ground_truth & set(collect_sorted_tuples(neighbours, "probe", "id"))
    ) >= 0.95 * len(ground_truth)


def test_approximate_search_handles_many_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    distinct = rng.normal(size=(200, 8)).tolist()
    corpus = list(enumerate(distinct + [distinct[0]] * 400))
    neighbours = approximate_search.find_approximate_neighbours(
        spark.createDataFrame(
            enumerate([distinct[0]] * 300), "probe int, vector array<float>"
        ),
        spark.createDataFrame(corpus, "id int, vector array<float>"),
        "id",
        k=3,
    )
    counts = neighbours.groupBy("match_rank", "id", "similarity").count()
    assert collect_sorted_tuples(counts) == [
        (1, 0, 1.0, 300),
        (2, 200, 1.0, 300),
        (3, 201, 1.0, 300),
    ]


def test_similar_texts_have_similar_embeddings(spark):
    texts = [
        "Plum Tart",
        "items sold in this dataset: PLUM tarts",
        "Bilge Pump",
        "of the 12",
        None,
    ]
    documents = spark.createDataFrame([(text,) for text in texts], "doc_text string")
    encode = text_encoding.fit_encoder(documents.limit(0))
    tart, tarts, pump, stop_words, missing = (
        v for (v,) in documents.select(encode("doc_text")).collect()
    )
    assert stop_words is missing is None
    assert np.dot(tart, tarts) > 0.6 > 0.3 > np.dot(tart, pump)


def test_encoder_downweights_phrases_common_to_all_documents(spark):
    texts = [
        (f"{name}, delivered twice a week",)
        for name in ("Plum Tart", "Fig Roll", "Tea")
    ]
    documents = spark.createDataFrame(texts, "doc_text string")
    encode = text_encoding.fit_encoder(documents)
    tart, roll, _ = (v for (v,) in documents.select(encode("doc_text")).collect())
    assert abs(np.dot(tart, roll)) < 0.2


def test_domain_decision_from_text_agrees_with_external_encoder(spark, sample):
    internal = uploads.domain_decision_from_text(spark, sample).toPandas()
    external = uploads.domain_decision(spark, sample).toPandas()
    joined = internal.merge(external, on="file_id", suffixes=("", "_outside"))
    assert len(joined) == len(internal) == len(external)
    assert (
        joined.status[joined.status_outside == "accepted"] == "accepted"
    ).mean() >= 0.95
    assert set(joined.status[joined.boundary_hit_outside]) == {"rejected"}
    out_of_domain = joined[joined.item_sim_outside.between(0, 0.4)]
    assert (
        len(out_of_domain) > 10 and (out_of_domain.status == "accepted").mean() <= 0.1
    )


def test_domain_decision_from_text_considers_all_rows_of_a_file(spark, tmp_path):
    in_domain = ["Plum Tart", "plum tart", "PLUM TART", "Plum tart", "Plum Tarts"]
    pumps = ["Bilge Pump"] * 5000
    discs = ["Brake Disc"] * 5000
    names_per_file = [
        in_domain + pumps,
        in_domain + discs,
        pumps[:60] + in_domain * 200,
    ]
    texts = ["\n".join(["item_name", *names]) for names in names_per_file]
    data_dir = write_inputs(
        tmp_path,
        upload_files=[
            make_upload_row(file_id, csv_text=text)
            for file_id, text in enumerate(texts)
        ],
        item_profiles=[
            {"profile_id": 1, "shop_id": 1, "doc_text": "Plum Tart, a baked snack"}
        ],
        domain_notes=[
            {"note_id": 1, "category": "boundary", "doc_text": "Cleats and bilge pumps"}
        ],
    )
    decisions = uploads.domain_decision_from_text(spark, data_dir)
    assert collect_sorted_tuples(decisions, "file_id", "boundary_hit", "status") == [
        (0, True, "rejected"),
        (1, False, "rejected"),
        (2, False, "accepted"),
    ]


def test_domain_decision_from_text_handles_in_domain_out_of_domain_and_missing_names(
    spark, tmp_path
):
    texts = [
        "item_name\nPlum Tarts",
        "item_name\nBilge Pump",
        "item_name\nNA",
        "a;b\n1;2",
        None,
    ]
    data_dir = write_inputs(
        tmp_path,
        upload_files=[
            make_upload_row(file_id, csv_text=text)
            for file_id, text in enumerate(texts)
        ],
        item_profiles=[
            {"profile_id": 1, "shop_id": 1, "doc_text": "Plum Tart, a baked snack"}
        ],
        domain_notes=[
            {"note_id": 1, "category": "boundary", "doc_text": "Cleats and bilge pumps"}
        ],
    )
    decisions = uploads.domain_decision_from_text(spark, data_dir)
    assert collect_sorted_tuples(decisions, "file_id", "boundary_hit", "status") == [
        (0, False, "accepted"),
        (1, True, "rejected"),
        *[(file_id, False, "warning") for file_id in (2, 3, 4)],
    ]


def test_domain_embeddings_are_complete_and_retrieve_relevant_documents(spark, sample):
    texts = uploads.domain_text_embedding(spark, sample).toPandas()
    n_files = uploads.upload_query_sentences(spark, sample).count()
    n_documents = len(
        run_duckdb_query(
            sample, "FROM item_profiles UNION ALL BY NAME FROM domain_notes"
        )
    )
    assert (
        len(texts.drop_duplicates(["text_kind", "source_id"]))
        == 2 * n_files + n_documents
    )
    embeddings = np.stack(texts.embedding)
    assert embeddings.shape == (len(texts), text_encoding.DIMENSIONS)
    np.testing.assert_allclose(np.linalg.norm(embeddings, axis=1), 1, rtol=1e-5)

    corpus = texts[texts.text_kind.isin(["item_profile", "boundary_note"])]
    queries = texts[
        (texts.text_kind == "item_sentence") & ~texts.text.str.contains("unknown")
    ]
    nearest = corpus.text.iloc[
        (embeddings[queries.index] @ embeddings[corpus.index].T).argmax(axis=1)
    ]
    names_per_query = queries.text.str.partition(": ")[2].str.split(", ")
    has_name_match = [
        any(name in text for name in names)
        for names, text in zip(names_per_query, nearest)
    ]
    assert np.mean(has_name_match) > 0.8
