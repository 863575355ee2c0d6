"""Every corpus query on empty tables and on tables with nulls, repeated rows and further columns."""

from __future__ import annotations

import pytest

import corpus_pipeline
from eventkeep.llm import (
    archives,
    byte_model,
    fingerprints,
    mixing,
    near_copies,
    packing,
    periodic_runs,
    shingle_links,
    token_files,
    top_vectors,
    toxicity,
    url_trust,
    whitening,
)

ODD = {
    "documents": (
        "doc_id long, text string, lang string, source string, n_chars long, size string, key int",
        [(1, "a b c", "en", "x", 5, "s", 1), (1, "a b c", "en", "x", 5, "s", 1), (2, None, None, None, None, None, None), (3, "", "en", "", 0, "", 0),
         (4, "long " * 50_000, "en", "x", 250_000, "s", 2), (None, "no id", "en", "x", 5, "s", 3), (None, None, None, None, None, None, None)],
    ),
    "labels": ("doc_id long, quality int, toxic int, text string", [(1, 1, 0, "t"), (3, None, 1, "t"), (4, 1, None, None), (None, 1, 1, None)]),
    "pages": (
        "page_id long, url string, html string, host string",
        [(1, "http://a.com/", "<p>", "h"), (1, "http://a.com/", "<p>", "h"), (2, None, None, None), (3, "://", "", None), (None, "http://a.net/es/", "<p>", "h")],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>, label int, vector string",
        [(0, [1.0, 2.0], 1, "v"), (0, [1.0, 2.0], 1, "v"), (20, [float("nan"), 1.0], 1, "v"), (40, None, None, None), (3, [None, 1.0], 1, "v"), (5, [0.5, -1.0], 1, "v"), (None, [1.0, 1.0], 1, "v")],
    ),
}


def document_runs(spark, folder):
    return periodic_runs.run_digests(spark.read.parquet(f"{folder}/documents.parquet"))


#: Each query and how many rows it gives for the odd tables.
QUERIES = {
    toxicity.toxicity_scores: 7,
    packing.packed_documents: 31,
    byte_model.document_scores: 7,
    archives.archived_pages: 5,
    mixing.mixed_sources: 7,
    top_vectors.nearest_embeddings: 1,
    fingerprints.fingerprinted_documents: 4,
    url_trust.judged_pages: 5,
    token_files.token_file_entries: 4,
    near_copies.near_copy_groups: 5,
    document_runs: 7,
    shingle_links.linked_documents: 7,
    whitening.whitened_embeddings: 8,
    corpus_pipeline.run: None,
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    for name, (schema, rows) in ODD.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/odd/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{root}/empty/{name}.parquet")
    return root


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: f"{q.__module__.split('.')[-1]}.{q.__name__}")
def test_odd_rows_have_results(spark, folders, query):
    rows = query(spark, f"{folders}/odd").collect()
    assert len(rows) == QUERIES[query] or QUERIES[query] is None and rows


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: f"{q.__module__.split('.')[-1]}.{q.__name__}")
def test_empty_tables_give_empty_results(spark, folders, query):
    assert query(spark, f"{folders}/empty").collect() == []
