"""Test each query on tables that contain only synthetic edge-case rows."""

from __future__ import annotations

import pytest

from firmscore.llm import queries
from firmscore.operators.frames import create_literal_df
from tests.llm.support import DOCUMENTS_SCHEMA, with_conflicting_columns

TEXTS = {
    "extreme": [
        "字" * 500_000,
        "ab" * 500_000,
        "a " * 500_000,
        "token=" * 100_000,
        "\0 \0",
        None,
    ],
    "blank": [None, "", " \n", None],
}


@pytest.fixture(scope="module", params=TEXTS)
def corpus(request, spark, tmp_path_factory) -> tuple[str, set[int]]:
    """Write a corpus and return its directory and document IDs, which include the int64 limits."""
    texts = TEXTS[request.param]
    data_dir = tmp_path_factory.mktemp("odd")
    doc_ids = [-(2**63), 2**63 - 1, -1, 0, 1, 2][: len(texts)]
    documents = [
        (doc_id, text, None, None, None) for doc_id, text in zip(doc_ids, texts)
    ]
    labels = [(doc_id, index % 2, index % 2) for index, doc_id in enumerate(doc_ids)]
    for name, rows, schema in [
        ("documents", documents, DOCUMENTS_SCHEMA),
        ("labels", labels, "doc_id long, quality int, toxic int"),
    ]:
        df = with_conflicting_columns(create_literal_df(spark, rows, schema))
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir), set(doc_ids)


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.near_copy_components,
        queries.repeated_passages,
        queries.quality_scores,
        queries.mixed_sources,
        queries.secret_spans,
        queries.toxicity_scores,
    ],
)
def test_returns_every_document_without_nulls_or_nans(spark, corpus, query):
    data_dir, doc_ids = corpus
    rows = query(spark, data_dir).drop("source").collect()
    assert {row.doc_id for row in rows} == doc_ids
    assert all(value is not None and value == value for row in rows for value in row)
