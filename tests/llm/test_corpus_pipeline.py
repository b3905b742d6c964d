"""Corpus pipeline tests. The documents and the secret are synthetic test data."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from firmscore.operators.frames import create_literal_df
from firmscore.sources.workspace import materialize
from tests.llm.support import DOCUMENTS_SCHEMA, random_prose, with_conflicting_columns
from tests.support import assert_same_rows

JUNK_DOC_IDS = range(0, 200, 5)
COPY, NEAR_COPY, WITH_SECRET = 200, 201, 202


def write_corpus(spark, folder, documents, labels) -> str:
    df = with_conflicting_columns(create_literal_df(spark, documents, DOCUMENTS_SCHEMA))
    df.write.parquet(f"{folder}/documents.parquet")
    df = create_literal_df(spark, labels, "doc_id long, quality int")
    df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    rng = random.Random(9)
    texts = [random_prose(rng, 20) for _ in range(200)]
    texts = [
        text.replace(" ", "### ") if n in JUNK_DOC_IDS else text
        for n, text in enumerate(texts)
    ]
    texts += [
        texts[1],
        f"{texts[2]} The end.",
        f"{random_prose(rng, 20)} password: made-up-value",
    ]
    rows = [
        (n, text, "en", "large" if n % 8 else None, len(text))
        for n, text in enumerate(texts)
    ]
    rows += [
        rows[3],
        (None, random_prose(rng, 20), None, None, None),
        (300, None, None, None, None),
    ]
    labels = [(n, int(n not in JUNK_DOC_IDS)) for n in range(150)]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)


@pytest.fixture(scope="module")
def tables(spark, corpus) -> list:
    """Return the input DataFrame followed by the output of each stage."""
    stage_dfs = [spark.read.parquet(f"{corpus}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus), "stage"))
    return stage_dfs


def count_doc_ids(df) -> Counter:
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_all_stages_except_last_preserve_schema(tables):
    assert all(df.dtypes == tables[0].dtypes for df in tables[:-1])


def test_removes_low_quality_documents_then_duplicates(tables):
    assert set(count_doc_ids(tables[0]) - count_doc_ids(tables[1])) - {300} == set(
        JUNK_DOC_IDS
    )
    assert count_doc_ids(tables[1]) - count_doc_ids(tables[2]) == Counter(
        [COPY, NEAR_COPY, 3, None]
    )


def test_redaction_changes_only_the_secret(tables):
    (row,) = tables[3].exceptAll(tables[2]).collect()
    assert row.doc_id == WITH_SECRET and row.n_chars == len(row.text)
    assert row.text.endswith("password: [REDACTED]")


def test_upsamples_small_source_and_packs_every_sampled_row(tables):
    before, after = (dict(df.groupBy("source").count().collect()) for df in tables[3:5])
    assert after[None] > 2 * before[None] and after["large"] < before["large"]
    assert count_doc_ids(tables[5]) == count_doc_ids(tables[4])


def test_run_applies_all_stages(spark, corpus, tables):
    assert_same_rows(corpus_pipeline.run(spark, corpus), tables[-1])


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
