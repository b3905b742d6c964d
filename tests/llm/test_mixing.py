from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from firmscore.llm import queries
from firmscore.llm.mixing import TemperatureMix
from firmscore.operators.frames import create_literal_df
from tests.llm.support import make_documents_df, with_duplicate_and_null_ids
from tests.support import assert_same_rows, get_final_plan

TOTALS = np.array([900_000, 90_000, 9_000, 1_000])


def compute_weights(spark, mix: TemperatureMix):
    totals = create_literal_df(
        spark, enumerate(TOTALS.tolist()), "source long, tokens long"
    )
    return mix.weights(totals).orderBy("source").toPandas()


def compute_normalized_entropy(weights) -> float:
    return -(weights * np.log(weights)).sum() / np.log(len(weights))


@pytest.fixture(scope="module")
def skewed(spark):
    """Return documents with one dominant source, two smaller sources and some null sources."""
    return spark.range(5000).selectExpr(
        "id AS doc_id",
        "repeat('word ', id % 40) AS text",
        "CASE WHEN id < 4000 THEN 'a' WHEN id < 4600 THEN 'b' WHEN id < 4850 THEN '' END AS source",
    )


def test_exponent_achieves_target_entropy(spark):
    result = compute_weights(spark, TemperatureMix(target_entropy=0.6, max_epochs=1000))
    unnormalized_weights = TOTALS ** result.exponent[0]
    assert np.allclose(result.weight, unnormalized_weights / unnormalized_weights.sum())
    assert compute_normalized_entropy(result.weight) == pytest.approx(0.6, abs=1e-6)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    result = compute_weights(spark, TemperatureMix(target_entropy=0.99, max_epochs=4))
    assert 3.9999 < result.epochs.max() <= 4
    assert compute_normalized_entropy(result.weight) < 0.99


def test_preserves_mix_above_target_entropy_and_rejects_excessive_budget(spark):
    assert set(compute_weights(spark, TemperatureMix(target_entropy=0.1)).epochs) == {
        1.0
    }
    with pytest.raises(ValueError, match="cannot give"):
        compute_weights(spark, TemperatureMix(budget=5_000_000))


def test_sources_meet_token_budgets_and_are_evenly_interleaved(spark, skewed):
    mix = TemperatureMix(
        target_entropy=1, max_epochs=100, budget=40_000, block_tokens=150
    )
    mixed = mix.apply(skewed)
    rows = mixed.toPandas().assign(tokens=lambda pdf: pdf.doc_id % 40 + 1)
    assert rows.position.between(0, 1, inclusive="left").all()
    assert not rows.duplicated(["doc_id", "epoch"]).any()
    assert rows.source.nunique(dropna=False) == 4
    for _, source_rows in rows.groupby("source", dropna=False):
        sample_counts = Counter(source_rows.doc_id).values()
        assert (
            abs(source_rows.tokens.sum() - 10_000) <= 21
            and max(sample_counts) - min(sample_counts) <= 1
        )
        assert source_rows.tokens[source_rows.position < 0.5].sum() == pytest.approx(
            5000, rel=0.2
        )
    assert_same_rows(mixed, mix.apply(skewed.repartition(7)))


def test_single_source_with_edge_case_rows_is_sampled_once(spark):
    documents = with_duplicate_and_null_ids(
        make_documents_df(spark, [None, "", "a b", "long " * 300_000])
    )
    mixed = TemperatureMix().apply(documents)
    assert_same_rows(
        mixed.drop("epoch", "position"), documents.drop("epoch", "position")
    )


def test_empty_table(spark):
    assert TemperatureMix().apply(make_documents_df(spark, [])).collect() == []


def test_query_samples_every_source_without_python_udfs(spark, small):
    mixed = queries.mixed_sources(spark, small)
    sources = (
        spark.read.parquet(f"{small}/documents.parquet").select("source").distinct()
    )
    assert_same_rows(mixed.select("source").distinct(), sources)
    assert "Python" not in get_final_plan(mixed)
