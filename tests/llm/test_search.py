from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from firmscore.llm import metric_tree, queries
from firmscore.llm.tile_search import (
    find_nearest_neighbours,
    quantise,
    iter_candidate_pairs,
)
from firmscore.llm.vectors import count_preceding_duplicates, partition_into_blocks
from firmscore.operators.frames import create_literal_df
from tests.llm.support import run_reference_sql, with_duplicate_and_null_ids
from tests.support import assert_same_rows

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def make_vectors_df(spark, vectors):
    return create_literal_df(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )


def brute_force_top_k(valid_vectors: dict[int, list], k: int) -> list[tuple]:
    rows = []
    for query_id in (n for n in valid_vectors if n % 5 == 0):
        scores = {
            n: sum(a * b for a, b in zip(valid_vectors[query_id], v))
            for n, v in valid_vectors.items()
        }
        ranked = sorted(set(valid_vectors) - {query_id}, key=lambda n: (-scores[n], n))[
            :k
        ]
        rows += [(query_id, rank, n, scores[n]) for rank, n in enumerate(ranked, 1)]
    return rows


def tree_search(vectors, k: int):
    vectors = metric_tree.to_fixed_point(vectors)
    index = metric_tree.build_index(vectors, page_size=4, block_rows=150)
    return metric_tree.search_top_k(
        index, vectors.filter("vec_id % 5 = 0"), k, block_rows=50
    )


def tile_search(vectors, k: int):
    return find_nearest_neighbours(
        vectors.filter("vec_id % 5 = 0"), vectors, k, block_rows=60
    )


@pytest.fixture(scope="module")
def vectors() -> list:
    """Return vectors with widely varying norms, a third of them duplicates, plus edge cases."""
    rng = np.random.default_rng(6)
    random_vectors = rng.normal(size=(250, 6)) * rng.lognormal(size=(250, 1))
    edge_cases = [[0.0] * 6, [0.0] * 6, [], [2.0], [1e-9] * 6, [4e6, 0, 0, 0, 0, 0, 1]]
    return (
        INVALID_VECTORS
        + edge_cases
        + random_vectors.tolist()
        + [[3.0, 1, 4, 1, 5, 9]] * 130
    )


def test_tree_search_matches_brute_force(spark, vectors):
    valid_vectors = {
        n: [math.floor(1024 * x) for x in v] for n, v in enumerate(vectors) if n >= 4
    }
    result = tree_search(
        with_duplicate_and_null_ids(make_vectors_df(spark, vectors), "vec_id"), 7
    )
    assert_same_rows(result, brute_force_top_k(valid_vectors, 7))


def test_tile_search_matches_brute_force(spark, vectors):
    valid_vectors = {
        n: [float(x) for x in v] for n, v in enumerate(vectors) if n >= 4 and any(v)
    }
    result = tile_search(
        with_duplicate_and_null_ids(make_vectors_df(spark, vectors), "vec_id"), 7
    )
    assert_same_rows(result, brute_force_top_k(valid_vectors, 7))


@pytest.mark.parametrize("search", [tree_search, tile_search])
@pytest.mark.parametrize(
    ("few", "n_rows"), [([], 0), ([[1.0]], 0), ([[1.0], [-1.0], [2.0]], 2)]
)
def test_fewer_than_k_candidates(spark, search, few, n_rows):
    assert len(search(make_vectors_df(spark, few), 10).collect()) == n_rows


@pytest.mark.parametrize(("width", "n_blocks"), [(0, 1), (64, 1), (1024, 5)])
def test_block_size_adapts_to_vector_dimension(spark, width, n_blocks):
    vectors = spark.range(20_000).selectExpr(
        "id AS vec_id", f"array_repeat(1D, {width}) embedding"
    )
    cores = spark.sparkContext.defaultParallelism
    assert partition_into_blocks(vectors, None).count == n_blocks
    assert partition_into_blocks(vectors, None, spread=True).count == max(
        n_blocks, min(cores, 4)
    )


def test_scores_saturate_on_int64_overflow(spark):
    scores = tree_search(
        make_vectors_df(spark, [[1e30], [-1e30], [1e30], [0.0]]), 3
    ).orderBy("rank")
    assert scores.select("vec_id", "score").collect() == [
        (2, 2**63 - 1),
        (3, 0),
        (1, 1 - 2**63),
    ]


def test_tree_search_skips_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(7)
    points = rng.normal(size=(40, 16)).repeat(100, axis=0) + rng.normal(
        0, 0.05, (4000, 16)
    )
    block = pa.table(
        {
            "block": [0] * 4000,
            "vec_id": range(4000),
            "embedding": list((1024 * points).astype(int)),
        }
    )
    search = metric_tree.TreeSearch(block[::100], metric_tree.bulk_load(block, 16), 10)
    assert search.results().num_rows == 400
    assert search.n_computed < 0.2 * 40 * 4000


def test_duplicates_are_counted_in_id_order():
    points = np.array([[1, 2], [2, 1], [1, 2], [1, 2], [0, 0]])
    assert count_preceding_duplicates(points, np.array([9, 8, -3, 4, 5])).tolist() == [
        2,
        0,
        0,
        1,
        0,
    ]


def test_tree_search_avoids_all_pairs_comparison_of_duplicates():
    points = np.random.default_rng(9).integers(-100, 100, (6000, 4))
    points[::3] = 150
    block = pa.table(
        {"block": [0] * 6000, "vec_id": range(6000), "embedding": list(points)}
    )
    search = metric_tree.TreeSearch(block[::300], metric_tree.bulk_load(block, 16), 10)
    neighbour_ids = search.results()["vec_id"].to_pylist()
    assert neighbour_ids == [*range(3, 33, 3)] + [*range(0, 30, 3)] * 19
    assert search.n_computed < 0.1 * 20 * 2000


def test_bounds_prune_most_pairs_and_retain_true_neighbours():
    points = np.random.default_rng(8).normal(size=(3000, 64))
    ((rows, columns),) = iter_candidate_pairs(
        quantise(points[:50]), quantise(points), 20
    )
    nearest = np.argsort(-points[:50] @ points.T)[:, :20]
    assert all(set(nearest[row]) <= set(columns[rows == row]) for row in range(50))
    assert len(rows) < 3 * 20 * 50


@pytest.mark.parametrize("query", [queries.exact_neighbours, queries.tiled_neighbours])
def test_query_matches_reference_sql(spark, small, query):
    assert_same_rows(query(spark, small), run_reference_sql(small, query.__name__))
