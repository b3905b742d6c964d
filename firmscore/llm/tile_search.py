"""Exact nearest neighbour search by inner product, using a block matrix join over int8 vectors.

Each vector is quantised to int8 with its own scale. Multiplying two quantised tiles estimates all
of their inner products, and the norms of the quantisation errors bound the error of each estimate.
A pair is pruned only if k others are guaranteed to score higher. The remaining candidates are
rescored with the original vectors, and each query's results are merged across blocks with a heap.
The bounds always hold, so recall is 1. Duplicate vectors are dropped before tiling, except for the
few that could reach the top k after tie-breaking.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    exists,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from firmscore.llm.arrays import find_runs, to_list_array
from firmscore.llm.vectors import (
    top_k_indices_per_query,
    count_preceding_duplicates,
    filter_finite_vectors,
    map_block_pairs,
    partition_into_blocks,
    to_padded_matrices,
)

_NEIGHBOURS_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"

# Approximate number of inner products per tile, and of elementwise products per rescoring batch.
_TILE_CELLS = 1 << 19

# Sums of int8 products over up to this many dimensions are exact in float32, where matrix
# multiplication is fastest.
_MAX_EXACT_FLOAT32_DIMS = 2**24 // 127**2

# A score's floating-point error is far below this fraction of the product of the norms.
_TOLERANCE = 1e-9


class QuantisedVectors(NamedTuple):
    """Vectors approximated as `scales` times int8 `codes`.

    `lengths` holds the vector norms and `errors` holds the norms of the quantisation errors.
    """

    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray


def find_nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int | None = None
) -> DataFrame:
    """Return the top `k` vectors by inner product for each query, excluding the query's own id.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Each result row has
    `query_id`, a one-based `rank`, `vec_id` and a double-precision `score`. Ties go to the smaller
    id. Null vectors, zero vectors, vectors with a null or non-finite component and rows with a null
    id are dropped, and rows are deduplicated by id. Shorter vectors are zero-padded. If there are
    fewer than `k` candidates, all are returned. The result is empty if either input is empty.
    """

    def search(query_block: pa.Table, target_block: pa.Table) -> pa.Table:
        return _search_block(query_block, target_block, k)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _merge_top_k(batches, k)

    query_blocks = partition_into_blocks(_filter_valid_vectors(queries), block_rows)
    target_blocks = partition_into_blocks(
        _filter_valid_vectors(vectors), block_rows, spread=True
    )
    neighbours_df = map_block_pairs(
        query_blocks, target_blocks, search, _NEIGHBOURS_SCHEMA
    )
    # Each merge bucket streams its input and holds one heap per query.
    merge_bucket = pmod(
        xxhash64("query_id"), lit(query_blocks.count * target_blocks.count)
    )
    merged_df = (
        neighbours_df.withColumn("merger", merge_bucket)
        .groupBy("merger")
        .applyInArrow(merge, _NEIGHBOURS_SCHEMA)
    )
    return merged_df.select(
        "query_id", posexplode(arrays_zip("vec_ids", "scores"))
    ).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        col("col.vec_ids").alias("vec_id"),
        col("col.scores").alias("score"),
    )


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Quantise non-zero vectors to int8, scaling each to a maximum absolute value of 127."""
    scales = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny)
    scaled = vectors / scales[:, None]
    codes = np.rint(scaled).astype(np.int8)
    norms = np.linalg.norm(scaled, axis=1) * scales
    errors = np.linalg.norm(scaled - codes, axis=1) * scales
    return QuantisedVectors(codes, scales, norms, errors + _TOLERANCE * norms)


def iter_candidate_pairs(
    queries: QuantisedVectors, targets: QuantisedVectors, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per tile, the query and target indices of all pairs that could be in the top `k`."""
    exact_dtype = (
        np.float32 if targets.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
    )
    target_matrix = targets.codes.T.astype(exact_dtype)
    n_rows = 1 + _TILE_CELLS // len(targets.codes)
    kth = max(len(targets.codes) - k, 0)
    for start in range(0, len(queries.codes), n_rows):
        codes, scales, norms, errors = (
            values[start : start + n_rows] for values in queries
        )
        estimates = (codes.astype(exact_dtype) @ target_matrix) * np.outer(
            scales, targets.scales
        )
        # With q = q' + e and x = x' + f, q.x - q'.x' = q'.f + e.x; now apply Cauchy-Schwarz.
        error_bounds = np.outer(norms + errors, targets.errors) + np.outer(
            errors, targets.lengths
        )
        thresholds = np.partition(estimates - error_bounds, kth, axis=1)[:, kth]
        rows, columns = np.nonzero(~(estimates + error_bounds < thresholds[:, None]))
        yield start + rows, columns


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    finite_df = filter_finite_vectors(vectors).select(
        "vec_id", col("embedding").cast("array<double>")
    )
    return finite_df.filter(exists("embedding", lambda x: x != 0))


def _search_block(query_block: pa.Table, target_block: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest neighbours within one block, by descending score."""
    queries, targets = to_padded_matrices(query_block, target_block)
    query_ids = np.asarray(query_block["vec_id"])
    target_ids = np.asarray(target_block["vec_id"])
    is_eligible = count_preceding_duplicates(targets, target_ids) <= k
    targets = targets[is_eligible]
    target_ids = target_ids[is_eligible]
    tile_results = []
    # Search for k + 1 neighbours, since a query may match itself.
    for rows, columns in iter_candidate_pairs(
        quantise(queries), quantise(targets), k + 1
    ):
        is_not_self = query_ids[rows] != target_ids[columns]
        rows = rows[is_not_self]
        columns = columns[is_not_self]
        scores = _exact_products(queries, targets, rows, columns)
        top_indices = top_k_indices_per_query(rows, scores, target_ids[columns], k)
        tile_results.append(
            (rows[top_indices], target_ids[columns[top_indices]], scores[top_indices])
        )

    rows, ids, scores = map(np.concatenate, zip(*tile_results))
    run_starts, counts = find_runs(rows)
    return pa.table(
        {
            "query_id": query_ids[rows[run_starts]],
            "vec_ids": to_list_array(ids, counts),
            "scores": to_list_array(scores, counts),
        }
    )


def _exact_products(
    queries: np.ndarray, targets: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each pair from the original vectors.

    Terms are summed left to right, so equal vectors get identical scores in every tile.
    """
    scores = np.empty(len(rows))
    batch_size = 1 + _TILE_CELLS // targets.shape[1]
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.cumsum(
            queries[rows[batch]] * targets[columns[batch]], axis=1
        )[:, -1]
    return scores


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> pa.RecordBatch:
    """Merge sorted neighbour lists into one top `k` list per query using a min-heap."""
    heaps = defaultdict(list)
    for batch in batches:
        for row in batch.to_pylist():
            heap = heaps[row["query_id"]]
            for vec_id, score in zip(row["vec_ids"], row["scores"]):
                if len(heap) < k:
                    heapq.heappush(heap, (score, -vec_id))
                elif (score, -vec_id) > heap[0]:
                    heapq.heapreplace(heap, (score, -vec_id))
                else:
                    break
    ranked = [sorted(heap, reverse=True) for heap in heaps.values()]
    return pa.record_batch(
        {
            "query_id": list(heaps),
            "vec_ids": [
                [-negated_id for _, negated_id in results] for results in ranked
            ],
            "scores": [[score for score, _ in results] for results in ranked],
        }
    )
