"""Compare query vectors against every vector in a table using a blockwise cross join.

Neither side is broadcast or assumed to be small. Blocks are hash-partitioned by id, so they stay
balanced even with many duplicate vectors. Each side is shuffled once per block of the other side,
so blocks are as large as task memory allows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from firmscore.llm.arrays import from_list_array, list_element_positions, find_runs
from firmscore.llm.rows import deduplicate_by_id

# Approximate maximum number of components in a block's matrix: 32 MB in double precision.
BLOCK_COMPONENTS = 1 << 22

# Smaller blocks do not justify the overhead of a separate task.
_ROWS_PER_TASK = 4096


class Blocks(NamedTuple):
    """Rows with a `block` index in the range [0, `count`)."""

    rows: DataFrame
    count: int


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and only finite components.

    Rows are deduplicated by id (see `deduplicate_by_id`).
    """
    selected = vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return deduplicate_by_id(selected, "vec_id").filter(is_finite)


def partition_into_blocks(
    vectors: DataFrame, rows_per_block: int | None, spread: bool = False
) -> Blocks:
    """Hash-partition the vectors into blocks of roughly `rows_per_block` rows or fewer.

    The default size is `BLOCK_COMPONENTS` divided by the largest vector dimension. With `spread`,
    a table too small to fill one block per core is split into smaller blocks.
    """
    n_rows, max_dim = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
    rows_per_block = rows_per_block or math.ceil(BLOCK_COMPONENTS / (max_dim or 1))
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism if spread else 1
    n_blocks = max(
        1, math.ceil(n_rows / rows_per_block), min(n_cores, n_rows // _ROWS_PER_TASK)
    )
    block_id = pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
    return Blocks(vectors.withColumn("block", block_id), n_blocks)


def map_block_pairs(
    queries: Blocks,
    targets: Blocks,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `search` to every pair of query and target blocks and return the combined results."""

    def replicate_and_group(
        blocks: Blocks, block_col: str, other_block_col: str, n_replicas: int
    ):
        replica_ids = explode(sequence(lit(0), lit(n_replicas - 1)))
        replicated = blocks.rows.withColumnRenamed("block", block_col).withColumn(
            other_block_col, replica_ids
        )
        return replicated.groupBy("query_block", "target_block")

    def search_unless_empty(query_block: pa.Table, target_block: pa.Table) -> pa.Table:
        return (
            search(query_block, target_block)
            if len(query_block) and len(target_block)
            else pa.table({})
        )

    left = replicate_and_group(queries, "query_block", "target_block", targets.count)
    right = replicate_and_group(targets, "target_block", "query_block", queries.count)
    return left.cogroup(right).applyInArrow(search_unless_empty, schema)


def to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's `embedding` column to a matrix, zero-padded to a common width."""
    columns = [from_list_array(table["embedding"]) for table in tables]
    max_dim = max(1, *(lengths.max() for _, lengths in columns))
    matrices = []
    for values, lengths in columns:
        matrices.append(np.zeros((len(lengths), max_dim), values.dtype))
        matrices[-1][np.arange(max_dim) < lengths[:, None]] = values
    return matrices


def count_preceding_duplicates(vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each matrix row, count the identical rows with a smaller id.

    Ties go to the smaller id and a query excludes only itself, so a row with more than k preceding
    duplicates can never be in the top k. A score bound cannot distinguish it from the first one.
    """
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, group_ids))
    counts = np.empty(len(ids), np.int32)
    counts[order] = list_element_positions(np.bincount(group_ids))
    return counts


def top_k_indices_per_query(
    queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top `k` scores, by descending score then ascending id."""
    order = np.lexsort((ids, -scores, queries))
    return order[list_element_positions(find_runs(queries[order])[1]) < k]
