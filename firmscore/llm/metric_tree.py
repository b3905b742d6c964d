"""Exact top-k search by integer inner product, over a forest of M-trees.

The table is partitioned into blocks, each indexed by an M-tree (Ciaccia, Patella and Zezula, 1997).
A tree consists of pages of entries. Each routing entry has a child page and a covering radius, and
every entry stores the distance to its parent. Queries visit pages in best-first order. The triangle
inequality on the stored distances prunes entries before their own distance is computed, and stops
the search once no queued page can improve the result. Entries also store the minimum number of
preceding duplicates of any vector in their subtree (the `earlier_copies` column), which prunes the
pages of a large group of identical vectors.

The inner product is not a metric, so vectors are mapped onto the unit sphere: they are scaled by
the block's maximum norm and augmented with one coordinate that brings their norm to 1 (Bachrach et
al., 2014). A smaller distance to the query then means a higher inner product. Distances only guide
the search; ranking uses exact integer scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, floor, row_number, transform

from firmscore.llm.arrays import (
    list_parent_indices,
    list_element_positions,
    find_runs,
    to_list_array,
)
from firmscore.llm.vectors import (
    Blocks,
    top_k_indices_per_query,
    count_preceding_duplicates,
    filter_finite_vectors,
    map_block_pairs,
    partition_into_blocks,
    to_padded_matrices,
)

_INDEX_SCHEMA = (
    "block int, page int, vec_id long, embedding array<long>, "
    "parent_distance double, radius double, child_page int, earlier_copies int"
)
_NO_CHILD = -1

# Pruning bounds are widened by more than the rounding error, so that ties are never pruned.
_TOLERANCE = 1e-5
_MAX_SCORE = np.iinfo(np.int64).max

# Queries are batched so that each search step performs about this many multiplications.
_PRODUCTS_PER_STEP = 1 << 20


def to_fixed_point(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Keep the finite vectors and quantize each component x to the integer floor(`scale` * x)."""
    scaled = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return filter_finite_vectors(vectors).withColumn("embedding", scaled)


def build_index(
    vectors: DataFrame, page_size: int = 64, block_rows: int | None = None
) -> Blocks:
    """Build one M-tree per block of `to_fixed_point` vectors, as a persistable table of entries."""
    if page_size < 4:
        raise ValueError("a page must hold at least four entries")

    def build_tree(block: pa.Table) -> pa.Table:
        return bulk_load(block, page_size)

    blocks = partition_into_blocks(vectors, block_rows, spread=True)
    return Blocks(
        blocks.rows.groupBy("block").applyInArrow(build_tree, _INDEX_SCHEMA),
        blocks.count,
    )


def search_top_k(
    index: Blocks, queries: DataFrame, k: int, block_rows: int | None = None
) -> DataFrame:
    """Return the top `k` vectors by inner product for each query, excluding the query's own id.

    Queries must be quantized with `to_fixed_point`. The output has `query_id`, a 1-based `rank`,
    `vec_id` and `score`, with ties broken by the smaller id. If there are fewer than `k` candidates,
    all are returned; if either input is empty, so is the result. Shorter vectors are zero-padded,
    and scores that overflow 64 bits are clamped.
    """

    def search_block(query_block: pa.Table, entries: pa.Table) -> pa.Table:
        return TreeSearch(query_block, entries, k).results()

    candidates = map_block_pairs(
        partition_into_blocks(queries, block_rows),
        index,
        search_block,
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def bulk_load(block: pa.Table, page_size: int) -> pa.Table:
    """Build the M-tree for one block bottom-up. The last page is the root."""
    block = block.sort_by("vec_id")
    (vectors,) = to_padded_matrices(block)
    points = vectors / _safe_norms(vectors).max()
    points = np.column_stack(
        [points, np.sqrt(np.maximum(0, 1 - (points**2).sum(axis=1)))]
    )

    pages = []
    rows = np.arange(len(points))
    radii = np.zeros(len(points))
    children = np.full(len(points), _NO_CHILD)
    n_duplicates = count_preceding_duplicates(vectors, np.asarray(block["vec_id"]))
    while len(rows) > page_size:
        routing_entries = []
        for group in _partition_by_proximity(
            points[rows], np.arange(len(rows)), page_size
        ):
            members = points[rows[group]]
            centre = _distances(members, members.mean(axis=0)).argmin()
            distances = _distances(members, members[centre])
            radius = (distances + radii[group]).max()
            routing_entries.append(
                (rows[group[centre]], radius, len(pages), n_duplicates[group].min())
            )
            pages.append(
                (
                    rows[group],
                    distances,
                    radii[group],
                    children[group],
                    n_duplicates[group],
                )
            )
        rows, radii, children, n_duplicates = map(np.array, zip(*routing_entries))
    pages.append((rows, np.zeros(len(rows)), radii, children, n_duplicates))

    rows, distances, radii, children, n_duplicates = map(np.concatenate, zip(*pages))
    return pa.table(
        {
            "block": block["block"].take(rows),
            "page": list_parent_indices([len(page[0]) for page in pages]).astype(
                np.int32
            ),
            "vec_id": block["vec_id"].take(rows),
            "embedding": to_list_array(
                vectors[rows].ravel(), np.full(len(rows), vectors.shape[1])
            ),
            "parent_distance": distances,
            "radius": radii,
            "child_page": children.astype(np.int32),
            "earlier_copies": n_duplicates,
        }
    )


class TreeSearch:
    """Searches one M-tree for a block of queries. `n_computed` counts inner products computed."""

    def __init__(self, queries: pa.Table, entries: pa.Table, k: int):
        entries = entries.sort_by("page")
        self.n_computed, self._k = 0, k
        self._queries, self._vectors = to_padded_matrices(queries, entries)
        self._query_ids = np.asarray(queries["vec_id"])
        self._largest_products = (
            _safe_norms(self._queries) * _safe_norms(self._vectors).max()
        )
        pages, self._ids, self._parent_distances, self._radii, self._children = (
            np.asarray(entries[name])
            for name in ("page", "vec_id", "parent_distance", "radius", "child_page")
        )
        self._can_rank = np.asarray(entries["earlier_copies"]) <= k
        self._page_starts, self._page_sizes = find_runs(pages)

    def results(self) -> pa.Table:
        batch_size = 1 + _PRODUCTS_PER_STEP // (
            self._page_sizes.max() * self._vectors.shape[1]
        )
        query_indices = np.arange(len(self._queries))
        batches = np.split(query_indices, query_indices[batch_size::batch_size])
        return pa.concat_tables(map(self._best_first, batches))

    def _best_first(self, batch: np.ndarray) -> pa.Table:
        """Run best-first search, expanding each active query's closest queued page per step."""
        # Per query and page: the distance lower bound while queued, and the routing entry distance.
        lower_bounds = np.full((len(batch), len(self._page_starts)), np.inf)
        lower_bounds[:, -1] = 0
        routing_distances = np.zeros_like(lower_bounds)
        # Per query: the distance to its k-th result, initialized to the sphere's diameter.
        search_radii = np.full(len(batch), 2 + _TOLERANCE)
        top_k = [np.empty(0, np.int64)] * 3 + [np.empty(0)]

        while len(active := np.flatnonzero(lower_bounds.min(axis=1) <= search_radii)):
            pages = lower_bounds[active].argmin(axis=1)
            lower_bounds[active, pages] = np.inf
            sizes = self._page_sizes[pages]
            queries, pages = np.repeat(active, sizes), np.repeat(pages, sizes)
            entries = self._page_starts[pages] + list_element_positions(sizes)

            min_distances = np.abs(
                routing_distances[queries, pages] - self._parent_distances[entries]
            )
            is_candidate = (
                min_distances - self._radii[entries] <= search_radii[queries]
            ) & self._can_rank[entries]
            queries, entries = queries[is_candidate], entries[is_candidate]
            scores, distances = self._measure(batch[queries], entries)

            is_routing = self._children[entries] != _NO_CHILD
            child_indices = queries[is_routing], self._children[entries[is_routing]]
            lower_bounds[child_indices] = (
                distances[is_routing] - self._radii[entries[is_routing]]
            )
            routing_distances[child_indices] = distances[is_routing]

            ids = self._ids[entries]
            is_hit = ~is_routing & (distances <= search_radii[queries])
            is_hit &= ids != self._query_ids[batch[queries]]
            hits = (values[is_hit] for values in (queries, scores, ids, distances))
            top_k = [np.concatenate(pair) for pair in zip(top_k, hits)]
            top_indices = top_k_indices_per_query(*top_k[:3], self._k)
            top_k = [values[top_indices] for values in top_k]
            is_kth = list_element_positions(find_runs(top_k[0])[1]) == self._k - 1
            search_radii[top_k[0][is_kth]] = top_k[3][is_kth] + _TOLERANCE

        queries, scores, ids, _ = top_k
        query_ids = self._query_ids[batch[queries]]
        return pa.table({"query_id": query_ids, "vec_id": ids, "score": scores})

    def _measure(
        self, queries: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the inner product and the distance on the sphere for each query-entry pair."""
        self.n_computed += len(entries)
        left = self._queries.take(queries, axis=0)
        right = self._vectors.take(entries, axis=0)
        max_products = self._largest_products[queries]
        scores = np.einsum("ij,ij->i", left, right)
        cosines = scores / max_products
        if (may_overflow := max_products > _MAX_SCORE / 2).any():
            exact_scores = (
                left[may_overflow].astype(object) * right[may_overflow]
            ).sum(axis=1)
            scores[may_overflow] = exact_scores.clip(-_MAX_SCORE, _MAX_SCORE)
            cosines[may_overflow] = exact_scores / max_products[may_overflow]
        return scores, np.sqrt(np.maximum(0, 2 - 2 * cosines))


def _partition_by_proximity(
    points: np.ndarray, group: np.ndarray, max_size: int
) -> Iterator[np.ndarray]:
    """Recursively bisect the group between two distant pivots until each part fits `max_size`.

    Splits are balanced even when the points are identical.
    """
    if len(group) <= max_size:
        yield group
        return
    members = points[group]
    pivot_a = members[_distances(members, members[0]).argmax()]
    pivot_b = members[_distances(members, pivot_a).argmax()]
    for half in np.array_split(
        group[np.argsort(members @ (pivot_a - pivot_b), kind="stable")], 2
    ):
        yield from _partition_by_proximity(points, half, max_size)


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - point, axis=1)


def _safe_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each integer vector, using 1 for the zero vector."""
    return np.maximum(np.linalg.norm(vectors.astype(float), axis=1), 1)
