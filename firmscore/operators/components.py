"""Connected components by randomised contraction.

Each iteration merges every node into its lowest-hash neighbour. That removes at least a quarter of
the remaining nodes on average, so the iteration count is logarithmic regardless of graph diameter
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Nodes connected
within a partition are treated as neighbours, which avoids many small iterations at the end.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from firmscore.operators.joins import join_many_to_one
from firmscore.sources.workspace import ScratchFolder, materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of edges a task buffers in memory at a time.
EDGES_IN_MEMORY = 500_000


def connected_components(edges: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return one row per `node` of the undirected `edges`, with its `component`.

    Node ids are strings or integers. Each component is labelled with an arbitrary member's id.
    """
    remaining_edges = edges.select(
        col(left_col).alias("left"), col(right_col).alias("right")
    )
    with ScratchFolder(edges.sparkSession, "contraction") as scratch:
        mappings: list[DataFrame] = []
        while not mappings or not remaining_edges.isEmpty():
            mapping, remaining_edges = _contract_graph(
                remaining_edges, len(mappings), scratch
            )
            mappings.append(mapping)

        components = mappings.pop()
        while mappings:
            next_mapping = components.toDF("component", "_onward")
            joined_df = join_many_to_one(
                mappings.pop(), next_mapping, "component", "left"
            )
            components = joined_df.select(
                "node", coalesce("_onward", "component").alias("component")
            )
            if mappings:
                components = scratch.materialize(components)
        return materialize(components, "components")


def _contract_graph(
    edges: DataFrame, seed: int, scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame]:
    """Contract the graph once; return the node-to-component mapping and inter-component edges."""
    hashed_edges = edges.select(
        "left",
        "right",
        xxhash64(lit(seed), "left").alias("left_hash"),
        xxhash64(lit(seed), "right").alias("right_hash"),
    )
    node_type = edges.schema["left"].dataType.simpleString()
    star_edges = scratch.materialize(
        hashed_edges.mapInArrow(
            _contract_partition_edges, f"node {node_type}, hub {node_type}"
        )
    )
    min_hash_hub = F.min(struct(xxhash64(lit(seed), "hub"), "hub"))["hub"]
    mapping = scratch.materialize(
        star_edges.groupBy("node").agg(min_hash_hub.alias("component"))
    )

    # A node appears at most once per edge chunk, but a hub can have any number of nodes, so only
    # the join on `hub` needs skew handling.
    hub_components = (
        star_edges.join(mapping, "node").select("hub", "component").distinct()
    )
    endpoint_cols = ("component", "_hub_component")
    component_edges = (
        join_many_to_one(hub_components, mapping.toDF("hub", "_hub_component"), "hub")
        .select(
            least(*endpoint_cols).alias("left"), greatest(*endpoint_cols).alias("right")
        )
        .filter(col("left") != col("right"))
        .distinct()
    )
    return mapping, scratch.materialize(component_edges)


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Convert a partition's edges to star graphs with the same connectivity, in bounded chunks."""
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        n_edges += batch.num_rows
        if n_edges >= EDGES_IN_MEMORY:
            yield _build_star_edges(pa.concat_batches(chunk))
            chunk, n_edges = [], 0
    if n_edges:
        yield _build_star_edges(pa.concat_batches(chunk))


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to its hub, the lowest-hash node in its component within this batch."""
    hash_order = np.argsort(np.concatenate([edges["left_hash"], edges["right_hash"]]))
    endpoints = (
        pa.concat_arrays([edges["left"], edges["right"]])
        .take(hash_order)
        .dictionary_encode()
    )
    nodes = endpoints.dictionary
    node_indices = np.empty_like(hash_order)
    node_indices[hash_order] = endpoints.indices
    left, right = np.split(node_indices, 2)

    # Union-find over nodes indexed in hash order: attach each edge's higher root to its lower
    # root, then compress paths.
    parent = np.arange(len(nodes))
    while (parent[left] != parent[right]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[left], parent[right]),
            np.minimum(parent[left], parent[right]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return pa.record_batch({"node": nodes, "hub": nodes.take(parent)})
