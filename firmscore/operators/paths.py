"""Shortest paths from every node of a directed graph to a set of targets."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from firmscore.operators.joins import join_many_to_one
from firmscore.sources.buckets import KeySet
from firmscore.sources.store import Store
from firmscore.sources.workspace import ScratchFolder

_RESULT_SCHEMA = "node string, hops long, target string"


def find_nearest_targets(
    edges: DataFrame, src_col: str, dst_col: str, targets: DataFrame
) -> DataFrame:
    """Find the nearest target for each `node` that can reach one along `src_col -> dst_col` edges.

    `targets` has one column of distinct string node ids. `hops` is the shortest path length, with
    no upper limit, and `target` is the smallest target id at that distance.

    Runs a breadth-first search backwards from the targets. Edges are bucketed by destination once,
    so each iteration reads only the edges into its frontier. Newly visited nodes have their final
    distance, so they are appended to the results and form the next frontier.
    """
    spark = edges.sparkSession
    results_path = f"{ScratchFolder(spark, 'paths').path}/answers"
    new_nodes = targets.toDF("node").withColumn("target", col("node"))
    with ScratchFolder(spark, "links") as scratch:
        edge_store = Store(spark, scratch.path)
        edge_store.replace(
            "links",
            edges.select(src_col, dst_col).toDF("node", "via"),
            found_by=["via"],
        )
        for hops in count():
            new_nodes.withColumn("hops", lit(hops).cast("long")).write.parquet(
                results_path, "append"
            )
            visited = spark.read.schema(_RESULT_SCHEMA).parquet(results_path)
            frontier = visited.filter(col("hops") == hops).selectExpr(
                "node AS via", "target"
            )
            frontier_keys = KeySet(frontier.select("via"))
            if frontier_keys.is_empty:
                return visited
            new_nodes = (
                join_many_to_one(
                    edge_store.read("links", frontier_keys), frontier, "via"
                )
                .groupBy("node")
                .agg(F.min("target").alias("target"))
                .join(visited, "node", "left_anti")
            )
