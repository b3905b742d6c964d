"""Bin packing of document pieces into as few training sequences as possible, without splitting.

Only the length histogram is collected to the driver. `packing_plan` turns it into a list of slots
for each length, and the n-th piece of a given length is assigned to the n-th slot.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from firmscore.llm.packing_plan import Configuration, plan_sequences
from firmscore.llm.rows import flatten_struct
from firmscore.operators.frames import create_literal_df
from firmscore.sources.workspace import materialize

_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_sequence long, start long"


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a 0-based `sequence_id` and an `offset` in that sequence, without gaps.

    Raises a ValueError unless every `length` is between 1 and `capacity`. Input columns are
    preserved, except that existing `sequence_id` and `offset` columns are overwritten. Duplicate
    rows each get their own slot, the result does not depend on row order, and empty input produces
    empty output.
    """
    spark = pieces.sparkSession
    piece_struct = struct("*").alias("piece")
    pieces = materialize(
        pieces.select(piece_struct, col("length").cast("long")), "pieces"
    )
    histogram = _compute_length_histogram(pieces, capacity)
    slots = create_literal_df(
        spark, _iter_slots(plan_sequences(histogram)), _SLOTS_SCHEMA
    )
    packed = (
        _rank_within_length(pieces, int(histogram.sum()))
        # Safe to broadcast: the plan has a few rows per length, regardless of the piece count.
        .join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) div copies")
        )
        .withColumn("offset", expr("start + (rank - first_rank) % copies * length"))
    )
    return flatten_struct(packed, "piece", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` per `sequence_id`, and list the pieces' `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length_bucket = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_bucket).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _iter_slots(plan: Counter[Configuration]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks assigned to each length in each configuration."""
    first_sequence, assigned_counts = 0, Counter()
    for configuration, n_sequences in plan.items():
        offset = 0
        for length, copies in configuration:
            first_rank = assigned_counts[length]
            assigned_counts[length] += n_sequences * copies
            yield length, first_rank, assigned_counts[
                length
            ], copies, first_sequence, offset
            offset += length * copies
        first_sequence += n_sequences


def _rank_within_length(pieces: DataFrame, n_pieces: int) -> DataFrame:
    """Assign each piece a 0-based `rank` among the pieces of the same length.

    Pieces are ranked within hash shards, then shifted by each shard's cumulative offset. Neither
    step gives a task more than about sqrt(`n_pieces`) rows, however skewed the lengths are.
    """
    n_shards = math.isqrt(n_pieces) + 1
    sharded = pieces.withColumn("order", xxhash64("piece"))
    sharded = sharded.withColumn("shard", pmod("order", lit(n_shards)))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    )
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", (cumulative_count - col("count")).alias("before"))
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("order")
    )
    return sharded.join(shard_offsets, ["length", "shard"]).select(
        "piece", "length", (col("before") + rank_in_shard - 1).alias("rank")
    )
