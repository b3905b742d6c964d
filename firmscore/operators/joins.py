"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    octet_length,
)
from pyspark.sql.types import FractionalType, IntegralType

# Broadcast threshold for sizes computed by `estimate_total_bytes`.
MAX_BROADCAST_BYTES = 16 << 20

# Per-row hash table overhead, excluding the column values.
_ROW_OVERHEAD_BYTES = 64


def join_many_to_one(
    many: DataFrame, one: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a string or numeric `key` that is unique in `one` and may be skewed in `many`.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    the join's own shuffle and nothing downstream relies on its partitioning. A side just grouped by
    `key` would skip that shuffle and disable skew handling. Joining on a derived key, which nothing
    else is partitioned by, keeps it enabled. Spark still broadcasts `one` if it is small.

    Fractional keys use null-safe equality for this purpose, so their nulls match each other.
    """
    key_type = one.schema[key].dataType
    if isinstance(key_type, FractionalType):
        join_condition = expr(f"`{key}` <=> _key")
    else:
        key_template = (
            "~`{}`" if isinstance(key_type, IntegralType) else "CAST(`{}` AS binary)"
        )
        join_condition = expr(key_template.format(key)) == expr(
            key_template.format("_key")
        )
    return many.join(one.withColumnRenamed(key, "_key"), join_condition, how).drop(
        "_key"
    )


def filter_matching_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` appears in `keys_df`, which must be unique on `key`.

    Uses an inner join because Spark would push a semi join below the aggregates that reduce `rows`.
    """
    return join_many_to_one(rows, keys_df.select(key), key)


def exclude_matching_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose `key` appears in `keys_df`, which must be unique on `key`."""
    return join_many_to_one(rows, keys_df.select(key), key, "left_anti")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure a DataFrame that lacks size statistics and add a broadcast hint if it is small."""
    is_small = rows.agg(estimate_total_bytes(rows)).first()[0] <= MAX_BROADCAST_BYTES
    return broadcast(rows) if is_small else rows


def estimate_total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression estimating the in-memory size of `rows` in bytes."""
    concatenated = concat_ws("", *(col(name).cast("string") for name in rows.columns))
    return coalesce(F.sum(octet_length(concatenated) + _ROW_OVERHEAD_BYTES), lit(0))
