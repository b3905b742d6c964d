"""Exact ranks, top-N rows and medians without sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
)

from firmscore.functions.times import SECONDS_PER_DAY, to_recency_key
from firmscore.operators.dedup import LatestFirstOrder
from firmscore.sources.workspace import materialize

ROWS_BEFORE = "rows_before"

# Accuracy for `percentile_approx`; the relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 50_000


def with_rows_before(
    counts: DataFrame,
    order: Column,
    weight_col: str = "count",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `rows_before`, the exclusive running sum of `weight_col` by `order` per `within` group.

    `counts` must have one row per `order` value in each group, so there are no ties. Rows are
    range-partitioned and summed per partition; only the partition totals are combined to compute
    each partition's starting offset.
    """
    partitioned_df = counts.repartitionByRange(*within, order).withColumn(
        "_range", spark_partition_id()
    )
    # Range bounds are sampled, so materialize to give both reads below the same partitioning.
    partitioned_df = materialize(partitioned_df, "ranges")
    range_key = [*within, "_range"]
    offsets = (
        partitioned_df.groupBy(*range_key)
        .agg(F.sum(weight_col).alias(weight_col))
        .select(
            *range_key,
            _exclusive_cumulative_sum(weight_col, within, col("_range")).alias(
                "_start"
            ),
        )
    )
    return partitioned_df.join(offsets, range_key).select(
        *counts.columns,
        (col("_start") + _exclusive_cumulative_sum(weight_col, range_key, order)).alias(
            ROWS_BEFORE
        ),
    )


def get_latest_n_rows(
    df: DataFrame, order: LatestFirstOrder, limit: int, rank: str = "rank"
) -> DataFrame:
    """Return the first `limit` rows by `order`, ranked from 1; duplicates get consecutive ranks.

    `orderBy().limit()` would send up to `limit` rows from every partition to one task. Instead,
    daily row counts determine a cutoff day, and only rows from that day onwards are ranked.
    """
    day_key = floor(to_recency_key(col(order.time)) / SECONDS_PER_DAY)
    cutoff_day = (
        df.groupBy(day_key.alias("_day"))
        .count()
        .withColumn(ROWS_BEFORE, _exclusive_cumulative_sum("count", [], col("_day")))
        .filter(col(ROWS_BEFORE) < limit)
        .agg(F.max("_day"))
    )
    row_counts = (
        df.filter(day_key <= cutoff_day.scalar()).groupBy(*order.columns).count()
    )
    rows_before = col(ROWS_BEFORE)
    ranks = sequence(rows_before + 1, least(rows_before + col("count"), lit(limit)))
    return (
        with_rows_before(row_counts, order.sort_key)
        .filter(rows_before < limit)
        .select(explode(ranks).alias(rank), *order.columns)
    )


def exact_median(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the exact `median` of the non-null doubles in `value_col` for each group.

    For an even number of values, the middle two are averaged.

    The built-in `median` holds all distinct values of a group in memory. Instead, a quantile sketch
    finds tight bounds around the median and values are clamped to them, which leaves the median
    unchanged. `df` is scanned twice.
    """
    margin = 3 / _SKETCH_ACCURACY
    df = df.select(group_col, value_col).filter(isnotnull(value_col))
    bounds = percentile_approx(
        value_col, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
    )
    bounds_df = df.groupBy(group_col).agg(bounds.alias("_band"))
    clamped = least(greatest(value_col, col("_band")[0]), col("_band")[1])
    counts = (
        df.join(materialize(bounds_df, "median-bands"), group_col)
        .groupBy(group_col, clamped.alias(value_col))
        .count()
    )
    return (
        with_median_flags(counts, group_col, value_col)
        .groupBy(group_col)
        .agg(median_from_flags(value_col))
    )


def with_median_flags(counts: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Flag the one or two middle values per group in a small table of values and their `count`."""
    non_null_counts = counts.withColumn(
        "_n", when(isnotnull(value_col), col("count")).otherwise(0)
    )
    rows_before = _exclusive_cumulative_sum("_n", [group_col], col(value_col))
    total = F.sum("_n").over(Window.partitionBy(group_col))
    is_middle = (2 * rows_before <= total) & (2 * (rows_before + col("_n")) >= total)
    return non_null_counts.withColumn("_is_middle", is_middle).drop("_n")


def median_from_flags(value_col: str) -> Column:
    """Return an aggregate expression for the `median` of a group flagged by `with_median_flags`."""
    return avg(when(col("_is_middle"), col(value_col))).alias("median")


def _exclusive_cumulative_sum(
    weight_col: str, partition_cols: Sequence[str], order: Column
) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(order)
    return coalesce(
        F.sum(weight_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
