"""Deduplication to the latest row per key, and column mode calculation."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    isnull,
    row_number,
    struct,
    when,
)

from firmscore.functions.times import to_recency_key


@dataclass(frozen=True)
class LatestFirstOrder:
    """A total ordering of rows: `time` descending, then `keys` and `attributes` ascending.

    Null timestamps and attributes sort last; keys must not be null. Because the ordering is total,
    row selection is deterministic regardless of partitioning or arrival order.
    """

    time: str
    keys: Sequence[str]
    attributes: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        return [*self.keys, self.time, *self.attributes]

    @cached_property
    def sort_key(self) -> Column:
        """A struct of the row's columns that gives this ordering when sorted ascending."""
        fields = [to_recency_key(col(self.time)), *self.keys]
        for attribute in self.attributes:
            fields += [isnull(attribute), attribute]
        return struct(*fields, self.time)

    def within(self, group_cols: Collection[str]) -> LatestFirstOrder:
        """Return the equivalent ordering within a group, dropping `group_cols` from the sort key."""
        return LatestFirstOrder(
            self.time,
            [name for name in self.keys if name not in group_cols],
            [name for name in self.attributes if name not in group_cols],
        )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: LatestFirstOrder, **aggregates: Column
) -> DataFrame:
    """Return the latest row per group by `order`, plus any `aggregates` over the whole group.

    Uses an aggregation rather than a window, so each task reduces a group to one row before the
    shuffle and hot keys cause no skew.
    """
    aggregated_df = df.groupBy(*keys).agg(
        F.min(order.within(keys).sort_key).alias("_newest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return aggregated_df.select(
        *(key for key in keys if key not in order.columns),
        *(name if name in keys else f"_newest.{name}" for name in order.columns),
        *aggregates,
    )


def get_latest_wide_row_per_key(
    df: DataFrame, key: str, order: LatestFirstOrder
) -> DataFrame:
    """Return the latest row per `key` (one of `order.keys`), for wide rows without aggregates.

    Unlike `get_latest_per_key`, this shuffles rows as is, without a sort key that doubles the field
    count. Spark applies the window group limit before the shuffle, so hot keys are equally cheap.
    """
    group_order = order.within([key])
    window = Window.partitionBy(key).orderBy(
        desc_nulls_last(group_order.time),
        *group_order.keys,
        *map(asc_nulls_last, group_order.attributes),
    )
    ranked_df = df.select(*order.columns, row_number().over(window).alias("_place"))
    return ranked_df.filter(col("_place") == 1).drop("_place")


def compute_mode(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the most frequent non-null value of `column`, or null if there is none.

    Ties resolve to the smallest value. Unlike the built-in `mode`, this never collects all
    distinct values in a single task.
    """
    counts = df.groupBy(column).count()
    return counts.agg(weighted_mode(col(column), col("count")).alias(column))


def weighted_mode(value: Column, weight: Column) -> Column:
    """Aggregate to the non-null value with the largest positive weight (smallest value on ties)."""
    candidate = struct(-weight, value.alias("value"))
    return F.min(when(value.isNotNull() & (weight > 0), candidate))["value"]


def fill_nulls_with_mode(df: DataFrame, column: str) -> DataFrame:
    """Replace nulls in `column` with its most frequent value."""
    return df.withColumn(column, coalesce(column, compute_mode(df, column).scalar()))
