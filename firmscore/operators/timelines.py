"""Run detection (gaps and islands) and change detection over each key's time series.

A window partitioned only by key would put a hot key's entire history in one task. These operators
partition by key and calendar month, then merge across months using one summary row per month. With
at most one row per key per second, partition sizes are bounded in both steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    trunc,
    unix_date,
)


def collapse_consecutive_runs(
    df: DataFrame, key: str, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal `value_cols` (null-safe) into one row.

    Returns the key and values with `run_no` (1-based), `run_start`, `run_end` (the next run's
    start, null for the last run) and `run_length` (row count). `df` must have one row per key and
    timestamp, and no null timestamps.
    """
    return (
        _compute_monthly_runs(df, key, time_col, value_cols)
        .groupBy(key, "run_no", *(f"current.{name}" for name in value_cols))
        .agg(
            F.min(time_col).alias("run_start"),
            max_by("_end", time_col).alias("run_end"),
            F.sum("_length").alias("run_length"),
        )
    )


def detect_changes(
    df: DataFrame, key: str, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return rows whose `value_cols` differ from the previous row for the same key.

    The output has the key, the timestamp, and the values as `previous` and `current` structs. `df`
    must have one row per key and timestamp, and no null timestamps.
    """
    return (
        _compute_monthly_runs(df, key, time_col, value_cols)
        .filter(col("previous") != col("current"))
        .select(key, time_col, "previous", "current")
    )


def _compute_monthly_runs(
    df: DataFrame, key: str, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Compute runs split at month boundaries; segments of the same run share a `run_no`."""
    # Keep this non-nullable so the join below adds no null filter and both sides reuse shuffles.
    month = coalesce(unix_date(trunc(col(time_col).cast("date"), "month")), lit(0))
    month_window = Window.partitionBy(key, "_month").orderBy(time_col)
    full_month_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_position = coalesce(
        lead("_position").over(month_window), col("_month_rows") + 1
    )
    segments = (
        df.select(
            key, time_col, struct(*value_cols).alias("current"), month.alias("_month")
        )
        .withColumns(
            {
                "previous": lag("current").over(month_window),
                "_position": row_number().over(month_window),
                "_month_rows": count("*").over(full_month_window),
            }
        )
        .filter(~equal_null("previous", "current"))
        .withColumns(
            {
                "_part_no": row_number().over(month_window),
                "_end": lead(time_col).over(month_window),
                "_length": next_position - col("_position"),
            }
        )
    )
    return segments.join(
        _compute_month_boundaries(segments, key, time_col), [key, "_month"]
    ).withColumns(
        {
            "previous": coalesce("previous", "_carried_in"),
            "run_no": col("_runs_before") + col("_part_no"),
            "_end": coalesce("_end", "_next_month_start"),
        }
    )


def _compute_month_boundaries(
    segments: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Return the preceding values, next month's start and run number offset per key and month."""
    key_window = Window.partitionBy(key).orderBy("_month")
    continues_run = equal_null("_carried_in", "_first").cast("int")
    cumulative_runs = F.sum(col("_parts") - continues_run).over(key_window)
    return (
        segments.groupBy(key, "_month")
        .agg(
            F.min(time_col).alias("_start"),
            min_by("current", time_col).alias("_first"),
            max_by("current", time_col).alias("_last"),
            count("*").alias("_parts"),
        )
        .withColumn("_carried_in", lag("_last").over(key_window))
        .select(
            key,
            "_month",
            "_carried_in",
            lead("_start").over(key_window).alias("_next_month_start"),
            (cumulative_runs - col("_parts")).alias("_runs_before"),
        )
    )
