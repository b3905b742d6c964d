"""Row-level diffs between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, struct, when

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
UNCHANGED = "unchanged"


def compare_versions(
    before_df: DataFrame, after_df: DataFrame, *keys: str
) -> DataFrame:
    """Full outer join two table versions on the unique `keys` and classify each row.

    The `before` and `after` structs hold the non-key columns and are null where the key is absent.
    `action` is insert, update, delete or unchanged, based on a null-safe comparison.
    """
    value_struct = struct(*(name for name in after_df.columns if name not in keys))
    action = (
        when(isnull("before"), INSERT)
        .when(isnull("after"), DELETE)
        .when(col("before") == col("after"), UNCHANGED)
        .otherwise(UPDATE)
    )
    return (
        before_df.select(*keys, value_struct.alias("before"))
        .join(after_df.select(*keys, value_struct.alias("after")), list(keys), "full")
        .select(*keys, action.alias("action"), "before", "after")
    )


def get_row_actions(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Return each key with its `action` and new values, or its old values if it was deleted."""
    return (
        compare_versions(before_df, after_df, key)
        .withColumn("_row", coalesce("after", "before"))
        .select(key, "action", "_row.*")
    )


def get_changed_rows(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Return only the inserts, updates and deletes from `get_row_actions`."""
    return get_row_actions(before_df, after_df, key).filter(col("action") != UNCHANGED)
