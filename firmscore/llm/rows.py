"""Helpers for reading and normalising the operators' input tables."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    struct,
    to_json,
    translate,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already sets a limit.

    By default a batch holds up to 64 MB of text, and a task keeps several off-heap copies of it.
    The setting is not restored, because results are evaluated lazily after the operators return.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text`, to avoid conflicts with other columns."""
    return documents.select(col("doc_id").cast("long").alias("doc_id"), text_or_empty())


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def deduplicate_by_id(df: DataFrame, key: str) -> DataFrame:
    """Drop null keys and deduplicate by `key`, keeping the row whose JSON string sorts last.

    Ids are usually unique, so the key column is checked first to avoid shuffling full rows.
    """
    df = df.filter(isnotnull(key))
    if df.groupBy(key).count().filter("count > 1").count() == 0:
        return df
    record = struct("*")
    return (
        df.groupBy(key)
        .agg(max_by(record, to_json(record)).alias("row"))
        .select("row.*")
    )


def flatten_struct(df: DataFrame, struct_col: str, *extra_cols: str) -> DataFrame:
    """Select the fields of `struct_col`, then `extra_cols`, which replace fields of the same name.

    Operators nest pass-through columns in a struct to avoid collisions with their own columns.
    """
    fields = [
        name
        for name in df.schema[struct_col].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(col(struct_col)[name].alias(name) for name in fields), *extra_cols
    )
