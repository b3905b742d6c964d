"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def fill_missing_groups(
    report_df: DataFrame,
    keys: Sequence[str],
    expected_groups: Iterable[Sequence[str]],
    count_cols: Sequence[str],
) -> DataFrame:
    """Return the report with a row for each expected group, identified by its string `keys`.

    Aggregation omits groups with no input rows, so these are added with `count_cols` set to zero.
    """
    groups_df = create_literal_df(
        report_df.sparkSession, expected_groups, ", ".join(f"{k} string" for k in keys)
    )
    return groups_df.join(report_df, list(keys), "left").fillna(
        0, subset=list(count_cols)
    )
