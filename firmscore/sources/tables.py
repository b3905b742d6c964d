"""Load input tables from folders or a catalog and validate them against their schemas."""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from firmscore.schema import LABEL_LINE, LOAD_DATE, Table
from firmscore.session import concurrently
from firmscore.sources.files import Location

Tables = Mapping[Table, DataFrame]


class SchemaError(ValueError):
    """An input table is missing or does not match its declared schema."""


class Source(ABC):
    """Base class for sources of input tables."""

    @abstractmethod
    def load(self, spark: SparkSession, table: Table) -> DataFrame:
        """Load the table as stored, without schema validation."""

    def fingerprint(self, spark: SparkSession, table: Table) -> str | None:
        """Return a string that changes whenever the table does, or None if unsupported."""
        return None

    def with_table(self, table: Table, source: Source) -> Source:
        """Return a source that reads `table` from `source` and all other tables from this one."""
        return _TableOverrideSource(self, table, source)


# A path is accepted wherever a source is expected, and is treated as a folder of Parquet tables.
SourceLike = Source | str | os.PathLike


@dataclass(frozen=True)
class FolderSource(Source):
    """A folder with a file or subfolder `<table>.<format>` per table, such as Parquet or ORC."""

    path: str
    format: str = "parquet"
    stored_names: Mapping[str, str] = field(default_factory=dict)

    def load(self, spark: SparkSession, table: Table) -> DataFrame:
        return spark.read.load(self._path_of(table), format=self.format)

    def fingerprint(self, spark: SparkSession, table: Table) -> str | None:
        return _get_path_fingerprint(spark, self._path_of(table))

    def _path_of(self, table: Table) -> str:
        return (
            f"{self.path}/{self.stored_names.get(table.name, table.name)}.{self.format}"
        )


@dataclass(frozen=True)
class CatalogSource(Source):
    """Tables or views in the session catalog, such as a Hive database.

    `stored_names` maps a table to its name in the catalog where the two differ.
    """

    database: str | None = None
    stored_names: Mapping[str, str] = field(default_factory=dict)

    def load(self, spark: SparkSession, table: Table) -> DataFrame:
        name = self.stored_names.get(table.name, table.name)
        return spark.table(f"{self.database}.{name}" if self.database else name)


@dataclass(frozen=True)
class FrameSource(Source):
    """A source backed by caller-provided DataFrames."""

    frames: Tables

    def load(self, spark: SparkSession, table: Table) -> DataFrame:
        if table not in self.frames:
            raise SchemaError(f"table {table.name} was not given")
        return self.frames[table]


@dataclass(frozen=True)
class LabelFiles(Source):
    """The raters' label lines, read from a UTF-8 text file or a folder of such files."""

    path: str

    def load(self, spark: SparkSession, table: Table) -> DataFrame:
        return spark.read.text(self.path).select(col("value").alias(LABEL_LINE))

    def fingerprint(self, spark: SparkSession, table: Table) -> str | None:
        return _get_path_fingerprint(spark, self.path)


@dataclass(frozen=True)
class StringCastSource(Source):
    """A source wrapper that casts numeric, date and timestamp columns declared as strings.

    Integers become plain digits, decimals keep their full scale, dates become `2018-03-07`, and
    timestamps `2018-03-07 09:05:00`. Time-zone-aware timestamps use the session time zone.
    Casting is opt-in because an id stored as an integer has already lost any leading zeros.
    """

    source: Source

    def load(self, spark: SparkSession, table: Table) -> DataFrame:
        raw_df, casts = self.source.load(spark, table), {}
        declared_types = {column.name: column.dataType for column in table.schema}
        for column in raw_df.schema:
            expected = declared_types.get(column.name.lower())
            value = col(f"`{column.name}`")
            if expected and isinstance(
                column.dataType, TimestampNTZType | TimestampType
            ):
                truncated = substring_index(value.cast("string"), ".", 1)
                casts[column.name] = (
                    value.cast(expected) if expected == DateType() else truncated
                )
            elif expected == StringType() and isinstance(
                column.dataType, NumericType | DateType
            ):
                casts[column.name] = value.cast(expected)
        return raw_df.withColumns(casts)

    def fingerprint(self, spark: SparkSession, table: Table) -> str | None:
        return self.source.fingerprint(spark, table)


@dataclass(frozen=True)
class _TableOverrideSource(Source):
    usual: Source
    table: Table
    other: Source

    def load(self, spark: SparkSession, table: Table) -> DataFrame:
        return self._holder(table).load(spark, table)

    def fingerprint(self, spark: SparkSession, table: Table) -> str | None:
        return self._holder(table).fingerprint(spark, table)

    def _holder(self, table: Table) -> Source:
        return self.other if table == self.table else self.usual


def as_source(source: SourceLike) -> Source:
    """Return a `Source` unchanged, or wrap a path in a Parquet `FolderSource`."""
    return (
        source
        if isinstance(source, Source)
        else FolderSource(os.fspath(source).rstrip("/"))
    )


def read_tables(
    spark: SparkSession, source: SourceLike, tables: Iterable[Table]
) -> Tables:
    """Load the declared columns of each table, validating all schemas before any rows are read.

    Raises a single `SchemaError` that lists every invalid table and column.
    """
    source, tables = as_source(source), list(tables)

    def try_read_table(table: Table) -> DataFrame | SchemaError:
        try:
            return read_table(spark, source, table)
        except SchemaError as error:
            return error

    results = concurrently(spark, [partial(try_read_table, table) for table in tables])
    errors = [str(result) for result in results if isinstance(result, SchemaError)]
    if errors:
        raise SchemaError("; ".join(errors))
    return dict(zip(tables, results, strict=True))


def read_table(spark: SparkSession, source: SourceLike, table: Table) -> DataFrame:
    """Load one table, validate its schema and select its declared columns."""
    try:
        raw_df = as_source(source).load(spark, table)
    except AnalysisException as error:
        raise SchemaError(
            f"table {table.name} cannot be opened: {error.getMessage()}"
        ) from error
    return validate_and_select_columns(raw_df, table)


def validate_and_select_columns(df: DataFrame, table: Table) -> DataFrame:
    """Validate `df` against the table's schema and select the declared columns.

    `load_date` is only ingestion metadata, so it is filled with nulls if missing.
    """
    actual_types = {column.name.lower(): column.dataType for column in df.schema}
    errors, select_exprs = [], []
    for column in table.schema:
        expected = column.dataType.simpleString()
        actual = actual_types.get(column.name)
        if actual == column.dataType:
            select_exprs.append(column.name)
        elif actual is None and column.name == LOAD_DATE:
            select_exprs.append(f"CAST(NULL AS {expected}) AS {column.name}")
        elif actual is None:
            errors.append(f"table {table.name} lacks column {column.name}")
        elif _can_upcast(actual, column.dataType):
            select_exprs.append(f"CAST({column.name} AS {expected}) AS {column.name}")
        else:
            errors.append(
                f"table {table.name} column {column.name} is {actual.simpleString()}, not {expected}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
    return df.selectExpr(*select_exprs)


def select_tables(tables: Tables, requested: Iterable[Table]) -> Tables:
    """Return the `requested` tables that are present in `tables`."""
    return {table: tables[table] for table in requested if table in tables}


def _get_path_fingerprint(spark: SparkSession, path: str) -> str:
    location = Location(spark, path)
    return (
        f"{path} {location.size()} {location.modified_at()}"
        if location.exists()
        else path
    )


def _can_upcast(actual: DataType, expected: DataType) -> bool:
    return isinstance(actual, IntegralType) and isinstance(expected, LongType)
