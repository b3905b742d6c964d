"""Convert raw rows to observations: rows with an id, a name and a parsed collection timestamp."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from firmscore.functions.times import parse_timestamp
from firmscore.operators.dedup import LatestFirstOrder
from firmscore.operators.frames import union_all
from firmscore.schema import (
    COLLECTED_AT,
    ID,
    KEYS,
    LOAD_DATE,
    NAME,
    REGISTRY,
    SATELLITES,
    SOURCE_TABLE,
    CompanyTable,
)
from firmscore.sources.tables import Tables

TIME_TEXT = "time_text"

# Generic columns that hold each table's attributes, by position, in the union schema.
ATTRIBUTE_SLOTS = tuple(
    f"attribute_{position}" for position, _ in enumerate(REGISTRY.attributes, 1)
)
SATELLITE_SLOTS = ATTRIBUTE_SLOTS[: max(len(table.attributes) for table in SATELLITES)]


def is_header() -> Column:
    """Check whether a row is the header line of a loaded file."""
    return col(NAME).eqNullSafe(NAME)


@cache
def is_keyed() -> Column:
    """Check whether a row has a non-null id and name and is not a header line."""
    return isnotnull(ID) & isnotnull(NAME) & (col(NAME) != NAME)


def invalid_key_reason() -> Column:
    """Return the reason a row fails key validation, or null if it passes."""
    return when(is_header(), "header").when(~is_keyed(), "null_key")


@cache
def newest_first(attributes: tuple[str, ...] = ()) -> LatestFirstOrder:
    """Return the deduplication order: latest first, with ties broken by keys, then `attributes`."""
    return LatestFirstOrder(COLLECTED_AT, KEYS, attributes)


@cache
def collected_at(time_column: str) -> Column:
    """Parse a row's collection timestamp, returning null if it cannot be parsed."""
    return parse_timestamp(col(time_column)).alias(COLLECTED_AT)


def extract_observations(raw_df: DataFrame, table: CompanyTable) -> DataFrame:
    """Select id, name, `collected_at` and the raw attributes from rows with valid keys."""
    return raw_df.filter(is_keyed()).select(
        *KEYS, collected_at(table.time_column), *table.attributes
    )


def union_company_tables(tables: Tables) -> DataFrame:
    """Union company tables into a common schema, tagging each row with its `source_table`.

    One plan over the union replaces a plan per table, so each shuffle and each join with the
    companies happens once. Spark still prunes the tables and columns that a query does not use.
    """
    unioned_df = union_all(
        _to_union_schema(raw_df, table) for table, raw_df in tables.items()
    )
    return unioned_df.select("*", collected_at(TIME_TEXT))


def union_observations(tables: Tables) -> DataFrame:
    """Union company tables, keeping only rows with valid keys."""
    return union_company_tables(tables).filter(is_keyed())


def extract_source_table(unioned_df: DataFrame, table: CompanyTable) -> DataFrame:
    """Extract one table's raw rows from the union and restore its original columns."""
    column_mapping = {
        **dict(zip(ATTRIBUTE_SLOTS, table.attributes)),
        TIME_TEXT: table.time_column,
    }
    return (
        unioned_df.filter(is_from_tables([table]))
        .withColumnsRenamed(column_mapping)
        .select(*table.columns)
    )


def is_from_tables(tables: Iterable[CompanyTable]) -> Column:
    """Check whether a unioned row comes from one of `tables`."""
    return col(SOURCE_TABLE).isin([table.name for table in tables])


def _to_union_schema(raw_df: DataFrame, table: CompanyTable) -> DataFrame:
    attribute_slot_pairs = zip_longest(
        table.attributes, ATTRIBUTE_SLOTS, fillvalue="CAST(NULL AS string)"
    )
    return raw_df.selectExpr(
        f"'{table.name}' AS {SOURCE_TABLE}",
        *KEYS,
        LOAD_DATE,
        f"{table.time_column} AS {TIME_TEXT}",
        *(f"{attribute} AS {slot}" for attribute, slot in attribute_slot_pairs),
    )
