"""Build the feature table from a warehouse with typed columns and three lookup tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from firmscore.plans.features import company_features
from firmscore.schema import COMPANY_TABLES, SHEET_TABLES, STANDARD_CODES
from firmscore.sources.database import Database, DatabaseSource
from firmscore.sources.sheets import SheetTables
from firmscore.sources.tables import CatalogSource, StringCastSource

WAREHOUSE_TABLES = (*COMPANY_TABLES, *SHEET_TABLES)


def build_warehouse_features(
    spark: SparkSession,
    stored_names: Mapping[str, str],
    store_path: str | None = None,
    *,
    database: Database | None = None,
    accept_typed: bool = False,
) -> DataFrame:
    """Rebuild the stored feature table from twelve source tables in the catalog or a `database`.

    `stored_names` maps the nine company tables and the sheets `industry`, `company_type` and
    `district` to their physical table names, where those differ. Numeric, date and timestamp
    columns are rejected unless `accept_typed` is set (see `StringCastSource`).
    """
    if unknown_tables := set(stored_names) - {table.name for table in WAREHOUSE_TABLES}:
        raise ValueError(f"no such input tables: {', '.join(sorted(unknown_tables))}")
    if database is None:
        source = CatalogSource(stored_names=stored_names)
    else:
        source = DatabaseSource(database, stored_names)
    if accept_typed:
        source = StringCastSource(source)
    source = source.with_table(STANDARD_CODES, SheetTables(source))
    return company_features(spark, source, store_path)
