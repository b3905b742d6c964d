"""Build industry, legal form and district lookups from the standard sheets to classify companies."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    dense_rank,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from firmscore.functions.text import (
    AREA_CODE_LENGTH,
    city_prefix,
    standardize_legal_form,
    to_full_width_parentheses,
)
from firmscore.operators.joins import broadcast_if_small, join_many_to_one
from firmscore.plans.cleaning import extract_companies
from firmscore.schema import ID, REGISTRY, ROW_NO, STANDARD_CODES
from firmscore.sources.store import publish
from firmscore.sources.tables import SourceLike, read_table, read_tables
from firmscore.sources.workspace import get_output_folder

LOOKUPS_TABLE = "lookups"

# Sentinel key ("error") for district rows whose symbol is not a six-character area code.
INVALID_DISTRICT = "错误"


@dataclass(frozen=True)
class LookupSheet:
    """Definition of a lookup sheet: its join keys, class column and output feature name."""

    name: str
    lookup_key: Callable[[], Column]
    class_column: str
    search_text: Callable[[], Column]
    feature: str


def _district_key() -> Column:
    symbol = col("district_symbol")
    is_area_code = length(symbol) == AREA_CODE_LENGTH
    return when(is_area_code, city_prefix(symbol)).otherwise(INVALID_DISTRICT)


INDUSTRIES = LookupSheet(
    name="industry",
    lookup_key=lambda: col("category_name"),
    class_column="main_category",
    search_text=lambda: col("company_industry"),
    feature="category_class",
)
DISTRICTS = LookupSheet(
    name="district",
    lookup_key=_district_key,
    class_column="district_name",
    search_text=lambda: city_prefix(col("company_area_code")),
    feature="district_class",
)
LEGAL_FORMS = LookupSheet(
    name="company_type",
    lookup_key=lambda: to_full_width_parentheses(col("company_type_name")),
    class_column="company_main_type_name",
    search_text=lambda: standardize_legal_form(col("company_type")),
    feature="type_class",
)
SHEETS = (INDUSTRIES, DISTRICTS, LEGAL_FORMS)


def build_code_lookups(standard_codes: DataFrame) -> DataFrame:
    """Keep the first row per sheet and `lookup_key`, and assign class codes in code-point order.

    District codes are assigned before deduplicating by city, so they have gaps.
    The sheets are a national standard of a few thousand rows, so a window per sheet is cheap.
    """
    sheet_name = col("sheet")
    class_name = col("class_name")
    is_district = sheet_name == DISTRICTS.name
    is_blank = is_district & isnull("district_symbol") & isnull("district_name")
    entries = standard_codes.filter(
        sheet_name.isin([s.name for s in SHEETS]) & ~is_blank
    ).select(
        ROW_NO,
        sheet_name,
        _case_by_sheet(lambda sheet: sheet.lookup_key()).alias("lookup_key"),
        _case_by_sheet(lambda sheet: col(sheet.class_column)).alias("class_name"),
    )
    first_row_no = F.min(ROW_NO).over(Window.partitionBy("sheet", "lookup_key"))
    class_code = dense_rank().over(
        Window.partitionBy("sheet").orderBy(class_name.asc_nulls_last())
    )
    return (
        entries.repartition("sheet")
        .withColumn("_is_first", col(ROW_NO) == first_row_no)
        .filter(col("_is_first") | is_district)
        .withColumn("class_code", when(class_name.isNotNull(), class_code))
        .filter("_is_first")
        .drop("_is_first")
    )


def join_lookup_classes(
    companies: DataFrame, lookups: DataFrame, sheets: Sequence[LookupSheet] = SHEETS
) -> DataFrame:
    """Add each sheet's class code to `companies`, or null where the sheet has none.

    All joins use the same lookup table, keyed by sheet and text. Its size is checked first; if
    small, it is broadcast once to avoid shuffling companies on skewed, low-cardinality keys.
    """
    class_codes = lookups.select(concat("sheet", lit(":"), "lookup_key"), "class_code")
    class_codes = broadcast_if_small(class_codes.toDF("_entry", "class_code"))
    for sheet in sheets:
        join_key = concat(lit(f"{sheet.name}:"), sheet.search_text())
        companies = join_many_to_one(
            companies.withColumn("_entry", join_key),
            class_codes.toDF("_entry", sheet.feature),
            "_entry",
            "left",
        )
    return companies.drop("_entry")


def prepare_lookups(
    spark: SparkSession, source: SourceLike, store_path: str | None = None
) -> DataFrame:
    """Build the class code lookups from the standard sheets and publish them for later runs."""
    lookups = build_code_lookups(read_table(spark, source, STANDARD_CODES))
    return publish(
        lookups, store_path or get_output_folder(spark, "lookups"), LOOKUPS_TABLE
    )


def lookup_classes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each company's industry, district and legal form class codes."""
    companies, lookups = _load_companies_and_lookups(spark, source)
    return join_lookup_classes(companies, lookups).select(
        ID, *(sheet.feature for sheet in SHEETS)
    )


def area_names(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Look up the district name for companies whose area code is exactly a four-digit city code."""
    companies, lookups = _load_companies_and_lookups(spark, source)
    is_city = (col("sheet") == DISTRICTS.name) & col("lookup_key").rlike(
        r"\A[0-9]{4}\z"
    )
    cities = lookups.filter(is_city).select(
        col("lookup_key").alias("company_area_code"),
        col("class_name").alias("area_name"),
    )
    area_codes = companies.select(ID, "company_area_code")
    return join_many_to_one(area_codes, cities, "company_area_code", "left")


def unmatched_lookup_values(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count companies for each industry, city and legal form that has no class code.

    `reason` is `no_row` if the value is missing from the sheet, and `no_class` if its class is null.
    """
    companies, lookups = _load_companies_and_lookups(spark, source)
    value_counts = (
        companies.select(*(sheet.search_text().alias(sheet.name) for sheet in SHEETS))
        .unpivot([], None, "sheet", "search_text")
        .filter(isnotnull("search_text"))
        .groupBy("sheet", "search_text")
        .agg(count("*").alias("n_companies"))
    )
    entries = lookups.withColumnRenamed("lookup_key", "search_text")
    reason = when(isnull(ROW_NO), "no_row").otherwise("no_class")
    return (
        value_counts.join(entries, ["sheet", "search_text"], "left")
        .filter(isnull("class_code"))
        .select("sheet", "search_text", reason.alias("reason"), "n_companies")
    )


def _load_companies_and_lookups(
    spark: SparkSession, source: SourceLike
) -> tuple[DataFrame, DataFrame]:
    tables = read_tables(spark, source, [REGISTRY, STANDARD_CODES])
    return extract_companies(tables[REGISTRY]), build_code_lookups(
        tables[STANDARD_CODES]
    )


def _case_by_sheet(build_expr: Callable[[LookupSheet], Column]) -> Column:
    return coalesce(
        *(when(col("sheet") == sheet.name, build_expr(sheet)) for sheet in SHEETS)
    )
