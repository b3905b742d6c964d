"""Input table definitions, their schemas and the model's feature list."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

ID = "chanle_id"
NAME = "company_name"
LOAD_DATE = "load_date"
COLLECTED_AT = "collected_at"
SOURCE_TABLE = "source_table"
LABEL_LINE = "name_province_score"
ROW_NO = "row_no"

# The two company identifiers; either can be the join key for satellite tables.
KEYS = (ID, NAME)

# All input columns are strings except these.
_COLUMN_TYPES = {LOAD_DATE: DateType(), ROW_NO: LongType()}


@dataclass(frozen=True)
class Table:
    """An input table and the columns that are read from it."""

    name: str
    columns: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(name, _COLUMN_TYPES.get(name, StringType()))
                for name in self.columns
            ]
        )


@dataclass(frozen=True)
class CompanyTable(Table):
    """An input table of observations crawled from company pages.

    Each crawl of a page yields one row in a snapshot table, or one row per listed item in a record
    table. Record tables are aggregated to counts, stored in the profile column `count_column`.
    """

    attributes: tuple[str, ...]
    time_column: str
    count_column: str | None


def _company_table(
    name: str,
    *attributes: str,
    time_column: str = "company_gather_time",
    count_column: str | None = None,
) -> CompanyTable:
    columns = (ID, *attributes, LOAD_DATE, time_column, NAME)
    return CompanyTable(name, columns, attributes, time_column, count_column)


REGISTRY = _company_table(
    "company_registry",
    "company_regis_capital",
    "company_operat_state",
    "company_type",
    "company_currency",
    "company_registration_time",
    "company_area_code",
    "company_industry",
    time_column="gather_time",
)
CUSTOMS_RATINGS = _company_table("customs_ratings", "business_level")
CONTACTS = _company_table(
    "company_contacts", "company_email", "company_telephone", "company_web_site_url"
)
TRADE_CREDIT = _company_table(
    "trade_credit",
    "company_annual_report",
    "company_cancellate_no",
    "company_credit_level",
)
CHANGES = _company_table(
    "business_changes", "change_time", count_column="business_change_num"
)
PROMOTERS = _company_table(
    "company_promoters", "company_initiate_type", count_column="promoters_info_num"
)
MANAGERS = _company_table(
    "senior_managers", "company_employee_name", count_column="senior_manager_num"
)
INVESTMENTS = _company_table(
    "outbound_investments",
    "investment_company_name",
    count_column="outbound_investment_num",
)
COURT_DEFAULTS = _company_table(
    "court_defaults",
    "execute_type",
    "execute_perform",
    count_column="execute_persons_num",
)

SNAPSHOT_TABLES = (CUSTOMS_RATINGS, CONTACTS, TRADE_CREDIT)
RECORD_TABLES = (CHANGES, PROMOTERS, MANAGERS, INVESTMENTS, COURT_DEFAULTS)
SATELLITES = (*SNAPSHOT_TABLES, *RECORD_TABLES)
COMPANY_TABLES = (REGISTRY, *SATELLITES)

LABELS = Table("score_labels", (LABEL_LINE,))

# The standard codes table is the union of three lookup sheets; `row_no` preserves their row order.
SHEET_TABLES = (
    Table("industry", ("category_code", "category_name", "main_category")),
    Table("company_type", ("company_type_name", "company_main_type_name")),
    Table("district", ("district_symbol", "district_name")),
)
STANDARD_CODES = Table(
    "standard_codes",
    (ROW_NO, "sheet", *(column for sheet in SHEET_TABLES for column in sheet.columns)),
)

ALL_TABLES = (*COMPANY_TABLES, STANDARD_CODES, LABELS)

# Model input columns, in feature vector order.
FEATURES = (
    "company_operat_state",
    "business_level",
    "company_annual_report",
    "company_cancellate_no",
    "company_credit_level",
    "business_change_num",
    "promoters_info_num",
    "senior_manager_num",
    "outbound_investment_num",
    "execute_type",
    "execute_perform",
    "execute_persons_num",
    "exist_days",
    "category_class",
    "district_class",
    "company_regis_capital_class",
    "type_class",
    "is_email",
    "is_telephone",
    "is_web_site",
)
