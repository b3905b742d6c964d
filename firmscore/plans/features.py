"""The model's twenty features, as a single table and as groups for separate inspection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from firmscore.functions.capital import classify_capital, parse_capital
from firmscore.functions.encoders import ATTRIBUTE_ENCODERS, OWNERSHIP_GROUP
from firmscore.functions.text import presence_flag, standardize_legal_form
from firmscore.functions.times import (
    parse_timestamp_lenient,
    timestamp_literal,
    whole_days_between,
)
from firmscore.plans.cleaning import clean_registry, extract_company_keys
from firmscore.plans.lookups import join_lookup_classes, build_code_lookups
from firmscore.plans.profile import build_profile, with_satellites
from firmscore.plans.sightings import collected_at
from firmscore.schema import (
    CHANGES,
    COLLECTED_AT,
    COMPANY_TABLES,
    CONTACTS,
    COURT_DEFAULTS,
    CUSTOMS_RATINGS,
    FEATURES,
    ID,
    INVESTMENTS,
    KEYS,
    MANAGERS,
    NAME,
    PROMOTERS,
    REGISTRY,
    STANDARD_CODES,
    TRADE_CREDIT,
    CompanyTable,
)
from firmscore.sources.store import publish
from firmscore.sources.tables import SourceLike, Tables, read_tables
from firmscore.sources.workspace import get_output_folder

FEATURES_TABLE = "company_features"
FEATURE_INPUTS = (*COMPANY_TABLES, STANDARD_CODES)

STATE = "company_operat_state"
AGE = "exist_days"
CAPITAL_CLASS = "company_regis_capital_class"

# Satellite tables that contribute only a record count to the model.
COUNT_ONLY_TABLES = (CHANGES, PROMOTERS, MANAGERS, INVESTMENTS)

# Maps each presence flag to its source contact column.
CONTACT_FLAGS = {
    "is_email": "company_email",
    "is_telephone": "company_telephone",
    "is_web_site": "company_web_site_url",
}

# Date on which the raters assigned their scores.
LABEL_DATE = date(2018, 4, 16)


def registered_at() -> Column:
    """Parse the registration timestamp, repairing malformed values where possible."""
    return parse_timestamp_lenient(col("company_registration_time")).alias(
        "registered_at"
    )


def registered_capital() -> Column:
    """Parse the registered capital as a number, ignoring its currency."""
    return parse_capital(col("company_regis_capital")).alias("capital")


@cache
def feature(name: str) -> Column:
    """Return the expression that derives a feature from a profile joined to its lookup classes."""
    if name in ATTRIBUTE_ENCODERS:
        return ATTRIBUTE_ENCODERS[name].encode(col(name)).alias(name)
    if name in CONTACT_FLAGS:
        return presence_flag(col(CONTACT_FLAGS[name])).alias(name)
    if name == AGE:
        return whole_days_between(registered_at(), col(COLLECTED_AT)).alias(name)
    if name == CAPITAL_CLASS:
        return classify_capital(registered_capital()).alias(name)
    return col(name)


def get_satellite_feature_names(satellites: Sequence[CompanyTable]) -> list[str]:
    """Return the names of the features derived from the given satellite tables, in model order."""
    source_cols = {
        name for table in satellites for name in (*table.attributes, table.count_column)
    }
    return [name for name in FEATURES if CONTACT_FLAGS.get(name, name) in source_cols]


def derive_features(profile_df: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the keys and all features per profile row. Only age and class features can be null."""
    return join_lookup_classes(profile_df, lookups).select(
        *KEYS, *map(feature, FEATURES)
    )


def build_features(
    tables: Tables, join_key: str = ID, lookups: DataFrame | None = None
) -> DataFrame:
    """Build the feature table from raw tables, using saved `lookups` or else the standard codes."""
    if lookups is None:
        lookups = build_code_lookups(tables[STANDARD_CODES])
    profile_df = build_profile(
        tables, join_key, COUNT_ONLY_TABLES, presence_only=[CONTACTS]
    )
    return derive_features(profile_df, lookups)


def company_features(
    spark: SparkSession,
    source: SourceLike,
    store_path: str | None = None,
    join_key: str = ID,
) -> DataFrame:
    """Build the feature table, one row per company, and overwrite the stored version."""
    features_df = build_features(read_tables(spark, source, FEATURE_INPUTS), join_key)
    return publish(
        features_df, store_path or get_output_folder(spark, "features"), FEATURES_TABLE
    )


def company_features_by_name(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Build the feature table, joining satellite tables on company name instead of id."""
    return build_features(read_tables(spark, source, FEATURE_INPUTS), NAME)


def features_as_of(
    spark: SparkSession, source: SourceLike, cutoff: date = LABEL_DATE
) -> DataFrame:
    """Build a point-in-time feature table from rows known to be collected before `cutoff`.

    Training on it prevents leakage of data that was not available to the raters.
    """
    return build_features(
        filter_before_cutoff(read_tables(spark, source, FEATURE_INPUTS), cutoff)
    )


def filter_before_cutoff(tables: Tables, cutoff: date) -> Tables:
    """Filter each company table to rows with a parseable collection time before `cutoff`."""
    return dict(tables) | {
        table: tables[table].filter(
            collected_at(table.time_column) < timestamp_literal(cutoff)
        )
        for table in COMPANY_TABLES
    }


def company_age(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each company's parsed registration time and its age in days at collection time."""
    return clean_registry(spark, source).select(
        ID, COLLECTED_AT, registered_at(), feature(AGE)
    )


def operating_state_codes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each company's operating state as text and as a code, 0 (unknown) to 5 (operating)."""
    state_text = col(STATE).alias("state_text")
    return clean_registry(spark, source).select(ID, state_text, feature(STATE))


def capital_classes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each company's registered capital and its size class."""
    return clean_registry(spark, source).select(
        ID, registered_capital(), feature(CAPITAL_CLASS)
    )


def company_type_groups(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each company's legal form and ownership group; unmapped forms are their own group."""
    legal_forms_df = clean_registry(spark, source).select(
        ID, standardize_legal_form(col("company_type")).alias("type_text")
    )
    legal_form = col("type_text")
    return legal_forms_df.withColumn(
        "type_group", OWNERSHIP_GROUP.encode(legal_form, otherwise=legal_form)
    )


def contact_flags(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return email, telephone and website presence flags for each company's latest contact row."""
    return _build_satellite_features(spark, source, [CONTACTS])


def customs_codes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Encode each company's customs grade, report status, customs registration and credit tier."""
    return _build_satellite_features(spark, source, [CUSTOMS_RATINGS, TRADE_CREDIT])


def court_default_codes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each company's latest court default, encoded, and its count of default records."""
    return _build_satellite_features(spark, source, [COURT_DEFAULTS])


def _build_satellite_features(
    spark: SparkSession, source: SourceLike, satellites: Sequence[CompanyTable]
) -> DataFrame:
    tables = read_tables(spark, source, [REGISTRY, *satellites])
    profile_df = with_satellites(extract_company_keys(tables[REGISTRY]), tables)
    return profile_df.select(ID, *map(feature, get_satellite_feature_names(satellites)))
