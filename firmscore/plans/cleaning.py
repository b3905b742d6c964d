"""Cleaning for the registry, which defines the set of companies, and its satellite tables."""

from __future__ import annotations

import logging
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, monotonically_increasing_id

from firmscore.functions.text import nullify_placeholder
from firmscore.operators.dedup import (
    fill_nulls_with_mode,
    get_latest_per_key,
    get_latest_wide_row_per_key,
)
from firmscore.operators.frames import union_all
from firmscore.operators.joins import filter_matching_keys
from firmscore.operators.ranking import get_latest_n_rows
from firmscore.plans.sightings import (
    collected_at,
    is_keyed,
    newest_first,
    extract_observations,
    invalid_key_reason,
)
from firmscore.schema import (
    CHANGES,
    COLLECTED_AT,
    CONTACTS,
    ID,
    KEYS,
    NAME,
    REGISTRY,
    CompanyTable,
)
from firmscore.sources.store import publish
from firmscore.sources.tables import (
    FrameSource,
    Source,
    SourceLike,
    as_source,
    read_table,
    read_tables,
)
from firmscore.sources.workspace import materialize, get_output_folder

logger = logging.getLogger(__name__)

REGISTRY_ORDER = newest_first(REGISTRY.attributes)
REJECTS_TABLE = "registry_rejects"
DEFAULT_ROW_LIMIT = 1_000_000


def deduplicate_companies(df: DataFrame, table: CompanyTable) -> DataFrame:
    """Deduplicate by name and then by id, keeping the latest observation at each step.

    Both keys are unique in the result. An id is dropped if all its names were last observed under
    other ids.
    """
    order = newest_first(table.attributes)
    return get_latest_wide_row_per_key(
        get_latest_wide_row_per_key(df, NAME, order), ID, order
    )


def nullify_placeholders(df: DataFrame, table: CompanyTable) -> DataFrame:
    """Replace placeholder attribute values with null, leaving key columns unchanged."""
    return df.withColumns(
        {name: _null_if_placeholder(name) for name in table.attributes}
    )


def clean_table(
    raw_df: DataFrame, table: CompanyTable, companies_df: DataFrame | None = None
) -> DataFrame:
    """Clean a company table, optionally filtering it to the ids in `companies_df`.

    Tables with a count column keep every distinct observation; others keep one row per company.
    Unparseable timestamps rank last during deduplication and are only then imputed with the mode
    of the remaining rows.
    """
    df = extract_observations(raw_df, table)
    if table.count_column:
        df = df.distinct()
    if companies_df is not None:
        df = filter_matching_keys(df, companies_df, ID)
    if not table.count_column:
        df = deduplicate_companies(df, table)
    return nullify_placeholders(fill_nulls_with_mode(df, COLLECTED_AT), table)


def extract_companies(registry_df: DataFrame) -> DataFrame:
    """Return one cleaned row per company from the raw registry."""
    return clean_table(registry_df, REGISTRY)


def extract_company_keys(registry_df: DataFrame) -> DataFrame:
    """Return each company's id and name. Attributes cannot affect these, so they are not read."""
    latest_per_name = get_latest_per_key(
        extract_observations(registry_df, REGISTRY), [NAME], newest_first()
    )
    return get_latest_per_key(latest_per_name, [ID], newest_first()).select(*KEYS)


def clean_registry(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the latest cleaned registry row for each company."""
    return extract_companies(read_table(spark, source, REGISTRY))


def clean_satellite(
    spark: SparkSession, source: SourceLike, table: CompanyTable
) -> DataFrame:
    """Clean a satellite table, keeping only rows that match a company in the registry."""
    tables = read_tables(spark, source, [REGISTRY, table])
    return clean_table(tables[table], table, extract_company_keys(tables[REGISTRY]))


def clean_changes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the distinct observations of each company's registration changes."""
    return clean_satellite(spark, source, CHANGES)


def clean_contacts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the latest cleaned contact record for each company that has one."""
    return clean_satellite(spark, source, CONTACTS)


def newest_registry_rows(
    spark: SparkSession, source: SourceLike, limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return the latest `limit` registry rows, ranked by recency, as input to a row-limited run."""
    observations = extract_observations(read_table(spark, source, REGISTRY), REGISTRY)
    return get_latest_n_rows(observations, REGISTRY_ORDER, limit, rank="recency_rank")


def limit_source(
    spark: SparkSession, source: SourceLike, limit: int = DEFAULT_ROW_LIMIT
) -> Source:
    """Limit the source's registry to its latest `limit` rows to cap the cost of a run.

    Logs a warning with the number of rows dropped.
    """
    timestamp_str = col(COLLECTED_AT).cast("string")
    latest_df = newest_registry_rows(spark, source, limit).withColumn(
        REGISTRY.time_column, timestamp_str
    )
    n_valid = read_table(spark, source, REGISTRY).filter(is_keyed()).count()
    if n_valid > limit:
        logger.warning(
            "leaving out the oldest %d of %d registry rows", n_valid - limit, n_valid
        )
    limited_source = FrameSource({REGISTRY: materialize(latest_df, "capped-registry")})
    return as_source(source).with_table(REGISTRY, limited_source)


def get_rejected_rows(registry_df: DataFrame) -> DataFrame:
    """Return the full raw rows dropped by cleaning, with `collected_at` and a rejection `reason`.

    Assigns each row an id and runs the cleaning stages; the number of stages a row passes
    determines its reason. Results are joined back on the row id, so hot keys cannot skew the join.
    """
    # Materialize because the generated row ids are not stable across evaluations.
    row_id = monotonically_increasing_id().alias("_row")
    indexed_df = materialize(
        registry_df.select("*", collected_at(REGISTRY.time_column), row_id),
        "numbered-registry",
    )
    order = newest_first((*REGISTRY.attributes, "_row"))
    distinct_df = (
        indexed_df.filter(is_keyed())
        .groupBy(*REGISTRY_ORDER.columns)
        .agg(F.min("_row").alias("_row"))
    )
    latest_per_name = get_latest_per_key(distinct_df, [NAME], order)
    latest_per_id = get_latest_per_key(latest_per_name, [ID], order)
    passed_row_ids = union_all(
        stage_df.select("_row")
        for stage_df in (distinct_df, latest_per_name, latest_per_id)
    )

    stages_passed = col("count")
    reason = (
        invalid_key_reason()
        .when(stages_passed.isNull(), "repeat")
        .when(stages_passed == 1, "lost_name")
        .when(stages_passed == 2, "lost_id")
    )
    return (
        indexed_df.join(passed_row_ids.groupBy("_row").count(), "_row", "left")
        .select(*registry_df.columns, COLLECTED_AT, reason.alias("reason"))
        .filter(isnotnull("reason"))
    )


def registry_rejects(
    spark: SparkSession, source: SourceLike, quarantine_path: str | None = None
) -> DataFrame:
    """Quarantine rejected registry rows and return their keys, collection time and reason."""
    rejected_df = get_rejected_rows(read_table(spark, source, REGISTRY))
    published_df = publish(
        rejected_df,
        quarantine_path or get_output_folder(spark, "quarantine"),
        REJECTS_TABLE,
    )
    return published_df.select(*KEYS, COLLECTED_AT, "reason")


@cache
def _null_if_placeholder(attribute: str) -> Column:
    return nullify_placeholder(col(attribute))
