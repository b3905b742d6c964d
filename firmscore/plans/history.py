"""Company history derived from repeated registry observations and recorded change dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_from_unix_date,
    isnotnull,
    lag,
    trunc,
    unix_date,
)

from firmscore.functions.encoders import UNKNOWN
from firmscore.functions.times import DAYS_PER_YEAR, parse_timestamp_lenient
from firmscore.operators import timelines
from firmscore.operators.dedup import get_latest_per_key
from firmscore.plans.cleaning import REGISTRY_ORDER, extract_company_keys
from firmscore.plans.features import CAPITAL_CLASS, STATE, feature
from firmscore.plans.sightings import is_keyed, extract_observations
from firmscore.schema import CHANGES, COLLECTED_AT, ID, NAME, REGISTRY
from firmscore.sources.tables import SourceLike, read_table, read_tables


def encode_observations(registry_df: DataFrame) -> DataFrame:
    """Return the name, encoded state and capital class per id and parseable collection time."""
    observations = extract_observations(registry_df, REGISTRY).filter(
        isnotnull(COLLECTED_AT)
    )
    return get_latest_per_key(observations, [ID, COLLECTED_AT], REGISTRY_ORDER).select(
        ID, COLLECTED_AT, NAME, feature(STATE), feature(CAPITAL_CLASS)
    )


def registry_history(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Build a gapless SCD Type 2 history of each id's name, state and capital class."""
    tracked_cols = [NAME, STATE, CAPITAL_CLASS]
    observations = encode_observations(read_table(spark, source, REGISTRY))
    return timelines.collapse_consecutive_runs(
        observations, ID, COLLECTED_AT, tracked_cols
    ).select(
        ID,
        col("run_no").cast("int").alias("version_no"),
        *tracked_cols,
        col("run_start").alias("valid_from"),
        col("run_end").alias("valid_to"),
        col("run_length").alias("n_sightings"),
    )


def state_transitions(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count observed transitions between known operating states per month."""
    observations = encode_observations(read_table(spark, source, REGISTRY)).filter(
        col(STATE) != UNKNOWN
    )
    return (
        timelines.detect_changes(observations, ID, COLLECTED_AT, [STATE])
        .groupBy(
            trunc(col(COLLECTED_AT).cast("date"), "month").alias("seen_month"),
            col("previous")[STATE].alias("from_state"),
            col("current")[STATE].alias("to_state"),
        )
        .agg(count("*").alias("n_transitions"), count_distinct(ID).alias("n_ids"))
    )


def change_activity(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each company's registration change frequency and gaps from distinct change dates."""
    tables = read_tables(spark, source, [REGISTRY, CHANGES])
    change_days = (
        tables[CHANGES]
        .filter(is_keyed())
        .select(
            ID,
            unix_date(parse_timestamp_lenient(col("change_time")).cast("date")).alias(
                "day"
            ),
        )
        .distinct()
        .join(extract_company_keys(tables[REGISTRY]), ID, "left_semi")
    )
    # Each company now has at most one row per calendar day, which bounds the window size. The null
    # row for unparseable dates is kept, since filtering on the date would parse every string twice.
    company_window = Window.partitionBy(ID).orderBy("day")
    trailing_year_window = company_window.rangeBetween(
        1 - DAYS_PER_YEAR, Window.currentRow
    )
    return (
        change_days.withColumns(
            {
                "gap": col("day") - lag("day").over(company_window),
                "in_past_year": count("day").over(trailing_year_window),
            }
        )
        .groupBy(ID)
        .agg(
            count("day").alias("n_change_days"),
            date_from_unix_date(F.min("day")).alias("first_change"),
            date_from_unix_date(F.max("day")).alias("last_change"),
            F.max("gap").alias("longest_gap_days"),
            F.max("in_past_year").alias("busiest_year_changes"),
        )
        .filter(col("n_change_days") > 0)
    )
