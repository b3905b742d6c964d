"""Exact feature statistics for data quality checks before training and scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, floor, isnull, lit, ln, sqrt, when

from firmscore.functions.encoders import OPERATING
from firmscore.functions.times import DAYS_PER_YEAR
from firmscore.operators.frames import fill_missing_groups
from firmscore.operators.ranking import median_from_flags, with_median_flags
from firmscore.plans.features import AGE, FEATURE_INPUTS, STATE, build_features, feature
from firmscore.plans.labels import labels_of
from firmscore.plans.lookups import (
    DISTRICTS,
    INDUSTRIES,
    join_lookup_classes,
    build_code_lookups,
)
from firmscore.plans.profile import build_profile
from firmscore.schema import (
    ALL_TABLES,
    COURT_DEFAULTS,
    FEATURES,
    LABELS,
    NAME,
    REGISTRY,
    STANDARD_CODES,
)
from firmscore.sources.tables import SourceLike, read_tables

# Sentinel class that marks a subtotal across all classes.
ALL_CLASSES = -1

# Additive smoothing applied to every bin count to avoid log(0) for empty bins.
BIN_SMOOTHING = 0.5


def feature_summary(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute null, zero and distinct counts, min, max, mean, stddev and median per feature."""
    # Features are low-cardinality (codes, day counts and record counts), so the windows below run
    # over small histograms regardless of the number of companies.
    histogram_df = (
        build_features(read_tables(spark, source, FEATURE_INPUTS))
        .unpivot([], FEATURES, "feature", "value")
        .groupBy("feature", "value")
        .count()
    )
    value, count = col("value"), col("count")
    n_non_null = F.sum(when(value.isNotNull(), count))
    window = Window.partitionBy("feature")
    mean = F.sum(value.cast("double") * count).over(window) / n_non_null.over(window)
    summary_df = (
        with_median_flags(histogram_df, "feature", "value")
        .withColumn("_mean", mean)
        .groupBy("feature")
        .agg(
            F.sum(when(value.isNull(), count)).alias("n_null"),
            F.sum(when(value == 0, count)).alias("n_zero"),
            F.count(value).alias("n_distinct"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.max("_mean").alias("mean_value"),
            sqrt(F.sum((value - col("_mean")) ** 2 * count) / n_non_null).alias(
                "stddev_value"
            ),
            median_from_flags("value").alias("median_value"),
        )
    )
    return _fill_missing_features(summary_df, counts=["n_null", "n_zero", "n_distinct"])


def feature_drift(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each feature's population stability index between labelled and unlabelled companies.

    Age is binned by year; other features get one bin per distinct value. A high index indicates
    that the scoring population differs from the training population.
    """
    tables = read_tables(spark, source, ALL_TABLES)
    labels_df = (
        labels_of(tables[LABELS])
        .select(NAME, lit(True).alias("_is_labelled"))
        .distinct()
    )
    bins_df = (
        build_features(tables)
        .withColumn(AGE, floor(col(AGE) / DAYS_PER_YEAR))
        .join(labels_df, NAME, "left")
        .unpivot("_is_labelled", FEATURES, "feature", "bin")
        .groupBy("feature", "bin")
        .agg(
            F.count("_is_labelled").alias("labelled"),
            count_if(isnull("_is_labelled")).alias("unlabelled"),
        )
    )
    p, q = col("p"), col("q")
    has_both_populations = (F.sum("labelled") > 0) & (F.sum("unlabelled") > 0)
    drift_df = (
        bins_df.withColumns(
            {"p": _smoothed_share("labelled"), "q": _smoothed_share("unlabelled")}
        )
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_bins"),
            when(has_both_populations, F.sum((p - q) * ln(p / q))).alias(
                "stability_index"
            ),
        )
    )
    return _fill_missing_features(drift_df, counts=["n_bins"])


def segment_rollup(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute total, operating and defaulting company counts and mean age by industry and district.

    Class 0 contains unclassified companies, and -1 marks a subtotal across all classes.
    """
    tables = read_tables(spark, source, [REGISTRY, COURT_DEFAULTS, STANDARD_CODES])
    sheets = [INDUSTRIES, DISTRICTS]
    class_columns = [sheet.feature for sheet in sheets]
    return (
        join_lookup_classes(
            build_profile(tables), build_code_lookups(tables[STANDARD_CODES]), sheets
        )
        .select(
            *class_columns, feature(STATE), feature(AGE), COURT_DEFAULTS.count_column
        )
        .fillna(0, subset=class_columns)
        .cube(*class_columns)
        .agg(
            F.count("*").alias("n_companies"),
            count_if(col(STATE) == OPERATING).alias("n_operating"),
            count_if(col(COURT_DEFAULTS.count_column) > 0).alias("n_defaulters"),
            avg(AGE).alias("mean_exist_days"),
        )
        .fillna(ALL_CLASSES, subset=class_columns)
    )


def _smoothed_share(count_column: str) -> Column:
    smoothed_count = col(count_column) + BIN_SMOOTHING
    return smoothed_count / F.sum(smoothed_count).over(Window.partitionBy("feature"))


def _fill_missing_features(report_df: DataFrame, counts: list[str]) -> DataFrame:
    return fill_missing_groups(
        report_df, ["feature"], [(name,) for name in FEATURES], counts
    )
