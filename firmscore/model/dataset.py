"""Prepare model input: impute, scale and cast features, and join them to the labels."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit

from firmscore.plans.cleaning import extract_companies
from firmscore.plans.features import AGE, build_features, feature
from firmscore.plans.labelled import (
    filter_to_labelled_companies,
    prefilter_by_label_names,
)
from firmscore.plans.labels import SCORE, count_malformed, join_labels, labels_of
from firmscore.plans.lookups import build_code_lookups
from firmscore.schema import (
    ALL_TABLES,
    FEATURES,
    ID,
    KEYS,
    LABELS,
    NAME,
    REGISTRY,
    STANDARD_CODES,
)
from firmscore.session import concurrently
from firmscore.sources.store import Store
from firmscore.sources.tables import SourceLike, read_tables
from firmscore.sources.workspace import materialize, get_output_folder


@dataclass(frozen=True)
class AgeScaling:
    """Company age statistics over the labelled rows. All are None if every age is null.

    They are fitted before the train/test split, so evaluation rows influence the scaling range and
    the imputed value. Label scores are not used.
    """

    exist_days_mean: float | None
    exist_days_min: float | None
    exist_days_max: float | None

    @classmethod
    def fit(cls, labelled: DataFrame) -> AgeScaling:
        return cls(**age_statistics(labelled).first().asDict())

    def scale(self, age: Column) -> Column:
        """Impute null ages with the mean, then min-max scale without clipping to [0, 1]."""
        if self.exist_days_min == self.exist_days_max:
            return lit(0.0)
        imputed_age = coalesce(age.cast("double"), lit(self.exist_days_mean))
        return (imputed_age - self.exist_days_min) / (
            self.exist_days_max - self.exist_days_min
        )


@dataclass(frozen=True)
class TrainingSet:
    """One row per matched label (keys, score and model input), plus the preprocessing state.

    `unscaled` holds the same rows with the original feature table values.
    """

    rows: DataFrame
    scaling: AgeScaling
    lookups: DataFrame
    n_malformed_labels: int
    unscaled: DataFrame

    @classmethod
    def build(
        cls, features: DataFrame, lookups: DataFrame, label_lines: DataFrame
    ) -> TrainingSet:
        labelled, n_malformed = concurrently(
            features.sparkSession,
            [
                lambda: materialize(label_features(features, label_lines), "labelled"),
                lambda: count_malformed(label_lines),
            ],
        )
        scaling = AgeScaling.fit(labelled)
        return cls(
            build_model_matrix(labelled, scaling),
            scaling,
            lookups,
            n_malformed,
            labelled,
        )

    def statistics(self) -> dict[str, Any]:
        """Return the training set statistics to persist, as JSON-serializable values."""
        return {
            "age_statistics": asdict(self.scaling),
            "n_malformed_labels": self.n_malformed_labels,
        }


def label_features(features: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Join each label to its company's unscaled features, preserving duplicate labels."""
    candidates = prefilter_by_label_names(features, label_lines)
    return join_labels(labels_of(label_lines), candidates).select(
        *KEYS, SCORE, *FEATURES
    )


def age_statistics(labelled: DataFrame) -> DataFrame:
    """Return a single row with the mean, minimum and maximum company age."""
    age = col(AGE).cast("double")
    return labelled.agg(
        avg(age).alias("exist_days_mean"),
        F.min(age).alias("exist_days_min"),
        F.max(age).alias("exist_days_max"),
    )


def build_model_matrix(features: DataFrame, scaling: AgeScaling) -> DataFrame:
    """Cast all features to double, scale the age, and fill nulls in other features with 0."""
    imputed_cols = {
        name: expr(f"coalesce(CAST({name} AS double), 0D)") for name in FEATURES
    }
    return features.withColumns({**imputed_cols, AGE: scaling.scale(col(AGE))})


def read_training_set(
    spark: SparkSession, source: SourceLike, join_key: str = ID
) -> TrainingSet:
    """Build the training set from the raw tables and label lines."""
    tables = read_tables(spark, source, ALL_TABLES)
    if join_key == ID:
        tables = filter_to_labelled_companies(tables)
    lookups = build_code_lookups(tables[STANDARD_CODES])
    return TrainingSet.build(
        build_features(tables, join_key, lookups), lookups, tables[LABELS]
    )


def training_set(
    spark: SparkSession, source: SourceLike, statistics_path: str | None = None
) -> DataFrame:
    """Return the training rows, and save their age statistics and the malformed label count."""
    training = read_training_set(spark, source)
    store = Store(
        spark, statistics_path or get_output_folder(spark, "training-statistics")
    )
    store.properties = training.statistics()
    store.commit()
    return training.rows


def scaling_statistics(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the mean, minimum and maximum age that training on these tables would fit."""
    tables = read_tables(spark, source, [REGISTRY, LABELS])
    ages = extract_companies(tables[REGISTRY]).select(NAME, feature(AGE))
    return age_statistics(join_labels(labels_of(tables[LABELS]), ages))


def scoring_matrix(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Build the model input for all companies, with age scaling fitted on the labelled ones."""
    tables = read_tables(spark, source, ALL_TABLES)
    features = materialize(build_features(tables), "features")
    return build_model_matrix(
        features, AgeScaling.fit(label_features(features, tables[LABELS]))
    )
