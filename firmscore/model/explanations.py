"""Explain each company's score by its top feature contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    lit,
    posexplode,
    sort_array,
    transform,
    when,
)

from firmscore.model.provision import model_and_features
from firmscore.model.saved import COMPANY_SCORE, ScoringModel
from firmscore.model.shapley import TreeExplainer
from firmscore.schema import KEYS
from firmscore.sources.tables import SourceLike

N_REASONS = 3


def explain_scores(
    model: ScoringModel, features: DataFrame, n_reasons: int
) -> DataFrame:
    """Return the top `n_reasons` features by absolute contribution for each feature table row.

    `company_score` equals `base_score` (the mean prediction over the training rows) plus the
    contributions of all features. `feature_value` is the original value from the feature table.
    """
    explainer = TreeExplainer(model.nodes().collect(), model.trees.treeWeights)
    feature_array = array(*model.features)
    explained = model.score(
        features.withColumn("feature_value", feature_array)
    ).withColumns(
        {
            "feature": lit(list(model.features)),
            "contribution": explainer.contributions(feature_array),
        }
    )
    sort_keys = transform("contribution", lambda contribution: -F.abs(contribution))
    reasons = sort_array(
        arrays_zip(sort_keys, "feature", "feature_value", "contribution")
    )
    contribution = col("reason.contribution")
    direction = when(contribution > 0, "raises").when(contribution < 0, "lowers")
    return explained.select(
        *KEYS,
        COMPANY_SCORE,
        posexplode(F.slice(reasons, 1, n_reasons)).alias("index", "reason"),
    ).select(
        *KEYS,
        COMPANY_SCORE,
        lit(explainer.base_value).alias("base_score"),
        (col("index") + 1).alias("reason_rank"),
        "reason.feature",
        "reason.feature_value",
        contribution,
        direction.otherwise("none").alias("direction"),
    )


def score_explanations(
    spark: SparkSession,
    source: SourceLike,
    model_path: str | None = None,
    n_reasons: int = N_REASONS,
) -> DataFrame:
    """Return the features that most raised or lowered each company's score, by Shapley value."""
    return explain_scores(*model_and_features(spark, source, model_path), n_reasons)
