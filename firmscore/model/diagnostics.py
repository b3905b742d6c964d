"""Saved model diagnostics: boosting curve, feature importance, errors, calibration and ranking."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    map_from_entries,
    struct,
    when,
)

from firmscore.model.dataset import build_model_matrix
from firmscore.model.fitting import PREDICTION, WEIGHT, feature_vector, residual
from firmscore.model.provision import (
    model_and_features,
    model_and_labelled,
    saved_model,
)
from firmscore.model.saved import COMPANY_SCORE, ScoringModel
from firmscore.model.splits import TEST, TRAIN, is_in_split, with_splits
from firmscore.operators.frames import create_literal_df
from firmscore.operators.joins import join_many_to_one
from firmscore.operators.ranking import ROWS_BEFORE, with_rows_before
from firmscore.plans.features import CAPITAL_CLASS, STATE
from firmscore.plans.labels import SCORE
from firmscore.plans.lookups import INDUSTRIES
from firmscore.schema import KEYS
from firmscore.sources.tables import SourceLike
from firmscore.sources.workspace import materialize

SECTOR = INDUSTRIES.feature
SEGMENTS = (STATE, CAPITAL_CLASS, SECTOR)


def boosting_curve(
    spark: SparkSession, source: SourceLike, model_path: str | None = None
) -> DataFrame:
    """Compute the train and test RMSE after each boosting iteration.

    `is_best` marks the earliest iteration with the lowest test RMSE.
    """
    model, labelled = _load_model_and_labelled_data(spark, source, model_path)
    model_matrix = build_model_matrix(labelled, model.scaling)

    def compute_rmse_curve(split: str) -> list[float | None]:
        examples = model_matrix.filter(is_in_split(split)).select(
            feature_vector(model.features), SCORE, lit(1.0).alias(WEIGHT)
        )
        if examples.isEmpty():
            return [None] * model.settings.n_trees
        return [
            math.sqrt(mse)
            for mse in model.trees.evaluateEachIteration(examples, "squared")
        ]

    train_rmse = compute_rmse_curve(TRAIN)
    test_rmse = compute_rmse_curve(TEST)
    best_index = None if None in test_rmse else test_rmse.index(min(test_rmse))
    return create_literal_df(
        spark,
        [
            (index + 1, *errors, index == best_index)
            for index, errors in enumerate(zip(train_rmse, test_rmse))
        ],
        "n_trees int, train_rmse double, test_rmse double, is_best boolean",
    )


def feature_importance(
    spark: SparkSession, source: SourceLike, model_path: str | None = None
) -> DataFrame:
    """Rank features by their share of the total split gain (reduction in squared error)."""
    model = saved_model(spark, source, model_path)
    split_nodes = model.nodes().filter(col("feature_index") >= 0)
    gain_by_feature = dict(split_nodes.groupBy("feature_index").sum("gain").collect())
    total_gain = sum(gain_by_feature.values()) or 1.0
    importances = {
        name: gain_by_feature.get(index, 0.0) / total_gain
        for index, name in enumerate(model.features)
    }
    ranked = sorted(importances, key=lambda name: (-importances[name], name))
    return create_literal_df(
        spark,
        [(name, importances[name], rank) for rank, name in enumerate(ranked, 1)],
        "feature string, importance double, importance_rank int",
    )


def error_by_segment(
    spark: SparkSession, source: SourceLike, model_path: str | None = None
) -> DataFrame:
    """Compute label statistics and test error by operating state, capital class and sector.

    A positive `mean_error` means the model scores the segment lower than the raters do.
    """
    model, labelled = _load_model_and_labelled_data(spark, source, model_path)
    return (
        model.predict(labelled)
        .withColumn("error", when(is_in_split(TEST), residual()))
        .unpivot([SCORE, "error"], SEGMENTS, "segment", "value")
        .groupBy("segment", col("value").cast("int").alias("segment_value"))
        .agg(
            count("*").alias("n_labels"),
            avg(SCORE).alias("mean_score"),
            count("error").alias("n_test"),
            avg("error").alias("mean_error"),
            avg(F.abs("error")).alias("mae"),
        )
    )


def score_calibration(
    spark: SparkSession,
    source: SourceLike,
    model_path: str | None = None,
    band_width: int = 10,
) -> DataFrame:
    """Compare test set predictions with the raters' scores, per band of predicted score.

    For a well-calibrated model, `mean_score` is close to `mean_prediction`.
    """
    model, labelled = _load_model_and_labelled_data(spark, source, model_path)
    return (
        model.predict(labelled.filter(is_in_split(TEST)))
        .groupBy((floor(col(PREDICTION) / band_width) * band_width).alias("band_start"))
        .agg(
            count("*").alias("n_test"),
            avg(PREDICTION).alias("mean_prediction"),
            avg(SCORE).alias("mean_score"),
            avg(F.abs(residual())).alias("mae"),
        )
    )


def rank_scores(scores: DataFrame) -> DataFrame:
    """Add `overall_rank`, `industry_rank` and `decile` to the scored companies.

    Rank 1 and decile 1 are the best, and ties share a rank and decile. Distinct scores are ranked
    once per sector and once globally. A single join attaches all ranks for a score, so the company
    rows are shuffled only once.
    """
    scopes = {"overall_rank": lit(-1), "industry_rank": col(SECTOR)}
    counts = (
        scores.select(explode(array(*scopes.values())).alias("scope"), COMPANY_SCORE)
        .groupBy("scope", COMPANY_SCORE)
        .count()
    )
    scoped_rank = struct("scope", col(ROWS_BEFORE) + 1)
    ranks = (
        with_rows_before(counts, desc(COMPANY_SCORE), within=["scope"])
        .groupBy(COMPANY_SCORE)
        .agg(map_from_entries(collect_list(scoped_rank)).alias("_ranks"))
    )
    return (
        join_many_to_one(scores, ranks, COMPANY_SCORE)
        .withColumns(
            {rank_col: col("_ranks")[scope] for rank_col, scope in scopes.items()}
        )
        .withColumn("_n", scores.agg(count("*")).scalar())
        .withColumn("decile", expr("CAST(10 * (overall_rank - 1) DIV _n + 1 AS int)"))
        .drop("_ranks", "_n")
    )


def score_ranking(
    spark: SparkSession, source: SourceLike, model_path: str | None = None
) -> DataFrame:
    """Return each company's score, overall rank, rank within its sector, and decile."""
    model, features = model_and_features(spark, source, model_path)
    scores = model.score(features).select(*KEYS, col(SECTOR).cast("int"), COMPANY_SCORE)
    return rank_scores(materialize(scores, "scores"))


def _load_model_and_labelled_data(
    spark: SparkSession, source: SourceLike, model_path: str | None
) -> tuple[ScoringModel, DataFrame]:
    model, labelled = model_and_labelled(spark, source, model_path)
    return model, with_splits(labelled)
