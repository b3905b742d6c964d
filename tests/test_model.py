"""Unit tests for the model components, using synthetic data."""

from __future__ import annotations

import math
from itertools import permutations

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from firmscore.model import fitting
from firmscore.model.dataset import AgeScaling
from firmscore.model.diagnostics import rank_scores
from firmscore.model.fitting import (
    ESTIMATOR_COLUMNS,
    BoostingSettings,
    TrainingExamples,
    predict,
)
from firmscore.model.shapley import TreeExplainer
from firmscore.model.splits import TRAIN, is_in_split, with_splits
from firmscore.operators.frames import create_literal_df
from firmscore.schema import FEATURES
from tests.support import assert_same_rows


def make_training_df(spark, n_labels: int):
    """Build labelled rows for 40 companies, several each, with score linear in age plus noise."""
    return (
        spark.range(n_labels)
        .selectExpr(
            "string(id % 40) AS chanle_id", "double(id % 40) AS exist_days", "id"
        )
        .withColumns({name: lit(0.0) for name in FEATURES if name != "exist_days"})
        .withColumn("score", 2 * col("exist_days") + col("id") % 7)
    )


@pytest.mark.parametrize(
    ("scaling", "expected"),
    [
        (AgeScaling(150.0, 100.0, 300.0), [-0.5, 0.0, 2.0, 0.25]),
        (AgeScaling(100.0, 100.0, 100.0), [0.0] * 4),
        (AgeScaling(None, None, None), [0.0] * 4),
    ],
)
def test_ages_are_imputed_and_scaled_without_clipping(spark, scaling, expected):
    ages_df = create_literal_df(spark, zip([0, 100, 500, None]), "age bigint")
    assert_same_rows(ages_df.select(scaling.scale(col("age"))), zip(expected))


def test_splits_and_folds_have_expected_proportions_and_are_independent(spark):
    n = 100_000
    ids_df = spark.range(n).selectExpr("string(id) AS chanle_id")
    counts = with_splits(ids_df).groupBy("split", "fold").count().collect()
    assert len(counts) == 20
    for split, _, count in counts:
        expected = n * (0.02 if split == "test" else 0.08)
        assert abs(count - expected) < 4 * math.sqrt(expected)


def test_out_of_fold_predictions_use_all_labels_from_other_folds(spark):
    df = with_splits(make_training_df(spark, 110), n_folds=3)
    predictions = (
        TrainingExamples(df)
        .predict_out_of_fold(LinearRegression(**ESTIMATOR_COLUMNS))
        .toPandas()
    )
    assert len(predictions) == 110
    for fold, held_out in predictions.groupby("fold"):
        train_folds = predictions[predictions["fold"] != fold]
        coefficients = np.polyfit(train_folds["exist_days"], train_folds["score"], 1)
        expected = np.polyval(coefficients, held_out["exist_days"])
        assert np.allclose(held_out["prediction"], expected, atol=1e-3)


def test_fit_is_independent_of_row_order_and_partitioning(spark):
    df = with_splits(make_training_df(spark, 110))
    estimator = BoostingSettings(3).estimator()
    shuffled_df = df.repartition(5).sortWithinPartitions(desc("id"))
    models = [
        TrainingExamples(data).fit(estimator, lit(True)) for data in (df, shuffled_df)
    ]
    assert_same_rows(*(predict(model, df) for model in models))


def test_distributed_fit_with_sampling_is_independent_of_core_count(spark, monkeypatch):
    monkeypatch.setattr(fitting, "LABELS_PER_TASK", 15_000)
    noise = {name: F.abs(F.hash("id", lit(name))) % 1000 / 1.0 for name in FEATURES}
    forest = RandomForestRegressor(numTrees=3, seed=1, **ESTIMATOR_COLUMNS)
    predictions = []
    for cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", cores)
        df = session.range(0, 40_000, 1, cores).selectExpr(
            "id", "string(id) AS chanle_id"
        )
        df = with_splits(df.withColumns(noise)).withColumn(
            "score", expr("+".join(FEATURES))
        )
        examples = TrainingExamples(df)
        for estimator in (BoostingSettings(n_trees=5).estimator(), forest):
            predictions_df = predict(examples.fit(estimator, lit(True)), df)
            predictions.append(predictions_df.select("prediction").toPandas())
    assert np.allclose(predictions[:2], predictions[2:], rtol=1e-9)


def test_fit_raises_on_empty_training_set(spark):
    with pytest.raises(ValueError, match="no labelled rows"):
        TrainingExamples(with_splits(make_training_df(spark, 0)))
    test_df = with_splits(make_training_df(spark, 110)).where(~is_in_split(TRAIN))
    with pytest.raises(ValueError, match="no labelled rows"):
        TrainingExamples(test_df).fit(
            BoostingSettings().estimator(), is_in_split(TRAIN)
        )


def test_equal_scores_share_ranks_and_deciles(spark):
    scores = [(str(n), n % 3, 50.0 if n % 2 else n * 0.1 - 1) for n in range(47)] + [
        ("z", 0, -0.0)
    ]
    schema = "chanle_id string, category_class int, company_score double"
    df = create_literal_df(spark, scores, schema)
    expected = []
    for company, sector, score in scores:
        higher = [
            other_sector
            for _, other_sector, other_score in scores
            if other_score > score
        ]
        decile = 10 * len(higher) // len(scores) + 1
        expected.append(
            (company, sector, score, len(higher) + 1, higher.count(sector) + 1, decile)
        )
    assert_same_rows(rank_scores(df), expected)


def test_contributions_match_brute_force_shapley_values(spark):
    node = Row(
        *"tree node value cover feature_index threshold left_child right_child".split()
    )
    splits = [
        (0, 100, 0, 1.0, 1, 2),
        (1, 60, 1, 0.5, 3, 4),
        (3, 45, 0, 0.0, 5, 6),
        (4, 15, 2, 0.5, 7, 8),
    ]
    leaves = [(2, 9.0, 40), (5, 1.0, 5), (6, 4.0, 40), (7, -3.0, 10), (8, 20.0, 5)]
    tree = {n: node(0, n, 0.0, *rest) for n, *rest in splits}
    tree |= {
        n: node(0, n, value, cover, -1, None, -1, -1) for n, value, cover in leaves
    }
    stump = node(1, 0, 7.0, 100, -1, None, -1, -1)

    def expected_value(row, coalition, current=tree[0]) -> float:
        if current.feature_index < 0:
            return 0.5 * current.value
        left = tree[current.left_child]
        right = tree[current.right_child]
        if current.feature_index in coalition:
            return expected_value(
                row,
                coalition,
                left if row[current.feature_index] <= current.threshold else right,
            )
        return (
            sum(
                expected_value(row, coalition, child) * child.cover
                for child in (left, right)
            )
            / current.cover
        )

    explainer = TreeExplainer([*tree.values(), stump], [0.5, 1.0])
    rows = [
        [a, b, c, 5.0] for a in (0.0, 1.0, 2.0) for b in (0.0, 1.0) for c in (0.0, 1.0)
    ]
    df = create_literal_df(spark, zip(rows), "row array<double>")
    assert explainer.base_value == pytest.approx(7.0 + expected_value(None, ()))
    for row, actual in df.select("row", explainer.contributions(col("row"))).collect():
        expected = [0.0] * 4
        for order in permutations(range(4)):
            for n, feature in enumerate(order):
                marginal = expected_value(row, order[: n + 1]) - expected_value(
                    row, order[:n]
                )
                expected[feature] += marginal / math.factorial(4)
        assert actual == pytest.approx(expected)
