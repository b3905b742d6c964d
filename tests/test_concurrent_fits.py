"""Tests that concurrent model fits are throttled, since they share cluster memory."""

from __future__ import annotations

import time
from functools import partial

import pytest
from pyspark.sql.functions import lit

from firmscore.model import fitting
from firmscore.model.splits import with_splits
from firmscore.plans.labels import SCORE
from firmscore.schema import FEATURES, ID
from firmscore.session import concurrently


class SlowEstimator:
    """Fake estimator that records how many fits run concurrently."""

    def __init__(self):
        self.running, self.crowds = [], []

    def copy(self) -> SlowEstimator:
        return self

    def fit(self, train_df) -> int:
        self.running.append(train_df)
        self.crowds.append(len(self.running))
        time.sleep(1.5)
        self.running.pop()
        return train_df.count()


@pytest.mark.parametrize("fills_the_cores", [True, False])
def test_fits_are_throttled_only_when_each_uses_all_cores(
    spark, monkeypatch, fills_the_cores
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    monkeypatch.setattr(fitting, "LABELS_PER_TASK", 10 if fills_the_cores else 40)
    numeric_exprs = (f"double(id) AS {name}" for name in (SCORE, *FEATURES))
    df = spark.range(40).selectExpr(f"string(id) AS {ID}", *numeric_exprs)
    estimator = SlowEstimator()
    fit = partial(fitting.TrainingExamples(with_splits(df)).fit, estimator, lit(True))
    assert concurrently(spark, [fit] * 6) == [40] * 6
    assert (max(estimator.crowds) <= 2) == fills_the_cores
