"""Train MLlib regressors and generate predictions."""

from __future__ import annotations

import math
import threading
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, collect_set, count

from firmscore.model.splits import FOLD, SEED, SPLIT
from firmscore.operators.frames import union_all
from firmscore.plans.labels import SCORE
from firmscore.schema import FEATURES, ID
from firmscore.session import concurrently
from firmscore.sources.workspace import get_shared_folder

VECTOR = "features"
WEIGHT = "weight"
PREDICTION = "prediction"

# Column parameters for any estimator fitted on `TrainingExamples`.
ESTIMATOR_COLUMNS = {"featuresCol": VECTOR, "labelCol": SCORE, "weightCol": WEIGHT}

# MLlib samples per partition, so the partitioning of the examples affects the fitted model.
# Partitioning depends only on this constant and the data, never on the machine.
LABELS_PER_TASK = 200_000

# Run fits concurrently up to this many tasks per core, to fill the idle time between jobs.
_TASKS_PER_CORE = 2

_NO_ROWS_MESSAGE = "there are no labelled rows to fit a model on"


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees with squared error loss.

    `learning_rate` is MLlib's step size. MLlib fits trees to the gradient of the squared error,
    which is twice the residual, so a rate of 0.1 moves a prediction by 0.2 of its residual. Above
    roughly `max_bins` squared examples, MLlib computes split thresholds from a seeded sample.
    """

    n_trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    max_bins: int = 128
    seed: int = SEED

    def estimator(self) -> GBTRegressor:
        return GBTRegressor(
            lossType="squared",
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            maxBins=self.max_bins,
            seed=self.seed,
            **ESTIMATOR_COLUMNS,
        )


DEFAULT_SETTINGS = BoostingSettings()


def feature_vector(features: Sequence[str] = FEATURES) -> Column:
    """Assemble the model matrix features into a vector, treating all of them as continuous."""
    return array_to_vector(array(*features)).alias(VECTOR)


class TrainingExamples:
    """Training rows with their `split` and `fold`, prepared once and reused across fits.

    Each company's labels are aggregated into one example, with their mean as the score and their
    count as the weight. This is equivalent under squared error and avoids skew from companies with
    many labels. Examples are partitioned and sorted by id, so fits do not depend on input order or
    the number of cores.

    MLlib caches a copy of the examples for every running fit, so concurrency is limited to the few
    fits needed to keep all cores busy.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        n_labels, self._folds = rows.agg(count("*"), collect_set(FOLD)).first()
        if n_labels == 0:
            raise ValueError(_NO_ROWS_MESSAGE)
        get_shared_folder(rows.sparkSession)
        n_partitions = math.ceil(n_labels / LABELS_PER_TASK)
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        self._turns = threading.Semaphore(
            _TASKS_PER_CORE * math.ceil(n_cores / n_partitions)
        )
        # Checkpoint to preserve the partitioning and truncate the lineage for each fit's many jobs.
        self._examples = (
            rows.groupBy(ID, SPLIT, FOLD, *FEATURES)
            .agg(avg(SCORE).alias(SCORE), count("*").cast("double").alias(WEIGHT))
            .repartition(n_partitions, ID)
            .sortWithinPartitions(ID)
            .select(feature_vector(), SCORE, WEIGHT, SPLIT, FOLD)
            .checkpoint()
        )

    def fit(self, estimator: Estimator, condition: Column) -> Model:
        """Fit a least-squares regressor on the selected splits or folds, which must have rows."""
        train_examples = self._examples.filter(condition)
        if train_examples.isEmpty():
            raise ValueError(_NO_ROWS_MESSAGE)
        with self._turns:
            return estimator.copy().fit(train_examples)

    def predict_out_of_fold(self, estimator: Estimator) -> DataFrame:
        """Predict each row with a model fitted on all other folds. The fits run concurrently."""

        def predict_fold(fold: int) -> DataFrame:
            is_held_out = col(FOLD) == fold
            return predict(
                self.fit(estimator, ~is_held_out), self._rows.filter(is_held_out)
            )

        fold_tasks = [partial(predict_fold, fold) for fold in sorted(self._folds)]
        return union_all(concurrently(self._rows.sparkSession, fold_tasks))


def predict(
    model: Model, rows: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add a `prediction` column to a model matrix, without rounding or clipping."""
    return model.transform(rows.select("*", feature_vector(features))).drop(VECTOR)


def residual() -> Column:
    """Return the label score minus the prediction."""
    return (col(SCORE) - col(PREDICTION)).alias("residual")
