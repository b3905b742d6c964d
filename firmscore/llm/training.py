"""Training data sampling and model persistence for classifiers."""

from __future__ import annotations

from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from firmscore.llm.rows import limit_arrow_batch_size, deduplicate_by_id
from firmscore.sources.store import Store
from firmscore.sources.workspace import ScratchFolder


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, scratch: ScratchFolder
) -> DataFrame:
    """Return up to `max_rows` documents with their `label`, sampled by a hash of `doc_id`.

    `labels` needs `doc_id` and `label` columns. Labels other than 0 and 1 are ignored, and the
    highest is used if a document has several. Documents are deduplicated by id.
    """
    limit_arrow_batch_size(documents.sparkSession)
    labelled_df = scratch.materialize(
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
    )
    # Prefilter, since the limit alone would send `max_rows` rows from every partition to one task.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates_df = labelled_df.filter(
        sample_key * labelled_df.count() <= 2 * max_rows + 100
    )
    sampled_labels_df = candidates_df.orderBy(sample_key, "doc_id").limit(max_rows)
    # The sample is small but expensive to process, so repartition it across all cores.
    n_partitions = documents.sparkSession.sparkContext.defaultParallelism
    sample_df = (
        documents.drop("label")
        .join(broadcast(sampled_labels_df), "doc_id")
        .repartition(n_partitions, "doc_id")
    )
    return deduplicate_by_id(scratch.materialize(sample_df), "doc_id")


def save_model(
    spark: SparkSession, path: str, model_type: str, params: dict[str, Any]
) -> None:
    """Atomically save model parameters as JSON, preserving other model types at `path`."""
    store = Store(spark, path)
    store.properties[model_type] = params
    store.commit()


def load_model(spark: SparkSession, path: str, model_type: str) -> dict[str, Any]:
    """Load the latest parameters that `save_model` wrote for `model_type`."""
    models = Store(spark, path).properties
    if model_type not in models:
        raise FileNotFoundError(f"no {model_type} model has been saved at {path}")
    return models[model_type]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert margins to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(np.asarray(margins, np.float64) / 2)
