"""Deterministic assignment of companies to train/test splits and cross-validation folds.

Both depend only on a seeded hash of the company id, so all labels for a company stay together
and its assignment is unaffected by row order or other companies. MD5 is used so that any database
can reproduce the assignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, conv, count, lit, md5, when

from firmscore.plans.cleaning import extract_company_keys
from firmscore.plans.labels import labels_of
from firmscore.schema import ID, LABELS, NAME, REGISTRY
from firmscore.sources.tables import SourceLike, read_tables

SPLIT, FOLD = "split", "fold"
TRAIN, TEST = "train", "test"

SEED = 1
TEST_PERCENT = 20
N_FOLDS = 10


def with_splits(df: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """Add each company's `split` and `fold`, which are assigned independently of each other."""
    is_test = _hash_to_bucket(seed, 100) < TEST_PERCENT
    return df.withColumns(
        {
            SPLIT: when(is_test, TEST).otherwise(TRAIN),
            FOLD: _hash_to_bucket(seed + 1, n_folds),
        }
    )


def is_in_split(split: str) -> Column:
    """Return a predicate matching rows in the given split, `train` or `test`."""
    return col(SPLIT) == split


def holdout_split(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the label count, split and fold for each labelled company."""
    tables = read_tables(spark, source, [REGISTRY, LABELS])
    label_counts = (
        labels_of(tables[LABELS]).groupBy(NAME).agg(count("*").alias("n_labels"))
    )
    return with_splits(
        extract_company_keys(tables[REGISTRY])
        .join(label_counts, NAME)
        .select(ID, "n_labels")
    )


def _hash_to_bucket(seed: int, n_buckets: int) -> Column:
    digest = md5(concat(lit(f"{seed}:"), ID))
    return (conv(digest.substr(1, 8), 16, 10).cast("long") % n_buckets).cast("int")
