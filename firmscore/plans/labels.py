"""Parse and audit rater labels, stored as lines in the format `name_province_score`."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    get,
    isnotnull,
    isnull,
    regexp_extract,
    split,
    when,
)

from firmscore.operators.dedup import get_latest_per_key
from firmscore.operators.joins import join_many_to_one
from firmscore.plans.sightings import newest_first, extract_observations
from firmscore.schema import ID, LABEL_LINE, LABELS, NAME, REGISTRY
from firmscore.sources.tables import SourceLike, read_table, read_tables

logger = logging.getLogger(__name__)

SCORE = "score"


def labels_of(label_lines: DataFrame) -> DataFrame:
    """Parse `company_name` and `score` from each well-formed line, preserving duplicates.

    The score is the first run of digits in the third field, so 40分 is 40 and 65.5 is 65.
    """
    return _parse_lines(label_lines).filter(isnotnull(SCORE))


def extract_label_names(label_lines: DataFrame) -> DataFrame:
    """Extract `company_name` from every line, including malformed ones."""
    return _parse_lines(label_lines).select(NAME)


def count_malformed(label_lines: DataFrame) -> int:
    """Count the malformed lines that `labels_of` drops, and log a warning if there are any."""
    n_malformed = _parse_lines(label_lines).filter(isnull(SCORE)).count()
    if n_malformed:
        logger.warning("dropped %d malformed label lines", n_malformed)
    return n_malformed


def join_labels(labels: DataFrame, companies: DataFrame) -> DataFrame:
    """Join labels to companies on exact name, returning one row per matched label."""
    return join_many_to_one(labels, companies, NAME)


def parse_labels(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Parse label lines into names and scores, dropping malformed lines and logging their count.

    Pass `LabelFiles(path)` as the source to read the lines from text files.
    """
    label_lines = read_table(spark, source, LABELS)
    count_malformed(label_lines)
    return labels_of(label_lines)


def label_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report whether each labelled name is used in training, along with inter-rater agreement.

    `status` is `matched` for a company's name, `superseded` for a registry name that cleaning
    dropped, and `unknown` otherwise.
    """
    tables = read_tables(spark, source, [REGISTRY, LABELS])
    score_stats = (
        labels_of(tables[LABELS])
        .groupBy(NAME)
        .agg(
            count("*").alias("n_labels"),
            count_distinct(SCORE).alias("n_scores"),
            F.min(SCORE).alias("min_score"),
            F.max(SCORE).alias("max_score"),
            avg(SCORE).alias("mean_score"),
        )
    )
    latest_per_name = get_latest_per_key(
        extract_observations(tables[REGISTRY], REGISTRY), [NAME], newest_first()
    )
    companies = get_latest_per_key(latest_per_name, [ID], newest_first())
    status = (
        when(isnotnull(ID), "matched")
        .when(isnotnull("_holder"), "superseded")
        .otherwise("unknown")
    )
    return (
        score_stats.join(
            latest_per_name.select(NAME, col(ID).alias("_holder")), NAME, "left"
        )
        .join(companies.select(NAME, ID), NAME, "left")
        .select(NAME, status.alias("status"), ID, *score_stats.columns[1:])
    )


def _parse_lines(label_lines: DataFrame) -> DataFrame:
    fields = split(LABEL_LINE, "_", 4)
    score_digits = regexp_extract(get(fields, 2), "[0-9]+", 0)
    return label_lines.select(
        get(fields, 0).alias(NAME), score_digits.try_cast("double").alias(SCORE)
    )
