"""Backtest scores against company outcomes observed after the label date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, bool_or, col, count, isnotnull, when

from firmscore.functions.encoders import CLOSED_STATES, OPERATING
from firmscore.functions.times import timestamp_literal
from firmscore.model.dataset import TrainingSet, build_model_matrix
from firmscore.model.diagnostics import SECTOR, rank_scores
from firmscore.model.fitting import (
    DEFAULT_SETTINGS,
    PREDICTION,
    BoostingSettings,
    TrainingExamples,
    predict,
)
from firmscore.model.saved import COMPANY_SCORE
from firmscore.model.splits import TRAIN, is_in_split, with_splits
from firmscore.plans.features import (
    LABEL_DATE,
    STATE,
    build_features,
    feature,
    filter_before_cutoff,
)
from firmscore.plans.lookups import build_code_lookups
from firmscore.plans.sightings import extract_observations
from firmscore.schema import (
    ALL_TABLES,
    COLLECTED_AT,
    COURT_DEFAULTS,
    ID,
    KEYS,
    LABELS,
    REGISTRY,
    STANDARD_CODES,
    CompanyTable,
)
from firmscore.sources.store import publish
from firmscore.sources.tables import SourceLike, Tables, read_tables
from firmscore.sources.workspace import materialize, get_output_folder

BACKTEST_TABLE = "backtest_by_decile"
OUTCOMES = ("closed_later", "defaulted_later")


def score_backtest(
    spark: SparkSession,
    source: SourceLike,
    report_path: str | None = None,
    cutoff: date = LABEL_DATE,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each company's score and decile at `cutoff`, with later closure and default flags.

    Scores come from a separate, unsaved model that uses only data collected before `cutoff`.
    `closed_later` is null unless the company was operating and has a later observation.
    `defaulted_later` is null if it was already in default. Overwrites the `backtest_by_decile`
    table at `report_path` with the counts and rate of each outcome per decile.
    """
    tables = read_tables(spark, source, ALL_TABLES)

    def get_later_observations(table: CompanyTable) -> DataFrame:
        return extract_observations(tables[table], table).filter(
            col(COLLECTED_AT) >= timestamp_literal(cutoff)
        )

    is_closed = feature(STATE).isin(*CLOSED_STATES)
    closures = (
        get_later_observations(REGISTRY)
        .groupBy(ID)
        .agg(bool_or(is_closed).alias("_closed"))
    )
    defaults = get_later_observations(COURT_DEFAULTS).groupBy(ID).count()
    has_no_prior_default = col(COURT_DEFAULTS.count_column) == 0
    outcomes = (
        rank_scores(_compute_scores(filter_before_cutoff(tables, cutoff), settings))
        .join(closures, ID, "left")
        .join(defaults, ID, "left")
        .withColumn("closed_later", when(col(STATE) == OPERATING, col("_closed")))
        .withColumn("defaulted_later", when(has_no_prior_default, isnotnull("count")))
    )
    outcomes = materialize(
        outcomes.select(*KEYS, COMPANY_SCORE, "decile", *OUTCOMES), "backtest"
    )
    publish(
        _aggregate_by_decile(outcomes),
        report_path or get_output_folder(spark, "backtest"),
        BACKTEST_TABLE,
    )
    return outcomes


def _compute_scores(tables: Tables, settings: BoostingSettings) -> DataFrame:
    lookups = build_code_lookups(tables[STANDARD_CODES])
    features = materialize(build_features(tables, lookups=lookups), "features")
    training = TrainingSet.build(features, lookups, tables[LABELS])
    model = TrainingExamples(with_splits(training.rows)).fit(
        settings.estimator(), is_in_split(TRAIN)
    )
    scores = predict(model, build_model_matrix(features, training.scaling)).select(
        *KEYS,
        SECTOR,
        STATE,
        COURT_DEFAULTS.count_column,
        col(PREDICTION).alias(COMPANY_SCORE),
    )
    return materialize(scores.withColumn(SECTOR, col(SECTOR).cast("int")), "scores")


def _aggregate_by_decile(outcomes: DataFrame) -> DataFrame:
    agg_exprs = [count("*").alias("n_companies")]
    for outcome in OUTCOMES:
        agg_exprs.append(count(outcome).alias(f"{outcome}_known"))
        agg_exprs.append(avg(col(outcome).cast("int")).alias(f"{outcome}_share"))
    return outcomes.groupBy("decile").agg(*agg_exprs)
