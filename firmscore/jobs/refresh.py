"""Build stored tables incrementally from loads split by `load_date`, and report the changes.

Each job rebuilds its store from scratch. Later loads can then be merged in with `merge_registry`,
`merge_features` or `merge_scores`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firmscore.jobs.stored_profiles import (
    merge_features,
    merge_registry,
    merge_scores,
    rescore,
    get_stored_features,
    read_stored_scores,
)
from firmscore.jobs.stored_registry import StoredRegistry
from firmscore.model.dataset import TrainingSet
from firmscore.model.provision import default_model_path, save_fitted
from firmscore.model.saved import COMPANY_SCORE, ScoringModel
from firmscore.operators.diff import (
    UNCHANGED,
    UPDATE,
    get_changed_rows,
    compare_versions,
    get_row_actions,
)
from firmscore.plans.features import FEATURE_INPUTS, FEATURES_TABLE
from firmscore.plans.lookups import build_code_lookups
from firmscore.schema import (
    ALL_TABLES,
    COMPANY_TABLES,
    ID,
    LABELS,
    LOAD_DATE,
    NAME,
    REGISTRY,
    STANDARD_CODES,
)
from firmscore.sources.store import StagedSnapshot, Store
from firmscore.sources.tables import SourceLike, Tables, read_tables
from firmscore.sources.workspace import get_output_folder

Load = TypeVar("Load")

# Start dates of the incremental loads: two monthly loads, or one covering the last few days.
MONTHLY_LOADS = (date(2018, 5, 1), date(2018, 6, 1))
LATEST_LOAD = (date(2018, 5, 25),)


def split_into_loads(tables: Tables, load_starts: Sequence[date]) -> list[Tables]:
    """Split the tables into an initial load plus one per date in the ascending `load_starts`.

    Rows with a null `load_date` go in the initial load. Tables without the column go in every load.
    """
    load_date = col(LOAD_DATE)
    lower_bounds = [lit(True), *(load_date >= start for start in load_starts)]
    upper_bounds = [
        *(load_date.isNull() | (load_date < start) for start in load_starts),
        lit(True),
    ]
    return [
        {
            table: df.filter(lower & upper) if LOAD_DATE in table.columns else df
            for table, df in tables.items()
        }
        for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
    ]


def registry_upsert(
    spark: SparkSession,
    source: SourceLike,
    store_path: str | None = None,
    load_starts: Sequence[date] = MONTHLY_LOADS,
) -> DataFrame:
    """Store the initial load's cleaned registry, upsert later loads, and return the row actions.

    Returns one row per ID in the initial or final table, with its `action` and its final values, or
    its initial values if it was deleted.
    """
    initial_df, final_df = _merge_loads_sequentially(
        Store(spark, store_path or get_output_folder(spark, "registry")),
        split_into_loads(read_tables(spark, source, [REGISTRY]), load_starts),
        merge=merge_registry,
        read=lambda store: StoredRegistry(store).read(),
    )
    return get_row_actions(initial_df, final_df, ID)


def feature_refresh(
    spark: SparkSession,
    source: SourceLike,
    store_path: str | None = None,
    load_starts: Sequence[date] = LATEST_LOAD,
) -> DataFrame:
    """Store the initial load's feature table, merge later loads, and return the changed rows."""
    initial_df, final_df = _merge_loads_sequentially(
        Store(spark, store_path or get_output_folder(spark, "refreshed-features")),
        split_into_loads(read_tables(spark, source, FEATURE_INPUTS), load_starts),
        merge=merge_features,
        read=lambda store: store.read(FEATURES_TABLE),
    )
    return get_changed_rows(initial_df, final_df, ID)


def score_refresh(
    spark: SparkSession,
    source: SourceLike,
    model_path: str | None = None,
    store_path: str | None = None,
    load_starts: Sequence[date] = LATEST_LOAD,
) -> DataFrame:
    """Store the initial load's scores, merge later loads, and compare scores by company name.

    `action` is `insert`, `delete`, `rescore` if any feature changed, or `keep`. If no model is
    saved at `model_path`, one is fitted on the full input and saved before scoring.
    """
    model_store = Store(spark, model_path or default_model_path(spark, source))
    score_store = Store(
        spark, store_path or get_output_folder(spark, "refreshed-scores")
    )
    if model_store.version:
        model = ScoringModel(model_store)
        initial_df, final_df = _merge_loads_sequentially(
            score_store,
            split_into_loads(read_tables(spark, source, COMPANY_TABLES), load_starts),
            merge=lambda store, load: merge_scores(store, load, model),
            read=_read_features_and_scores,
        )
    else:
        tables = read_tables(spark, source, ALL_TABLES)
        initial_df, final_df = _fit_and_merge(
            score_store, model_store, tables, load_starts
        )
    return (
        compare_versions(initial_df, final_df, NAME)
        .replace({UPDATE: "rescore", UNCHANGED: "keep"}, subset=["action"])
        .select(
            NAME,
            "action",
            col("before")[COMPANY_SCORE].alias("previous_score"),
            col("after")[COMPANY_SCORE].alias(COMPANY_SCORE),
        )
    )


def _fit_and_merge(
    score_store: Store, model_store: Store, tables: Tables, load_starts: Sequence[date]
) -> tuple[DataFrame, DataFrame]:
    """Merge the features of all loads, fit a model on them, then score and publish each load.

    The merged features cover the full input, so training reuses them instead of recomputing them.
    """
    lookups = build_code_lookups(tables[STANDARD_CODES])
    score_store.start_over()
    staged_loads = [
        (get_stored_features(score_store, lookups).merge(load), score_store.draft())
        for load in split_into_loads(tables, load_starts)
    ]
    training_set = TrainingSet.build(
        score_store.read(FEATURES_TABLE), lookups, tables[LABELS]
    )
    model = save_fitted(model_store, training_set)

    def score_load(store: Store, load: tuple[DataFrame, StagedSnapshot]) -> None:
        changed_df, snapshot = load
        store.restore(snapshot)
        rescore(store, changed_df, model)

    return _merge_loads_sequentially(
        score_store, staged_loads, merge=score_load, read=_read_features_and_scores
    )


def _read_features_and_scores(store: Store) -> DataFrame:
    return store.read(FEATURES_TABLE).drop(ID).join(read_stored_scores(store), NAME)


def _merge_loads_sequentially(
    store: Store,
    loads: Sequence[Load],
    merge: Callable[[Store, Load], object],
    read: Callable[[Store], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Merge the loads in order and return the table snapshots after the first and last load.

    A new store is committed after every load. An existing store is committed only after the last
    load, so an interrupted rerun does not roll it back to older data.
    """
    is_new = store.version == 0
    store.start_over()
    versions = []
    for load in loads:
        merge(store, load)
        if is_new or load is loads[-1]:
            store.commit()
        versions.append(read(store))
    return versions[0], versions[-1]
