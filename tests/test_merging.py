"""Incrementally merged tables must always match a full recompute over all batches."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest
from firmscore.jobs.refresh import registry_upsert, score_refresh
from firmscore.jobs.score import score_job
from firmscore.jobs.stored_profiles import (
    merge_features,
    merge_registry,
)
from firmscore.jobs.stored_registry import StoredRegistry
from firmscore.plans.features import FEATURE_INPUTS
from firmscore.schema import ID, LABEL_LINE, LABELS, MANAGERS, NAME, REGISTRY
from firmscore.sources import buckets
from firmscore.sources.store import Store
from firmscore.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    rows_moved,
    make_raw_row,
    write_tables,
)


def make_input_tables(spark, folder, rows_by_table):
    return read_tables(spark, write_tables(folder, rows_by_table), FEATURE_INPUTS)


def test_merge_reassigns_names_drops_ids_and_restores_superseded_rows(spark, tmp_path):
    def read_registry() -> list:
        companies = StoredRegistry(Store(spark, tmp_path / "store")).read().collect()
        return sorted((row[ID], row[NAME], row.collected_at.month) for row in companies)

    def stage_batch(name: str, *rows) -> Store:
        store = Store(spark, tmp_path / "store")
        raw_rows = [
            make_raw_row(REGISTRY, *keys, str(datetime(2018, month, 1)))
            for *keys, month in rows
        ]
        merge_registry(
            store, make_input_tables(spark, tmp_path / name, {REGISTRY: raw_rows})
        )
        return store

    stage_batch("first", ("1", "old", 1), ("1", "new", 2), ("2", "only", 2)).commit()
    assert read_registry() == [("1", "new", 2), ("2", "only", 2)]

    name_reassignments = [("3", "new", 3), ("3", "only", 4)]
    stage_batch("stopped", *name_reassignments)
    assert read_registry() == [("1", "new", 2), ("2", "only", 2)]

    stage_batch("rerun", *name_reassignments).commit()
    stage_batch("late and repeated", ("2", "only", 3), *name_reassignments).commit()
    assert read_registry() == [("1", "old", 1), ("3", "only", 4)]


def test_merge_updates_companies_affected_by_shared_names_and_imputed_time(
    spark, tmp_path
):
    def make_registry_row(company_id, time):
        return make_raw_row(
            REGISTRY, company_id, company_id, time, None, None, None, None, "2018-01-01"
        )

    companies = {"untimed": None, "a": "2018-01-11", "z": "2018-02-01"}
    managers = {"a": "2018-01-02", "b": None}
    initial = {
        REGISTRY: [make_registry_row(*company) for company in companies.items()],
        MANAGERS: [
            make_raw_row(MANAGERS, key, "shared", time)
            for key, time in managers.items()
        ],
    }
    store = Store(spark, tmp_path / "store")
    merge_features(store, make_input_tables(spark, tmp_path / "first", initial))
    updates = make_input_tables(
        spark, tmp_path / "second", {REGISTRY: [make_registry_row("b", "2018-01-06")]}
    )
    assert_same_rows(
        merge_features(store, updates).select(ID, "exist_days", "senior_manager_num"),
        [("b", 5, 0), ("untimed", 5, 0), ("a", 10, 2)],
    )


def test_small_batch_reads_and_shuffles_few_stored_rows(spark, tmp_path):
    n = 60_000
    keys = [(str(i), f"firm {i}", "2018-01-01") for i in range(n)]
    initial = {
        table: [make_raw_row(table, *key) for key in keys]
        for table in (REGISTRY, MANAGERS)
    }
    updates = {
        REGISTRY: [make_raw_row(REGISTRY, "new", "firm 7", "2018-02-01")],
        MANAGERS: [make_raw_row(MANAGERS, "8", "firm 8", "2018-02-01")],
    }
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = Store(session, tmp_path / "store")
    merge_features(store, make_input_tables(session, tmp_path / "first", initial))
    with rows_moved(session, tmp_path / "log") as metrics:
        changed_df = merge_features(
            store, make_input_tables(session, tmp_path / "second", updates)
        )
    assert_same_rows(
        changed_df.select(ID, "senior_manager_num"), [("7", None), ("8", 2), ("new", 0)]
    )
    # The store has eight tables of n rows.
    assert 0 < metrics["read"] < 8 * n / 10 and metrics["shuffled"] < 200
