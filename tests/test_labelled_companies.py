"""Tests that jobs on labelled companies shuffle little unlabelled data and stay correct."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from firmscore.model import dataset
from firmscore.plans import labelled
from firmscore.schema import CHANGES, FEATURES, LABEL_LINE, LABELS, REGISTRY
from firmscore.sources.tables import read_table
from tests.support import rows_moved, make_raw_row, write_tables

N_COMPANIES = 4000


@pytest.fixture
def large(spark, monkeypatch):
    """Return a session that treats every table as large, with auto-broadcast disabled."""
    monkeypatch.setattr(labelled, "INPUT_BYTES_PER_TASK", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def few_labels(tmp_path_factory) -> str:
    """Write companies with a long industry string and five changes each; 1% are labelled."""
    keys = [(str(n), f"firm {n}", "2018-01-01") for n in range(N_COMPANIES)]
    rows_by_table = {
        REGISTRY: [
            make_raw_row(REGISTRY, *key)
            | {"company_industry": sha256(key[0].encode()).hexdigest()}
            for key in keys
        ],
        CHANGES: [
            make_raw_row(CHANGES, *key, str(change))
            for key in keys
            for change in range(5)
        ],
        LABELS: [{LABEL_LINE: f"{name}_省_70"} for _, name, _ in keys[::100]],
    }
    return write_tables(tmp_path_factory.mktemp("few-labels"), rows_by_table)


def test_training_shuffles_few_records_of_unlabelled_companies(
    large, few_labels, tmp_path
):
    with rows_moved(large, tmp_path / "log") as metrics:
        rows = dataset.read_training_set(large, few_labels).rows.collect()
    assert [row.business_change_num for row in rows] == [5] * 40
    assert metrics["shuffled"] < 7 * N_COMPANIES


def test_label_join_shuffles_few_unlabelled_feature_rows(large, few_labels, tmp_path):
    df = read_table(large, few_labels, REGISTRY).withColumns(
        dict.fromkeys(FEATURES, lit(0))
    )
    with rows_moved(large, tmp_path / "log") as metrics:
        rows = dataset.label_features(
            df, read_table(large, few_labels, LABELS)
        ).collect()
    assert sorted(int(row.chanle_id) for row in rows) == list(
        range(0, N_COMPANIES, 100)
    )
    assert metrics["shuffled"] < N_COMPANIES / 4


def test_training_shuffles_few_attributes_of_unlabelled_companies(
    large, few_labels, tmp_path
):
    with rows_moved(large, tmp_path / "log") as metrics:
        assert dataset.read_training_set(large, few_labels).rows.count() == 40
    assert metrics["bytes"] < 100 * N_COMPANIES
