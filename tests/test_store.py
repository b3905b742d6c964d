from __future__ import annotations

import random

import pytest

from firmscore.operators.frames import create_literal_df
from firmscore.sources import buckets
from firmscore.sources import store as store_module
from firmscore.sources.buckets import KeySet
from firmscore.sources.store import Store
from tests.support import assert_same_rows, get_final_plan, rows_moved


def make_changes_df(spark, *rows):
    return create_literal_df(spark, rows, "value int, key string, is_deleted boolean")


@pytest.mark.parametrize(
    "added_share", [0.0, 1e9], ids=["into the bulk", "into one addition"]
)
def test_compaction_preserves_merged_and_appended_rows(
    spark, tmp_path, monkeypatch, added_share
):
    monkeypatch.setattr(store_module, "MAX_ADDITIONS", 2)
    monkeypatch.setattr(store_module, "MAX_ADDED_SHARE", added_share)
    rng, expected = random.Random(4), {}
    for version in range(1, 8):
        batch = [(version, key, rng.random() < 0.3) for key in rng.sample("abcdefg", 4)]
        store = Store(spark, tmp_path)
        store.merge("keyed", make_changes_df(spark, *batch), ["key"], found_by=["key"])
        store.append("log", spark.range(version, version + 1, numPartitions=1))
        store.commit()
        expected |= {
            key: None if is_deleted else value for value, key, is_deleted in batch
        }

        reopened = Store(spark, tmp_path)
        assert reopened.version == version and len(reopened.folders_in_use()) <= 6
        assert_same_rows(
            reopened.read("keyed"), [(v, key) for key, v in expected.items() if v]
        )
        lookup_keys = KeySet(create_literal_df(spark, zip("aabz"), "key string"))
        assert_same_rows(
            reopened.read("keyed", lookup_keys),
            reopened.read("keyed").filter("key < 'c'"),
        )
    assert_same_rows(reopened.read("log"), zip(range(1, 8)))


def test_uncommitted_changes_are_isolated_and_old_snapshots_stay_readable(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    store.merge("keyed", make_changes_df(spark, (1, "a", False)), ["key"])
    store.commit()
    snapshot_df = store.read("keyed")

    store.merge("keyed", make_changes_df(spark, (2, "a", False)), ["key"])
    store.properties["note"] = "staged"
    assert_same_rows(store.read("keyed"), [(2, "a")])
    assert_same_rows(Store(spark, tmp_path).read("keyed"), [(1, "a")])
    assert Store(spark, tmp_path).properties == {}

    store.commit()
    assert_same_rows(Store(spark, tmp_path).read("keyed"), [(2, "a")])
    assert_same_rows(snapshot_df, [(1, "a")])


def test_lookup_prunes_partitions_pushes_down_filters_and_matches_null_keys(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path)
    df = spark.range(5000).selectExpr("nullif(id, 0) AS key", "id")
    store.replace("numbers", df, found_by=["key"])
    lookup_keys = KeySet(create_literal_df(spark, [(None,), (7,)], "key long"))
    plan = get_final_plan(store.read("numbers", lookup_keys))
    assert "PartitionFilters: [_folder" in plan and "PushedFilters: [In(_bucket" in plan
    monkeypatch.setattr(buckets, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(store.read("numbers", lookup_keys), [(None, 0), (7, 7)])
    with pytest.raises(ValueError, match="not laid out by id"):
        store.read("numbers", KeySet(df.select("id")))


def test_prune_retains_recent_versions_and_directories_from_other_runs(spark, tmp_path):
    previous_store = Store(spark, tmp_path)
    previous_store.replace("table", spark.range(1))
    previous_store.commit()
    store = Store(spark, tmp_path)
    for _ in range(4):
        store.replace("table", spark.range(1))
        store.commit()
        store.prune(kept_versions=2)
    assert sorted(path.name[:2] for path in (tmp_path / "table").iterdir()) == [
        "v1",
        "v4",
        "v5",
    ]


def test_concurrent_commit_of_same_version_raises(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table scores"):
        Store(spark, tmp_path).read("scores")


def test_initial_write_does_not_shuffle(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    with rows_moved(spark, tmp_path / "log") as metrics:
        store.merge("keyed", spark.range(5000), ["id"], found_by=["id"])
        store.append("log", spark.range(5000), found_by=["id"])
    assert metrics["shuffled"] == 0
    for table in ("keyed", "log"):
        assert_same_rows(store.read(table, KeySet(spark.range(7, 9))), [(7,), (8,)])


def test_non_broadcast_lookup_avoids_full_table_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = Store(session, tmp_path / "store")
    store.replace("numbers", session.range(100_000), found_by=["id"])
    with rows_moved(session, tmp_path / "log") as metrics:
        matched_rows = store.read(
            "numbers", KeySet(session.range(0, 100_000, 20, 1))
        ).collect()
    assert_same_rows(matched_rows, zip(range(0, 100_000, 20)))
    assert metrics["shuffled"] < 20_000
