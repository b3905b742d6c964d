"""Streaming tests, with fixtures that feed shuffled edge-case rows, fail mid-batch and restart."""

from __future__ import annotations

import random
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from firmscore.jobs.score import score_job
from firmscore.plans.cleaning import clean_registry
from firmscore.schema import (
    CHANGES,
    CONTACTS,
    COURT_DEFAULTS,
    KEYS,
    REGISTRY,
    SATELLITES,
)
from firmscore.sources.store import Store
from firmscore.streaming import monitors
from firmscore.streaming.runtime import StoreSink, read_file_streams
from tests.odd_rows import generate_edge_case_rows
from tests.support import (
    assert_same_rows,
    get_reference_rows,
    make_raw_row,
    write_file,
    write_tables,
)

ROWS = generate_edge_case_rows(seed=5, rows_per_table=150)


@pytest.fixture(scope="module")
def whole(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("whole"), ROWS)


@pytest.fixture
def consume(spark, tmp_path, monkeypatch):
    """Stream three overlapping files per table, restarting after a failure in the second batch."""

    def write_input_files(tables, file_index: int) -> None:
        for table in tables:
            rows = random.Random(table.name).sample(ROWS[table], len(ROWS[table]))
            path = tmp_path / "inbox" / table.name / f"{file_index}.parquet"
            write_file(path, table, rows[file_index::3] + rows[:20])

    def run_with_restart(tables, start_query, stop_after_commit: bool) -> Store:
        sink = StoreSink(str(tmp_path / "store"))
        original_commit = Store.commit

        def fail_on_second_commit(store: Store) -> None:
            is_second_batch = store.version == 1
            if stop_after_commit or not is_second_batch:
                original_commit(store)
            if is_second_batch:
                raise RuntimeError("stopped by the test")

        def process_available_files() -> None:
            streams = read_file_streams(
                spark, str(tmp_path / "inbox"), tables, files_per_batch=1
            )
            start_query(streams, sink).awaitTermination()

        write_input_files(tables, 0)
        write_input_files(tables, 1)
        monkeypatch.setattr(Store, "commit", fail_on_second_commit)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            process_available_files()
        monkeypatch.undo()
        write_input_files(tables, 2)
        process_available_files()
        store = Store(spark, sink.path)
        assert store.version == 3
        return store

    return run_with_restart


def keyed_rows(data_dir: str, table) -> list[dict]:
    return [
        row
        for row in get_reference_rows(data_dir, "keyed_rows")
        if row["source_table"] == table.name
    ]


def test_resuming_store_without_checkpoint_raises(spark, tmp_path):
    write_file(tmp_path / "inbox" / CHANGES.name / "0.parquet", CHANGES, ROWS[CHANGES])
    changes_df = read_file_streams(spark, str(tmp_path / "inbox"), [CHANGES])[CHANGES]
    monitors.count_changes(
        changes_df, StoreSink(str(tmp_path / "store"))
    ).awaitTermination()
    shutil.copytree(
        tmp_path / "store", tmp_path / "copy", ignore=lambda *_: ["checkpoint"]
    )
    with pytest.raises(FileNotFoundError, match="counted again"):
        monitors.count_changes(changes_df, StoreSink(str(tmp_path / "copy")))


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    sink = StoreSink(str(tmp_path / "store"), "100 milliseconds", state_partitions=2)
    (input_dir / CHANGES.name).mkdir(parents=True)
    query = monitors.count_changes(
        read_file_streams(spark, str(input_dir), [CHANGES])[CHANGES], sink
    )
    try:
        for count, change_date in enumerate(["2015-01-01", "2016-01-01"], 1):
            write_file(
                tmp_path / "draft",
                CHANGES,
                [make_raw_row(CHANGES, "1", "甲", None, change_date)],
            )
            (tmp_path / "draft").rename(input_dir / CHANGES.name / f"{count}.parquet")
            while Store(spark, sink.path).version < count:
                query.processAllAvailable()
            counts_df = Store(spark, sink.path).read(monitors.CHANGE_COUNTS_TABLE)
            assert_same_rows(counts_df, [("甲", count, None)])
    finally:
        query.stop()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_long_running_stream_uses_rocksdb_state_and_bounds_directory_count(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    for file_index in range(30):
        rows = [make_raw_row(CHANGES, "1", "甲", None, str(file_index))]
        write_file(input_dir / CHANGES.name / f"{file_index}.parquet", CHANGES, rows)
    sink = StoreSink(str(tmp_path / "store"), state_partitions=1, kept_versions=2)
    query = monitors.count_changes(
        read_file_streams(spark, str(input_dir), [CHANGES], 1)[CHANGES], sink
    )
    query.awaitTermination()
    assert_same_rows(
        Store(spark, sink.path).read(monitors.CHANGE_COUNTS_TABLE), [("甲", 30, None)]
    )
    assert (
        len(list((tmp_path / "store" / monitors.CHANGE_COUNTS_TABLE).iterdir())) <= 11
    )
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
