"""Tests for the physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit, sha2, spark_partition_id

from firmscore.model.diagnostics import rank_scores
from firmscore.operators import joins
from firmscore.plans import features, identity, profile
from firmscore.schema import (
    CHANGES,
    COMPANY_TABLES,
    CONTACTS,
    RECORD_TABLES,
    REGISTRY,
    STANDARD_CODES,
)
from firmscore.sources.tables import FrameSource, read_tables
from tests.support import get_final_plan, rows_moved, make_raw_row


@pytest.fixture
def large(spark):
    """Return a session that simulates large inputs: no auto-broadcast, 10 KB AQE thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    return session


@pytest.mark.parametrize(
    ("query", "columns_read"),
    [
        (identity.identity_conflicts, [3] * 9),
        (identity.orphan_records, [2] * 8 + [3]),
        (features.court_default_codes, [3, 5]),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small, query, columns_read
):
    scans = re.findall("FileScan.*", get_final_plan(query(spark, small)))
    assert all("PushedFilters: [IsNotNull(" in scan for scan in scans)
    column_counts = [
        len(re.search(r"parquet \[(.*?)\]", scan)[1].split(",")) for scan in scans
    ]
    assert sorted(column_counts) == columns_read


def test_only_size_checked_lookups_are_broadcast_and_only_once(large, small):
    plan = get_final_plan(features.company_features_by_name(large, small))
    assert (
        plan.count("FileScan parquet") == 10
        and plan.count("standard_codes.parquet") == 1
    )
    assert (
        plan.count("BroadcastHashJoin")
        == plan.count("BroadcastHashJoin [cast(_entry")
        == 3
    )


def test_oversized_lookups_are_not_broadcast(large, small, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    plan = get_final_plan(features.company_features_by_name(large, small))
    assert not re.search("Python|Cartesian|Broadcast", plan)
    assert plan.count("FileScan parquet") == 10


def test_hot_id_triggers_skew_join(large):
    def make_df(table, id_expr: str):
        null_cols = dict.fromkeys(
            [table.time_column, *table.attributes], lit(None).cast("string")
        )
        key_exprs = [f"{id_expr} AS chanle_id", "md5(string(id)) AS company_name"]
        return (
            large.range(0, 150_000, 1, 8).selectExpr(*key_exprs).withColumns(null_cols)
        )

    source = FrameSource(
        {
            REGISTRY: make_df(REGISTRY, "string(id)"),
            CONTACTS: make_df(CONTACTS, "string(if(id % 3 = 0, 0, id))"),
        }
    )
    totals_df = features.contact_flags(large, source).agg(count("*"), F.sum("is_email"))
    assert "skew=true" in get_final_plan(totals_df)
    assert totals_df.collect() == [(150_000, 0)]


def make_many_records_source(session, n_companies: int, n_records: int) -> FrameSource:
    """Build companies with distinct changes (100 per timestamp) and no other satellite rows."""

    def make_df(table, n_rows: int, id_expr: str):
        return session.range(0, n_rows, 1, 4).selectExpr(
            f"string({id_expr}) AS chanle_id",
            f"concat('firm ', {id_expr}) AS company_name",
            f"string(date_add(DATE '2000-01-01', int(id DIV 100))) AS {table.time_column}",
            *(f"md5(string(id)) AS {attribute}" for attribute in table.attributes),
        )

    tables = {table: make_df(table, 0, "id") for table in COMPANY_TABLES}
    tables[REGISTRY] = make_df(REGISTRY, n_companies, "id")
    tables[CHANGES] = make_df(CHANGES, n_records, f"id DIV 100 % {n_companies}")
    return FrameSource(tables)


def test_profile_shuffles_each_record_only_once(large, tmp_path):
    with rows_moved(large, tmp_path / "log") as metrics:
        rows = profile.company_profile(
            large, make_many_records_source(large, 300, 30_000)
        ).collect()
    assert [row.business_change_num for row in rows] == [100] * 300
    assert metrics["shuffled"] < 1.1 * 30_000


def test_record_counts_avoid_sort_merge_join_on_hot_id(large):
    counts_df = profile.record_counts(large, make_many_records_source(large, 1, 30_000))
    assert "SortMergeJoin" not in get_final_plan(counts_df)
    assert [(row.n_records, row.n_facts) for row in counts_df.collect()] == [
        (30_000, 30_000)
    ]


def make_single_visit_source(
    session, n_companies: int, tables=COMPANY_TABLES
) -> FrameSource:
    """Build one row per company in each of `tables`, each with its own collection timestamp."""

    def make_df(table):
        time_expr = f"string(timestamp_seconds(1500000000 + pmod(hash(id, '{table.name}'), 10000000)))"
        return session.range(0, n_companies * (table in tables), 1, 1).selectExpr(
            "string(id) AS chanle_id",
            "concat('firm ', id) AS company_name",
            f"{time_expr} AS {table.time_column}",
            *(f"'some text' AS {attribute}" for attribute in table.attributes),
        )

    return FrameSource({table: make_df(table) for table in COMPANY_TABLES})


def test_profile_shuffles_few_bytes_per_company(large, tmp_path):
    with rows_moved(large, tmp_path / "log") as metrics:
        rows = profile.company_profile(
            large, make_single_visit_source(large, 10_000)
        ).collect()
    court_defaults = [(row.execute_type, row.execute_persons_num) for row in rows]
    assert court_defaults == [("some text", 1)] * 10_000
    assert metrics["bytes"] < 650 * 10_000


def test_join_by_name_reuses_partitioning_from_group_by(large, tmp_path):
    source = make_single_visit_source(large, 2000, [REGISTRY, *RECORD_TABLES])
    with rows_moved(large, tmp_path / "log") as metrics:
        rows = profile.company_profile_by_name(large, source).collect()
    assert [(row.senior_manager_num, row.company_email) for row in rows] == [
        (1, None)
    ] * 2000
    assert metrics["shuffled"] <= 13 * 2000


def make_hourly_visits_source(session, id_expr: str, n_records: int) -> FrameSource:
    """Build 100 companies and change records collected an hour apart, each loaded twice."""
    changes_df = session.range(0, n_records, 1, 2).selectExpr(
        f"string({id_expr}) AS chanle_id",
        f"concat('firm ', {id_expr}) AS company_name",
        "string(timestampadd(HOUR, id, TIMESTAMP_NTZ '2000-01-01')) AS company_gather_time",
        "'2015-01-01' AS change_time",
    )
    tables = make_single_visit_source(session, 100, [REGISTRY]).frames
    return FrameSource(tables | {CHANGES: changes_df.union(changes_df)})


def test_records_are_aggregated_to_one_row_per_company_after_first_shuffle(
    large, tmp_path
):
    tables = read_tables(
        large, make_hourly_visits_source(large, "id % 100", 10_000), COMPANY_TABLES
    )
    with rows_moved(large, tmp_path / "log") as metrics:
        rows = profile.build_profile(
            tables, counted_only=features.COUNT_ONLY_TABLES
        ).collect()
    assert [row.business_change_num for row in rows] == [100] * 100
    assert metrics["shuffled"] < 1.1 * 20_000


@pytest.mark.parametrize(
    "counted_only", [(), features.COUNT_ONLY_TABLES], ids=["described", "counted"]
)
def test_hot_id_records_are_counted_exactly_across_partitions(large, counted_only):
    large.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tables = read_tables(
        large, make_hourly_visits_source(large, "id % 1", 50_000), [REGISTRY, CHANGES]
    )
    partitions_df = profile.summarize_satellites(tables, counted_only).select(
        spark_partition_id()
    )
    assert partitions_df.distinct().count() > 10
    rows = profile.build_profile(tables, counted_only=counted_only).collect()
    assert sorted(row.business_change_num for row in rows) == [0] * 99 + [50_000]


def test_features_by_name_shuffle_contact_strings_only_for_tie_breaking(
    large, tmp_path
):
    tables = make_single_visit_source(large, 2000, [REGISTRY, CONTACTS]).frames
    long_text = concat(
        *(sha2(concat("chanle_id", lit(f":{n}")), 512) for n in range(8))
    )
    contact_cols = {"company_email": long_text, "company_telephone": lit("-")}
    tables[CONTACTS] = tables[CONTACTS].withColumns(contact_cols)
    tables[STANDARD_CODES] = large.createDataFrame([], STANDARD_CODES.schema)
    with rows_moved(large, tmp_path / "log") as metrics:
        rows = features.company_features_by_name(large, FrameSource(tables)).collect()
    assert [(row.is_email, row.is_telephone, row.is_web_site) for row in rows] == [
        (1, 0, 1)
    ] * 2000
    assert metrics["bytes"] < 3 * 1024 * 2000


def test_ranking_shuffles_each_company_once_and_handles_score_skew(large, tmp_path):
    scores_df = large.range(0, 30_000, 1, 8).selectExpr(
        "md5(string(id)) AS chanle_id",
        "int(id % 2) AS category_class",
        "if(id % 3 = 0, 0, id % 100) / 7 AS company_score",
    )
    with rows_moved(large, tmp_path / "log") as metrics:
        plan = get_final_plan(rank_scores(scores_df))
    assert "skew=true" in plan
    assert metrics["shuffled"] < 1.2 * 30_000


def test_count_only_records_are_shuffled_without_table_names_or_unused_columns(large):
    tables = read_tables(
        large, make_single_visit_source(large, 10), features.COUNT_ONLY_TABLES
    )
    counts_df = profile.summarize_satellites(tables, features.COUNT_ONLY_TABLES)
    assert not re.search("source_table|attribute_[23]", get_final_plan(counts_df))
    assert [row.senior_managers.n_records for row in counts_df.collect()] == [1] * 10
