"""Test each operator against a brute-force reference, on data with ties, nulls and a hot key."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import count, desc

from firmscore.operators import components, timelines
from firmscore.operators.dedup import (
    LatestFirstOrder,
    fill_nulls_with_mode,
    get_latest_per_key,
)
from firmscore.operators.diff import get_row_actions
from firmscore.operators.frames import create_literal_df
from firmscore.operators.joins import (
    join_many_to_one,
    filter_matching_keys,
    exclude_matching_keys,
)
from firmscore.operators.paths import find_nearest_targets
from firmscore.operators.ranking import (
    exact_median,
    get_latest_n_rows,
    with_rows_before,
)
from tests.support import assert_same_rows

START = datetime(2018, 1, 1)
ORDER = LatestFirstOrder("time", ["key"], ["note"])


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small inputs are distributed like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def versions() -> list[tuple]:
    rng = random.Random(1)
    times = [None, *(START + timedelta(hours=9 * n) for n in range(8))]
    return [
        (
            rng.choice("aaaabcdefg"),
            rng.choice(times),
            rng.choice([None, "", "～", "𠮷"]),
        )
        for _ in range(300)
    ]


def make_version_df(spark, rows):
    return create_literal_df(spark, rows, "key string, time timestamp_ntz, note string")


def newest_first(row: tuple) -> tuple:
    key, time, note = row
    return time is None, START - (time or START), key, note is None, note or ""


def test_latest_per_key_returns_first_row_in_total_order(spark, versions):
    groups = defaultdict(list)
    for row in [
        *versions,
        ("untimed", None, None),
        ("untimed", None, "𠮷"),
        ("untimed", None, "～"),
    ]:
        groups[row[0]].append(row)
    df = make_version_df(spark, sum(groups.values(), []))
    assert_same_rows(
        get_latest_per_key(df, ["key"], ORDER, n=count("*")),
        [(*min(group, key=newest_first), len(group)) for group in groups.values()],
    )


@pytest.mark.parametrize(
    ("values", "filled"),
    [([None, None, None, 5, 5, 3, 3, 1], [3, 3, 3, 5, 5, 3, 3, 1]), ([None], [None])],
)
def test_nulls_are_filled_with_smallest_mode(spark, values, filled):
    df = create_literal_df(spark, zip(values), "value int")
    assert_same_rows(fill_nulls_with_mode(df, "value"), zip(filled))


@pytest.mark.parametrize("limit", [1, 77, 1000])
def test_latest_n_rows_are_ranked_without_gaps(spark, uncoalesced, versions, limit):
    expected = sorted(versions, key=newest_first)[:limit]
    assert_same_rows(
        get_latest_n_rows(make_version_df(spark, versions), ORDER, limit),
        [(rank, *row) for rank, row in enumerate(expected, 1)],
    )


def test_rows_before_accumulates_across_range_partitions_per_group(spark, uncoalesced):
    counts = [(group, value, 1 + value % 7) for group in "ab" for value in range(60)]
    df = create_literal_df(spark, counts, "part string, value int, count bigint")
    assert_same_rows(
        with_rows_before(df, desc("value"), within=["part"]),
        [
            (*row, sum(n for g, v, n in counts if g == row[0] and v > row[1]))
            for row in counts
        ],
    )


def test_median_is_exact_for_odd_even_tied_and_large_groups(spark):
    groups = {
        "one": [4.0],
        "even": [1.0, 2.0, 8.0, 9.0],
        "tied": [1.0, *[3.0] * 5, 7.0, 7.5],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    large_df = spark.range(0, 400_000, 1, 8).selectExpr(
        "'large'", "pow(id * 7919 % 400000, 2)"
    )
    df = create_literal_df(spark, rows, "name string, value double").union(large_df)
    expected = [(name, statistics.median(values)) for name, values in groups.items()]
    assert_same_rows(
        exact_median(df, "name", "value"),
        [*expected, ("large", (199_999**2 + 200_000**2) / 2)],
    )


def test_runs_and_changes_are_detected_across_month_boundaries(spark):
    rng = random.Random(2)
    series = {"steady": ["x"] * 60, "single": [None], "restless": ["x", None] * 30}
    series["mixed"] = [
        v for _ in range(30) for v in [rng.choice("xyz")] * rng.randint(1, 9)
    ]
    rows, expected_runs, expected_changes = [], [], []
    for key, values in series.items():
        timeline = [
            (START + timedelta(days=6 * n), value) for n, value in enumerate(values)
        ]
        rows += [(key, *point) for point in timeline]
        runs = [list(run) for _, run in groupby(timeline, key=lambda point: point[1])]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        for run_number, (run, end_time) in enumerate(zip(runs, end_times), 1):
            expected_runs.append(
                (key, run_number, run[0][1], run[0][0], end_time, len(run))
            )
        expected_changes += [
            (key, t, (a,), (b,)) for (_, a), (t, b) in pairwise(timeline) if a != b
        ]
    df = make_version_df(spark, rows)
    assert_same_rows(
        timelines.collapse_consecutive_runs(df, "key", "time", ["note"]), expected_runs
    )
    assert_same_rows(
        timelines.detect_changes(df, "key", "time", ["note"]), expected_changes
    )


def test_components_handle_chains_stars_and_cycles_across_partitions(spark):
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(2000)]
    edges += [("hub", f"spoke{n}") for n in range(1000)]
    edges += [("", "a"), ("a", "b"), ("b", ""), ("b", "a"), ("a\0", "a\0")]
    edges_df = create_literal_df(spark, edges, "one string, other string").repartition(
        8
    )
    actual = defaultdict(list)
    for node, component in components.connected_components(
        edges_df, "one", "other"
    ).collect():
        actual[component].append(node)
    expected = [
        [f"chain{n}" for n in range(2001)],
        ["hub", *(f"spoke{n}" for n in range(1000))],
        ["", "a", "b"],
        ["a\0"],
    ]
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in actual.items())


def test_components_converge_with_small_edge_batches(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_IN_MEMORY", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    edges = [(f"{prefix}{n}", f"{prefix}{n + 1}") for n in range(24) for prefix in "ab"]
    edges_df = create_literal_df(session, edges, "one string, other string")
    actual = components.connected_components(edges_df, "one", "other").collect()
    assert len(actual) == 50 and len({component for _, component in actual}) == 2
    assert all(node[0] == component[0] for node, component in actual)


def test_nearest_targets_handle_long_chains_cycles_and_ties(spark):
    rng = random.Random(3)
    edges = {(f"c{n + 1}", f"c{n}") for n in range(150)}
    edges |= {(f"r{rng.randrange(60)}", f"r{rng.randrange(60)}") for _ in range(90)}
    edges |= {("c0", "c150"), ("c100", "a dead end"), ("tie", "r2"), ("tie", "r10")}
    targets = ["c0", "r2", "r10", "alone"]

    expected = {target: (0, target) for target in targets}
    while candidates := sorted(
        (expected[dst][0] + 1, expected[dst][1], src)
        for src, dst in edges
        if dst in expected and src not in expected
    ):
        for hops, target, src in candidates:
            expected.setdefault(src, (hops, target))

    actual_df = find_nearest_targets(
        create_literal_df(spark, edges, "tail string, head string"),
        "tail",
        "head",
        create_literal_df(spark, zip(targets), "target string"),
    )
    assert_same_rows(
        actual_df, [(node, *nearest) for node, nearest in expected.items()]
    )


def test_joins_compare_string_keys_exactly_and_never_match_nulls(spark):
    left_df = create_literal_df(spark, zip(["7", "7", "07", "", None]), "key string")
    right_df = create_literal_df(
        spark, [("7", 1), ("", 2), (None, 3)], "key string, value int"
    )
    assert_same_rows(
        filter_matching_keys(left_df, right_df, "key"), zip(["7", "7", ""])
    )
    assert_same_rows(exclude_matching_keys(left_df, right_df, "key"), zip(["07", None]))
    assert_same_rows(
        join_many_to_one(left_df, right_df, "key", "left"),
        [("7", 1), ("7", 1), ("07", None), ("", 2), (None, None)],
    )


def test_nearest_targets_handle_high_in_degree_node_and_back_edges(spark):
    edges = [(f"holder{n}", "hub") for n in range(20_000)] + [("hub", "c8")]
    edges += [(f"c{n + step}", f"c{n}") for n in range(12) for step in (1, -n)]
    edges_df = create_literal_df(spark, edges, "tail string, head string")
    actual_df = find_nearest_targets(
        edges_df, "tail", "head", create_literal_df(spark, [("c0",)], "target string")
    )
    expected = dict.fromkeys(range(13), 1) | {9: 2, 10: 20_001}
    assert_same_rows(actual_df.groupBy("hops").count(), expected.items())


def test_row_actions_use_null_safe_equality(spark):
    before_df = create_literal_df(
        spark, [("a", None), ("b", None), ("c", 1)], "key string, value int"
    )
    after_df = create_literal_df(
        spark, [("a", None), ("b", 2), ("d", None)], "key string, value int"
    )
    assert_same_rows(
        get_row_actions(before_df, after_df, "key"),
        [
            ("a", "unchanged", None),
            ("b", "update", 2),
            ("c", "delete", 1),
            ("d", "insert", None),
        ],
    )
