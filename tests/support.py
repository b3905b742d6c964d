"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from firmscore.definitions import build_definition_sql
from firmscore.schema import ALL_TABLES, ID, NAME, CompanyTable, Table


def make_raw_row(table: CompanyTable, company_id, name, timestamp, *attributes) -> dict:
    """Build a raw row for a company table; omitted attributes are written as null."""
    row = {ID: company_id, NAME: name, table.time_column: timestamp}
    return row | dict(zip(table.attributes, attributes))


def write_file(path: Path, table: Table, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), path
    )


def write_tables(folder: Path, rows_by_table: Mapping[Table, Sequence[dict]]) -> str:
    """Write every input table to `folder`; tables missing from `rows_by_table` are empty."""
    for table in ALL_TABLES:
        write_file(
            folder / f"{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(folder)


def read_rows(folder: str, table: Table) -> list[dict]:
    return pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()


def run_sql(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in `folder` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in filter(Path.is_file, Path(folder).glob("*.parquet")):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def get_reference_rows(folder: str, query_name: str) -> list[dict]:
    """Run the named reference SQL query and return its rows as dicts."""
    columns, rows = run_sql(folder, build_definition_sql(query_name))
    return [dict(zip(columns, row)) for row in rows]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    left = _sorted_rows(actual)
    right = _sorted_rows(expected)
    for actual_row, expected_row in zip(left, right):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def assert_matches_sql(actual: DataFrame, folder: str, statement: str) -> None:
    columns, rows = run_sql(folder, statement)
    assert actual.columns == columns, f"{actual.columns} != {columns}"
    assert_same_rows(actual, rows)


def assert_matches_reference(actual: DataFrame, folder: str, query_name: str) -> None:
    assert_matches_sql(actual, folder, build_definition_sql(query_name))


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    lines, skip_depth = [], math.inf
    for line in (
        df._jdf.queryExecution().executedPlan().executedPlan().toString().splitlines()
    ):
        depth = len(line) - len(line.lstrip(" :+-"))
        if depth < skip_depth:
            # Subqueries also print their initial plan; skip it because it was never executed.
            skip_depth = depth if "== Initial Plan ==" in line else math.inf
            lines.append(line)
    return "\n".join(lines)


@contextmanager
def rows_moved(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Collect task metrics for the `with` block from a Spark event log.

    On exit, the yielded counter holds the rows `read`, rows `shuffled` and shuffle `bytes` written.
    """
    folder.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    totals = Counter()
    yield totals
    sc.listenerBus().waitUntilEmpty()
    sc.removeSparkListener(listener)
    listener.stop()
    for line in (folder / "events").read_bytes().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            totals["read"] += metrics["Input Metrics"]["Records Read"]
            totals["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals["bytes"] += metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
