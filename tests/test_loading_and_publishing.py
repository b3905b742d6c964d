from __future__ import annotations

import os
import uuid
from datetime import date

import pytest

from firmscore.jobs.exports import load_exports, get_quarantine_table_name
from firmscore.jobs.score import publish_scores
from firmscore.schema import ID, NAME, REGISTRY
from firmscore.sources.csv_files import write_csv
from firmscore.sources.tables import SchemaError, read_table
from tests.support import assert_same_rows, read_rows

HEADER = ",".join(REGISTRY.columns)


@pytest.fixture
def exports(tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    return folder


@pytest.fixture
def table() -> str:
    return f"registry_{uuid.uuid4().hex}"


@pytest.fixture
def load(spark, exports, table, tmp_path):
    return lambda: load_exports(
        spark, str(exports), table, str(tmp_path / "team's warehouse")
    )


def test_exports_are_split_into_table_and_quarantine_unchanged(
    spark, dirty, exports, table, load
):
    write_csv(
        read_table(spark, dirty, REGISTRY),
        str(exports),
        "append",
        maxRecordsPerFile="400",
    )
    valid_rows, quarantined_rows = [], []
    for row in read_rows(dirty, REGISTRY):
        if row[NAME] == NAME:
            quarantined_rows.append((*row.values(), "header"))
        elif row[ID] is None or row[NAME] is None:
            quarantined_rows.append((*row.values(), "null_key"))
        else:
            valid_rows.append(row.values())
    for _ in range(2):
        assert_same_rows(load(), valid_rows)
        quarantine_df = spark.table(get_quarantine_table_name(table))
        assert_same_rows(
            quarantine_df.select(*REGISTRY.columns, "reason"), quarantined_rows
        )


def test_loads_only_new_files_even_after_catalog_entry_is_dropped(
    spark, exports, table, load
):
    assert load().isEmpty()
    (exports / "a.csv").write_text(f"{HEADER}\n1,,,,,,,,,,a\n")
    load()
    spark.sql(f"DROP TABLE {table}")
    (exports / "b.csv").write_text(f"{HEADER}\n1,,,,,,,,,,a\n2,,,,,,,,,,b\n")
    assert_same_rows(load().select(ID, NAME), [("1", "a"), ("1", "a"), ("2", "b")])


def test_loads_files_with_crlf_and_bom_alongside_unix_files(exports, load):
    (exports / "unix.csv").write_bytes(f"{HEADER}\n1,,,,,,,,,,甲\n".encode())
    (exports / "windows.csv").write_bytes(
        f"{HEADER}\r\n2,,,,,,,,,,乙\r\n".encode("utf-8-sig")
    )
    assert_same_rows(load().select(ID, NAME), [("1", "甲"), ("2", "乙")])


def test_relative_paths_resolve_identically_for_catalog_tables_and_files(
    spark, table, tmp_path
):
    output = os.path.relpath(tmp_path / "it's here")
    publish_scores(
        spark.sql("SELECT 'a' AS company_name, 1D AS company_score"), output, table
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/{table}.parquet"), spark.table(table)
    )


def test_header_lines_inside_concatenated_files_are_quarantined(
    spark, exports, table, load
):
    (exports / "joined.csv").write_text(f"{HEADER}\n1,,,,,,,,2018-05-01,,a\n" * 2)
    assert_same_rows(load().select(ID, "load_date"), [("1", date(2018, 5, 1))] * 2)
    (header_row,) = spark.table(get_quarantine_table_name(table)).collect()
    assert header_row.reason == "header" and header_row.source_file.endswith(
        "joined.csv"
    )


def test_malformed_lines_are_quarantined_verbatim(spark, exports, table, load):
    # Deliberately malformed: too few fields, too many fields, and an invalid load date.
    malformed_lines = ["2,b", "3,,,,,,,,,,c,surplus", "4,,,,,,,,2018-13-45,,d"]
    (exports / "a.csv").write_text(
        "\n".join([HEADER, *malformed_lines, "1,,,,,,,,,,a", ""])
    )
    assert_same_rows(load().select(NAME), zip("a"))
    quarantine_df = spark.table(get_quarantine_table_name(table)).select(
        "broken_line", "reason"
    )
    assert_same_rows(quarantine_df, [(line, "malformed") for line in malformed_lines])


@pytest.mark.parametrize(
    "header", [HEADER.replace("company_type", "kind"), f"{ID},{NAME}"]
)
def test_file_with_mismatched_header_is_rejected_until_corrected(exports, load, header):
    (exports / "good.csv").write_text(f"{HEADER}\n1,,,,,,,,,,a\n")
    (exports / "wrong.csv").write_text(f"{header}\n2,,,,,,,,,,b\n")
    with pytest.raises(SchemaError, match="wrong.csv"):
        load()
    (exports / "wrong.csv").write_text(f"{HEADER}\n2,,,,,,,,,,b\n")
    assert_same_rows(load().select(NAME), zip("ab"))


def test_load_succeeds_after_rejected_file_is_deleted(exports, load):
    (exports / "good.csv").write_text(f"{HEADER}\n1,,,,,,,,,,a\n")
    (exports / "wrong.csv").write_text("other\n2\n")
    with pytest.raises(SchemaError, match="wrong.csv"):
        load()
    (exports / "wrong.csv").unlink()
    assert_same_rows(load().select(NAME), zip("a"))


def test_load_fails_when_processed_file_log_is_missing(
    spark, exports, table, load, tmp_path
):
    load()
    with pytest.raises(FileNotFoundError, match="its record"):
        load_exports(spark, str(exports), table, str(tmp_path / "elsewhere"))
