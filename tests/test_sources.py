from __future__ import annotations

import csv
import uuid
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from firmscore.operators.frames import create_literal_df
from firmscore.plans.cleaning import clean_registry
from firmscore.plans.features import contact_flags
from firmscore.plans.labels import parse_labels
from firmscore.plans.lookups import LOOKUPS_TABLE, prepare_lookups
from firmscore.plans.profile import company_profile
from firmscore.schema import (
    COMPANY_TABLES,
    CONTACTS,
    LABELS,
    MANAGERS,
    REGISTRY,
    SHEET_TABLES,
    STANDARD_CODES,
)
from firmscore.sources.csv_files import read_csv, write_csv
from firmscore.sources.sheets import SheetFiles
from firmscore.sources.store import Store
from firmscore.sources.tables import (
    FolderSource,
    FrameSource,
    LabelFiles,
    SchemaError,
    read_table,
    read_tables,
)
from firmscore.sources.workspace import ScratchFolder, get_shared_folder
from tests.support import assert_same_rows, get_reference_rows, read_rows

# Synthetic test data: strings that CSV and database round trips tend to alter.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    "007",
    ",",
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    "\\N",
]
EDGE_CASE_TEXTS += [
    "null",
    "#x",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\r",
    "\n",
    "\t",
    "\0",
    "\ufeffa",
    "𠮷",
]
EDGE_CASE_TEXTS += ["长" * 40_000]


def test_schema_error_lists_every_invalid_table_and_column(spark, small):
    frames = dict(read_tables(spark, small, COMPANY_TABLES))
    frames[CONTACTS] = frames[CONTACTS].drop("company_email")
    frames[MANAGERS] = frames[MANAGERS].withColumn("chanle_id", lit(7))
    with pytest.raises(SchemaError) as exc_info:
        company_profile(spark, FrameSource(frames))
    assert str(exc_info.value) == (
        "table company_contacts lacks column company_email; "
        "table senior_managers column chanle_id is int, not string"
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    pairs = [(first, last) for first in EDGE_CASE_TEXTS for last in EDGE_CASE_TEXTS]
    df = create_literal_df(spark, pairs, "first string, last string")
    write_csv(df, str(tmp_path / "csv"))
    assert_same_rows(read_csv(spark, str(tmp_path / "csv"), df.schema), pairs)


def test_labels_are_read_from_text_files_and_malformed_lines_counted(
    spark, tmp_path, caplog
):
    (tmp_path / "one.txt").write_bytes(
        "甲_北京_90\r\n 乙_广东_评分：40分_x\r\n\r\n".encode()
    )
    (tmp_path / "two.txt").write_bytes("甲_北京_90\n__-3.5\n甲_90\n甲_北京_无".encode())
    source = FolderSource("unused").with_table(LABELS, LabelFiles(str(tmp_path)))
    expected = [("甲", 90.0), ("甲", 90.0), (" 乙", 40.0), ("", 3.0)]
    assert_same_rows(parse_labels(spark, source), expected)
    assert "3 malformed label lines" in caplog.text


def test_lookups_from_csv_sheets_match_lookups_from_table(spark, small, tmp_path):
    codes = sorted(read_rows(small, STANDARD_CODES), key=lambda row: row["row_no"])
    for sheet in SHEET_TABLES:
        with open(
            tmp_path / f"{sheet.name}.csv", "w", newline="", encoding="utf-8-sig"
        ) as file:
            writer = csv.writer(file)
            writer.writerow(["remark", *sheet.columns])
            sheet_rows = [row for row in codes if row["sheet"] == sheet.name]
            writer.writerows(
                ["x", *(row[column] for column in sheet.columns)] for row in sheet_rows
            )
    prepare_lookups(spark, SheetFiles(str(tmp_path)), str(tmp_path / "store"))
    assert_same_rows(
        Store(spark, tmp_path / "store").read(LOOKUPS_TABLE).drop("row_no"),
        [
            list(row.values())[1:]
            for row in get_reference_rows(small, "prepare_lookups")
        ],
    )


def test_scratch_folder_uses_checkpoint_dir_and_cleans_up_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "foreign.txt").write_text("not ours")
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with ScratchFolder(session, "test") as scratch:
        assert scratch.materialize(session.range(3)).count() == 3
        assert tmp_path in Path(scratch.path).parents
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "foreign.txt"
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
