"""Tests for reading warehouse tables with typed columns, using synthetic company data."""

from __future__ import annotations

import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest
from firmscore.operators.frames import create_literal_df
from firmscore.schema import ID, MANAGERS, REGISTRY, SHEET_TABLES
from firmscore.sources.tables import FrameSource, StringCastSource, read_table
from tests.support import make_raw_row

COLLECTION_TIME = datetime(2018, 3, 1, 9, 5)
VISITS = {
    REGISTRY: [
        (
            10,
            "甲",
            COLLECTION_TIME,
            Decimal("50.01"),
            "存续",
            None,
            None,
            date(2018, 2, 1),
            "110108",
            "软件业",
        ),
        (9, "甲", COLLECTION_TIME),
        (7, "乙", None, Decimal(0), None, None, None, date(2018, 3, 2)),
    ],
    MANAGERS: [(7, "乙", COLLECTION_TIME, "M1"), (7, "乙", COLLECTION_TIME, "M2")],
}


def make_typed_df(spark, table, records):
    column_types = {
        ID: "bigint",
        table.time_column: "timestamp_ntz",
        "company_regis_capital": "decimal(18,2)",
        "company_registration_time": "date",
        "load_date": "date",
    }
    rows = [
        list(map(make_raw_row(table, *record).get, table.columns)) for record in records
    ]
    schema_ddl = ", ".join(
        f"{name} {column_types.get(name, 'string')}" for name in table.columns
    )
    return create_literal_df(spark, rows, schema_ddl)


def test_casts_typed_values_to_strings_including_timestamp_in_dst_gap(spark):
    dst_gap_time = datetime(2018, 3, 11, 2, 30, 0, 500)
    records = [(7, "甲", dst_gap_time, Decimal(5), None, None, None, date(2010, 3, 5))]
    source = StringCastSource(
        FrameSource({REGISTRY: make_typed_df(spark, REGISTRY, records)})
    )
    (row,) = read_table(spark, source, REGISTRY).collect()
    assert list(filter(None, row)) == [
        "7",
        "5.00",
        "2010-03-05",
        "2018-03-11 02:30:00",
        "甲",
    ]
