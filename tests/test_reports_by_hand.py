"""Test the reports on a few synthetic companies against hand-computed expected rows."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from firmscore import schema
from firmscore.reports import REPORTS
from tests.support import assert_same_rows
from tests.test_worked_example import FEB, JAN, MAR, write_example

IN_JAN, IN_FEB, IN_MAR = (datetime(2018, month, 1) for month in (1, 2, 3))

VISITS = {
    schema.REGISTRY: [
        (
            "1",
            "甲",
            MAR,
            "500",
            "存续",
            "有限责任公司(自然人独资)",
            None,
            "2018-02-19",
            "1101",
            "软件业",
        ),
        (
            "2",
            "乙",
            MAR,
            None,
            "注销",
            "合作社",
            None,
            "2018-01-30",
            "440305",
            "软件业",
        ),
        (
            "3",
            "丙",
            "2017-11-30 23:59",
            None,
            "存续",
            None,
            None,
            None,
            "9999",
            " 软件业",
        ),
        ("4", "乙", JAN),
        ("4", "乙", JAN),
        ("5", "旧", JAN),
        ("1", "旧", FEB),
        ("chanle_id", "company_name", "gather_time"),
        (None, "丁", JAN),
    ],
    schema.CONTACTS: [
        ("1", "甲", FEB, "agent@example.com", "-"),
        ("2", "乙", FEB, "agent@example.com", "-"),
        ("2", "乙", JAN, None, "555-0100"),
        ("3", "丙", "3天前", None, "555-0100"),
    ],
    schema.CHANGES: [
        ("1", "甲", FEB, "2015-01-01"),
        ("1", "甲", "20180201", "2015-01-01"),
        ("1", "甲", MAR, "2015-01-01"),
        ("1", "甲", MAR, "2015年12月31日"),
        ("1", "甲", MAR, "2016-01-01"),
        ("2", "乙", None, "-"),
        ("2", "乙", None, None),
        ("01", "甲", FEB, "2014-01-01"),
    ],
    schema.INVESTMENTS: [
        ("1", "甲", JAN, "乙"),
        ("1", "甲", FEB, "乙"),
        ("1", "甲", None, "丙"),
        ("1", "甲", FEB, "甲"),
        ("1", "甲", FEB, "乙 "),
        ("4", "乙", FEB, "甲"),
        ("4", "丙", FEB, "甲"),
    ],
    schema.COURT_DEFAULTS: [("2", "丙", MAR, "企业", "全部未履行")],
}
LINES = [
    "甲_北京_90",
    "甲_北京_90",
    "甲_北京_60",
    "乙_广东_40",
    "旧_北京_10",
    "丁_上海_5",
    "乙_40",
]


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    return write_example(tmp_path_factory.mktemp("reports"), VISITS, LINES)


def test_features_as_of_earlier_date_include_former_names_and_superseded_ids(
    spark, example
):
    features_df = REPORTS["features_as_of"](spark, example, date(2018, 2, 1))
    assert_same_rows(
        features_df.select(*schema.KEYS, "company_operat_state", "is_telephone"),
        [("3", "丙", 5, 0), ("4", "乙", 0, 0), ("5", "旧", 0, 0)],
    )
