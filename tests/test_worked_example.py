"""End-to-end tests from raw rows to the training set, hand-computed for three synthetic companies."""

from __future__ import annotations

from datetime import datetime

import pytest

from firmscore import schema
from firmscore.model.dataset import training_set
from firmscore.plans.cleaning import (
    REJECTS_TABLE,
    limit_source,
    clean_registry,
    clean_satellite,
    registry_rejects,
)
from firmscore.plans.features import (
    FEATURES_TABLE,
    company_features,
    company_features_by_name,
    get_satellite_feature_names,
)
from firmscore.sources.store import Store
from tests.support import assert_same_rows, make_raw_row, write_tables

JAN = "2018-01-01"
FEB = "2018-02-01"
MAR = "2018-03-01"
APR = "2018-04-01"
MAY = "2018-05-03 08:00"
FIRST_COMPANY_ATTRIBUTES = (
    "500",
    "存续",
    "有限责任公司(自然人独资)",
    None,
    "2010年3月5日",
    "110108",
    "软件业",
)
SECOND_COMPANY_ATTRIBUTES = (
    "15000",
    "吊销，未注销",
    "有限责任公司(台港澳法人独资)",
    None,
    "2018-05-03 09:00",
    "440305",
    "批发业",
)
VISITS = {
    schema.REGISTRY: [
        ("chanle_id", "company_name", "gather_time"),
        ("1", "甲", MAY, *FIRST_COMPANY_ATTRIBUTES),
        ("1", "甲", MAY, *FIRST_COMPANY_ATTRIBUTES),
        ("1", "甲", JAN),
        ("2", "乙", MAY, *SECOND_COMPANY_ATTRIBUTES),
        ("2", "丙", APR),
        ("3", "丙", MAR),
        ("4", "丁", "garbage", "未公开", "-", "暂无", None, "***", ""),
        (None, "戊", JAN),
        ("5", None, JAN),
    ],
    schema.CUSTOMS_RATINGS: [("1", "甲", FEB, "B"), ("1", "甲", MAR, "AA")],
    schema.CONTACTS: [
        ("1", "甲", FEB, "a@example.com", "-", "暂无"),
        ("2", "乙", FEB, "", "555-0100"),
    ],
    schema.TRADE_CREDIT: [("2", "乙", FEB, "超期未报送", "注销", "失信企业")],
    schema.CHANGES: [
        ("1", "甲", FEB, "2015-01-01"),
        ("1", "甲", FEB, "2015-01-01"),
        ("1", "甲", MAR, "2015-01-01"),
        ("9", "甲", APR, "2016-01-01"),
    ],
    schema.PROMOTERS: [("1", "甲", FEB, "自然人股东")],
    schema.MANAGERS: [
        ("2", "乙", MAR, "M1"),
        ("2", "乙", MAR, "M2"),
        ("2", "乙旧", JAN, "M3"),
    ],
    schema.INVESTMENTS: [("1", "甲", JAN, "X"), ("2", "甲", FEB, "Y")],
    schema.COURT_DEFAULTS: [
        ("2", "乙", FEB, "1", "全部未履行"),
        ("2", "乙", JAN, "0", "部分未履行"),
    ],
}
SHEETS = [
    [
        ("I65", "软件业", "I"),
        ("F51", "批发业", "F"),
        ("F52", "零售业", "F"),
        ("X00", "软件业", "X"),
    ],
    [
        ("有限责任公司(自然人独资)", "内资公司"),
        ("有限责任公司（港澳台法人独资）", "港澳台投资企业"),
    ],
    [
        ("110100", "北京市"),
        ("110100", "北京市"),
        ("440300", "深圳市"),
        ("44", "广东省"),
        (None, None),
    ],
]
LINES = ["甲_北京_90", "乙_广东_40分", "丁_上海_65.5", "己_浙江_70", "甲_90"]

# Expected column values for company IDs 1, 2 and 4.
EXPECTED = {
    "chanle_id": ["1", "2", "4"],
    "company_name": ["甲", "乙", "丁"],
    "company_operat_state": [5, 2, 0],
    "business_level": [4, 0, 0],
    "company_annual_report": [0, 2, 0],
    "company_cancellate_no": [0, 1, 0],
    "company_credit_level": [0, 1, 0],
    "business_change_num": [2, 0, 0],
    "promoters_info_num": [1, 0, 0],
    "senior_manager_num": [0, 2, 0],
    "outbound_investment_num": [0, 2, 0],
    "execute_type": [0, 2, 0],
    "execute_perform": [0, 2, 0],
    "execute_persons_num": [0, 2, 0],
    "exist_days": [2981, -1, None],
    "category_class": [2, 1, None],
    "district_class": [1, 3, None],
    "company_regis_capital_class": [4, 9, 0],
    "type_class": [1, 2, None],
    "is_email": [1, 0, 0],
    "is_telephone": [0, 1, 0],
    "is_web_site": [0, 0, 0],
}


def write_example(output_dir, records_by_table, label_lines=LINES) -> str:
    rows = {
        table: [make_raw_row(table, *record) for record in records]
        for table, records in records_by_table.items()
    }
    rows[schema.LABELS] = [{schema.LABEL_LINE: line} for line in label_lines]
    lookup_rows = [
        {"sheet": sheet.name, **dict(zip(sheet.columns, row))}
        for sheet, sheet_rows in zip(schema.SHEET_TABLES, SHEETS)
        for row in sheet_rows
    ]
    rows[schema.STANDARD_CODES] = [
        row | {"row_no": n} for n, row in enumerate(lookup_rows)
    ]
    return write_tables(output_dir, rows)


def collect_columns(df) -> dict[str, list]:
    return df.orderBy("chanle_id").toArrow().to_pydict()


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    return write_example(tmp_path_factory.mktemp("example"), VISITS)


def test_features_are_stored_and_overwritten_by_next_run(spark, example, tmp_path):
    store_path = str(tmp_path / "store")
    assert collect_columns(company_features(spark, example, store_path)) == EXPECTED

    no_satellites_dir = write_example(
        tmp_path / "bare", {schema.REGISTRY: VISITS[schema.REGISTRY]}
    )
    company_features(spark, no_satellites_dir, store_path)
    zeroed_features = dict.fromkeys(
        get_satellite_feature_names(schema.SATELLITES), [0, 0, 0]
    )
    assert len(zeroed_features) == 14
    assert (
        collect_columns(Store(spark, store_path).read(FEATURES_TABLE))
        == EXPECTED | zeroed_features
    )


def test_join_by_name_assigns_count_to_company_with_matching_name(spark, example):
    expected = EXPECTED | {"outbound_investment_num": [2, 0, 0]}
    assert collect_columns(company_features_by_name(spark, example)) == expected


def test_rejected_rows_are_quarantined_with_all_columns(spark, example, tmp_path):
    registry_rejects(spark, example, str(tmp_path))
    quarantine_df = Store(spark, tmp_path).read(REJECTS_TABLE)
    assert set(schema.REGISTRY.columns) < set(quarantine_df.columns)
    assert_same_rows(
        quarantine_df.select("chanle_id", "company_name", "gather_time", "reason"),
        [
            ("chanle_id", "company_name", "gather_time", "header"),
            (None, "戊", JAN, "null_key"),
            ("5", None, JAN, "null_key"),
            ("1", "甲", MAY, "repeat"),
            ("1", "甲", JAN, "lost_name"),
            ("3", "丙", MAR, "lost_name"),
            ("2", "丙", APR, "lost_id"),
        ],
    )


def test_snapshot_table_keeps_latest_row_per_company(spark, example):
    ratings_df = clean_satellite(spark, example, schema.CUSTOMS_RATINGS)
    assert_same_rows(ratings_df, [("1", "甲", datetime(2018, 3, 1), "AA")])


def test_limit_source_keeps_only_latest_rows(spark, example, caplog):
    limited_df = clean_registry(spark, limit_source(spark, example, limit=3))
    assert_same_rows(
        limited_df, clean_registry(spark, example).filter("chanle_id <> '4'")
    )
    assert "leaving out the oldest 4 of 7 registry rows" in caplog.text


def test_training_set_is_imputed_and_scaled(spark, example, tmp_path):
    zero_filled = {
        name: [value or 0 for value in values] for name, values in EXPECTED.items()
    }
    expected = zero_filled | {"score": [90, 40, 65], "exist_days": [1, 0, 0.5]}
    assert collect_columns(training_set(spark, example, str(tmp_path))) == expected
    assert Store(spark, tmp_path).properties == {
        "age_statistics": {
            "exist_days_mean": 1490,
            "exist_days_min": -1,
            "exist_days_max": 2981,
        },
        "n_malformed_labels": 1,
    }
