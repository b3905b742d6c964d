"""Synthetic edge-case rows with conflicting keys, tied timestamps and malformed text."""

from __future__ import annotations

import random
from datetime import date

from firmscore.schema import (
    COMPANY_TABLES,
    LABEL_LINE,
    LABELS,
    LOAD_DATE,
    ROW_NO,
    SHEET_TABLES,
    STANDARD_CODES,
    Table,
)
from tests.support import make_raw_row

MISSING = [None, "", "暂无", "-", "***", "未公开", "EEEEE"]
IDS = [
    None,
    "",
    "-",
    "7",
    "07",
    "7.0",
    "9",
    "10",
    "x",
    "X",
    "chanle_id",
    *"abcdefghijklmn",
]
# ～ sorts before 𠮷 in code-point order, but after it in UTF-16 order.
NAMES = [
    None,
    "",
    "暂无",
    "company_name",
    "甲 ",
    " 甲",
    "乙(1)",
    "乙（1）",
    "～",
    "𠮷",
    'a,"b"\\\n',
]
NAMES += list("甲乙丙丁戊己庚辛壬癸子丑寅卯")
TIMES = [
    None,
    "",
    "3天前",
    "0000-00-00 00:00:00",
    "2018-02-30",
    "2018-03-07\n",
    "2018-03-07",
    "20180307",
    "2018/3/7 00:00",
    "2018-03-11 02:30:00",
    "2017-11-05 01:30",
    "2017-11-30 23:59:59",
    "2017-12-01",
    "2018-04-15 23:59:59",
    "2018-04-16",
    "2018-05-30 08:00:00",
    "1678-01-01",
]
DATES = [
    *TIMES,
    "2010年3月5日",
    "成立于2017-3-7",
    "2017-03-08",
    "2010年2月30日 2011-1-1",
    "2261-12-31",
]
CAPITALS = ["0", "-0.0", "-5", " 10 ", "10.01", "5.", ".5", "1e3", "1e999", "nan"]
VALUES = {
    "company_regis_capital": CAPITALS,
    "company_operat_state": [
        "存续",
        "非正常",
        "正常注销",
        "吊销，未注销",
        "吊销,未注销",
        "迁出",
        "停业",
    ],
    "company_type": ["个体(x)", "个体（x）", "台港澳", "港澳台", "一人有限责任公司"],
    "company_registration_time": DATES,
    "company_area_code": [
        "0101",
        "010100",
        "010199",
        "0202",
        "01",
        "错误",
        "abcd",
        " 0101",
    ],
    "company_industry": ["采矿", "采矿 ", "渔业", "无类"],
    "business_level": ["A", "b", "1", "1.0", "N/A", "D3"],
    "company_annual_report": ["不需要", "已报送", "超期报送", "超期未报送"],
    "company_cancellate_no": ["正常", "注销"],
    "company_credit_level": ["高级认证企业", "失信企业", "认证企业"],
    "change_time": DATES,
    "investment_company_name": NAMES,
    "execute_type": ["自然人", "0", "企业", "1", "1.0", "1\n"],
    "execute_perform": ["全部未履行", "部分未履行，全部未履行", "部分未履行", "已履行"],
}
SHEET_ROWS = {
    "industry": [
        ("1", "采矿", "𠮷"),
        ("2", "采矿", "Z"),
        ("3", "渔业", "～"),
        ("4", "无类", None),
    ],
    "company_type": [
        ("个体(x)", "一"),
        ("个体（x）", "二"),
        ("台港澳", "三"),
        ("港澳台", "四"),
        (None, "五"),
    ],
    "district": [
        ("010100", "一"),
        ("010101", "二"),
        ("020200", None),
        ("abcdef", "三"),
        (None, None),
    ],
}


def generate_edge_case_rows(
    seed: int, rows_per_table: int = 90
) -> dict[Table, list[dict]]:
    rng = random.Random(seed)
    load_dates = [
        None,
        date(2018, 3, 14),
        date(2018, 5, 1),
        date(2018, 5, 25),
        date(2018, 6, 1),
    ]

    def sample_value(attribute: str) -> str | None:
        return rng.choice(
            MISSING if rng.random() < 0.25 else VALUES.get(attribute, " 0xy")
        )

    tables: dict[Table, list[dict]] = {}
    for table in COMPANY_TABLES:
        rows = [
            make_raw_row(
                table,
                *map(rng.choice, [IDS, NAMES, TIMES]),
                *map(sample_value, table.attributes),
            )
            for _ in range(rows_per_table)
        ]
        last_attribute = table.attributes[-1]
        conflicting_rows = [
            row | {last_attribute: sample_value(last_attribute)}
            for row in rng.sample(rows, len(rows) // 3)
        ]
        duplicate_rows = rng.sample(rows, len(rows) // 3)
        header = {column: column for column in table.columns}
        raw_rows = [*rows, header, *conflicting_rows, *duplicate_rows]
        tables[table] = [row | {LOAD_DATE: rng.choice(load_dates)} for row in raw_rows]

    suffixes = ["_京_90", "_京_40分", "_京_65.5_x", "__-3", "_京_无", "_90", ""]
    lines = [name and name + rng.choice(suffixes) for name in NAMES * 3]
    tables[LABELS] = [{LABEL_LINE: line} for line in [*lines, "_京_50"]]
    lookup_rows = [
        {"sheet": sheet.name, **dict(zip(sheet.columns, row))}
        for sheet in SHEET_TABLES
        for row in SHEET_ROWS[sheet.name]
    ]
    lookup_rows.append(
        {"sheet": "other", "category_name": "采矿", "main_category": "A"}
    )
    tables[STANDARD_CODES] = [
        row | {ROW_NO: 10**6 + n} for n, row in enumerate(lookup_rows)
    ]
    return tables
