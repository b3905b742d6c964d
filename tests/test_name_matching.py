from __future__ import annotations

from firmscore.plans.name_matching import fuzzy_name_matches
from firmscore.schema import INVESTMENTS, LABEL_LINE, LABELS, NAME, REGISTRY
from tests.support import assert_same_rows, make_raw_row, write_tables

# All company names and their misspellings are synthetic test data.
REGISTRY_ROWS = [
    ("1", "甲（北方）商贸有限公司", "2018-05-01"),
    ("1", "甲旧商贸有限公司", "2017-07-01"),
    ("1", "丁中心 ", "2017-06-01"),
    ("2", "乙科技股份有限公司", "2018-05-01"),
    ("3", "乙科技有限公司", "2018-05-01"),
    ("4", "丙物流有限公司分公司", "2018-05-01"),
    ("5", "丁中心", "2018-05-01"),
    ("6", "暂无", "2018-05-01"),
    ("", "戊公司", "2018-05-01"),
    ("", "己公司", "2018-01-01"),
]


def make_label_lines(names) -> list[dict]:
    return [{LABEL_LINE: f"{name}_省_50"} for name in names]


def test_name_variants_match_and_ambiguous_names_stay_unmatched(spark, tmp_path):
    expected_matches = {
        "甲(北方)商贸有限公司 ": ("1", "spelling", False),
        "甲（北方）商贸公司": ("1", "abbreviation", False),
        "甲北方商贸": ("1", "trade_name", False),
        "甲旧商贸有限公司": ("1", "spelling", True),
        "\t乙科技有限公司": ("3", "spelling", False),
        "丙物流公司分公司": ("4", "abbreviation", False),
        " 丁中心": ("5", "spelling", False),
    }
    exact, ambiguous = "丁中心", "乙科技公司"
    unmatched = [
        "丙物流有限公司",
        "丁有限公司",
        "甲（北方）食品有限公司",
        "己公司",
        "暂无 ",
        "--",
        "",
    ]
    folder = write_tables(
        tmp_path,
        {
            REGISTRY: [make_raw_row(REGISTRY, *row) for row in REGISTRY_ROWS],
            LABELS: make_label_lines([*expected_matches, exact, ambiguous, *unmatched]),
            INVESTMENTS: [
                make_raw_row(INVESTMENTS, "2", "乙", None, name)
                for name in ["丁 中心", None] * 2
            ],
        },
    )
    assert_same_rows(
        fuzzy_name_matches(spark, folder).drop(NAME),
        [("score_labels", name, 1, *match) for name, match in expected_matches.items()]
        + [("outbound_investments", "丁 中心", 2, "5", "spelling", False)],
    )
