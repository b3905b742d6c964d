"""Rule-based encoders that map free text to ordinal codes and categories.

Saved models were trained on these codes, so the rules stay unchanged even where they misclassify
a value: 非正常 ("abnormal") maps to operating, and 超期未报送 ("overdue, not filed") simply to
not filed. The `code_book` report shows how each raw value in the data is encoded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import when

UNKNOWN = 0


@dataclass(frozen=True)
class Encoder:
    """Encode values using ordered `(code, patterns)` rules. The first matching rule applies.

    Patterns are literal strings, matched as substrings or, if `exact` is set, by equality.
    """

    rules: Sequence[tuple[int | str, Sequence[str]]]
    exact: bool = False

    def encode(self, value: Column, otherwise: Column | int = UNKNOWN) -> Column:
        """Return the code for `value`, or `otherwise` if it is null or no rule matches."""
        (first_code, first_patterns), *remaining_rules = self.rules
        case_expr = when(self._matches(value, first_patterns), first_code)
        for code, patterns in remaining_rules:
            case_expr = case_expr.when(self._matches(value, patterns), code)
        return case_expr.otherwise(otherwise)

    def _matches(self, value: Column, patterns: Sequence[str]) -> Column:
        if self.exact:
            return value.isin(*patterns)
        return reduce(or_, (value.contains(pattern) for pattern in patterns))


OPERATING = 5
MOVED = 4
DEREGISTERED = 3
REVOKED_STILL_REGISTERED = 2
REVOKED = 1
CLOSED_STATES = (REVOKED, REVOKED_STILL_REGISTERED, DEREGISTERED)

# Substrings that identify each operating state in the registry.
OPERATING_STATE = Encoder(
    [
        (OPERATING, ["[正常", "在营", "存续", "开业", "在业"]),
        (REVOKED_STILL_REGISTERED, ["吊销，未注"]),
        (REVOKED, ["吊"]),
        (DEREGISTERED, ["注"]),
        (MOVED, ["迁"]),
        (OPERATING, ["正"]),
    ]
)

# Customs grades A to D, which some source pages represent as 0 to 3.
CUSTOMS_GRADE = Encoder(
    [(4, ["A", "0"]), (3, ["B", "1"]), (2, ["C", "2"]), (1, ["D", "3"])]
)

# Annual report status: not required, filed, filed late, not filed.
ANNUAL_REPORT = Encoder(
    [(5, ["不需要"]), (4, ["已报送"]), (3, ["超期报送"]), (2, ["未报送"])]
)

# Customs registration status: active, cancelled.
CUSTOMS_REGISTRATION = Encoder([(2, ["正常"]), (1, ["注销"])])

# Credit tiers: advanced certified, certified, ordinary, discredited.
CREDIT_TIER = Encoder(
    [
        (4, ["高级认证企业"]),
        (3, ["一般认证企业"]),
        (2, ["一般信用企业"]),
        (1, ["失信企业"]),
    ]
)

# Defaulter types: individual, enterprise.
DEFAULTER_TYPE = Encoder([(1, ["自然人", "0"]), (2, ["企业", "1"])], exact=True)

FULLY_UNFULFILLED = 2
PARTIALLY_UNFULFILLED = 1

# Whether a court judgment is fully or partially unfulfilled.
JUDGMENT_STATUS = Encoder(
    [(FULLY_UNFULFILLED, ["全部未履行"]), (PARTIALLY_UNFULFILLED, ["部分未履行"])]
)

# Encoders by attribute column. Each produces a feature of the same name.
ATTRIBUTE_ENCODERS = {
    "company_operat_state": OPERATING_STATE,
    "business_level": CUSTOMS_GRADE,
    "company_annual_report": ANNUAL_REPORT,
    "company_cancellate_no": CUSTOMS_REGISTRATION,
    "company_credit_level": CREDIT_TIER,
    "execute_type": DEFAULTER_TYPE,
    "execute_perform": JUDGMENT_STATUS,
}

# Broad ownership groups and the legal form substrings that map to each.
OWNERSHIP_GROUP = Encoder(
    [
        (
            "内资非法人企业_非公司私营企业_内资非公司企业分支机构",
            ["个体", "其它经济成份联营", "民办非企业单"],
        ),
        ("其他类型", ["农民专业合作经济组"]),
        (
            "内资公司_有限责任公司",
            [
                "有限责任公司（自然人",
                "一人有限责任公司",
                "有限责任公司（法人独资",
                "其他有限责任公",
            ],
        ),
        ("内资公司_股份有限公司", ["其他股份有限公司（非上市）", "上市股份有限公"]),
        ("内资分公司_股份有限公司", ["股份有限公司分公司（非上市、国有控股"]),
        (
            "内资企业法人",
            ["联营（法人）", "集体所有制（股份合作）", "全民（内联）", "机关法"],
        ),
        ("外商投资企业_其他", ["外商投资企业分公司", "外商投资企业办事"]),
        ("港澳台投资企业_其他", ["合资经营（港资"]),
    ]
)
