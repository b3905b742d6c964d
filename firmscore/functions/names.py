"""Increasingly aggressive normalisation steps for matching variants of a company name."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, translate

# Code point offset from ASCII letters and digits to their full-width forms.
_FULL_WIDTH_OFFSET = 0xFEE0
_ASCII = string.ascii_letters + string.digits
_FULL_WIDTH = "".join(chr(ord(character) + _FULL_WIDTH_OFFSET) for character in _ASCII)

# 公司 ("company") with its often omitted qualifiers: joint-stock, limited, liability.
_COMPANY_FORM_PATTERN = "(?:股份)?(?:有限)?(?:责任)?公司"

# Text after the legal form that does not change the entity: 筹 ("in formation") and "Co., Ltd.".
_TRAILING_REMARKS_PATTERN = r"(?:筹|coltd)+\z"

# Legal form suffixes. 分公司 ("branch") is excluded because a branch is a separate entity.
_LEGAL_SUFFIX_PATTERN = r"(?:(?<!分)公司|经营部|合作社|中心)\z"


def normalize_name(name: Column) -> Column:
    """Keep only letters and digits, convert full-width forms to ASCII, and lowercase."""
    return lower(
        translate(regexp_replace(name, r"[^\p{L}\p{N}]+", ""), _FULL_WIDTH, _ASCII)
    )


def shorten_legal_form(normalized_name: Column) -> Column:
    """Abbreviate the legal form in a normalised name: 甲股份有限公司 becomes 甲公司."""
    return regexp_replace(
        regexp_replace(normalized_name, _TRAILING_REMARKS_PATTERN, ""),
        _COMPANY_FORM_PATTERN,
        "公司",
    )


def trade_name(short_name: Column) -> Column:
    """Remove the legal form suffix from a shortened name: 甲公司 becomes 甲."""
    return regexp_replace(short_name, _LEGAL_SUFFIX_PATTERN, "")
