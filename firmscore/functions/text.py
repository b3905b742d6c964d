"""Missing-value placeholder handling and lookup key normalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, when

# Whole-field values that indicate missing data; 暂无 is "none yet" and 未公开 is "undisclosed".
PLACEHOLDERS = ("", "暂无", "-", "***", "未公开", "EEEEE")

# An area code has six digits; the first four identify the city.
AREA_CODE_LENGTH = 6
CITY_PREFIX_LENGTH = 4


def is_placeholder(text: Column, placeholders: Sequence[str] = PLACEHOLDERS) -> Column:
    """Check whether the text exactly matches a placeholder, without trimming."""
    return text.isin(*placeholders)


def nullify_placeholder(
    text: Column, placeholders: Sequence[str] = PLACEHOLDERS
) -> Column:
    """Replace placeholder values with null."""
    return when(~is_placeholder(text, placeholders), text)


def presence_flag(value: Column) -> Column:
    """Return 1 if a cleaned value is non-null, else 0. The format is not validated."""
    return value.isNotNull().cast("int")


def to_full_width_parentheses(text: Column) -> Column:
    """Convert ASCII parentheses to their full-width forms."""
    left_replaced = replace(text, lit("("), lit("（"))
    return replace(left_replaced, lit(")"), lit("）"))


def standardize_legal_form(text: Column) -> Column:
    """Standardise a legal form: full-width parentheses, and Hong Kong and Macao before Taiwan."""
    return replace(to_full_width_parentheses(text), lit("台港澳"), lit("港澳台"))


def city_prefix(area_code: Column) -> Column:
    """Return the city prefix of an area code, or the whole code if it is shorter than a prefix."""
    return area_code.substr(1, CITY_PREFIX_LENGTH)
