"""Parse registered capital and bin it into size classes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import when

# Inclusive upper bound of each class, in units of 10,000. There is no class 8.
CAPITAL_CLASS_BOUNDS = {
    1: 10,
    2: 50,
    3: 100,
    4: 500,
    5: 1_000,
    6: 5_000,
    7: 10_000,
    9: 50_000,
    10: float("inf"),
}

# Stricter than a cast, which would also accept "nan", "5d" and hexadecimal numbers.
_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def parse_capital(text: Column) -> Column:
    """Parse decimal or scientific notation. Return null for values with units, commas, etc."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def classify_capital(
    capital: Column, bounds: Mapping[int, float] = CAPITAL_CLASS_BOUNDS
) -> Column:
    """Return the first class with `capital <= bound`. Null maps to 0, and zero maps to null."""
    case_expr = when(capital.isNull(), 0).when(capital == 0, None)
    for size_class, bound in bounds.items():
        case_expr = case_expr.when(capital <= float(bound), size_class)
    return case_expr
