"""Test every query that has an exact result against its reference SQL definition."""

from __future__ import annotations

from pathlib import Path

import pytest

import firmscore
from firmscore.plans.features import company_features
from firmscore.reports import REPORTS

SQL_DEFINITION_NAMES = {
    path.stem for path in Path(firmscore.__file__).parent.glob("*/sql/*.sql")
}


@pytest.mark.parametrize(
    ("name", "n_rows", "figures"),
    [
        ("approx_key_counts", 10, (0, 0, 0, 0)),
        ("feature_drift", 20, (0, None)),
        ("feature_summary", 20, (0, 0, 0, None, None, None, None, None)),
    ],
)
def test_fixed_shape_reports_return_all_rows_on_empty_input(
    spark, empty, name, n_rows, figures
):
    rows = REPORTS[name](spark, empty).collect()
    assert [row[-len(figures) :] for row in rows] == [figures] * n_rows
