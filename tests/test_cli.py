from __future__ import annotations

import uuid

import pytest

from firmscore.cli import main
from firmscore.reports import REPORTS
from firmscore.schema import REGISTRY


def run(command: str) -> None:
    main(command.split())


def test_report_parameters_are_parsed_by_type(spark, small, tmp_path):
    date_args = "--set stale_before=2017-07-01 --set today=2017-07-01"
    run(
        f"report recrawl_list --source {small} {date_args} --output {tmp_path}/stale.csv"
    )
    stale_rows = spark.read.csv(f"{tmp_path}/stale.csv", header=True).dropna().collect()
    assert stale_rows and all(1 <= int(row.days_stale) <= 30 for row in stale_rows)


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("report clean_registry", "table company_registry cannot be opened"),
        (
            "report clean_registry --set limit=3",
            "clean_registry has no parameter limit",
        ),
        ("report features_as_of --set cutoff=soon", "cutoff: "),
        ("merge scores --store {folder}", "this job needs --model"),
        ("merge scores --store {folder} --model {folder}", "no model has been saved"),
        ("merge registry --store {folder} --newest 5", "merge needs all rows"),
        ("features --store {folder} --newest 5", "features needs all rows"),
        ("sync --database unused --newest 5", "sync needs all rows"),
        (
            "stream alerts --inbox {folder} --store {folder} --newest 5",
            "stream needs all rows",
        ),
    ],
)
def test_usage_errors_exit_with_short_message(
    spark, tmp_path, capsys, command, message
):
    with pytest.raises(SystemExit) as exc_info:
        run(f"{command.format(folder=tmp_path)} --source {tmp_path}")
    assert exc_info.value.code == 2
    assert f"firmscore: {message}" in capsys.readouterr().err


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit):
        run("report --help")
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in REPORTS)
