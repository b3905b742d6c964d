"""Corpus CLI tests. The pages, insults and secret are synthetic test data."""

from __future__ import annotations

import os
import random

import pytest

from firmscore.llm.cli import main
from firmscore.operators.frames import create_literal_df
from tests.llm.support import make_documents_df, random_prose


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a command on tables in `tmp_path` and returns its sorted rows."""

    def run_command(command: str, source: str, target: str, options: str = "") -> list:
        main(
            [command, f"{tmp_path}/{source}", f"{tmp_path}/{target}", *options.split()]
        )
        return sorted(spark.read.parquet(f"{tmp_path}/{target}").collect())

    return run_command


def test_commands_can_be_chained(spark, tmp_path, run):
    texts = ["a b c d e f", "A b c d e f", "c d e token=made-up-value"]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/raw")
    assert [row.doc_id for row in run("drop-copies", "raw", "distinct")] == [0, 2]
    assert [row.epoch for row in run("mix", "distinct", "mixed", "--budget 24")] == [
        0,
        1,
        0,
        1,
    ]
    run("cut-repeats", "distinct", "cut", "--window 3")
    assert [row.text for row in run("redact", "cut", "masked")] == [
        texts[0],
        "token=[REDACTED]",
    ]
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    (sequence,) = run(
        "pack", "masked", "packed", f"--tokenizer {tokenizer_path} --end-id 1"
    )
    assert sorted(sequence.doc_ids) == [0, 2]


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_trained_model_filters_documents(spark, tmp_path, run, label):
    rng = random.Random(5)
    texts = [random_prose(rng, 2) + " IDIOT###" * 9 * (n % 2) for n in range(60)]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/raw")
    labels_df = spark.range(40).selectExpr(
        "id AS doc_id", "1 - id % 2 AS quality", "id % 2 AS toxic"
    )
    labels_df.write.parquet(f"{tmp_path}/labels")
    model_args = f"{tmp_path}/model --label {label}"
    main(f"train {tmp_path}/raw {model_args} --labels {tmp_path}/labels".split())
    filtered_rows = run("filter", "raw", "kept", f"--model {model_args}")
    assert [row.doc_id for row in filtered_rows] == [*range(0, 60, 2)]


def test_url_rules_are_parsed_as_host_and_path(spark, tmp_path, run):
    pages = [(0, "http://www.example.org/a/1", None), (1, "http://example.org/b", None)]
    pages_df = create_literal_df(spark, pages, "page_id long, url string, html string")
    pages_df.write.parquet(f"{tmp_path}/pages")
    rows = run("judge-urls", "pages", "judged", "--allow org --block Example.org/a/")
    assert [(row.rule, row.verdict) for row in rows] == [
        ("example.org/a/", "block"),
        ("org", "allow"),
    ]


@pytest.mark.parametrize("method", ["tiles", "tree"])
def test_search(spark, tmp_path, run, method):
    vectors_df = spark.range(3).selectExpr(
        "id AS vec_id", "array(id + 1D) AS embedding"
    )
    vectors_df.write.parquet(f"{tmp_path}/all")
    results = run(
        "search", "all", "found", f"--queries {tmp_path}/all --method {method} -k 1"
    )
    assert [row.vec_id for row in results] == [2, 2, 1]


def test_rejects_existing_output_and_missing_input(tmp_path, run, capsys):
    (tmp_path / "taken").mkdir()
    for target, message in [("taken", "exists already"), ("free", "does not exist")]:
        with pytest.raises(SystemExit):
            run("redact", "missing", target)
        assert message in capsys.readouterr().err
