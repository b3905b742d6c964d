"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firmscore.definitions import build_definition_sql
from firmscore.operators.frames import create_literal_df
from tests.support import run_sql

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count size label score rank block position epoch tokens length offset row piece order shard "
    "draw document secrets host path rule verdict component_id set_id later metadata term query_id"
).split()


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame with ids starting at 0."""
    rows = [
        (n, text, "en", "web", text and len(text) or None)
        for n, text in enumerate(texts)
    ]
    return create_literal_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3, "doc_id")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def with_duplicate_and_null_ids(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return each row twice plus a copy with a null id, and add the conflicting columns."""
    null_id_df = df.withColumn(id_column, lit(None).cast("long"))
    return with_conflicting_columns(df.union(df).union(null_id_df))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def random_words(
    rng: random.Random, n_words: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def random_prose(rng: random.Random, n_sentences: int) -> str:
    """Generate sentences that mix pseudowords with stop words."""
    syllables = "ka lo mi ren tas vel dor pin su ble an es".split()
    stop_words = "the of and to in is that it was for you are".split()

    def make_word() -> str:
        pseudoword = "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        return rng.choice(stop_words) if rng.random() < 0.4 else pseudoword

    sentences = (
        " ".join(make_word() for _ in range(rng.randint(6, 14)))
        for _ in range(n_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def run_reference_sql(folder: str, name: str) -> list[tuple]:
    """Run the named SQL definition on the corpus tables in `folder` and return its rows."""
    return run_sql(folder, build_definition_sql(name))[1]
