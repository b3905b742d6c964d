from __future__ import annotations

import random
from collections import Counter
from itertools import islice

import pytest

from firmscore.llm import queries, repeats
from firmscore.llm.substrings import remove_repeated_passages, window_lengths
from tests.llm.support import (
    run_reference_sql,
    make_documents_df,
    random_words,
    with_duplicate_and_null_ids,
    words_of,
)
from tests.support import assert_same_rows


def brute_force_deduplicate(texts: list[str | None], window: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
    return deduplicated


def brute_force_longest_matches(texts: list[str | None], length: int) -> list[int]:
    longest = [0] * len(texts)
    word_lists = list(map(words_of, texts))
    while length <= max(map(len, word_lists)):
        ngrams_by_doc = [
            [tuple(w[i : i + length]) for i in range(len(w) - length + 1)]
            for w in word_lists
        ]
        counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
        for doc_id, ngrams in enumerate(ngrams_by_doc):
            if any(counts[ngram] > 1 for ngram in ngrams):
                longest[doc_id] = length
        length *= 2
    return longest


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    passage = random_words(rng, 90)
    samples = [None, "", " \t\n", "again " * 50, " ".join(passage), "\n ".join(passage)]
    samples += [" ".join(passage).upper(), "\u00a0".join(passage)]
    samples.append(" ".join(random_words(rng, 400, 2)))
    for length in [*range(17, 24), *(rng.randrange(60) for _ in range(30))]:
        start = rng.randrange(30)
        padding = random_words(rng, rng.randrange(9)), random_words(
            rng, rng.randrange(9)
        )
        samples.append(
            " ".join([*padding[0], *passage[start : start + length], *padding[1], "é𝄞"])
        )
    return samples


@pytest.mark.parametrize("window", [20, 13])
def test_deduplication_matches_brute_force(spark, texts, window):
    rows = sorted(
        remove_repeated_passages(make_documents_df(spark, texts), window).collect()
    )
    assert [words_of(row.text) for row in rows] == brute_force_deduplicate(
        texts, window
    )
    assert [row.longest_repeat for row in rows] == brute_force_longest_matches(
        texts, window
    )
    for row, text in zip(rows, texts):
        assert (
            row.n_words
            == len(words_of(text))
            == row.n_removed + len(words_of(row.text))
        )
        assert row.removed or row.text == (text or "")


def test_result_is_unchanged_with_small_group_size_and_fan_out(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(repeats, "GROUP_SIZE", 40)
    monkeypatch.setattr(repeats, "FAN_OUT", 5)
    rows = remove_repeated_passages(
        make_documents_df(spark, texts), measure_repeats=False
    ).collect()
    assert [words_of(row.text) for row in sorted(rows)] == brute_force_deduplicate(
        texts, 20
    )


def test_ignores_duplicate_rows_and_drops_null_ids(spark):
    documents = with_duplicate_and_null_ids(
        make_documents_df(spark, ["a b c d", "x  b c\ny"])
    )
    result = remove_repeated_passages(documents, 2).select("doc_id", "text", "removed")
    assert sorted(result.collect()) == [(0, "a b c d", []), (1, "x  y", [(1, 3)])]


def test_detects_repeat_at_end_of_very_long_text(spark):
    words = [f"w{n}" for n in range(700_000)]
    documents = make_documents_df(spark, [" ".join(words + words[:25])])
    (row,) = remove_repeated_passages(documents).drop("text").collect()
    assert (row.n_words, row.removed, row.longest_repeat) == (
        700_025,
        [(700_000, 700_025)],
        20,
    )


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_window_lengths_double_and_include_target_window():
    assert list(islice(window_lengths(20), 5)) == [5, 10, 20, 40, 80]
    assert list(islice(window_lengths(50), 5)) == [7, 13, 25, 50, 100]


def test_query_matches_reference_sql(spark, small):
    result = queries.repeated_passages(spark, small).drop("longest_repeat")
    assert_same_rows(result, run_reference_sql(small, "words_kept_after_repeats"))
