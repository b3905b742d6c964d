from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from firmscore.llm import jaccard, queries
from firmscore.llm.jaccard import JaccardJoin, cheapest_boundary
from tests.llm.support import (
    run_reference_sql,
    make_documents_df,
    random_words,
    with_duplicate_and_null_ids,
    words_of,
)
from tests.support import assert_same_rows


def get_shingles(text: str | None, shingle_size: int) -> frozenset:
    words = [word.encode().lower() for word in words_of(text)]
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def brute_force_similar_pairs(
    shingle_sets: list[frozenset], threshold: str
) -> list[tuple[int, int, float]]:
    return [
        (left, right, len(left_set & right_set) / len(left_set | right_set))
        for (left, left_set), (right, right_set) in combinations(
            enumerate(shingle_sets), 2
        )
        if left_set
        and len(left_set & right_set) >= Fraction(threshold) * len(left_set | right_set)
    ]


def brute_force_components(texts: list[str | None]) -> list[tuple[int, int, int]]:
    shingle_sets = [get_shingles(text, 5) for text in texts]
    labels = list(range(len(texts)))
    for left, right, _ in brute_force_similar_pairs(shingle_sets, "0.8"):
        low, high = sorted((labels[left], labels[right]))
        labels = [low if label == high else label for label in labels]
    return [(n, len(shingle_sets[n]), labels[n]) for n in range(len(texts))]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2), 3)
    return words


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    word_lists = []
    for length in (8, 9, 12, 20, 45, 90, 200):
        original = random_words(rng, length)
        word_lists += [
            apply_random_edits(rng, original, rng.randrange(2 + length // 20))
            for _ in range(30)
        ]
    chain = random_words(rng, 300)
    word_lists += [chain[start : start + 100] for start in range(0, 200, 9)]
    rng.shuffle(word_lists)
    edge_cases = [None, None, "", " ", "Two words", "two\tWORDS", "É a", "é a"]
    edge_cases += ["x " * 9, "x " * 5, "x " * 4]
    return edge_cases + [" ".join(words) for words in word_lists]


@pytest.mark.parametrize("crowded_above", [2, 1000])
def test_components_match_brute_force(spark, texts, crowded_above):
    result = JaccardJoin(crowded_above=crowded_above).components(
        make_documents_df(spark, texts)
    )
    assert_same_rows(result, brute_force_components(texts))


@pytest.mark.parametrize(
    ("boundary", "threshold", "subset_size"),
    [(0, "0.8", 2), (10**6, "0.8", 2), (41, "0.8", 2), (16, "0.3", 3)],
)
def test_finds_all_similar_pairs_for_any_boundary(
    spark, texts, monkeypatch, boundary, threshold, subset_size
):
    monkeypatch.setattr(jaccard, "cheapest_boundary", lambda costs: boundary)
    join = JaccardJoin(threshold=float(threshold), subset_size=subset_size)
    edges, members = join.links(make_documents_df(spark, texts))
    shingle_sets = [get_shingles(text, 5) for text in texts]
    set_ids = [
        shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    ]
    distinct_sets = [
        shingles if set_ids[n] == n else frozenset()
        for n, shingles in enumerate(shingle_sets)
    ]
    assert_same_rows(edges, brute_force_similar_pairs(distinct_sets, threshold))
    assert_same_rows(members.select("doc_id", "set_id"), enumerate(set_ids))


@pytest.fixture
def checked(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each verification against the full shingle sets."""
    pair_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, pairs, shingle_sets):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs, shingle_sets)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    return pair_counts


def test_verification_count_is_linear_for_large_near_duplicate_cluster(spark, checked):
    original = random_words(random.Random(5), 200)
    variants = [
        [*original[: n % 200], f"edit{n}", *original[n % 200 + 1 :]]
        for n in range(1500)
    ]
    result = JaccardJoin().components(
        make_documents_df(spark, list(map(" ".join, variants)))
    )
    assert result.groupBy("component_id").count().collect() == [(0, 1500)]
    assert sum(checked) <= 3 * 1500


def test_prunes_candidate_pairs_just_below_threshold(spark, checked):
    rng, variants = random.Random(6), []
    for n in range(400):
        edit_positions = rng.sample(range(5, 145), 3)
        variants.append(
            " ".join(
                f"e{n}" if pos in edit_positions else str(pos) for pos in range(150)
            )
        )
    result = JaccardJoin().components(make_documents_df(spark, variants))
    assert_same_rows(result, brute_force_components(variants))
    assert sum(checked) <= 4 * 400


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    long_text = " ".join(f"w{n}" for n in range(100_000))
    documents = with_duplicate_and_null_ids(
        make_documents_df(
            spark, [f"{long_text} end", None, long_text, "", "other", "OTHER"]
        )
    )
    deduplicated = JaccardJoin().keep_one_of_each(documents)
    assert deduplicated.columns == documents.columns
    assert_same_rows(
        deduplicated.select("doc_id", "component_id"),
        [(n, "mine") for n in (0, 1, 3, 4)],
    )


def test_empty_table(spark):
    assert JaccardJoin().components(make_documents_df(spark, [])).collect() == []


def test_boundary_minimizes_total_cost():
    assert cheapest_boundary([(80, 900, 50), (10, 1, 5), (40, 5, 20), (20, 9, 8)]) == 40
    assert cheapest_boundary([(10, 6, 5)]) == cheapest_boundary([]) == 0


def test_query_matches_reference_sql(spark, small):
    result = queries.near_copy_components(spark, small)
    assert_same_rows(result, run_reference_sql(small, "near_copy_components"))
