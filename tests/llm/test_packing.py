from __future__ import annotations

import math
import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from firmscore.llm import queries, tokens
from firmscore.llm.packing import assemble_sequences, pack_pieces
from firmscore.llm.packing_plan import (
    pack_best_fit_decreasing,
    build_knapsack_table,
    plan_sequences,
    count_configuration_tokens,
)
from firmscore.llm.rows import read_table
from firmscore.llm.tokens import tokenize_into_pieces
from tests.llm.support import (
    make_documents_df,
    random_prose,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tests.support import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's ΟΔΟΣ e\u0301 \u0301x\u00a0y\x1cz 😀 12,5",
    "a<|endoftext|>b <|endoftext|>\x00",
    "z" * 3000,
]


def tokenizer_file(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def brute_force_pieces(documents, tokenizer_path: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in documents.select("doc_id", "text").collect():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return pieces


def count_gapless_sequences(packed, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    placements = packed.select("sequence_id", "offset", "length").collect()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_reference_tokenizer(spark, name):
    documents = with_duplicate_and_null_ids(
        make_documents_df(
            spark, [*EDGE_CASE_TEXTS, random_prose(random.Random(1), 2000)]
        )
    )
    expected = brute_force_pieces(documents, tokenizer_file(name), 64)
    assert_same_rows(
        tokenize_into_pieces(documents, tokenizer_file(name), 64, 1), expected
    )


def test_sequences_contain_each_piece_at_its_assigned_offset(spark):
    rng = random.Random(2)
    texts = [random_prose(rng, rng.randrange(9)) for _ in range(200)]
    documents = make_documents_df(spark, texts + EDGE_CASE_TEXTS)
    packed = pack_pieces(
        tokenize_into_pieces(
            with_duplicate_and_null_ids(documents), tokenizer_file(), 100, 1
        ),
        100,
    )
    sequences = dict(assemble_sequences(packed).select("sequence_id", "ids").collect())
    assert len(sequences) == count_gapless_sequences(packed, 100)
    for row in packed.collect():
        assert sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    length = when(col("id") % 3 == 0, 7).otherwise(col("id") % 50 + 1)
    pieces = with_conflicting_columns(spark.range(3000)).withColumn("length", length)
    packed = pack_pieces(pieces, 50)
    assert count_gapless_sequences(packed, 50) <= best_fit_count(pieces, 50)
    assert_same_rows(packed, pack_pieces(pieces.repartition(5), 50))


def best_fit_count(pieces, capacity: int) -> int:
    lengths = [row.length for row in pieces.collect()]
    return pack_best_fit_decreasing(
        np.bincount(lengths, minlength=capacity + 1), Counter()
    ).total()


def test_empty_table_and_invalid_lengths(spark):
    assert (
        pack_pieces(
            queries.tokenize_with_checksums(make_documents_df(spark, [])), 4096
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.range(10).toDF("length"), 8)


@settings(deadline=None, max_examples=150)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**11]), min_size=1, max_size=30))
def test_plan_assigns_each_piece_exactly_once(counts):
    histogram = np.array([0, *counts])
    assigned_counts = [0] * (len(counts) + 1)
    for configuration, n_sequences in plan_sequences(histogram).items():
        assert (
            count_configuration_tokens(configuration) <= len(counts) and n_sequences > 0
        )
        for length, n_pieces in configuration:
            assigned_counts[length] += n_pieces * n_sequences
    assert assigned_counts == histogram.tolist()


@given(st.lists(st.integers(0, 50), min_size=1, max_size=20))
def test_knapsack_table_matches_standard_recurrence(values):
    prices, expected = [0, *values], [0]
    for capacity in range(1, len(prices)):
        expected.append(
            max(
                prices[length] + expected[capacity - length]
                for length in range(1, capacity + 1)
            )
        )
    assert build_knapsack_table(np.array(prices, float)).tolist() == expected


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 600, 600, 600, 1200
    assert pack_best_fit_decreasing(histogram, Counter()).total() == 1100
    assert plan_sequences(histogram).total() == 900


def test_query_reaches_sequence_count_lower_bound(spark, small):
    pieces = brute_force_pieces(
        read_table(spark, small, "documents"), tokenizer_file(), 4096
    )
    packed = queries.packed_pieces(spark, small)
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)
    n_tokens = sum(piece[3] for piece in pieces)
    assert count_gapless_sequences(packed, 4096) == math.ceil(n_tokens / 4096)


@pytest.mark.parametrize(
    ("memory", "asked_again"), [(1 << 20, set()), (0, {"One", "two,"})]
)
def test_cached_words_are_not_reencoded(monkeypatch, memory, asked_again):
    def encode_words_spy(tokenizer, words):
        cache_misses.append(set(words.to_pylist()))
        return encode_words(tokenizer, words)

    cache_misses = []
    encode_words = tokens._encode_words
    reference_tokenizer = Tokenizer.from_file(tokenizer_file())
    encoder = tokens.CachedWordEncoder(Tokenizer.from_file(tokenizer_file()))
    monkeypatch.setattr(tokens, "_encode_words", encode_words_spy)
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", memory)
    for texts in (["One two, thrée", "two,"], ["four two,", "One"], ["two, One"]):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        token_ids, counts = encoder(pa.array(texts))
        assert token_ids.tolist() == sum(expected, []) and counts.tolist() == list(
            map(len, expected)
        )
    assert cache_misses == [
        {"One", "two,", "thrée"},
        {"four"} | asked_again,
        asked_again,
    ]
