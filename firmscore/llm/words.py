"""Word tokenization and n-gram fingerprinting for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from firmscore.llm.arrays import (
    list_offsets,
    list_parent_indices,
    list_element_positions,
    reduce_lists,
)

# Approximate amount of text a task processes per batch.
CHUNK_BYTES = 4 << 20


class Windows(NamedTuple):
    """Word n-grams, each with its text index, starting word position and hash."""

    texts: np.ndarray
    starts: np.ndarray
    fingerprints: np.ndarray


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: ordered `codes` into `vocabulary`, with word `counts` per text.

    Per-word values are computed once for the vocabulary and then looked up by code.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def windows(self, length: int, keep_short: bool = False) -> Windows:
        """Return each text's `length`-word n-grams, plus whole shorter texts if `keep_short`."""
        # Zero padding after each text separates it from the next one and pads short texts.
        padded_hashes = np.zeros(
            len(self.codes) + (len(self.counts) + 1) * length, np.uint64
        )
        positions = (
            np.arange(len(self.codes)) + list_parent_indices(self.counts) * length
        )
        padded_hashes[positions] = hash_texts(self.vocabulary)[self.codes]
        fingerprints = padded_hashes[:-length]
        for shift in range(1, length):
            fingerprints = combine_hashes(
                fingerprints, padded_hashes[shift : shift - length]
            )

        n_windows = np.maximum(self.counts - length + 1, (self.counts > 0) & keep_short)
        text_indices = list_parent_indices(n_windows)
        starts = list_element_positions(n_windows)
        text_offsets = list_offsets(self.counts + length)
        return Windows(
            text_indices, starts, fingerprints[text_offsets[text_indices] + starts]
        )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split non-null texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = np.asarray(encoded.indices)
    # Leading or trailing whitespace produces an empty token.
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    counts = reduce_lists(np.add, is_word, np.asarray(tokens.value_lengths()))
    return EncodedWords(encoded.dictionary, codes[is_word], counts)


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each non-null text."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = np.asarray(pc.binary_length(tokens.flatten())) > 0
    return reduce_lists(np.add, is_word, np.asarray(tokens.value_lengths()))


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each text."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(texts))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit hashes into a single hash."""
    return splitmix64(first) + second


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which each input bit affects all output bits."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
