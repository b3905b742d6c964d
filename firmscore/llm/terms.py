"""Extract normalised terms from text, undoing common obfuscations of insults.

A term is either a lowercased word with non-letters removed, which handles `I.d-i*o_t`, or a joined
run of single-letter words, as in `i d i o t`. A `SplitTermMatcher` also recovers terms that are
split across words, as in `id iot`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmscore.llm.arrays import (
    list_offsets,
    list_parent_indices,
    list_element_positions,
    find_runs,
    to_list_array,
)
from firmscore.llm.words import split_words

# Longer runs of letters, as in scripts without spaces, are split into terms with 50% overlap.
_MAX_TERM_LENGTH = 20


class SplitTermMatcher:
    """Matches `wanted` terms that are split across consecutive words.

    Matches made up entirely of `ordinary` words are skipped, since those may be adjacent by chance.
    """

    def __init__(self, wanted: Iterable[str] = (), ordinary: Iterable[str] = ()):
        self.wanted = frozenset(wanted)
        self.ordinary = frozenset(ordinary)

    def find(
        self, words: pa.Array, text_indices: np.ndarray
    ) -> Iterator[tuple[str, int]]:
        """Yield (term, text index) per match, given non-empty `words` and their text indices."""
        if not self.wanted:
            return
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in self.wanted:
            automaton.add_word(term)
        automaton.make_automaton()
        joined_words = _concat_string_groups(words, np.array([len(words)]))[0].as_py()
        end_indices, lengths = np.fromiter(
            automaton.iter(joined_words), (np.int64, 2)
        ).T

        word_offsets = list_offsets(np.asarray(pc.utf8_length(words)))
        char_spans = np.column_stack([end_indices + 1 - lengths, end_indices + 1])
        word_spans = np.searchsorted(word_offsets, char_spans)
        is_split = (word_offsets[word_spans] == char_spans).all(axis=1) & (
            word_spans[:, 1] - word_spans[:, 0] > 1
        )
        for start, end in word_spans[is_split]:
            parts = words[start:end].to_pylist()
            if text_indices[start] == text_indices[
                end - 1
            ] and not self.ordinary.issuperset(parts):
                yield "".join(parts), text_indices[start]


def get_term_substrings(terms: Iterable[str]) -> set[str]:
    """Return all non-empty proper substrings of the terms."""
    return {
        term[start : start + length]
        for term in terms
        for length in range(1, len(term))
        for start in range(len(term) - length + 1)
    }


def extract_terms(
    texts: pa.Array, matcher: SplitTermMatcher | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms and parallel arrays of term and text indices of their occurrences.

    The (term, text) pairs are deduplicated and sorted by text index.
    """
    words = split_words(texts)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"\PL+", ""
    )
    lengths = np.asarray(pc.utf8_length(normalised))[words.codes]
    codes = words.codes[lengths > 0]
    text_indices = list_parent_indices(words.counts)[lengths > 0]
    matches = (
        sorted(set(matcher.find(normalised.take(codes), text_indices)))
        if matcher
        else []
    )

    letter_indices = np.flatnonzero(lengths[lengths > 0] == 1)
    run_starts, run_lengths = find_runs(
        letter_indices - np.arange(len(letter_indices)) + text_indices[letter_indices]
    )
    joined_letters = _concat_string_groups(
        normalised.take(codes[letter_indices]), run_lengths
    )
    added_terms = pa.concat_arrays(
        [joined_letters, pa.array([term for term, _ in matches], normalised.type)]
    )
    added_text_indices = [
        text_indices[letter_indices[run_starts]],
        np.array([text_index for _, text_index in matches], np.int64),
    ]
    codes = np.concatenate(
        [
            np.delete(codes, letter_indices),
            len(normalised) + np.arange(len(added_terms)),
        ]
    )
    text_indices = np.concatenate(
        [np.delete(text_indices, letter_indices), *added_text_indices]
    )

    pieces, n_pieces = _split_long_strings(pa.concat_arrays([normalised, added_terms]))
    encoded = pieces.dictionary_encode()
    piece_offsets = list_offsets(n_pieces)
    long_indices = np.flatnonzero((n_pieces > 1)[codes])
    n_extra = n_pieces[codes[long_indices]] - 1
    extra_indices = np.repeat(
        piece_offsets[codes[long_indices]] + 1, n_extra
    ) + list_element_positions(n_extra)
    codes = np.asarray(encoded.indices)[
        np.concatenate([piece_offsets[codes], extra_indices])
    ]
    pairs = np.sort(
        np.concatenate([text_indices, np.repeat(text_indices[long_indices], n_extra)])
        << 32
        | codes
    )
    pairs = pairs[find_runs(pairs)[0]]
    return encoded.dictionary, pairs & 0xFFFFFFFF, pairs >> 32


def _concat_string_groups(strings: pa.Array, counts: np.ndarray) -> pa.Array:
    return pc.binary_join(to_list_array(strings, counts), pa.scalar("", strings.type))


def _split_long_strings(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split long strings with overlap, returning all pieces in order and the count per string."""
    stride = _MAX_TERM_LENGTH // 2
    n_pieces = np.maximum(1, (np.asarray(pc.utf8_length(strings)) - 1) // stride)
    pieces = [
        string[start : start + _MAX_TERM_LENGTH]
        for string in strings.filter(n_pieces > 1).to_pylist()
        for start in range(0, len(string) - stride, stride)
    ]
    is_piece = np.repeat(n_pieces > 1, n_pieces)
    with_placeholders = strings.take(
        pa.array(list_parent_indices(n_pieces), mask=is_piece)
    )
    return (
        pc.replace_with_mask(
            with_placeholders, is_piece, pa.array(pieces, strings.type)
        ),
        n_pieces,
    )
