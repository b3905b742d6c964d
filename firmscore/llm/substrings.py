"""Remove repeated passages using prefix doubling.

A window of words can only repeat if both of its halves repeat. Short windows are therefore compared
first, and only the repeated ones are doubled in length at each level, until no candidates remain.
A longer window's fingerprint combines the fingerprints of its halves (Karp, Miller and Rosenberg,
1972), so levels after the first process only repeated windows and never reread the text.

Windows are compared by 64-bit fingerprints. With n candidates at a level, each has a false positive
probability of n / 2^64, which is below one in a million for 100 TB of text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from firmscore.llm.arrays import iter_chunks, find_runs, to_list_array
from firmscore.llm.repeats import (
    ALONE,
    LATER,
    NOTE,
    Batches,
    RepeatCandidates,
    occurrences,
)
from firmscore.llm.rows import WORD_PATTERN, select_id_and_text, deduplicate_by_id
from firmscore.llm.words import CHUNK_BYTES, combine_hashes, count_words, split_words
from firmscore.sources.workspace import frugal_scratch, materialize

# Shorter windows repeat by chance so often that comparing them would prune few candidates.
MIN_WINDOW_LENGTH = 5

# Results are carried between levels as NOTE records. A passage to remove stores its start in
# `position` and its end in `fingerprint`. A note with this sentinel position stores the length of
# the longest repeat in `fingerprint` instead.
_LONGEST_REPEAT_MARKER = -1

_REPEATS_SCHEMA = "removed array<struct<start: int, end: int>>, longest_repeat long"
_RESULT_SCHEMA = (
    f"doc_id long, text string, n_words long, n_removed long, {_REPEATS_SCHEMA}"
)


def remove_repeated_passages(
    documents: DataFrame, window: int = 20, measure_repeats: bool = True
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs earlier.

    An earlier occurrence has a smaller `doc_id`, or a smaller start position in the same document,
    so the first occurrence is kept. Sequences are matched against the original input and never span
    documents. The result has one row per document:

    - `text`: the remaining text. Only the passages and their trailing whitespace are removed.
    - `n_words`, `n_removed`: the number of input words and the number of words removed.
    - `removed`: the removed passages, as zero-based word ranges with an exclusive end.
    - `longest_repeat`: the largest of `window`, 2 * `window`, 4 * `window`, etc. for which a
      sequence in the document also occurs elsewhere, or 0. This distinguishes boilerplate from
      copied documents. If `measure_repeats` is false, doubling stops at `window` and the same words
      are removed.

    Null text is treated as empty. Rows with a null id are dropped, the rest are deduplicated by id
    (see `deduplicate_by_id`), and other columns are ignored. Empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    texts_df = deduplicate_by_id(select_id_and_text(documents), "doc_id")
    repeats_df = _find_repeated_passages(
        texts_df, window, math.inf if measure_repeats else window
    )
    # Use a shuffle hash join to avoid sorting the texts.
    joined_df = texts_df.join(repeats_df.hint("shuffle_hash"), "doc_id", "left")
    return joined_df.mapInArrow(_remove_passages, _RESULT_SCHEMA)


def window_lengths(window: int) -> Iterator[int]:
    """Yield each level's length: halvings of `window` (rounded up), `window`, then doublings."""
    lengths = [window]
    while math.ceil(lengths[-1] / 2) >= MIN_WINDOW_LENGTH:
        lengths.append(math.ceil(lengths[-1] / 2))
    yield from reversed(lengths)
    while True:
        window *= 2
        yield window


def _find_repeated_passages(
    texts: DataFrame, window: int, max_length: float
) -> DataFrame:
    """Return the spans to remove and longest repeat for each document with a repeated window."""
    with frugal_scratch(texts.sparkSession, "doubling") as scratch:
        candidates = RepeatCandidates.find(
            texts, partial(_fingerprint_windows, next(window_lengths(window))), scratch
        )
        for length, next_length in pairwise(window_lengths(window)):
            if candidates.n_repeated == 0 or next_length > max_length:
                break
            candidates = candidates.find_next(
                partial(_extend_windows, window, length, next_length), scratch
            )
            scratch.keep_only(candidates.packets)
        summarise = partial(_summarise_repeats, window, length)
        return materialize(
            candidates.by_document(summarise, f"doc_id long, {_REPEATS_SCHEMA}"),
            "repeats",
        )


def _fingerprint_windows(length: int, chunk: pa.RecordBatch) -> np.ndarray:
    text_indices, starts, fingerprints = split_words(chunk["text"]).windows(length)
    return occurrences(fingerprints, np.asarray(chunk["doc_id"])[text_indices], starts)


def _extend_windows(
    window: int, length: int, next_length: int, found: np.ndarray
) -> np.ndarray:
    """Return the windows of `next_length` whose subwindows all repeat, plus accumulated notes."""
    repeated, notes = _record_repeats(window, length, found)
    step = next_length - length
    doc_ids = repeated["doc_id"]
    starts = repeated["position"]
    is_contiguous = (doc_ids[step:] == doc_ids[:-step]) & (
        starts[step:] - starts[:-step] == step
    )
    prefix_indices = np.flatnonzero(is_contiguous)
    extended = repeated.take(prefix_indices)
    extended["fingerprint"] = combine_hashes(
        extended["fingerprint"], repeated["fingerprint"][prefix_indices + step]
    )
    extended["state"] = ALONE
    return np.concatenate([extended, notes])


def _record_repeats(
    window: int, length: int, found: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the repeated windows of `length` and the notes updated with this level's results."""
    is_note = found["state"] == NOTE
    repeated = found.compress(~is_note)
    notes = found.compress(is_note)
    if length >= window:
        doc_ids = repeated["doc_id"][find_runs(repeated["doc_id"])[0]]
        is_outdated = (notes["position"] == _LONGEST_REPEAT_MARKER) & np.isin(
            notes["doc_id"], doc_ids
        )
        notes = np.concatenate(
            [
                notes[~is_outdated],
                occurrences(length, doc_ids, _LONGEST_REPEAT_MARKER, NOTE),
            ]
        )
    if length == window:
        duplicates = repeated.compress(repeated["state"] == LATER)
        doc_ids = duplicates["doc_id"]
        starts = duplicates["position"]
        is_span_start = np.ones(len(duplicates), bool)
        is_span_start[1:] = (doc_ids[1:] != doc_ids[:-1]) | (np.diff(starts) > window)
        ends = starts[np.roll(is_span_start, -1)] + window
        notes = np.concatenate(
            [
                notes,
                occurrences(ends, doc_ids[is_span_start], starts[is_span_start], NOTE),
            ]
        )
    return repeated, notes


def _summarise_repeats(window: int, length: int, found: np.ndarray) -> pa.Table:
    _, notes = _record_repeats(window, length, found)
    notes = notes[np.lexsort((notes["position"], notes["doc_id"]))]
    longest_repeats = notes[notes["position"] == _LONGEST_REPEAT_MARKER]
    passages = notes[notes["position"] != _LONGEST_REPEAT_MARKER]
    bounds = [passages["position"], passages["fingerprint"].astype(np.int32)]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.table(
        {
            "doc_id": longest_repeats["doc_id"],
            "removed": to_list_array(spans, find_runs(notes["doc_id"])[1] - 1),
            "longest_repeat": longest_repeats["fingerprint"].astype(np.int64),
        }
    )


def _remove_passages(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
        removed_spans = [spans or [] for spans in chunk["removed"].to_pylist()]
        texts = chunk["text"]
        has_removals = pa.array(map(bool, removed_spans))
        cleaned_texts = map(
            _remove_spans,
            texts.filter(has_removals).to_pylist(),
            filter(None, removed_spans),
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pc.replace_with_mask(
                    texts, has_removals, pa.array(cleaned_texts, texts.type)
                ),
                "n_words": count_words(texts),
                "n_removed": [
                    sum(span["end"] - span["start"] for span in spans)
                    for spans in removed_spans
                ],
                "removed": pa.array(removed_spans, chunk["removed"].type),
                "longest_repeat": chunk["longest_repeat"].fill_null(0),
            }
        )


def _remove_spans(text: str, spans: list[dict[str, int]]) -> str:
    # Split into leading whitespace, then alternating words and their trailing whitespace.
    parts = re.split(f"({WORD_PATTERN})", text, maxsplit=spans[-1]["end"] + 1)
    for span in reversed(spans):
        del parts[2 * span["start"] + 1 : 2 * span["end"] + 1]
    return "".join(parts)
