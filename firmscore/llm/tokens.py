"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from firmscore.llm.arrays import (
    iter_chunks,
    list_offsets,
    list_parent_indices,
    list_element_positions,
    to_list_array,
)
from firmscore.llm.rows import select_id_and_text, limit_arrow_batch_size
from firmscore.llm.words import split_words

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_WORDWISE_CHUNK_BYTES = 6 << 20
_TEXTWISE_CHUNK_BYTES = 1 << 20
_WORDS_PER_CALL = 200

# Size limit for each worker's cache of recently seen words and their token ids.
_REMEMBERED_BYTES = 24 << 20

# Probe text for detecting tokenizers that preserve whitespace or use context across it.
_WHITESPACE_PROBE_TEXT = " It's one,\ttwo  of the\r\nthree\x0b4 5\x0c. "


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the ids into pieces of `max_length`.

    The last piece may be shorter. Each row has `doc_id`, the zero-based `piece` index, its `start`
    and `length` within the document's tokens, and the `ids` as little-endian uint32 values.
    `tokenizer_file` is a `tokenizers` JSON file and only needs to exist on the driver.

    Null or empty text produces just `end_id`. Every row is treated as a document, even if its id is
    null or duplicated. Other columns are ignored. Empty input returns an empty result.
    """
    limit_arrow_batch_size(documents.sparkSession)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode, chunk_bytes = partial(_encode_textwise, tokenizer), _TEXTWISE_CHUNK_BYTES
    if _ignores_whitespace(tokenizer):
        encode, chunk_bytes = CachedWordEncoder(tokenizer), _WORDWISE_CHUNK_BYTES
    # Broadcast the encoder so each worker deserialises it once and reuses it across tasks.
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encode)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so tokenizer threads would only contend with each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for chunk in iter_chunks(batches, "text", chunk_bytes):
            ids, counts = broadcast_encoder.value(chunk["text"])
            ids = np.insert(ids, list_offsets(counts)[1:], end_id)
            yield _split_into_pieces(chunk["doc_id"], ids, counts + 1, max_length)

    return select_id_and_text(documents).mapInArrow(tokenize_batches, _PIECES_SCHEMA)


class CachedWordEncoder:
    """Encodes texts word by word with an LRU cache, tokenizing only the cache misses."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.add_special_tokens(["\n"])
        self._tokenizer = tokenizer
        self._known = _encode_words(tokenizer, pa.array([], pa.string()))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        words = split_words(texts)
        vocabulary = words.vocabulary.cast(pa.string())
        codes = pc.index_in(self._known["word"], vocabulary)
        cached_codes = np.asarray(codes.drop_null())
        uncached_codes = np.delete(np.arange(len(vocabulary)), cached_codes)
        entries_by_recency = pa.concat_batches(
            [
                self._known.filter(codes.is_valid()),
                _encode_words(self._tokenizer, vocabulary.take(uncached_codes)),
                self._known.filter(codes.is_null()),
            ]
        )
        self._known = _limit_by_bytes(entries_by_recency, _REMEMBERED_BYTES)
        code_to_row = np.argsort(np.concatenate([cached_codes, uncached_codes]))
        ids = entries_by_recency["ids"].take(code_to_row).take(words.codes)
        text_offsets = np.asarray(ids.offsets)[list_offsets(words.counts)]
        return np.asarray(ids.flatten()), np.diff(text_offsets)


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return encode(_WHITESPACE_PROBE_TEXT) == list(
        chain.from_iterable(map(encode, _WHITESPACE_PROBE_TEXT.split()))
    )


def _encode_textwise(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    return _encode(tokenizer, texts.to_pylist())


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(
        map(len, ids), np.int64
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.RecordBatch:
    """Return each `word` with its token `ids`, encoding in batches with a newline separator."""
    batch_texts = (
        "\n".join([*words[start : start + _WORDS_PER_CALL].to_numpy(False), ""])
        for start in range(0, len(words) + 1, _WORDS_PER_CALL)
    )
    encoded = np.concatenate([_encode(tokenizer, [text])[0] for text in batch_texts])
    is_separator = encoded == tokenizer.token_to_id("\n")
    lengths = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
    return pa.record_batch(
        {"word": words, "ids": to_list_array(encoded[~is_separator], lengths)}
    )


def _limit_by_bytes(rows: pa.RecordBatch, max_bytes: int) -> pa.RecordBatch:
    """Return the longest prefix of `rows` that fits in `max_bytes`."""
    return rows[
        : bisect_right(
            range(1, len(rows) + 1), max_bytes, key=lambda n: rows[:n].nbytes
        )
    ]


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-counts // max_length)
    doc_indices = list_parent_indices(n_pieces)
    piece_indices = list_element_positions(n_pieces)
    lengths = np.minimum(max_length, counts[doc_indices] - piece_indices * max_length)
    buffers = [
        None,
        pa.py_buffer(list_offsets(lengths) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    binary_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "ids": binary_ids.cast(pa.binary()),
        }
    )
