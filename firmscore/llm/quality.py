"""Document quality scoring with a factorisation machine.

The features are hashed words, text statistics, and any metadata columns the caller supplies.
Pairwise interactions let the effect of one feature depend on another: a low ratio of distinct
words is normal in a long text but suspicious in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, lit, xxhash64

from firmscore.llm.arrays import (
    iter_chunks,
    from_list_array,
    list_parent_indices,
    reduce_lists,
    find_runs,
    to_list_array,
)
from firmscore.llm.factorisation import FactorisationMachine, SparseRows
from firmscore.llm.rows import text_or_empty
from firmscore.llm.training import sample_labelled_documents, load_model, save_model
from firmscore.llm.words import CHUNK_BYTES, EncodedWords, hash_texts, split_words
from firmscore.sources.workspace import ScratchFolder

# Word types whose frequencies are used as features: lowercase, capitalised, consecutive capitals,
# containing a digit, no letters, containing symbols, sentence-final, clause-final, short, and long.
WORD_TYPE_PATTERNS = (
    r"^\p{Ll}+$",
    r"^\p{Lu}\p{Ll}",
    r"\p{Lu}\p{Lu}",
    r"\d",
    r"^\PL+$",
    r"""[^\pL\pM\pN.,;:!?'"()-]|[!?]{2}""",
    r"\pL[.!?]$",
    r"\pL[,;:]$",
    r"^\pL{1,3}$",
    r".{16}",
)

_N_STATISTICS = len(WORD_TYPE_PATTERNS) + 6

# Number of knots in the piecewise-linear encoding. Each statistic in [0, 1] is interpolated between
# its two nearest knots, so its effect can be non-linear.
_N_KNOTS = 9

# Number of hash buckets for words and metadata. This also bounds the size of a row.
_N_HASHED_FEATURES = 1 << 12
N_FEATURES = _N_HASHED_FEATURES + _N_STATISTICS * _N_KNOTS

_TRAINING_SCHEMA = "doc_id long, label int, features array<short>, values array<float>"


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted text quality model and the `metadata` columns it uses as categorical features."""

    machine: FactorisationMachine
    metadata: Sequence[Column] = ()

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column] = (),
        max_training_rows: int = 10_000,
    ) -> QualityClassifier:
        """Train on up to `max_training_rows` labelled documents (see `sample_labelled_documents`).

        Only features are collected to the driver, at most 25 KB per document. Unless both classes
        are present, the model gives every document the same score (0.5 if there are no labels).
        """
        inputs = documents.select(
            col("doc_id").cast("long"), *_build_input_columns(metadata)
        )
        with ScratchFolder(documents.sparkSession, "quality") as scratch:
            sample = sample_labelled_documents(
                inputs, labels, max_training_rows, scratch
            )
            table = (
                sample.mapInArrow(_featurise_training_batches, _TRAINING_SCHEMA)
                .toArrow()
                .sort_by("doc_id")
            )
        rows = SparseRows(
            from_list_array(table["features"])[0], *from_list_array(table["values"])
        )
        return cls(
            FactorisationMachine.fit(rows, np.asarray(table["label"]), N_FEATURES),
            metadata,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, metadata: Sequence[Column] = ()
    ) -> QualityClassifier:
        """Load the latest classifier saved at `path`. Pass the `metadata` it was fitted with."""
        saved = load_model(spark, path, "quality")
        if saved["n_metadata"] != len(metadata):
            raise ValueError(
                f"the model at {path} reads {saved['n_metadata']} metadata columns"
            )
        return cls(
            FactorisationMachine(saved["bias"], np.float32(saved["parameters"])),
            metadata,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier as a new version at `path`, for scoring other corpora."""
        payload = {
            "bias": self.machine.bias,
            "parameters": self.machine.parameters.tolist(),
            "n_metadata": len(self.metadata),
        }
        save_model(spark, path, "quality", payload)

    def score(self) -> Column:
        """Return the probability that a row's full `text` is high quality; null counts as empty."""
        model = self.machine

        @arrow_udf("double")
        def predict_quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            batch = pa.record_batch({"text": texts, "metadata": metadata})
            chunks = iter_chunks([batch], "text", CHUNK_BYTES)
            return pa.array(
                np.concatenate(
                    [model.probabilities(extract_features(c)) for c in chunks]
                )
            )

        return predict_quality(*_build_input_columns(self.metadata))

    def apply(self, documents: DataFrame) -> DataFrame:
        """Add or replace the `score` column, keeping all rows including duplicates."""
        return documents.withColumn("score", self.score())


def extract_features(chunk: pa.RecordBatch) -> SparseRows:
    """Build a sparse feature vector from each row's `text` and hashed `metadata`."""
    words = split_words(chunk["text"])
    n_texts = len(words.counts)
    n_words = np.maximum(words.counts, 1)
    buckets = hash_texts(pc.utf8_lower(words.vocabulary)) % _N_HASHED_FEATURES
    text_indices, features, counts = _count_items_per_text(
        list_parent_indices(words.counts), buckets[words.codes]
    )
    parts = [(text_indices, features, np.sqrt(counts / n_words[text_indices]))]

    hashes, counts = from_list_array(chunk["metadata"])
    parts.append(
        (list_parent_indices(counts), hashes % _N_HASHED_FEATURES, np.ones(len(hashes)))
    )

    for index, statistic in enumerate(_compute_text_statistics(chunk["text"], words)):
        scaled = np.clip(statistic, 0, 1) * (_N_KNOTS - 1)
        knots = np.minimum(scaled.astype(np.int64), _N_KNOTS - 2)
        offset = _N_HASHED_FEATURES + index * _N_KNOTS
        parts.append((np.arange(n_texts), offset + knots, knots + 1 - scaled))
        parts.append((np.arange(n_texts), offset + knots + 1, scaled - knots))

    text_indices, features, values = map(np.concatenate, zip(*parts))
    order = np.argsort(text_indices, kind="stable")
    return SparseRows(
        features[order].astype(np.int16),
        values[order].astype(np.float32),
        np.bincount(text_indices),
    )


def _compute_text_statistics(
    texts: pa.Array, words: EncodedWords
) -> Iterator[np.ndarray]:
    """Yield statistics scaled to roughly [0, 1]: word types, size and layout, then repetition."""
    n_texts = len(words.counts)
    n_words = np.maximum(words.counts, 1)
    text_indices, codes, counts = _count_items_per_text(
        list_parent_indices(words.counts), words.codes
    )
    n_distinct = np.bincount(text_indices, minlength=n_texts)

    def mean_over_words(vocab_values: pa.Array) -> np.ndarray:
        return (
            reduce_lists(np.add, np.asarray(vocab_values)[codes] * counts, n_distinct)
            / n_words
        )

    for pattern in WORD_TYPE_PATTERNS:
        yield mean_over_words(pc.match_substring_regex(words.vocabulary, pattern))
    yield np.log2(1 + words.counts) / 12
    yield mean_over_words(pc.utf8_length(words.vocabulary)) / 16
    yield np.sqrt(np.asarray(pc.count_substring(texts, "\n")) / n_words)

    yield n_distinct / n_words
    yield reduce_lists(np.maximum, counts, n_distinct) / n_words
    trigrams = words.windows(3)
    text_indices, _, counts = _count_items_per_text(
        trigrams.texts, trigrams.fingerprints >> 32
    )
    yield np.bincount(text_indices, counts - 1, n_texts) / n_words


def _count_items_per_text(
    text_indices: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, 32-bit item) pairs and their counts."""
    pairs = np.sort(text_indices << 32 | items.astype(np.int64))
    starts, counts = find_runs(pairs)
    return pairs[starts] >> 32, pairs[starts] & 0xFFFFFFFF, counts


def _build_input_columns(metadata: Sequence[Column]) -> tuple[Column, Column]:
    hashes = [xxhash64(lit(index), column) for index, column in enumerate(metadata)]
    return text_or_empty(), array(*hashes).cast("array<long>").alias("metadata")


def _featurise_training_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
        features, values, counts = extract_features(chunk)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "label": chunk["label"],
                "features": to_list_array(features, counts),
                "values": to_list_array(values, counts),
            }
        )
