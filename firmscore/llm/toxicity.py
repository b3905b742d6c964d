"""Score toxicity with a string-kernel support vector machine (SVM) trained on labelled sentences.

A single insult makes a sentence toxic, and a single toxic sentence makes a document toxic,
regardless of length. The SVM therefore scores individual `terms`, and a text is scored by `pooling`
its highest term margins (multiple-instance learning: Andrews, Tsochantaridis and Hofmann, 2002).
Positive examples are the strongest indicator terms of each toxic sentence. Negative examples are
the terms of clean sentences with the highest weighted loss (hard negative mining).

Each term is weighted by the square root of its sentence count, so common words are not
misclassified to fit a rare insult. Term extraction rejoins split words and strips symbols, and the
kernel tolerates inserted and doubled letters.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    desc,
    explode,
    greatest,
    lit,
    log,
    row_number,
    split,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from firmscore.llm.arrays import iter_chunks, from_list_array, to_list_array
from firmscore.llm.pooling import (
    MAX_POOLING_WEIGHTS,
    fit_weights,
    probabilities,
    pool_term_margins,
)
from firmscore.llm.rows import select_id_and_text, text_or_empty
from firmscore.llm.string_kernel import KernelMachine
from firmscore.llm.terms import SplitTermMatcher, get_term_substrings, extract_terms
from firmscore.llm.training import sample_labelled_documents, load_model, save_model
from firmscore.llm.words import CHUNK_BYTES
from firmscore.operators.frames import create_literal_df
from firmscore.operators.joins import join_many_to_one, filter_matching_keys
from firmscore.sources.workspace import ScratchFolder, frugal_scratch

_SENTENCE_BOUNDARY_PATTERN = r"(?<=\w\w[.!?]) |\n"

# Pseudocount for smoothing each term's toxic rate towards the overall rate.
_PRIOR_COUNT = 3

# Maximum number of indicator terms per toxic text. All but the first must reach the smoothed toxic
# rate of a term seen in four toxic texts and no clean ones.
_INDICATOR_TERMS_PER_DOC = 3
_CONFIDENT_TOXIC_RATE = 4 / (4 + _PRIOR_COUNT)

# When toxic documents are common, many terms reach that rate by chance. A high-confidence term must
# also reach this likelihood ratio, comparing its own rate with the overall rate on its documents.
_CONFIDENT_ODDS = 1000

# Number of hard negative mining rounds. Each adds the highest-loss clean terms and refits the SVM.
_N_REFITS = 3


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted toxicity model. Flags nothing unless trained on both toxic and clean examples."""

    machine: KernelMachine
    gaps: SplitTermMatcher
    pooling: tuple[float, ...] = MAX_POOLING_WEIGHTS

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_training_rows: int = 10_000
    ) -> ToxicityClassifier:
        """Train on the sentences of up to `max_training_rows` documents.

        Documents are selected by `sample_labelled_documents`. The pooling weights are then fitted
        on the same sample, which collects five numbers per document to the driver.
        """
        with frugal_scratch(documents.sparkSession, "toxicity") as scratch:
            sample_df = sample_labelled_documents(
                select_id_and_text(documents), labels, max_training_rows, scratch
            )
            classifier = cls.fit_sentences(
                scratch.materialize(label_sentences(sample_df, scratch))
            )
            return replace(
                classifier,
                pooling=_fit_pooling(sample_df, classifier.machine, classifier.gaps),
            )

    @classmethod
    def fit_sentences(
        cls,
        sentences: DataFrame,
        n_landmarks: int = 512,
        max_terms: int = 1000,
        toxic_cost: float = 2.0,
        clean_cost: float = 50.0,
    ) -> ToxicityClassifier:
        """Train on sentences with `text` and `label` columns (1 for toxic, 0 for clean).

        Sentences are processed in Spark and only terms are collected to the driver: up to
        `max_terms` toxic terms, plus as many clean terms per refit. The costs trade off errors
        against margin width. Errors on clean terms cost more, because a single false positive term
        flags the whole document.
        """
        sentences = sentences.filter("label IN (0, 1)").select(text_or_empty(), "label")
        with ScratchFolder(sentences.sparkSession, "terms") as scratch:
            term_stats_df = scratch.materialize(_compute_term_statistics(sentences))
            toxic_df = sentences.filter("label = 1").withColumn(
                "doc_id", xxhash64("text")
            )
            indicator_counts_df = (
                _select_indicator_terms(toxic_df, term_stats_df).groupBy("term").count()
            )
            toxic_terms = _select_top_loss_terms(
                indicator_counts_df, toxic_cost * sqrt("count"), lit(1), max_terms
            )
            clean_terms: dict[str, float] = {}

            def fit_svm(clean_landmarks: list[str]) -> KernelMachine:
                signs = np.repeat([1.0, -1.0], [len(toxic_terms), len(clean_terms)])
                costs = toxic_terms | clean_terms
                landmarks = ([*toxic_terms][: n_landmarks // 2] + clean_landmarks)[
                    :n_landmarks
                ]
                return KernelMachine.fit(
                    [*costs], signs, landmarks, np.array([*costs.values()])
                )

            svm = fit_svm([])
            clean_stats_df = term_stats_df.filter("NOT is_telling AND n_clean > 0")
            for _ in range(_N_REFITS if toxic_terms else 0):
                loss = greatest(_term_margin_column(svm) + 1, lit(0)) ** 2
                clean_terms |= _select_top_loss_terms(
                    clean_stats_df, clean_cost * sqrt("n_clean"), loss, max_terms
                )
                svm = fit_svm([*clean_terms])
                svm = fit_svm(_sort_by_support_weight(svm, clean_terms))
            return cls(
                svm,
                SplitTermMatcher(
                    toxic_terms, _find_clean_substrings(toxic_terms, clean_stats_df)
                ),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityClassifier:
        """Load the latest classifier saved at `path`."""
        params = load_model(spark, path, "toxicity")
        svm = KernelMachine(
            np.int32(params["subsequences"]), np.float32(params["weights"])
        )
        return cls(
            svm,
            SplitTermMatcher(params["wanted"], params["ordinary"]),
            tuple(params["pooling"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier as a new version at `path` for scoring other corpora."""
        params = {
            "subsequences": self.machine.subsequences.tolist(),
            "weights": self.machine.weights.tolist(),
            "wanted": sorted(self.gaps.wanted),
            "ordinary": sorted(self.gaps.ordinary),
            "pooling": self.pooling,
        }
        save_model(spark, path, "toxicity", params)

    def score(self) -> Column:
        """Return the probability that a row's full `text` is toxic. Null text scores as clean."""
        svm = self.machine
        matcher = self.gaps
        pooling_weights = self.pooling

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                probabilities(
                    _compute_pooled_features(texts, svm, matcher), pooling_weights
                )
            )

        return toxicity(text_or_empty())

    def apply(self, documents: DataFrame) -> DataFrame:
        """Add or replace the `score` column, keeping all rows including duplicates."""
        return documents.withColumn("score", self.score())


def label_sentences(documents: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Derive sentence labels from document labels.

    All sentences of a clean document are labelled clean. In a toxic document, only sentences with
    its strongest indicator terms are labelled toxic, and these are deduplicated. The rest are
    ambiguous and are dropped. Every document has many rare terms, so a low-confidence term counts
    only if it is the top indicator in at least two documents.
    """
    sentences_df = documents.withColumn(
        "text", explode(split("text", _SENTENCE_BOUNDARY_PATTERN))
    )
    candidates_df = scratch.materialize(
        _compute_term_statistics(documents).filter("is_telling AND n_toxic > 1")
    )
    is_significant = col("log_odds") >= math.log(_CONFIDENT_ODDS)
    candidates_df = candidates_df.withColumn("is_sure", col("is_sure") & is_significant)
    indicators_df = scratch.materialize(
        _select_indicator_terms(sentences_df.filter("label = 1"), candidates_df)
    )
    reliable_terms_df = (
        indicators_df.groupBy("term", "is_sure").count().filter("is_sure OR count > 1")
    )
    toxic_df = (
        filter_matching_keys(indicators_df, reliable_terms_df, "term")
        .select("text", lit(1))
        .distinct()
    )
    return sentences_df.filter("label = 0").select("text", "label").union(toxic_df)


def _compute_pooled_features(
    texts: pa.Array, svm: KernelMachine, matcher: SplitTermMatcher
) -> np.ndarray:
    features = []
    for chunk in iter_chunks(
        [pa.record_batch({"text": texts})], "text", 2 * CHUNK_BYTES
    ):
        terms, codes, text_indices = extract_terms(chunk["text"], matcher)
        features.append(
            pool_term_margins(svm.margins(terms)[codes], text_indices, len(chunk))
        )
    return np.concatenate(features)


def _fit_pooling(
    sample: DataFrame, svm: KernelMachine, matcher: SplitTermMatcher
) -> tuple[float, ...]:
    n_features = len(MAX_POOLING_WEIGHTS)

    @arrow_udf("array<double>")
    def compute_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _compute_pooled_features(texts, svm, matcher).ravel(),
            np.full(len(texts), n_features),
        )

    features_df = sample.select(
        "doc_id", "label", compute_features("text").alias("summary")
    )
    table = features_df.toArrow().sort_by("doc_id")
    features = from_list_array(table["summary"])[0].reshape(-1, n_features)
    return fit_weights(features, np.asarray(table["label"]))


def _find_clean_substrings(
    toxic_terms: Iterable[str], clean_terms: DataFrame
) -> list[str]:
    """Return the substrings of toxic terms (at most 209 per term) that are also clean terms."""
    substrings_df = create_literal_df(
        clean_terms.sparkSession, zip(get_term_substrings(toxic_terms)), "term string"
    )
    return [
        row.term
        for row in clean_terms.select("term")
        .join(broadcast(substrings_df), "term")
        .collect()
    ]


def _compute_term_statistics(labelled_texts: DataFrame) -> DataFrame:
    """Compute each term's text counts by label and its smoothed toxic rate (`share`).

    `is_telling` flags terms that indicate toxicity, and `is_sure` flags those with a high rate.
    `log_odds` is the log-likelihood ratio of the term's observed rate against the overall rate.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
            terms, codes, text_indices = extract_terms(chunk["text"])
            labels = np.asarray(chunk["label"])[text_indices]
            n_clean = np.bincount(codes[labels == 0], minlength=len(terms))
            n_toxic = np.bincount(codes[labels == 1], minlength=len(terms))
            yield pa.record_batch(
                {"term": terms, "n_clean": n_clean, "n_toxic": n_toxic}
            )

    prior = labelled_texts.agg(avg("label")).first()[0] or 0.0
    n_clean = col("n_clean")
    n_toxic = col("n_toxic")
    toxic_rate = (n_toxic + prior * _PRIOR_COUNT) / (n_toxic + n_clean + _PRIOR_COUNT)
    log_odds = sum(
        when(n > 0, n * log(try_divide(n, (n_toxic + n_clean) * rate))).otherwise(0)
        for n, rate in ((n_toxic, prior), (n_clean, 1 - prior))
    )
    return (
        labelled_texts.select("text", "label")
        .mapInArrow(count_terms, "term string, n_clean long, n_toxic long")
        .groupBy("term")
        .agg(F.sum(n_clean).alias("n_clean"), F.sum(n_toxic).alias("n_toxic"))
        .withColumns(
            {
                "share": toxic_rate,
                "is_telling": (n_toxic > n_clean) & (toxic_rate > prior),
            }
        )
        .withColumns(
            {"is_sure": toxic_rate >= _CONFIDENT_TOXIC_RATE, "log_odds": log_odds}
        )
    )


def _select_indicator_terms(sentences: DataFrame, term_stats: DataFrame) -> DataFrame:
    """Return each document's top indicator terms, with `is_sure` and a sentence containing each."""

    @arrow_udf("array<string>")
    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        term_lists = []
        for chunk in iter_chunks(
            [pa.record_batch({"text": texts})], "text", CHUNK_BYTES
        ):
            terms, codes, text_indices = extract_terms(chunk["text"])
            term_lists.append(
                to_list_array(
                    terms.take(codes), np.bincount(text_indices, minlength=len(chunk))
                )
            )
        return pa.concat_arrays(term_lists)

    keyed_df = sentences.select("doc_id", "text", xxhash64("text").alias("sentence"))
    terms_df = keyed_df.select(
        "doc_id", "sentence", explode(extract_distinct_terms("text")).alias("term")
    )
    rank_window = Window.partitionBy("doc_id").orderBy(desc("share"), desc("term"))
    top_terms_df = (
        join_many_to_one(terms_df, term_stats.filter("is_telling"), "term")
        .groupBy("doc_id", "term", "share", "is_sure")
        .agg(F.max("sentence").alias("sentence"))
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {_INDICATOR_TERMS_PER_DOC} AND (place = 1 OR is_sure)")
    )
    return top_terms_df.join(keyed_df.distinct(), ["doc_id", "sentence"]).select(
        "term", "is_sure", "text"
    )


def _term_margin_column(svm: KernelMachine) -> Column:
    @arrow_udf("double")
    def margin(terms: pa.Array) -> pa.Array:
        return pa.array(svm.margins(terms))

    return margin("term")


def _select_top_loss_terms(
    terms: DataFrame, cost: Column, loss: Column, limit: int
) -> dict[str, float]:
    """Return the top `limit` terms mapped to their costs, in descending order of `cost * loss`."""
    scored_df = terms.select("term", cost.alias("cost"), (cost * loss).alias("damage"))
    top_loss_df = scored_df.orderBy(desc("damage"), "term").limit(limit)
    return {row.term: row.cost for row in top_loss_df.collect()}


def _sort_by_support_weight(
    svm: KernelMachine, clean_costs: dict[str, float]
) -> list[str]:
    """Return the clean terms sorted by descending support vector weight."""
    margins = dict(zip(clean_costs, svm.margins(pa.array([*clean_costs], pa.string()))))
    return sorted(
        clean_costs, key=lambda term: -clean_costs[term] * (margins[term] + 1)
    )
