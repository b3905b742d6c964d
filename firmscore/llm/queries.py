"""Queries that run each operator with its production settings on the full tables in a folder.

Large outputs, such as texts or token ids, are reported as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    log2,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from firmscore.llm import metric_tree
from firmscore.llm.jaccard import JaccardJoin
from firmscore.llm.mixing import TemperatureMix
from firmscore.llm.packing import pack_pieces
from firmscore.llm.quality import QualityClassifier
from firmscore.llm.rows import read_table
from firmscore.llm.secret_scan import BASE_RULES, find_secrets
from firmscore.llm.substrings import remove_repeated_passages
from firmscore.llm.tile_search import find_nearest_neighbours
from firmscore.llm.tokens import tokenize_into_pieces
from firmscore.llm.toxicity import ToxicityClassifier
from firmscore.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlFilter

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"

# Classifiers predict label 1 for scores at or above this threshold.
SCORE_THRESHOLD = 0.3


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to its host's links."""
    return UrlFilter(URL_RULES).judge(read_table(spark, folder, "pages"))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = tokenize_with_checksums(
        read_table(spark, folder, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and the first document in its near-duplicate cluster."""
    return JaccardJoin().components(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed as duplicates, and a digest of the rest."""
    normalised_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
        "longest_repeat",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    documents = read_table(spark, folder, "documents")
    return _select_predictions(
        fit_quality_classifier(documents, folder).apply(documents), _in_fold(0, 5)
    )


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th vector by fixed-point inner product."""
    vectors = metric_tree.to_fixed_point(read_table(spark, folder, "embeddings"))
    index = metric_tree.build_index(vectors)
    return metric_tree.search_top_k(index, vectors.filter("vec_id % 100 = 0"), 10)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document occurrence in a source mix with as many tokens as the corpus."""
    mixed = TemperatureMix().apply(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "epoch", "position")


def tiled_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th vector by inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's base rule matches, plus all its spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        texts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(texts, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        read_table(spark, folder, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(2, 4)
    classifier = ToxicityClassifier.fit(
        documents, _read_labels(spark, folder, "toxic", held_out)
    )
    return _select_predictions(classifier.apply(documents), held_out)


def fit_quality_classifier(documents: DataFrame, folder: str) -> QualityClassifier:
    """Fit a classifier on the folder's quality labels, with log2 length buckets as metadata."""
    labels = _read_labels(documents.sparkSession, folder, "quality", _in_fold(0, 5))
    return QualityClassifier.fit(documents, labels, metadata=[floor(log2("n_chars"))])


def tokenize_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize into pieces and add `ids_crc32`. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        documents, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _read_labels(
    spark: SparkSession, folder: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, folder, "labels").filter(~held_out)
    return labels.select("doc_id", col(label_col).alias("label"))


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
