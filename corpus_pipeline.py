"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages but the last preserve their input columns, regardless of column names. Empty input produces
empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from firmscore.llm import queries
from firmscore.llm.jaccard import JaccardJoin
from firmscore.llm.mixing import TemperatureMix
from firmscore.llm.packing import pack_pieces
from firmscore.llm.rows import read_table
from firmscore.llm.secret_scan import redact_secrets
from firmscore.sources.workspace import ScratchFolder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier. Null text is treated as empty."""
    return docs.filter(
        queries.fit_quality_classifier(docs, sf_dir).score() >= queries.SCORE_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts with no words are not clustered."""
    return JaccardJoin().keep_one_of_each(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`, without dropping any documents."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row per sampled copy."""
    nested = docs.select("doc_id", "source", "text", struct("*").alias("row"))
    return TemperatureMix().apply(nested).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and pack its chunks, with their token `ids`, into sequences."""
    return pack_pieces(queries.tokenize_with_checksums(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", drop_near_copies),
    ("secret_scan", redact),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each to Parquet in the shared folder."""
    scratch = ScratchFolder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, sf_dir))
        scratch.keep_only(docs)
    return docs
