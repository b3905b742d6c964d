"""Hash-bucketed table layout for key lookups without a full table scan.

Rows are assigned a bucket ID, partitioned into directories based on it, and sorted by it within
each file. A bucket filter then lets Spark prune partitions and skip Parquet row groups and pages.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count, expr, lit, pmod, xxhash64

from firmscore.operators.bloom import BloomFilter
from firmscore.operators.joins import MAX_BROADCAST_BYTES, estimate_total_bytes
from firmscore.sources.workspace import ROW_GROUP_BYTES, get_input_bytes

BUCKET, FOLDER = "_bucket", "_folder"

N_BUCKETS = 16_384
INPUT_BYTES_PER_FOLDER = 256 << 20

_WRITERS_PER_FOLDER = 8
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": ROW_GROUP_BYTES,
    "parquet.page.row.count.limit": 512,
}

# Avoid small files: a lookup in an unpartitioned table reads a page from every file.
_MIN_INPUT_BYTES_PER_FILE = 2 << 20

# A longer IN list of buckets costs more in query planning than it saves in scanning.
_MAX_LISTED_BUCKETS = 2048

# The Bloom filter for large key sets is capped at 4 MB; beyond that its false positive rate rises.
_KEYS_PER_FILTER_WORD = 4
_MAX_FILTER_WORDS = 1 << 19


def write_partitioned(rows: DataFrame, path: str, columns: Sequence[str]) -> int:
    """Write partitioned Parquet bucketed by `columns` and return the number of partitions."""
    n_bytes = get_input_bytes(rows)
    if n_bytes is None:
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    else:
        n_partitions = max(1, math.ceil(n_bytes / INPUT_BYTES_PER_FOLDER))
    n_partitions = min(n_partitions, N_BUCKETS)
    (
        rows.withColumn(BUCKET, _bucket_id(columns))
        .selectExpr(
            "*",
            f"{BUCKET} % {n_partitions} AS {FOLDER}",
            f"{BUCKET} * {_WRITERS_PER_FOLDER} DIV {N_BUCKETS} AS _writer",
        )
        # Unlike repartition, rebalance lets Spark split a hot key's bucket across tasks.
        .hint("rebalance", FOLDER, "_writer")
        .drop("_writer")
        .sortWithinPartitions(FOLDER, BUCKET)
        .write.options(**_PARQUET_WRITE_OPTIONS)
        .parquet(path, partitionBy=FOLDER)
    )
    return n_partitions


def write_sorted(rows: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write unpartitioned Parquet files, each sorted by bucket of `columns`, without a shuffle."""
    if n_bytes := get_input_bytes(rows):
        rows = rows.coalesce(math.ceil(n_bytes / _MIN_INPUT_BYTES_PER_FILE))
    sorted_df = rows.withColumn(BUCKET, _bucket_id(columns)).sortWithinPartitions(
        BUCKET, *columns
    )
    sorted_df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path)


class KeySet:
    """Lookup keys for tables bucketed by `columns`, which defaults to all columns of `rows`.

    `rows` may contain duplicates and should be cheap to recompute. Key matching is null-safe.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str] | None = None):
        self.rows = rows
        self.columns = list(columns or rows.columns)

    @property
    def is_empty(self) -> bool:
        return not self._summary.buckets

    @property
    def n_rows(self) -> int:
        return self._summary.n_rows

    @property
    def is_small(self) -> bool:
        """Whether the key set is small enough to broadcast."""
        return self._summary.n_bytes <= MAX_BROADCAST_BYTES

    def prune(self, df: DataFrame, n_partitions: int = 0) -> DataFrame:
        """Filter a bucketed table scan to the keys' buckets, unless there are too many to list."""
        buckets = self._summary.buckets
        if len(buckets) > _MAX_LISTED_BUCKETS:
            return df
        if n_partitions:
            df = df.filter(
                _build_in_predicate(
                    FOLDER, {bucket % n_partitions for bucket in buckets}
                )
            )
        return df.filter(_build_in_predicate(BUCKET, set(buckets)))

    def select_from(self, rows: DataFrame) -> DataFrame:
        """Semi-join `rows` with the keys. Small key sets are broadcast to avoid a shuffle."""
        key_columns = self.rows.columns
        keys_df = self.rows.toDF(*(f"_key_{name}" for name in key_columns))
        join_condition = expr(
            " AND ".join(f"`{name}` <=> `_key_{name}`" for name in key_columns)
        )
        if self.is_small:
            return rows.join(broadcast(keys_df), join_condition, "left_semi")
        return self._candidates(rows).join(
            keys_df.distinct(), join_condition, "left_semi"
        )

    def _candidates(self, rows: DataFrame) -> DataFrame:
        """Prefilter `rows` with a Bloom filter without shuffling them; may keep false positives."""
        n_words = min(self.n_rows // _KEYS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS)
        return BloomFilter.of(self.rows, n_words).candidates(rows)

    @cached_property
    def _summary(self) -> _KeyStats:
        by_bucket = self.rows.groupBy(_bucket_id(self.columns))
        bucket_stats_df = by_bucket.agg(count("*"), estimate_total_bytes(self.rows))
        buckets, row_counts, byte_counts = (
            bucket_stats_df.toArrow().to_pydict().values()
        )
        return _KeyStats(buckets, sum(row_counts), sum(byte_counts))


class _KeyStats(NamedTuple):
    """A key set's distinct bucket IDs (at most `N_BUCKETS`), row count and total size in bytes."""

    buckets: list[int]
    n_rows: int
    n_bytes: int


def _bucket_id(columns: Sequence[str]) -> Column:
    return pmod(xxhash64(*columns), lit(N_BUCKETS)).cast("int")


def _build_in_predicate(column: str, values: set[int]) -> str:
    return f"{column} IN ({', '.join(map(str, sorted(values)))})" if values else "false"
