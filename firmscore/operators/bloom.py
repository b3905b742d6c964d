"""A Bloom filter backed by a broadcast table, used to prefilter rows before a shuffle."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, isnotnull, when

from firmscore.sources.workspace import materialize


@dataclass(frozen=True)
class BloomFilter:
    """A key membership filter with no false negatives. False positives increase as it fills.

    Each key sets three `bits` in one 64-bit `word`. The `words` table stores those words.
    """

    words: DataFrame
    word: Column
    bits: Column

    @classmethod
    def of(cls, keys: DataFrame, n_words: int) -> BloomFilter:
        """Build a filter from `keys`. DataFrames to filter must use the same key column names."""
        hash_expr = f"xxhash64({', '.join(f'`{name}`' for name in keys.columns)})"
        word_index = expr(f"pmod(shiftright({hash_expr}, 18), {n_words})")
        bit_positions = [
            f"int(shiftright({hash_expr}, {shift}) & 63)" for shift in (0, 6, 12)
        ]
        bitmask = expr(
            " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        )
        return cls(
            keys.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits")),
            word_index,
            bitmask,
        )

    def materialized(self) -> BloomFilter:
        """Return a materialized copy of the filter that can be reused without recomputation."""
        return replace(self, words=materialize(self.words, "bloom-filter"))

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return df.join(broadcast(self.words), self._passes(), "left_semi")

    def blank_others(self, df: DataFrame, columns: Iterable[str]) -> DataFrame:
        """Return all rows, setting `columns` to null in those that do not match the filter."""
        joined = df.join(broadcast(self.words), self._passes(), "left")
        masked_cols = {name: when(isnotnull("_word"), col(name)) for name in columns}
        return joined.withColumns(masked_cols).select(*df.columns)

    def _passes(self) -> Column:
        return (self.word == col("_word")) & (
            self.bits.bitwiseAND(col("_bits")) == self.bits
        )
