"""Temperature-based source mixing, using only DataFrame operations.

A source with a fraction p of all tokens gets a weight proportional to p raised to an exponent. An
exponent of 1 keeps the natural distribution, and 0 weights all sources equally. Lowering the
exponent increases both the entropy of the weights and the number of epochs of the smallest source,
so bisection finds where either the entropy target or the epoch limit is reached.

Each source then fills its share of the token budget epoch by epoch. Its documents are hashed into
blocks, the blocks are reshuffled for every epoch, and the last epoch is truncated when the budget
is exhausted. Sources are only ordered at the block level, so a source can be of any size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from firmscore.llm.rows import WORD_PATTERN, text_or_empty, flatten_struct
from firmscore.operators.ranking import ROWS_BEFORE, with_rows_before
from firmscore.sources.workspace import ScratchFolder, materialize

# Each pass over the sources evaluates all possible midpoints for this many bisection steps.
_HALVINGS_PER_PASS = 4
_PASSES = 6


@dataclass(frozen=True)
class TemperatureMix:
    """Reweights sources just enough to reach `target_entropy`, or as far as `max_epochs` allows.

    `target_entropy` is a fraction of the entropy of uniform weights. No document is sampled more
    than ceil(`max_epochs`) times. `budget` is the target token count and defaults to that of the
    input. A budget larger than `max_epochs` passes over the whole input raises a ValueError.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 100_000
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            not 0 <= self.target_entropy <= 1
            or min(self.max_epochs, self.block_tokens) <= 0
        ):
            raise ValueError(
                "the entropy must lie in [0, 1], and the limits must be positive"
            )

    def apply(
        self, documents: DataFrame, token_count: Column | None = None
    ) -> DataFrame:
        """Return one row each time a document is sampled, adding a 0-based `epoch` and `position`.

        Positions lie in [0, 1). Sorting by position interleaves the sources block by block, so any
        long contiguous range matches the mixing weights. Each source is within half a document of
        its share of the budget.

        `token_count` is the document size and defaults to the word count plus one end-of-document
        token; null or smaller values are treated as 1. A null `source` is treated as a separate
        source. Rows with the same source and `doc_id` (including null) are sampled together. Input
        columns are preserved, except that existing `epoch` and `position` columns are overwritten.
        Empty input produces empty output, and the result does not depend on row order.
        """
        token_count = (
            regexp_count(text_or_empty(), lit(WORD_PATTERN)) + 1
            if token_count is None
            else token_count
        )
        keyed = documents.select(
            struct("*").alias("document"),
            to_json(array("source")).alias("source"),
            xxhash64(lit(self.seed), "doc_id").alias("draw"),
            greatest(token_count.cast("long"), lit(1)).alias("tokens"),
        )
        with ScratchFolder(documents.sparkSession, "mixing") as scratch:
            doc_sizes = scratch.materialize(keyed.drop("document"))
            source_totals = scratch.materialize(_sum_tokens(doc_sizes, "source"))
            sources = materialize(
                self._schedule(self.weights(source_totals)), "sources"
            )
            blocks = materialize(
                self._last_epoch(_assign_source_blocks(doc_sizes, sources), sources),
                "blocks",
            )

        n_samples = col("full_epochs") + expr(
            "coalesce(draw <= last_draw, false)"
        ).cast("int")
        samples = (
            _assign_source_blocks(keyed.drop("tokens"), sources)
            .join(blocks, ["source", "block"])
            .filter(n_samples > 0)
            .withColumn("epoch", explode(sequence(lit(0), n_samples - 1)))
        )
        in_last_epoch = col("epoch") == col("full_epochs")
        epoch_offset = when(in_last_epoch, col("last_turn")).otherwise(
            self._turn("epoch")
        )
        positioned = samples.withColumn(
            "position", (col("epoch") + epoch_offset) / col("epochs")
        )
        return flatten_struct(positioned, "document", "epoch", "position")

    def weights(self, source_totals: DataFrame) -> DataFrame:
        """Add `exponent`, `weight` and `epochs` columns to the per-source `tokens` totals."""
        n_sources, n_tokens = source_totals.agg(count("*"), F.sum("tokens")).first()
        budget = (n_tokens or 0) if self.budget is None else self.budget
        if n_sources and budget > self.max_epochs * n_tokens:
            raise ValueError(
                f"{self.max_epochs} epochs of {n_tokens} tokens cannot give {budget}"
            )
        exponent = (
            self._exponent(source_totals, n_sources, budget) if n_sources > 1 else 1.0
        )
        raw_weight = F.pow("tokens", lit(exponent))
        total_weight = source_totals.agg(F.sum(raw_weight)).first()[0] or 1.0
        # Round so that integer epoch counts stay exact regardless of the summation order.
        epochs = F.round(raw_weight / total_weight * budget / col("tokens"), 12)
        return source_totals.withColumns(
            {
                "exponent": lit(exponent),
                "weight": raw_weight / total_weight,
                "epochs": epochs,
            }
        )

    def _exponent(self, source_totals: DataFrame, n_sources: int, budget: int) -> float:
        """Bisect for the largest exponent that reaches the entropy target or the epoch limit."""

        def build_stop_conditions(exponent: float) -> Column:
            raw_weight = F.pow("tokens", lit(exponent))
            total_weight = F.sum(raw_weight)
            entropy = (
                log(total_weight) - F.sum(raw_weight * log(raw_weight)) / total_weight
            )
            epochs = F.max(raw_weight / col("tokens")) / total_weight * budget
            return struct(
                (entropy >= self.target_entropy * math.log(n_sources) - 1e-12).alias(
                    "target"
                ),
                (epochs > self.max_epochs).alias("limit"),
            )

        low, high, n_steps = 0.0, 1.0, 2**_HALVINGS_PER_PASS
        for _ in range(_PASSES):
            exponents = [
                low + (high - low) * step / n_steps for step in range(n_steps + 1)
            ]
            stop_flags = source_totals.agg(
                *map(build_stop_conditions, exponents)
            ).first()
            if any(stop_flags[-1]):
                return high
            low_index, high_index = 0, n_steps
            while high_index - low_index > 1:
                mid = (low_index + high_index) // 2
                low_index, high_index = (
                    (mid, high_index) if any(stop_flags[mid]) else (low_index, mid)
                )
            low, high = exponents[low_index], exponents[high_index]
        return high if stop_flags[low_index].limit else low

    def _schedule(self, weights: DataFrame) -> DataFrame:
        return weights.select(
            "source",
            "epochs",
            col("tokens").alias("source_tokens"),
            floor("epochs").cast("int").alias("full_epochs"),
            ceil(col("tokens") / self.block_tokens).alias("n_blocks"),
        )

    def _turn(self, epoch_column: str) -> Column:
        """Return a pseudorandom sort key in [0, 1) that shuffles the blocks within an epoch."""
        block_hash = xxhash64(lit(self.seed), "source", epoch_column, "block")
        return shiftrightunsigned(block_hash, 11) / 2.0**53

    def _last_epoch(self, doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
        """Compute each block's offset in the last epoch and its largest `draw` within budget."""
        blocks = _sum_tokens(doc_sizes, "source", "block").join(sources, "source")
        sort_key = struct(self._turn("full_epochs"), "block")
        last_epoch_budget = (col("epochs") - col("full_epochs")) * col("source_tokens")
        shuffled_blocks = with_rows_before(
            blocks, sort_key, "tokens", ["source"]
        ).select(
            "source",
            "block",
            (last_epoch_budget - col(ROWS_BEFORE)).alias("left"),
            (col(ROWS_BEFORE) / col("source_tokens")).alias("last_turn"),
        )
        cumulative_tokens = F.sum("tokens").over(
            Window.partitionBy("source", "block").orderBy("draw")
        )
        return (
            _sum_tokens(doc_sizes, "source", "block", "draw")
            .withColumn("middle", cumulative_tokens - col("tokens") / 2)
            .join(shuffled_blocks, ["source", "block"])
            .groupBy("source", "block", "last_turn")
            .agg(
                F.max(when(col("middle") <= col("left"), col("draw"))).alias(
                    "last_draw"
                )
            )
        )


def _assign_source_blocks(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each row with its source's schedule and assign it to a `block`.

    Spark knows the size of `sources`, so it broadcasts the table if it is small and otherwise
    splits skewed partitions.
    """
    return df.join(sources, "source").withColumn("block", pmod("draw", "n_blocks"))


def _sum_tokens(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("tokens").alias("tokens"))
