"""Exact Jaccard similarity self-join on word shingles, using a size-aware heavy-light join.

Each set is sorted by ascending shingle frequency. Two similar sets must then share at least c
shingles in their prefixes (prefix filtering), which reduces the join to an overlap join on the
prefixes. The overlap join follows Deng, Tao and Li, "Overlap set similarity joins with theoretical
guarantees" (2018):

- Small (light) sets enumerate the c-subsets of their prefix and are joined on equal subsets.
- Large (heavy) sets scan the posting lists of their prefix and count the matches with each set.
- The size boundary between light and heavy is chosen to minimize the estimated cost.

Positional and bit-sketch filters prune most pairs during the join. The remaining candidates are
verified against the full sets.

A large group of near-duplicates has too many pairs to enumerate. When computing components, sets in
a hot posting list are therefore first compared only with that list's centre set. Sets connected
this way form a preliminary cluster (the `clan` column). The join skips pairs within a cluster,
since they cannot change the components.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from firmscore.llm.rows import select_id_and_text, deduplicate_by_id
from firmscore.llm.shingles import (
    min_symmetric_difference,
    min_required_overlap,
    build_shingle_sets,
)
from firmscore.operators.components import connected_components
from firmscore.operators.joins import join_many_to_one
from firmscore.sources.workspace import ScratchFolder, frugal_scratch, materialize

logger = logging.getLogger(__name__)

# Maximum number of hot posting list centres that a set is compared with before the join.
_CENTRES_PER_SET = 3

# Cost estimates are aggregated into log-scale size buckets, with this many per doubling.
_SIZE_BUCKETS_PER_DOUBLING = 4

# Set-level columns carried on every posting.
_SET_COLUMNS = ("set_id", "size", "sketch", "clan")


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    A document's set contains the distinct n-grams of `shingle_words` words in its full text, with
    ASCII letters lowercased. A shorter text yields a single shingle. Null text or text without
    words yields an empty set and matches nothing. Rows with a null `doc_id` are dropped, rows are
    deduplicated by `doc_id` (see `deduplicate_by_id`), and other columns are ignored. Empty input
    produces empty output.

    `subset_size` is c, and a posting list with more than `crowded_above` sets is considered hot.
    Both settings affect performance only, never the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    subset_size: int = 2
    crowded_above: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.subset_size) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and the sizes must be positive"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and the smallest id in its component."""
        with frugal_scratch(documents.sparkSession, "jaccard") as scratch:
            members, sets = self._sets(documents, scratch)
            postings = scratch.materialize(self._prefix_entries(sets))
            clusters = _find_components(
                self._verify(self._pairs_with_centres(postings), sets), "clan"
            )
            postings = _join_component_labels(postings, clusters, "clan")
            links = self._verify(self._candidates(postings, scratch), sets)

            edges = links.select("left_id", "right_id").union(clusters)
            components = _find_components(edges, "component")
            min_ids = components.groupBy("component").agg(
                F.min("set_id").alias("component_id")
            )
            labels = join_many_to_one(components, min_ids, "component").drop(
                "component"
            )
            return materialize(
                _join_component_labels(members, labels, "component_id").drop("set_id"),
                "near-copies",
            )

    def links(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all links between distinct sets, and the document-to-set mapping.

        The links have `left_id`, `right_id` and `similarity`, with `left_id` < `right_id`. The
        mapping has `doc_id`, `n_shingles` and `set_id`. A group of n near-duplicates produces about
        n^2 / 2 links, so prefer `components` unless the individual links are needed.
        """
        with frugal_scratch(documents.sparkSession, "jaccard") as scratch:
            members, sets = self._sets(documents, scratch)
            postings = scratch.materialize(self._prefix_entries(sets))
            pairs = self._candidates(
                postings.withColumn("clan", col("set_id")), scratch
            )
            return materialize(self._verify(pairs, sets), "links"), materialize(
                members, "members"
            )

    def keep_one_of_each(self, documents: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping the full row with the smallest `doc_id` per component."""
        documents = deduplicate_by_id(documents, "doc_id")
        duplicate_ids = (
            self.components(documents).filter("doc_id != component_id").select("doc_id")
        )
        deduplicated = documents.join(
            duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"
        )
        return deduplicated.to(documents.schema)

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _sets(
        self, documents: DataFrame, scratch: ScratchFolder
    ) -> tuple[DataFrame, DataFrame]:
        texts = deduplicate_by_id(select_id_and_text(documents), "doc_id")
        return build_shingle_sets(texts, self.shingle_words, self._ratio, scratch)

    def _prefix_entries(self, sets: DataFrame) -> DataFrame:
        """Build the inverted index, with one posting per `shingle` in each set's prefix.

        If a shingle is among the first c that two sets share, the number of shingles after it
        bounds their overlap, and therefore the size of the other set. The `reach` column holds
        this upper bound on size.
        """
        numerator, denominator = self._ratio.as_integer_ratio()
        prefix_length = (
            F.size("shingles")
            - min_required_overlap("size", self._ratio)
            + self.subset_size
        )
        max_overlap = f"least(size, n_shared - place + {self.subset_size - 1})"
        max_match_size = expr(
            f"{max_overlap} * {numerator + denominator} div {numerator} - size"
        )
        postings = sets.select(
            "set_id",
            "size",
            "sketch",
            F.size("shingles").alias("n_shared"),
            posexplode(F.slice("shingles", 1, prefix_length.cast("int"))).alias(
                "place", "shingle"
            ),
        ).select(
            "shingle",
            "set_id",
            "size",
            "sketch",
            "place",
            max_match_size.alias("reach"),
        )
        shingle_stats = (
            postings.groupBy("shingle")
            .agg(count("*").alias("n_listed"), F.min("size").alias("smallest"))
            .filter("n_listed > 1")
        )
        shared_postings = join_many_to_one(postings, shingle_stats, "shingle")
        return shared_postings.filter("reach >= smallest").drop("smallest")

    def _pairs_with_centres(self, postings: DataFrame) -> DataFrame:
        """Pair each set in a hot posting list with the centres it shares the most lists with.

        A list's centre is the set with the highest ratio of `reach` to size. It has the fewest rare
        shingles, as the original of many edited copies would.
        """
        hot_postings = postings.filter(col("n_listed") > self.crowded_above)
        centre_id = F.min(struct(col("size") / col("reach"), "set_id"))["set_id"]
        centres = hot_postings.groupBy("shingle").agg(centre_id.alias("right_id"))
        rank_window = Window.partitionBy("left_id").orderBy(desc("count"), "right_id")
        return (
            join_many_to_one(hot_postings, centres, "shingle")
            .filter("set_id != right_id")
            .groupBy(col("set_id").alias("left_id"), "right_id")
            .count()
            .withColumn("choice", row_number().over(rank_window))
            .filter(col("choice") <= _CENTRES_PER_SET)
            .select("left_id", "right_id")
        )

    def _candidates(self, postings: DataFrame, scratch: ScratchFolder) -> DataFrame:
        """Return the pairs of sets from different clusters whose prefixes share c shingles."""
        postings = scratch.materialize(_filter_multi_cluster_postings(postings))
        boundary = cheapest_boundary(self._costs_by_size(postings))
        logger.info(
            "sets of up to %d shingles enumerate subsets; larger ones scan lists",
            boundary,
        )
        # Subset enumeration misses matches on fewer than c shingles, so treat those sets as heavy.
        is_light = (col("size") <= boundary) & (
            min_required_overlap("size", self._ratio) >= self.subset_size
        )
        light = postings.filter(is_light)
        heavy = postings.filter(~is_light)

        subsets = self._subsets(light)
        light_pairs = (
            self._meetings(subsets, subsets, "subset").drop("larger").distinct()
        )
        min_matches = least(
            lit(self.subset_size), min_required_overlap("larger", self._ratio)
        )
        heavy_pairs = (
            self._meetings(heavy, postings, "shingle")
            .union(self._meetings(light, heavy, "shingle"))
            .groupBy("left_id", "right_id", "larger")
            .count()
            .filter(col("count") >= min_matches)
        )
        return scratch.materialize(
            light_pairs.union(heavy_pairs.select("left_id", "right_id"))
        )

    def _meetings(
        self, probe_df: DataFrame, index_df: DataFrame, key: str
    ) -> DataFrame:
        """Join on `key`, returning a row per cross-cluster match that passes the pruning filters.

        At least one set in each pair must be outside the posting list's largest cluster. Only those
        sets are on the probe side, so the largest cluster is never joined with itself.
        """
        left = probe_df.filter("is_outsider").select(
            key, struct(*_SET_COLUMNS, "reach").alias("one")
        )
        right = index_df.select(
            key, struct(*_SET_COLUMNS, "reach", "is_outsider").alias("other")
        )
        numerator, denominator = self._ratio.as_integer_ratio()
        min_difference = min_symmetric_difference(
            col("one.sketch"), col("other.sketch")
        )
        total_size = col("one.size") + col("other.size")
        return (
            left.join(right, key)
            .filter("one.clan != other.clan")
            .filter("one.set_id < other.set_id OR NOT other.is_outsider")
            .filter("one.size <= other.reach AND other.size <= one.reach")
            .filter(
                min_difference * (denominator + numerator)
                <= total_size * (denominator - numerator)
            )
            .select(
                least("one.set_id", "other.set_id").alias("left_id"),
                greatest("one.set_id", "other.set_id").alias("right_id"),
                greatest("one.size", "other.size").alias("larger"),
            )
        )

    def _costs_by_size(self, postings: DataFrame) -> list[tuple[int, float, float]]:
        """Collect the maximum size, subset count and number of postings to scan per size bucket.

        Buckets grow geometrically, so at most about a hundred rows are collected.
        """
        n_subsets = math.prod(
            (col("n_entries") - i) / (i + 1) for i in range(self.subset_size)
        )
        return (
            postings.groupBy("set_id", "size")
            .agg(count("*").alias("n_entries"), F.sum("n_rivals").alias("n_scanned"))
            .groupBy(
                floor(log2("size") * _SIZE_BUCKETS_PER_DOUBLING).alias("size_class")
            )
            .agg(
                F.max("size"), F.sum(n_subsets), F.sum(col("n_scanned").cast("double"))
            )
            .drop("size_class")
            .collect()
        )

    def _subsets(self, postings: DataFrame) -> DataFrame:
        """Hash each c-subset of a set's postings as `subset`, with its last posting's metadata."""
        posting = struct("place", "shingle", "reach", "is_outsider")
        subsets = (
            postings.groupBy(*_SET_COLUMNS)
            .agg(sort_array(collect_list(posting)).alias("entries"))
            .filter(F.size("entries") >= self.subset_size)
            .withColumns({"last": lit(-1), "subset": lit(0)})
        )
        last_posting = col("entries")[col("last")]
        for n_remaining in range(self.subset_size, 0, -1):
            next_indices = sequence(col("last") + 1, F.size("entries") - n_remaining)
            subsets = subsets.withColumn("last", explode(next_indices))
            subsets = subsets.withColumn(
                "subset", xxhash64("subset", last_posting["shingle"])
            )
        metadata_columns = (
            last_posting[name].alias(name) for name in ("reach", "is_outsider")
        )
        return subsets.select("subset", *_SET_COLUMNS, *metadata_columns)

    def _verify(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with their exact `similarity`."""
        for side in ("left", "right"):
            side_sets = sets.drop("sketch").toDF(
                f"{side}_id", f"{side}_size", f"{side}_shingles"
            )
            pairs = join_many_to_one(pairs, side_sets, f"{side}_id")
        numerator, denominator = self._ratio.as_integer_ratio()
        overlap = F.size(array_intersect("left_shingles", "right_shingles")).cast(
            "long"
        )
        total_size = col("left_size") + col("right_size")
        return pairs.filter(
            overlap * (numerator + denominator) >= total_size * numerator
        ).select(
            "left_id",
            "right_id",
            (overlap / (total_size - overlap)).alias("similarity"),
        )


def cheapest_boundary(costs: Iterable[tuple[int, float, float]]) -> int:
    """Return the largest size to treat as light, given (size, light cost, heavy cost) tuples."""
    boundary, savings, max_savings = 0, 0.0, 0.0
    for size, light_cost, heavy_cost in sorted(costs):
        savings += heavy_cost - light_cost
        if savings > max_savings:
            boundary, max_savings = size, savings
    return boundary


def _filter_multi_cluster_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings of lists that span more than one cluster.

    Adds `is_outsider`, which is true for postings outside the list's largest cluster, and
    `n_rivals`, an upper bound on the number of postings that each one is compared with.
    """
    shingle_stats = (
        postings.groupBy("shingle", "clan")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("total"), F.max(struct("count", "clan")).alias("main")
        )
        .filter("main.count < total")
    )
    outside_largest_cluster = col("clan") != col("main.clan")
    n_comparisons = col("total") - when(outside_largest_cluster, 1).otherwise(
        col("main.count")
    )
    return (
        join_many_to_one(postings, shingle_stats, "shingle")
        .withColumns(
            {"is_outsider": outside_largest_cluster, "n_rivals": n_comparisons}
        )
        .drop("n_listed", "total", "main")
    )


def _find_components(edges: DataFrame, name: str) -> DataFrame:
    return connected_components(edges, "left_id", "right_id").toDF("set_id", name)


def _join_component_labels(rows: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """Left-join column `name` from `labels` on `set_id`, defaulting to the set's own id."""
    labelled = join_many_to_one(rows, labels, "set_id", "left")
    return labelled.withColumn(name, coalesce(name, "set_id"))
