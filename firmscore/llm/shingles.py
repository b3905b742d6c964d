"""Build and prune document shingle sets for the similarity join.

Most shingles occur in only one document, and most documents consist of such shingles. Both are
pruned here, and identical sets are deduplicated, so the downstream join sees only near-duplicate
candidates. Shingles are represented by 64-bit fingerprints.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    sort_array,
    struct,
)

from firmscore.llm.arrays import list_offsets, find_runs, to_list_array
from firmscore.llm.repeats import NOTE, RepeatCandidates, occurrences
from firmscore.llm.words import combine_hashes, split_words
from firmscore.operators.joins import join_many_to_one
from firmscore.sources.workspace import ScratchFolder

_SHARED_SHINGLES_SCHEMA = "doc_id long, size long, digest string, shingles array<long>"
_SKETCH_WORDS = 4


def build_shingle_sets(
    texts: DataFrame, length: int, threshold: Fraction, scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame]:
    """Return a document-to-set mapping and the distinct sets that may reach `threshold` similarity.

    The first table has `doc_id`, `n_shingles` and `set_id` (the smallest id with the same non-empty
    set). The second has `set_id`, `size`, the `shingles` shared with other sets (in a global order,
    rarest first), and a `sketch` for `min_symmetric_difference`.
    """
    shared = RepeatCandidates.find(
        texts, partial(_extract_distinct_shingles, length), scratch
    )
    collect_shared = partial(_collect_shared_shingles, threshold)
    documents = scratch.materialize(
        shared.by_document(collect_shared, _SHARED_SHINGLES_SCHEMA)
    )
    scratch.keep_only(documents)
    sets = scratch.materialize(
        documents.filter("size(shingles) > 0")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("set_id"), any_value("shingles").alias("shingles"))
    )
    members = join_many_to_one(
        documents, sets.select("digest", "set_id"), "digest", "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("set_id", "doc_id").alias("set_id"),
    )
    return members, scratch.materialize(_sort_shingles_by_frequency(sets, threshold))


def min_required_overlap(size: str, threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set of this size must share to reach `threshold`."""
    numerator, denominator = threshold.as_integer_ratio()
    return expr(f"({size} * {numerator} + {denominator - 1}) div {denominator}")


def min_symmetric_difference(left: Column, right: Column) -> Column:
    """Return a lower bound on the size of two sets' symmetric difference, given their sketches.

    A sketch counts the shingles unique to its set. Every other shingle flips one bit of a bitmap,
    so each differing bit implies one more shingle in the difference (Sandes, Teodoro and Melo,
    "Bitmap filter", 2020).
    """
    fields = (f"bits_{word}" for word in range(_SKETCH_WORDS))
    hamming_distance = sum(
        bit_count(left[field].bitwiseXOR(right[field])) for field in fields
    )
    return left["n_own"] + right["n_own"] + hamming_distance


def _sort_shingles_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    entries = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    shared = entries.groupBy("shingle").count().filter("count > 1")
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    bit_mask = "shiftleft(1L, int(shingle & 63))"
    bitmap_words = (
        expr(
            f"bit_xor(if(pmod(shingle >> 6, {_SKETCH_WORDS}) = {n}, {bit_mask}, 0)) AS bits_{n}"
        )
        for n in range(_SKETCH_WORDS)
    )
    sketch = struct((col("size") - F.count("*")).alias("n_own"), *bitmap_words)
    return (
        join_many_to_one(entries, shared, "shingle")
        # Repartition first, as map-side aggregation would not reduce the shuffle size.
        .repartition("set_id")
        .groupBy("set_id", "size")
        .agg(sorted_shingles.alias("shingles"), sketch.alias("sketch"))
        .filter(F.size("shingles") >= min_required_overlap("size", threshold))
    )


def _extract_distinct_shingles(length: int, chunk: pa.RecordBatch) -> np.ndarray:
    """Return each document's distinct shingles and a `NOTE` record with their count."""
    doc_ids = np.asarray(chunk["doc_id"])
    windows = split_words(pc.ascii_lower(chunk["text"])).windows(
        length, keep_short=True
    )
    dedup_keys = combine_hashes(windows.texts, windows.fingerprints)
    order = np.argsort(dedup_keys)
    distinct = order[find_runs(dedup_keys[order])[0]]
    text_indices = windows.texts[distinct]
    sizes = np.bincount(text_indices, minlength=len(doc_ids))
    return np.concatenate(
        [
            occurrences(windows.fingerprints[distinct], doc_ids[text_indices]),
            occurrences(0, doc_ids, sizes, NOTE),
        ]
    )


def _collect_shared_shingles(threshold: Fraction, repeated: np.ndarray) -> pa.Table:
    """Collect each document's shared shingles, or none if there are too few to reach `threshold`.

    Two documents get the same `digest` if and only if their sets are equal and non-empty.
    """
    is_note = repeated["state"] == NOTE
    doc_ids = repeated["doc_id"][is_note]
    sizes = repeated["position"][is_note].astype(np.int64)
    counts = find_runs(repeated["doc_id"])[1] - 1
    is_candidate = counts * threshold.denominator >= sizes * threshold.numerator
    shingles = repeated["fingerprint"][~is_note][np.repeat(is_candidate, counts)].view(
        np.int64
    )
    counts = counts * is_candidate
    digests = [
        (
            xxhash.xxh3_128_hexdigest(np.sort(shingles[start : start + size]))
            if 0 < size == count
            else str(doc_id)
        )
        for doc_id, size, count, start in zip(
            doc_ids, sizes, counts, list_offsets(counts)
        )
    ]
    shingle_lists = to_list_array(shingles, counts)
    return pa.table(
        {"doc_id": doc_ids, "size": sizes, "digest": digests, "shingles": shingle_lists}
    )
