"""Find duplicate fingerprints in a corpus and report them per document.

There is roughly one fingerprint per word, so they are shuffled in packets of many per row, which
takes a third of the bytes of individual rows. They are grouped twice: by fingerprint to detect
duplicates, then by document to report them.

Each task first marks duplicates locally. Only the first occurrence of a fingerprint is sent to
that fingerprint's group, so even a passage found in a third of all documents causes no skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id

from firmscore.llm.arrays import iter_chunks, list_offsets, reduce_lists, find_runs
from firmscore.llm.rows import limit_arrow_batch_size
from firmscore.llm.words import CHUNK_BYTES, splitmix64
from firmscore.sources.workspace import ScratchFolder

OCCURRENCE_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("doc_id", "<i8"), ("position", "<i4"), ("state", "i1")]
)

# Occurrence states: no known duplicate, the first of several, or a later duplicate.
# A NOTE is a metadata record. It is never compared and only passes two numbers to `by_document`.
ALONE, FIRST, LATER, NOTE = range(4)

# Approximate number of occurrences a task holds in memory at once.
GROUP_SIZE = 750_000

# Maximum packets per chunk. Beyond this, packets would be too small to reduce the shuffle size.
FAN_OUT = 8192

_PACKET_SCHEMA = "address long, size long, n_notes long, occurrences binary"
_CODEC = "zstd"
_BYTES_PER_WORD = 6

Batches = Iterator[pa.RecordBatch]
Partitioner = Callable[[np.ndarray], np.ndarray]


def occurrences(fingerprints, doc_ids, positions=0, state: int = ALONE) -> np.ndarray:
    """Build a structured array of `OCCURRENCE_DTYPE` from the given columns."""
    records = np.empty(len(doc_ids), OCCURRENCE_DTYPE)
    for name, values in zip(
        OCCURRENCE_DTYPE.names, (fingerprints, doc_ids, positions, state)
    ):
        records[name] = values
    return records


@dataclass(frozen=True)
class RepeatCandidates:
    """An intermediate table of `NOTE` records and occurrences of duplicated fingerprints."""

    packets: DataFrame
    hops: list[int]
    n_repeated: int
    n_notes: int

    @classmethod
    def find(
        cls,
        texts: DataFrame,
        extract: Callable[[pa.RecordBatch], np.ndarray],
        scratch: ScratchFolder,
    ) -> RepeatCandidates:
        """Apply `extract` to chunks of `texts` and find duplicates. `doc_id` must be unique."""
        limit_arrow_batch_size(texts.sparkSession)
        n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        stages = _plan_shuffle_stages(texts.sparkSession, n_bytes // _BYTES_PER_WORD)

        def build_packets(batches: Batches) -> Batches:
            for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
                yield _serialise_packets(
                    _mark_duplicates(extract(chunk)),
                    _partition_by_fingerprint,
                    stages[0],
                )

        # Sort so that a retried task produces the same chunks and packets.
        packets = texts.sortWithinPartitions("doc_id").mapInArrow(
            build_packets, _PACKET_SCHEMA
        )
        return cls._among(packets, stages, scratch)

    def find_next(
        self, derive: Callable[[np.ndarray], np.ndarray], scratch: ScratchFolder
    ) -> RepeatCandidates:
        """Apply `derive` to these occurrences, grouped as in `by_document`, and find duplicates."""
        stages = _plan_shuffle_stages(
            self.packets.sparkSession, self.n_repeated + self.n_notes
        )

        def build_packets(repeated: np.ndarray) -> pa.Table:
            return pa.table(
                _serialise_packets(
                    _mark_duplicates(derive(repeated)),
                    _partition_by_fingerprint,
                    stages[0],
                )
            )

        return self._among(
            self.by_document(build_packets, _PACKET_SCHEMA), stages, scratch
        )

    def by_document(
        self, func: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to batches of whole documents' occurrences, each sorted by position."""

        def process_group(packets: pa.Table) -> pa.Table:
            repeated = _deserialise_packets(packets)
            doc_indices = np.asarray(
                pa.array(repeated["doc_id"]).dictionary_encode().indices
            )
            sort_keys = (doc_indices.astype(np.int64) << 32) + repeated["position"]
            return func(repeated.take(np.argsort(sort_keys)))

        return _shuffle_packets(
            self.packets, _partition_by_document, self.hops
        ).applyInArrow(process_group, schema)

    @classmethod
    def _among(
        cls, input_packets: DataFrame, stages: list[int], scratch: ScratchFolder
    ) -> RepeatCandidates:
        def find_duplicates(packets: pa.Table) -> pa.Table:
            marked = _mark_duplicates(_deserialise_packets(packets))
            repeated = marked.compress(marked["state"] != ALONE)
            return pa.table(
                _serialise_packets(repeated, _partition_by_document, stages[0])
            )

        candidates = _shuffle_packets(
            input_packets, _partition_by_fingerprint, stages
        ).applyInArrow(find_duplicates, _PACKET_SCHEMA)
        packets = scratch.materialize(candidates)
        n_occurrences, n_notes = (
            packets.agg(F.sum("size"), F.sum("n_notes")).fillna(0).first()
        )
        return cls(packets, stages, n_occurrences - n_notes, n_notes)


def _mark_duplicates(found: np.ndarray) -> np.ndarray:
    """Mark duplicate fingerprints in place, considering only `ALONE` and `FIRST` occurrences."""
    unresolved = np.flatnonzero(found["state"] <= FIRST)
    fingerprints = found["fingerprint"][unresolved]
    order = np.argsort(fingerprints)
    _, sizes = find_runs(fingerprints[order])
    duplicates = unresolved[order[np.repeat(sizes > 1, sizes)]]
    sizes = sizes[sizes > 1]

    starts = list_offsets(sizes)[:-1]
    is_first = np.ones(len(duplicates), bool)
    for field in ("doc_id", "position"):
        values = np.where(
            is_first, found[field][duplicates], np.iinfo(OCCURRENCE_DTYPE[field]).max
        )
        is_first &= values == np.repeat(np.minimum.reduceat(values, starts), sizes)
    found["state"][duplicates] = np.where(is_first, FIRST, LATER)
    return found


def _partition_by_document(found: np.ndarray) -> np.ndarray:
    """Hash `doc_id` in blocks of 64 consecutive ids, so that packets compress better."""
    return splitmix64(found["doc_id"] >> 6)


def _partition_by_fingerprint(found: np.ndarray) -> np.ndarray:
    """Partition by fingerprint, or by document for `LATER` and `NOTE`, which need no comparison."""
    return np.where(
        found["state"] <= FIRST, found["fingerprint"], _partition_by_document(found)
    )


def _plan_shuffle_stages(spark: SparkSession, n_occurrences: int) -> list[int]:
    """Return the group count for each stage. Final groups fit in a task and keep the cores busy."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_occurrences // 50_000 + 1
    )
    stages = [max(math.ceil(n_occurrences / GROUP_SIZE), parallelism)]
    while stages[0] > FAN_OUT:
        stages.insert(0, math.ceil(stages[0] / FAN_OUT))
    return stages


def _shuffle_packets(
    packets: DataFrame, partitioner: Partitioner, stages: list[int]
) -> GroupedData:
    """Group packets by `address`, splitting them further at each stage after the first."""
    for n_groups in stages[1:]:

        def split_packets(batches: Batches, n_groups: int = n_groups) -> Batches:
            for chunk in iter_chunks(
                batches, "occurrences", GROUP_SIZE * OCCURRENCE_DTYPE.itemsize
            ):
                yield _serialise_packets(
                    _deserialise_packets(chunk), partitioner, n_groups
                )

        # Salt by source partition id so that partitioning is deterministic across task retries.
        salted = packets.withColumn("salt", spark_partition_id() % FAN_OUT)
        shuffled = salted.repartition("address", "salt")
        packets = shuffled.sortWithinPartitions("address").mapInArrow(
            split_packets, _PACKET_SCHEMA
        )
    return packets.groupBy("address")


def _serialise_packets(
    found: np.ndarray, partitioner: Partitioner, n_groups: int
) -> pa.RecordBatch:
    """Split occurrences into `n_groups` equal hash ranges, with one packet per non-empty range.

    Packets use byte-stream-split encoding (the first byte of every occurrence, then the second,
    and so on), which compresses to half the size.
    """
    hashes = partitioner(found)
    order = np.argsort(hashes)
    addresses = (((hashes[order] >> 32) * np.uint64(n_groups)) >> 32).astype(np.int64)
    found = found.take(order)
    rows = found.view(np.uint8).reshape(-1, OCCURRENCE_DTYPE.itemsize)
    starts, sizes = find_runs(addresses)
    codec = pa.Codec(_CODEC)
    packets = [
        codec.compress(rows[start : start + size].T.ravel(), asbytes=True)
        for start, size in zip(starts, sizes)
    ]
    return pa.record_batch(
        {
            "address": addresses[starts],
            "size": sizes,
            "n_notes": reduce_lists(np.add, found["state"] == NOTE, sizes),
            "occurrences": pa.array(packets, pa.binary()),
        }
    )


def _deserialise_packets(packets: pa.Table | pa.RecordBatch) -> np.ndarray:
    codec = pa.Codec(_CODEC)
    offsets = list_offsets(np.asarray(packets["size"]))
    rows = np.empty((offsets[-1], OCCURRENCE_DTYPE.itemsize), np.uint8)
    for packet, part in zip(packets["occurrences"], np.split(rows, offsets[1:-1])):
        byte_streams = np.frombuffer(
            codec.decompress(packet.as_buffer(), part.size), np.uint8
        )
        part[:] = byte_streams.reshape(OCCURRENCE_DTYPE.itemsize, -1).T
    return rows.view(OCCURRENCE_DTYPE).ravel()
