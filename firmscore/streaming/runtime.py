"""Shared streaming utilities: file sources, deduplication and an exactly-once sink."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from firmscore.schema import Table
from firmscore.session import with_settings
from firmscore.sources.files import Location
from firmscore.sources.store import Store
from firmscore.sources.tables import Tables
from firmscore.sources.workspace import ScratchFolder

_LAST_BATCH = "last_batch"

# Streaming state holds every distinct row, which is too much to keep on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_streams(
    spark: SparkSession,
    input_dir: str,
    tables: Iterable[Table],
    files_per_batch: int | None = None,
) -> Tables:
    """Stream each table's Parquet files from `<input_dir>/<table>` using its declared schema."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return {
        table: spark.readStream.load(
            f"{input_dir}/{table.name}", "parquet", table.schema, **options
        )
        for table in tables
    }


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears, however late.

    `dropDuplicates` shuffles every duplicate of a row to one task, whereas an aggregation combines
    them map-side first. A row is new when its earliest and latest batch timestamps are equal.
    There is no watermark, so the state holds every distinct row.
    """
    return (
        stream_df.withColumn("_batch", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


@dataclass(frozen=True)
class StoreSink:
    """A sink that writes one stream to the store at `path`, which also holds its checkpoint.

    With a trigger `interval` such as "5 minutes", the query keeps running. Without one, it
    processes the available data and stops, and the next run resumes from the checkpoint.

    `state_partitions` is the number of state store partitions and defaults to the session's shuffle
    partitions. Spark fixes it on the first run, and each partition adds overhead to every
    micro-batch. State is kept in RocksDB regardless of the session's setting.

    Folders written by the stream are deleted once the last `kept_versions` batches no longer
    reference them, so readers must finish within that retention window.
    """

    path: str
    interval: str | None = None
    state_partitions: int | None = None
    kept_versions: int = 10

    def start(
        self, stream_df: DataFrame, merge_batch: Callable[[Store, DataFrame], object]
    ) -> StreamingQuery:
        """Start a query that stages each batch with `merge_batch` and commits it with its batch id.

        Spark can replay the last batch on restart; the stored id shows whether it was committed.
        """
        spark = stream_df.sparkSession
        checkpoint = f"{self.path}/checkpoint"
        store = Store(spark, self.path)
        if _LAST_BATCH in store.properties and not Location(spark, checkpoint).exists():
            raise FileNotFoundError(
                f"without {checkpoint}, stored rows would be counted again"
            )

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            with ScratchFolder(spark, "batch") as scratch:
                # Evaluate the batch exactly once, even on replay, as that advances Spark's state.
                materialized_df = scratch.materialize(batch_df, compression="zstd")
                if batch_id != store.properties.get(_LAST_BATCH):
                    merge_batch(store, materialized_df)
                    store.properties[_LAST_BATCH] = batch_id
                    store.commit()
                    store.prune(self.kept_versions)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = dict(_ROCKSDB_STATE_SETTINGS)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A streaming query keeps the settings it was started with.
        with with_settings(spark, settings):
            return (
                stream_df.writeStream.outputMode("update")
                .foreachBatch(commit_batch)
                .option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )
