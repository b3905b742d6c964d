"""Working tables and default output folders, in the shared folder `spark.checkpoint.dir`.

Intermediate results are written there instead of being cached, so they survive the loss of any
executor, cut long lineages, and give the optimizer true sizes to plan with.
"""

from __future__ import annotations

import math
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from firmscore.session import runs_in_one_process, with_settings
from firmscore.sources.files import UniqueFolder, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# An intermediate table gets one file per core, or more if the input per file would exceed this.
INPUT_BYTES_PER_FILE = 32 << 20

# Target input size per task for `repartition_by_input_size`. Rows are about 30x larger in memory.
INPUT_BYTES_PER_TASK = 8 << 20

# Writers and readers hold a whole row group in memory, and files split only at group boundaries.
ROW_GROUP_BYTES = 8 << 20

# The size Spark reports for a table without statistics.
_UNKNOWN_SIZE = 2**63 - 1

_SHARED_FOLDER_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and use it for MLlib checkpoints by default.

    `spark.checkpoint.dir` is optional only in local mode, where it defaults to a new temporary
    folder that is removed when the application ends.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _SHARED_FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            if conf_dir is None and not runs_in_one_process(spark):
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            folder = (
                conf_dir
                or TemporaryFolder(spark, tempfile.gettempdir(), "firmscore").path
            )
            sc.setCheckpointDir(folder)
    return (conf_dir or sc.getCheckpointDir()).rstrip("/")


def get_output_folder(spark: SparkSession, name: str) -> str:
    """Return this application's default path for the output `name`."""
    return f"{get_shared_folder(spark)}/firmscore-{spark.sparkContext.applicationId}/{name}"


class ScratchFolder:
    """A folder of intermediate tables, removed when its `with` block or the application ends."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = TemporaryFolder(
            spark, get_output_folder(spark, "scratch"), purpose
        )
        self.path = self._folder.path
        self._tables: list[tuple[DataFrame, UniqueFolder]] = []

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def materialize(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Write `df` to Parquet and read it back. `compression` defaults to the session's codec."""
        folder = UniqueFolder(self._spark, self.path, "table")
        writer = _coalesce_by_input_size(df).write.option(
            "parquet.block.size", ROW_GROUP_BYTES
        )
        writer.parquet(folder.path, compression=compression)
        materialized_df = self._spark.read.schema(df.schema).parquet(folder.path)
        self._tables.append((materialized_df, folder))
        return materialized_df

    def keep_only(self, retained_df: DataFrame) -> None:
        """Delete every intermediate table except `retained_df`, a result of `materialize`."""
        for df, folder in self._tables:
            if df is not retained_df:
                folder.remove()
        self._tables = [
            (df, folder) for df, folder in self._tables if df is retained_df
        ]

    def discard(self) -> None:
        """Delete the intermediate tables; DataFrames that read them become unusable."""
        self._folder.remove()


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` as an intermediate table that is kept until the application ends."""
    return ScratchFolder(df.sparkSession, purpose).materialize(df)


@contextmanager
def frugal_scratch(spark: SparkSession, purpose: str) -> Iterator[ScratchFolder]:
    """Yield a `ScratchFolder` with shuffle file cleanup enabled after each step.

    Spark otherwise keeps shuffle files until their plans are garbage collected, so a chain of
    large steps would need disk space for all of its shuffles at once.
    """
    cleanup_settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with with_settings(spark, cleanup_settings), ScratchFolder(
        spark, purpose
    ) as scratch:
        yield scratch


def get_input_bytes(df: DataFrame) -> int | None:
    """Return the total size of `df`'s input files, or None if unknown or not all file-based."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaves = [leaves.apply(i) for i in range(leaves.size())]
    if any(leaf.nodeName() != "LogicalRelation" for leaf in leaves):
        return None
    n_bytes = sum(int(leaf.computeStats().sizeInBytes()) for leaf in leaves)
    return n_bytes if n_bytes < _UNKNOWN_SIZE else None


def repartition_by_input_size(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by `columns`, scaling the partition count with input size to limit task size."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil((get_input_bytes(df) or 0) / INPUT_BYTES_PER_TASK / cores)
    return (
        df.repartition(cores * n_waves, *columns)
        if n_waves > 1
        else df.repartition(*columns)
    )


def _coalesce_by_input_size(df: DataFrame) -> DataFrame:
    n_bytes = get_input_bytes(df)
    if n_bytes is None:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        cores * max(1, math.ceil(n_bytes / INPUT_BYTES_PER_FILE / cores))
    )
