"""Hot key detection for skewed data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, xxhash64

from firmscore.sources.workspace import INPUT_BYTES_PER_TASK, get_input_bytes

# Approximate row count at which a key is considered hot.
HOT_KEY_ROW_THRESHOLD = 20_000

# Any key excluded by this cap accounts for less than 1 / _MAX_HOT_KEYS of all rows.
_MAX_HOT_KEYS = 10_000

_SAMPLE_FRACTION = 0.001


def find_hot_key_hashes(df: DataFrame, key: str) -> list[int]:
    """Return the `xxhash64` of each hot `key` value, or an empty list if `df` fits in one task.

    Like Spark's range partition bounds, hot keys are estimated from a sample. Use them only for
    partitioning decisions; query results must not depend on them.
    """
    input_bytes = get_input_bytes(df)
    if input_bytes is not None and input_bytes <= INPUT_BYTES_PER_TASK:
        return []
    sample_counts = df.sample(_SAMPLE_FRACTION, seed=0).groupBy(xxhash64(key)).count()
    hot_keys = sample_counts.filter(
        col("count") >= HOT_KEY_ROW_THRESHOLD * _SAMPLE_FRACTION
    ).orderBy(desc("count"))
    return [key_hash for key_hash, _ in hot_keys.take(_MAX_HOT_KEYS)]
