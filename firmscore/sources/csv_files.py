"""Read and write UTF-8 CSV with headers, in a dialect that round-trips values losslessly.

Quotes are escaped by doubling (RFC 4180), whitespace is preserved, and quoted values may contain
line breaks. An empty field is null, and a quoted empty field is an empty string. Files are written
with LF line endings; on read, the line ending is detected from each file's header.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    df: DataFrame, output_dir: str, mode: str = "errorifexists", **options: str
) -> None:
    """Write a DataFrame to a directory of CSV files, each with a header."""
    df.write.options(**_DIALECT | options).csv(output_dir, mode=mode, lineSep="\n")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read CSV files, validating their headers against `schema`."""
    return spark.read.schema(schema).options(**get_reader_options(**options)).csv(path)


def get_reader_options(**options: str) -> dict[str, str]:
    """Return the dialect's reader options, which fail on mismatched headers or malformed rows."""
    return {
        **_DIALECT,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        # Spark reads this value as null even when quoted, so it must never occur in the data.
        "nullValue": uuid.uuid4().hex,
        **options,
    }
