"""Incrementally load the crawler's CSV exports into catalog tables, each file exactly once."""

from __future__ import annotations

import re

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from firmscore.plans.sightings import is_header, invalid_key_reason
from firmscore.schema import REGISTRY, CompanyTable
from firmscore.sources.csv_files import get_reader_options
from firmscore.sources.files import Location
from firmscore.sources.tables import SchemaError
from firmscore.sources.workspace import ScratchFolder

LOAD_NO = "load_no"
SOURCE_FILE = "source_file"
CORRUPT_RECORD = "broken_line"

_HEADER_MISMATCH_PATTERN = re.compile(r"CSV header .*?CSV file: (\S+)", re.DOTALL)


def load_exports(
    spark: SparkSession,
    exports_path: str,
    catalog_table: str,
    warehouse_path: str,
    table: CompanyTable = REGISTRY,
    **csv_options: str,
) -> DataFrame:
    """Load new files from `exports_path` into a catalog table and return the table.

    Extra header lines, malformed lines and rows with missing keys go to
    `<catalog_table>_quarantine`, with their source file and rejection reason. Both tables and the
    checkpoint are stored under `warehouse_path`. Each load overwrites its own partition in both
    tables, so retrying an interrupted load is idempotent.

    Raises `SchemaError` if a file's header does not match the table schema. Nothing from that load
    is written until the file is fixed or removed.
    """
    checkpoint_path = f"{warehouse_path}/{catalog_table}_loaded_files"
    if (
        spark.catalog.tableExists(catalog_table)
        and not Location(spark, checkpoint_path).exists()
    ):
        # Without the checkpoint, batch IDs would restart at 0 and overwrite earlier loads.
        raise FileNotFoundError(
            f"table {catalog_table} exists, but not its record {checkpoint_path}"
        )

    is_malformed = isnotnull(CORRUPT_RECORD) & ~is_header()
    rejection_reason = when(is_malformed, "malformed").otherwise(invalid_key_reason())

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchFolder(spark, "exports") as scratch:
            df = scratch.materialize(batch_df).withColumn("reason", rejection_reason)
            outputs = {
                catalog_table: df.filter(isnull("reason")).select(*table.columns),
                get_quarantine_table_name(catalog_table): df.filter(
                    isnotnull("reason")
                ),
            }
            for name, output_df in outputs.items():
                _overwrite_load_partition(
                    output_df, name, f"{warehouse_path}/{name}", batch_id
                )

    options = get_reader_options(
        mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_RECORD
    )
    query = (
        spark.readStream.schema(table.schema.add(CORRUPT_RECORD, "string"))
        .options(**options | csv_options)
        .csv(exports_path)
        .withColumn(SOURCE_FILE, col("_metadata.file_path"))
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if header_mismatch := _HEADER_MISMATCH_PATTERN.search(str(error)):
            raise SchemaError(
                f"the header of {header_mismatch[1]} is not {','.join(table.columns)}"
            ) from error
        raise
    if not spark.catalog.tableExists(catalog_table):
        _register_table(
            spark,
            catalog_table,
            f"{warehouse_path}/{catalog_table}",
            table.schema.toDDL(),
        )
    return spark.table(catalog_table).drop(LOAD_NO)


def get_quarantine_table_name(catalog_table: str) -> str:
    """Return the name of the table that holds rows rejected while loading `catalog_table`."""
    return f"{catalog_table}_quarantine"


def _overwrite_load_partition(
    df: DataFrame, table_name: str, path: str, load_no: int
) -> None:
    spark = df.sparkSession
    if not spark.catalog.tableExists(table_name):
        _register_table(spark, table_name, path, df.schema.toDDL())
    partition_spec = f"PARTITION ({LOAD_NO} = {load_no})"
    spark.sql(
        f"INSERT OVERWRITE {table_name} {partition_spec} SELECT * FROM {{rows}}",
        rows=df,
    )


def _register_table(
    spark: SparkSession, table_name: str, path: str, schema_ddl: str
) -> None:
    """Create the catalog table and recover any existing partitions under `path`."""
    location = Location(spark, path)
    spark.sql(
        f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet "
        f"PARTITIONED BY ({LOAD_NO} bigint) LOCATION {{location}}",
        location=location.absolute(),
    )
    if location.exists():
        spark.catalog.recoverPartitions(table_name)
