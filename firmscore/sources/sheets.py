"""Load the standard codes from three lookup sheets, stored as tables or workbook CSV exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id

from firmscore.operators.frames import union_all
from firmscore.schema import ROW_NO, SHEET_TABLES, Table
from firmscore.sources.csv_files import get_reader_options
from firmscore.sources.tables import Source, validate_and_select_columns, read_tables


@dataclass(frozen=True)
class SheetTables(Source):
    """A source that unions the `industry`, `company_type` and `district` tables of another source.

    Each table also needs an integer `row_no` column, used as the tiebreaker for duplicate keys.
    """

    source: Source

    def load(self, spark: SparkSession, table: Table) -> DataFrame:
        sheet_tables = [
            Table(sheet.name, (ROW_NO, *sheet.columns)) for sheet in SHEET_TABLES
        ]
        sheets = read_tables(spark, self.source, sheet_tables).items()
        return union_all(
            df.withColumn("sheet", lit(sheet.name)) for sheet, df in sheets
        )


@dataclass(frozen=True)
class SheetFiles(Source):
    """A source that reads `industry.csv`, `company_type.csv` and `district.csv` from a directory.

    Each file has a header and may contain extra columns. Row order is the tiebreaker for
    duplicate keys.
    """

    path: str

    def load(self, spark: SparkSession, table: Table) -> DataFrame:
        sheet_dfs = []
        for sheet_index, sheet in enumerate(SHEET_TABLES):
            raw_df = spark.read.options(**get_reader_options()).csv(
                f"{self.path}/{sheet.name}.csv"
            )
            # Multiline CSV files are not splittable, so these IDs are sequential row numbers.
            row_no = monotonically_increasing_id() * len(SHEET_TABLES) + sheet_index
            metadata = {ROW_NO: row_no, "sheet": lit(sheet.name)}
            sheet_dfs.append(
                validate_and_select_columns(raw_df, sheet).withColumns(metadata)
            )
        return union_all(sheet_dfs)
