"""The raw tables the jobs read, by name, from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``.  Reading only the columns a job
needs lets Spark prune the scan; filters written after the read are pushed to
the Parquet reader by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INDICATOR_ROWS = "indicator_rows"
SPENDING_WIDE = "spending_wide"
SHEET_CELLS = "sheet_cells"
NAME_ALIASES = "name_aliases"
EXCLUDED_ENTITIES = "excluded_entities"
COUNTRY_PANEL = "country_panel"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(folder, name))


def indicator_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Long indicator extracts: one row per line of every downloaded file."""
    return read_table(spark, folder, INDICATOR_ROWS)


def spending_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Wide spending text: one row per territory, every column text."""
    return read_table(spark, folder, SPENDING_WIDE)


def sheet_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded spending workbooks: (workbook, sheet, row_idx, cells)."""
    return read_table(spark, folder, SHEET_CELLS)


def name_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Name rules: (variant, canonical)."""
    return read_table(spark, folder, NAME_ALIASES)


def excluded_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Territories to leave out: (entity)."""
    return read_table(spark, folder, EXCLUDED_ENTITIES)


def country_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded panel table, as stored (32-bit float measures)."""
    return read_table(spark, folder, COUNTRY_PANEL)
