"""Reading raw accounting exports as text.

An export is a headed table in which every cell is text.  Exports arrive as
CSV files or as Parquet files of strings; both are read with their own
headers, every column as ``string``, and empty cells or standard missing-value
tokens (``NA``, ``N/A``, ``NULL``, ...) become NULL.  Nothing else changes:
white space, case, repeated rows and blank rows are kept for the cleaning
jobs to judge.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import missing_to_null


def normalise_missing(df: DataFrame) -> DataFrame:
    """Turn empty cells and missing-value tokens into NULL in every column."""
    return df.select(*[missing_to_null(F.col(f"`{c}`")).alias(c) for c in df.columns])


def scan_raw_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a headed CSV export with every column as text.

    Doubled quotes inside quoted cells are unescaped and leading or trailing
    white space is kept.  ``multi_line`` allows quoted line breaks, at the cost
    of reading each file in one task, so it is off unless asked for.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return normalise_missing(df)


def scan_raw_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet export of text columns."""
    df = spark.read.parquet(path)
    return normalise_missing(df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns]))


def scan_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export by its file type: ``.csv`` as CSV, anything else as Parquet."""
    if path.lower().endswith(".csv"):
        return scan_raw_csv(spark, path)
    return scan_raw_parquet(spark, path)


def export_path(data_dir: str, name: str) -> str:
    """Location of the export ``name`` inside a folder of exports."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The export ``name`` from a folder of exports, read as text."""
    return scan_export(spark, export_path(data_dir, name))


def export_headers(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Column headers of an export in file order (reads only the file footer)."""
    return spark.read.parquet(export_path(data_dir, name)).columns
