"""Writing reports and typed tables, and reading them back.

Reports are small (one row per month, bucket or customer) and are written as
one headed CSV file each.  Typed tables keep their declared schema and are
stored as Parquet.  Every write replaces the earlier version, so a rerun after
a stop leaves the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',  # a quote inside a quoted cell is doubled
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


# A text no cell holds.  As the reader's NULL text it keeps "" and an empty cell apart.
_NO_CELL = "\u0001"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a headed CSV, replacing the earlier one.

    NULL becomes an empty cell; cells holding commas, quotes or line breaks are
    quoted.  ``single_file`` gathers the rows into one file, meant for reports
    whose size is bounded by months, buckets or a top-k limit.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def write_report(df: DataFrame, path: str, order_by: list | None = None, single_file: bool = True) -> None:
    """Write a report as CSV, rows in report order.

    Without ``single_file``, meant for reports that grow with free text such as
    account names, each sorted partition is a file of its own.
    """
    out = df.orderBy(*order_by) if order_by else df
    write_csv(out, path, single_file)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a headed CSV written by :func:`write_csv` with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return read_clean_csv(spark, path, schema)


def read_clean_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a cleaned CSV with a declared schema (no inference, so codes stay text)."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", _NO_CELL)  # an empty cell is NULL, a quoted empty one is empty text
        .option("mode", "FAILFAST")
        .csv(path)
    )


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def store_table(df: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    """Write a typed table with the declared schema, replacing any earlier version,
    and return the stored table."""
    conform(df, schema).write.mode("overwrite").parquet(path)
    return read_table(df.sparkSession, path, schema)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored typed table."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
