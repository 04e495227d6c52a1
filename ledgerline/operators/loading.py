"""Loading typed tables: dense surrogate ids and load checks.

A dense id from 1 in a total order is usually written as a global
``row_number()``, which moves every row into one task.  Here the rows are
range-partitioned and sorted by the order keys across all tasks instead; each
task numbers its own rows, and a table of per-partition row counts (one row
per partition, so its size is bounded by the partition count, not by the
data) turns those local numbers into global ones.  The sorted rows are stored
first, so the counts and the numbering see the same partitions even if an
executor is lost and work is recomputed; the counts then read one narrow
column.  :func:`dense_ids` removes that copy once the caller is done with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.workspace import checkpoint_dir, remove_folder

_PARTITION_SHIFT = 33  # monotonically_increasing_id() = partition index << 33 | row number


@contextmanager
def dense_ids(df: DataFrame, order: list[Column], id_col: str = "id") -> Iterator[DataFrame]:
    """``df`` with dense ids while the block runs; the sorted copy behind it is removed at its end."""
    copy = f"{checkpoint_dir(df.sparkSession)}/sorted-{uuid.uuid4().hex}"
    try:
        yield assign_dense_ids(df, order, id_col, copy)
    finally:
        remove_folder(df.sparkSession, copy)


def assign_dense_ids(df: DataFrame, order: list[Column], id_col: str = "id", copy: str | None = None) -> DataFrame:
    """Add ``id``: 1..n without gaps, in the given total order.

    Rows equal in every order key may take their ids in either order.  The
    result reads the sorted rows stored in ``copy``, a new folder below the
    checkpoint folder by default.
    """
    spark = df.sparkSession
    copy = copy or f"{checkpoint_dir(spark)}/sorted-{uuid.uuid4().hex}"
    ordered = df.orderBy(*order)
    ordered.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}).write.parquet(copy)
    tagged = spark.read.parquet(copy)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .select((F.col("_offset") + local + 1).cast("long").alias(id_col), *df.columns)
    )


def id_order(columns: list[str]) -> list[Column]:
    """Ascending order on every column, NULL first (text compares by code point)."""
    return [F.col(c).asc_nulls_first() for c in columns]


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """tbl, rows: one labelled row count per table; an empty table gives 0."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("tbl"), "rows") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def ledger_date_range(gl: DataFrame) -> DataFrame:
    """min_date, max_date of a ledger's dates; both NULL when it has no rows."""
    return gl.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def export_profile(df: DataFrame, table_name: str, stage: str) -> DataFrame:
    """table_name, stage, row_count, column_count of one export or cleaned table."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        F.lit(stage).alias("stage"),
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )
