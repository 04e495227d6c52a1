"""A stored ledger that is brought up to date month by month.

Each month's postings lie in a Parquet folder of their own.  A catalog lists
the folder, the row count, the net amount and a digest of every month, so a
changed export is compared with the catalog alone, and only months whose
postings differ are written, each to a new folder.  A run ends by writing the
next catalog.  Until then readers see the ledger as it was, and a run that
stopped half-way leaves nothing behind that a later one would read.

Folders of replaced and removed months stay, for readers that still use the
catalog before, and are the caller's to clear.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_key
from ledgerline.schemas import LEDGER_SCHEMA, MONEY

_CATALOG = "month string, folder string, stored_rows long, total decimal(38,2), digest string"


def _digest(columns: list[str]) -> Column:
    """Two sums of hashes over all rows: equal for the same rows in any order, repeats and NULLs included."""
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    sums = [F.sum(F.xxhash64(F.lit(seed), missing, *columns).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return F.concat_ws(":", *sums)


def _catalogs(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the finished catalogs, in order."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/catalog")
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return []
    paths = [entry.getPath() for entry in store.listStatus(folder)]
    marked = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted(int(p.getName()) for p in paths if store.exists(marked(p, "_SUCCESS")))


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    numbers = _catalogs(spark, root)
    if not numbers:
        return spark.createDataFrame([], _CATALOG)
    return spark.read.schema(_CATALOG).parquet(f"{root}/catalog/{numbers[-1]}")


def read_months(spark: SparkSession, root: str, months: list[str] | None = None) -> DataFrame:
    """The stored ledger, or some of its months (``yyyy-MM``)."""
    # one row for each calendar month, so the list is short
    rows = _catalog(spark, root).collect()
    folders = [f"{root}/{r.folder}" for r in rows if months is None or r.month in months]
    if not folders:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(*folders)


def reload_months(gl: DataFrame, root: str) -> DataFrame:
    """Make the stored ledger equal to ``gl`` by writing only the months that differ.

    Returns month, action, stored_rows, new_rows and net_change for each month
    in either: 'added', 'removed', 'changed' or 'unchanged'.
    """
    spark, columns = gl.sparkSession, LEDGER_SCHEMA.fieldNames()
    number = max(_catalogs(spark, root), default=-1) + 1
    stored = _catalog(spark, root)
    told = gl.groupBy(month_key("date").alias("month")).agg(
        F.count(F.lit(1)).alias("new_rows"), F.sum("net_amount").alias("new_total"), _digest(columns).alias("new_digest")
    )
    none = F.lit(0)
    action = (
        F.when(F.col("stored_rows").isNull(), "added")
        .when(F.col("new_rows").isNull(), "removed")
        .when((F.col("stored_rows") == F.col("new_rows")) & (F.col("digest") == F.col("new_digest")), "unchanged")
        .otherwise("changed")
    )
    compared = stored.join(told, "month", "full_outer").withColumn("action", action).collect()

    run = f"months/{uuid.uuid4().hex}"
    written = [r.month for r in compared if r.action in ("added", "changed")]
    if written:
        rows = gl.withColumn("month", month_key("date")).where(F.col("month").isin(written))
        # a month fills one file, or several if it is large
        rows.hint("rebalance", "month").write.partitionBy("month").parquet(f"{root}/{run}")
    folder = {r.month: f"{run}/month={r.month}" if r.month in written else r.folder for r in compared}
    kept = [(r.month, folder[r.month], r.new_rows, r.new_total, r.new_digest) for r in compared if r.action != "removed"]
    # a catalog that a stopped run left without its mark is written again
    spark.createDataFrame(kept, _CATALOG).coalesce(1).write.mode("overwrite").parquet(f"{root}/catalog/{number}")

    changes = spark.createDataFrame(
        [(r.month, r.action, r.stored_rows, r.new_rows, r.total, r.new_total) for r in compared],
        "month string, action string, stored_rows long, new_rows long, total decimal(38,2), new_total decimal(38,2)",
    )
    or_none = lambda c: F.coalesce(c, none)
    return changes.select(
        "month", "action", or_none("stored_rows").alias("stored_rows"), or_none("new_rows").alias("new_rows"),
        (or_none("new_total") - or_none("total")).cast(MONEY).alias("net_change"),
    )
