"""Running SQL text against named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query_tables(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Expose each DataFrame under its name and return the result of ``sql``.

    The names are session temporary views, replaced on each call; Catalyst
    plans the SQL together with the views' own plans, so filters in the query
    still reach the underlying scans.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
