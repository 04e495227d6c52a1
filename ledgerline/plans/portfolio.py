"""One run over the ledger exports of many clients.

Every client has an export of its own shape and its own account codes.  All
cleaned postings go to one table, partitioned by client, and the results are
computed from it.  A client whose export lacks a required column is reported
and doesn't stop the others.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import month_key
from ledgerline.operators.cleaning import clean_ledger, clean_ledger_mapped
from ledgerline.operators.mapping import LEDGER, MappingError, conform_export, resolve_mapping
from ledgerline.operators.reports import monthly_results
from ledgerline.schemas import DEFAULT_EXPENSE_CODES, DEFAULT_REVENUE_CODES, GL_RAW_COLUMNS, MAPPED_LEDGER_SCHEMA
from ledgerline.sources.raw import scan_export
from ledgerline.sources.sinks import conform, read_table

POSTINGS_SCHEMA = T.StructType([*MAPPED_LEDGER_SCHEMA.fields, T.StructField("client", T.StringType(), True)])


@dataclass(frozen=True)
class Client:
    """A client's ledger export and how to read it.

    With ``fixed_headers`` the export is cleaned by the batch profile; otherwise
    ``columns`` maps fields to headers where keywords miss them.
    """

    name: str
    export: str
    columns: dict[str, str | None] = field(default_factory=dict)
    fixed_headers: bool = False
    revenue_codes: tuple[str, ...] = tuple(DEFAULT_REVENUE_CODES)
    expense_codes: tuple[str, ...] = tuple(DEFAULT_EXPENSE_CODES)


def client_postings(spark: SparkSession, client: Client) -> DataFrame:
    """The client's cleaned postings; fails when the export lacks a required column."""
    raw = scan_export(spark, client.export)
    if client.fixed_headers:
        missing = [c for c in GL_RAW_COLUMNS if c not in raw.columns]
        if missing:
            raise MappingError(f"{client.name}: the export has no column {', '.join(missing)}")
        cleaned = clean_ledger(raw)
    else:
        cleaned = clean_ledger_mapped(conform_export(raw, resolve_mapping(raw.columns, LEDGER, client.columns, client.name)))
    return conform(cleaned.withColumn("client", F.lit(client.name)), POSTINGS_SCHEMA)


def client_results(postings: DataFrame, clients: list[Client]) -> DataFrame:
    """client, month, total_revenue, total_expenses, net_cash_flow, each client by its own account codes."""
    codes = [
        (c.name, code, code in c.revenue_codes, code in c.expense_codes)
        for c in clients
        for code in sorted({*c.revenue_codes, *c.expense_codes})
    ]
    # as many rows as the caller gave codes, so it is small
    kinds = postings.sparkSession.createDataFrame(codes, "client string, account_code string, earns boolean, spends boolean")
    summary = (
        postings.join(F.broadcast(kinds), ["client", "account_code"], "left")
        .groupBy("client", month_key("date").alias("month"))
        .agg(
            F.sum(F.when(F.col("earns") & (F.col("credit") > 0), F.col("credit"))).alias("total_revenue"),
            F.sum(F.when(F.col("spends") & (F.col("debit") > 0), F.col("debit"))).alias("total_expense"),
            F.sum("net_amount").alias("net_cash_flow"),
        )
    )
    return monthly_results(summary, "client")


def run_portfolio(spark: SparkSession, clients: list[Client], folder: str) -> tuple[DataFrame, dict[str, str]]:
    """Clean and store all exports below ``folder``; return the monthly results and, by client, what went wrong.

    The problems are also stored, as the table ``problems``.
    """
    if len({c.name for c in clients}) < len(clients):
        raise ValueError("two clients have the same name")
    cleaned, problems = [], {}
    for client in clients:
        try:
            cleaned.append(client_postings(spark, client))
        except MappingError as error:
            problems[client.name] = str(error)
    nothing = spark.createDataFrame([], POSTINGS_SCHEMA)
    path = f"{folder}/postings"
    reduce(DataFrame.unionByName, cleaned, nothing).write.mode("overwrite").partitionBy("client").parquet(path)
    told = spark.createDataFrame(list(problems.items()), "client string, problem string")
    told.write.mode("overwrite").parquet(f"{folder}/problems")
    return client_results(read_table(spark, path, POSTINGS_SCHEMA), clients), problems
