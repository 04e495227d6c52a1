"""Receivables over time, and customers that a typing error splits in two."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.reports import open_invoices
from ledgerline.operators.statements import company_key
from ledgerline.schemas import AGING_BUCKETS, AGING_UPPER_BOUNDS, MONEY, OPEN_STATUSES
from ledgerline.sources.workspace import keep

PAID = "Paid"
#: edits that a typing error may take, and the shortest names in which so few tell anything
MOST_EDITS, SHORTEST_NAME = 2, 8
#: letters in a group
GROUP_LETTERS = 2


def paid_on() -> Column:
    """Day on which a payment counts as received: the due date, or the invoice date if that is later or the only one."""
    return F.greatest("due_date", "invoice_date")


def aging_history(ar: DataFrame, until: dt.date, received: Column | None = None) -> DataFrame:
    """month_end, aging_bucket, invoice_count, total_outstanding: open receivables at every month end up to ``until``.

    An invoice owes its full amount from its date to the day ``received``, and
    then what is left, unless it is paid.  Instead of meeting every month end, it
    tells in which month it enters and leaves each bucket with which balance.
    These changes are added up per month, and summed in order.
    """
    received = paid_on() if received is None else received
    known = ar.where(F.col("status").isin(PAID, *OPEN_STATUSES)).withColumn("received", received)
    day = lambda n: F.date_add("invoice_date", n)
    forever = F.date_add(F.lit(until), 1)
    limits = [0, *[bound + 1 for bound in AGING_UPPER_BOUNDS]]
    stays = []
    for bucket, start, end in zip(AGING_BUCKETS, limits, [*limits[1:], None]):
        end = forever if end is None else day(end)
        owed = [(day(start), F.least(end, "received"), "amount_due")]
        owed.append((F.greatest(day(start), "received"), F.when(F.col("status") != PAID, end), "balance_outstanding"))
        for enters, leaves, balance in owed:
            stays.append(F.struct(F.lit(bucket).alias("aging_bucket"), enters.alias("enters"), leaves.alias("leaves"), F.col(balance).alias("balance")))
    stay = known.select(F.inline(F.array(*stays))).where("leaves > enters")

    # a change shows at the first month end from its day on
    change = lambda when, sign: F.struct(F.last_day(when).alias("month_end"), F.lit(sign).alias("n"), (sign * F.col("balance")).alias("amount"))
    changes = (
        stay.where(F.last_day("enters") != F.last_day("leaves"))
        .select("aging_bucket", F.inline(F.array(change("enters", 1), change("leaves", -1))))
        .where(F.col("month_end") <= F.lit(until))
        .groupBy("aging_bucket", "month_end")
        .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    )
    so_far = Window.partitionBy("aging_bucket").orderBy("month_end")
    next_change = F.coalesce(F.lead("month_end").over(so_far), F.last_day(forever))
    months = F.sequence(F.trunc("month_end", "month"), F.add_months(F.trunc("next_change", "month"), -1), F.expr("interval 1 month"))
    return (
        changes.select(
            "aging_bucket", "month_end", next_change.alias("next_change"),
            F.sum("n").over(so_far).alias("invoice_count"), F.sum("amount").over(so_far).cast(MONEY).alias("total_outstanding"),
        )
        .where("invoice_count > 0")
        .select(F.explode(months).alias("month"), "aging_bucket", "invoice_count", "total_outstanding")
        .select(F.last_day("month").alias("month_end"), "aging_bucket", "invoice_count", "total_outstanding")
    )


def misspelt_customers(ar: DataFrame, edits: int = MOST_EDITS, shortest: int = SHORTEST_NAME) -> DataFrame:
    """company, similar_company, edits, company_outstanding, similar_outstanding: companies that few edits tell apart.

    Names are compared without case, spaces and company suffix.  Each edit
    changes at most two groups of two neighbouring letters.  So of the
    ``2 * edits + 1`` rarest groups of each name, two similar names share at
    least one, and only names that do are compared.
    """
    owed = open_invoices(ar).where("customer_name is not null").groupBy(company_key("customer_name").alias("company"))
    companies = keep(owed.agg(F.sum("balance_outstanding").cast(MONEY).alias("outstanding")).where(F.length("company") >= shortest), "companies")
    letters = F.transform(F.sequence(F.lit(1), F.length("company") - GROUP_LETTERS + 1), lambda i: F.substring("company", i, GROUP_LETTERS))
    # a group that occurs again in a name is another group
    again = F.transform("letters", lambda g, i: F.struct(g.alias("letters"), F.size(F.filter(F.slice("letters", 1, i + 1), lambda x: x == g)).alias("nth")))
    groups = companies.select("company", letters.alias("letters")).select("company", F.explode(again).alias("letters"))
    held = groups.groupBy("letters").agg(F.count(F.lit(1)).alias("companies"))
    rarest = Window.partitionBy("company").orderBy("companies", "letters")
    prefixes = groups.join(held, "letters").withColumn("place", F.row_number().over(rarest)).where(F.col("place") <= GROUP_LETTERS * edits + 1)
    prefixes = prefixes.select("letters", "company")
    met = prefixes.join(prefixes.withColumnRenamed("company", "similar_company"), "letters").where("company < similar_company")
    close = met.where(F.abs(F.length("company") - F.length("similar_company")) <= edits).select("company", "similar_company").distinct()
    pairs = close.withColumn("edits", F.levenshtein("company", "similar_company", edits)).where("edits >= 0")
    balance = lambda name, amount: companies.select(F.col("company").alias(name), F.col("outstanding").alias(amount))
    return (
        pairs.join(balance("company", "company_outstanding"), "company")
        .join(balance("similar_company", "similar_outstanding"), "similar_company")
        .select("company", "similar_company", "edits", "company_outstanding", "similar_outstanding")
    )
