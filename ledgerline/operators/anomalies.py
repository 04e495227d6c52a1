"""Postings and account pairs that differ from what is usual, as a start for a review of the books."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY
from ledgerline.sources.workspace import keep

#: how many times the usual amount an unusual one exceeds
UNUSUAL_FACTOR = 20


def usual_amounts(sizes: DataFrame) -> DataFrame:
    """account_code, usual_amount: the median of ``size``, the smaller of two middle ones.

    Equal sizes are counted first, so the window sees each amount of an account once.
    """
    counts = sizes.groupBy("account_code", "size").agg(F.count(F.lit(1)).alias("n"))
    account = Window.partitionBy("account_code")
    up_to, total = F.sum("n").over(account.orderBy("size")), F.sum("n").over(account)
    middle = counts.select("account_code", "size", (2 * up_to >= total).alias("reached")).where("reached")
    return middle.groupBy("account_code").agg(F.min("size").alias("usual_amount"))


def unusual_amounts(gl: DataFrame, factor: int = UNUSUAL_FACTOR) -> DataFrame:
    """date, transaction_id, account_code, description, net_amount, usual_amount of postings far above their account's median."""
    size = F.abs("net_amount").cast(MONEY)
    columns = ["date", "transaction_id", "account_code", "description", "net_amount"]
    postings = keep(gl.where("net_amount <> 0").select(*columns, size.alias("size")), "amounts")
    return (
        postings.join(usual_amounts(postings), "account_code")
        .where(F.col("size") > factor * F.col("usual_amount"))
        .select(*columns, "usual_amount")
    )


def unusual_account_pairs(gl: DataFrame) -> DataFrame:
    """account_code, other_code, journals, lift of accounts booked in one journal (a transaction id).

    A lift below 1 means that the pair is rarer than chance suggests.  Only
    journals with several accounts count.  Journals with the same set of accounts
    are counted before pairs are formed, so the common sets cost no more than the rare ones.
    """
    lines = gl.where("transaction_id is not null").select("transaction_id", "account_code").distinct()
    accounts = F.sort_array(F.collect_list("account_code")).alias("accounts")
    journals = lines.groupBy("transaction_id").agg(accounts).where(F.size("accounts") > 1)
    sets = keep(journals.groupBy("accounts").agg(F.count(F.lit(1)).alias("n")), "account-sets")

    each = sets.select("n", F.explode("accounts").alias("code")).groupBy("code").agg(F.sum("n").alias("with_code"))
    later = lambda code, i: F.transform(F.slice("accounts", i + 2, F.size("accounts")), lambda other: F.struct(code.alias("account_code"), other.alias("other_code")))
    pairs = sets.select("n", F.inline(F.flatten(F.transform("accounts", later)))).groupBy("account_code", "other_code").agg(F.sum("n").alias("journals"))
    total = sets.agg(F.sum("n")).scalar()
    of = lambda column, name: each.select(F.col("code").alias(column), F.col("with_code").alias(name))
    expected = F.col("a").cast("double") * F.col("b")
    return (
        pairs.join(of("account_code", "a"), "account_code")
        .join(of("other_code", "b"), "other_code")
        .select("account_code", "other_code", "journals", (F.col("journals").cast("double") * total / expected).alias("lift"))
    )
