"""Open invoices by age, and the payment ledger checked against the card gateway.

Payments are summed per invoice or per transaction before any join, so an invoice or a transaction
with very many rows is reduced where it is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcrm.operators.payments import MONEY, form_value

# Column name and the first and last number of days late it takes; None is open.
AGE_BUCKETS = [("not_due", None, 0), ("days_1_30", 1, 30), ("days_31_60", 31, 60), ("days_61_90", 61, 90), ("over_90", 91, None)]


def invoice_aging(invoices: DataFrame, log: DataFrame, as_of: dt.date) -> DataFrame:
    """Open amounts of approved invoices per customer and branch, by days late on ``as_of``.

    An invoice's open amount is its amount less everything posted to it, refunds included. Overpaid invoices count as
    nothing; they don't lower others. Invoices without a customer are left out; those without a branch form their own group.
    """
    paid = log.where("kind = 'posting'").groupBy("invoice_id").agg(F.sum("amount").alias("paid"))
    left = F.col("amount") - F.coalesce("paid", F.lit(0))
    due = invoices.where("is_approved = 1 and customer_id <> 0").join(paid, "invoice_id", "left") \
        .select("customer_id", "location_id", left.alias("left"), F.date_diff(F.lit(as_of), "due_date").alias("late")).where("left > 0")

    def total(first: int | None, last: int | None):
        inside = F.lit(True)
        if first is not None:
            inside &= F.col("late") >= first
        if last is not None:
            inside &= F.col("late") <= last
        return F.sum(F.when(inside, F.col("left")).otherwise(0)).cast(MONEY)

    return due.groupBy("customer_id", "location_id").agg(
        F.count("*").alias("invoices"), *[total(a, b).alias(name) for name, a, b in AGE_BUCKETS], total(None, None).alias("open_amount"))


def reconcile_payments(log: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per card transaction that was approved or posted, with what is wrong with it.

    ``verdict`` is the first that applies: ``missing`` (approved, never posted), ``unapproved`` (posted, never approved),
    ``repeated`` (posted more than once), ``foreign`` (posted to another invoice, an unknown one or another customer's),
    ``amount`` (amounts differ or the gateway's is no number), ``ok``. An answer that landed twice counts once.
    """
    body = F.col("body")
    answers = log.where("kind = 'answer'").select(
        "entry_id", "invoice_id", form_value(body, "transaction_approved").alias("approved"),
        form_value(body, "transaction_id").alias("transaction_id"), form_value(body, "transaction_amount").alias("asked"))
    approvals = answers.where("approved = '1' and transaction_id <> ''").groupBy("transaction_id").agg(
        F.min_by(F.struct("invoice_id", F.col("asked").try_cast(MONEY).alias("amount")), "entry_id").alias("approval"))
    # With several postings the verdict is 'repeated' whatever they say, so the smallest values stand for the only one.
    posted = log.where("kind = 'posting' and trans_id <> ''").groupBy(F.col("trans_id").alias("transaction_id")).agg(
        F.sum("amount").cast(MONEY).alias("posted_amount"), F.count("*").alias("postings"),
        F.min("invoice_id").alias("invoice_id"), F.min("customer_id").alias("customer_id"))
    owners = invoices.select("invoice_id", F.col("customer_id").alias("owner_id"))
    both = approvals.join(posted, "transaction_id", "full").join(owners, "invoice_id", "left")
    own = (F.col("approval.invoice_id") == F.col("invoice_id")) & (F.col("owner_id") == F.col("customer_id"))
    verdict = F.when(F.col("postings").isNull(), "missing").when(F.col("approval").isNull(), "unapproved") \
        .when(F.col("postings") > 1, "repeated").when(~F.coalesce(own, F.lit(False)), "foreign") \
        .when(~F.coalesce(F.col("approval.amount") == F.col("posted_amount"), F.lit(False)), "amount").otherwise("ok")
    return both.select("transaction_id", F.col("approval.amount").alias("approved_amount"), "posted_amount",
                       F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"), verdict.alias("verdict"))
