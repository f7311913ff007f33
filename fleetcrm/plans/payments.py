"""Card payment jobs over the payment log and the invoices."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcrm.operators import payments as pay
from fleetcrm.operators.ingest import append
from fleetcrm.session import run_dir
from fleetcrm.sources.tables import Tables, write_snapshot

# Invoices up to this id use the legacy layout.
LEGACY_CUTOFF = 1000

EXPLODE_ALLOCATIONS_SQL = """SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY entry_id) AS pos, customer_id, invoice_id, amount
FROM payment_log WHERE kind = 'request' AND amount > 0 AND invoice_id > 0"""


def explode_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """What each card payment request pays: one row per invoice, positive amounts and invoice ids only."""
    return pay.allocations(Tables(spark, folder)["payment_log"]).select("request_id", "pos", "customer_id", "invoice_id", "amount")


def decode_gateway_log(spark: SparkSession, folder: str) -> DataFrame:
    """The gateway's form-encoded answers as columns."""
    return pay.gateway_answers(Tables(spark, folder)["payment_log"])


def classify_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice of every payment request with its outcome and, unless approved, a decline message."""
    log = Tables(spark, folder)["payment_log"]
    return pay.classify_payments(pay.allocations(log), pay.gateway_answers(log))


INVOICE_VIEW_SQL = f"""SELECT i.invoice_id, 'FC' || (i.invoice_id + 1000) AS invoice_number, i.customer_id, i.location_id, b.st_city AS location, i.term_title,
  list_filter([u.title FOR u, n IN i.unit_types IF NOT list_contains([v.title FOR v IN i.unit_types[:n - 1]], u.title)], lambda x: x IS NOT NULL) AS unit_names,
  i.amount AS total, CAST(coalesce(p.paid, 0) AS DECIMAL(18,2)) AS paid, i.billing_email, i.invoice_id <= {LEGACY_CUTOFF} AS legacy_layout
FROM invoices i LEFT JOIN branches b ON b.in_location_id = i.location_id
LEFT JOIN (SELECT invoice_id, sum(amount) AS paid FROM payment_log WHERE kind = 'posting' GROUP BY 1) p USING (invoice_id)
WHERE i.is_approved = 1 AND i.customer_id <> 0"""


def invoice_view(spark: SparkSession, folder: str) -> DataFrame:
    """Approved invoices as the payment page shows them."""
    t = Tables(spark, folder)
    return pay.invoice_view(t["invoices"], t["payment_log"], t["branches"], LEGACY_CUTOFF)


def post_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Posts every approved charge that the ledger lacks and writes the new payment log. Returns these charges with their
    posting ids, or with the problem that keeps one from being posted."""
    t = Tables(spark, folder)
    out = run_dir(spark, "post_payments")
    # Written first, so that the ledger and the result have the same ids.
    path = os.path.join(out, "charges.parquet")
    pay.post_payments(t["payment_log"], t["invoices"]).write.parquet(path)
    posted = spark.read.parquet(path)
    write_snapshot(append(t["payment_log"], pay.ledger_rows(posted)), out, "payment_log")
    return posted.select("posting_id", "request_id", "invoice_id", "customer_id", "amount", "transaction_id", "logged_at", "problem")


def build_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """A receipt for every approved charge to an invoice of the customer who paid."""
    t = Tables(spark, folder)
    log = t["payment_log"]
    charged = pay.with_problems(pay.charges(pay.gateway_answers(log)), pay.allocations(log), t["invoices"])
    return pay.build_receipts(charged.where("problem is null"))


def payment_confirmations(spark: SparkSession, folder: str) -> DataFrame:
    """What each payer is told: the confirmation ids of the charges in the ledger, and the declines."""
    log = Tables(spark, folder)["payment_log"]
    return pay.payment_confirmations(classify_payments(spark, folder), pay.charges(pay.gateway_answers(log)), log)


def payment_report(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """The card payments posted on one day, by default the last day that has any, written as CSV under a dated name."""
    t = Tables(spark, folder)
    log = t["payment_log"]
    day = day or log.where("kind = 'posting' and trans_id <> ''").agg(F.to_date(F.max("logged_at"))).first()[0] or dt.date.today()
    path = pay.write_payment_report(pay.payment_report(log, t["customer_accounts"], day), run_dir(spark, "payment_report"), day)
    return spark.read.schema("AUTHORIZATION_DATE string, TRANSACTION_AMOUNT decimal(18,2), DESCRIPTION string, COMPANY string") \
        .option("header", True).csv(path)
