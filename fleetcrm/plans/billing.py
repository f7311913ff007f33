"""Billing reports: open invoices by age, and payments that don't agree with the card gateway."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetcrm.operators import billing
from fleetcrm.sources.tables import Tables

AS_OF = dt.date(2025, 12, 31)

INVOICE_AGING_SQL = """WITH paid AS (SELECT invoice_id, sum(amount) AS paid FROM payment_log WHERE kind = 'posting' GROUP BY ALL),
due AS (
  SELECT i.customer_id, i.location_id, i.amount - coalesce(p.paid, 0) AS rest, DATE '2025-12-31' - i.due_date AS late
  FROM invoices i LEFT JOIN paid p USING (invoice_id)
  WHERE i.is_approved = 1 AND i.customer_id IS NOT NULL AND i.customer_id <> 0)
SELECT customer_id, location_id, count(*) AS invoices,
       coalesce(sum(rest) FILTER (late <= 0), 0) AS not_due,
       coalesce(sum(rest) FILTER (late BETWEEN 1 AND 30), 0) AS days_1_30,
       coalesce(sum(rest) FILTER (late BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(sum(rest) FILTER (late BETWEEN 61 AND 90), 0) AS days_61_90,
       coalesce(sum(rest) FILTER (late > 90), 0) AS over_90, sum(rest) AS open_amount
FROM due WHERE rest > 0 GROUP BY customer_id, location_id"""


def invoice_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Open invoice amounts per customer and branch at the end of 2025, by how late they are."""
    t = Tables(spark, folder)
    return billing.invoice_aging(t["invoices"], t["payment_log"], AS_OF)


def reconcile_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Every card transaction with its approved and posted amounts and what is wrong between them."""
    t = Tables(spark, folder)
    return billing.reconcile_payments(t["payment_log"], t["invoices"])
