"""Billing reports against SQL, and each payment verdict on small made-up rows."""

from decimal import Decimal

import pytest
from pyspark.sql import types as T

from fleetcrm.operators.billing import reconcile_payments
from fleetcrm.plans import billing as plans
from fleetcrm.sources.schemas import INVOICES, PAYMENT_LOG
from tests.compare import assert_same

CASES = [(plans.invoice_aging, plans.INVOICE_AGING_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def _rows(spark, schema: T.StructType, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_payment_verdicts(spark):
    # Made-up gateway answers: (transaction, invoice, amount, approved).
    answers = [("ok", 1, "10.00", "1"), ("missing", 1, "10.00", "1"), ("repeated", 1, "10.00", "1"), ("other-invoice", 1, "10.00", "1"),
               ("other-customer", 1, "10.00", "1"), ("unknown-invoice", 9, "10.00", "1"), ("amount", 1, "10.50", "1"),
               ("no-number", 1, "ten", "1"), ("declined", 1, "10.00", "0")]
    log = [{"kind": "answer", "invoice_id": i, "body": f"transaction_approved=0&transaction%5Fapproved={ok}&transaction_id={t}&transaction_amount={a}"}
           for t, i, a, ok in answers] + [{"kind": "answer", "invoice_id": 2, "body": "transaction_approved=1&transaction_id=ok&transaction_amount=3"},
                                          {"kind": "answer", "body": None}, {"kind": "answer", "body": ""}]
    postings = [("ok", 1, 5), ("repeated", 1, 5), ("repeated", 1, 5), ("other-invoice", 2, 5), ("other-customer", 1, 6), ("unknown-invoice", 9, 5),
                ("amount", 1, 5), ("no-number", 1, 5), ("declined", 1, 5), ("", 1, 5), (None, 1, 5)]
    log += [{"kind": "posting", "trans_id": t, "invoice_id": i, "customer_id": c, "amount": Decimal(10)} for t, i, c in postings]
    log = [{**r, "entry_id": n} for n, r in enumerate(log)]
    invoices = [{"invoice_id": 1, "customer_id": 5}, {"invoice_id": 2, "customer_id": 5}]
    got = {r.transaction_id: r.verdict for r in reconcile_payments(_rows(spark, PAYMENT_LOG, log), _rows(spark, INVOICES, invoices)).collect()}
    assert got == {"ok": "ok", "missing": "missing", "repeated": "repeated", "other-invoice": "foreign", "other-customer": "foreign",
                   "unknown-invoice": "foreign", "amount": "amount", "no-number": "amount", "declined": "unapproved"}
