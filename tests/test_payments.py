"""Card payments against SQL, by hand-made cases, and as a stream that is stopped and fed out of order."""

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal as D

import pytest

from fleetcrm.operators import payments as pay
from fleetcrm.plans import payments as plans
from fleetcrm.plans import streams
from fleetcrm.sources.schemas import SCHEMAS
from fleetcrm.sources.tables import Tables
from fleetcrm.streaming.payments import run_payments
from tests.compare import assert_same, duck_rows, spark_rows

DAY = dt.datetime(2024, 3, 5, 17, 4)


@pytest.mark.parametrize("job,sql", [(plans.explode_allocations, plans.EXPLODE_ALLOCATIONS_SQL), (plans.invoice_view, plans.INVOICE_VIEW_SQL)],
                         ids=["explode_allocations", "invoice_view"])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.fixture
def log(spark):
    """A made-up log: two requests, answers that are repeated, declined, late or missing, and one posting."""
    ok, no = "transaction_approved=1&card_brand=VISA%20Debit&transaction_id=", "transaction_approved=1&transaction_approved=0&error_message=no"
    rows = [
        dict(kind="request", request_id=1, customer_id=9, invoice_id=5, amount=D(10), card_name="Ann", card_last4="4242", card_month=3, card_year=2027, email="a@x"),
        dict(kind="request", request_id=1, customer_id=9, invoice_id=6, amount=D(0)),
        dict(kind="request", request_id=1, customer_id=9, invoice_id=7, amount=D(4)),
        dict(kind="request", request_id=1, customer_id=9, invoice_id=8, amount=D(3)),
        dict(kind="request", request_id=2, customer_id=9, invoice_id=77, amount=D(2)),
        dict(kind="request", request_id=2, customer_id=9, invoice_id=10, amount=D(6)),
        dict(kind="request", request_id=2, customer_id=9, invoice_id=11, amount=D(1)),
        dict(kind="answer", request_id=1, invoice_id=7, amount=D(4), body=no),
        *[dict(kind="answer", request_id=1, invoice_id=5, amount=D(10), body=ok + "T5")] * 2,
        dict(kind="answer", request_id=2, invoice_id=77, amount=D(2), body=ok + "T77"),
        dict(kind="answer", request_id=2, invoice_id=10, amount=D(6), body=ok + "T10"),
        dict(kind="answer", request_id=2, invoice_id=11, amount=D(1), body=ok + "T11"),
        dict(kind="posting", customer_id=9, invoice_id=11, amount=D(1), trans_id="T11"),
    ]
    return spark.createDataFrame([dict(r, entry_id=i, logged_at=DAY) for i, r in enumerate(rows, 1)], SCHEMAS["payment_log"])


def test_charges_are_posted_once_or_explained(spark, log):
    invoices = spark.createDataFrame([(5, 9), (7, 9), (8, 9), (10, 4), (11, 9)], "invoice_id long, customer_id long")
    posted = pay.post_payments(log, invoices)
    got = {(r["invoice_id"], r["posting_id"], r["problem"], r["amount"]) for r in posted.collect()}
    assert got == {(5, 15, None, D(10)), (77, None, "unknown invoice", D(2)), (10, None, "other customer", D(6))}
    row = pay.build_receipts(posted.where("posting_id is not null")).first()
    assert (row["invoice_number"], row["card_num"], row["card_expiration"], row["card_brand"]) == ("FC1005", "************4242", "0327", "VISA Debit")
    asked, answers = pay.allocations(log), pay.gateway_answers(log)
    outcomes = pay.classify_payments(asked, answers)
    assert {r["invoice_id"]: r["status"] for r in outcomes.collect()} == {5: "approved", 7: "declined", 8: "unanswered", 77: "approved", 10: "approved", 11: "approved"}
    ledger = log.unionByName(pay.ledger_rows(posted), allowMissingColumns=True)
    told = {r["request_id"]: (r["confirmation_ids"], r["declines"]) for r in pay.payment_confirmations(outcomes, pay.charges(answers), ledger).collect()}
    assert told == {1: ("15", ["Payment for invoice FC1007 declined", "Payment for invoice FC1008 declined"]), 2: ("14", [])}
    customers = spark.createDataFrame([(9, "Acme")], "in_customer_id long, st_company_name string")
    report = pay.payment_report(ledger, customers, DAY.date()).collect()
    assert sorted(tuple(r) for r in report) == [("3/5/24 17:04", D(1), "FC1011", "Acme"), ("3/5/24 17:04", D(10), "FC1005", "Acme")]


def test_jobs_run_over_the_payment_log(spark, sf_dir):
    for job in (plans.decode_gateway_log, plans.classify_payments, plans.post_payments, plans.build_receipts, plans.payment_confirmations, plans.payment_report):
        assert job(spark, sf_dir).count() > 0, job.__name__


def test_streamed_payments_in_any_order_with_restarts(spark, sf_dir, duck):
    rows = Tables(spark, sf_dir)["payment_log"].collect()
    random.Random(3).shuffle(rows)
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="payments-")
    os.symlink(os.path.join(sf_dir, "invoices.parquet"), os.path.join(landing, "invoices.parquet"))
    for part in (rows[::2], rows[1::2]):
        spark.createDataFrame(part, SCHEMAS["payment_log"]).coalesce(1).write.mode("append").parquet(os.path.join(landing, "payment_log.parquet"))
        settled = run_payments(spark, landing, out)
    assert spark_rows(settled) == duck_rows(duck, streams.STREAM_PAYMENTS_SQL)
    ledger = spark.read.parquet(os.path.join(out, "ledger"))
    assert ledger.count() == ledger.select("request_id", "invoice_id", "transaction_id").distinct().count() == sum(r["charges"] for r in settled.collect())
    assert ledger.where("problem is not null").count() > 0
