"""Card payments against invoices: allocations, gateway outcomes, receipts,
the payment ledger and the daily payment report.

The payment log holds requests that pay one or more invoices, the gateway's
form-encoded answers, and postings. Charging itself is outside Spark (a retried
task would charge twice); these operators read what the gateway answered.
No security code appears in any schema, and cards appear only as the last
four digits behind asterisks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcrm.operators.keys import assign_dense_ids, max_key

MONEY = "decimal(18,2)"
INVOICE_PREFIX = "FC"
INVOICE_OFFSET = 1000
RECEIPT_MASK = "************"
PAGE_MASK = "****"
TRANSACTION_TYPE = "SALE"
REPORT_TIME = "M/d/yy H:mm"


def invoice_number(invoice_id: str | Column = "invoice_id") -> Column:
    c = F.col(invoice_id) if isinstance(invoice_id, str) else invoice_id
    return F.concat(F.lit(INVOICE_PREFIX), (c + INVOICE_OFFSET).cast("string"))


def allocations(log: DataFrame) -> DataFrame:
    """What card payment requests ask for: one row per invoice paid, numbered within its request. Entries without an
    invoice or with an amount of 0 or less are skipped."""
    place = F.row_number().over(Window.partitionBy("request_id").orderBy("entry_id"))
    return log.where("kind = 'request' and amount > 0 and invoice_id > 0").select(
        "entry_id", "request_id", place.alias("pos"), "customer_id", "invoice_id", "amount", "card_name", "card_last4", "card_month", "card_year", "email")


def form_value(body: Column, key: str) -> Column:
    """The last value of ``key`` in a form-encoded body, URL-decoded (a stray
    escape keeps the raw text); NULL when the key is absent."""
    def name(p: Column) -> Column:
        raw = F.substring_index(p, "=", 1)
        return F.coalesce(F.try_url_decode(raw), raw)

    pairs = F.transform(F.split(body, "&"), lambda p: F.struct(
        name(p).alias("k"),
        F.when(F.instr(p, "=") > 0, p.substr(F.instr(p, "=") + 1, F.length(p))).alias("v")))
    hit = F.try_element_at(F.filter(pairs, lambda s: s["k"] == key), F.lit(-1))["v"]
    return F.coalesce(F.try_url_decode(hit), hit)


def gateway_answers(log: DataFrame) -> DataFrame:
    """The gateway's answers to charge attempts, decoded; a repeated key keeps its last value. Approved only when the
    approval value is exactly '1'."""
    body = F.col("body")
    return log.where("kind = 'answer'").select(
        "entry_id", "request_id", "invoice_id", "amount", "logged_at",
        form_value(body, "transaction_approved").eqNullSafe(F.lit("1")).alias("approved"),
        form_value(body, "card_brand").alias("card_brand"), F.coalesce(form_value(body, "transaction_id"), F.lit("")).alias("transaction_id"),
        form_value(body, "error_message").alias("error_message"))


def charges(answers: DataFrame) -> DataFrame:
    """Approved charges. Answers with one transaction id about one invoice of a request are one charge, however often they
    landed; the entry that was logged first counts."""
    first = F.min_by(F.struct("entry_id", "amount", "card_brand", "logged_at"), "entry_id").alias("first")
    return answers.where("approved").groupBy("request_id", "invoice_id", "transaction_id").agg(first) \
        .select("request_id", "invoice_id", "transaction_id", "first.*")


def settle(asked: DataFrame, answers: DataFrame) -> DataFrame:
    """Per invoice of a request (NULL is a value like any other): the amount first ``requested``, the number of
    ``charges`` and their sum ``charged``, and ``status``: approved with a charge, else declined with an answer, else
    unanswered. Repeated answers and their order make no difference."""
    events = asked.select("request_id", "invoice_id", F.struct("entry_id", "amount").alias("asked")) \
        .unionByName(answers.select("request_id", "invoice_id", F.lit(True).alias("answered")), allowMissingColumns=True) \
        .unionByName(charges(answers).select("request_id", "invoice_id", F.col("amount").alias("charge")), allowMissingColumns=True)
    status = F.when(F.col("charges") > 0, "approved").when(F.col("answered"), "declined").otherwise("unanswered")
    return events.groupBy("request_id", "invoice_id").agg(
        F.min("asked")["amount"].alias("requested"), F.count("charge").alias("charges"),
        F.coalesce(F.sum("charge"), F.lit(0)).cast(MONEY).alias("charged"), F.max("answered").alias("answered"),
    ).withColumn("status", status).drop("answered")


def classify_payments(asked: DataFrame, answers: DataFrame) -> DataFrame:
    """Every allocation with its outcome; all but the approved ones, those without an answer included, get a decline
    message."""
    outcome = settle(asked, answers).select("request_id", "invoice_id", "status")
    approved = F.col("status") == "approved"
    return asked.join(outcome, ["request_id", "invoice_id"]).select(
        "request_id", "pos", "customer_id", "invoice_id", "amount", "status",
        F.when(~approved, F.concat(F.lit("Payment for invoice "), invoice_number(), F.lit(" declined"))).alias("decline_message"))


def with_problems(charged: DataFrame, asked: DataFrame, invoices: DataFrame) -> DataFrame:
    """Charges with the ``customer_id`` who paid and a ``problem``: ``unknown invoice``, ``other customer`` (the invoice is
    somebody else's) or ``no request``; NULL if the charge can be posted."""
    who = asked.groupBy("request_id", "invoice_id").agg(F.min_by(F.struct("customer_id", "card_name", "card_last4", "card_month", "card_year", "email"), "entry_id").alias("who"))
    owners = invoices.select("invoice_id", F.col("customer_id").alias("_owner"), F.lit(True).alias("_known"))
    known = charged.join(who, ["request_id", "invoice_id"], "left").join(owners, "invoice_id", "left")
    problem = F.when(F.col("_known").isNull(), "unknown invoice").when(F.col("who").isNull(), "no request") \
        .when(~F.coalesce(F.col("_owner") == F.col("who.customer_id"), F.lit(False)), "other customer")
    return known.select(*charged.columns, "who.*", problem.alias("problem"))


def invoice_view(invoices: DataFrame, log: DataFrame, branches: DataFrame, legacy_cutoff: int = 0) -> DataFrame:
    """Approved invoices with the amount paid, branch city, payment term, distinct unit names in listed order, billing
    email and whether the invoice uses the legacy layout (``invoice_id <= legacy_cutoff``). An invoice without a customer
    yields nothing."""
    paid = log.where("kind = 'posting'").groupBy("invoice_id").agg(F.sum("amount").alias("paid"))
    cities = branches.select(F.col("in_location_id").alias("location_id"), F.col("st_city").alias("location"))
    names = F.array_distinct(F.filter(F.transform("unit_types", lambda u: u["title"]), lambda name: name.isNotNull()))
    return invoices.where("is_approved = 1 and customer_id <> 0").join(paid, "invoice_id", "left").join(cities, "location_id", "left").select(
        "invoice_id", invoice_number().alias("invoice_number"), "customer_id", "location_id", "location", "term_title", names.alias("unit_names"),
        F.col("amount").alias("total"), F.coalesce("paid", F.lit(0)).cast(MONEY).alias("paid"), "billing_email",
        (F.col("invoice_id") <= legacy_cutoff).alias("legacy_layout"))


def build_receipts(charged: DataFrame) -> DataFrame:
    """Receipt fields per charge: invoice number, masked card for the
    receipt and for the page, expiry as ``MMyy``, type, subject and time."""
    return charged.select(
        "request_id", "invoice_id", "customer_id", "amount", "card_brand", "transaction_id",
        invoice_number().alias("invoice_number"),
        F.concat(F.lit(RECEIPT_MASK), F.col("card_last4")).alias("card_num"),
        F.concat(F.lit(PAGE_MASK), F.col("card_last4")).alias("card_display"),
        F.date_format(F.make_date(F.col("card_year"), F.col("card_month"), F.lit(1)), "MMyy").alias("card_expiration"),
        F.lit(TRANSACTION_TYPE).alias("transaction_type"),
        F.concat(F.lit("Transaction Receipt For #"), invoice_number()).alias("subject"),
        F.col("card_name").alias("name"), "email", F.date_format("logged_at", "yyyy-MM-dd HH:mm:ss").alias("trans_time"))


def post_payments(log: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every approved charge that the ledger lacks, with a new ``posting_id`` after the log's largest key, in the order the
    answers were logged. A charge with a ``problem`` isn't posted: its id is NULL. Declines don't hold up other charges."""
    asked, answers = allocations(log), gateway_answers(log)
    posted = log.where("kind = 'posting' and trans_id <> ''").select(F.col("trans_id").alias("transaction_id"))
    found = with_problems(charges(answers).join(posted, "transaction_id", "left_anti"), asked, invoices)
    numbered = assign_dense_ids(found.where("problem is null"), ["entry_id"], max_key(log, "entry_id"), "posting_id")
    return numbered.unionByName(found.where("problem is not null"), allowMissingColumns=True)


def ledger_rows(posted: DataFrame) -> DataFrame:
    """Posted charges as rows of the payment log."""
    return posted.where("posting_id is not null").select(
        F.col("posting_id").alias("entry_id"), F.lit("posting").alias("kind"), "invoice_id", "amount", "logged_at", "customer_id",
        F.col("transaction_id").alias("trans_id"))


def payment_confirmations(outcomes: DataFrame, charged: DataFrame, log: DataFrame) -> DataFrame:
    """Per request: the posting ids of its charges in the order of its invoices, comma-joined, and its decline messages.
    A transaction that was posted twice is confirmed by its first posting."""
    postings = log.where("kind = 'posting' and trans_id <> ''").groupBy(F.col("trans_id").alias("transaction_id")).agg(F.min("entry_id").alias("posting_id"))
    ids = charged.join(postings, "transaction_id").select("request_id", "invoice_id", "posting_id")

    def listed(c: str) -> Column:
        found = F.array_sort(F.collect_set(F.when(F.col(c).isNotNull(), F.struct("pos", c))))
        return F.transform(found, lambda s: s[c].cast("string"))

    return outcomes.join(ids, ["request_id", "invoice_id"], "left").groupBy("request_id").agg(
        F.array_join(listed("posting_id"), ",").alias("confirmation_ids"), listed("decline_message").alias("declines"))


def payment_report(log: DataFrame, customers: DataFrame, day: dt.date) -> DataFrame:
    """The daily card payment report: authorization time, amount, description and company of the card payments posted on
    ``day``; no totals."""
    names = customers.select(F.col("in_customer_id").alias("customer_id"), F.col("st_company_name").alias("COMPANY"))
    today = (F.col("logged_at") >= F.lit(day)) & (F.col("logged_at") < F.lit(day + dt.timedelta(days=1)))
    return log.where("kind = 'posting' and trans_id <> ''").where(today).join(names, "customer_id", "left").select(
        F.date_format("logged_at", REPORT_TIME).alias("AUTHORIZATION_DATE"), F.col("amount").alias("TRANSACTION_AMOUNT"),
        invoice_number().alias("DESCRIPTION"), "COMPANY")


def write_payment_report(report: DataFrame, folder: str, day: dt.date) -> str:
    """Writes the report as CSV with a header, in a folder named for its day
    (``M-d-yy``); a second run of a day replaces that day only."""
    label = f"{day.month}-{day.day}-{day.strftime('%y')}"
    report.withColumn("report_date", F.lit(label)).write.partitionBy("report_date") \
        .option("header", True).mode("overwrite").option("partitionOverwriteMode", "dynamic").csv(folder)
    return f"{folder}/report_date={label}"
