"""What lead campaigns cost and bring in, and when the monthly API cap was reached."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcrm.functions.columns import dedup_phone
from fleetcrm.operators import campaigns as cp
from fleetcrm.operators import quota
from fleetcrm.plans.graphs import customer_phones
from fleetcrm.plans.ingest import run_decisions
from fleetcrm.sources import place_pages as pp
from fleetcrm.sources.tables import Tables

FIRST_MONTH, LAST_MONTH = dt.date(2023, 1, 1), dt.date(2025, 12, 1)

# The monthly API cap and the month from which each value held.
API_CAPS = [
    (dt.date(2023, 1, 1), 1200), (dt.date(2023, 9, 1), 2500), (dt.date(2024, 3, 1), 8000),
    (dt.date(2024, 10, 1), 900), (dt.date(2025, 2, 1), 6000), (dt.date(2025, 12, 1), 8000),
]


def cap_of_month(caps: list[tuple[dt.date, int]]) -> Column:
    """The cap in force in the column ``month``."""
    cap = F.lit(None).cast("bigint")
    for since, limit in sorted(caps):
        cap = F.when(F.col("month") >= F.lit(since), F.lit(limit).cast("bigint")).otherwise(cap)
    return cap


def cap_breaches(usage: DataFrame, caps: list[tuple[dt.date, int]], first: dt.date, last: dt.date) -> DataFrame:
    """Per month, when usage reached the cap then in force and how many requests came after that moment.

    Running totals are taken in two steps: over the minutes of a month, then inside each minute. No task holds a
    month's log, and late or repeated rows count at their own time.
    """
    ts = F.col("dt_acquired")
    moments = usage.where(cp.in_months(ts, first, last)).groupBy(ts.alias("at")).agg(F.coalesce(F.sum("api_requests"), F.lit(0)).alias("n")) \
        .withColumn("minute", F.date_trunc("minute", "at").cast("timestamp_ntz")).withColumn("month", F.trunc(F.to_date("at"), "month"))
    before = Window.partitionBy("month").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy("month", "minute").agg(F.sum("n").alias("n")).select(
        "month", "minute", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    used = F.col("earlier") + F.sum("n").over(Window.partitionBy("month", "minute").orderBy("at"))
    cap = cap_of_month(caps)
    reached = moments.join(minutes, ["month", "minute"]).select("month", "at", used.alias("used")).where(F.col("used") >= cap) \
        .groupBy("month").agg(F.min(F.struct("at", "used")).alias("hit"))
    return cp.monthly_usage(usage, first, last).join(reached, "month", "left").select(
        "month", "api_requests", cap.alias("cap"), F.col("hit.at").alias("reached_at"),
        F.coalesce(F.col("api_requests") - F.col("hit.used"), F.lit(0)).cast("bigint").alias("requests_after"))


API_CAP_BREACHES_SQL = """WITH caps(since, cap) AS (VALUES
  (DATE '2023-01-01', 1200), (DATE '2023-09-01', 2500), (DATE '2024-03-01', 8000),
  (DATE '2024-10-01', 900), (DATE '2025-02-01', 6000), (DATE '2025-12-01', 8000)),
months AS (
  SELECT CAST(m AS DATE) AS month, (SELECT max_by(cap, since) FROM caps WHERE since <= m) AS cap
  FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) g(m)),
log AS (SELECT CAST(date_trunc('month', dt_acquired) AS DATE) AS month, dt_acquired, coalesce(api_requests, 0) AS n FROM api_usage_log),
running AS (SELECT *, sum(n) OVER (PARTITION BY month ORDER BY dt_acquired RANGE UNBOUNDED PRECEDING) AS used FROM log),
hit AS (SELECT month, min(dt_acquired) AS reached_at FROM running JOIN months USING (month) WHERE used >= cap GROUP BY month)
SELECT m.month, CAST(coalesce(sum(l.n), 0) AS BIGINT) AS api_requests, CAST(m.cap AS BIGINT) AS cap, h.reached_at,
       CAST(coalesce(sum(l.n) FILTER (l.dt_acquired > h.reached_at), 0) AS BIGINT) AS requests_after
FROM months m LEFT JOIN log l USING (month) LEFT JOIN hit h USING (month) GROUP BY m.month, m.cap, h.reached_at"""


def api_cap_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Per month from 2023 to 2025, when API usage reached the cap and how many requests followed."""
    return cap_breaches(Tables(spark, folder)["api_usage_log"], API_CAPS, FIRST_MONTH, LAST_MONTH)


def campaign_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Search runs, API requests and new leads per campaign and day. A run belongs to the campaign and day of its first
    page, even if later pages land days after it."""
    t = Tables(spark, folder)
    start = F.min_by(F.struct("campaign_id", F.to_date("fetched_at").alias("day")), "page_no")
    # Results are only counted, so one field of each is read and moved.
    pages = t["place_pages"].withColumn("results", F.col("results.result_place_id"))
    runs = pp.counted_pages(pages).groupBy("run_id").agg(
        start.alias("start"), (F.count("*") + F.sum("n_results")).alias("requests"))
    leads = run_decisions(t).groupBy("run_id").agg(F.count_if("is_new_lead").alias("leads"))
    return runs.join(leads, "run_id", "left").groupBy("start.campaign_id", "start.day").agg(
        F.count("*").alias("runs"), F.sum("requests").cast("bigint").alias("requests"),
        F.coalesce(F.sum("leads"), F.lit(0)).cast("bigint").alias("new_leads"))


CAMPAIGN_RETURN_SQL = f"""WITH {pp.CANDIDATES_CTE},
phones AS (
  SELECT in_customer_id AS id, translate(st_phone, '+-() ', '') AS phone FROM customer_accounts
  UNION SELECT in_customer_id, translate(st_phone_number, '+-() ', '') FROM customer_contacts),
places AS (
  SELECT DISTINCT ON (place_id) place_id, campaign_id FROM cand WHERE place_id IS NOT NULL
  ORDER BY place_id, run_id, page_no, position),
leads AS (
  SELECT p.campaign_id, l.dt_created, lower(trim(l.status)) AS status, translate(l.st_phone, '+-() ', '') AS phone
  FROM unqualified_leads l JOIN places p USING (place_id)),
won AS (
  SELECT DISTINCT l.campaign_id, c.in_customer_id FROM leads l JOIN phones p ON p.phone = l.phone
  JOIN customer_accounts c ON c.in_customer_id = p.id WHERE l.phone <> '' AND c.dt_created >= l.dt_created)
SELECT g.id,
  CAST((SELECT coalesce(count(*) + sum(n_results), 0) FROM counted k WHERE k.campaign_id = g.id) AS BIGINT) AS requests,
  (SELECT count(*) FROM leads l WHERE l.campaign_id = g.id) AS leads,
  (SELECT count(*) FROM leads l WHERE l.campaign_id = g.id AND status = 'customer') AS converted,
  (SELECT count(*) FROM won w WHERE w.campaign_id = g.id) AS customers,
  (SELECT coalesce(sum(i.amount), 0) FROM won w JOIN invoices i ON i.customer_id = w.in_customer_id
   WHERE w.campaign_id = g.id AND i.is_approved = 1) AS invoiced
FROM leadgen_campaigns g"""


def campaign_return(spark: SparkSession, folder: str) -> DataFrame:
    """What each campaign brought in: requests spent, leads found and converted, customers won and their invoices.

    A place counts for the campaign that found it first. A customer is won when it shares a phone with one of the
    campaign's leads and isn't older than that lead; only the oldest lead of a phone has to be compared.
    """
    t = Tables(spark, folder)
    pages = t["place_pages"]
    places = pp.candidates(pages).where("place_id is not null").groupBy("place_id").agg(
        F.min_by("campaign_id", F.struct(*pp.CANDIDATE_KEY)).alias("id"))
    leads = t.cols("unqualified_leads", "place_id", "status", "st_phone", "dt_created").join(places, "place_id")
    found = leads.groupBy("id").agg(F.count("*").alias("leads"), F.count_if(F.lower(F.trim("status")) == "customer").alias("converted"))
    phones = leads.select("id", "dt_created", dedup_phone("st_phone").alias("phone")).where("phone <> ''") \
        .groupBy("id", "phone").agg(F.min("dt_created").alias("since"))
    customers = t.cols("customer_accounts", "in_customer_id", "dt_created").withColumnRenamed("in_customer_id", "customer_id")
    won = phones.join(customer_phones(t), "phone").groupBy("id", "customer_id").agg(F.min("since").alias("since")) \
        .join(customers, "customer_id").where("dt_created >= since")
    billed = t.cols("invoices", "customer_id", "amount", "is_approved").where("is_approved = 1").groupBy("customer_id").agg(F.sum("amount").alias("amount"))
    value = won.join(billed, "customer_id", "left").groupBy("id").agg(F.count("*").alias("customers"), F.sum("amount").alias("invoiced"))
    costs = cp.charge_requests(t["leadgen_campaigns"], cp.run_costs(pages)).select("id", F.col("cost").alias("requests"))

    def filled(name: str, kind: str):
        return F.coalesce(name, F.lit(0)).cast(kind).alias(name)

    return costs.join(found, "id", "left").join(value, "id", "left").select(
        "id", "requests", filled("leads", "bigint"), filled("converted", "bigint"), filled("customers", "bigint"), filled("invoiced", "decimal(18,2)"))


def replay_quota(spark: SparkSession, folder: str) -> DataFrame:
    """Which past search runs the campaigns' request limits and the monthly API cap would have let through, had they been
    enforced from the start. The other app's requests count for the month; runs of unknown campaigns are left out."""
    t = Tables(spark, folder)
    pages = pp.counted_pages(t["place_pages"])
    started = pages.where("page_no = 1").select("run_id", F.col("fetched_at").alias("at"))
    limits = t.cols("leadgen_campaigns", "id", "lead_amount").withColumnRenamed("id", "campaign_id")
    runs = cp.costs_of(pages).select("run_id", "campaign_id", "cost").join(started, "run_id").join(limits, "campaign_id")
    others = t["api_usage_log"].where(F.col("app") != cp.LEADGEN_APP).select(F.col("dt_acquired").alias("at"), F.col("api_requests").alias("n"))
    return quota.replay_quota(runs, others, cap_of_month(API_CAPS))
