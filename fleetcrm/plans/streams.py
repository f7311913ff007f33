"""Streaming jobs run over a folder's tables as if they were landing now.

Each job streams one table to the end of what has landed, with its
checkpoint and output in a fresh folder of the shared folder, and returns
the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcrm.session import run_dir
from fleetcrm.sources import place_pages as pp
from fleetcrm.streaming import ingest as stream_ingest_job
from fleetcrm.streaming import payments as payments_job
from fleetcrm.streaming import jobs

STREAM_MONTHLY_USAGE_SQL = """SELECT CAST(date_trunc('month', dt_acquired) AS DATE) AS month,
       CAST(coalesce(sum(api_requests), 0) AS BIGINT) AS api_requests,
       coalesce(sum(api_requests), 0) >= 8000 AS over_cap
FROM api_usage_log GROUP BY 1"""


def stream_monthly_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Running API usage per calendar month over the usage log read as a stream, with an over-cap flag."""
    return jobs.run_monthly_usage(spark, folder, run_dir(spark, "stream_monthly_usage"))


STREAM_NEW_SEARCHES_SQL = """SELECT lower(rtrim(location)) AS location_key, lower(rtrim(keyword)) AS keyword_key, miles,
       min(dt_acquired) AS first_at, CAST(count(*) AS BIGINT) AS times
FROM api_usage_log
WHERE app = 'leadgen' AND location IS NOT NULL AND keyword IS NOT NULL AND miles IS NOT NULL
GROUP BY 1, 2, 3"""


def stream_new_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Each location, keyword and radius search let through once, with no expiry."""
    return jobs.run_new_searches(spark, folder, run_dir(spark, "stream_new_searches"))


STREAM_CHARGE_REQUESTS_SQL = f"""WITH {pp.COUNTED_PAGES_CTE},
run_costs AS (SELECT run_id, campaign_id, count(*) + sum(n_results) AS cost FROM counted GROUP BY run_id, campaign_id)
SELECT campaign_id, CAST(count(*) AS BIGINT) AS runs, CAST(sum(cost) AS BIGINT) AS cost
FROM run_costs GROUP BY campaign_id"""


def stream_charge_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Running request charge per campaign over landed pages read as a stream,
    each run's pages counted once."""
    return jobs.run_charge_requests(spark, folder, run_dir(spark, "stream_charge_requests"))


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Sweep ingestion of each arriving batch of landed runs against everything
    accepted so far; returns the decisions of every batch."""
    return stream_ingest_job.run_ingest(spark, folder, run_dir(spark, "stream_ingest"))


STREAM_PAYMENTS_SQL = r"""WITH answers AS (
  SELECT *, list_extract(list_filter(string_split(coalesce(body, ''), '&'), lambda p: starts_with(p, 'transaction_approved=')), -1) = 'transaction_approved=1' AS ok,
         coalesce(url_decode(substr(list_extract(list_filter(string_split(coalesce(body, ''), '&'), lambda p: starts_with(p, 'transaction_id=')), -1), 16)), '') AS tid
  FROM payment_log WHERE kind = 'answer'),
charges AS (SELECT request_id, invoice_id, tid, arg_min(amount, entry_id) AS amount FROM answers WHERE ok GROUP BY ALL),
asked AS (
  SELECT request_id, invoice_id, arg_min(amount, entry_id) AS requested FROM payment_log
  WHERE kind = 'request' AND amount > 0 AND invoice_id > 0 GROUP BY ALL),
pairs AS (SELECT request_id, invoice_id FROM asked UNION SELECT request_id, invoice_id FROM answers)
SELECT p.request_id, p.invoice_id, (SELECT requested FROM asked a WHERE a.request_id IS NOT DISTINCT FROM p.request_id AND a.invoice_id = p.invoice_id) AS requested,
  (SELECT count(*) FROM charges c WHERE c.request_id IS NOT DISTINCT FROM p.request_id AND c.invoice_id = p.invoice_id) AS charges,
  CAST((SELECT coalesce(sum(amount), 0) FROM charges c WHERE c.request_id IS NOT DISTINCT FROM p.request_id AND c.invoice_id = p.invoice_id) AS DECIMAL(18,2)) AS charged,
  CASE WHEN EXISTS (FROM charges c WHERE c.request_id IS NOT DISTINCT FROM p.request_id AND c.invoice_id = p.invoice_id) THEN 'approved'
       WHEN EXISTS (FROM answers c WHERE c.request_id IS NOT DISTINCT FROM p.request_id AND c.invoice_id = p.invoice_id) THEN 'declined'
       ELSE 'unanswered' END AS status
FROM pairs p"""


def stream_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Card payments settled as they arrive: every invoice of every request with its charges and status."""
    return payments_job.run_payments(spark, folder, run_dir(spark, "stream_payments"))
