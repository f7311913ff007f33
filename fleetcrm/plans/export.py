"""Export jobs: customer and quote documents written as JSON Lines for the scheduling service."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetcrm.operators import export as ex
from fleetcrm.session import run_dir
from fleetcrm.sources.tables import Tables, write_snapshot

CUSTOMER_PAYLOADS_SQL = """WITH q AS (SELECT DISTINCT quote_id, customer_id FROM quote_line_items)
SELECT q.quote_id, q.customer_id,
  json_object('crmCustomerId', c.in_customer_id, 'name', c.st_company_name, 'street1', c.st_customer_street1,
              'street2', c.st_customer_street2, 'city', c.st_customer_city, 'state', c.st_customer_state,
              'zipCode', c.st_customer_zip)::VARCHAR AS payload
FROM q JOIN customer_accounts c ON c.in_customer_id = q.customer_id
WHERE c.st_company_name IS NOT NULL AND c.st_company_name NOT IN ('', '0')"""


def write_json_lines(docs: DataFrame, path: str) -> None:
    """One document per line, written by the tasks in parallel."""
    docs.select("payload").write.text(path)


def customer_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One customer document per quote, for customers with a company name,
    written as JSON Lines."""
    t = Tables(spark, folder)
    docs = ex.customer_payloads(t["quote_line_items"], t["customer_accounts"])
    out = run_dir(spark, "customer_payloads")
    docs.write.parquet(os.path.join(out, "customer_payloads.parquet"))
    done = spark.read.parquet(os.path.join(out, "customer_payloads.parquet"))
    write_json_lines(done, os.path.join(out, "customer_payloads.jsonl"))
    return done


QUOTE_PAYLOADS_SQL = """WITH ready AS (
  SELECT in_customer_id, external_id, in_franchise_id FROM customer_accounts
  WHERE st_company_name IS NOT NULL AND st_company_name NOT IN ('', '0') AND external_id IS NOT NULL
    AND external_id <> ''),
pq AS (
  SELECT quote_id, min(customer_id) AS customer_id,
         arg_min(service_address_id, quote_service_address_id) AS address_id,
         list({'id': id, 'units': units, 'unitTypesDisplayName': unit_types_display_name,
               'adjustedPrice': adjusted_price} ORDER BY id) AS units
  FROM quote_line_items GROUP BY quote_id)
SELECT pq.quote_id,
  json_object('customerId', r.external_id, 'branchCode', r.in_franchise_id, 'street1', a.st_service_street1,
              'street2', a.st_service_street2, 'city', a.st_service_city, 'state', a.st_service_state,
              'zipCode', a.st_service_zip, 'crmQuoteId', pq.quote_id, 'units', pq.units)::VARCHAR AS payload
FROM pq JOIN ready r ON r.in_customer_id = pq.customer_id
LEFT JOIN service_addresses a ON a.in_customer_address_id = pq.address_id"""


def quote_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One quote document with nested units per quote whose customer already
    has an external id, written as JSON Lines."""
    t = Tables(spark, folder)
    docs = ex.quote_payloads(t["quote_line_items"], t["customer_accounts"], t["service_addresses"])
    out = run_dir(spark, "quote_payloads")
    docs.write.parquet(os.path.join(out, "quote_payloads.parquet"))
    done = spark.read.parquet(os.path.join(out, "quote_payloads.parquet"))
    write_json_lines(done, os.path.join(out, "quote_payloads.jsonl"))
    return done


EXPORT_BACKLOG_SQL = """WITH answers AS (
  SELECT st_type, in_customer_id, quote_id,
         coalesce(json_type(CASE WHEN json_valid(st_text) THEN st_text END, '$.data.id') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
                  AND (CASE WHEN json_valid(st_text) THEN st_text END) ->> '$.data.id' <> '', false) AS has_id
  FROM account_activity WHERE kind = 'export'),
c AS (SELECT in_customer_id AS customer_id, count(*) AS n, bool_or(has_id) AS done FROM answers WHERE st_type = 'customer' GROUP BY ALL),
q AS (SELECT quote_id, count(*) AS n, bool_or(has_id) AS done FROM answers WHERE st_type = 'quote' GROUP BY ALL),
quotes AS (
  SELECT quote_id, min(customer_id) AS customer_id FROM quote_line_items
  GROUP BY quote_id HAVING coalesce(max(external_id), '') = ''),
steps AS (
  SELECT w.quote_id, w.customer_id, c.n AS customer_n, q.n AS quote_n,
         CASE WHEN coalesce(a.st_company_name, '') IN ('', '0') THEN 'get_customer'
              WHEN coalesce(a.external_id, '') = '' AND NOT coalesce(c.done, false) THEN 'post_customer' ELSE 'post_quote' END AS step
  FROM quotes w LEFT JOIN q USING (quote_id) LEFT JOIN c USING (customer_id)
  LEFT JOIN customer_accounts a ON a.in_customer_id = w.customer_id WHERE NOT coalesce(q.done, false))
SELECT quote_id, customer_id, step,
       coalesce(CASE step WHEN 'post_customer' THEN customer_n WHEN 'post_quote' THEN quote_n END, 0) AS attempts FROM steps"""


def export_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes that the scheduling service doesn't hold yet, with the step each is stuck at and the attempts made there."""
    t = Tables(spark, folder)
    return ex.export_backlog(t["quote_line_items"], t["customer_accounts"], t["account_activity"].where("kind = 'export'"))


APPLY_EXTERNAL_IDS_SQL = """WITH answers AS (
  SELECT st_type, CASE WHEN st_type = 'quote' THEN quote_id ELSE in_customer_id END AS entity_id, st_text, activity_id, dt_created,
    CASE WHEN json_valid(st_text) AND json_type(st_text, '$.data.id') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
         THEN nullif(json_extract_string(st_text, '$.data.id'), '') END AS new_id
  FROM account_activity WHERE kind = 'export')
SELECT st_type AS failed_step, entity_id, count(*) AS attempts,
  (array_agg(st_text ORDER BY dt_created DESC NULLS LAST, activity_id DESC))[1] AS last_answer
FROM answers GROUP BY ALL HAVING count(new_id) = 0"""


def apply_external_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the customers and quotes with the ids that the scheduling service gave them; returns the records without one."""
    t = Tables(spark, folder)
    made = ex.apply_external_ids(t["customer_accounts"], t["quote_line_items"], t["account_activity"].where("kind = 'export'"))
    out = run_dir(spark, "apply_external_ids")
    for name in ("customer_accounts", "quote_line_items"):
        write_snapshot(made[name], out, name)
    return made["report"]
