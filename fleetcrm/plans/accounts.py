"""Account reports: enrichment, fleet units, branch lists, search text,
per-branch and per-owner summaries.

Each job takes ``(spark, folder)``, reads the CRM tables of that folder and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over the same tables; the tests run them on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcrm.functions.columns import split_list, website_key
from fleetcrm.operators import accounts as acc
from fleetcrm.operators.filters import live_condition
from fleetcrm.sources.tables import Tables

# The account list in plain SQL: customers and leads under one key.
ACCOUNTS_CTE = """accounts AS (
  SELECT false AS is_lead, in_customer_id AS account_id, in_location_id, in_customer_id__parent, in_source_id,
         assign_to, in_added_by, st_company_name, st_name, st_first_name, st_last_name, st_email, st_phone,
         st_mobile_number, st_fax, st_website, st_customer_street1, st_customer_street2, st_customer_city,
         st_customer_state, st_customer_zip, st_tags, CAST(NULL AS VARCHAR) AS status, flg_is_active,
         CAST(NULL AS INTEGER) AS from_google, dt_acquired, dt_created, dt_modified, total_vehical AS declared_units
  FROM customer_accounts
  UNION ALL
  SELECT true, in_customer_id, in_location_id, CAST(NULL AS BIGINT), in_source_id, assign_to, in_added_by,
         st_company_name, st_name, st_first_name, st_last_name, st_email, st_phone, st_mobile_number, st_fax,
         st_website, st_customer_street1, st_customer_street2, st_customer_city, st_customer_state,
         st_customer_zip, st_tags, status, flg_is_active, from_google, dt_acquired, dt_created, dt_modified,
         number_units
  FROM unqualified_leads)"""

LIVE_SQL = ("(flg_is_active = 0 AND (NOT is_lead OR (status IS NOT NULL AND lower(trim(status)) <> 'customer')))")


def accounts_frame(t: Tables, status: str = "") -> DataFrame:
    return acc.union_accounts(t["customer_accounts"], t["unqualified_leads"], status)


ENRICH_ACCOUNTS_SQL = f"""WITH {ACCOUNTS_CTE}
SELECT a.is_lead, a.account_id, b.st_city AS location_city, b.st_state_area AS location_state,
       b.st_zipcode AS location_zip, s.st_first_name || ' ' || s.st_last_name AS owner_name,
       CASE WHEN a.is_lead THEN NULL ELSE a.declared_units END AS fleet
FROM accounts a LEFT JOIN branches b ON b.in_location_id = a.in_location_id
LEFT JOIN staff s ON s.in_user_id = a.assign_to"""


def enrich_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer, prospect and lead with home-branch city, state, zip and owner name."""
    t = Tables(spark, folder)
    out = acc.enrich_accounts(accounts_frame(t), t["branches"], t["staff"])
    return out.select(
        *acc.KEY, "location_city", "location_state", "location_zip", "owner_name",
        F.when(F.col("is_lead"), F.lit(None).cast("bigint")).otherwise(F.col("declared_units")).alias("fleet"),
    )


OWNED_BY_SALES_SQL = f"""WITH {ACCOUNTS_CTE}
SELECT is_lead, account_id FROM accounts a
WHERE EXISTS (SELECT 1 FROM staff s WHERE s.in_user_id = a.assign_to AND s.is_sales_agent = 1)"""


def owned_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose owner is a sales agent."""
    t = Tables(spark, folder)
    agents = t["staff"].where(F.col("is_sales_agent") == 1).select(F.col("in_user_id").alias("assign_to"))
    return accounts_frame(t).join(agents, "assign_to", "left_semi").select(*acc.KEY)


FLEET_UNITS_SQL = """SELECT c.in_customer_id, q.quoted, COALESCE(q.quoted, c.total_vehical) AS units
FROM customer_accounts c LEFT JOIN (
  SELECT customer_id, CAST(sum(DISTINCT units) AS BIGINT) AS quoted FROM quote_line_items GROUP BY customer_id
) q ON q.customer_id = c.in_customer_id"""


def fleet_units(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet units per customer: distinct quoted unit counts summed, else the declared fleet."""
    t = Tables(spark, folder)
    return acc.fleet_units(t["customer_accounts"], t["quote_line_items"])


ADDRESSES_CTE = """own_addresses AS (
  SELECT false AS is_lead, in_customer_id AS account_id, in_customer_address_id, in_location_id,
         st_service_address_name, st_service_street1, st_service_street2, st_service_city, st_service_state,
         st_service_zip, st_phone
  FROM service_addresses
  UNION ALL
  SELECT true, in_customer_id, in_customer_address_id, in_location_id, st_service_address_name,
         st_service_street1, st_service_street2, st_service_city, st_service_state, st_service_zip, st_phone
  FROM lead_addresses)"""

LOCATION_LIST_SQL = f"""WITH {ACCOUNTS_CTE}, {ADDRESSES_CTE},
agg AS (
  SELECT is_lead, account_id, list_sort(list(DISTINCT in_location_id)) AS br
  FROM own_addresses WHERE in_location_id IS NOT NULL GROUP BY is_lead, account_id)
SELECT a.is_lead, a.account_id,
       CAST(a.in_location_id AS VARCHAR) || ',' || array_to_string(g.br, ',') AS sa_locations
FROM accounts a LEFT JOIN agg g ON g.is_lead = a.is_lead AND g.account_id = a.account_id"""


def own_addresses(t: Tables, columns: list[str]) -> DataFrame:
    return acc.own_addresses(t["service_addresses"], t["lead_addresses"], columns)


def location_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: home branch, then its address branches in ascending order, as comma text."""
    t = Tables(spark, folder)
    return acc.location_list(accounts_frame(t), own_addresses(t, ["in_location_id"]))


SEARCHABLE_TEXT_SQL = f"""WITH {ACCOUNTS_CTE}
SELECT is_lead, account_id, concat_ws('|', st_company_name, st_name, st_email, st_phone) AS searchable
FROM accounts"""


def searchable_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, company, name, email and phone joined by bars, NULLs skipped."""
    return acc.searchable_text(accounts_frame(Tables(spark, folder)))


UNION_ACCOUNTS_SQL = f"""WITH {ACCOUNTS_CTE}
SELECT is_lead, account_id, in_location_id, in_customer_id__parent, st_company_name, st_name, st_email, st_phone,
       st_website, flg_is_active, st_tags, dt_acquired
FROM accounts WHERE is_lead"""

UNION_ACCOUNTS_COLUMNS = [
    "is_lead", "account_id", "in_location_id", "in_customer_id__parent", "st_company_name", "st_name",
    "st_email", "st_phone", "st_website", "flg_is_active", "st_tags", "dt_acquired",
]


def union_accounts(spark: SparkSession, folder: str, status: str = "lead") -> DataFrame:
    """The aligned account list for a status parameter ('lead' selects leads only)."""
    t = Tables(spark, folder)
    return acc.union_accounts(t["customer_accounts"], t["unqualified_leads"], status).select(
        *UNION_ACCOUNTS_COLUMNS
    )


# Accounts with the latest history row or task change of each, in order of priority.
TOUCHED_CTE = """touched AS (
  SELECT a.*, CASE WHEN is_lead
    THEN (SELECT max(dt_created) FROM account_activity x WHERE x.kind = 'lead_note' AND x.lead_id = a.account_id)
    ELSE coalesce((SELECT max(dt_created) FROM account_activity x WHERE x.kind = 'note' AND x.in_customer_id = a.account_id),
                  (SELECT max(dt_created) FROM account_activity x WHERE x.kind = 'change' AND x.in_customer_id = a.account_id),
                  (SELECT max(dt_modified) FROM account_activity x WHERE x.kind = 'task' AND x.in_customer_id = a.account_id))
    END AS touched_at
  FROM accounts a)"""

LAST_ACTIVITY_SQL = f"""WITH {ACCOUNTS_CTE}, {TOUCHED_CTE}
SELECT is_lead, account_id, coalesce(touched_at, dt_modified, dt_created) AS last_activity FROM touched"""


def activity_times(t: Tables) -> tuple[list[DataFrame], DataFrame]:
    """The histories of accounts, most telling first (notes, changes, lead notes), and the changes of customers' tasks."""
    activity = t["account_activity"]

    def history(kind: str, key: str, is_lead: bool) -> DataFrame:
        return activity.where(F.col("kind") == kind).select(
            F.lit(is_lead).alias("is_lead"), F.col(key).alias("account_id"), F.col("dt_created").alias("ts"))

    tasks = activity.where("kind = 'task'").select(F.col("in_customer_id").alias("account_id"), F.col("dt_modified").alias("ts"))
    return [history("note", "in_customer_id", False), history("change", "in_customer_id", False), history("lead_note", "lead_id", True)], tasks


def last_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, the last time it was touched: its latest history row, else
    the latest change of its tasks, else when it was modified or created."""
    t = Tables(spark, folder)
    return acc.last_activity(accounts_frame(t), *activity_times(t))


NORMALIZE_WEBSITES_SQL = """SELECT in_customer_id,
  lower(replace(replace(replace(replace(st_website, 'https://', ''), 'http://', ''), 'www.', ''), '/', ''))
    AS website_key
FROM customer_accounts"""


def normalize_websites(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized website of every customer, as website search compares it."""
    c = Tables(spark, folder).cols("customer_accounts", "in_customer_id", "st_website")
    return c.select("in_customer_id", F.lower(website_key("st_website")).alias("website_key"))


# A customer is a prospect when its tags say so.
PROSPECT_SQL = "coalesce(contains(lower(st_tags), 'prospect'), false)"

BRANCH_ACCOUNT_SUMMARY_SQL = f"""WITH q AS (
  SELECT customer_id, sum(DISTINCT units) AS quoted FROM quote_line_items GROUP BY customer_id),
c AS (
  SELECT c.in_location_id, {PROSPECT_SQL} AS prospect, coalesce(q.quoted, c.total_vehical) AS units
  FROM customer_accounts c LEFT JOIN q ON q.customer_id = c.in_customer_id WHERE c.flg_is_active = 0),
l AS (
  SELECT in_location_id, number_units AS units FROM unqualified_leads
  WHERE flg_is_active = 0 AND status IS NOT NULL AND lower(trim(status)) <> 'customer'),
per AS (
  SELECT in_location_id, count(*) FILTER (WHERE NOT prospect) AS customers,
         count(*) FILTER (WHERE prospect) AS prospects, 0 AS leads, sum(units) AS units
  FROM c GROUP BY in_location_id
  UNION ALL
  SELECT in_location_id, 0, 0, count(*), sum(units) FROM l GROUP BY in_location_id)
SELECT b.in_location_id, b.st_city, CAST(coalesce(sum(p.customers), 0) AS BIGINT) AS customers,
       CAST(coalesce(sum(p.prospects), 0) AS BIGINT) AS prospects, CAST(coalesce(sum(p.leads), 0) AS BIGINT) AS leads,
       CAST(coalesce(sum(p.units), 0) AS BIGINT) AS units
FROM branches b LEFT JOIN per p ON p.in_location_id = b.in_location_id
GROUP BY b.in_location_id, b.st_city"""


def is_prospect(tags: str = "st_tags"):
    return F.coalesce(F.lower(F.col(tags)).contains("prospect"), F.lit(False))


def branch_account_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch: live customers, prospects and leads homed there, and their units.

    Accounts are reduced to one row per branch before meeting the branch
    table, so the only full-size shuffles are the unit aggregation and its join.
    """
    t = Tables(spark, folder)
    accounts = acc.with_units(accounts_frame(t), t["quote_line_items"]).where(live_condition())
    per_branch = accounts.groupBy("in_location_id").agg(
        F.count_if(~F.col("is_lead") & ~is_prospect()).alias("customers"),
        F.count_if(~F.col("is_lead") & is_prospect()).alias("prospects"),
        F.count_if(F.col("is_lead")).alias("leads"),
        F.sum("units").alias("units"),
    )
    return t.cols("branches", "in_location_id", "st_city").join(per_branch, "in_location_id", "left").select(
        "in_location_id", "st_city",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("customers", "prospects", "leads", "units")],
    )


OWNER_WORKLOAD_SQL = f"""WITH {ACCOUNTS_CTE},
live AS (SELECT * FROM accounts WHERE {LIVE_SQL}),
st AS (
  SELECT in_user_id, is_sales_agent, in_user_type,
         list_filter(list_transform(string_split(st_location_access, ','), lambda x: trim(x)), lambda x: x <> '') AS access
  FROM staff)
SELECT s.in_user_id, s.is_sales_agent,
  CAST(count(a.account_id) FILTER (WHERE NOT a.is_lead AND NOT {PROSPECT_SQL.replace('st_tags', 'a.st_tags')}) AS BIGINT)
    AS customers,
  CAST(count(a.account_id) FILTER (WHERE NOT a.is_lead AND {PROSPECT_SQL.replace('st_tags', 'a.st_tags')}) AS BIGINT)
    AS prospects,
  CAST(count(a.account_id) FILTER (WHERE a.is_lead) AS BIGINT) AS leads,
  CAST(count(a.account_id) FILTER (WHERE s.in_user_type <> 9 AND len(s.access) > 0 AND
       (a.in_location_id IS NULL OR NOT list_contains(s.access, CAST(a.in_location_id AS VARCHAR)))) AS BIGINT)
    AS outside
FROM st s LEFT JOIN live a ON a.assign_to = s.in_user_id
GROUP BY s.in_user_id, s.is_sales_agent"""


def owner_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Per staff member: live customers, prospects and leads owned, and how
    many sit at branches outside the member's access list.

    Accounts are first reduced to counts per (owner, home branch), which is at
    most owners x branches rows, before the staff access lists are applied.
    """
    t = Tables(spark, folder)
    per = accounts_frame(t).where(live_condition()).groupBy("assign_to", "in_location_id").agg(
        F.count_if(~F.col("is_lead") & ~is_prospect()).alias("customers"),
        F.count_if(~F.col("is_lead") & is_prospect()).alias("prospects"),
        F.count_if(F.col("is_lead")).alias("leads"),
    )
    staff = t["staff"].select(
        "in_user_id", "is_sales_agent", "in_user_type", split_list("st_location_access").alias("access")
    )
    joined = staff.join(per, staff.in_user_id == per.assign_to, "left")
    all_seen = (F.col("in_user_type") == 9) | (F.size("access") == 0)
    outside_row = F.col("assign_to").isNotNull() & ~all_seen & (
        F.col("in_location_id").isNull()
        | ~F.coalesce(F.array_contains("access", F.col("in_location_id").cast("string")), F.lit(False))
    )
    total = F.col("customers") + F.col("prospects") + F.col("leads")
    return joined.groupBy("in_user_id", "is_sales_agent").agg(
        F.coalesce(F.sum("customers"), F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce(F.sum("prospects"), F.lit(0)).cast("bigint").alias("prospects"),
        F.coalesce(F.sum("leads"), F.lit(0)).cast("bigint").alias("leads"),
        F.coalesce(F.sum(F.when(outside_row, total).otherwise(0)), F.lit(0)).cast("bigint").alias("outside"),
    )

