"""Campaign jobs: charges, usage, quotas, search planning, listings and upkeep.

Jobs that change the campaign table write a new snapshot of it under a fresh
folder of the shared folder and return what they wrote, read back, so the
result no longer depends on the input lineage.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcrm.functions.columns import wall_time
from fleetcrm.operators import campaigns as cp
from fleetcrm.session import path_exists, run_dir
from fleetcrm.sources import place_pages as pp
from fleetcrm.sources.tables import Tables, read_snapshot, write_snapshot

QUOTA_AS_OF = dt.date(2025, 12, 15)
USAGE_FIRST, USAGE_LAST = dt.date(2023, 1, 1), dt.date(2025, 12, 1)

RUN_COSTS_CTE = pp.COUNTED_PAGES_CTE + """,
run_costs AS (
  SELECT run_id, campaign_id, count(*) AS pages, sum(n_results) AS results, count(*) + sum(n_results) AS cost
  FROM counted GROUP BY run_id, campaign_id)"""

CHARGE_REQUESTS_SQL = f"""WITH {RUN_COSTS_CTE},
per AS (SELECT campaign_id, count(*) AS runs, sum(cost) AS cost FROM run_costs GROUP BY campaign_id)
SELECT g.id, CAST(coalesce(p.runs, 0) AS BIGINT) AS runs, CAST(coalesce(p.cost, 0) AS BIGINT) AS cost,
       CAST(coalesce(g.leads_count, 0) + coalesce(p.cost, 0) AS BIGINT) AS new_leads_count
FROM leadgen_campaigns g LEFT JOIN per p ON p.campaign_id = g.id"""


def charge_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Charges every campaign for its runs (pages fetched plus results
    returned) and writes the campaign table with the new counters."""
    t = Tables(spark, folder)
    campaigns = t["leadgen_campaigns"]
    charged = cp.charge_requests(campaigns, cp.run_costs(t["place_pages"]))
    out = run_dir(spark, "charge_requests")
    write_snapshot(
        charged.withColumn("leads_count", F.col("new_leads_count")).select(*campaigns.columns), out,
        "leadgen_campaigns",
    )
    result = out + "/charges"
    charged.select("id", "runs", "cost", "new_leads_count").write.parquet(result)
    return spark.read.parquet(result)


MONTHLY_USAGE_SQL = """WITH months AS (
  SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(m)),
u AS (
  SELECT CAST(date_trunc('month', dt_acquired) AS DATE) AS month, sum(api_requests) AS api_requests,
         count(*) AS runs
  FROM api_usage_log GROUP BY 1)
SELECT m.month, CAST(coalesce(u.api_requests, 0) AS BIGINT) AS api_requests,
       CAST(coalesce(u.runs, 0) AS BIGINT) AS runs
FROM months m LEFT JOIN u ON u.month = m.month"""


def monthly_usage(spark: SparkSession, folder: str) -> DataFrame:
    """API requests and usage rows per calendar month, 2023-01 to 2025-12, both apps, empty months as 0."""
    return cp.monthly_usage(Tables(spark, folder)["api_usage_log"], USAGE_FIRST, USAGE_LAST)


CAMPAIGN_QUOTA_SQL = """WITH u AS (
  SELECT CAST(coalesce(sum(api_requests), 0) AS BIGINT) AS month_usage FROM api_usage_log
  WHERE dt_acquired >= TIMESTAMP '2025-12-01 00:00:00' AND dt_acquired < TIMESTAMP '2026-01-01 00:00:00')
SELECT g.id, CAST(coalesce(g.leads_count, 0) AS BIGINT) AS leads_count, g.lead_amount, u.month_usage,
       CAST(8000 AS BIGINT) AS cap,
       coalesce(coalesce(g.leads_count, 0) < g.lead_amount AND u.month_usage < 8000, false) AS allowed
FROM leadgen_campaigns g, u"""


def campaign_quota(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign on 2025-12-15: may it run? Below its lead amount and this
    month's API usage below the cap (8000 when none is stored)."""
    t = Tables(spark, folder)
    return cp.campaign_quota(t["leadgen_campaigns"], t["api_usage_log"], QUOTA_AS_OF)


REMAINING_ALLOWANCE_SQL = """SELECT CAST(coalesce(sum(lead_amount), 0) AS BIGINT) AS total_lead_amount,
       CAST(8000 - coalesce(sum(lead_amount), 0) AS BIGINT) AS remaining
FROM leadgen_campaigns"""


def remaining_allowance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly lead allowance left: 8000 minus the lead amounts of all campaigns."""
    return cp.remaining_allowance(Tables(spark, folder)["leadgen_campaigns"])


def _items_sql(col: str, decode: bool) -> str:
    item = "coalesce(try(url_decode(x)), x)" if decode else "x"
    return (f"list_filter(list_transform(string_split({col}, ','), lambda x, i: {{'pos': i, 'item': trim({item})}}),"
            f" lambda s: s.item <> '')")


EXPANDED_CTE = f"""active AS (
  SELECT list(in_location_id ORDER BY in_location_id) AS ids FROM branches WHERE is_active),
lists AS (
  SELECT g.id AS campaign_id, g."cityState" AS city_state, CAST(coalesce(g.miles, 40) AS INTEGER) AS miles,
         {_items_sql('g.keywords', True)} AS kws, {_items_sql('g.location', False)} AS locs, a.ids AS act
  FROM leadgen_campaigns g, active a),
lists2 AS (
  SELECT campaign_id, city_state, miles,
         CASE WHEN len(kws) > 0 THEN kws
              ELSE [{{'pos': 1, 'item': 'fleet washing'}}, {{'pos': 2, 'item': 'truck wash'}}] END AS kws2,
         CASE WHEN len(locs) > 0 THEN list_transform(locs, lambda s: {{'pos': s.pos, 'id': TRY_CAST(s.item AS BIGINT)}})
              ELSE list_transform(act, lambda x, i: {{'pos': i, 'id': x}}) END AS locs2
  FROM lists),
kw AS (SELECT campaign_id, city_state, miles, locs2, unnest(kws2) AS k FROM lists2),
pairs AS (SELECT campaign_id, city_state, miles, k, unnest(locs2) AS l FROM kw),
expanded AS (
  SELECT p.campaign_id, CAST(p.k.pos AS INTEGER) AS kw_pos, p.k.item AS keyword, CAST(p.l.pos AS INTEGER) AS loc_pos,
         p.l.id AS location_id,
         CASE WHEN p.city_state IS NOT NULL AND p.city_state <> '' THEN p.city_state
              ELSE b.st_city || ', ' || b.st_state_area END AS search_location,
         p.miles, CAST(round(p.miles / 0.00062137) AS BIGINT) AS meters
  FROM pairs p LEFT JOIN branches b ON b.in_location_id = p.l.id)"""

EXPAND_CAMPAIGNS_SQL = f"WITH {EXPANDED_CTE}\nSELECT * FROM expanded"


def expand_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Every campaign expanded to keyword x location searches with positions,
    defaults, search location and radius in metres."""
    t = Tables(spark, folder)
    return cp.expand_campaigns(t["leadgen_campaigns"], t["branches"])


PENDING_CTE = f"""{EXPANDED_CTE},
done AS (
  SELECT DISTINCT lower(rtrim(location)) AS loc, lower(rtrim(keyword)) AS kw, miles FROM api_usage_log
  WHERE app = 'leadgen'),
pending AS (
  SELECT e.* FROM expanded e WHERE NOT EXISTS (
    SELECT 1 FROM done d WHERE d.loc = lower(rtrim(e.search_location)) AND d.kw = lower(rtrim(e.keyword))
      AND d.miles = e.miles))"""

PENDING_SEARCHES_SQL = f"WITH {PENDING_CTE}\nSELECT * FROM pending"


def pending_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword x location searches of each campaign not yet run at its radius."""
    t = Tables(spark, folder)
    return cp.pending_searches(cp.expand_campaigns(t["leadgen_campaigns"], t["branches"]),
                               cp.search_ledger(t["api_usage_log"]))


NEXT_SEARCH_SQL = f"""WITH {PENDING_CTE},
ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY p.campaign_id ORDER BY p.kw_pos, p.loc_pos DESC) AS rn
  FROM pending p JOIN leadgen_campaigns g ON g.id = p.campaign_id WHERE g.active = 1)
SELECT campaign_id, kw_pos, keyword, loc_pos, location_id, search_location, miles, meters,
       CASE WHEN location_id = 83 THEN 14 ELSE location_id END AS lead_location_id
FROM ranked WHERE rn = 1"""


def next_search(spark: SparkSession, folder: str, ledger: str | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """The one search each active campaign runs next, recorded in a search
    ledger before anything is fetched. With ``ledger``, a folder that keeps the
    records between runs, searches recorded there are not chosen again."""
    t = Tables(spark, folder)
    campaigns = t["leadgen_campaigns"]
    recorded = spark.read.parquet(ledger) if ledger and path_exists(spark, ledger) else None
    pending = cp.pending_searches(cp.expand_campaigns(campaigns, t["branches"]), cp.search_ledger(t["api_usage_log"], recorded))
    chosen = cp.next_search(pending, campaigns)
    out = run_dir(spark, "next_search")
    path = os.path.join(out, "next_search.parquet")
    chosen.write.parquet(path)
    picked = spark.read.parquet(path)
    picked.select(F.col("search_location").alias("location"), "keyword", "miles",
                  (wall_time(as_of) if as_of else F.current_timestamp().cast("timestamp_ntz")).alias("recorded_at")) \
        .write.mode("append").parquet(ledger or os.path.join(out, "search_ledger.parquet"))
    return picked


DESCRIBE_CAMPAIGNS_SQL = """WITH a AS (
  SELECT g.id, string_agg(concat_ws(' ', s.st_first_name, s.st_last_name), ', ' ORDER BY x.pos) AS agents
  FROM leadgen_campaigns g,
       unnest(list_transform(string_split(g.assign_to, ','), lambda v, i: {'pos': i, 'item': trim(v)})) AS t(x)
  JOIN staff s ON s.in_user_id = TRY_CAST(x.item AS BIGINT)
  WHERE x.item <> '' GROUP BY g.id),
c AS (
  SELECT g.id, string_agg(b.st_city, ', ' ORDER BY x.pos) AS cities
  FROM leadgen_campaigns g,
       unnest(list_transform(string_split(g.location, ','), lambda v, i: {'pos': i, 'item': trim(v)})) AS t(x)
  JOIN branches b ON b.in_location_id = TRY_CAST(x.item AS BIGINT)
  WHERE x.item <> '' GROUP BY g.id)
SELECT g.id, coalesce(a.agents, '') AS agents, coalesce(c.cities, '') AS cities,
       array_to_string(list_transform(string_split(g.keywords, ','), lambda x: coalesce(try(url_decode(x)), x)), ', ')
         AS keyword_list,
       g."cityState" AS target, g.lead_amount, g.hours, g.min, g.active
FROM leadgen_campaigns g LEFT JOIN a ON a.id = g.id LEFT JOIN c ON c.id = g.id"""


def describe_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """The campaign listing with assignee names, branch cities and keywords in listed order."""
    t = Tables(spark, folder)
    return cp.describe_campaigns(t["leadgen_campaigns"], t["staff"], t["branches"])


PAUSE_SPENT_CAMPAIGNS_SQL = """SELECT id, assign_to, location, keywords, "cityState", miles, hours, min,
  CASE WHEN leads_count IS NOT NULL AND leads_count >= lead_amount THEN 0 ELSE active END AS active,
  lead_amount, leads_count, run_time
FROM leadgen_campaigns"""


def pause_spent_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Switches off every campaign whose request counter reached its lead
    amount and writes the new campaign table."""
    t = Tables(spark, folder)
    out = run_dir(spark, "pause_spent_campaigns")
    write_snapshot(cp.pause_spent(t["leadgen_campaigns"]), out, "leadgen_campaigns")
    return read_snapshot(spark, out, "leadgen_campaigns")
