"""Jobs over landed place-search pages: candidates, addresses, lead shapes,
owners, branch aliases, first sightings and place statistics."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcrm.operators import places as pl
from fleetcrm.session import run_dir
from fleetcrm.sources import place_pages as pp
from fleetcrm.sources.tables import Tables, table_path

AS_OF = dt.datetime(2025, 12, 31, 12, 0, 0)


def load_candidates(t: Tables) -> DataFrame:
    return pp.candidates(t["place_pages"])


READ_PLACE_PAGES_SQL = pp.READ_PLACE_PAGES_SQL

READ_COLUMNS = ["run_id", "page_no", "position", "campaign_id", "location_id", "keyword", "result_name",
                "place_id", "name", "phone", "website", "lat", "lng"]


def read_place_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Landed pages with a declared schema, flattened to one row per candidate
    of a counted page. Pages that do not count are written aside, by run and
    page, under a fresh folder of this run."""
    pages = pp.read_place_pages(spark, table_path(folder, "place_pages"))
    out = run_dir(spark, "read_place_pages")
    pp.quarantined_pages(pages).write.parquet(os.path.join(out, "quarantined_pages.parquet"))
    return pp.candidates(pages).select(*READ_COLUMNS)


def _last_component_sql(kind: str) -> str:
    return f"list_filter(components, lambda c: list_contains(c.types, '{kind}'))[-1].long_name"


EXTRACT_CTE = f"""addr AS (
  SELECT *, CASE WHEN has_comp THEN {_last_component_sql('street_number')} END AS st_num,
            CASE WHEN has_comp THEN {_last_component_sql('route')} END AS route,
            CASE WHEN has_comp THEN {_last_component_sql('locality')} END AS city,
            CASE WHEN has_comp THEN {_last_component_sql('administrative_area_level_1')} END AS state,
            CASE WHEN has_comp THEN {_last_component_sql('postal_code')} END AS zip
  FROM (SELECT *, coalesce(len(components) > 0, false) AS has_comp FROM cand)),
addr2 AS (
  SELECT *, CASE WHEN has_comp THEN coalesce(st_num, '') || ' ' || coalesce(route, '') END AS street FROM addr)"""

EXTRACT_ADDRESSES_SQL = f"""WITH {pp.CANDIDATES_CTE}, {EXTRACT_CTE}
SELECT run_id, page_no, position, st_num, route, street, city, state, zip FROM addr2"""


def extract_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Street, city, state and zip of each candidate from its address components."""
    c = pl.extract_addresses(load_candidates(Tables(spark, folder)))
    return c.select(*pp.CANDIDATE_KEY, "st_num", "route", "street", "city", "state", "zip")


SHAPE_LEADS_SQL = f"""WITH {pp.CANDIDATES_CTE}, {EXTRACT_CTE}
SELECT run_id, page_no, position, name AS st_company_name,
  CASE WHEN phone IS NULL OR phone IN ('', '0') THEN '' ELSE phone END AS st_phone,
  CASE WHEN website IS NULL OR website IN ('', '0') THEN '' ELSE website END AS st_website,
  street AS st_customer_street1, city AS st_customer_city, state AS st_customer_state, zip AS st_customer_zip,
  'lead' AS status, '{pl.LEAD_TAGS}' AS st_tags, 0 AS flg_is_active, 1 AS show_today, 1 AS from_google,
  CASE WHEN location_id = 83 THEN 14 ELSE location_id END AS in_location_id,
  DATE '2025-12-31' AS dt_acquired, TIMESTAMP '2025-12-31 12:00:00' AS dt_created,
  TIMESTAMP '2025-12-31 12:00:00' AS assign_date,
  CASE WHEN has_details THEN json_object('lat', lat, 'lng', lng)::VARCHAR END AS "latLng", place_id
FROM addr2"""


def shape_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Each candidate as a lead row: fixed status, tags and flags, lead branch, latLng JSON."""
    return pl.shape_leads(pl.extract_addresses(load_candidates(Tables(spark, folder))), AS_OF)


ALIAS_LOCATIONS_SQL = """WITH runs AS (SELECT DISTINCT run_id, location_id FROM place_pages)
SELECT r.run_id, r.location_id, CASE WHEN r.location_id = 83 THEN 14 ELSE r.location_id END AS lead_location_id,
       CASE WHEN b.st_city = 'Training' THEN 'Melbourne' ELSE b.st_city END AS search_city,
       b.st_city || ', ' || b.st_state_area AS ledger_location
FROM runs r LEFT JOIN branches b ON b.in_location_id = r.location_id"""


def alias_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Per search run: the lead branch and search city with the training branch aliased,
    and the ledger location with the real city."""
    t = Tables(spark, folder)
    return pl.alias_runs(t["place_pages"], t["branches"])


ASSIGN_AGENTS_SQL = f"""WITH {pp.CANDIDATES_CTE},
ag AS (
  SELECT c.run_id, c.page_no, c.position, c.campaign_id,
         list_filter(list_transform(string_split(g.assign_to, ','), lambda x: trim(x)), lambda x: x <> '') AS agents
  FROM cand c LEFT JOIN leadgen_campaigns g ON g.id = c.campaign_id),
ag2 AS (
  SELECT *, CASE WHEN coalesce(len(agents), 0) = 0 THEN ['944', '968'] ELSE agents END AS a2 FROM ag)
SELECT run_id, page_no, position, campaign_id,
  CAST(a2[CAST(('0x' || substr(md5('42:' || run_id || ':' || page_no || ':' || position), 1, 8))::BIGINT
               % len(a2) AS BIGINT) + 1] AS BIGINT) AS assign_to
FROM ag2"""


def assign_agents(spark: SparkSession, folder: str) -> DataFrame:
    """An owner for each candidate, picked uniformly but repeatably from its campaign's agents."""
    t = Tables(spark, folder)
    c = pl.assign_agents(load_candidates(t), t["leadgen_campaigns"])
    return c.select(*pp.CANDIDATE_KEY, "campaign_id", "assign_to")


FIRST_SEEN_SQL = f"""WITH {pp.CANDIDATES_CTE},
k AS (
  SELECT *, lower(rtrim(coalesce(name, ''))) AS name_key,
         CASE WHEN location_id = 83 THEN 14 ELSE location_id END AS lead_location_id FROM cand),
r AS (
  SELECT *, row_number() OVER (PARTITION BY name_key, lead_location_id ORDER BY run_id, page_no, position) AS rn,
         count(*) OVER (PARTITION BY name_key, lead_location_id) AS candidates FROM k)
SELECT name_key, lead_location_id, run_id, page_no, position, CAST(candidates AS BIGINT) AS candidates
FROM r WHERE rn = 1"""


def first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest candidate per folded company name and lead branch: the one
    a row-by-row insert would have kept."""
    return pl.first_seen(load_candidates(Tables(spark, folder)))


PLACE_RECURRENCE_SQL = f"""WITH {pp.CANDIDATES_CTE}
SELECT place_id, CAST(count(*) AS BIGINT) AS appearances, CAST(count(DISTINCT run_id) AS BIGINT) AS runs,
       CAST(count(DISTINCT campaign_id) AS BIGINT) AS campaigns,
       CAST(count(DISTINCT location_id) AS BIGINT) AS branches,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM cand WHERE place_id IS NOT NULL GROUP BY place_id"""


def place_recurrence(spark: SparkSession, folder: str) -> DataFrame:
    """How often each place recurs across runs, campaigns and branches, and when it was first and last seen."""
    c = load_candidates(Tables(spark, folder)).where(F.col("place_id").isNotNull())
    return c.groupBy("place_id").agg(
        F.count("*").alias("appearances"),
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct("campaign_id").alias("campaigns"),
        F.count_distinct("location_id").alias("branches"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )


CAMPAIGN_YIELD_SQL = f"""WITH {pp.CANDIDATES_CTE},
known_places AS (SELECT DISTINCT place_id FROM unqualified_leads WHERE place_id IS NOT NULL),
per AS (
  SELECT c.campaign_id, count(DISTINCT c.run_id) AS runs, count(*) AS results,
         count(DISTINCT c.place_id) AS places, count(k.place_id) AS known
  FROM cand c LEFT JOIN known_places k ON k.place_id = c.place_id GROUP BY c.campaign_id),
runs AS (SELECT campaign_id, count(DISTINCT run_id) AS runs FROM counted GROUP BY campaign_id)
SELECT g.id, CAST(coalesce(r.runs, 0) AS BIGINT) AS runs, CAST(coalesce(p.results, 0) AS BIGINT) AS results,
       CAST(coalesce(p.places, 0) AS BIGINT) AS places, CAST(coalesce(p.known, 0) AS BIGINT) AS known,
       CASE WHEN coalesce(p.results, 0) = 0 THEN NULL ELSE p.known / p.results END AS known_share
FROM leadgen_campaigns g LEFT JOIN per p ON p.campaign_id = g.id LEFT JOIN runs r ON r.campaign_id = g.id"""


def campaign_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign: runs, results, distinct places, and results that are places already stored as leads.

    Stored place ids are reduced to a distinct set before the join, so a
    place stored on several leads is counted once per result.
    """
    t = Tables(spark, folder)
    pages = pp.counted_pages(t["place_pages"])
    runs = pages.groupBy("campaign_id").agg(F.count_distinct("run_id").alias("runs"))
    known = t.cols("unqualified_leads", "place_id").where(F.col("place_id").isNotNull()).distinct() \
        .withColumn("_known", F.lit(1))
    per = load_candidates(t).join(known, "place_id", "left").groupBy("campaign_id").agg(
        F.count("*").alias("results"),
        F.count_distinct("place_id").alias("places"),
        F.count("_known").alias("known"),
    )
    campaigns = t.cols("leadgen_campaigns", "id").withColumnRenamed("id", "campaign_id")
    out = campaigns.join(runs, "campaign_id", "left").join(per, "campaign_id", "left")
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select(
        F.col("campaign_id").alias("id"), z("runs").alias("runs"), z("results").alias("results"),
        z("places").alias("places"), z("known").alias("known"),
        F.when(z("results") > 0, z("known") / z("results")).cast("double").alias("known_share"),
    )
