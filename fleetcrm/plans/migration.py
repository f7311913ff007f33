"""Branch migration jobs: branch 14 is copied and moved to the newest branch.

``migrate_location`` runs the whole migration in one pass and writes new
snapshots of every changed table plus the key maps; the other jobs run one
step each and return what that step produces.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcrm.operators import migration as mg
from fleetcrm.operators.tables import slice_rows
from fleetcrm.session import run_dir
from fleetcrm.sources.tables import Tables, read_snapshot, write_snapshot

OLD_BRANCH = 14


def _new_branch(t: Tables) -> Column:
    return mg.newest_branch(t["branches"])


MIGRATION_CTE = """prosp AS (SELECT in_customer_id FROM customer_accounts WHERE contains(lower(st_tags), 'prospect')),
nb AS (SELECT max(in_location_id) AS b FROM branches),
elig AS (
  SELECT * FROM service_addresses
  WHERE in_location_id = 14 AND in_customer_id NOT IN (SELECT in_customer_id FROM prosp)),
amap AS (
  SELECT in_customer_address_id AS old_id, in_customer_id, coalesce(in_customer_id <> 0, true) AS published,
         (SELECT coalesce(max(in_customer_address_id), 0) FROM service_addresses)
           + row_number() OVER (ORDER BY in_customer_address_id) AS new_id
  FROM elig),
pub AS (SELECT * FROM amap WHERE published),
qlines AS (SELECT l.*, p.new_id AS new_address_id FROM quote_line_items l JOIN pub p ON p.old_id = l.service_address_id),
qrank AS (
  SELECT old_quote_id, row_number() OVER (ORDER BY old_quote_id) AS r
  FROM (SELECT DISTINCT quote_id AS old_quote_id FROM qlines)),
qmap AS (
  SELECT old_quote_id, r, (SELECT coalesce(max(quote_id), 0) FROM quote_line_items) + r AS new_quote_id,
         (SELECT coalesce(max(quote_no), 0) FROM quote_line_items) + r AS new_quote_no
  FROM qrank),
sites AS (
  SELECT DISTINCT quote_service_address_id AS old_site_id, quote_id AS old_quote_id, new_address_id FROM qlines),
smap AS (
  SELECT s.*, q.new_quote_id,
         (SELECT coalesce(max(quote_service_address_id), 0) FROM quote_line_items)
           + row_number() OVER (ORDER BY s.old_site_id) AS new_site_id
  FROM sites s JOIN qmap q USING (old_quote_id)),
lmap AS (
  SELECT l.id AS old_line_id, m.new_site_id,
         (SELECT coalesce(max(id), 0) FROM quote_line_items) + row_number() OVER (ORDER BY l.id) AS new_line_id
  FROM quote_line_items l JOIN smap m ON m.old_site_id = l.quote_service_address_id)"""

EXCLUDE_PROSPECTS_SQL = f"""WITH {MIGRATION_CTE}
SELECT in_customer_address_id, in_customer_id FROM elig"""


def exclude_prospects(spark: SparkSession, folder: str) -> DataFrame:
    """Service addresses at branch 14 that do not belong to a prospect (SQL NOT IN semantics)."""
    t = Tables(spark, folder)
    return mg.exclude_prospects(t["service_addresses"], t["customer_accounts"], OLD_BRANCH).select(
        "in_customer_address_id", "in_customer_id")


ADDRESS_COLUMNS = ["in_customer_address_id", "old_id", "in_customer_id", "in_location_id", "st_service_address_name",
                   "st_service_street1", "st_service_street2", "st_service_city", "st_service_state",
                   "st_service_zip", "st_phone", "latLng", "flg_is_active", "latlng_found", "dt_created",
                   "dt_modified"]

COPY_ADDRESSES_SQL = f"""WITH {MIGRATION_CTE}
SELECT p.new_id AS in_customer_address_id, s.in_customer_address_id AS old_id, s.in_customer_id,
       nb.b AS in_location_id, s.st_service_address_name, s.st_service_street1, s.st_service_street2,
       s.st_service_city, s.st_service_state, s.st_service_zip, s.st_phone, s."latLng", s.flg_is_active,
       s.latlng_found, s.dt_created, s.dt_modified
FROM pub p JOIN service_addresses s ON s.in_customer_address_id = p.old_id, nb"""


def copy_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Copies branch 14's non-prospect addresses to the newest branch under new
    dense keys. Lineage is cleared first; the new address table and the key
    map are written."""
    t = Tables(spark, folder)
    addresses = mg.reset_lineage(t["service_addresses"])
    copied = mg.copy_addresses(addresses, t["customer_accounts"], OLD_BRANCH, _new_branch(t))
    out = run_dir(spark, "copy_addresses")
    copied.key_map.write.parquet(os.path.join(out, "address_key_map.parquet"))
    write_snapshot(addresses.unionByName(copied.copies), out, "service_addresses")
    snap = read_snapshot(spark, out, "service_addresses")
    return snap.where(F.col("old_id").isNotNull()).select(*ADDRESS_COLUMNS)


def _tree(t: Tables, scope: str = "global") -> tuple[mg.AddressCopy, mg.QuoteCopy]:
    copied = mg.copy_addresses(mg.reset_lineage(t["service_addresses"]), t["customer_accounts"], OLD_BRANCH,
                               _new_branch(t))
    return copied, mg.copy_quote_tree(t["quote_line_items"], copied.key_map, scope)


COPY_QUOTES_SQL = f"""WITH {MIGRATION_CTE},
qa AS (SELECT quote_id, min(customer_id) AS customer_id, min(added_by_user_id) AS added_by_user_id,
              min(is_deleted) AS is_deleted FROM quote_line_items GROUP BY quote_id)
SELECT q.new_quote_id, q.old_quote_id, q.new_quote_no, a.customer_id, a.added_by_user_id, a.is_deleted
FROM qmap q JOIN qa a ON a.quote_id = q.old_quote_id"""


def copy_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Each quote with a site at a copied address, once, with a new id and a
    new quote number after the largest of all quotes."""
    t = Tables(spark, folder)
    _, tree = _tree(t)
    attrs = mg.quote_attributes(t["quote_line_items"]).withColumnRenamed("quote_id", "old_quote_id")
    return tree.quote_map.join(attrs, "old_quote_id").select(
        "new_quote_id", "old_quote_id", "new_quote_no", "customer_id", "added_by_user_id", "is_deleted")


RENUMBER_QUOTES_SQL = f"""WITH {MIGRATION_CTE},
base AS (SELECT coalesce(max(quote_no), 0) AS m FROM quote_line_items WHERE quote_id IN (SELECT old_quote_id FROM qmap))
SELECT q.old_quote_id, base.m + q.r AS new_quote_no,
       EXISTS (SELECT 1 FROM quote_line_items l WHERE l.quote_no = base.m + q.r
               AND l.quote_id NOT IN (SELECT old_quote_id FROM qmap)) AS collides
FROM qmap q, base"""


def renumber_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Quote numbers of the copied quotes when numbering continues from the
    largest number of the copied quotes only, and whether each collides
    with another quote's number."""
    t = Tables(spark, folder)
    _, tree = _tree(t, "subset")
    lines = t["quote_line_items"]
    others = lines.join(tree.quote_map.select(F.col("old_quote_id").alias("quote_id")), "quote_id", "left_anti") \
        .select(F.col("quote_no").alias("new_quote_no")).distinct().withColumn("collides", F.lit(True))
    return tree.quote_map.join(others, "new_quote_no", "left").select(
        "old_quote_id", "new_quote_no", F.coalesce("collides", F.lit(False)).alias("collides"))


COPY_QUOTE_SITES_SQL = f"""WITH {MIGRATION_CTE},
sa AS (SELECT quote_service_address_id, min(location_id) AS location_id, min(route_id) AS route_id,
              min(site_created_date) AS site_created_date FROM quote_line_items GROUP BY quote_service_address_id)
SELECT m.new_site_id, m.old_site_id, m.new_quote_id, m.new_address_id AS service_address_id, a.location_id,
       a.route_id, a.site_created_date
FROM smap m JOIN sa a ON a.quote_service_address_id = m.old_site_id"""


def copy_quote_sites(spark: SparkSession, folder: str) -> DataFrame:
    """The quote sites at copied addresses, pointing at the new address and
    the new quote; branch, route and creation date unchanged."""
    t = Tables(spark, folder)
    _, tree = _tree(t)
    attrs = t["quote_line_items"].groupBy(F.col("quote_service_address_id").alias("old_site_id")).agg(
        F.min("location_id").alias("location_id"), F.min("route_id").alias("route_id"),
        F.min("site_created_date").alias("site_created_date"))
    return tree.site_map.join(attrs, "old_site_id").select(
        "new_site_id", "old_site_id", "new_quote_id", "service_address_id", "location_id", "route_id",
        "site_created_date")


COPY_LINE_ITEMS_SQL = f"""WITH {MIGRATION_CTE}
SELECT m.new_line_id AS id, l.id AS old_id, m.new_site_id AS quote_service_address_id, l.units,
       l.unit_types_display_name, l.adjusted_price, l.alternative_for_quote_service_address_line_item
FROM lmap m JOIN quote_line_items l ON l.id = m.old_line_id"""


def copy_line_items(spark: SparkSession, folder: str) -> DataFrame:
    """The line items of copied sites under new ids, remapped to the site
    copies; the new line table is written with the copies denormalized like
    the originals."""
    t = Tables(spark, folder)
    _, tree = _tree(t)
    lines = t["quote_line_items"]
    out = run_dir(spark, "copy_line_items")
    write_snapshot(lines.unionByName(mg.copied_lines(lines, tree)), out, "quote_line_items")
    return tree.line_map.join(lines, tree.line_map.old_line_id == lines.id).select(
        F.col("new_line_id").alias("id"), F.col("old_line_id").alias("old_id"),
        F.col("new_site_id").alias("quote_service_address_id"), "units", "unit_types_display_name",
        "adjusted_price", "alternative_for_quote_service_address_line_item")


COPY_CONTACTS_SQL = f"""WITH {MIGRATION_CTE},
picked AS (SELECT * FROM customer_contacts WHERE in_customer_id IN (SELECT in_customer_id FROM pub)),
ranked AS (
  SELECT *, (SELECT coalesce(max(in_customer_contact_id), 0) FROM customer_contacts)
              + row_number() OVER (ORDER BY in_customer_contact_id) AS new_id FROM picked)
SELECT r.new_id AS in_customer_contact_id, r.in_customer_contact_id AS old_id, r.in_customer_id,
       nb.b AS in_location_id, p.new_id AS in_customer_address_id
FROM ranked r LEFT JOIN pub p ON p.old_id = r.in_customer_address_id, nb"""


def copy_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts of customers that got an address copy, under new ids, with
    their address remapped to its copy."""
    t = Tables(spark, folder)
    copied = mg.copy_addresses(mg.reset_lineage(t["service_addresses"]), t["customer_accounts"], OLD_BRANCH,
                               _new_branch(t))
    return mg.copy_contacts(t["customer_contacts"], copied.key_map, _new_branch(t)).select(
        "in_customer_contact_id", "old_id", "in_customer_id", "in_location_id", "in_customer_address_id")


COPY_CUSTOMERS_SQL = """WITH nb AS (SELECT max(in_location_id) AS b FROM branches),
fp AS (
  SELECT in_customer_id FROM service_addresses
  WHERE in_customer_id IS NOT NULL AND in_customer_id <> 0 AND in_location_id IS NOT NULL
  GROUP BY in_customer_id HAVING count(*) FILTER (WHERE in_location_id = 14) > 0
     AND count(DISTINCT in_location_id) = 1),
picked AS (
  SELECT c.* FROM customer_accounts c JOIN fp USING (in_customer_id)
  WHERE NOT coalesce(contains(lower(c.st_tags), 'prospect'), false) AND c.in_customer_id <> 0)
SELECT (SELECT max(in_customer_id) FROM customer_accounts) + row_number() OVER (ORDER BY in_customer_id)
         AS in_customer_id,
       in_customer_id AS old_id, nb.b AS in_location_id, st_company_name,
       st_company_name || '-' || CAST(in_customer_id AS VARCHAR) AS qb_company_name
FROM picked, nb"""


def copy_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Non-prospect customers served only at branch 14, copied with the source
    id in the copy's accounting name."""
    t = Tables(spark, folder)
    return mg.copy_customers(t["customer_accounts"], t["service_addresses"], OLD_BRANCH, _new_branch(t)).select(
        "in_customer_id", "old_id", "in_location_id", "st_company_name", "qb_company_name")


MOVE_CTE = """prospects AS (SELECT * FROM customer_accounts WHERE contains(lower(st_tags), 'prospect')),
moved AS (
  SELECT 'prospect' AS entity, in_customer_id AS id FROM prospects WHERE in_location_id = 14
  UNION ALL
  SELECT 'prospect_address', in_customer_address_id FROM service_addresses
  WHERE in_location_id = 14 AND in_customer_id IN (SELECT in_customer_id FROM prospects)
  UNION ALL
  SELECT 'lead', in_customer_id FROM unqualified_leads WHERE in_location_id = 14
  UNION ALL
  SELECT 'lead_address', in_customer_address_id FROM lead_addresses WHERE in_location_id = 14)"""

MOVE_PROSPECTS_AND_LEADS_SQL = f"""WITH {MOVE_CTE}, nb AS (SELECT max(in_location_id) AS b FROM branches)
SELECT entity, id, nb.b AS in_location_id FROM moved, nb"""


def _moved(t: Tables) -> DataFrame:
    return mg.moved_rows(t["customer_accounts"], t["service_addresses"], t["unqualified_leads"],
                         t["lead_addresses"], OLD_BRANCH)


def _moved_tables(t: Tables, moved: DataFrame, new: Column) -> dict[str, DataFrame]:
    def ids(entity: str) -> DataFrame:
        return moved.where(F.col("entity") == entity).select("id")
    return {
        "customer_accounts": mg.move_to(t["customer_accounts"], "in_customer_id", ids("prospect"), new),
        "service_addresses": mg.move_to(t["service_addresses"], "in_customer_address_id", ids("prospect_address"), new),
        "unqualified_leads": mg.move_to(t["unqualified_leads"], "in_customer_id", ids("lead"), new),
        "lead_addresses": mg.move_to(t["lead_addresses"], "in_customer_address_id", ids("lead_address"), new),
    }


def move_prospects_and_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Moves prospects, their addresses, leads and lead addresses from branch
    14 to the newest branch in place; writes the four new tables."""
    t = Tables(spark, folder)
    new = _new_branch(t)
    moved = mg.materialize(_moved(t))
    out = run_dir(spark, "move_prospects_and_leads")
    for name, df in _moved_tables(t, moved, new).items():
        write_snapshot(df, out, name)
    return moved.select("entity", "id", new.cast("bigint").alias("in_location_id"))


MIGRATE_LOCATION_SQL = f"""WITH {MIGRATION_CTE}, {MOVE_CTE}
SELECT 'address' AS entity, old_id, new_id FROM pub
UNION ALL SELECT 'quote', old_quote_id, new_quote_id FROM qmap
UNION ALL SELECT 'site', old_site_id, new_site_id FROM smap
UNION ALL SELECT 'line', old_line_id, new_line_id FROM lmap
UNION ALL SELECT entity, id, id FROM moved"""


def migrate_location(spark: SparkSession, folder: str) -> DataFrame:
    """The whole branch migration in one pass: lineage cleared, addresses and
    the quote tree copied under new keys (each key map materialized before
    its children), prospects and leads moved; every changed table is written
    as a new snapshot and the key maps are returned."""
    t = Tables(spark, folder)
    new = _new_branch(t)
    customers = mg.reset_lineage(t["customer_accounts"])
    addresses = mg.reset_lineage(t["service_addresses"])
    contacts = mg.reset_lineage(t["customer_contacts"])
    copied = mg.copy_addresses(addresses, t["customer_accounts"], OLD_BRANCH, new)
    tree = mg.copy_quote_tree(t["quote_line_items"], copied.key_map)
    moved = mg.materialize(_moved(t))
    tables = _moved_tables(t, moved, new)
    out = run_dir(spark, "migrate_location")
    lines = t["quote_line_items"]
    write_snapshot(lines.unionByName(mg.copied_lines(lines, tree)), out, "quote_line_items")
    write_snapshot(mg.reset_lineage(tables["service_addresses"]).unionByName(copied.copies), out, "service_addresses")
    write_snapshot(mg.reset_lineage(tables["customer_accounts"]), out, "customer_accounts")
    write_snapshot(tables["unqualified_leads"], out, "unqualified_leads")
    write_snapshot(tables["lead_addresses"], out, "lead_addresses")
    write_snapshot(contacts, out, "customer_contacts")
    key_maps = copied.key_map.where("published").select(F.lit("address").alias("entity"), "old_id", "new_id") \
        .unionByName(tree.quote_map.select(F.lit("quote").alias("entity"), F.col("old_quote_id").alias("old_id"),
                                           F.col("new_quote_id").alias("new_id"))) \
        .unionByName(tree.site_map.select(F.lit("site").alias("entity"), F.col("old_site_id").alias("old_id"),
                                          F.col("new_site_id").alias("new_id"))) \
        .unionByName(tree.line_map.select(F.lit("line").alias("entity"), F.col("old_line_id").alias("old_id"),
                                          F.col("new_line_id").alias("new_id"))) \
        .unionByName(moved.select("entity", F.col("id").alias("old_id"), F.col("id").alias("new_id")))
    path = os.path.join(out, "key_maps.parquet")
    key_maps.write.parquet(path)
    return spark.read.parquet(path)


LOCATION_FOOTPRINT_SQL = """SELECT in_customer_id, count(DISTINCT in_location_id) = 1 AS only_here,
       CAST(count(DISTINCT in_location_id) AS BIGINT) AS branches,
       CAST(count(*) FILTER (WHERE in_location_id = 14) AS BIGINT) AS addresses
FROM service_addresses
WHERE in_customer_id IS NOT NULL AND in_customer_id <> 0 AND in_location_id IS NOT NULL
GROUP BY in_customer_id HAVING count(*) FILTER (WHERE in_location_id = 14) > 0"""


def location_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Customers served at branch 14, split into those served only there and those also served elsewhere."""
    return mg.location_footprint(Tables(spark, folder)["service_addresses"], OLD_BRANCH)


SLICE_ADDRESSES_SQL = """SELECT in_customer_address_id, in_customer_id, in_location_id, st_service_street1
FROM service_addresses ORDER BY in_customer_address_id LIMIT 4000 OFFSET 3000"""


def slice_addresses(spark: SparkSession, folder: str, offset: int = 3000, n: int = 4000) -> DataFrame:
    """A slice of service addresses in key order (skip 3000, take 4000), the
    batch shape the history copy used. The slice is the feature here: Spark
    keeps only the first offset + n rows per task before the final merge."""
    a = Tables(spark, folder).cols("service_addresses", "in_customer_address_id", "in_customer_id",
                                   "in_location_id", "st_service_street1")
    return slice_rows(a, ["in_customer_address_id"], offset, n)


RESET_LINEAGE_SQL = """SELECT 'customer_accounts' AS table_name, count(*) AS rows, count(old_id) AS cleared
FROM customer_accounts
UNION ALL SELECT 'service_addresses', count(*), count(old_id) FROM service_addresses
UNION ALL SELECT 'customer_contacts', count(*), count(old_id) FROM customer_contacts"""


def reset_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Clears the lineage column of every copyable table, writes the new
    tables, and reports per table how many rows carried lineage before."""
    t = Tables(spark, folder)
    out = run_dir(spark, "reset_lineage")
    reports = []
    for name in ("customer_accounts", "service_addresses", "customer_contacts"):
        df = t[name]
        write_snapshot(mg.reset_lineage(df), out, name)
        reports.append(df.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"),
                              F.count("old_id").alias("cleared")))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])
