"""Around a branch migration: what it would copy, and the trucks, routes, visits, links and upsells that follow it."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcrm.operators import migration as mg
from fleetcrm.operators.dependents import dependents, links_of
from fleetcrm.operators.keys import assign_dense_ids, max_key, remap
from fleetcrm.plans.migration import COPY_CUSTOMERS_SQL, MIGRATION_CTE, OLD_BRANCH
from fleetcrm.session import run_dir
from fleetcrm.sources.tables import Tables, read_snapshot, write_snapshot

# The tables whose rows can hang on a branch, with what names a row's entity, and its key.
HOLDS = {
    "service_addresses": ("'address'", "in_customer_address_id"), "customer_contacts": ("'contact'", "in_customer_contact_id"),
    "quote_line_items": ("'line'", "id"), "field_operations": ("kind", "id"), "account_activity": ("kind", "activity_id"),
}

BRANCH_TRANSFER_PREVIEW_SQL = """WITH moving AS (
  SELECT in_customer_address_id AS address_id, in_location_id FROM service_addresses
  WHERE in_customer_id <> 0 AND in_customer_id NOT IN (
    SELECT in_customer_id FROM customer_accounts WHERE contains(lower(st_tags), 'prospect'))),
quoted AS (
  SELECT DISTINCT m.in_location_id, l.quote_id, l.quote_service_address_id AS site_id
  FROM quote_line_items l JOIN moving m ON m.address_id = l.service_address_id),
sites AS (SELECT DISTINCT in_location_id, site_id FROM quoted)
SELECT o.in_location_id AS old_location_id, n.in_location_id AS new_location_id,
  (SELECT count(*) FROM moving m WHERE m.in_location_id = o.in_location_id) AS addresses,
  (SELECT count(DISTINCT quote_id) FROM quoted q WHERE q.in_location_id = o.in_location_id) AS quotes,
  (SELECT count(*) FROM sites s WHERE s.in_location_id = o.in_location_id) AS sites,
  (SELECT count(*) FROM sites s JOIN quote_line_items l ON l.quote_service_address_id = s.site_id
   WHERE s.in_location_id = o.in_location_id) AS lines
FROM branches o JOIN branches n ON n.in_location_id <> o.in_location_id"""


def branch_transfer_preview(spark: SparkSession, folder: str) -> DataFrame:
    """How many addresses, quotes, sites and lines a migration would copy, for every pair of branches.

    The figures depend on the old branch only, so each is counted once and then listed for every possible target.
    """
    t = Tables(spark, folder)
    branch = F.col("in_location_id").alias("old_location_id")
    moving = t["service_addresses"].where("in_customer_id <> 0").join(mg.prospect_ids(t["customer_accounts"]), "in_customer_id", "left_anti") \
        .select(F.col("in_customer_address_id").alias("service_address_id"), branch)
    lines = t.cols("quote_line_items", "service_address_id", "quote_id", "quote_service_address_id")
    quoted = lines.join(moving, "service_address_id")
    site_lines = lines.groupBy("quote_service_address_id").agg(F.count("*").alias("lines"))
    sites = quoted.select("old_location_id", "quote_service_address_id").distinct().join(site_lines, "quote_service_address_id") \
        .groupBy("old_location_id").agg(F.count("*").alias("sites"), F.sum("lines").alias("lines"))
    quotes = quoted.select("old_location_id", "quote_id").distinct().groupBy("old_location_id").agg(F.count("*").alias("quotes"))
    addresses = moving.groupBy("old_location_id").agg(F.count("*").alias("addresses"))
    branches = t.cols("branches", "in_location_id")
    targets = branches.agg(F.collect_set("in_location_id")).scalar()
    counts = branches.select(branch)
    for part in (addresses, quotes, sites):
        counts = counts.join(part, "old_location_id", "left")
    return counts.withColumn("new_location_id", F.explode(targets)).where("new_location_id <> old_location_id").select(
        "old_location_id", "new_location_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("addresses", "quotes", "sites", "lines")])


MIGRATE_OPERATIONS_SQL = f"""WITH {MIGRATION_CTE},
picked AS (
  SELECT f.*, CASE WHEN kind IN ('visit', 'link') THEN p.new_id WHEN kind = 'upsell' THEN l.new_line_id END AS parent
  FROM field_operations f LEFT JOIN pub p ON p.old_id = f.service_address_id
  LEFT JOIN lmap l ON l.old_line_id = f.quote_service_address_line_item_id
  WHERE (kind IN ('truck', 'route') AND in_location_id = 14) OR (kind IN ('visit', 'link') AND p.new_id IS NOT NULL)
     OR (kind = 'upsell' AND l.new_line_id IS NOT NULL)),
ranked AS (SELECT *, (SELECT max(id) FROM field_operations) + row_number() OVER (ORDER BY id) AS new_id FROM picked)
SELECT r.kind AS entity, r.id AS old_id, r.new_id,
       CASE WHEN r.kind = 'route' THEN t.new_id ELSE r.parent END AS parent_id, o.new_id AS route_id
FROM ranked r LEFT JOIN ranked t ON r.kind = 'route' AND t.kind = 'truck' AND t.id = r.truck_id
LEFT JOIN ranked o ON r.kind = 'visit' AND o.kind = 'route' AND o.id = r.route_id"""


def copy_operations(operations: DataFrame, address_map: DataFrame, line_map: DataFrame, old: int, new) -> DataFrame:
    """Copies of branch ``old``'s trucks and routes, and of the visits, contact links and upsells whose address or line
    item was copied. Columns as in ``operations``, with ``old_id``.

    ``address_map`` and ``line_map`` hold ``old_id`` and ``new_id``. Keys of trucks and routes that stay behind become NULL.
    """
    def copied(kinds: str, column: str, keys: DataFrame) -> DataFrame:
        rows = operations.where(kinds)
        return remap(rows.join(keys, rows[column] == keys.old_id, "left_semi"), column, keys).select(*operations.columns)

    own = operations.where(F.col("kind").isin("truck", "route") & (F.col("in_location_id") == old)).withColumn("in_location_id", new.cast("bigint"))
    picked = own.unionByName(copied("kind in ('visit', 'link')", "service_address_id", address_map)) \
        .unionByName(copied("kind = 'upsell'", "quote_service_address_line_item_id", line_map))
    numbered = mg.materialize(assign_dense_ids(picked, ["id"], max_key(operations, "id"), "new_id"))

    def keys_of(kind: str) -> DataFrame:
        return numbered.where(F.col("kind") == kind).select(F.col("id").alias("old_id"), "new_id")

    linked = remap(remap(numbered, "truck_id", keys_of("truck")), "route_id", keys_of("route"))
    return linked.withColumnsRenamed({"id": "old_id", "new_id": "id"}).select(*operations.columns, "old_id")


def _copied_operations(t: Tables) -> DataFrame:
    new = mg.newest_branch(t["branches"])
    addresses = mg.copy_addresses(mg.reset_lineage(t["service_addresses"]), t["customer_accounts"], OLD_BRANCH, new).key_map
    lines = mg.copy_quote_tree(t["quote_line_items"], addresses).line_map
    return copy_operations(t["field_operations"], addresses.where("published").select("old_id", "new_id"),
                           lines.select(F.col("old_line_id").alias("old_id"), F.col("new_line_id").alias("new_id")), OLD_BRANCH, new)


def migrate_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Completes a branch migration: trucks, routes, visits, contact links and upsells are copied under new keys and
    written with the originals as a new table."""
    t = Tables(spark, folder)
    out = run_dir(spark, "migrate_operations")
    path = os.path.join(out, "copies.parquet")
    _copied_operations(t).write.parquet(path)
    copies = spark.read.parquet(path)
    write_snapshot(t["field_operations"].unionByName(copies.drop("old_id")), out, "field_operations")
    parent = F.when(F.col("kind") == "route", F.col("truck_id")).when(F.col("kind") == "upsell", F.col("quote_service_address_line_item_id")) \
        .otherwise(F.col("service_address_id"))
    return copies.select(F.col("kind").alias("entity"), "old_id", F.col("id").alias("new_id"), parent.alias("parent_id"), "route_id")


COPY_CONTACT_LINKS_SQL = f"""SELECT m.new_id AS id, m.old_id, f.in_customer_contact_id, m.parent_id AS service_address_id, f.st_role
FROM ({MIGRATE_OPERATIONS_SQL}) m JOIN field_operations f ON f.id = m.old_id WHERE f.kind = 'link'"""


def copy_contact_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links between contacts and copied addresses, under new keys: same contact, new address."""
    return _copied_operations(Tables(spark, folder)).where("kind = 'link'").select("id", "old_id", "in_customer_contact_id", "service_address_id", "st_role")


COPY_SCHEDULES_SQL = f"""SELECT m.new_id AS id, m.old_id, m.parent_id AS service_address_id, m.route_id, f.service_interval, f.weekdays, f.start_date, f.end_date,
  f.is_skipped, f.skipped_schedule_id
FROM ({MIGRATE_OPERATIONS_SQL}) m JOIN field_operations f ON f.id = m.old_id WHERE f.kind = 'visit'"""


def copy_schedules(spark: SparkSession, folder: str) -> DataFrame:
    """Recurring visits of copied addresses, under new keys; a route that isn't copied becomes NULL."""
    return _copied_operations(Tables(spark, folder)).where("kind = 'visit'").select(
        "id", "old_id", "service_address_id", "route_id", "service_interval", "weekdays", "start_date", "end_date", "is_skipped", "skipped_schedule_id")


COPY_FLEET_SQL = f"""SELECT f.kind, m.new_id AS id, m.old_id, (SELECT max(in_location_id) FROM branches) AS in_location_id, m.parent_id AS truck_id, f.st_title,
  f.flg_is_active, f.flg_is_delete, f.dt_created
FROM ({MIGRATE_OPERATIONS_SQL}) m JOIN field_operations f ON f.id = m.old_id WHERE f.kind IN ('truck', 'route')"""


def copy_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """All trucks and routes of the old branch, deleted ones too, for the new one; routes point at the copied trucks."""
    return _copied_operations(Tables(spark, folder)).where("kind in ('truck', 'route')").select(
        "kind", "id", "old_id", "in_location_id", "truck_id", "st_title", "flg_is_active", "flg_is_delete", "dt_created")


COPY_CUSTOMER_RECORDS_SQL = f"""SELECT kind, (SELECT max(activity_id) FROM account_activity) + row_number() OVER (ORDER BY activity_id) AS activity_id,
  activity_id AS old_id, c.in_customer_id
FROM account_activity a JOIN ({COPY_CUSTOMERS_SQL}) c ON c.old_id = a.in_customer_id WHERE kind IN ('note', 'change', 'document', 'task')"""


def copy_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    """Histories, documents and tasks of the copied customers, under new keys."""
    t = Tables(spark, folder)
    customers = mg.copy_customers(t["customer_accounts"], t["service_addresses"], OLD_BRANCH, mg.newest_branch(t["branches"]))
    keys = mg.materialize(customers.select("old_id", F.col("in_customer_id").alias("new_id")))
    return mg.copy_records(t["account_activity"], keys).select("kind", "activity_id", "old_id", "in_customer_id")


BRANCH_DEPENDENTS_SQL = """WITH RECURSIVE links(parent, parent_id, entity, id) AS (
  SELECT 'address', in_customer_address_id, 'contact', in_customer_contact_id FROM customer_contacts
  UNION ALL SELECT 'address', service_address_id, kind, id FROM field_operations WHERE kind IN ('visit', 'link')
  UNION ALL SELECT 'visit', skipped_schedule_id, kind, id FROM field_operations WHERE kind = 'visit'
  UNION ALL SELECT 'contact', in_customer_contact_id, kind, id FROM field_operations WHERE kind = 'link'
  UNION ALL SELECT 'line', quote_service_address_line_item_id, kind, id FROM field_operations WHERE kind = 'upsell'
  UNION ALL SELECT 'line', alternative_for_quote_service_address_line_item, 'line', id FROM quote_line_items
  UNION ALL SELECT 'address', service_address_id, 'quote', quote_id FROM quote_line_items
  UNION ALL SELECT 'quote', quote_id, 'line', id FROM quote_line_items),
found(entity, id) AS (
  (SELECT 'address', in_customer_address_id FROM service_addresses WHERE in_location_id = 14
   UNION ALL SELECT 'contact', in_customer_contact_id FROM customer_contacts WHERE in_location_id = 14
   UNION ALL SELECT kind, id FROM field_operations WHERE kind IN ('truck', 'route') AND in_location_id = 14
   UNION ALL SELECT kind, activity_id FROM account_activity WHERE kind = 'task' AND st_location = '14'
   UNION ALL SELECT kind, activity_id FROM account_activity WHERE kind IN ('note', 'change', 'document')
     AND in_customer_id IN (SELECT in_customer_id FROM customer_accounts WHERE in_location_id = 14))
  UNION SELECT l.entity, l.id FROM found f JOIN links l ON l.parent = f.entity AND l.parent_id = f.id)
SELECT entity, id FROM found WHERE entity <> 'quote'"""


def hanging_on(t: Tables, location: int) -> DataFrame:
    """Every row (``entity``, ``id``) that belongs to a branch or refers to such a row, directly or through others.

    A quote with a site at one of the addresses goes as a whole, so quotes take part as a step between addresses and lines.
    """
    addresses, contacts, lines, operations, activity = (t[name] for name in HOLDS)
    here = F.col("in_location_id") == location
    customers = t["customer_accounts"].where(here).select("in_customer_id")
    start = [
        addresses.where(here).select(F.lit("address").alias("entity"), F.col("in_customer_address_id").alias("id")),
        contacts.where(here).select(F.lit("contact"), "in_customer_contact_id"),
        operations.where(here & F.col("kind").isin("truck", "route")).select("kind", "id"),
        activity.where((F.col("kind") == "task") & (F.col("st_location") == str(location))).select("kind", "activity_id"),
        activity.where(F.col("kind").isin("note", "change", "document")).join(customers, "in_customer_id", "left_semi").select("kind", "activity_id"),
    ]

    def of_kind(kind: str, **references: str) -> DataFrame:
        return links_of(operations.where(F.col("kind") == kind), kind, "id", references)

    links = [
        links_of(contacts, "contact", "in_customer_contact_id", {"in_customer_address_id": "address"}),
        of_kind("visit", service_address_id="address", skipped_schedule_id="visit"),
        of_kind("link", service_address_id="address", in_customer_contact_id="contact"),
        of_kind("upsell", quote_service_address_line_item_id="line"),
        links_of(lines, "quote", "quote_id", {"service_address_id": "address"}),
        links_of(lines, "line", "id", {"quote_id": "quote", "alternative_for_quote_service_address_line_item": "line"}),
    ]
    return dependents(reduce(DataFrame.union, start), reduce(DataFrame.unionByName, links)).where("entity != 'quote'")


def branch_dependents(spark: SparkSession, folder: str) -> DataFrame:
    """Everything that closing the busiest branch would remove."""
    return hanging_on(Tables(spark, folder), OLD_BRANCH)


def purged(t: Tables, location: int) -> dict[str, DataFrame]:
    """The tables without what hangs on a branch. Its customers stay, switched off."""
    gone = hanging_on(t, location)
    customers = t["customer_accounts"]
    off = F.when(F.col("in_location_id") == location, 1).otherwise(F.col("flg_is_active"))
    left = {"customer_accounts": customers.withColumn("flg_is_active", off)}
    for name, (entity, key) in HOLDS.items():
        keyed = t[name].withColumn("_entity", F.expr(entity))
        left[name] = keyed.join(gone, (keyed["_entity"] == gone["entity"]) & (keyed[key] == gone["id"]), "left_anti").drop("_entity")
    return left


def purge_location(spark: SparkSession, folder: str) -> DataFrame:
    """Closes a branch: writes every table without the rows that hang on it and returns the row counts before and after."""
    t = Tables(spark, folder)
    out = run_dir(spark, "purge_location")
    counts = []
    for name, table in purged(t, OLD_BRANCH).items():
        write_snapshot(table, out, name)
        before, after = (rows.agg(F.count("*")).scalar() for rows in (t[name], read_snapshot(spark, out, name)))
        counts.append(spark.range(1).select(F.lit(name).alias("table_name"), before.alias("before"), after.alias("after")))
    return reduce(DataFrame.unionByName, counts)
