"""Branch migration: copy a branch's addresses and quote tree under new keys,
move its prospects and leads, and keep lineage in ``old_id``.

Everything is judged on the input snapshot, in one pass, so each row is
copied once. Each copied table gets a key map ``(old_id, new_id)`` with new
ids continuing after the table's largest key in old-id order; a child is
remapped through its parent's map only after that map is materialized. The
original rows are unchanged except for a cleared ``old_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcrm.operators.keys import assign_dense_ids, max_key, remap
from fleetcrm.session import shared_dir


def materialize(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def prospect_flag(tags: str = "st_tags") -> Column:
    return F.coalesce(F.lower(F.col(tags)).contains("prospect"), F.lit(False))


def prospect_ids(customers: DataFrame) -> DataFrame:
    return customers.where(prospect_flag()).select("in_customer_id")


def newest_branch(branches: DataFrame) -> Column:
    """The largest branch id, the default target of a migration (scalar subquery)."""
    return branches.agg(F.max("in_location_id")).scalar()


def reset_lineage(df: DataFrame) -> DataFrame:
    """Clears ``old_id`` so that it marks only the current run."""
    return df.withColumn("old_id", F.lit(None).cast("bigint"))


def exclude_prospects(addresses: DataFrame, customers: DataFrame, branch: int) -> DataFrame:
    """Addresses at ``branch`` whose customer is not a prospect, with SQL
    ``NOT IN`` semantics: orphans stay, and a NULL customer id is dropped
    when any prospect exists."""
    prospects = prospect_ids(customers)
    at = addresses.where(F.col("in_location_id") == branch)
    kept = at.join(prospects, "in_customer_id", "left_anti")
    return kept.where(F.col("in_customer_id").isNotNull() | ~prospects.exists())


@dataclass
class AddressCopy:
    key_map: DataFrame      # old_id, new_id, in_customer_id, published
    copies: DataFrame       # published copies in the address layout


def copy_addresses(addresses: DataFrame, customers: DataFrame, old: int, new: Column | int) -> AddressCopy:
    """Copies the non-prospect addresses of branch ``old`` to branch ``new``.
    Customer-0 rows use up an id but are not published."""
    eligible = exclude_prospects(addresses, customers, old)
    ranked = assign_dense_ids(eligible.select("in_customer_address_id", "in_customer_id"),
                              ["in_customer_address_id"], max_key(addresses, "in_customer_address_id"), "new_id")
    key_map = materialize(ranked.select(
        F.col("in_customer_address_id").alias("old_id"), "new_id", "in_customer_id",
        F.coalesce(F.col("in_customer_id") != 0, F.lit(True)).alias("published")))
    published = key_map.where("published").select("old_id", "new_id")
    new_c = new if isinstance(new, Column) else F.lit(new)
    joined = addresses.drop("old_id").join(
        published, addresses.in_customer_address_id == published.old_id)
    replace = {"in_customer_address_id": F.col("new_id"), "old_id": F.col("old_id"),
               "in_location_id": new_c.cast("bigint")}
    copies = joined.select(*[replace.get(c, F.col(c)).alias(c) for c in addresses.columns])
    return AddressCopy(key_map, copies)


@dataclass
class QuoteCopy:
    quote_map: DataFrame    # old_quote_id, new_quote_id, new_quote_no, rank
    site_map: DataFrame     # old_site_id, new_site_id, old_quote_id, new_quote_id, old_address_id, service_address_id
    line_map: DataFrame     # old_line_id, new_line_id, old_site_id, new_site_id


def copy_quote_tree(line_items: DataFrame, address_map: DataFrame, quote_no_scope: str = "global") -> QuoteCopy:
    """Copies every quote with a site at a published address copy, only the
    sites at copied addresses, and all lines of those sites.

    New quote numbers continue from the largest number of all quotes
    (``global``) or, as the original script did, of the copied quotes only
    (``subset``, which can collide with other quotes).
    """
    published = address_map.where("published").select(F.col("old_id").alias("service_address_id"),
                                                       F.col("new_id").alias("new_address_id"))
    site_lines = line_items.join(published, "service_address_id")
    quotes = site_lines.select(F.col("quote_id").alias("old_quote_id")).distinct()
    quotes = assign_dense_ids(quotes, ["old_quote_id"], max_key(line_items, "quote_id"), "new_quote_id")
    rank = F.col("new_quote_id") - max_key(line_items, "quote_id")
    if quote_no_scope == "subset":
        originals = line_items.join(quotes.select(F.col("old_quote_id").alias("quote_id")), "quote_id", "left_semi")
        base = max_key(originals, "quote_no")
    else:
        base = max_key(line_items, "quote_no")
    quote_map = materialize(quotes.withColumn("rank", rank).withColumn("new_quote_no", base + F.col("rank")))

    sites = site_lines.select(F.col("quote_service_address_id").alias("old_site_id"),
                              F.col("quote_id").alias("old_quote_id"),
                              F.col("service_address_id").alias("old_address_id"),
                              F.col("new_address_id").alias("service_address_id")).distinct()
    sites = assign_dense_ids(sites, ["old_site_id"], max_key(line_items, "quote_service_address_id"), "new_site_id")
    site_map = materialize(sites.join(quote_map.select("old_quote_id", "new_quote_id"), "old_quote_id"))

    lines = line_items.select(F.col("id").alias("old_line_id"), F.col("quote_service_address_id").alias("old_site_id")) \
        .join(site_map.select("old_site_id", "new_site_id"), "old_site_id")
    line_map = materialize(assign_dense_ids(lines, ["old_line_id"], max_key(line_items, "id"), "new_line_id"))
    return QuoteCopy(quote_map, site_map, line_map)


def quote_attributes(line_items: DataFrame) -> DataFrame:
    """One row per quote of the quote-level columns repeated on its lines."""
    return line_items.groupBy("quote_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("added_by_user_id").alias("added_by_user_id"),
        F.min("is_deleted").alias("is_deleted"), F.min("quote_no").alias("quote_no"))


def copied_lines(line_items: DataFrame, tree: QuoteCopy) -> DataFrame:
    """The copied line rows in the denormalized line layout: new line, site,
    quote, address and quote number; the copy has no external id."""
    lm = tree.line_map.select("old_line_id", "new_line_id", "new_site_id")
    sm = tree.site_map.select("new_site_id", "new_quote_id", "service_address_id")
    qm = tree.quote_map.select("new_quote_id", "new_quote_no")
    joined = line_items.join(lm, line_items.id == lm.old_line_id).drop("service_address_id") \
        .join(sm, "new_site_id").join(qm, "new_quote_id")
    replace = {
        "id": F.col("new_line_id"), "quote_service_address_id": F.col("new_site_id"),
        "quote_id": F.col("new_quote_id"), "quote_no": F.col("new_quote_no"),
        "service_address_id": F.col("service_address_id"), "external_id": F.lit(None).cast("string"),
    }
    return joined.select(*[replace.get(c, F.col(c)).alias(c) for c in line_items.columns])


def copy_contacts(contacts: DataFrame, address_map: DataFrame, new: Column | int) -> DataFrame:
    """Copies all contacts of customers that own a published address copy,
    with new ids and their address remapped to its copy (NULL when the
    address was not copied)."""
    published = address_map.where("published")
    owners = published.select("in_customer_id").distinct()
    picked = contacts.join(owners, "in_customer_id", "left_semi")
    ranked = assign_dense_ids(picked, ["in_customer_contact_id"], max_key(contacts, "in_customer_contact_id"), "_new")
    amap = published.select(F.col("old_id").alias("in_customer_address_id"), F.col("new_id").alias("_new_address"))
    new_c = new if isinstance(new, Column) else F.lit(new)
    out = ranked.join(amap, "in_customer_address_id", "left")
    replace = {
        "in_customer_contact_id": F.col("_new"), "old_id": F.col("in_customer_contact_id"),
        "in_location_id": new_c.cast("bigint"), "in_customer_address_id": F.col("_new_address"),
    }
    return out.select(*[replace.get(c, F.col(c)).alias(c) for c in contacts.columns])


def location_footprint(addresses: DataFrame, branch: int) -> DataFrame:
    """Customers with an address at ``branch``: served only there or also
    elsewhere, their branch count and their addresses at ``branch``."""
    a = addresses.where(F.col("in_customer_id").isNotNull() & (F.col("in_customer_id") != 0)
                        & F.col("in_location_id").isNotNull())
    per = a.groupBy("in_customer_id").agg(
        F.count_distinct("in_location_id").alias("branches"),
        F.count_if(F.col("in_location_id") == branch).alias("addresses"),
    )
    return per.where(F.col("addresses") > 0).select(
        "in_customer_id", (F.col("branches") == 1).alias("only_here"), "branches", "addresses")


def copy_customers(customers: DataFrame, addresses: DataFrame, old: int, new: Column | int) -> DataFrame:
    """Copies non-prospect customers served only at ``old``; the copy's
    accounting name is the company name, '-', and the source id."""
    only = location_footprint(addresses, old).where("only_here").select("in_customer_id")
    picked = customers.where(~prospect_flag() & (F.col("in_customer_id") != 0)).join(only, "in_customer_id", "left_semi")
    ranked = assign_dense_ids(picked, ["in_customer_id"], max_key(customers, "in_customer_id"), "_new")
    new_c = new if isinstance(new, Column) else F.lit(new)
    replace = {
        "in_customer_id": F.col("_new"), "old_id": F.col("in_customer_id"), "in_location_id": new_c.cast("bigint"),
        "qb_company_name": F.concat("st_company_name", F.lit("-"), F.col("in_customer_id").cast("string")),
    }
    return ranked.select(*[replace.get(c, F.col(c)).alias(c) for c in customers.columns])


def moved_rows(customers: DataFrame, addresses: DataFrame, leads: DataFrame, lead_addresses: DataFrame,
               old: int) -> DataFrame:
    """``(entity, id)`` of rows that move from branch ``old``: prospects,
    prospects' addresses there, leads and lead addresses there."""
    prospects = customers.where(prospect_flag())
    at = F.col("in_location_id") == old
    return prospects.where(at).select(F.lit("prospect").alias("entity"), F.col("in_customer_id").alias("id")) \
        .unionByName(addresses.where(at).join(prospects.select("in_customer_id"), "in_customer_id", "left_semi")
                     .select(F.lit("prospect_address").alias("entity"), F.col("in_customer_address_id").alias("id"))) \
        .unionByName(leads.where(at).select(F.lit("lead").alias("entity"), F.col("in_customer_id").alias("id"))) \
        .unionByName(lead_addresses.where(at).select(F.lit("lead_address").alias("entity"),
                                                     F.col("in_customer_address_id").alias("id")))


def move_to(df: DataFrame, key: str, ids: DataFrame, new: Column | int) -> DataFrame:
    """``df`` with ``in_location_id`` set to ``new`` on the rows whose key is in ``ids``."""
    hit = ids.select(F.col("id").alias(key)).distinct().withColumn("_move", F.lit(True))
    new_c = new if isinstance(new, Column) else F.lit(new)
    return df.join(hit, key, "left").withColumn(
        "in_location_id", F.when(F.col("_move"), new_c.cast("bigint")).otherwise(F.col("in_location_id"))
    ).drop("_move").select(*df.columns)


#: What the records of a customer are: histories, documents and tasks.
RECORD_KINDS = ("note", "change", "document", "task")


def copy_records(activity: DataFrame, customer_map: DataFrame) -> DataFrame:
    """Copies the records of copied customers under new ids after the largest, in order of the old ones, pointing at the
    customer's copy; ``old_id`` keeps the source id."""
    keys = customer_map.select(F.col("old_id").alias("in_customer_id"), F.col("new_id").alias("_customer"))
    picked = activity.where(F.col("kind").isin(*RECORD_KINDS)).join(keys, "in_customer_id")
    ranked = assign_dense_ids(picked, ["activity_id"], max_key(activity, "activity_id"), "_new")
    replace = {"activity_id": F.col("_new"), "in_customer_id": F.col("_customer")}
    return ranked.select(*[replace.get(c, F.col(c)).alias(c) for c in activity.columns], F.col("activity_id").alias("old_id"))
