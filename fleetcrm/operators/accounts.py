"""Accounts: customers, prospects and unqualified leads as one keyed frame.

Customer ids and lead ids are separate id spaces that overlap in value, so an
account is keyed by ``(is_lead, account_id)``. Each account operator keeps to
that key, which lets Spark reuse one hash partitioning across the joins of a
search instead of reshuffling the account side for every facet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcrm.functions.columns import full_name
from fleetcrm.operators.tables import latest_per_key

KEY = ["is_lead", "account_id"]

# Columns every account carries, in this order; NULL where a kind lacks one.
ACCOUNT_COLUMNS = [
    "is_lead", "account_id", "in_location_id", "in_customer_id__parent", "in_source_id", "assign_to",
    "in_added_by", "st_company_name", "st_name", "st_first_name", "st_last_name", "st_email", "st_phone",
    "st_mobile_number", "st_fax", "st_website", "st_customer_street1", "st_customer_street2",
    "st_customer_city", "st_customer_state", "st_customer_zip", "st_tags", "status", "flg_is_active",
    "from_google", "dt_acquired", "dt_created", "dt_modified", "declared_units",
]


def _typed_null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def customer_accounts_view(customers: DataFrame) -> DataFrame:
    """Customers and prospects in the account layout (``declared_units`` = total_vehical)."""
    return customers.select(
        F.lit(False).alias("is_lead"),
        F.col("in_customer_id").alias("account_id"),
        "in_location_id", "in_customer_id__parent", "in_source_id", "assign_to", "in_added_by",
        "st_company_name", "st_name", "st_first_name", "st_last_name", "st_email", "st_phone",
        "st_mobile_number", "st_fax", "st_website", "st_customer_street1", "st_customer_street2",
        "st_customer_city", "st_customer_state", "st_customer_zip", "st_tags",
        _typed_null("string").alias("status"), "flg_is_active", _typed_null("int").alias("from_google"),
        "dt_acquired", "dt_created", "dt_modified", F.col("total_vehical").alias("declared_units"),
    )


def lead_accounts_view(leads: DataFrame) -> DataFrame:
    """Unqualified leads in the account layout (``declared_units`` = number_units)."""
    return leads.select(
        F.lit(True).alias("is_lead"),
        F.col("in_customer_id").alias("account_id"),
        "in_location_id", _typed_null("bigint").alias("in_customer_id__parent"), "in_source_id", "assign_to",
        "in_added_by", "st_company_name", "st_name", "st_first_name", "st_last_name", "st_email", "st_phone",
        "st_mobile_number", "st_fax", "st_website", "st_customer_street1", "st_customer_street2",
        "st_customer_city", "st_customer_state", "st_customer_zip", "st_tags", "status", "flg_is_active",
        "from_google", "dt_acquired", "dt_created", "dt_modified", F.col("number_units").alias("declared_units"),
    )


def union_accounts(customers: DataFrame | None, leads: DataFrame | None, status: str = "") -> DataFrame:
    """One account list. Customers and prospects take part when ``status`` is
    empty or names ``customer`` or ``prospect``; leads when it is empty or names
    ``lead`` (the test on the parameter is case-sensitive)."""
    parts = []
    if customers is not None and (not status or "customer" in status or "prospect" in status):
        parts.append(customer_accounts_view(customers))
    if leads is not None and (not status or "lead" in status):
        parts.append(lead_accounts_view(leads))
    if not parts:
        src = customers if customers is not None else leads
        return customer_accounts_view(src).limit(0) if customers is not None else lead_accounts_view(src).limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def own_addresses(service_addresses: DataFrame, lead_addresses: DataFrame, columns: list[str]) -> DataFrame:
    """Addresses keyed by their account: service addresses for customers,
    lead addresses for leads."""
    cols = [c for c in columns if c not in ("is_lead", "account_id")]
    return service_addresses.select(
        F.lit(False).alias("is_lead"), F.col("in_customer_id").alias("account_id"), *cols
    ).unionByName(
        lead_addresses.select(F.lit(True).alias("is_lead"), F.col("in_customer_id").alias("account_id"), *cols)
    )


def own_contacts(customer_contacts: DataFrame, lead_contacts: DataFrame, columns: list[str],
                 customer_only: dict[str, Column] | None = None) -> DataFrame:
    """Contacts keyed by their account. ``customer_only`` columns exist on
    customer contacts only and are NULL for lead contacts."""
    extra = customer_only or {}
    cols = [c for c in columns if c not in ("is_lead", "account_id")]
    return customer_contacts.select(
        F.lit(False).alias("is_lead"), F.col("in_customer_id").alias("account_id"), *cols,
        *[F.col(src).alias(name) for name, src in extra.items()],
    ).unionByName(
        lead_contacts.select(
            F.lit(True).alias("is_lead"), F.col("in_customer_id").alias("account_id"), *cols,
            *[_typed_null("string").alias(name) for name in extra],
        )
    )


def quoted_units(line_items: DataFrame) -> DataFrame:
    """Per customer id, the sum of the distinct non-NULL unit counts of all its
    quote lines (deleted quotes count): 5, 5 and 3 give 8."""
    return line_items.groupBy(F.col("customer_id").alias("in_customer_id")).agg(
        F.sum_distinct("units").alias("quoted")
    )


def fleet_units(customers: DataFrame, line_items: DataFrame) -> DataFrame:
    """``quoted`` units of each customer, and ``units`` = quoted, else its declared fleet size."""
    return (
        customers.select("in_customer_id", "total_vehical")
        .join(quoted_units(line_items), "in_customer_id", "left")
        .select("in_customer_id", "quoted", F.coalesce("quoted", "total_vehical").alias("units"))
    )


def with_units(accounts: DataFrame, line_items: DataFrame) -> DataFrame:
    """Adds ``units``: fleet units for customers, ``number_units`` for leads."""
    q = quoted_units(line_items).select(
        F.lit(False).alias("is_lead"), F.col("in_customer_id").alias("account_id"), "quoted"
    )
    return accounts.join(q, KEY, "left").withColumn(
        "units",
        F.when(F.col("is_lead"), F.col("declared_units")).otherwise(F.coalesce("quoted", "declared_units")),
    ).drop("quoted")


def address_branches(addresses: DataFrame, flag_branch: int | None = None) -> DataFrame:
    """Per account, the sorted distinct branch ids of its own addresses, and
    optionally whether one of them is ``flag_branch``. The set is bounded by
    the number of branches, and partial aggregation keeps a big account's
    addresses from reaching one task whole."""
    aggs = [F.array_sort(F.collect_set("in_location_id")).alias("address_branches")]
    if flag_branch is not None:
        aggs.append(F.max(F.col("in_location_id") == flag_branch).alias("has_branch"))
    return addresses.where(F.col("in_location_id").isNotNull()).groupBy(*KEY).agg(*aggs)


def location_list(accounts: DataFrame, addresses: DataFrame) -> DataFrame:
    """``sa_locations``: home branch, a comma, then the distinct address
    branches in ascending order, comma-joined. The home may repeat. NULL when
    there is no address with a branch or no home."""
    branches = address_branches(addresses)
    return accounts.select(*KEY, "in_location_id").join(branches, KEY, "left").select(
        *KEY,
        F.concat(
            F.col("in_location_id").cast("string"), F.lit(","),
            F.array_join(F.transform("address_branches", lambda x: x.cast("string")), ","),
        ).alias("sa_locations"),
    )


def searchable_text(accounts: DataFrame) -> DataFrame:
    """Company, name, email and phone joined by '|', NULLs skipped, text as stored."""
    return accounts.select(
        *KEY, F.concat_ws("|", "st_company_name", "st_name", "st_email", "st_phone").alias("searchable")
    )


def enrich_accounts(accounts: DataFrame, branches: DataFrame, staff: DataFrame) -> DataFrame:
    """Adds home-branch city, state and zip and the owner's name.

    Branches and staff are dimension tables; Spark's size-checked broadcast
    (``autoBroadcastJoinThreshold``) sends them to every task, and falls back
    to a shuffle join should they ever outgrow it.
    """
    b = branches.select(
        F.col("in_location_id"), F.col("st_city").alias("location_city"),
        F.col("st_state_area").alias("location_state"), F.col("st_zipcode").alias("location_zip"),
    )
    s = staff.select(
        F.col("in_user_id").alias("assign_to"),
        full_name("st_first_name", "st_last_name").alias("owner_name"),
    )
    return accounts.join(b, "in_location_id", "left").join(s, "assign_to", "left")


def last_activity(accounts: DataFrame, histories: list[DataFrame] | None = None,
                  tasks: DataFrame | None = None) -> DataFrame:
    """The last time each account was touched, by priority, not by latest:
    the latest row of each history table in the order given, then the latest
    task change, then ``dt_modified``, then ``dt_created``.

    Each history frame has ``(is_lead, account_id, ts)``; ``tasks`` has
    ``(account_id, ts)`` and applies to customers. Every source is reduced to
    one row per account before it is joined.
    """
    out = accounts.select(*KEY, "dt_modified", "dt_created")
    order: list[Column] = []
    for i, h in enumerate(histories or []):
        name = f"_h{i}"
        latest = latest_per_key(h.select(*KEY, "ts"), KEY, "ts").withColumnRenamed("ts", name)
        out = out.join(latest, KEY, "left")
        order.append(F.col(name))
    if tasks is not None:
        t = tasks.groupBy("account_id").agg(F.max("ts").alias("_task")).withColumn("is_lead", F.lit(False))
        out = out.join(t, KEY, "left")
        order.append(F.col("_task"))
    order += [F.col("dt_modified"), F.col("dt_created")]
    return out.select(*KEY, F.coalesce(*order).alias("last_activity"))
