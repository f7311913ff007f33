"""Facets of the account search. Each takes the account frame and returns it filtered.

A facet whose parameter is empty is skipped, as in a search form.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcrm.functions.columns import TRAINING_BRANCH, icontains, wall_time
from fleetcrm.operators.accounts import KEY, address_branches

DEAD_LEAD_STATUS = "state:lead(dead)"
UNQUALIFIED_LEAD_STATUS = "state:lead(unqualified)"


def tag_pattern(status: str, is_lead: bool) -> str:
    """The text a tag list must contain. For leads, the unqualified state also
    takes its sub-states such as ``state:lead(unqualified-callback)``."""
    if is_lead and status == UNQUALIFIED_LEAD_STATUS:
        return status[:-1]
    return status


def filter_tag(accounts: DataFrame, customer_status: str, lead_status: str | None = None) -> DataFrame:
    """Accounts whose ``st_tags`` contain the status, ignoring case, literally."""
    lead_status = customer_status if lead_status is None else lead_status
    cond_c = icontains("st_tags", tag_pattern(customer_status, False)) if customer_status else F.lit(True)
    cond_l = icontains("st_tags", tag_pattern(lead_status, True)) if lead_status else F.lit(True)
    return accounts.where(F.when(F.col("is_lead"), cond_l).otherwise(cond_c))


def not_converted(status: str | Column = "status") -> Column:
    """A lead not yet converted: status present and not 'customer'."""
    s = F.col(status) if isinstance(status, str) else status
    return s.isNotNull() & (F.lower(F.trim(s)) != "customer")


def live_condition(status: str = "") -> Column:
    """Live accounts: ``flg_is_active = 0``. Leads must also be unconverted;
    the dead-lead status waives their active test.

    A filter predicate (NULL counts as not live). It is written without a
    NULL guard so that, once the union of customers and leads fixes
    ``is_lead`` per branch, the flag test reaches each Parquet scan."""
    active = F.col("flg_is_active") == 0
    lead = not_converted() if status == DEAD_LEAD_STATUS else (active & not_converted())
    return (~F.col("is_lead") & active) | (F.col("is_lead") & lead)


def filter_live(accounts: DataFrame, status: str = "") -> DataFrame:
    return accounts.where(live_condition(status))


def filter_attributes(accounts: DataFrame, owner: int = 0, source: int = 0, from_feed: int = 0) -> DataFrame:
    """Owner and lead source equality (0 means any); ``from_feed`` restricts
    leads to those from the place feed and lets customers through."""
    cond = F.lit(True)
    if owner:
        cond = cond & (F.col("assign_to") == owner)
    if source:
        cond = cond & (F.col("in_source_id") == source)
    if from_feed:
        cond = cond & (~F.col("is_lead") | (F.col("from_google") == 1))
    return accounts.where(cond)


def filter_selected(accounts: DataFrame, customer_ids: DataFrame | None = None,
                    lead_ids: DataFrame | None = None) -> DataFrame:
    """Restricts to explicit id lists (one-column frames of ids). Once either
    list is given both kinds are restricted, so a kind without a list yields
    nothing."""
    if customer_ids is None and lead_ids is None:
        return accounts
    keys = []
    for ids, is_lead in ((customer_ids, False), (lead_ids, True)):
        if ids is not None:
            c = ids.columns[0]
            keys.append(ids.select(F.lit(is_lead).alias("is_lead"), F.col(c).cast("bigint").alias("account_id")))
    sel = keys[0] if len(keys) == 1 else keys[0].unionByName(keys[1])
    return accounts.join(sel.distinct(), KEY, "left_semi")


def date_window(x: Column, start: dt.date | None, end: dt.date | None, is_timestamp: bool) -> Column:
    """``start <= x <= end + 1 day``: the next midnight for timestamps and the
    whole next day for dates. A missing bound is open. Like every facet here
    it is a filter predicate: NULL fails, and no NULL guard keeps it from
    being pushed into the scan."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (x >= (wall_time(dt.datetime.combine(start, dt.time())) if is_timestamp else F.lit(start)))
    if end is not None:
        nxt = end + dt.timedelta(days=1)
        cond = cond & (x <= (wall_time(dt.datetime.combine(nxt, dt.time())) if is_timestamp else F.lit(nxt)))
    return cond


def filter_dates(accounts: DataFrame, date_type: int | None, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Date facet: type 1 (or none) tests ``dt_modified``, any other type ``dt_acquired``."""
    if start is None and end is None:
        return accounts
    if date_type in (None, 0, 1):
        return accounts.where(date_window(F.col("dt_modified").cast("timestamp_ntz"), start, end, True))
    return accounts.where(date_window(F.col("dt_acquired"), start, end, False))


def filter_min_units(accounts_with_units: DataFrame, n: int) -> DataFrame:
    """``units >= n`` when n > 0; NULL units fail."""
    if n <= 0:
        return accounts_with_units
    return accounts_with_units.where(F.col("units") >= n)


def filter_location(accounts: DataFrame, addresses: DataFrame | None, location: int | None = None,
                    hidden: int = TRAINING_BRANCH) -> DataFrame:
    """Branch facet: home or any own address at ``location``. With no
    location the hidden (training) branch is left out by home branch; a NULL
    home is dropped."""
    if not location:
        return accounts.where(F.col("in_location_id") != hidden)
    at = addresses.where(F.col("in_location_id") == location).select(*KEY).distinct()
    return accounts.join(at.withColumn("_at", F.lit(True)), KEY, "left").where(
        F.coalesce(F.col("in_location_id") == location, F.lit(False)) | F.col("_at").isNotNull()
    ).drop("_at")


def filter_visible(accounts: DataFrame, addresses: DataFrame, access: Sequence[int] | None,
                   user_type: int | None = None) -> DataFrame:
    """Row-level access: home or any own address in the viewer's branch list.
    User type 9 or an empty list sees everything. The list holds branch ids,
    so it is bounded by the number of branches."""
    if user_type == 9 or not access:
        return accounts
    ids = [int(a) for a in access]
    seen = addresses.where(F.col("in_location_id").isin(ids)).select(*KEY).distinct()
    return accounts.join(seen.withColumn("_seen", F.lit(True)), KEY, "left").where(
        F.coalesce(F.col("in_location_id").isin(ids), F.lit(False)) | F.col("_seen").isNotNull()
    ).drop("_seen")


def with_address_branches(accounts: DataFrame, addresses: DataFrame, flag_branch: int | None = None) -> DataFrame:
    return accounts.join(address_branches(addresses, flag_branch), KEY, "left")
