"""Keyword search over accounts and their addresses, contacts and home branch.

Every mode is an OR of arms. Each arm yields the keys of the accounts it
matches (an account arm, an address arm, a contact arm); the arms are unioned,
deduplicated with a map-side partial aggregate and semi-joined to the accounts
once. A child match therefore never drops an account that matches another arm,
and the accounts are shuffled once whatever the number of arms.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcrm.functions.columns import (
    icontains, iequals, is_numeric_keyword, keyword_phone_form, search_phone, website_key,
)
from fleetcrm.operators.accounts import KEY

MODE_ANY, MODE_COMPANY, MODE_ADDRESS, MODE_SERVICE_ADDRESS = 0, 1, 2, 3
MODE_PERSON, MODE_PHONE, MODE_EMAIL, MODE_WEBSITE = 4, 5, 6, 7


@dataclass
class SearchSources:
    """Accounts and their own children in the account key layout.

    ``addresses`` and ``contacts`` carry ``(is_lead, account_id)``; contacts
    have a ``st_zip`` column that is NULL for lead contacts. ``branches`` is
    the branch dimension.
    """

    accounts: DataFrame
    addresses: DataFrame
    contacts: DataFrame
    branches: DataFrame


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def _lead_only(cond: Column) -> Column:
    return F.col("is_lead") & cond


def keyword_arms(src: SearchSources, mode: int, keyword: str) -> list[DataFrame]:
    """The key sets whose union is the set of accounts matching the keyword."""
    kw = keyword
    phone = keyword_phone_form(kw)
    acc, adr, con = src.accounts, src.addresses, src.contacts
    home = acc.select(*KEY, "in_location_id").join(
        src.branches.select("in_location_id", "st_city", "st_state_area", "st_zipcode"), "in_location_id"
    )
    arms: list[tuple[DataFrame, list[Column]]] = []
    if mode == MODE_ANY and is_numeric_keyword(kw):
        arms = [
            (acc, [icontains("st_customer_zip", kw), icontains(search_phone("st_phone"), phone)]),
            (adr, [icontains("st_service_zip", kw), _lead_only(icontains(search_phone("st_phone"), phone))]),
            (con, [icontains("st_zip", kw)] + [icontains(search_phone(c), phone)
                                               for c in ("st_phone_number", "st_mobile_number", "st_fax")]),
            (home, [icontains("st_zipcode", kw)]),
        ]
    elif mode == MODE_ANY:
        arms = [
            (acc, [icontains(website_key("st_website"), kw)] + [
                icontains(c, kw) for c in ("st_email", "st_name", "st_company_name", "st_customer_zip", "st_phone")
            ]),
            (adr, [icontains(c, kw) for c in ("st_service_address_name", "st_service_street1", "st_service_street2",
                                               "st_service_city", "st_service_zip", "st_service_state")]),
            (con, [iequals(c, kw) for c in ("st_name", "st_first_name", "st_last_name")]),
            (home, [icontains("st_zipcode", kw)]),
        ]
    elif mode == MODE_COMPANY:
        arms = [
            (acc, [icontains("st_company_name", kw)]),
            (adr, [_lead_only(icontains("st_service_address_name", kw))]),
        ]
    elif mode == MODE_ADDRESS:
        arms = [
            (acc, [icontains(c, kw) for c in ("st_customer_street1", "st_customer_street2", "st_customer_city",
                                               "st_customer_state", "st_customer_zip")]),
            (adr, [icontains(c, kw) for c in ("st_service_street1", "st_service_street2", "st_service_city",
                                               "st_service_state", "st_service_zip")]),
            (home, [icontains(c, kw) for c in ("st_city", "st_state_area", "st_zipcode")]),
        ]
    elif mode == MODE_SERVICE_ADDRESS:
        arms = [
            (adr, [icontains(c, kw) for c in ("st_service_address_name", "st_service_street1", "st_service_street2",
                                               "st_service_city", "st_service_zip", "st_service_state")]),
        ]
    elif mode == MODE_PERSON:
        arms = [
            (acc, [iequals(c, kw) for c in ("st_name", "st_first_name", "st_last_name")]),
            (con, [iequals(c, kw) for c in ("st_name", "st_first_name", "st_last_name")]),
        ]
    elif mode == MODE_PHONE:
        arms = [
            (acc, [icontains(search_phone(c), phone) for c in ("st_phone", "st_mobile_number", "st_fax")]),
            (con, [icontains(search_phone(c), phone) for c in ("st_phone_number", "st_mobile_number", "st_fax")]),
        ]
    elif mode == MODE_EMAIL:
        arms = [(acc, [icontains("st_email", kw)]), (con, [icontains("st_email", kw)])]
    elif mode == MODE_WEBSITE:
        arms = [(acc, [icontains(website_key("st_website"), kw)])]
    return [df.where(_any(conds)).select(*KEY) for df, conds in arms]


def search_keyword(src: SearchSources, mode: int, keyword: str, accounts: DataFrame | None = None) -> DataFrame:
    """Accounts (``accounts``, default ``src.accounts``) matching the keyword in
    the given mode. An empty keyword or an unknown mode adds no filter."""
    target = src.accounts if accounts is None else accounts
    if not keyword:
        return target
    arms = keyword_arms(src, mode, keyword)
    if not arms:
        return target
    keys = reduce(lambda a, b: a.unionByName(b), arms).distinct()
    return target.join(keys, KEY, "left_semi")
