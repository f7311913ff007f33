"""Account search: the flagship summary, each facet on its own, and each keyword mode.

``search`` applies a whole ``SearchCriteria`` in one lazy plan over customers
and leads together. The facet and mode jobs below run one facet each with
fixed parameters, as a data team would schedule them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcrm.functions.columns import TRAINING_BRANCH, full_name, split_list
from fleetcrm.operators import accounts as acc
from fleetcrm.operators import filters as flt
from fleetcrm.operators.search import (
    MODE_ADDRESS, MODE_ANY, MODE_COMPANY, MODE_EMAIL, MODE_PERSON, MODE_PHONE, MODE_SERVICE_ADDRESS,
    MODE_WEBSITE, SearchSources, search_keyword,
)
from fleetcrm.plans.accounts import ACCOUNTS_CTE, ADDRESSES_CTE, LIVE_SQL, TOUCHED_CTE, accounts_frame, activity_times
from fleetcrm.sources.account_buckets import BucketedTables
from fleetcrm.sources.tables import Tables

QUOTE_OUTSTANDING = "quote_sent_outstanding"


@dataclass
class SearchCriteria:
    """The search form. Empty values leave their facet out."""

    status: str = ""
    owner: int = 0
    source: int = 0
    from_feed: int = 0
    customer_ids: DataFrame | None = None
    lead_ids: DataFrame | None = None
    date_type: int | None = None
    start: dt.date | None = None
    end: dt.date | None = None
    min_units: int = 0
    location: int | None = None
    hidden_location: int = TRAINING_BRANCH
    mode: int = MODE_ANY
    keyword: str = ""
    sales_only: bool = False
    viewer_access: list[int] = field(default_factory=list)
    viewer_type: int | None = 9


def search_sources(t: Tables, accounts: DataFrame | None = None) -> SearchSources:
    addresses = acc.own_addresses(t["service_addresses"], t["lead_addresses"], [
        "in_location_id", "st_service_address_name", "st_service_street1", "st_service_street2",
        "st_service_city", "st_service_state", "st_service_zip", "st_phone",
    ])
    contacts = acc.own_contacts(t["customer_contacts"], t["lead_contacts"], [
        "st_name", "st_first_name", "st_last_name", "st_email", "st_phone_number", "st_mobile_number", "st_fax",
    ], customer_only={"st_zip": "st_zip"})
    return SearchSources(accounts if accounts is not None else accounts_frame(t), addresses, contacts, t["branches"])


def quoted_sites(line_items: DataFrame, start: dt.date | None, end: dt.date | None,
                 author: int | None = None) -> DataFrame:
    """Distinct quote sites created in the window, with the quote's customer."""
    sites = line_items.where(flt.date_window(F.col("site_created_date"), start, end, True))
    if author:
        sites = sites.where(F.col("added_by_user_id") == author)
    return sites.select("customer_id", "quote_id", "quote_service_address_id").distinct()


def search(t: Tables, c: SearchCriteria) -> DataFrame:
    """The account summary for a search form: every facet ANDed in one plan.

    Address branches are aggregated once per account and serve both the
    branch facet and row-level access, so neither needs its own join.
    """
    accounts = acc.union_accounts(t["customer_accounts"], t["unqualified_leads"], c.status)
    accounts = flt.filter_live(accounts, c.status)
    if c.status:
        accounts = flt.filter_tag(accounts, c.status)
    accounts = flt.filter_attributes(accounts, c.owner, c.source, c.from_feed)
    accounts = flt.filter_selected(accounts, c.customer_ids, c.lead_ids)
    if c.sales_only:
        agents = t["staff"].where(F.col("is_sales_agent") == 1).select(F.col("in_user_id").alias("assign_to"))
        accounts = accounts.join(agents, "assign_to", "left_semi")
    if c.start is not None or c.end is not None:
        use_quotes = c.date_type not in (None, 0, 1) and QUOTE_OUTSTANDING in c.status
        if use_quotes:
            quoted = quoted_sites(t["quote_line_items"], c.start, c.end, c.owner or None).select(
                F.lit(False).alias("is_lead"), F.col("customer_id").alias("account_id")).distinct()
            leads = flt.filter_dates(accounts.where(F.col("is_lead")), c.date_type, c.start, c.end)
            customers = accounts.where(~F.col("is_lead")).join(quoted, acc.KEY, "left_semi")
            accounts = customers.unionByName(leads)
        else:
            accounts = flt.filter_dates(accounts, c.date_type, c.start, c.end)
    accounts = flt.filter_min_units(acc.with_units(accounts, t["quote_line_items"]), c.min_units)
    addresses = acc.own_addresses(t["service_addresses"], t["lead_addresses"], ["in_location_id"])
    accounts = accounts.join(acc.address_branches(addresses), acc.KEY, "left")
    home = F.col("in_location_id")
    if c.location:
        accounts = accounts.where(
            F.coalesce(home == c.location, F.lit(False))
            | F.coalesce(F.array_contains("address_branches", F.lit(c.location).cast("bigint")), F.lit(False))
        )
    else:
        accounts = accounts.where(F.coalesce(home != c.hidden_location, F.lit(False)))
    if c.viewer_type != 9 and c.viewer_access:
        ids = F.array(*[F.lit(int(a)).cast("bigint") for a in c.viewer_access])
        accounts = accounts.where(
            F.coalesce(F.array_contains(ids, home), F.lit(False))
            | F.coalesce(F.arrays_overlap("address_branches", ids), F.lit(False))
        )
    if c.keyword:
        accounts = search_keyword(search_sources(t), c.mode, c.keyword, accounts)
    branches = t.cols("branches", "in_location_id", "st_city")
    owners = t["staff"].select(F.col("in_user_id").alias("assign_to"),
                               full_name("st_first_name", "st_last_name").alias("owner_name"))
    return accounts.join(branches, "in_location_id", "left").join(owners, "assign_to", "left").select(
        *acc.KEY,
        F.col("st_company_name").alias("company_name"),
        F.col("in_location_id").alias("home_location_id"),
        F.col("st_city").alias("home_city"),
        "assign_to", "owner_name", "units",
        F.when(F.size("address_branches") > 0, F.col("address_branches")).alias("address_branches"),
    )


SEARCH_ACCOUNTS_SQL = f"""WITH {ACCOUNTS_CTE}, {ADDRESSES_CTE},
q AS (SELECT customer_id, CAST(sum(DISTINCT units) AS BIGINT) AS quoted FROM quote_line_items GROUP BY customer_id),
ag AS (
  SELECT is_lead, account_id, list_sort(list(DISTINCT in_location_id)) AS br, bool_or(in_location_id = 14) AS at14
  FROM own_addresses WHERE in_location_id IS NOT NULL GROUP BY is_lead, account_id),
u AS (
  SELECT a.*, CASE WHEN a.is_lead THEN a.declared_units ELSE coalesce(q.quoted, a.declared_units) END AS units
  FROM accounts a LEFT JOIN q ON NOT a.is_lead AND q.customer_id = a.account_id)
SELECT u.is_lead, u.account_id, u.st_company_name AS company_name, u.in_location_id AS home_location_id,
       b.st_city AS home_city, u.assign_to, s.st_first_name || ' ' || s.st_last_name AS owner_name, u.units,
       ag.br AS address_branches
FROM u LEFT JOIN ag ON ag.is_lead = u.is_lead AND ag.account_id = u.account_id
LEFT JOIN branches b ON b.in_location_id = u.in_location_id
LEFT JOIN staff s ON s.in_user_id = u.assign_to
WHERE u.flg_is_active = 0 AND (NOT u.is_lead OR (u.status IS NOT NULL AND lower(trim(u.status)) <> 'customer'))
  AND (u.in_location_id = 14 OR coalesce(ag.at14, false)) AND u.units >= 5"""


def search_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship summary: live customers, prospects and leads served at branch 14
    (home or any address) with at least 5 units, with owner, units and branch list."""
    return search(Tables(spark, folder), SearchCriteria(location=14, min_units=5))


def search_stored_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The same summary from tables stored in buckets by account: for a search that runs often over tables that rarely change."""
    return search(BucketedTables(spark, folder), SearchCriteria(location=14, min_units=5))


def _keys(df: DataFrame) -> DataFrame:
    return df.select(*acc.KEY)


# Facets, one at a time.

FILTER_TAG_SQL = f"""WITH {ACCOUNTS_CTE}
SELECT is_lead, account_id FROM accounts
WHERE (NOT is_lead AND contains(lower(st_tags), 'quote_sent_outstanding'))
   OR (is_lead AND contains(lower(st_tags), 'state:lead(unqualified'))"""


def filter_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Customers tagged quote_sent_outstanding and unqualified leads, sub-states included."""
    t = Tables(spark, folder)
    return _keys(flt.filter_tag(accounts_frame(t), QUOTE_OUTSTANDING, flt.UNQUALIFIED_LEAD_STATUS))


FILTER_LIVE_SQL = f"""WITH {ACCOUNTS_CTE}
SELECT is_lead, account_id FROM accounts
WHERE (NOT is_lead AND flg_is_active = 0)
   OR (is_lead AND status IS NOT NULL AND lower(trim(status)) <> 'customer')"""


def filter_live(spark: SparkSession, folder: str) -> DataFrame:
    """Live customers, and unconverted leads including dead ones (dead-lead status)."""
    return _keys(flt.filter_live(accounts_frame(Tables(spark, folder)), flt.DEAD_LEAD_STATUS))


FILTER_ATTRIBUTES_SQL = f"""WITH {ACCOUNTS_CTE}
SELECT is_lead, account_id FROM accounts
WHERE in_source_id = 3 AND (NOT is_lead OR from_google = 1)"""


def filter_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts from lead source 3, leads only when they came from the place feed."""
    return _keys(flt.filter_attributes(accounts_frame(Tables(spark, folder)), owner=0, source=3, from_feed=1))


FILTER_SELECTED_SQL = """SELECT false AS is_lead, in_customer_id AS account_id FROM customer_accounts
WHERE in_customer_id % 50 = 0"""


def filter_selected(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts picked by an explicit customer id list (here every id divisible
    by 50); leads, having no list, yield nothing."""
    t = Tables(spark, folder)
    ids = t.cols("customer_accounts", "in_customer_id").where(F.col("in_customer_id") % 50 == 0)
    return _keys(flt.filter_selected(accounts_frame(t), customer_ids=ids))


FILTER_DATES_SQL = f"""WITH {ACCOUNTS_CTE}
SELECT is_lead, account_id FROM accounts
WHERE dt_acquired >= DATE '2024-03-01' AND dt_acquired <= DATE '2024-04-01'"""


def filter_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts acquired 2024-03-01 to 2024-03-31, the end reaching through the next day."""
    return _keys(flt.filter_dates(accounts_frame(Tables(spark, folder)), 2, dt.date(2024, 3, 1), dt.date(2024, 3, 31)))


FILTER_MIN_UNITS_SQL = f"""WITH {ACCOUNTS_CTE},
q AS (SELECT customer_id, sum(DISTINCT units) AS quoted FROM quote_line_items GROUP BY customer_id)
SELECT a.is_lead, a.account_id FROM accounts a LEFT JOIN q ON NOT a.is_lead AND q.customer_id = a.account_id
WHERE (CASE WHEN a.is_lead THEN a.declared_units ELSE coalesce(q.quoted, a.declared_units) END) >= 20"""


def filter_min_units(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with at least 20 fleet units."""
    t = Tables(spark, folder)
    return _keys(flt.filter_min_units(acc.with_units(accounts_frame(t), t["quote_line_items"]), 20))


FILTER_LOCATION_SQL = f"""WITH {ACCOUNTS_CTE}
SELECT is_lead, account_id FROM accounts WHERE in_location_id <> 83"""


def filter_location(spark: SparkSession, folder: str) -> DataFrame:
    """The default branch facet: with no branch chosen, the training branch is hidden."""
    return _keys(flt.filter_location(accounts_frame(Tables(spark, folder)), None, None, TRAINING_BRANCH))


def first_restricted_viewer(staff: DataFrame) -> tuple[int | None, list[int]]:
    """The viewer with a restricted branch list and the smallest id: its type
    and list. One row of a dimension table reaches the driver, as a parameter."""
    row = (
        staff.where((F.col("in_user_type") != 9) & (F.size(split_list("st_location_access")) > 0))
        .orderBy("in_user_id").select("in_user_type", split_list("st_location_access").alias("access")).first()
    )
    if row is None:
        return 9, []
    return row["in_user_type"], [int(x) for x in row["access"]]


FILTER_VISIBLE_SQL = f"""WITH {ACCOUNTS_CTE}, {ADDRESSES_CTE},
v AS (
  SELECT list_transform(list_filter(list_transform(string_split(st_location_access, ','), lambda x: trim(x)),
                                    lambda x: x <> ''), lambda x: CAST(x AS BIGINT)) AS access
  FROM staff
  WHERE in_user_type <> 9 AND len(list_filter(list_transform(string_split(st_location_access, ','),
                                                             lambda x: trim(x)), lambda x: x <> '')) > 0
  ORDER BY in_user_id LIMIT 1)
SELECT a.is_lead, a.account_id FROM accounts a, v
WHERE list_contains(v.access, a.in_location_id)
   OR EXISTS (SELECT 1 FROM own_addresses d WHERE d.is_lead = a.is_lead AND d.account_id = a.account_id
              AND list_contains(v.access, d.in_location_id))"""


def filter_visible(spark: SparkSession, folder: str) -> DataFrame:
    """Row-level access for the first restricted viewer: home or any address
    branch in its access list."""
    t = Tables(spark, folder)
    user_type, access = first_restricted_viewer(t["staff"])
    addresses = acc.own_addresses(t["service_addresses"], t["lead_addresses"], ["in_location_id"])
    return _keys(flt.filter_visible(accounts_frame(t), addresses, access, user_type))


QUOTED_BETWEEN_SQL = """WITH s AS (
  SELECT DISTINCT customer_id, quote_id, quote_service_address_id FROM quote_line_items
  WHERE site_created_date >= TIMESTAMP '2025-01-01 00:00:00' AND site_created_date <= TIMESTAMP '2025-04-01 00:00:00')
SELECT c.in_customer_id, CAST(count(*) AS BIGINT) AS sites
FROM customer_accounts c JOIN s ON s.customer_id = c.in_customer_id
WHERE contains(lower(c.st_tags), 'quote_sent_outstanding')
GROUP BY c.in_customer_id"""


def quoted_between(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with an outstanding quote whose sites were created in Q1 2025,
    with the number of such sites."""
    t = Tables(spark, folder)
    sites = quoted_sites(t["quote_line_items"], dt.date(2025, 1, 1), dt.date(2025, 3, 31))
    per = sites.groupBy(F.col("customer_id").alias("in_customer_id")).agg(F.count("*").alias("sites"))
    customers = t.cols("customer_accounts", "in_customer_id", "st_tags").where(
        F.coalesce(F.lower("st_tags").contains(QUOTE_OUTSTANDING), F.lit(False)))
    return customers.join(per, "in_customer_id").select("in_customer_id", "sites")


# Keyword modes, one at a time.

CONTACTS_CTE = """own_contacts AS (
  SELECT false AS is_lead, in_customer_id AS account_id, st_name, st_first_name, st_last_name, st_email,
         st_phone_number, st_mobile_number, st_fax, st_zip
  FROM customer_contacts
  UNION ALL
  SELECT true, in_customer_id, st_name, st_first_name, st_last_name, st_email, st_phone_number,
         st_mobile_number, st_fax, CAST(NULL AS VARCHAR)
  FROM lead_contacts)"""


def _sql_norm_phone(c: str) -> str:
    return f"replace(replace(replace(replace({c}, '-', ''), '(', ''), ')', ''), ' ', '')"


def _sql_has(c: str, kw: str) -> str:
    return f"contains(lower({c}), lower('{kw}'))"


def _sql_eq(c: str, kw: str) -> str:
    return f"lower(rtrim({c})) = lower(rtrim('{kw}'))"


def _sql_site(c: str) -> str:
    return (f"lower(replace(replace(replace(replace({c}, 'https://', ''), 'http://', ''), 'www.', ''), '/', ''))")


def _mode_sql(account: list[str], address: list[str] = (), contact: list[str] = (), home: list[str] = ()) -> str:
    arms = [f"({' OR '.join(account)})"] if account else []
    if address:
        arms.append("EXISTS (SELECT 1 FROM own_addresses d WHERE d.is_lead = a.is_lead AND d.account_id = a.account_id"
                    f" AND ({' OR '.join(address)}))")
    if contact:
        arms.append("EXISTS (SELECT 1 FROM own_contacts k WHERE k.is_lead = a.is_lead AND k.account_id = a.account_id"
                    f" AND ({' OR '.join(contact)}))")
    if home:
        arms.append(f"EXISTS (SELECT 1 FROM branches b WHERE b.in_location_id = a.in_location_id"
                    f" AND ({' OR '.join(home)}))")
    return (f"WITH {ACCOUNTS_CTE}, {ADDRESSES_CTE}, {CONTACTS_CTE}\n"
            f"SELECT a.is_lead, a.account_id FROM accounts a WHERE {' OR '.join(arms)}")


SEARCH_NUMERIC_SQL = _mode_sql(
    [_sql_has("st_customer_zip", "555 01"), _sql_has(_sql_norm_phone("st_phone"), "55501")],
    [_sql_has("d.st_service_zip", "555 01"), f"(d.is_lead AND {_sql_has(_sql_norm_phone('d.st_phone'), '55501')})"],
    [_sql_has("k.st_zip", "555 01")] + [_sql_has(_sql_norm_phone(f"k.{c}"), "55501")
                                        for c in ("st_phone_number", "st_mobile_number", "st_fax")],
    [_sql_has("b.st_zipcode", "555 01")],
)
SEARCH_TEXT_SQL = _mode_sql(
    [_sql_has(_sql_site("st_website"), "Norvale")] + [
        _sql_has(c, "Norvale") for c in ("st_email", "st_name", "st_company_name", "st_customer_zip", "st_phone")],
    [_sql_has(f"d.{c}", "Norvale") for c in ("st_service_address_name", "st_service_street1", "st_service_street2",
                                             "st_service_city", "st_service_zip", "st_service_state")],
    [_sql_eq(f"k.{c}", "Norvale") for c in ("st_name", "st_first_name", "st_last_name")],
    [_sql_has("b.st_zipcode", "Norvale")],
)
SEARCH_COMPANY_SQL = _mode_sql(
    [_sql_has("st_company_name", "fleet wash")],
    [f"(d.is_lead AND {_sql_has('d.st_service_address_name', 'fleet wash')})"],
)
SEARCH_ADDRESS_SQL = _mode_sql(
    [_sql_has(c, "depot") for c in ("st_customer_street1", "st_customer_street2", "st_customer_city",
                                     "st_customer_state", "st_customer_zip")],
    [_sql_has(f"d.{c}", "depot") for c in ("st_service_street1", "st_service_street2", "st_service_city",
                                           "st_service_state", "st_service_zip")],
    home=[_sql_has(f"b.{c}", "depot") for c in ("st_city", "st_state_area", "st_zipcode")],
)
SEARCH_SERVICE_ADDRESS_SQL = _mode_sql(
    [], [_sql_has(f"d.{c}", "yard") for c in ("st_service_address_name", "st_service_street1", "st_service_street2",
                                              "st_service_city", "st_service_zip", "st_service_state")],
)
SEARCH_PERSON_SQL = _mode_sql(
    [_sql_eq(c, "Ashford") for c in ("st_name", "st_first_name", "st_last_name")],
    contact=[_sql_eq(f"k.{c}", "Ashford") for c in ("st_name", "st_first_name", "st_last_name")],
)
SEARCH_PHONE_SQL = _mode_sql(
    [_sql_has(_sql_norm_phone(c), "55501") for c in ("st_phone", "st_mobile_number", "st_fax")],
    contact=[_sql_has(_sql_norm_phone(f"k.{c}"), "55501") for c in ("st_phone_number", "st_mobile_number", "st_fax")],
)
SEARCH_EMAIL_SQL = _mode_sql([_sql_has("st_email", "INFO@")], contact=[_sql_has("k.st_email", "INFO@")])
SEARCH_WEBSITE_SQL = _mode_sql([_sql_has(_sql_site("st_website"), "norvale")])


def _mode_job(mode: int, keyword: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        t = Tables(spark, folder)
        return _keys(search_keyword(search_sources(t), mode, keyword))
    return job


def search_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Mode 0 with the numeric keyword '555 01': zips and phones of accounts,
    addresses, contacts and home branch."""
    return _mode_job(MODE_ANY, "555 01")(spark, folder)


def search_text(spark: SparkSession, folder: str) -> DataFrame:
    """Mode 0 with the text keyword 'Norvale': contact details, names,
    addresses and exact contact names."""
    return _mode_job(MODE_ANY, "Norvale")(spark, folder)


def search_company(spark: SparkSession, folder: str) -> DataFrame:
    """Mode 1, 'fleet wash': company name, and lead service-address names."""
    return _mode_job(MODE_COMPANY, "fleet wash")(spark, folder)


def search_address(spark: SparkSession, folder: str) -> DataFrame:
    """Mode 2, 'depot': address text of the account, its addresses or its home branch."""
    return _mode_job(MODE_ADDRESS, "depot")(spark, folder)


def search_service_address(spark: SparkSession, folder: str) -> DataFrame:
    """Mode 3, 'yard': name or address fields of any own service address."""
    return _mode_job(MODE_SERVICE_ADDRESS, "yard")(spark, folder)


def search_person(spark: SparkSession, folder: str) -> DataFrame:
    """Mode 4, 'Ashford': a person name of the account or a contact, equal ignoring case."""
    return _mode_job(MODE_PERSON, "Ashford")(spark, folder)


def search_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Mode 5, '555-01': its phone form inside a normalized phone, mobile or fax."""
    return _mode_job(MODE_PHONE, "555-01")(spark, folder)


def search_email(spark: SparkSession, folder: str) -> DataFrame:
    """Mode 6, 'INFO@': email of the account or a contact."""
    return _mode_job(MODE_EMAIL, "INFO@")(spark, folder)


def search_website(spark: SparkSession, folder: str) -> DataFrame:
    """Mode 7, 'norvale': the normalized website, keyword as given."""
    return _mode_job(MODE_WEBSITE, "norvale")(spark, folder)


SEARCH_COMBINED_SQL = f"""WITH found AS ({_mode_sql(
    [_sql_has(_sql_site("st_website"), "wash")] + [
        _sql_has(c, "wash") for c in ("st_email", "st_name", "st_company_name", "st_customer_zip", "st_phone")],
    [_sql_has(f"d.{c}", "wash") for c in ("st_service_address_name", "st_service_street1", "st_service_street2",
                                          "st_service_city", "st_service_zip", "st_service_state")],
    [_sql_eq(f"k.{c}", "wash") for c in ("st_name", "st_first_name", "st_last_name")],
    [_sql_has("b.st_zipcode", "wash")])}),
seen AS ({FILTER_VISIBLE_SQL}),
{ACCOUNTS_CTE},
{TOUCHED_CTE}
SELECT is_lead, account_id, st_company_name AS company_name, in_location_id, assign_to,
       coalesce(touched_at, dt_modified, dt_created) AS last_updated
FROM touched SEMI JOIN found USING (is_lead, account_id) SEMI JOIN seen USING (is_lead, account_id)
WHERE {LIVE_SQL} AND in_location_id <> 83 AND assign_to IN (SELECT in_user_id FROM staff WHERE is_sales_agent = 1)
  AND coalesce(touched_at, dt_modified, dt_created) BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2025-10-01'"""


def search_combined(spark: SparkSession, folder: str) -> DataFrame:
    """The full search form at once: 'wash' in any field, live, owned by a sales agent, outside the training branch,
    visible to the first restricted viewer, and last touched from January 2024 to September 2025.

    Cheap filters on the account itself come first, so that fewer accounts meet the histories.
    """
    t = Tables(spark, folder)
    user_type, access = first_restricted_viewer(t["staff"])
    agents = t["staff"].where("is_sales_agent = 1").select(F.col("in_user_id").alias("assign_to"))
    accounts = flt.filter_location(flt.filter_live(accounts_frame(t)), None, None, TRAINING_BRANCH).join(agents, "assign_to", "left_semi")
    accounts = flt.filter_visible(accounts, acc.own_addresses(t["service_addresses"], t["lead_addresses"], ["in_location_id"]), access, user_type)
    accounts = search_keyword(search_sources(t), MODE_ANY, "wash", accounts)
    touched = acc.last_activity(accounts, *activity_times(t)).withColumnRenamed("last_activity", "last_updated") \
        .where(flt.date_window(F.col("last_updated"), dt.date(2024, 1, 1), dt.date(2025, 9, 30), True))
    return accounts.join(touched, acc.KEY).select(*acc.KEY, F.col("st_company_name").alias("company_name"), "in_location_id", "assign_to", "last_updated")
