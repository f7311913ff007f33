"""Jobs that test every landed candidate against the stored leads and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcrm.operators import matching as mt
from fleetcrm.operators.places import extract_addresses
from fleetcrm.plans.places import EXTRACT_CTE, load_candidates
from fleetcrm.sources import place_pages as pp
from fleetcrm.sources.tables import Tables
from fleetcrm.sources.text_indexes import CUSTOMER_NAMES, CUSTOMER_PLACES, LEAD_NAMES, LEAD_PLACES, LEAD_STREETS, text_index

KEYED_CTE = f"""{pp.CANDIDATES_CTE}, {EXTRACT_CTE},
kc AS (
  SELECT run_id, page_no, position, coalesce(name, '') AS nm,
         CASE WHEN location_id = 83 THEN 14 ELSE location_id END AS branch,
         coalesce(city, '') AS cty, coalesce(street, '') AS street_n, coalesce(phone, '') AS ph
  FROM addr2)"""


def _sql_phone(c: str) -> str:
    return f"lower(rtrim(replace(replace(replace(replace(replace({c}, '+', ''), '-', ''), '(', ''), ')', ''), ' ', '')))"


def keyed_candidates(t: Tables) -> DataFrame:
    return mt.with_match_keys(extract_addresses(load_candidates(t)))


MATCH_LEAD_SQL = f"""WITH {KEYED_CTE}
SELECT run_id, page_no, position, EXISTS (
  SELECT 1 FROM unqualified_leads l
  WHERE lower(rtrim(l.st_company_name)) = lower(rtrim(kc.nm)) AND l.in_location_id = kc.branch) AS matched
FROM kc"""


def match_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates whose company already exists as a lead at the same (lead) branch."""
    t = Tables(spark, folder)
    out = mt.match_lead(mt.with_match_keys(load_candidates(t)), t["unqualified_leads"], "matched")
    return mt.key_only(out, "matched")


MATCH_COMPANY_SQL = f"""WITH {KEYED_CTE}
SELECT run_id, page_no, position, EXISTS (
  SELECT 1 FROM customer_accounts a WHERE contains(lower(a.st_company_name), lower(kc.nm))) AS matched
FROM kc"""


def match_company(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates whose name is contained in some customer's company name, in any branch."""
    t = Tables(spark, folder)
    out = mt.match_company(mt.with_match_keys(load_candidates(t)), text_index(t, CUSTOMER_NAMES), "matched")
    return mt.key_only(out, "matched")


def _address_exists(table: str) -> str:
    return (f"EXISTS (SELECT 1 FROM {table} s WHERE lower(rtrim(s.st_service_city)) = lower(rtrim(kc.cty))"
            f" AND contains(lower(s.st_service_address_name), lower(kc.nm))"
            f" AND contains(lower(s.st_service_street1), lower(kc.street_n)))")


MATCH_ADDRESS_SQL = f"""WITH {KEYED_CTE}
SELECT run_id, page_no, position, {_address_exists('service_addresses')} AS customer_match,
       {_address_exists('lead_addresses')} AS lead_match
FROM kc"""


def match_address(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates whose address (city, name and street) is already stored, for customers and for leads."""
    t = Tables(spark, folder)
    c = keyed_candidates(t)
    c = mt.match_address(c, text_index(t, CUSTOMER_PLACES), "customer_match")
    c = mt.match_address(c, text_index(t, LEAD_PLACES), "lead_match")
    return mt.key_only(c, "customer_match", "lead_match")


def _phone_exists(table: str) -> str:
    return (f"EXISTS (SELECT 1 FROM {table} k WHERE {_sql_phone('k.st_phone_number')} = {_sql_phone('kc.ph')})")


MATCH_PHONE_SQL = f"""WITH {KEYED_CTE}
SELECT run_id, page_no, position, {_phone_exists('lead_contacts')} AS lead_match,
       {_phone_exists('customer_contacts')} AS customer_match
FROM kc"""


def match_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates whose normalized phone is already on a lead or customer contact."""
    t = Tables(spark, folder)
    c = mt.with_match_keys(load_candidates(t))
    c = mt.match_phone(c, t["lead_contacts"], "lead_match")
    c = mt.match_phone(c, t["customer_contacts"], "customer_match")
    return mt.key_only(c, "lead_match", "customer_match")


PARENT_CTE = f"""{KEYED_CTE},
par AS (
  SELECT kc.*, (SELECT min(l.in_customer_id) FROM unqualified_leads l
                WHERE contains(lower(l.st_company_name), lower(kc.nm))) AS parent_lead_id
  FROM kc)"""

RESOLVE_PARENT_LEAD_SQL = f"WITH {PARENT_CTE}\nSELECT run_id, page_no, position, parent_lead_id FROM par"


def resolve_parent_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Per candidate, the smallest stored lead id whose company name contains the candidate's name."""
    t = Tables(spark, folder)
    out = mt.resolve_parent_lead(mt.with_match_keys(load_candidates(t)), text_index(t, LEAD_NAMES))
    return mt.key_only(out, "parent_lead_id")


RESOLVE_CONTACT_ADDRESS_SQL = f"""WITH {PARENT_CTE}
SELECT run_id, page_no, position, parent_lead_id,
  (SELECT min(a.in_customer_address_id) FROM lead_addresses a
   WHERE a.in_customer_id = par.parent_lead_id AND contains(lower(a.st_service_street1), lower(par.street_n)))
    AS address_id
FROM par"""


def resolve_contact_address(spark: SparkSession, folder: str) -> DataFrame:
    """Per candidate, one address of its parent lead whose street contains the candidate's street."""
    t = Tables(spark, folder)
    c = mt.resolve_parent_lead(keyed_candidates(t), text_index(t, LEAD_NAMES))
    c = mt.resolve_contact_address(c, text_index(t, LEAD_STREETS))
    return mt.key_only(c, "parent_lead_id", "address_id")
