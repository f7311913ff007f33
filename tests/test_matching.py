"""Candidate matching against its SQL statements, and the substring lookup
against a brute-force nested loop on small rows made up for the test."""

import os

import pytest
from pyspark.sql import functions as F
from fleetcrm.plans import matching as plans
from fleetcrm.sources.tables import Tables
from tests.compare import assert_same

CASES = [
    (plans.match_lead, plans.MATCH_LEAD_SQL),
    (plans.match_company, plans.MATCH_COMPANY_SQL),
    (plans.match_address, plans.MATCH_ADDRESS_SQL),
    (plans.match_phone, plans.MATCH_PHONE_SQL),
    (plans.resolve_parent_lead, plans.RESOLVE_PARENT_LEAD_SQL),
    (plans.resolve_contact_address, plans.RESOLVE_CONTACT_ADDRESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    df = job(spark, sf_dir)
    assert_same(df, duck, sql)


NEEDLES = ["acme", "", "a", "ac", "ACME FREIGHT", "100%", "x_y", "zzz", " ", "me f", None, "é"]
HAYS = [("Acme Freight", 5), ("ACME 100%", 3), ("x_y co", 9), ("xay", 1), (None, 2), ("", 7),
        ("Café Acme", 4), ("a", 8), ("acme", 6)]
