"""Flagship search, facets and keyword modes against their SQL statements."""

import pytest

from fleetcrm.plans import search as plans
from tests.compare import assert_same

CASES = [
    (plans.search_accounts, plans.SEARCH_ACCOUNTS_SQL),
    (plans.filter_tag, plans.FILTER_TAG_SQL),
    (plans.filter_live, plans.FILTER_LIVE_SQL),
    (plans.filter_attributes, plans.FILTER_ATTRIBUTES_SQL),
    (plans.filter_selected, plans.FILTER_SELECTED_SQL),
    (plans.filter_dates, plans.FILTER_DATES_SQL),
    (plans.filter_min_units, plans.FILTER_MIN_UNITS_SQL),
    (plans.filter_location, plans.FILTER_LOCATION_SQL),
    (plans.filter_visible, plans.FILTER_VISIBLE_SQL),
    (plans.quoted_between, plans.QUOTED_BETWEEN_SQL),
    (plans.search_numeric, plans.SEARCH_NUMERIC_SQL),
    (plans.search_text, plans.SEARCH_TEXT_SQL),
    (plans.search_company, plans.SEARCH_COMPANY_SQL),
    (plans.search_address, plans.SEARCH_ADDRESS_SQL),
    (plans.search_service_address, plans.SEARCH_SERVICE_ADDRESS_SQL),
    (plans.search_person, plans.SEARCH_PERSON_SQL),
    (plans.search_phone, plans.SEARCH_PHONE_SQL),
    (plans.search_email, plans.SEARCH_EMAIL_SQL),
    (plans.search_website, plans.SEARCH_WEBSITE_SQL),
    (plans.search_combined, plans.SEARCH_COMBINED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    df = job(spark, sf_dir)
    assert_same(df, duck, sql)
    assert df.count() > 0
