"""Place-page jobs against their SQL statements."""

import pytest

from fleetcrm.plans import places as plans
from tests.compare import assert_same

CASES = [
    (plans.read_place_pages, plans.READ_PLACE_PAGES_SQL, ()),
    (plans.extract_addresses, plans.EXTRACT_ADDRESSES_SQL, ()),
    (plans.shape_leads, plans.SHAPE_LEADS_SQL, ("latLng",)),
    (plans.alias_locations, plans.ALIAS_LOCATIONS_SQL, ()),
    (plans.assign_agents, plans.ASSIGN_AGENTS_SQL, ()),
    (plans.first_seen, plans.FIRST_SEEN_SQL, ()),
    (plans.place_recurrence, plans.PLACE_RECURRENCE_SQL, ()),
    (plans.campaign_yield, plans.CAMPAIGN_YIELD_SQL, ()),
]


@pytest.mark.parametrize("job,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql, json_cols):
    df = job(spark, sf_dir)
    assert_same(df, duck, sql, json_cols)
    assert df.count() > 0
