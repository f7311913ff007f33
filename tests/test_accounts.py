"""Account reports against their SQL statements on DuckDB."""

import pytest

from fleetcrm.plans import accounts as plans
from tests.compare import assert_same

CASES = [
    (plans.enrich_accounts, plans.ENRICH_ACCOUNTS_SQL),
    (plans.owned_by_sales, plans.OWNED_BY_SALES_SQL),
    (plans.fleet_units, plans.FLEET_UNITS_SQL),
    (plans.location_list, plans.LOCATION_LIST_SQL),
    (plans.searchable_text, plans.SEARCHABLE_TEXT_SQL),
    (plans.union_accounts, plans.UNION_ACCOUNTS_SQL),
    (plans.normalize_websites, plans.NORMALIZE_WEBSITES_SQL),
    (plans.branch_account_summary, plans.BRANCH_ACCOUNT_SUMMARY_SQL),
    (plans.owner_workload, plans.OWNER_WORKLOAD_SQL),
    (plans.last_activity, plans.LAST_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def test_last_activity_reads_histories_and_tasks(spark, sf_dir, duck):
    got = {r["account_id"]: r["last_activity"] for r in plans.last_activity(spark, sf_dir).where("not is_lead").collect()}
    notes = duck.execute("SELECT in_customer_id, max(a.dt_created) AS latest FROM account_activity a SEMI JOIN customer_accounts "
                         "USING (in_customer_id) WHERE kind = 'note' GROUP BY 1 HAVING latest IS NOT NULL").fetchall()
    assert notes and all(got[customer] == latest for customer, latest in notes)
