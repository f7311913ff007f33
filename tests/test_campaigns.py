"""Campaign jobs against their SQL statements, and dense ids."""

import pytest
from pyspark.sql import functions as F

from fleetcrm.operators.keys import assign_dense_ids
from fleetcrm.plans import campaigns as plans
from tests.compare import assert_same

CASES = [
    (plans.charge_requests, plans.CHARGE_REQUESTS_SQL),
    (plans.monthly_usage, plans.MONTHLY_USAGE_SQL),
    (plans.campaign_quota, plans.CAMPAIGN_QUOTA_SQL),
    (plans.remaining_allowance, plans.REMAINING_ALLOWANCE_SQL),
    (plans.expand_campaigns, plans.EXPAND_CAMPAIGNS_SQL),
    (plans.pending_searches, plans.PENDING_SEARCHES_SQL),
    (plans.next_search, plans.NEXT_SEARCH_SQL),
    (plans.describe_campaigns, plans.DESCRIBE_CAMPAIGNS_SQL),
    (plans.pause_spent_campaigns, plans.PAUSE_SPENT_CAMPAIGNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    df = job(spark, sf_dir)
    assert_same(df, duck, sql)
    assert df.count() > 0


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_dense_ids_do_not_depend_on_partitioning(spark, parts):
    df = spark.range(0, 1000, 7).select((F.col("id") * 13 % 997).alias("k")).repartition(parts)
    out = assign_dense_ids(df, ["k"], 100, "new_id", ranges=parts).collect()
    got = sorted((r["k"], r["new_id"]) for r in out)
    want = [(k, 100 + i + 1) for i, k in enumerate(sorted(r["k"] for r in out))]
    assert got == want
