"""Tables in buckets by account give the same search without shuffling accounts."""

from __future__ import annotations

from fleetcrm.plans.search import SEARCH_ACCOUNTS_SQL, search_stored_accounts
from fleetcrm.sources.account_buckets import ACCOUNT_OF, BucketedTables
from fleetcrm.sources.tables import Tables
from tests.compare import assert_same, spark_rows


def _shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_search_joins_accounts_without_a_shuffle(spark, sf_dir, duck):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Small test tables would be broadcast; large ones are not.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = search_stored_accounts(spark, sf_dir)
        assert_same(found, duck, SEARCH_ACCOUNTS_SQL)
        # What is left joins branches and owners.
        assert all("in_location_id" in s or "assign_to" in s for s in _shuffles(found))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_buckets_hold_the_same_rows(spark, small_dir):
    plain, stored = Tables(spark, small_dir), BucketedTables(spark, small_dir, buckets=3)
    for name in ACCOUNT_OF:
        assert spark_rows(stored[name]) == spark_rows(plain[name])
    assert stored["branches"].count() == plain["branches"].count()
    assert spark_rows(stored.cols("quote_line_items", "units")) == spark_rows(plain.cols("quote_line_items", "units"))
