"""What follows a branch migration, against SQL and against the migration itself."""

import pytest
from pyspark.sql import functions as F

from fleetcrm.operators.dependents import dependents
from fleetcrm.plans import branch_operations as plans
from fleetcrm.plans.migration import migrate_location
from fleetcrm.sources.tables import Tables
from tests.compare import assert_same

CASES = [(plans.branch_transfer_preview, plans.BRANCH_TRANSFER_PREVIEW_SQL), (plans.migrate_operations, plans.MIGRATE_OPERATIONS_SQL),
         (plans.branch_dependents, plans.BRANCH_DEPENDENTS_SQL), (plans.copy_contact_links, plans.COPY_CONTACT_LINKS_SQL),
         (plans.copy_schedules, plans.COPY_SCHEDULES_SQL), (plans.copy_fleet, plans.COPY_FLEET_SQL), (plans.copy_customer_records, plans.COPY_CUSTOMER_RECORDS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def test_preview_equals_the_migration(spark, small_dir):
    made = {r.entity: r["count"] for r in migrate_location(spark, small_dir).groupBy("entity").count().collect()}
    plan = plans.branch_transfer_preview(spark, small_dir).where(F.col("old_location_id") == 14).first()
    assert [plan.addresses, plan.quotes, plan.sites, plan.lines] == [made.get(e, 0) for e in ("address", "quote", "site", "line")]


def test_purge_writes_tables_without_what_hangs_on_the_branch(spark, sf_dir):
    t = Tables(spark, sf_dir)
    gone = {tuple(r) for r in plans.branch_dependents(spark, sf_dir).collect()}
    left = plans.purged(t, 14)
    for name, (entity, key) in plans.HOLDS.items():
        before, after = ({tuple(r) for r in rows.selectExpr(entity, key).collect()} for rows in (t[name], left[name]))
        assert before - after == before & gone and after < before
    assert left["customer_accounts"].where("in_location_id = 14 and flg_is_active = 0").count() == 0
    counts = {r.table_name: (r.before, r.after) for r in plans.purge_location(spark, sf_dir).collect()}
    assert counts["quote_line_items"] == (t["quote_line_items"].count(), left["quote_line_items"].count())


def test_circles_and_chains_are_followed_once(spark):
    # Made-up links: a circle of three rows, a chain that hangs on it, and one that doesn't.
    links = spark.createDataFrame([("v", a, "v", b) for a, b in ((1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (8, 9))], "parent string, parent_id long, entity string, id long")
    start = spark.createDataFrame([("v", 1), ("v", 1)], "entity string, id long")
    assert sorted(r.id for r in dependents(start, links).collect()) == [1, 2, 3, 4, 5]
