"""Export documents against their SQL statements (compared as parsed JSON)."""

import datetime as dt

import pytest

from fleetcrm.operators.export import apply_external_ids
from fleetcrm.plans import export as plans
from tests.compare import assert_same


@pytest.mark.parametrize("job,sql", [
    (plans.customer_payloads, plans.CUSTOMER_PAYLOADS_SQL),
    (plans.quote_payloads, plans.QUOTE_PAYLOADS_SQL),
], ids=["customer_payloads", "quote_payloads"])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    df = job(spark, sf_dir)
    assert_same(df, duck, sql, json_cols=("payload",))
    assert df.count() > 0


def test_backlog_matches_sql(spark, sf_dir, duck):
    df = plans.export_backlog(spark, sf_dir)
    assert_same(df, duck, plans.EXPORT_BACKLOG_SQL)
    assert df.select("step").distinct().count() == 3


def test_external_ids_match_sql(spark, sf_dir, duck):
    assert_same(plans.apply_external_ids(spark, sf_dir), duck, plans.APPLY_EXTERNAL_IDS_SQL)


def test_the_last_usable_id_is_stored_and_failures_reported(spark):
    # Made-up accounts, quotes and service answers for the test.
    customers = spark.createDataFrame([(1, None), (2, "old")], "in_customer_id long, external_id string")
    lines = spark.createDataFrame([(10, 100, 1, None), (11, 100, 1, None), (12, 200, 2, None)],
                                  "id long, quote_id long, customer_id long, external_id string")
    day = dt.datetime(2025, 1, 1)
    answers = spark.createDataFrame([
        (1, day, "customer", 1, None, '{"data": {"id": "C-9"}}'), (2, day, "customer", 1, None, '{"data": {"id": "C-1"}}'),
        (3, day + dt.timedelta(1), "customer", 1, None, '{"data": {"id": {"x": 1}}}'), (4, None, "customer", 1, None, '{"data": {"id": "C-8"}}'),
        (5, day, "customer", 2, None, '{"error": "refused"}'), (6, day, "quote", 1, 100, '{"data": {"id": 7}}'),
        (7, day, "quote", 2, 200, "not json"), (8, day, "quote", 2, 200, None),
    ], "activity_id long, dt_created timestamp_ntz, st_type string, in_customer_id long, quote_id long, st_text string")
    out = apply_external_ids(customers, lines, answers)
    assert {r["in_customer_id"]: r["external_id"] for r in out["customer_accounts"].collect()} == {1: "C-1", 2: "old"}
    assert {r["id"]: r["external_id"] for r in out["quote_line_items"].collect()} == {10: "7", 11: "7", 12: None}
    assert sorted((r["failed_step"], r["entity_id"], r["attempts"]) for r in out["report"].collect()) == [("customer", 2, 1), ("quote", 200, 2)]
