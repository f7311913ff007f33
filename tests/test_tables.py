"""Small table operators on rows made up for the test."""

import datetime as dt

from fleetcrm.operators.accounts import last_activity
from fleetcrm.operators.keys import remap
from fleetcrm.operators.tables import concat_pages, latest_per_key, slice_rows, union_usage


def test_latest_per_key_puts_null_times_last(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, dt.datetime(2024, 1, 1), "b"), (2, None, "c")],
                               "k long, ts timestamp_ntz, v string")
    got = {r["k"]: r["v"] for r in latest_per_key(df, "k", "ts").collect()}
    assert got == {1: "b", 2: "c"}


def test_last_activity_takes_priority_not_latest(spark):
    # A history row in January beats a task changed in March.
    accounts = spark.createDataFrame([(False, 7, dt.datetime(2024, 5, 1), dt.datetime(2023, 1, 1))],
                                     "is_lead boolean, account_id long, dt_modified timestamp_ntz, "
                                     "dt_created timestamp_ntz")
    hist = spark.createDataFrame([(False, 7, dt.datetime(2024, 1, 5))], "is_lead boolean, account_id long, "
                                                                         "ts timestamp_ntz")
    tasks = spark.createDataFrame([(7, dt.datetime(2024, 3, 1))], "account_id long, ts timestamp_ntz")
    row = last_activity(accounts, [hist], tasks).collect()[0]
    assert row["last_activity"] == dt.datetime(2024, 1, 5)


def test_slice_and_union(spark):
    df = spark.range(1, 21).withColumnRenamed("id", "k")
    assert [r["k"] for r in slice_rows(df, ["k"], 3, 4).collect()] == [4, 5, 6, 7]
    a = spark.createDataFrame([("leadgen", 5)], "app string, api_requests long")
    b = spark.createDataFrame([(7,)], "api_requests long")
    assert union_usage(a, b, a).count() == 3
    assert concat_pages(a, a).count() == 2


def test_remap_gives_null_without_a_new_key(spark):
    df = spark.createDataFrame([(1, 100), (2, 101), (3, None)], "id long, route_id long")
    m = spark.createDataFrame([(100, 500)], "old_id long, new_id long")
    assert sorted((r["id"], r["route_id"]) for r in remap(df, "route_id", m).collect()) == [
        (1, 500), (2, None), (3, None)]
